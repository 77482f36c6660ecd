"""Reports and validation over hand-made mart rows, with literal results."""

from __future__ import annotations

from decimal import Decimal as D

import pytest

from pulseboard.operators import reports
from tests.conftest import bag

HEALTH = """customer_id string, company_name string, segment string, plan string, mrr double, is_churned boolean,
  health_score decimal(4,1), health_tier string, days_to_renewal int, auto_renew boolean, engagement_score int,
  sentiment_score int, has_commercial_data boolean, has_engagement_data boolean, has_support_data boolean, has_sentiment_data boolean"""
RISK = """customer_id string, risk_health_score decimal(4,1), risk_tier string, missed_repayments bigint,
  defaulted_loans bigint, kyc_score int, has_loan_history boolean"""


@pytest.fixture(scope="module")
def health(spark):
    return spark.createDataFrame([
        ("c1", "Ash", "SMB", "pro", 10.5, False, D("84.9"), "Healthy", 90, None, 100, 50, True, True, True, False),
        ("c1", "Ash", "SMB", "pro", 10.5, False, D("80.0"), "Healthy", 91, False, 100, 50, True, True, True, False),
        ("c2", "Oak", "SMB", "pro", 20.0, True, D("40.0"), "Critical", 0, False, 10, 50, True, True, False, False),
        ("c3", "Elm", None, "pro", None, None, D("44.9"), "Critical", 30, True, 20, 50, True, False, False, False),
        ("c4", "Fir", "SMB", "free", 5.0, True, D("84.9"), "Healthy", -1, False, 90, 50, False, False, False, False)], HEALTH)


@pytest.fixture(scope="module")
def risk(spark):
    return spark.createDataFrame([("f2", D("50.0"), "At Risk", 1, 0, 100, True), ("f1", D("50.0"), "At Risk", 0, 0, 100, True),
                                  ("f3", D("10.0"), "Critical", 3, 1, 0, False)], RISK)


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_ranked_customers(health, risk):
    assert [r[:2] for r in rows(reports.top_health_customers(health, 3))] == [(1, "c1"), (2, "c4"), (3, "c1")]
    assert rows(reports.bottom_risk_customers(risk, 2)) == [(1, "f3", D("10.0"), "Critical", 3, 1), (2, "f1", D("50.0"), "At Risk", 0, 0)]


def test_revenue_counts_a_customer_once_per_tier(health):
    assert bag(rows(reports.mrr_at_risk_by_tier(health))) == bag([
        ("Healthy", "SMB", 2, 1, D("15.50")), ("Critical", "SMB", 1, 1, D("20.00")), ("Critical", None, 1, 0, None)])


def test_renewals_within_the_horizon_that_do_not_renew_themselves(health):
    assert [(r[0], r[3]) for r in rows(reports.renewal_exposure(health).orderBy("customer_id"))] == [("c1", 90), ("c2", 0)]


def test_segment_summary_counts_every_mart_row(health):
    got = {(r.segment, r.plan): (r.rows, round(r.mean_health_score, 2), r.healthy, r.at_risk, r.critical, r.churned, r.total_mrr)
           for r in reports.segment_health_summary(health).collect()}
    assert got == {("SMB", "pro"): (3, 68.3, 2, 0, 1, 1, D("41.00")), (None, "pro"): (1, 44.9, 0, 0, 1, 0, None),
                   ("SMB", "free"): (1, 84.9, 1, 0, 0, 1, D("5.00"))}
