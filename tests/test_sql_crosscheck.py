"""Each job against an independently written DuckDB statement over the same
raw tables, on the regular tables and on the odd ones (NULLs, repeats,
repeated keys, odd case)."""

from __future__ import annotations

import os

import pytest

from pulseboard.operators import quality, reports, rules, staging
from pulseboard.plans import jobs
from tests.conftest import bag, duck_views

CASES = [
    (jobs.duplicate_primary_keys, quality.DUPLICATE_PRIMARY_KEYS_SQL),
    (jobs.missing_required_values, quality.MISSING_REQUIRED_VALUES_SQL),
    (jobs.unexpected_category_values, quality.UNEXPECTED_CATEGORY_VALUES_SQL),
    (jobs.orphan_child_rows, quality.ORPHAN_CHILD_ROWS_SQL),
    (jobs.nps_category_derivation, rules.NPS_CATEGORY_DERIVATION_SQL),
    (jobs.invoice_schedule_expansion, rules.INVOICE_SCHEDULE_SQL),
    (jobs.repayment_schedule_expansion, rules.REPAYMENT_SCHEDULE_SQL),
    (jobs.daily_product_activity, reports.DAILY_PRODUCT_ACTIVITY_SQL),
    (jobs.feature_adoption_summary, reports.FEATURE_ADOPTION_SUMMARY_SQL),
    (jobs.payment_failure_by_method, reports.PAYMENT_FAILURE_BY_METHOD_SQL),
    (jobs.loan_portfolio_by_status, reports.LOAN_PORTFOLIO_BY_STATUS_SQL),
    (jobs.card_dormancy_report, reports.CARD_DORMANCY_REPORT_SQL),
    (jobs.support_backlog_by_severity, reports.SUPPORT_BACKLOG_BY_SEVERITY_SQL),
    (jobs.repayment_arrears_aging, reports.REPAYMENT_ARREARS_AGING_SQL),
    (jobs.nps_monthly_trend, reports.NPS_MONTHLY_TREND_SQL),
    (jobs.duplicate_account_customers, reports.DUPLICATE_ACCOUNT_CUSTOMERS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_independent_sql(spark, data_root, folder, job, sql):
    source = os.path.join(data_root, folder)
    df = job(spark, source)
    expected = duck_views(source).sql(sql)
    assert df.columns == expected.columns
    assert bag(df.collect()) == bag(expected.fetchall())


STAGING_CASES = sorted(staging.STAGING_SQL)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("view", STAGING_CASES)
def test_staging_view_matches_independent_sql(spark, data_root, folder, view):
    source = os.path.join(data_root, folder)
    df = jobs.Sources(spark, source).staged(view)
    expected = duck_views(source).sql(staging.STAGING_SQL[view])
    assert df.columns == expected.columns
    assert bag(df.collect()) == bag(expected.fetchall())


def test_session_ingest_matches_independent_sql(spark, data_root):
    from pulseboard.streaming import session_stream
    source = os.path.join(data_root, "odd")
    df = session_stream.session_stream_ingest(spark, source)
    expected = duck_views(source).sql(session_stream.SESSION_STREAM_INGEST_SQL)
    assert bag(df.collect()) == bag(expected.fetchall())
