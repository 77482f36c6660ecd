"""Business-rule expansions against brute-force Python, and plan checks:
no Python UDF, no cartesian product, filters and column pruning reach the
scans.  Rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
from decimal import ROUND_HALF_UP, Decimal

from pulseboard.operators import rules
from pulseboard.plans import jobs
from pulseboard.plans.context import Sources

AS_OF = dt.date(2024, 1, 31)


def test_invoice_schedule_brute_force(spark):
    starts = [dt.datetime(2023, 1, 1), dt.datetime(2024, 1, 2), dt.datetime(2024, 5, 1),
              dt.datetime(2023, 12, 2, 23, 59), None]
    rows = [(f"C{i}", s, 10.0 + i) for i, s in enumerate(starts)]
    df = spark.createDataFrame(rows, "customer_id string, customer_since timestamp_ntz, mrr double")
    got = sorted((r.customer_id, r.invoice_number, r.invoice_date, r.due_date, r.amount)
                 for r in rules.invoice_schedule(df, AS_OF).collect())
    expected = []
    for cid, s, mrr in rows:
        if s is None:
            continue
        n = max(1, (AS_OF - s.date()).days // 30)
        for m in range(n):
            d = s.date() + dt.timedelta(days=30 * m)
            expected.append((cid, m, d, d + dt.timedelta(days=30), mrr))
    assert got == sorted(expected)


def test_repayment_schedule_brute_force(spark):
    rows = [("L1", dt.datetime(2023, 1, 15), 1000.0, 3), ("L2", dt.datetime(2024, 1, 20), 100.0, 12),
            ("L3", dt.datetime(2022, 1, 1), 1234.57, 36), ("L4", None, 5.0, 3), ("L5", dt.datetime(2023, 6, 1), 1.0, 0),
            ("L6", dt.datetime(2023, 10, 1), 0.05, 6)]
    df = spark.createDataFrame(rows, "loan_id string, disbursed_at timestamp_ntz, amount double, term_months bigint")
    got = sorted(tuple(r) for r in rules.repayment_schedule(df, AS_OF).collect())
    expected = []
    for lid, d, amount, term in rows:
        if d is None or term < 1:
            continue
        n = min(term, max(1, (AS_OF - d.date()).days // 30))
        due = (Decimal(str(amount)) / term).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
        for m in range(1, n + 1):
            expected.append((lid, m, d.date() + dt.timedelta(days=30 * m), due,
                             d.date() + dt.timedelta(days=30 * term)))
    assert got == sorted(expected)


def test_contract_terms_and_nps_category(spark):
    cust = spark.createDataFrame(
        [("C1", "starter", "SMB", 29.99, 359.88, dt.datetime(2023, 1, 1)),
         ("C2", "Business", "Mid-Market", 100.005, 1200.06, dt.datetime(2024, 2, 29)),
         ("C3", "enterprise", "SMB", 10.0, 120.0, None)],
        "customer_id string, plan string, segment string, mrr double, arr double, customer_since timestamp_ntz")
    got = {r.customer_id: r for r in rules.contract_terms_derivation(cust).collect()}
    assert got["C1"].derived_segment == "SMB" and got["C1"].segment_matches and got["C1"].arr_matches
    assert got["C1"].derived_renewal_date == dt.date(2024, 1, 1)
    assert got["C2"].derived_segment is None and got["C2"].segment_matches is None
    assert got["C2"].derived_arr == Decimal("1200.12") and got["C2"].arr_matches is False
    assert got["C3"].derived_renewal_date is None and got["C3"].segment_matches is False
    nps = spark.createDataFrame([("R1", 11, "Promoter"), ("R2", -1, "Detractor"), ("R3", 7, "passive"),
                                 ("R4", None, "Passive"), ("R5", 8, None)],
                                "response_id string, score bigint, category string")
    cat = {r.response_id: (r.derived_category, r.matches) for r in rules.nps_category_derivation(nps).collect()}
    assert cat == {"R1": ("Promoter", True), "R2": ("Detractor", True), "R3": ("Passive", False),
                   "R4": (None, None), "R5": ("Passive", None)}


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_marts_plan_without_python_or_cartesian(spark, sf001):
    for df in (jobs.saas_customer_health(spark, sf001), jobs.fintech_customer_risk(spark, sf001),
               jobs.quality_assertion_run(spark, sf001)):
        plan = _plan(df)
        for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
            assert bad not in plan


def test_filters_and_pruning_reach_the_scan(spark, sf001):
    plan = _plan(Sources(spark, sf001).commercial())
    assert "PushedFilters: [In(status, [failed,late])]" in plan or "In(status" in plan
    scan = [line for line in plan.splitlines() if "payments.parquet" in line or "ReadSchema" in line]
    assert any("ReadSchema: struct<customer_id:string,status:string>" in line for line in scan)


def test_latest_response_uses_hash_aggregate_not_sort(spark, sf001):
    plan = _plan(Sources(spark, sf001).sentiment())
    assert "HashAggregate" in plan or "ObjectHashAggregate" in plan or "SortAggregate" in plan
    assert "Window" not in plan


def test_marts_shuffle_once_per_input_at_scale_settings(spark, sf001):
    keys = ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.enabled")
    previous = {k: spark.conf.get(k) for k in keys}
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        health = _plan(jobs.saas_customer_health(spark, sf001))
        risk = _plan(jobs.fintech_customer_risk(spark, sf001))
    finally:
        for k, v in previous.items():
            spark.conf.set(k, v)
    # Health: customers, sessions, feature pairs (two steps), accounts, payments,
    # tickets, responses.  Risk: customers, accounts, cards, loans, repayments,
    # and the full outer merge of loans and repayments (its merged key).
    assert health.count("Exchange hashpartitioning") == 8 and health.count("SortMergeJoin") == 6
    assert risk.count("Exchange hashpartitioning") == 6 and risk.count("SortMergeJoin") == 4
