"""The one-pass back-test equals recomputing the mart separately at each
month end from the rows known then (the brute-force way)."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from pulseboard.plans import backtest
from pulseboard.plans.context import Sources
from tests.conftest import bag


def test_one_pass_equals_per_month(spark, data_root):
    src = Sources(spark, os.path.join(data_root, "odd"))
    together = backtest.health_by_month(src)
    for day in backtest.MONTH_ENDS:
        one = together.where(F.col("as_of") == F.lit(day.isoformat()).cast("date")).drop("as_of")
        assert bag(one.collect()) == bag(backtest.health_as_of(src, day).collect())


def test_backtest_summary_counts(spark, sf001):
    rows = backtest.health_backtest_monthly(spark, sf001).collect()
    assert {r.as_of for r in rows} == set(backtest.MONTH_ENDS)
    assert all(0 <= r.churned_later <= r.customers for r in rows)


def test_tier_migration_brute_force(spark, sf001):
    src = Sources(spark, sf001)
    worst = {}
    for day in backtest.MONTH_ENDS:
        for r in backtest.health_as_of(src, day).select("customer_id", "health_score", "health_tier").collect():
            key = (day, r.customer_id)
            if key not in worst or (r.health_score, r.health_tier) < worst[key]:
                worst[key] = (r.health_score, r.health_tier)
    expected = {}
    for (day, cust), (_, tier) in worst.items():
        i = backtest.MONTH_ENDS.index(day)
        if i == 0 or (backtest.MONTH_ENDS[i - 1], cust) not in worst:
            continue
        prev_tier = worst[(backtest.MONTH_ENDS[i - 1], cust)][1]
        k = (backtest.MONTH_ENDS[i - 1], day, prev_tier, tier)
        expected[k] = expected.get(k, 0) + 1
    got = {(r.from_as_of, r.to_as_of, r.from_tier, r.to_tier): r.customers
           for r in backtest.health_tier_migration(spark, sf001).collect()}
    assert got == expected
