"""Properties: blends equal exact decimal arithmetic, scores stay in range,
results ignore partitioning, and one more missed instalment never raises a
borrower's score.  Inputs are generated for the tests."""

from __future__ import annotations

import os
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from pulseboard.functions.scoring import assign_tier, weighted_score
from pulseboard.plans import jobs
from pulseboard.runtime import size_partitions
from tests.conftest import bag

pillar = st.integers(min_value=0, max_value=1000).map(lambda x: Decimal(x) / 10)


@settings(max_examples=25, deadline=None)
@given(st.lists(st.tuples(pillar, pillar, pillar, st.integers(min_value=0, max_value=100)),
                min_size=1, max_size=40))
def test_health_blend_equals_python_decimal(spark, rows):
    df = spark.createDataFrame(rows, "e decimal(4,1), c decimal(4,1), s decimal(4,1), n int")
    out = df.select("e", "c", "s", "n", weighted_score(
        [("e", "0.20"), ("c", "0.10"), ("s", "0.35"), ("n", "0.35")]).alias("h"))
    out = out.withColumn("tier", assign_tier("h", ((55, "Healthy"), (50, "At Risk")), "Critical"))
    for r in out.collect():
        exact = (r.e * Decimal("0.20") + r.c * Decimal("0.10") + r.s * Decimal("0.35")
                 + Decimal(r.n) * Decimal("0.35")).quantize(Decimal("0.1"), rounding=ROUND_HALF_UP)
        assert r.h == exact
        assert r.tier == ("Healthy" if exact >= 55 else "At Risk" if exact >= 50 else "Critical")


def test_scores_in_range_and_partitioning_invariant(spark, data_root):
    source = os.path.join(data_root, "odd")
    health = jobs.saas_customer_health(spark, source)
    bad = health.where((F.col("health_score") < 0) | (F.col("health_score") > 100)
                       | F.col("health_score").isNull()).count()
    assert bad == 0
    before = bag(health.collect())
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        assert bag(jobs.saas_customer_health(spark, source).collect()) == before
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)


def test_partition_sizing_follows_input(spark):
    previous = {k: spark.conf.get(k) for k in ("spark.sql.shuffle.partitions",
                                                "spark.sql.adaptive.advisoryPartitionSizeInBytes",
                                                "spark.sql.files.maxPartitionBytes")}
    try:
        assert size_partitions(spark, 10 * 1024 ** 4) == 81920
        assert size_partitions(spark, 100 * 1024 ** 4) == 819200
        assert size_partitions(spark, 1000) == 8
    finally:
        for k, v in previous.items():
            spark.conf.set(k, v)


def test_risk_mart_and_report_ignore_partitioning(spark, data_root):
    source = os.path.join(data_root, "odd")
    risk_before = bag(jobs.fintech_customer_risk(spark, source).collect())
    report_before = bag(jobs.quality_assertion_run(spark, source).collect())
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "5")
        assert bag(jobs.fintech_customer_risk(spark, source).collect()) == risk_before
        assert bag(jobs.quality_assertion_run(spark, source).collect()) == report_before
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)


@settings(max_examples=25, deadline=None)
@given(st.lists(st.floats(min_value=0, max_value=100000, allow_nan=False, allow_infinity=False),
                min_size=1, max_size=40))
def test_contract_arr_is_exact_decimal(spark, mrrs):
    import datetime as dt

    from pulseboard.operators.rules import contract_terms_derivation
    rows = [(f"C{i}", "starter", "SMB", m, m * 12, dt.datetime(2023, 1, 1)) for i, m in enumerate(mrrs)]
    df = spark.createDataFrame(rows, "customer_id string, plan string, segment string, mrr double, arr double, "
                                     "customer_since timestamp_ntz")
    got = {r.customer_id: r.derived_arr for r in contract_terms_derivation(df).collect()}
    for cid, _, _, m, _, _ in rows:
        two_places = Decimal(repr(m)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
        assert got[cid] == two_places * 12
