"""Streaming jobs must end where the batch models end; approximate
summaries must stay within their stated bounds (checked by brute force)."""

from __future__ import annotations

import datetime as dt
import math
import os
import uuid

from pyspark.sql import functions as F

from pulseboard.operators import sketches
from pulseboard.operators.staging import stage
from pulseboard.plans import jobs
from pulseboard.plans.context import Sources
from pulseboard.runtime import shared_folder
from pulseboard.streaming.common import batch_summaries, summarise_batches
from pulseboard.streaming.engagement_stream import refresh_engagement
from pulseboard.streaming.repayment_stream import refresh_repayment
from pulseboard.streaming.session_stream import ingest_sessions
from tests.conftest import bag


def _scratch(spark) -> str:
    return f"{shared_folder(spark)}/tests_stream_{uuid.uuid4().hex}"


def test_engagement_stream_equals_batch(spark, data_root):
    source = os.path.join(data_root, "odd")
    root = _scratch(spark)
    streamed = refresh_engagement(spark, source, root)
    assert bag(streamed.collect()) == bag(jobs.saas_engagement(spark, source).collect())
    # A rerun over the same checkpoint adds nothing.
    assert bag(refresh_engagement(spark, source, root).collect()) == bag(streamed.collect())


def test_repayment_stream_equals_batch(spark, data_root):
    source = os.path.join(data_root, "odd")
    streamed = refresh_repayment(spark, source, _scratch(spark))
    assert bag(streamed.collect()) == bag(jobs.fintech_repayment(spark, source).collect())


def test_session_ingest_drops_only_exact_repeats(spark, data_root):
    source = os.path.join(data_root, "odd")
    root = _scratch(spark)
    got = ingest_sessions(spark, source, f"{root}/out", f"{root}/ckpt")
    raw = Sources(spark, source).raw("product_sessions").distinct()
    expected = stage(raw, "stg_saas_sessions")
    assert bag(got.collect()) == bag(expected.collect())
    again = ingest_sessions(spark, source, f"{root}/out", f"{root}/ckpt")
    assert again.count() == got.count()


def test_quantiles_within_rank_error(spark, sf001):
    health = Sources(spark, sf001).health()
    est = {r.segment: r for r in sketches.grouped_quantiles(health, "segment", "health_score").collect()}
    values = {}
    for r in health.where(F.col("health_score").isNotNull()).select("segment", "health_score").collect():
        values.setdefault(r.segment, []).append(float(r.health_score))
    for seg, vals in values.items():
        vals.sort()
        n = len(vals)
        assert est[seg].rows == n
        for q, name in [(0.1, "p10"), (0.25, "p25"), (0.5, "p50"), (0.75, "p75"), (0.9, "p90")]:
            v = getattr(est[seg], name)
            positions = [i + 1 for i, x in enumerate(vals) if x == v]
            target = math.ceil(q * n)
            assert positions and min(abs(p - target) for p in positions) <= 0.01 * n + 1e-9


def test_daily_active_and_heavy_hitters(spark, sf001):
    sessions = Sources(spark, sf001).staged("stg_saas_sessions")
    exact = {r.d: r for r in sessions.where(F.col("session_date").isNotNull())
             .groupBy(F.to_date("session_date").alias("d"))
             .agg(F.countDistinct("customer_id").alias("n"), F.count("*").alias("s")).collect()}
    est = {r.session_day: r for r in sketches.daily_active_customers(sessions).collect()}
    assert set(est) == set(exact)
    for d, r in est.items():
        assert abs(r.active_customers - exact[d].n) <= 0.05 * exact[d].n and r.sessions == exact[d].s
    total = sessions.count()
    counts = {r.customer_id: r.n for r in sessions.where(F.col("customer_id").isNotNull())
              .groupBy("customer_id").agg(F.count("*").alias("n")).collect()}
    heavy = {r.customer_id: r.est_sessions for r in sketches.heavy_hitters(sessions, "customer_id").collect()}
    assert {c for c, n in counts.items() if n >= 0.01 * total} <= set(heavy)
    assert all(counts[c] >= 0.005 * total and abs(n - counts[c]) <= 0.001 * total for c, n in heavy.items())


def test_many_batches_a_resume_and_a_later_date(spark, data_root):
    from pulseboard.schemas import RAW_SCHEMAS
    odd = os.path.join(data_root, "odd")
    source, root = _scratch(spark), _scratch(spark)
    sessions = spark.read.schema(RAW_SCHEMAS["product_sessions"]).parquet(f"{odd}/product_sessions.parquet")
    usage = spark.read.schema(RAW_SCHEMAS["feature_usage"]).parquet(f"{odd}/feature_usage.parquet")
    first, later = sessions.randomSplit([0.6, 0.4], seed=3)
    first.repartition(3).write.parquet(f"{source}/product_sessions.parquet")
    usage.repartition(2).write.parquet(f"{source}/feature_usage.parquet")
    refresh_engagement(spark, source, root, batch_bytes=1)
    later.repartition(2).write.mode("append").parquet(f"{source}/product_sessions.parquet")
    resumed = refresh_engagement(spark, source, root, batch_bytes=1)
    assert len(os.listdir(f"{root}/session_days".replace("file:", ""))) >= 5
    assert bag(resumed.collect()) == bag(jobs.saas_engagement(spark, source).collect())
    # The same counts serve later run dates.
    march = dt.date(2024, 3, 15)
    assert bag(refresh_engagement(spark, source, root, march).collect()) == bag(Sources(spark, source, march).engagement().collect())


def test_a_replayed_batch_counts_once(spark):
    source, root = _scratch(spark), _scratch(spark)
    spark.range(7).coalesce(1).write.parquet(source)

    def count(batch):
        return batch.agg(F.count("*").alias("n"))

    def stopped(batch):
        # A stop made up for the test: the batch's summary is written, its end is not recorded.
        count(batch).write.parquet(f"{root}/counts/batch=0")
        raise RuntimeError("executor lost")

    for summarise in (stopped, count):
        query = summarise_batches(spark.readStream.schema("id long").parquet(source), summarise, root, "counts")
        try:
            query.awaitTermination()
        except Exception:
            assert summarise is stopped
    assert [r.n for r in batch_summaries(spark, root, "counts", "n long").collect()] == [7]
    assert batch_summaries(spark, root, "nothing_yet", "n long").isEmpty()
