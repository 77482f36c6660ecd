"""Keep the engagement pillar current while sessions and feature use stream in.

Two streaming queries run side by side: one counts each batch's sessions per customer
and day (repeats counted), one lists its (customer, feature) pairs.  Daily counts serve any run date: the trailing windows are summed when
the pillar is scored, with the same code as the batch pillar, so both always agree.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pulseboard.operators import saas
from pulseboard.operators.staging import stage
from pulseboard.plans.context import AS_OF
from pulseboard.runtime import lake_root
from pulseboard.streaming.common import BATCH_BYTES, batch_summaries, read_stream, run_to_end, summarise_batches

SESSION_DAYS = "customer_id string, day date, last_session_date timestamp_ntz, sessions bigint"
FEATURE_PAIRS = "customer_id string, feature_name string"


def session_windows(days: DataFrame, as_of: dt.date) -> DataFrame:
    """Latest session and trailing 30/90-day counts per customer from daily counts."""
    def trailing(n: int) -> Column:
        recent = F.col("day") >= F.lit(as_of - dt.timedelta(days=n))
        return F.sum(F.when(recent, F.col("sessions")).otherwise(0))
    return days.groupBy("customer_id").agg(
        F.max("last_session_date").alias("last_session_date"),
        trailing(30).alias("sessions_30d"), trailing(90).alias("sessions_90d"))


def session_days(sessions: DataFrame) -> DataFrame:
    return (sessions.groupBy("customer_id", F.to_date("session_date").alias("day"))
            .agg(F.max("session_date").alias("last_session_date"), F.count("*").alias("sessions")))


def refresh_engagement(spark: SparkSession, source_dir: str, state_root: str,
                       as_of: dt.date = AS_OF, batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """Take in what has arrived since the last refresh and score the pillar as of a date."""
    sessions = stage(read_stream(spark, source_dir, "product_sessions", batch_bytes), "stg_saas_sessions")
    usage = stage(read_stream(spark, source_dir, "feature_usage", batch_bytes), "stg_saas_feature_usage")
    queries = [summarise_batches(sessions, session_days, state_root, "session_days"),
               summarise_batches(usage, saas.feature_pairs, state_root, "feature_pairs")]
    for query in queries:
        run_to_end(query)
    days = batch_summaries(spark, state_root, "session_days", SESSION_DAYS)
    pairs = batch_summaries(spark, state_root, "feature_pairs", FEATURE_PAIRS).distinct()
    return saas.engagement_scores(session_windows(days, as_of), pairs, as_of)


def engagement_stream_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    lake = lake_root(spark, source_dir)
    return refresh_engagement(spark, source_dir, f"{lake}/stream/engagement")
