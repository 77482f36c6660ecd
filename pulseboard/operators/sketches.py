"""Approximate summaries with stated error bounds.

Quantiles use Spark's Greenwald-Khanna sketch (``percentile_approx``) with an
accuracy chosen from the allowed rank error, and distinct counts use
HyperLogLog++ (``approx_count_distinct``); both merge partial sketches from
every task, so memory per group stays fixed however large the group is.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_QUANTILES = (0.10, 0.25, 0.50, 0.75, 0.90)


def grouped_quantiles(df: DataFrame, group: str, value: str,
                      quantiles: Sequence[float] = DEFAULT_QUANTILES,
                      rank_error: float = 0.01) -> DataFrame:
    """Approximate quantiles of ``value`` per group; the rank error of each
    estimate stays within ``rank_error * n``.  NULL values are skipped; a
    NULL group is its own row."""
    accuracy = max(100, int(math.ceil(1.0 / rank_error)) * 10)
    v = F.col(value).cast("double")
    agg = (df.where(F.col(value).isNotNull()).groupBy(group)
           .agg(F.count("*").alias("rows"),
                F.percentile_approx(v, list(quantiles), accuracy).alias("_q")))
    names = [f"p{int(round(q * 100))}" for q in quantiles]
    return agg.select(group, "rows", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])


def daily_active_customers(sessions: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct customers and exact session rows per session day."""
    return (sessions.where(F.col("session_date").isNotNull())
            .groupBy(F.to_date("session_date").alias("session_day"))
            .agg(F.approx_count_distinct("customer_id", rsd).alias("active_customers"),
                 F.count("*").alias("sessions")))


def heavy_hitters(df: DataFrame, key: str, min_share: float = 0.01,
                  count_name: str = "est_sessions") -> DataFrame:
    """Keys holding at least ``min_share`` of all rows, with their row counts.

    The total is one scalar aggregate; the per-key counts are a grouped count
    whose map-side combine folds a hot key inside each task, so the result is
    exact at the cost of one extra scan.
    """
    total = df.count()
    threshold = int(math.ceil(min_share * total))
    return (df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count("*").alias(count_name))
            .where(F.col(count_name) >= F.lit(max(threshold, 1))))


SESSION_HEAVY_CUSTOMERS_SQL = """
SELECT customer_id, count(*) AS est_sessions FROM product_sessions
WHERE customer_id IS NOT NULL GROUP BY 1
HAVING count(*) >= 0.01 * (SELECT count(*) FROM product_sessions)
"""
