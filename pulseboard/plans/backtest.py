"""Back-test the health score: recompute it as of past month ends from only
the rows known then, and compare each tier with churn that came later.

A row is known at a month end when it was created by the end of that day;
customers that had already churned by then are left out.

All month ends are scored in one pass over each table: every row is tagged
with the month ends at which it was already known (at most one per month
end) and the ordinary pillar and mart code runs grouped by that run date,
with the date as a column instead of a literal.  Partial aggregation folds
the tagged rows per (run date, customer) inside each task, so each table is
read once instead of once per month end.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pulseboard.operators import saas
from pulseboard.plans.context import Sources

MONTH_ENDS = (dt.date(2023, 11, 30), dt.date(2023, 12, 31), dt.date(2024, 1, 31))


def _end_of(day: dt.date) -> Column:
    return F.lit((day + dt.timedelta(days=1)).isoformat() + " 00:00:00").cast("timestamp_ntz")


def tag_known(df: DataFrame, month_ends: Sequence[dt.date],
              extra: Callable[[dt.date], Column] | None = None,
              col: str = "created_at") -> DataFrame:
    """One copy of each row per month end at which it was known, as ``as_of``."""
    tags = [F.when((F.col(col) < _end_of(m)) & (F.lit(True) if extra is None else extra(m)),
                   F.lit(m.isoformat()).cast("date")) for m in month_ends]
    return df.withColumn("as_of", F.explode(F.filter(F.array(*tags), lambda x: x.isNotNull())))


def unresolved_after(tickets: DataFrame, end: Column) -> DataFrame:
    """Tickets as they stood at ``end``: what was resolved later has no resolution time yet."""
    hours = F.when(F.col("resolved_at") < end, F.col("resolution_hours"))
    return tickets.withColumn("resolution_hours", hours)


def health_by_month(src: Sources, month_ends: Sequence[dt.date] = MONTH_ENDS) -> DataFrame:
    """The health mart at every month end, in one pass; keyed by ``as_of``."""
    by = ("as_of",)
    as_of = F.col("as_of")
    still_customer = (lambda m: F.col("churned_at").isNull() | (F.col("churned_at") >= _end_of(m)))
    customers = tag_known(src.staged("stg_saas_customers"), month_ends, still_customer)
    eng = saas.saas_engagement(tag_known(src.staged("stg_saas_sessions"), month_ends),
                               tag_known(src.staged("stg_saas_feature_usage"), month_ends), as_of, by)
    com = saas.saas_commercial(tag_known(src.staged("stg_saas_accounts"), month_ends),
                               tag_known(src.staged("stg_saas_payments"), month_ends), as_of, by)
    tickets = unresolved_after(tag_known(src.staged("stg_saas_tickets"), month_ends),
                               F.date_add("as_of", 1).cast("timestamp_ntz"))
    sup = saas.saas_support(tickets, as_of, by=by)
    sen = saas.saas_sentiment(tag_known(src.staged("stg_saas_nps_responses"), month_ends), by)
    return saas.customer_health(customers, eng, com, sup, sen, by)


def health_as_of(src: Sources, day: dt.date) -> DataFrame:
    """The health mart as computed at the end of one ``day`` (one pass per day)."""
    end = _end_of(day)
    known = (lambda df: df.where(F.col("created_at") < end))
    customers = known(src.staged("stg_saas_customers")).where(
        F.col("churned_at").isNull() | (F.col("churned_at") >= end))
    eng = saas.saas_engagement(known(src.staged("stg_saas_sessions")),
                               known(src.staged("stg_saas_feature_usage")), day)
    com = saas.saas_commercial(known(src.staged("stg_saas_accounts")), known(src.staged("stg_saas_payments")), day)
    sup = saas.saas_support(unresolved_after(known(src.staged("stg_saas_tickets")), end), day)
    sen = saas.saas_sentiment(known(src.staged("stg_saas_nps_responses")))
    return saas.customer_health(customers, eng, com, sup, sen)


def backtest(src: Sources, month_ends: Sequence[dt.date] = MONTH_ENDS) -> DataFrame:
    """``(as_of, health_tier, customers, churned_later, churn_rate)`` per month end and tier."""
    mart = health_by_month(src, month_ends)
    later = ((F.col("is_churned") == F.lit(True))
             & (F.col("churned_at") >= F.date_add("as_of", 1).cast("timestamp_ntz")))
    return (mart.groupBy("as_of", "health_tier")
            .agg(F.count("*").alias("customers"), F.count_if(later).alias("churned_later"))
            .withColumn("churn_rate", F.col("churned_later") / F.col("customers")))


def health_backtest_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    return backtest(Sources(spark, source_dir))


def tier_migration(src: Sources, month_ends: Sequence[dt.date] = MONTH_ENDS) -> DataFrame:
    """Customers moving between health tiers from one month end to the next.

    Each customer is placed by its lowest-scoring mart row at each month end
    (a customer with two accounts is as healthy as its weaker contract).
    Consecutive month ends are paired with ``lag`` over the customer's own
    few rows (one per month end), so no partition grows with the data.
    """
    mart = health_by_month(src, month_ends)
    worst = (mart.groupBy("as_of", "customer_id")
             .agg(F.min(F.struct("health_score", "health_tier")).alias("_w"))
             .select("as_of", "customer_id", F.col("_w.health_tier").alias("tier")))
    w = Window.partitionBy("customer_id").orderBy("as_of")
    steps = worst.select(F.lag("as_of").over(w).alias("from_as_of"), F.col("as_of").alias("to_as_of"),
                         F.lag("tier").over(w).alias("from_tier"), F.col("tier").alias("to_tier"))
    ends = sorted(month_ends)
    previous = None
    for before, after in zip(ends, ends[1:]):
        cond = F.col("to_as_of") == F.lit(after.isoformat()).cast("date")
        value = F.lit(before.isoformat()).cast("date")
        previous = F.when(cond, value) if previous is None else previous.when(cond, value)
    consecutive = F.col("from_as_of") == previous if previous is not None else F.lit(False)
    return (steps.where(consecutive)
            .groupBy("from_as_of", "to_as_of", "from_tier", "to_tier")
            .agg(F.count("*").alias("customers")))


def health_tier_migration(spark: SparkSession, source_dir: str) -> DataFrame:
    """Tier moves between consecutive month ends, with customer counts."""
    return tier_migration(Sources(spark, source_dir))
