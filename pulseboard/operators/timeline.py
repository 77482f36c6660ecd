"""Each customer's history in time order, numbered without gaps.

Most customers' events are dealt over tasks by customer, and one shuffle serves to drop
repeated rows and to number the rest.  A customer with more events than a task should hold
is spread over many: such events are dealt by ranges of (customer, time, kind, id).  A task
numbers its own stretch of a customer; how many events the stretches before it hold, and
when the last of them was, comes from a small table with a row for each customer and stretch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pulseboard.functions.scoring import days_between, parse_timestamp
from pulseboard.runtime import cut_lineage

# table: kind of event, its id, when it happened (created_at where that is not known)
EVENTS = {
    "product_sessions": ("session", "session_id", "session_date"),
    "feature_usage": ("feature_use", "usage_id", "usage_date"),
    "support_tickets": ("ticket", "ticket_id", "created_at"),
    "saas_invoices": ("invoice", "invoice_id", "invoice_date"),
    "payments": ("payment", "payment_id", "paid_at"),
    "nps_responses": ("nps", "response_id", "submitted_at"),
}
ORDER = ("event_at", "event_type", "event_id")
ROWS_PER_TASK = 500_000


def tasks_for(rows: DataFrame, n: int | None = None) -> int:
    """Tasks among which ``rows`` are dealt, so that none holds more when there are more rows.
    They are counted unless their number ``n`` is known."""
    n = rows.count() if n is None else n
    return max(-(-n // ROWS_PER_TASK), rows.sparkSession.sparkContext.defaultParallelism)


def content(rows: DataFrame) -> Column:
    """A hash that tells rows apart which differ in any column."""
    return F.xxhash64(*rows.columns, *[F.isnull(c) for c in rows.columns])


def once(rows: DataFrame, *columns, by: tuple[str, ...] = (), tasks: int | None = None) -> DataFrame:
    """``columns`` of all rows, exact repeats (in every column of ``rows``) once.

    Rows are dealt over tasks by content.  With ``by`` they are dealt by the first of these
    columns and sorted by all of them, for a caller that needs them so; repeats are then neighbours.
    """
    found = rows.select(*columns, content(rows).alias("_content"))
    tasks = tasks or tasks_for(rows)
    if not by:
        return found.repartition(tasks, "_content").distinct().drop("_content")
    before = F.lag("_content").over(Window.partitionBy(*by).orderBy("_content"))
    return (found.repartition(tasks, by[0]).withColumn("_before", before)
            .where("_before IS NULL OR _before <> _content").drop("_content", "_before"))


def events(raw: dict[str, DataFrame]) -> DataFrame:
    """(customer_id, event_at, event_type, event_id, content) of all rows of the six tables.
    Exact repeats are equal in all five."""
    parts = [raw[table].select("customer_id", F.coalesce(parse_timestamp(at), parse_timestamp("created_at")).alias("event_at"),
                               F.lit(kind).alias("event_type"), F.col(key).alias("event_id"), content(raw[table]).alias("content"))
             for table, (kind, key, at) in EVENTS.items()]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def numbered_events(happened: DataFrame) -> DataFrame:
    """Number each customer's events from 1 and count the days since the one before.

    Rows that are equal in every column are one event; rows without a customer are left out.
    """
    happened = happened.where("customer_id IS NOT NULL")
    # At most one customer for every ROWS_PER_TASK rows is busy, so their list stays short.
    busy = F.collect_list(F.when(F.col("n") > ROWS_PER_TASK, F.col("customer_id")))
    total, busy = happened.groupBy("customer_id").agg(F.count("*").alias("n")).agg(F.coalesce(F.sum("n"), F.lit(0)), busy).first()
    tasks = tasks_for(happened, total)
    if not busy:
        return numbered_by_customer(happened, tasks)
    is_busy = F.col("customer_id").isin(busy)
    return numbered_by_customer(happened.where(~is_busy), tasks).unionByName(numbered_by_stretch(happened.where(is_busy), tasks))


def numbered_by_customer(happened: DataFrame, tasks: int) -> DataFrame:
    """Number the events of customers that each fit in a task."""
    own = Window.partitionBy("customer_id").orderBy(*ORDER)
    return (once(happened, "customer_id", *ORDER, by=("customer_id", *ORDER), tasks=tasks)
            .select("customer_id", F.row_number().over(own).cast("long").alias("event_number"), *ORDER,
                    days_between("event_at", F.lag("event_at").over(own)).alias("days_since_previous")))


def numbered_by_stretch(happened: DataFrame, tasks: int) -> DataFrame:
    """Number the events of customers that are spread over several tasks."""
    happened = cut_lineage(once(happened, "customer_id", *ORDER, tasks=tasks), "events")
    tasks = tasks_for(happened)
    dealt = cut_lineage(happened.repartitionByRange(tasks, "customer_id", *ORDER).withColumn("stretch", F.spark_partition_id()), "timeline")
    earlier = Window.partitionBy("customer_id").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    before = (dealt.groupBy("customer_id", "stretch").agg(F.count("*").alias("n"), F.max("event_at").alias("last"))
              .select("customer_id", "stretch", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("ahead"), F.max("last").over(earlier).alias("last")))
    own = Window.partitionBy("customer_id", "stretch").orderBy(*ORDER)
    previous = F.coalesce(F.lag("event_at").over(own), F.col("last"))
    return (dealt.repartition(tasks, "customer_id", "stretch").join(before, ["customer_id", "stretch"])
            .select("customer_id", (F.row_number().over(own) + F.col("ahead")).alias("event_number"), *ORDER,
                    days_between("event_at", previous).alias("days_since_previous")))


CUSTOMER_EVENT_TIMELINE_SQL = """
WITH e AS (""" + " UNION ALL ".join(
    f"SELECT customer_id, CAST(coalesce({at}, created_at) AS TIMESTAMP) AS event_at, '{kind}' AS event_type, {key} AS event_id "
    f"FROM (SELECT DISTINCT * FROM {table})" for table, (kind, key, at) in EVENTS.items()) + """)
SELECT customer_id, row_number() OVER w AS event_number, event_at, event_type, event_id,
  CAST(date_diff('day', CAST(lag(event_at) OVER w AS DATE), CAST(event_at AS DATE)) AS INTEGER) AS days_since_previous
FROM e WINDOW w AS (PARTITION BY customer_id ORDER BY event_at, event_type, event_id)
"""
