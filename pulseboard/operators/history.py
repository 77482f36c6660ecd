"""Type-2 history (slowly changing dimension) of keyed metadata rows.

Used to track schema drift: the key is ``(schema_name, table_name,
column_name)`` and the checked columns are the type and nullability.  A new
key opens a version; a NULL-safe change in a checked column closes the open
version and opens another; an unchanged key writes nothing, so reruns are
idempotent.  A vanished key stays open unless ``close_missing`` is set.

Parquet tables cannot be merged in place, and the copy being read must not
be overwritten: each run writes the complete new history as a new version
of the history table (see :mod:`pulseboard.sources.tables`).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulseboard.sources.tables import publish, read_table

SCHEMA_KEY = ("schema_name", "table_name", "column_name")
SCHEMA_CHECKED = ("data_type", "is_nullable")


def _ts(now: dt.datetime):
    return F.lit(now.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp")


def scd2_snapshot(history: DataFrame | None, current: DataFrame, key: Sequence[str],
                  checked: Sequence[str], now: dt.datetime, close_missing: bool = False) -> DataFrame:
    """The history after applying ``current`` at time ``now``."""
    cols = list(key) + list(checked)
    cur = current.select(*cols)
    if history is None:
        return cur.select(*cols, _ts(now).alias("valid_from"),
                          F.lit(None).cast("timestamp").alias("valid_to"))
    closed = history.where(F.col("valid_to").isNotNull())
    open_ = history.where(F.col("valid_to").isNull())
    o = open_.alias("o")
    c = cur.alias("c")
    on = reduce(lambda a, b: a & b, [F.col(f"o.{k}") == F.col(f"c.{k}") for k in key])
    j = o.join(c, on, "full")
    in_open = F.col(f"o.{key[0]}").isNotNull()
    in_cur = F.col(f"c.{key[0]}").isNotNull()
    same = reduce(lambda a, b: a & b, [F.col(f"o.{k}").eqNullSafe(F.col(f"c.{k}")) for k in checked])
    changed = in_open & in_cur & ~same
    vanished = in_open & ~in_cur
    close_now = changed | (vanished if close_missing else F.lit(False))
    # Open rows carried forward (closed at now when changed or, optionally, vanished).
    kept = j.where(in_open).select(
        *[F.col(f"o.{x}").alias(x) for x in cols], F.col("o.valid_from").alias("valid_from"),
        F.when(close_now, _ts(now)).otherwise(F.lit(None).cast("timestamp")).alias("valid_to"))
    # New versions for new keys and changed keys.
    opened = j.where(in_cur & (~in_open | changed)).select(
        *[F.col(f"c.{x}").alias(x) for x in cols], _ts(now).alias("valid_from"),
        F.lit(None).cast("timestamp").alias("valid_to"))
    return closed.select(*cols, "valid_from", "valid_to").unionByName(kept).unionByName(opened)


def snapshot_run(spark: SparkSession, current: DataFrame, path: str, now: dt.datetime,
                 key: Sequence[str] = SCHEMA_KEY, checked: Sequence[str] = SCHEMA_CHECKED,
                 close_missing: bool = False) -> DataFrame:
    """Apply ``current`` to the history stored at ``path`` and publish the
    result as a new version; returns the new history.

    When nothing changed the stored history is returned as it is and no
    version is written.
    """
    history = read_table(spark, path)
    new = scd2_snapshot(history, current, key, checked, now, close_missing)
    if history is not None:
        cols = list(key) + list(checked) + ["valid_from", "valid_to"]
        delta = new.select(*cols).exceptAll(history.select(*cols))
        if delta.isEmpty():
            return history
    version = publish(new.coalesce(1), path)
    return spark.read.parquet(version)
