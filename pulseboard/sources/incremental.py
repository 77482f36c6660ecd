"""Bring raw tables up to date with only the rows that arrived since the last load.

Each load appends its rows as one partition ``load=<id>`` of the raw table, and
then one row to the table of watermarks.  Readers take the partitions that the
watermarks name.  A load that stops midway has moved no watermark: its rows stay
unseen and the next load brings them again.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulseboard.runtime import new_run_id, path_exists, run_concurrently

WATERMARK = "load string, rows_added bigint, last_updated_at timestamp_ntz"
REPORT = "entity_name string, rows_before bigint, rows_added bigint, last_updated_at timestamp_ntz"


def watermarks(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """The completed loads of a table, one row each."""
    path = f"{folder}/watermarks/entity_name={table}"
    return spark.read.schema(WATERMARK).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], WATERMARK)


def loaded_rows(spark: SparkSession, folder: str, table: str) -> DataFrame | None:
    """All rows that completed loads brought, or None before the first."""
    loads = [r.load for r in watermarks(spark, folder, table).select("load").collect()]
    return spark.read.parquet(*[f"{folder}/{table}/load={load}" for load in loads]) if loads else None


def load_new_rows(spark: SparkSession, delivered: Mapping[str, DataFrame], folder: str) -> DataFrame:
    """Append each source's rows stamped later than its watermark; one row per source.

    All rows are new to a table without a watermark.  Values, load stamps and repeats
    stay as delivered.  One load at a time may run on a folder.
    """
    def load_one(table: str) -> tuple:
        before = watermarks(spark, folder, table).agg(F.sum("rows_added"), F.max("last_updated_at")).first()
        rows, mark = before[0] or 0, before[1]
        new = delivered[table] if mark is None else delivered[table].where(F.col("_loaded_at") > F.lit(mark))
        load = new_run_id()
        new.write.parquet(f"{folder}/{table}/load={load}")
        written = spark.read.schema(new.schema).parquet(f"{folder}/{table}/load={load}")
        added, newest = written.agg(F.count("*"), F.max("_loaded_at")).first()
        if added:
            (spark.createDataFrame([(load, added, newest)], WATERMARK).coalesce(1)
             .write.mode("append").parquet(f"{folder}/watermarks/entity_name={table}"))
        return table, rows, added, newest or mark

    return spark.createDataFrame(run_concurrently([lambda t=t: load_one(t) for t in delivered]), REPORT)
