"""Load source extracts into raw tables.

Each source becomes a raw table holding exactly its rows plus one
``_loaded_at`` stamp for the whole load.  A table is replaced only once its
new rows are completely written (see :mod:`pulseboard.sources.tables`); a
missing source reports zero rows and leaves its raw table untouched.  A load
that stops midway and runs again ends in the same state: each table is
written under the run's id, and one that the run has already completed
is not written twice.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pulseboard.runtime import path_exists, run_concurrently
from pulseboard.schemas import NAMESPACES, RAW_SCHEMAS, SOURCE_TABLES
from pulseboard.sources.csv_io import csv_ingest
from pulseboard.sources.raw import read_declared, source_path
from pulseboard.sources.tables import expose, latest_version, publish, table_path


def load_stamp(df: DataFrame, now: dt.datetime) -> DataFrame:
    """Set ``_loaded_at`` to ``now`` on every row (replacing any stamp)."""
    cols = [c for c in df.columns if c != "_loaded_at"]
    stamp = F.lit(now.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")
    return df.select(*cols, stamp.alias("_loaded_at"))


def raw_table_path(lake: str, table: str) -> str:
    return table_path(lake, f"raw/{NAMESPACES[table]}", table)


def read_raw(spark: SparkSession, lake: str, table: str) -> DataFrame | None:
    version = latest_version(spark, raw_table_path(lake, table))
    return None if version is None else spark.read.schema(RAW_SCHEMAS[table]).parquet(version)


def register_namespaces(spark: SparkSession, lake: str, tables: Iterable[str]) -> None:
    """Expose the newest version of each raw table in the catalog as
    ``<namespace>.<table>`` (a view: dropping one never touches data)."""
    def register(table: str) -> None:
        version = latest_version(spark, raw_table_path(lake, table))
        if version is not None:
            expose(spark, f"{NAMESPACES[table]}.{table}", f"parquet.`{version}`")

    run_concurrently([lambda t=t: register(t) for t in tables])


def find_source(spark: SparkSession, source_dir: str, table: str):
    """A reader for a table's extract in ``source_dir``, or None if absent.

    ``<table>.parquet`` is read with the declared schema; otherwise a headed
    ``<table>.csv`` file or folder is read by column name and cast to the
    declared types (empty fields become NULL).
    """
    parquet = source_path(source_dir, table)
    if path_exists(spark, parquet):
        return lambda: read_declared(spark, parquet, table)
    csv = f"{source_dir.rstrip('/')}/{table}.csv"
    if path_exists(spark, csv):
        schema = T.StructType([f for f in RAW_SCHEMAS[table].fields if f.name != "_loaded_at"])
        return lambda: csv_ingest(spark, csv, schema)
    return None


def raw_source_load(spark: SparkSession, source_dir: str, lake: str, now: dt.datetime,
                    run_id: str, tables: Iterable[str] = SOURCE_TABLES,
                    source_reader=None) -> DataFrame:
    """Load every present source into its raw table; ``(table_name, rows_loaded)``.

    ``run_id`` names the versions this load writes; reusing it after a stop
    resumes the load without writing any table twice.
    """
    tables = list(tables)

    def load_one(table: str):
        if source_reader is not None:
            read = (lambda: source_reader(table))
        else:
            read = find_source(spark, source_dir, table)
            if read is None:
                return (table, 0)
        version = publish(load_stamp(read(), now), raw_table_path(lake, table), run_id)
        # Rows are counted from what was written (Parquet footers only).
        return (table, spark.read.parquet(version).count())

    report = run_concurrently([lambda t=t: load_one(t) for t in tables])
    register_namespaces(spark, lake, tables)
    schema = T.StructType([T.StructField("table_name", T.StringType(), True),
                           T.StructField("rows_loaded", T.LongType(), True)])
    return spark.createDataFrame(report, schema)


def catalog_row_counts(spark: SparkSession, namespaces: Iterable[str]) -> DataFrame:
    """Discover every table in the given catalog namespaces and count its rows."""
    parts = []
    for ns in sorted(set(namespaces)):
        if not spark.catalog.databaseExists(ns):
            continue
        for t in spark.catalog.listTables(ns):
            if t.isTemporary:
                continue
            parts.append(spark.table(f"{ns}.{t.name}").agg(F.count("*").alias("row_count"))
                         .select(F.lit(ns).alias("schema_name"), F.lit(t.name).alias("table_name"),
                                 "row_count"))
    if not parts:
        schema = "schema_name string, table_name string, row_count bigint"
        return spark.createDataFrame([], schema)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# Rows per source after a load, and per catalog table (DuckDB dialect).
RAW_SOURCE_LOAD_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, count(*) AS rows_loaded FROM {t}" for t in SOURCE_TABLES)
CATALOG_ROW_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{NAMESPACES[t]}' AS schema_name, '{t}' AS table_name, count(*) AS row_count FROM {t}"
    for t in SOURCE_TABLES)
