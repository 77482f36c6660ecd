"""Publishing and catalog jobs on the sf0.01 tables: exact round trips,
counts that match the sources, and idempotent reruns."""

from __future__ import annotations

import datetime as dt

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from pulseboard.plans import jobs
from pulseboard.schemas import NAMESPACES, RAW_SCHEMAS, SOURCE_TABLES
from tests.conftest import bag


def test_csv_export_reload_equals_source(spark, sf001):
    back = jobs.csv_export_reload(spark, sf001)
    raw = jobs.Sources(spark, sf001).raw("saas_customers")
    text = [f.name for f in RAW_SCHEMAS["saas_customers"].fields if f.dataType.simpleString() == "string"]
    expected = raw.select(*[F.when(F.col(c) == "", None).otherwise(F.col(c)).alias(c) if c in text else F.col(c)
                            for c in raw.columns])
    assert back.columns == raw.columns
    assert bag(back.collect()) == bag(expected.collect())


def test_column_inventory_lists_every_raw_column(spark, sf001):
    rows = jobs.column_inventory(spark, sf001).collect()
    expected = {(NAMESPACES[t], t, c) for t in SOURCE_TABLES
                for c in pq.ParquetFile(f"{sf001}/{t}.parquet").schema_arrow.names}
    assert {(r.schema_name, r.table_name, r.column_name) for r in rows} == expected
    assert {r.data_type for r in rows} <= {"string", "double", "bigint", "boolean", "timestamp_ntz"}
    assert {r.is_nullable for r in rows} == {"YES"}


def test_schema_history_job_is_idempotent(spark, sf001):
    first = jobs.schema_drift_snapshot(spark, sf001).collect()
    second = jobs.schema_drift_snapshot(spark, sf001).collect()
    assert bag(first) == bag(second) and len(first) == 125
    assert all(r.valid_to is None for r in first)
    assert {r.valid_from.replace(tzinfo=None) for r in first} == {dt.datetime(2024, 1, 31, 12, 0)}


def test_raw_load_and_catalog_counts(spark, sf001):
    loaded = {r.table_name: r.rows_loaded for r in jobs.raw_source_load(spark, sf001).collect()}
    expected = {t: pq.ParquetFile(f"{sf001}/{t}.parquet").metadata.num_rows for t in SOURCE_TABLES}
    assert loaded == expected
    counted = {(r.schema_name, r.table_name): r.row_count for r in jobs.catalog_row_counts(spark, sf001).collect()}
    # A nightly run in the same session has registered the optional tables as well.
    others = {(ns, t.name): spark.table(f"{ns}.{t.name}").count() for ns in {NAMESPACES[t] for t in SOURCE_TABLES}
              for t in spark.catalog.listTables(ns) if not t.isTemporary and t.name not in SOURCE_TABLES}
    assert counted == {(NAMESPACES[t], t): n for t, n in expected.items()} | others


def test_monitor_tables_replace_on_rerun(spark, sf001):
    a = jobs.row_count_monitor(spark, sf001).collect()
    b = jobs.row_count_monitor(spark, sf001).collect()
    assert bag(a) == bag(b) and len(a) == 12
    rates = jobs.null_rate_monitor(spark, sf001).collect()
    assert len(rates) == 6 and all(r.total_rows > 0 for r in rates)
