"""Published tables: plain Parquet folders, one for each run, behind catalog views.

A run writes its rows to ``<table>/run=<run id>``.  Spark's committer leaves
``_SUCCESS`` in a folder once all rows are there, and only such folders are read.
The table's catalog name is a view of the newest one, so replacing a table is one
statement and readers never find it missing, empty or half written.  Old folders
stay until the storage's own retention rules remove them.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from pulseboard.runtime import list_dirs, modified_at, new_run_id, path_exists


def table_path(root: str, layer: str, name: str) -> str:
    return f"{root.rstrip('/')}/{layer}/{name}"


def completed_version(spark: SparkSession, path: str, run_id: str) -> str | None:
    """The folder of a run that has written all its rows, or None."""
    target = f"{path}/run={run_id}"
    return target if path_exists(spark, f"{target}/_SUCCESS") else None


def latest_version(spark: SparkSession, path: str) -> str | None:
    """The folder that was completed last, or None."""
    runs = [f"{path}/{name}" for name in list_dirs(spark, path)]
    completed = [(at, run) for run in runs if (at := modified_at(spark, f"{run}/_SUCCESS")) is not None]
    return max(completed)[1] if completed else None


def publish(df: DataFrame, path: str, run_id: str | None = None) -> str:
    """Write ``df`` as the run's rows and return their folder.

    A run that has completed the table does not write it again; what a stopped
    attempt of the same run left is overwritten.
    """
    run_id = run_id or new_run_id()
    done = completed_version(df.sparkSession, path, run_id)
    if done is None:
        df.write.mode("overwrite").parquet(f"{path}/run={run_id}")
    return done or f"{path}/run={run_id}"


def expose(spark: SparkSession, table: str, rows: str) -> None:
    """Let the catalog name ``table`` show ``rows``, a table name or a quoted file source."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {table.split('.')[0]}")
    spark.sql(f"CREATE OR REPLACE VIEW {table} AS SELECT * FROM {rows}")


def publish_bucketed(df: DataFrame, path: str, table: str, key: str, buckets: int, run_id: str) -> DataFrame:
    """Publish ``df`` bucketed and sorted by ``key`` and show it as ``table``.

    Joins between tables bucketed alike read them without a shuffle.  Rows are
    partitioned by bucket first, so each task writes one file.  Bucketing is known to
    the catalog alone, so each run's folder is an external table named after it.
    """
    spark, folder = df.sparkSession, f"{path}/run={run_id}"
    rows = f"{table}__{hashlib.sha1(folder.encode()).hexdigest()[:16]}"
    columns = ", ".join(f"`{name}` {kind}" for name, kind in df.dtypes)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {table.split('.')[0]}")
    spark.sql(f"CREATE TABLE IF NOT EXISTS {rows} ({columns}) USING parquet "
              f"CLUSTERED BY ({key}) SORTED BY ({key}) INTO {buckets} BUCKETS LOCATION '{folder}'")
    if completed_version(spark, path, run_id) is None:
        df.repartition(buckets, key).write.insertInto(rows, overwrite=True)
    expose(spark, table, rows)
    return spark.table(rows)


def read_table(spark: SparkSession, path: str) -> DataFrame | None:
    """The rows completed last, or None if there are none."""
    version = latest_version(spark, path)
    return None if version is None else spark.read.parquet(version)


def replace_table(spark: SparkSession, df: DataFrame, path: str, run_id: str | None = None) -> DataFrame:
    """Publish ``df`` and return a frame over the written rows (which cuts its lineage)."""
    return spark.read.parquet(publish(df, path, run_id))


def materialize(spark: SparkSession, df: DataFrame, lake: str, layer: str, name: str,
                run_id: str | None = None) -> DataFrame:
    """Publish a model the way its layer is consumed.

    ``staging`` models stay views (a typed projection costs nothing to keep lazy);
    those of other layers are written and shown as ``<layer>.<name>``.
    """
    if layer == "staging":
        df.createOrReplaceTempView(name)
        return spark.table(name)
    expose(spark, f"{layer}.{name}", f"parquet.`{publish(df, table_path(lake, layer, name), run_id)}`")
    return spark.table(f"{layer}.{name}")
