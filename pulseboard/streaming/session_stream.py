"""Append product sessions to the staged sessions table as they arrive.

Exact repeats (every raw column, load stamp included) are dropped by
streaming deduplication; no watermark is used because late rows must be
kept however late they are, so the dedup state holds the session id and a
64-bit content hash of each distinct row (in RocksDB, on disk).  The Parquet file sink commits each batch exactly
once through its metadata log, so a restart neither loses nor repeats rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulseboard.operators.staging import stage
from pulseboard.runtime import lake_root
from pulseboard.schemas import RAW_SCHEMAS
from pulseboard.streaming.common import read_stream, run_to_end, rocksdb_state


def staged_session_stream(raw_stream: DataFrame) -> DataFrame:
    """Deduplicate exact raw repeats, then project to the staging view."""
    columns = RAW_SCHEMAS["product_sessions"].fieldNames()
    # The hash skips NULLs, so where they are is hashed too.
    content = F.xxhash64(*columns, *[F.isnull(c) for c in columns])
    deduped = raw_stream.withColumn("_content", content).dropDuplicates(["session_id", "_content"])
    return stage(deduped, "stg_saas_sessions")


def ingest_sessions(spark: SparkSession, source_dir: str, target: str, checkpoint: str) -> DataFrame:
    """Run the ingest until the source is drained; returns the staged table."""
    with rocksdb_state(spark):
        out = staged_session_stream(read_stream(spark, source_dir, "product_sessions"))
        query = (out.writeStream.format("parquet").outputMode("append")
                 .option("checkpointLocation", checkpoint).trigger(availableNow=True).start(target))
        run_to_end(query)
    return spark.read.parquet(target)


def session_stream_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    lake = lake_root(spark, source_dir)
    return ingest_sessions(spark, source_dir, f"{lake}/stream/stg_saas_sessions",
                           f"{lake}/stream_checkpoints/stg_saas_sessions")


# Once all rows have arrived: the staged view over the distinct raw rows.
SESSION_STREAM_INGEST_SQL = """
SELECT session_id, customer_id, CAST(session_date AS TIMESTAMP) AS session_date, duration_mins, device,
  CAST(created_at AS TIMESTAMP) AS created_at
FROM (SELECT DISTINCT * FROM product_sessions)
"""
