"""Shared plumbing for the Structured Streaming jobs.

Sources are folders (or single files) of appended Parquet extracts read with
their declared schema.  Pillars are kept by sums that can be added up: each
micro-batch writes its own summary, and a reader adds the summaries of all
batches.  A batch that is replayed after a stop overwrites its own summary, so
nothing counts twice.
"""

from __future__ import annotations

from collections.abc import Callable
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming.query import StreamingQuery

from pulseboard.runtime import path_exists
from pulseboard.schemas import RAW_SCHEMAS
from pulseboard.sources.raw import source_path

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
BATCH_BYTES = 64 << 30  # a backlog of small files is few batches


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()


def read_stream(spark: SparkSession, source_dir: str, table: str, batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """Append stream over a source table's Parquet files, about ``batch_bytes`` a batch."""
    path = source_path(source_dir, table)
    if path_exists(spark, path) and not _is_dir(spark, path):
        # The file stream source lists a folder or a glob; a single extract
        # file is named through a one-file glob.
        path = f"{path[:-1]}[{path[-1]}]"
    return (spark.readStream.schema(RAW_SCHEMAS[table])
            .option("maxBytesPerTrigger", batch_bytes).parquet(path))


@contextmanager
def rocksdb_state(spark: SparkSession):
    """Run streaming queries with the RocksDB state store (state on local
    disk, not the JVM heap), restoring the session's previous choice after.
    Each query records its provider in its checkpoint, so a restart keeps it."""
    key = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(key, None)
    spark.conf.set(key, ROCKSDB)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, before)


def run_to_end(query) -> None:
    """Wait for an ``availableNow`` query and surface its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def summarise_batches(stream: DataFrame, summarise: Callable[[DataFrame], DataFrame], root: str, name: str) -> StreamingQuery:
    """Write the summary of each new batch to ``<root>/<name>/batch=<id>`` until the stream is drained."""
    def write(batch: DataFrame, batch_id: int) -> None:
        summarise(batch).write.mode("overwrite").parquet(f"{root}/{name}/batch={batch_id}")
    return (stream.writeStream.foreachBatch(write).option("checkpointLocation", f"{root}/_checkpoints/{name}")
            .trigger(availableNow=True).start())


def batch_summaries(spark: SparkSession, root: str, name: str, schema: str) -> DataFrame:
    """The summaries of all batches so far; a key has a row for each batch it was in."""
    path = f"{root}/{name}"
    return spark.read.schema(schema).parquet(path).drop("batch") if path_exists(spark, path) else spark.createDataFrame([], schema)
