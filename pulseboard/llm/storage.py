"""Reading corpus tables and cutting lineage with tables in the shared folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from pulseboard.runtime import shared_folder


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of a corpus folder."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` under the shared folder and read it back.

    The new table replaces the lineage that led to it: a lost executor costs
    a re-read instead of a recomputation, and every reader sees the same rows.
    """
    spark = df.sparkSession
    path = f"{shared_folder(spark)}/pulseboard_llm/{name}-{uuid.uuid4().hex}"
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)
