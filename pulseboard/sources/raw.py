"""Read source extracts and raw tables with their declared schemas.

A source folder holds one Parquet dataset per table (``<name>.parquet``).
Reading always applies the declared schema, so a file that drifted from it
fails loudly instead of changing a model's types.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pulseboard.schemas import RAW_SCHEMAS


def source_path(source_dir: str, table: str) -> str:
    return f"{source_dir.rstrip('/')}/{table}.parquet"


class SchemaDrift(ValueError):
    """A file lacks a declared column or holds it with another type."""


def read_declared(spark: SparkSession, path: str, table: str) -> DataFrame:
    """A table's Parquet files with its declared columns.

    Only file footers are read to compare schemas.  Columns that the files have
    beyond the declared ones are left out; a missing or retyped column raises
    :class:`SchemaDrift`, since Spark would read it as NULL or fail later on.
    """
    plain = (lambda t: t.simpleString().replace("timestamp_ntz", "timestamp"))
    there = {f.name: plain(f.dataType) for f in spark.read.parquet(path).schema}
    wrong = [f"{f.name}: {plain(f.dataType)} expected, {there.get(f.name, 'no such column')} found"
             for f in RAW_SCHEMAS[table] if there.get(f.name) != plain(f.dataType)]
    if wrong:
        raise SchemaDrift(f"{path}: " + "; ".join(wrong))
    return spark.read.schema(RAW_SCHEMAS[table]).parquet(path)


def read_source(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    """One source table by name, with its declared column names and types."""
    return read_declared(spark, source_path(source_dir, table), table)


def read_as_stored(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    """One source table with the columns and types its files have."""
    return spark.read.parquet(source_path(source_dir, table))
