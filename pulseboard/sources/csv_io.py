"""Headed CSV export and ingest with declared schemas.

CSV is the exchange format of the source systems.  Ingest reads every field
as text and casts by column *name* (not position), so a file whose columns
come in another order still lands in the right columns, also where the files
of one delivery differ; bad values fail the job (``FAILFAST`` plus ANSI casts).
"""

from __future__ import annotations

from collections import defaultdict
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pulseboard.runtime import first_line, list_files, run_concurrently

CSV_OPTIONS = {"header": "true", "escape": '"', "quote": '"', "encoding": "UTF-8", "multiLine": "true",
               "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
               "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"}


def csv_export(df: DataFrame, path: str, mode: str = "errorifexists") -> str:
    """Write ``df`` as a headed CSV folder (one file per partition)."""
    df.write.mode(mode).options(**CSV_OPTIONS).csv(path)
    return path


def files_by_header(spark: SparkSession, path: str) -> list[list[str]]:
    """The files of a CSV folder, those with the same header together.  Empty files,
    which have no header, are left out."""
    files = list_files(spark, path)
    headers = run_concurrently([lambda f=f: first_line(spark, f) for f in files], max_workers=16)
    found = defaultdict(list)
    for header, file in zip(headers, files):
        if header.strip("\ufeff\r "):
            found[header.strip("\ufeff\r ")].append(file)
    return list(found.values())


def csv_ingest(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a headed CSV file or folder and cast each declared column by name.

    Each file is read by its own header, so the files of a folder may order their
    columns differently; a column that a file lacks is NULL there.  Fields are read as
    text first; an empty field reads as NULL.  Text may hold line breaks inside quotes,
    so a file is not split: write many moderate ones.
    """
    parts = [_read_alike(spark, files, schema) for files in files_by_header(spark, path)]
    return reduce(DataFrame.unionByName, parts) if parts else spark.createDataFrame([], schema)


def _read_alike(spark: SparkSession, files: list[str], schema: T.StructType) -> DataFrame:
    """Read files that share a header."""
    reader = spark.read.options(**CSV_OPTIONS).option("mode", "FAILFAST")
    rows = reader.option("enforceSchema", "false").schema(reader.csv(files[0]).schema).csv(files)
    present = set(rows.columns)

    def declared(field: T.StructField):
        if field.name not in present:
            return F.lit(None).cast(field.dataType)
        text = F.col(f"`{field.name}`")
        if isinstance(field.dataType, T.BooleanType):
            text = F.lower(text)
        return text.cast(field.dataType)
    return rows.select(*[declared(f).alias(f.name) for f in schema.fields])


# The SaaS customer table as it reads back from CSV: empty text becomes NULL.
CSV_EXPORT_RELOAD_SQL = """
SELECT NULLIF(customer_id, '') AS customer_id, NULLIF(company_name, '') AS company_name, NULLIF(industry, '') AS industry,
  NULLIF(country, '') AS country, NULLIF(plan, '') AS plan, NULLIF(segment, '') AS segment, mrr, arr,
  NULLIF(email, '') AS email, NULLIF(customer_since, '') AS customer_since, is_churned,
  NULLIF(churned_at, '') AS churned_at, NULLIF(created_at, '') AS created_at,
  NULLIF(updated_at, '') AS updated_at, _loaded_at
FROM saas_customers
"""
