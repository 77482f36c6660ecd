"""Load free-text sources from CSV deliveries."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulseboard.plans.context import NOW
from pulseboard.runtime import lake_root, new_run_id
from pulseboard.sources import loader

# raw table: its id and its free text
TEXTS = {"support_tickets": ("ticket_id", "subject"), "nps_responses": ("response_id", "comment")}


def load_texts(spark: SparkSession, delivery: str, now: dt.datetime = NOW) -> DataFrame:
    """Replace the raw ticket and survey tables with a delivery; one row per delivered row.

    ``delivery`` holds a headed CSV file or folder per table.  A table is replaced only
    once all of its files are read and written.
    """
    lake = lake_root(spark, delivery)
    loader.raw_source_load(spark, delivery, lake, now, new_run_id(), TEXTS)
    parts = [loader.read_raw(spark, lake, table).select(F.lit(table).alias("source"), F.col(key).alias("record_id"), "customer_id",
                                                        F.col(text).alias("body"), "created_at") for table, (key, text) in TEXTS.items()]
    return parts[0].unionByName(parts[1])
