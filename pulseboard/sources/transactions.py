"""Ingest a payment transaction log into the typed transaction table.

The log arrives with the payment simulator's column names (``step, type,
amount, nameOrig, oldbalanceOrg, newbalanceOrig, nameDest, oldbalanceDest,
newbalanceDest, isFraud, isFlaggedFraud``).  The rows, or the first ``n`` in
log order, are renamed, numbered ``TXN-0000000001`` onwards without gaps,
stamped and written as the raw transaction table.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pulseboard.functions.scoring import format_id
from pulseboard.runtime import new_run_id, shared_folder
from pulseboard.sources.loader import load_stamp

# Log column names (as the payment log names them) to transaction table names.
LOG_COLUMNS = {
    "step": "step", "type": "transaction_type", "amount": "amount",
    "nameOrig": "sender_id", "oldbalanceOrg": "sender_old_balance",
    "newbalanceOrig": "sender_new_balance", "nameDest": "receiver_id",
    "oldbalanceDest": "receiver_old_balance", "newbalanceDest": "receiver_new_balance",
    "isFraud": "is_fraud", "isFlaggedFraud": "is_flagged_fraud",
}


def sequence_ids(spark: SparkSession, df: DataFrame, order: Sequence[Column],
                 name: str = "position") -> DataFrame:
    """Add gapless 1-based positions in ``order`` without a single-task window.

    Rows are range-partitioned by the sort; ``monotonically_increasing_id``
    numbers rows inside each partition in order (partition index in the
    upper bits).  Per-partition row counts (one row per partition, a size
    bounded by the partition count) give each partition's offset.  The
    sorted rows are checkpointed (or written to the shared folder) first so
    both passes see the same rows with the same ids.
    """
    sorted_ = df.orderBy(*order).withColumn("_mid", F.monotonically_increasing_id())
    if spark.sparkContext.getCheckpointDir():
        sorted_ = sorted_.checkpoint(eager=True)
    else:
        scratch = f"{shared_folder(spark)}/pulseboard_scratch/sequence_ids/{new_run_id()}"
        sorted_.write.parquet(scratch)
        sorted_ = spark.read.parquet(scratch)
    blocks = (sorted_.groupBy(F.shiftright("_mid", 33).alias("_blk"))
              .agg(F.count("*").alias("_cnt"), F.min("_mid").alias("_first")))
    w = Window.orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = blocks.select("_blk", "_first",
                            F.coalesce(F.sum("_cnt").over(w), F.lit(0)).alias("_offset"))
    joined = sorted_.join(F.broadcast(offsets), F.shiftright(sorted_["_mid"], 33) == offsets["_blk"])
    pos = F.col("_offset") + (F.col("_mid") - F.col("_first")) + 1
    return joined.withColumn(name, pos).drop("_mid", "_blk", "_first", "_offset")


def candidates_below_cutoff(df: DataFrame, key: str, n: int, slack: float = 2.0) -> DataFrame:
    """Rows that can be among the first ``n`` when ordering starts with ``key``.

    A distributed quantile sketch proposes a cutoff holding about
    ``slack * n`` rows; the cutoff is kept once an exact count confirms at
    least ``n`` rows at or below it (rows with a NULL key are kept too, for
    orders that put NULLs first).  Every row that can precede the n-th row
    has a key at or below the cutoff, so the result is exact, and a top-n
    over it moves about ``slack * n`` rows instead of the whole log.
    """
    fraction = min(1.0, slack * n / max(df.count(), 1))
    while fraction < 1.0:
        cut = df.agg(F.percentile_approx(key, fraction, 10_000)).first()[0]
        if cut is None:
            break
        kept = df.where((F.col(key) <= F.lit(cut)) | F.col(key).isNull())
        if kept.count() >= n:
            return kept
        fraction = min(1.0, fraction * 2)
    return df


def first_rows(spark: SparkSession, df: DataFrame, order: Sequence[Column], n: int,
               name: str = "position", leading_key: str | None = None) -> DataFrame:
    """The first ``n`` rows in ``order`` with their 1-based position.

    ``leading_key`` names the numeric or time column the order starts with
    (ascending); when given, only rows below a verified key cutoff are sorted
    (see :func:`candidates_below_cutoff`).  No task gathers the ``n`` rows.
    """
    source = df if leading_key is None else candidates_below_cutoff(df, leading_key, n)
    return sequence_ids(spark, source, order, name).where(F.col(name) <= n)


def transaction_ingest(spark: SparkSession, log: DataFrame, order: Sequence[Column],
                       now: dt.datetime, n: int | None = 100_000, leading_key: str | None = None) -> DataFrame:
    """First ``n`` log rows, or all if ``n`` is None, as the raw transaction table (integer fraud flags kept)."""
    first = sequence_ids(spark, log, order, "_pos") if n is None else first_rows(spark, log, order, n, "_pos", leading_key)
    renamed = first.withColumnsRenamed(LOG_COLUMNS)
    out = renamed.select(
        format_id("TXN-", "_pos", 10).alias("transaction_id"),
        F.col("step").cast("bigint"), "transaction_type", F.col("amount").cast("double"),
        "sender_id", F.col("sender_old_balance").cast("double"),
        F.col("sender_new_balance").cast("double"), "receiver_id",
        F.col("receiver_old_balance").cast("double"), F.col("receiver_new_balance").cast("double"),
        F.col("is_fraud").cast("bigint"), F.col("is_flagged_fraud").cast("bigint"))
    return load_stamp(out, now)
