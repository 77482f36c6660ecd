"""Keep the repayment pillar current while loans and repayments stream in.

Each batch of loans and of instalments is counted per customer_id (a NULL id is its
own group); the pillar adds the counts of all batches and scores them with the batch
pillar's own merge-and-score code.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulseboard.operators import fintech
from pulseboard.operators.staging import stage
from pulseboard.runtime import lake_root
from pulseboard.streaming.common import BATCH_BYTES, batch_summaries, read_stream, run_to_end, summarise_batches

LOAN_COUNTS = "customer_id string, _loans bigint, _defaulted bigint"
REPAYMENT_COUNTS = "customer_id string, _reps bigint, _late bigint, _missed bigint"


def add_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy("customer_id").agg(*[F.sum(c).alias(c) for c in counts.columns if c != "customer_id"])


def refresh_repayment(spark: SparkSession, source_dir: str, state_root: str,
                      batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """Take in what has arrived since the last refresh and score the pillar."""
    loans = stage(read_stream(spark, source_dir, "fin_loans", batch_bytes), "stg_fintech_loans")
    repayments = stage(read_stream(spark, source_dir, "fin_repayments", batch_bytes), "stg_fintech_repayments")
    queries = [summarise_batches(loans, fintech.loan_aggregates, state_root, "loan_counts"),
               summarise_batches(repayments, fintech.repayment_aggregates, state_root, "repayment_counts")]
    for query in queries:
        run_to_end(query)
    return fintech.repayment_scores(add_counts(batch_summaries(spark, state_root, "loan_counts", LOAN_COUNTS)),
                                    add_counts(batch_summaries(spark, state_root, "repayment_counts", REPAYMENT_COUNTS)))


def repayment_stream_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    lake = lake_root(spark, source_dir)
    return refresh_repayment(spark, source_dir, f"{lake}/stream/repayment")
