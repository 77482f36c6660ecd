"""Mix sources to target weights by weighted sampling without replacement.

Every document draws an exponential key divided by its quality weight
(Efraimidis-Spirakis), so that good documents tend to come first in their
source.  A source whose target exceeds its size is taken whole as often as
it fits; the rest of the target is filled with documents in key order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pulseboard.llm.storage import read_table, staged

WORD = r"[^\x20\x09-\x0D]+"
ROWS_PER_SLOT = 1024


def prose_weight(text: Column, words: Column) -> Column:
    """Quality weight by average word length: prose 1, anything else a half."""
    return F.when(F.length(text) / words.cast("double") < 12, 1.0).otherwise(0.5)


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.0,
                   most_epochs: int = 3) -> DataFrame:
    """Word targets of sources from one row (source, source_size, n_docs) each.

    Sources by code point, null last, take the weights in turn and share
    ``share`` of all words.  No target exceeds ``most_epochs`` times its
    source's size; the excess goes to the others by weight.  Sources sorted by
    the level at which they fill up make this one running sum.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    weighed = (sizes.withColumn("weight", F.get(cycle, (F.row_number().over(by_name) - 1) % len(weights)))
               .withColumn("most", F.col("source_size") * float(most_epochs)))
    everything = Window.partitionBy()
    by_level = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    before = by_level.rowsBetween(Window.unboundedPreceding, -1)
    left = F.sum("source_size").over(everything) * share - F.coalesce(F.sum("most").over(before), F.lit(0.0))
    open_weight = F.sum("weight").over(by_level.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    levelled = weighed.withColumn("level", left / open_weight)
    fills = F.col("level") * F.col("weight") >= F.col("most")
    final = F.first(F.when(~fills, F.col("level")), ignorenulls=True).over(
        by_level.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    return levelled.select("source", "source_size", "n_docs",
                           F.least("most", final * F.col("weight")).alias("target"))


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.0,
                most_epochs: int = 3, seed: int = 17) -> DataFrame:
    """How many words of each document the mix takes.

    Returns one row per input row: doc_id, source, size, source_size, target
    and taken (a multiple of size: a document is taken whole or not at all in
    each epoch).  Null texts have size 0 and are never taken; a null source is
    a source of its own; repeated rows count as separate documents; an empty
    table gives an empty result.  Other columns of ``docs`` are ignored.

    A source's key range is cut into slots of about ``ROWS_PER_SLOT``
    documents, so prefix sums run over many small windows even when one source
    holds most of the corpus.
    """
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    chance = (F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    sized = staged(
        docs.select("doc_id", "source", "text", size.alias("size"), chance.alias("chance"))
        .select("doc_id", "source", "size",
                (-F.log("chance") / F.coalesce(prose_weight(F.col("text"), F.nullif("size", F.lit(0))), F.lit(1.0)))
                .alias("key")), "mix-sizes")
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("n_docs"))
    targets = source_targets(sizes, weights, share, most_epochs)
    same_source = sized["source"].eqNullSafe(targets["source"])
    n_slots = F.ceil(F.col("n_docs") / ROWS_PER_SLOT)
    placed = (sized.join(targets, same_source).drop(targets["source"])
              .withColumn("slot", F.floor(n_slots * (1 - F.exp(-F.col("key"))))))
    slots = placed.groupBy("source", "slot").agg(F.sum("size").alias("slot_size"))
    earlier = Window.partitionBy("source").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    slots = slots.select(F.col("source").alias("slot_source"), F.col("slot").alias("slot_no"),
                         F.coalesce(F.sum("slot_size").over(earlier), F.lit(0)).alias("slot_start"))
    in_slot = (Window.partitionBy("source", "slot").orderBy("key", "doc_id", "size")
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    middle = F.col("slot_start") + F.col("upto") - F.col("size") / 2
    rest = F.col("target") - F.col("epochs") * F.col("source_size")
    return (placed.withColumn("upto", F.sum("size").over(in_slot))
            .join(slots, F.col("source").eqNullSafe(F.col("slot_source")) & (F.col("slot") == F.col("slot_no")))
            .withColumn("epochs", epochs)
            .select("doc_id", "source", "size", "source_size", "target",
                    (F.col("size") * (F.col("epochs") + F.when(middle < rest, 1).otherwise(0))).alias("taken")))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a 5:2:1 mix of all documents takes from each of them."""
    return mix_sources(read_table(spark, folder, "documents")).drop("source")
