"""A corpus from raw documents to a training mix.

Each stage takes (spark, docs, folder), works on all that the stage before it kept,
and returns a DataFrame that is written as Parquet before the next one reads it.
All but the last return the columns of documents.  Empty tables stay empty; null
texts count as empty ones and are kept unless the classifier rejects empty text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulseboard.llm import decontaminate, mixing, neardup, passages, quality
from pulseboard.llm.storage import read_table, staged

LEAST_QUALITY = 0.3


def good_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality classifier, learnt from the labels, rejects."""
    model = quality.fit_quality(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
    scored = quality.score_quality(docs.select(F.struct("*").alias("row"), "text"), model)
    return scored.where(F.col("score") >= LEAST_QUALITY).select("row.*")


def one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the first document of every near-duplicate group; repeated rows count once.
    Documents without an id come last in a group, in the order of a hash of their text."""
    last = F.xxhash64("text").bitwiseAND((1 << 62) - 1).bitwiseOR(F.lit(1 << 62))
    named = docs.select(F.struct("*").alias("row"), F.coalesce("doc_id", last).alias("name"), F.crc32(F.coalesce("text", F.lit(""))).alias("crc"))
    groups = neardup.near_duplicates(named.select(F.col("name").alias("doc_id"), F.col("row.text").alias("text")))
    kept = groups.where("kept").select(F.col("doc_id").alias("name"), F.col("text_crc").alias("crc")).distinct()
    return named.join(kept, ["name", "crc"], "left_semi").select("row.*").dropDuplicates(["doc_id", "text"])


def without_repeats(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages that a document with a smaller id has.  Documents of which no
    word is left go."""
    text = F.coalesce(docs["text"], F.lit(""))
    cut = (passages.remove_repeats(docs, whole_characters=True).where("n_removed > 0")
           .select(F.col("doc_id").alias("cut_id"), "text_crc", "kept").dropDuplicates(["cut_id", "text_crc"]))
    both = docs.join(cut, docs["doc_id"].eqNullSafe(cut["cut_id"]) & (F.crc32(text) == cut["text_crc"]), "left")
    new = {"text": F.coalesce(cut["kept"], docs["text"]), "n_chars": F.coalesce(F.length(cut["kept"]), docs["n_chars"]).cast("long")}
    return (both.where(cut["kept"].isNull() | cut["kept"].rlike(mixing.WORD))
            .select(*[new[c].alias(c) if c in new else docs[c] for c in docs.columns]))


def without_benchmarks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold benchmark items.  Texts are named by their hash, so that
    documents without an id, or with another's, are judged by their own text."""
    texts = docs.select(F.xxhash64("text").alias("doc_id"), "text")
    found = decontaminate.contamination(texts, read_table(spark, folder, "benchmark")).select(F.col("doc_id").alias("hash")).distinct()
    return docs.join(found, F.xxhash64(docs["text"]) == found["hash"], "left_anti")


def mixed_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents that the mix takes, with how many words of each (repeats counted)."""
    plan = mixing.mix_sources(docs).where("taken > 0").dropDuplicates(["doc_id", "source", "size"])
    size = F.regexp_count(docs["text"], F.lit(mixing.WORD)).cast("long")
    same = docs["doc_id"].eqNullSafe(plan["doc_id"]) & docs["source"].eqNullSafe(plan["source"]) & (size == plan["size"])
    return docs.join(plan, same).select(*[docs[c] for c in ("doc_id", "text", "lang", "source")],
                                        plan["size"], plan["source_size"], plan["target"], plan["taken"])


STAGES = [
    ("good_text", good_text),
    ("one_of_each", one_of_each),
    ("without_repeats", without_repeats),
    ("without_benchmarks", without_benchmarks),
    ("mixed_sources", mixed_sources),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, folder), name)
    return docs
