"""Find documents that hold benchmark items, even with their passages reordered.

Runs of ``SEED`` words that an item shares with a document are the seeds.  A
document-item pair with enough of them is tiled greedily: the longest common run
of unmarked words is marked, again and again, until none of ``SEED`` words is left.
The share of the item under tiles decides.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulseboard.llm.bitfilter import bit_filter, passes
from pulseboard.llm.storage import read_table, staged
from pulseboard.llm.text import BASE, INVERSE, powers, shingles, slices, words

SEED = 5
COVERAGE = 0.5


def seed_table(items: DataFrame) -> DataFrame:
    """(item_id, words, seeds) of items with words, hashed."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            word, _, _, firsts = words(batch.column("text"))
            seeds, owner, _ = shingles(word, firsts, SEED)
            order = np.argsort(owner, kind="stable")
            edges = np.searchsorted(owner[order], np.arange(len(firsts)))
            yield pa.RecordBatch.from_arrays(
                [batch.column("item_id"), pa.ListArray.from_arrays(pa.array(firsts, pa.int32()), pa.array(word.view(np.int64))),
                 pa.ListArray.from_arrays(pa.array(edges, pa.int32()), pa.array(seeds[order].view(np.int64)))],
                names=["item_id", "words", "seeds"])
    return items.select("item_id", "text").mapInArrow(run, "item_id long, words array<long>, seeds array<long>").where("size(words) > 0")


def suspects(docs: DataFrame, bits: np.ndarray) -> DataFrame:
    """(doc_id, words, seeds) of documents with seeds that pass the filter.  Only
    words under such seeds are kept; a zero stands for each gap."""
    shipped = docs.sparkSession.sparkContext.broadcast(bits)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            word, _, _, firsts = words(batch.column("text"))
            seeds, owner, first = shingles(word, firsts, SEED)
            hit = passes(shipped.value, seeds)
            ids, kept, found = [], [], []
            hits = np.flatnonzero(hit)
            hits = hits[np.argsort(owner[hits], kind="stable")]
            edges = np.searchsorted(owner[hits], np.arange(batch.num_rows + 1))
            for text in np.unique(owner[hits]):
                own = hits[edges[text]:edges[text + 1]]
                under = np.zeros(firsts[text + 1] - firsts[text] + SEED, bool)
                for k in range(SEED):
                    under[first[own] - firsts[text] + k] = True
                under = under[:firsts[text + 1] - firsts[text]]
                said = np.where(under, word[firsts[text]:firsts[text + 1]], np.uint64(0))
                ids.append(text)
                kept.append(said[under | np.append(under[1:], False)].view(np.int64))
                found.append(np.unique(seeds[own]).view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(ids, pa.int64())), pa.array(kept, pa.list_(pa.int64())), pa.array(found, pa.list_(pa.int64()))],
                names=["doc_id", "words", "seeds"])
    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, words array<long>, seeds array<long>")


def running_hashes(text: np.ndarray, n: int) -> np.ndarray:
    """Karp-Rabin hashes of all runs of ``n`` words."""
    sums = np.append(np.uint64(0), np.cumsum(text * powers(BASE, len(text)), dtype=np.uint64))
    return (sums[n:] - sums[:-n]) * powers(INVERSE, len(text))[:len(text) - n + 1]


def longest_common(item: np.ndarray, text: np.ndarray, most: int, least: int) -> int:
    """Length of the longest common run of up to ``most`` words (less than ``least``:
    none), by halving: a common run holds common runs of every shorter length."""
    low, high = least - 1, most
    while low < high:
        middle = (low + high + 1) // 2
        if np.isin(running_hashes(item, middle), running_hashes(text, middle)).any():
            low = middle
        else:
            high = middle - 1
    return low


def tiled(item: np.ndarray, text: np.ndarray, least: int) -> tuple[np.ndarray, int]:
    """Words of ``item`` under tiles, and the number of tiles, by greedy string tiling.

    Marked words are replaced by values that occur nowhere else, so later runs
    cannot cross them.
    """
    item, text = item.copy(), text.copy()
    gaps = np.flatnonzero(text == 0)
    text[gaps] = gaps.astype(np.uint64) * np.uint64(2) + np.uint64(1)
    under, tiles, spent = np.zeros(len(item), bool), 0, np.uint64(2 * len(text) + 1)
    most = min(len(item), len(text))
    while (most := longest_common(item, text, most, least)) >= least:
        at = {int(h): i for i, h in reversed(list(enumerate(running_hashes(text, most))))}
        found = next((i, at[int(h)]) for i, h in enumerate(running_hashes(item, most)) if int(h) in at)
        under[found[0]:found[0] + most] = True
        for words_, start in ((item, found[0]), (text, found[1])):
            words_[start:start + most] = spent + np.arange(most, dtype=np.uint64)
            spent += np.uint64(most)
        tiles += 1
    return under, tiles


def contamination(docs: DataFrame, items: DataFrame, coverage: float = COVERAGE) -> DataFrame:
    """Pairs of documents and benchmark items they hold.

    From docs (doc_id, text) and items (item_id, text): doc_id, item_id, n_words of
    the item, n_covered, n_tiles and coverage, for pairs with at least ``coverage``.
    Words are lower-cased in A-Z and parted by white space.  An item shorter than
    ``SEED`` words is found only in a text that consists of it.  Null and empty texts
    match nothing; a repeated doc_id or item_id gives one row with its best match.
    """
    known = staged(seed_table(items), "items")
    found = staged(suspects(docs, bit_filter(known.select(F.explode("seeds").alias("seed")), "seed")), "suspects")
    asked = (known.select("item_id", F.size("words").alias("n_words"), F.explode("seeds").alias("seed"))
             .groupBy("item_id", "n_words", "seed").agg(F.count(F.lit(1)).alias("times")))
    # A tile of SEED words has one seed and longer tiles have more, so an item of which
    # fewer places begin a seed of the document cannot be covered enough.
    pairs = (found.select("doc_id", F.explode("seeds").alias("seed")).join(asked, "seed")
             .groupBy("doc_id", "item_id").agg(F.sum("times").alias("places"), F.min("n_words").alias("n_words"))
             .where(F.col("places") * SEED >= F.col("n_words") * coverage))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, covered, tiles = [], [], []
            for item, text in zip(batch.column("item_words"), batch.column("doc_words")):
                item, text = (x.values.to_numpy().view(np.uint64) for x in (item, text))
                under, n = tiled(item, text, min(SEED, len(item)))
                sizes.append(len(item))
                covered.append(int(under.sum()))
                tiles.append(n)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("item_id"), pa.array(sizes, pa.int64()), pa.array(covered, pa.int64()), pa.array(tiles, pa.int64())],
                names=["doc_id", "item_id", "n_words", "n_covered", "n_tiles"])

    both = (pairs.select("doc_id", "item_id").join(known.select("item_id", F.col("words").alias("item_words")), "item_id")
            .join(found.select("doc_id", F.col("words").alias("doc_words")), "doc_id").select("doc_id", "item_id", "item_words", "doc_words"))
    matched = both.mapInArrow(run, "doc_id long, item_id long, n_words long, n_covered long, n_tiles long")
    share = F.col("n_covered") / F.col("n_words")
    best = F.max(F.struct(share.alias("coverage"), "n_words", "n_covered", "n_tiles")).alias("best")
    return (matched.where(share >= coverage).groupBy("doc_id", "item_id").agg(best)
            .select("doc_id", "item_id", "best.n_words", "best.n_covered", "best.n_tiles", "best.coverage"))


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents that hold at least half of a benchmark item."""
    return contamination(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
