"""Near-duplicate groups by bottom-k sketches and exact Jaccard similarity.

1. Every text becomes its set of word shingles; texts with equal sets form a
   class, and only classes are compared.
2. One hash function orders all shingles.  A sketch retains a set's ``RETAINED``
   lowest hashes; inverted lists hold the classes that retain the same values one
   after another, and classes that meet in a list belong to one family.
3. Inside a family, in blocks of bounded size, the sketches tell which sets may be
   similar, and only those are compared in full.  Each block gives only the links
   that join something not yet joined.

How many values in a row make a list follows from the similarity of 80 %.  The values
that differ part the common ones into stretches, of which the longest has at least 4
values where two sets hold 16 to ``RETAINED`` values together, and at least 2 below
that.  Such pairs always meet.  Of larger sets, which sketches show in part, 6 pairs in
a million that are just 80 % similar have no 5 values in a row in common.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulseboard.llm.bitfilter import bit_filter, passes
from pulseboard.llm.components import connected_components
from pulseboard.llm.storage import read_table, staged
from pulseboard.llm.text import BASE, mixed, shingles, slices, words

RETAINED = 80
RUNS = ((2, 1, 15), (4, 13, RETAINED), (5, 65, 1 << 62))  # values in a row, for sets of this many to that many values
BLOCK = 1500
SLACK = 0.25  # a sketch of 80 values errs by more once in millions of pairs


def shingle_sets(column: pa.Array, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of each text, end to end, and their bounds."""
    word, _, _, firsts = words(column)
    runs, owner, _ = shingles(word, firsts, n)
    order = np.lexsort((runs, owner))
    runs, owner = runs[order], owner[order]
    new = np.ones(len(runs), bool)
    new[1:] = (runs[1:] != runs[:-1]) | (owner[1:] != owner[:-1])
    return runs[new], np.searchsorted(owner[new], np.arange(len(firsts)))


def identities(sets: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """One number for each set, equal for equal sets."""
    sums = np.zeros(len(sets) + 1, np.uint64)
    np.cumsum(sets * (sets >> np.uint64(7) | np.uint64(1)), out=sums[1:])
    return (sums[bounds[1:]] - sums[bounds[:-1]]).astype(np.int64)


def list_keys(sets: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keys of the inverted lists that each set is in, end to end, and their bounds."""
    size = np.diff(bounds)
    owner = np.repeat(np.arange(len(size)), size)
    place = np.arange(len(sets)) - bounds[owner]
    keys, owners = [], []
    for run, least, most in RUNS:
        fits = (size >= least) & (size <= most)
        at = np.flatnonzero(fits[owner] & (place + run <= np.minimum(size, RETAINED)[owner]))
        key = np.full(len(at), run, np.uint64)
        for k in range(run):
            key = key * np.uint64(BASE) + sets[at + k]
        keys.append(mixed(key))
        owners.append(owner[at])
    owners = np.concatenate(owners)
    order = np.argsort(owners, kind="stable")
    return np.concatenate(keys)[order], np.searchsorted(owners[order], np.arange(len(size) + 1))


def sketched(docs: DataFrame, n: int) -> DataFrame:
    """doc_id, text_crc, n_shingles, the set's identity (class_id) and its list keys; the text is dropped."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            sets, bounds = shingle_sets(batch.column("text"), n)
            keys, ends = list_keys(sets, bounds)
            lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(keys.view(np.int64)))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("text_crc"), pa.array(np.diff(bounds), pa.int64()),
                                              pa.array(identities(sets, bounds)), lists],
                                             names=["doc_id", "text_crc", "n_shingles", "class_id", "lists"])
    crc = F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc")
    return docs.select("doc_id", "text", crc).mapInArrow(
        run, "doc_id long, text_crc long, n_shingles long, class_id long, lists array<long>")


def families(classes: DataFrame) -> DataFrame:
    """(class_id, family) of classes that meet others in a list, from (class_id, lists)."""
    keys = classes.select("class_id", F.explode("lists").alias("key"))
    centres = keys.groupBy("key").agg(F.min("class_id").alias("centre"), F.max("class_id").alias("last")).where("centre < last")
    pairs = keys.join(centres, "key").where("class_id <> centre").select(F.col("class_id").alias("a"), F.col("centre").alias("b"))
    return connected_components(pairs).select(F.col("node").alias("class_id"), F.col("component").alias("family"))


def overlaps_within(sets: np.ndarray, size: np.ndarray) -> np.ndarray:
    """How many values each two of the sets share, as a matrix."""
    members = len(size)
    order = np.argsort(sets, kind="stable")
    value, row = sets[order], np.repeat(np.arange(members), size)[order]
    start = np.flatnonzero(np.append(True, value[1:] != value[:-1]))
    times = np.diff(np.append(start, len(value)))
    common = times > max(members // 10, 1)
    # Pairs of a rarer value are counted one by one, those of common values by matrix products.
    shared = np.zeros(members * members, np.float32)
    at, step = np.flatnonzero(np.repeat(~common, times)), 1
    while len(at):
        at = at[at + step < len(value)]
        at = at[value[at + step] == value[at]]
        np.add.at(shared, row[at] * members + row[at + step], np.float32(1))
        step += 1
    shared = shared.reshape(members, members)
    shared = shared + shared.T
    start, times = start[common], times[common]
    for first in range(0, len(start), 4096):
        n = times[first:first + 4096]
        column = np.repeat(np.arange(len(n)), n)
        place = np.arange(len(column)) - np.repeat(np.cumsum(n) - n, n) + np.repeat(start[first:first + 4096], n)
        has = np.zeros((members, len(n)), np.float32)
        has[row[place], column] = 1
        shared += has @ has.T
    return shared


def links_within(ids: np.ndarray, sets: np.ndarray, bounds: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Links that span the groups of sets with at least ``percent`` similarity.

    The values that two sketches share are at least those that the sketch of the
    sets' union has in common, so what they rule out is ruled out by its estimate.
    """
    size = np.diff(bounds)
    held = np.minimum(size, RETAINED)
    in_sketch = np.arange(len(sets)) - np.repeat(bounds[:-1], size) < np.repeat(held, size)
    shared = overlaps_within(sets[in_sketch], held)
    values, codes = np.unique(sets, return_inverse=True)
    has = np.zeros(len(values), bool)
    apart, links = np.ones(len(ids), bool), []
    for first in range(len(ids)):
        reached = [first] if apart[first] else []
        apart[first] = False
        while reached:
            i = reached.pop()
            alike = shared[i] >= (percent / 100 - SLACK) * np.maximum(held[i], held)
            near = np.flatnonzero(apart & alike & (100 * np.minimum(size[i], size) >= percent * np.maximum(size[i], size)))
            if not len(near):
                continue
            own = codes[bounds[i]:bounds[i + 1]]
            has[own] = True
            hits = has[np.concatenate([codes[bounds[j]:bounds[j + 1]] for j in near])]
            both = np.add.reduceat(hits, np.cumsum(size[near]) - size[near], dtype=np.int64)
            has[own] = False
            near = near[100 * both >= percent * (size[i] + size[near] - both)]
            links.extend((int(ids[i]), int(ids[j])) for j in near)
            apart[near] = False
            reached.extend(near)
    return links


def exact_links(members: DataFrame, n: int, percent: int) -> DataFrame:
    """Links (a, b) between class ids from rows (class_id, family, text)."""
    def run(table: pa.Table) -> pa.Table:
        sets, bounds = shingle_sets(table.column("text"), n)
        links = links_within(table.column("class_id").to_numpy(), sets, bounds, percent)
        a, b = zip(*links) if links else ((), ())
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    blocks = members.groupBy("family").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("blocks"))
    block = F.pmod(F.xxhash64("class_id"), F.col("blocks")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    spread = (members.join(blocks, "family").withColumn("block", block).withColumn("other", other)
              .select("family", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "class_id", "text"))
    return spread.groupBy("family", "low", "high").applyInArrow(run, "a long, b long")


def texts_of(docs: DataFrame, family: DataFrame, n: int) -> DataFrame:
    """(class_id, text) of documents that may be in a family: only their texts are shuffled."""
    shipped = docs.sparkSession.sparkContext.broadcast(bit_filter(family.select(F.xxhash64("first_id").alias("hash")), "hash"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            text = batch.column("text").filter(pa.array(passes(shipped.value, batch.column("hash").to_numpy().view(np.uint64))))
            for part in slices(iter([pa.RecordBatch.from_arrays([text], names=["text"])])):
                yield pa.RecordBatch.from_arrays([pa.array(identities(*shingle_sets(part.column("text"), n))), part.column("text")],
                                                 names=["class_id", "text"])

    return docs.select("text", F.xxhash64("doc_id").alias("hash")).mapInArrow(run, "class_id long, text string")


def near_duplicates(docs: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose word ``n``-shingle sets are at least ``percent`` % similar.

    Returns one row per input row: doc_id, n_shingles, component_id (the smallest
    doc_id reachable over links, itself included), kept (it is that document) and
    text_crc, which tells rows with the same doc_id apart.  ``percent`` is 80 or more.
    A text shorter than ``n`` words is one shingle; null texts and texts without
    words have no shingles and stay alone.  Repeated rows link with each other,
    rows without a doc_id are grouped but never name a group of others.  Columns
    besides doc_id and text are ignored.
    """
    rows = staged(sketched(docs, n), "sketches")
    classes = staged(rows.where("n_shingles > 0").groupBy("class_id")
                     .agg(F.min("doc_id").alias("first_id"), F.first("lists").alias("lists")), "classes")
    family = staged(families(classes).join(classes.select("class_id", "first_id"), "class_id"), "families")
    members = texts_of(docs, family, n).join(family, "class_id").dropDuplicates(["class_id"])
    groups = connected_components(exact_links(members, n, percent))
    named = (groups.join(classes, groups["node"] == classes["class_id"]).select("class_id", "component", "first_id"))
    lowest = named.groupBy("component").agg(F.min("first_id").alias("joined_id"))
    joined = named.join(lowest, "component").select("class_id", "joined_id")
    own = classes.select("class_id", "first_id").join(joined, "class_id", "left")
    reach = own.select(F.col("class_id"), F.coalesce("joined_id", "first_id").alias("reach"))
    out = rows.select("doc_id", "text_crc", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("class_id")).alias("class_id"))
    return (out.join(reach, "class_id", "left")
            .select("doc_id", "n_shingles", F.coalesce("reach", "doc_id").alias("component_id"), "text_crc")
            .select("doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"), "text_crc"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all documents on shingles of four words."""
    return near_duplicates(read_table(spark, folder, "documents"), n=4, percent=80)
