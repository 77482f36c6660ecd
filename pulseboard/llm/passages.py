"""Remove passages that repeat across documents, by fingerprints of a sample.

A byte goes when it lies in a string of ``WIDTH`` bytes that also starts in a
document with a smaller id.  Sorting every suffix of a corpus would cost many times
its size, so only a cover sample of suffixes takes part: in each ``WIDTH``-byte
string, the position whose ``KEY`` bytes hash lowest.  Equal strings have their sample
at the same place, which lets a sample stand for all suffixes around it.

1. Texts are packed into pages that are stored once and never move again.
2. Sample suffixes are dealt into buckets by their key; each bucket is sorted on its
   own and tells which keys occur on several pages or documents.
3. Around those keys, the text that their strings span is dealt into buckets the same
   way.  There the strings are compared by the hash of their full length, which
   finds the smallest document that has each string.
4. The pages read the answers and cut their texts.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulseboard.llm.storage import read_table, staged
from pulseboard.llm.text import Hashes, mixed, slices, text_bytes
from pulseboard.runtime import shared_folder

WIDTH, KEY = 50, 20
# A page and a bucket exchange one row, so both are as large as a task's memory allows.
PAGE_BYTES = 4 << 20
KEY_BUCKET_BYTES = 32 << 20  # of text behind the keys, which are some 16 times smaller
BUCKET_BYTES = 6 << 20
NO_ID = np.iinfo(np.int64).max


def pages_of(docs: DataFrame) -> DataFrame:
    """Texts in pages (page, ids, bounds, text), stored in buckets by page so that
    later joins bring the answers to the pages, not the pages to the answers."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        page = TaskContext.get().partitionId() << 32
        for batch in slices(batches, most=PAGE_BYTES):
            data, bounds = text_bytes(batch.column("text"))
            yield pa.RecordBatch.from_arrays(
                [pa.array([page]), pa.array([batch.column("doc_id").to_pylist()], pa.list_(pa.int64())), pa.array([bounds], pa.list_(pa.int64())),
                 pa.array([zstandard.compress(data.tobytes(), 3)], pa.binary())], names=["page", "ids", "bounds", "text"])
            page += 1

    spark = docs.sparkSession
    name = f"pages_{uuid.uuid4().hex}"
    packed = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "page long, ids array<long>, bounds array<long>, text binary")
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    (packed.write.bucketBy(buckets, "page").option("path", f"{shared_folder(spark)}/pulseboard_llm/{name}")
     .option("compression", "none").saveAsTable(name))
    return spark.table(name)


class Page:
    """A page's texts and its sample: key hash, document, first string and number of strings."""

    def __init__(self, row: dict):
        self.ids = np.array([NO_ID if i is None else i for i in row["ids"]], np.int64)
        self.bounds = np.array(row["bounds"], np.int64)
        self.data = np.frombuffer(zstandard.decompress(row["text"], max_output_size=max(int(self.bounds[-1]), 1)), np.uint8)
        parts = [np.empty((4, 0), np.int64)]
        step = 1 << 17  # small enough for the processor's cache
        for at in range(0, len(self.data) - WIDTH + 1, step):
            parts.append(self.sample(at, min(at + step, len(self.data) - WIDTH + 1)))
        key, self.doc, self.first, self.count = np.concatenate(parts, axis=1)
        self.key = key.view(np.uint64)

    def sample(self, a: int, b: int) -> np.ndarray:
        """Runs of strings starting in [a, b) that share their sample."""
        low = mixed(Hashes(self.data[a:b + WIDTH - 1]).every(KEY))
        span, reach = 1, WIDTH - KEY + 1
        while span * 2 <= reach:
            low = np.minimum(low[:-span], low[span:])
            span *= 2
        low = np.minimum(low[:b - a], low[reach - span:reach - span + b - a])
        doc = np.searchsorted(self.bounds, a, "right") - 1
        last = np.searchsorted(self.bounds, b - 1, "right") - 1
        edges = np.clip(self.bounds[doc:last + 2], a, b)
        owner = np.repeat(np.arange(doc, last + 1), np.diff(edges))
        inside = np.arange(a, b) + WIDTH <= self.bounds[owner + 1]
        new = np.ones(b - a + 1, bool)
        new[1:-1] = (low[1:] != low[:-1]) | (owner[1:] != owner[:-1]) | (inside[1:] != inside[:-1])
        start = np.flatnonzero(new)
        count, start = np.diff(start), start[:-1]
        start, count = start[inside[start]], count[inside[start]]
        pieces = -(-count // reach)  # in text that repeats itself a run can be long
        within = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
        start = np.repeat(start, pieces) + within * reach
        count = np.minimum(np.repeat(count, pieces) - within * reach, reach)
        return np.stack([low[start].view(np.int64), owner[start], start + a, count])

    def spans(self, shared: np.ndarray) -> tuple[np.ndarray, ...]:
        """Of the sample entries with ``shared`` keys: their places, the distinct texts
        they span (as places too), which text each has, and each text's smallest
        document and hash."""
        at = np.flatnonzero(np.isin(self.key, shared))
        start, end = self.first[at], self.first[at] + self.count[at] + WIDTH - 1
        text = Hashes(self.data).of(start, end) * np.uint64(31) + self.key[at]
        order = np.lexsort((self.ids[self.doc[at]], text))
        new = np.ones(len(order), bool)
        new[1:] = text[order][1:] != text[order][:-1]
        which = np.empty(len(order), np.int64)
        which[order] = np.cumsum(new) - 1
        best = at[order[new]]
        return at, best, which, self.ids[self.doc[best]], text[order[new]]


def dealt(page: int, bucket: np.ndarray, columns: list[np.ndarray]) -> pa.RecordBatch:
    """One row per bucket with its share of the columns, packed; order is kept."""
    order = np.argsort(bucket, kind="stable")
    names, start = np.unique(bucket[order], return_index=True)
    rows = [b"".join(len(z := zstandard.compress(c[part].tobytes(), 1)).to_bytes(4, "little") + z for c in columns)
            for part in np.split(order, start[1:])] if len(names) else []
    return pa.RecordBatch.from_arrays([pa.array(names, pa.int64()), pa.array(np.full(len(names), page), pa.int64()), pa.array(rows, pa.binary())],
                                      names=["bucket", "page", "packed"])


def unpacked(row: bytes, kinds: list[type]) -> list[np.ndarray]:
    out, at = [], 0
    for kind in kinds:
        size = int.from_bytes(row[at:at + 4], "little")
        out.append(np.frombuffer(zstandard.decompress(row[at + 4:at + 4 + size]), kind) if size else np.empty(0, kind))
        at += 4 + size
    return out


def common_keys(table: pa.Table) -> pa.Table:
    """For each page of a bucket, the keys that others have too."""
    rows = [unpacked(r, [np.uint64, np.bool_]) for r in table.column("packed").to_pylist()]
    _, which, n = np.unique(np.concatenate([k for k, _ in rows]), return_inverse=True, return_counts=True)
    often = np.split((n > 1)[which], np.cumsum([len(k) for k, _ in rows])[:-1])
    answers = [zstandard.compress(k[several | elsewhere].tobytes(), 1) for (k, several), elsewhere in zip(rows, often)]
    return pa.table({"page": table.column("page"), "bucket": table.column("bucket"), "answer": pa.array(answers, pa.binary())})


def ranked_strings(table: pa.Table) -> pa.Table:
    """For each spanned text of a bucket, which of its strings start in a smaller document."""
    rows = [unpacked(r, [np.uint64, np.int64, np.int64, np.uint8]) for r in table.column("packed").to_pylist()]
    keys, ids, counts = (np.concatenate([r[k] for r in rows]) for k in range(3))
    data = np.concatenate([r[3] for r in rows])
    starts = np.cumsum(counts + WIDTH - 1) - (counts + WIDTH - 1)
    # Equal texts are ranked once, under the smallest document that has them.
    order = np.lexsort((ids, keys))
    new = np.ones(len(order), bool)
    new[1:] = keys[order][1:] != keys[order][:-1]
    which = np.empty(len(order), np.int64)
    which[order] = np.cumsum(new) - 1
    first = order[new]
    owner = np.repeat(np.arange(len(first)), counts[first])
    within = np.arange(len(owner)) - np.repeat(np.cumsum(counts[first]) - counts[first], counts[first])
    at = starts[first][owner] + within
    string = Hashes(data).of(at, at + WIDTH)
    order = np.argsort(string)
    string = string[order]
    new = np.ones(len(order), bool)
    new[1:] = string[1:] != string[:-1]
    own = ids[first][owner[order]]
    smallest = np.repeat(np.minimum.reduceat(own, np.flatnonzero(new)), np.diff(np.append(np.flatnonzero(new), len(own))))
    lower = np.flatnonzero(smallest < own)
    masks = np.zeros(len(first), np.uint32)  # at most 31 strings share a sample
    np.bitwise_or.at(masks, owner[order[lower]], np.uint32(1) << within[order[lower]].astype(np.uint32))
    masks = np.where(ids > ids[first][which], np.uint32(2**32 - 1), masks[which])
    parts = np.split(masks, np.cumsum([len(r[1]) for r in rows])[:-1])
    return pa.table({"page": table.column("page"), "bucket": table.column("bucket"),
                     "answer": pa.array([zstandard.compress(m.tobytes(), 1) for m in parts], pa.binary())})


def answered(pages: DataFrame, *answers: DataFrame) -> DataFrame:
    """Pages with the buckets' answers to them, as arrays sorted by bucket."""
    for k, rows in enumerate(answers):
        lists = rows.groupBy("page").agg(F.sort_array(F.collect_list(F.struct("bucket", "answer"))).alias(f"answers{k}"))
        pages = pages.join(lists, "page", "left")
    return pages


def read_answers(answers: list[dict] | None, kind: type) -> np.ndarray:
    return np.concatenate([np.empty(0, kind), *(np.frombuffer(zstandard.decompress(a["answer"]), kind) for a in answers or ())])


def cut(page: Page, gone: np.ndarray, whole_characters: bool) -> list[tuple[int, int, int, bytes, int]]:
    """Per text: bytes, bytes removed, runs removed, what is left, and the text's crc32."""
    if whole_characters and gone.any():
        begins = np.flatnonzero((page.data & 0xC0) != 0x80)
        gone = np.repeat(np.logical_or.reduceat(gone, begins), np.diff(np.append(begins, len(gone))))
    out = []
    for a, b in zip(page.bounds, page.bounds[1:]):
        own, text = gone[a:b], page.data[a:b]
        out.append((int(b - a), int(own.sum()), int((own[1:] & ~own[:-1]).sum() + own[:1].sum()), text[~own].tobytes(), zlib.crc32(text)))
    return out


def remove_repeats(docs: DataFrame, whole_characters: bool = False) -> DataFrame:
    """Cut repeated passages out of (doc_id, text).

    Returns one row per input row: doc_id, n_bytes, n_removed, n_spans (runs of
    removed bytes), kept (the remaining bytes) and text_crc (of the input text).  A cut
    may fall inside a character; with ``whole_characters`` the rest of it goes too and
    kept is a string.  The first document with a passage keeps it.  A null text is empty; a
    null doc_id counts as larger than all others; rows that share a doc_id do not
    cut each other.  Other columns are ignored.
    """
    pages = pages_of(docs)
    size = pages.agg(F.coalesce(F.sum(F.element_at("bounds", -1)), F.lit(0))).first()[0]
    key_buckets, buckets = (size // most + 12 for most in (KEY_BUCKET_BYTES, BUCKET_BYTES))

    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                page = Page(row)
                order = np.lexsort((page.doc, page.key))
                key, doc = page.key[order], page.doc[order]
                first = np.ones(len(key), bool)
                first[1:] = key[1:] != key[:-1]
                several = np.maximum.reduceat(doc, np.flatnonzero(first)) > doc[first] if len(key) else np.empty(0, bool)
                yield dealt(row["page"], (key[first] % np.uint64(key_buckets)).astype(np.int64), [key[first], several])

    def span(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                page = Page(row)
                _, best, _, ids, text = page.spans(read_answers(row["answers0"], np.uint64))
                bucket = (page.key[best] % np.uint64(buckets)).astype(np.int64)
                order = np.argsort(bucket, kind="stable")
                best, ids, text, bucket = best[order], ids[order], text[order], bucket[order]
                names, start = np.unique(bucket, return_index=True)
                for name, part, own, hashes in zip(names, *(np.split(x, start[1:]) for x in (best, ids, text))):
                    length = page.count[part] + WIDTH - 1
                    places = np.repeat(page.first[part] - (np.cumsum(length) - length), length) + np.arange(length.sum())
                    packed = b"".join(len(z := zstandard.compress(c.tobytes(), 1)).to_bytes(4, "little") + z
                                      for c in (hashes, own, page.count[part], page.data[places]))
                    yield pa.RecordBatch.from_arrays([pa.array([int(name)]), pa.array([row["page"]]), pa.array([packed], pa.binary())],
                                                     names=["bucket", "page", "packed"])

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                page = Page(row)
                at, best, which, ids, _ = page.spans(read_answers(row["answers0"], np.uint64))
                masks = np.zeros(len(best), np.uint32)
                order = np.argsort((page.key[best] % np.uint64(buckets)).astype(np.int64), kind="stable")
                masks[order] = read_answers(row["answers1"], np.uint32)
                lower = np.where(page.ids[page.doc[at]] > ids[which], np.uint32(2**32 - 1), masks[which])
                edge = np.zeros(len(page.data) + 1, np.int32)
                for k in range(WIDTH - KEY + 1):
                    hit = page.first[at][((lower >> np.uint32(k)) & 1 > 0) & (page.count[at] > k)] + k
                    np.add.at(edge, hit, 1)
                    np.add.at(edge, hit + WIDTH, -1)
                n_bytes, removed, spans, kept, crc = zip(*cut(page, np.cumsum(edge[:-1]) > 0, whole_characters))
                kept = pa.array(kept, pa.binary())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row["ids"], pa.int64()), *(pa.array(c, pa.int64()) for c in (n_bytes, removed, spans)),
                     kept.cast(pa.string()) if whole_characters else kept, pa.array(crc, pa.int64())],
                    names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept", "text_crc"])

    message, answer = "bucket long, page long, packed binary", "page long, bucket long, answer binary"
    keys = staged(pages.mapInArrow(sample, message).groupBy("bucket").applyInArrow(common_keys, answer), "keys")
    asked = answered(pages, keys)
    strings = staged(asked.mapInArrow(span, message).groupBy("bucket").applyInArrow(ranked_strings, answer), "strings")
    return answered(pages, keys, strings).mapInArrow(
        finish,
        f"doc_id long, n_bytes long, n_removed long, n_spans long, kept {'string' if whole_characters else 'binary'}, text_crc long")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What passage removal does to every document, with a digest of what is left."""
    found = remove_repeats(read_table(spark, folder, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
