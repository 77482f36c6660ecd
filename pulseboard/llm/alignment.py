"""Which tokens of one tokenizer stand where tokens of another do.

Both tokenizers encode the whole text.  Where both begin a token with a space at the same
byte, the ends before it are shared, so the text falls apart into windows there.  The
same few windows return again and again: each pair of id tuples is aligned once a
slice of texts and its alignment used wherever it stands.  Inside a window the byte offsets where both end a token cut it into groups.

The last tokens of a group are linked.  As they end at the same byte, one's bytes end
with the other's, so the two vocabularies alone say which links there can be
(``Pairs``): a list of fixed size, by whose numbers links are stored and counted.
"""

from __future__ import annotations

import functools
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulseboard.llm.bpe import Encoder, Vocabulary, read_vocabulary
from pulseboard.llm.storage import read_table, staged
from pulseboard.llm.text import BASE, Hashes, mixed, slices

SLICE = 2 << 20
DIGITS = 6


def piece_bytes(model: sentencepiece.SentencePieceProcessor) -> list[bytes]:
    """What each piece stands for: its text with U+2581 as a space, or one byte."""
    return [bytes([int(model.id_to_piece(i)[3:5], 16)]) if model.is_byte(i)
            else model.id_to_piece(i).replace("▁", " ").encode() for i in range(model.get_piece_size())]


def read_model(path: str | None = None) -> bytes:
    """A piece model file; by default the one in TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


def ranges(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The numbers of all ranges [start, end), one range after another."""
    sizes = ends - starts
    return np.arange(sizes.sum()) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)


class Side:
    """What aligning needs to know of a vocabulary: bytes, sizes, leading spaces."""

    def __init__(self, tokens: list[bytes]):
        self.bytes = tokens
        self.sizes = np.array([len(t) for t in tokens], np.int64)
        self.spaced = np.array([t.startswith(b" ") for t in tokens])


def possible_pairs(a: list[bytes], b: list[bytes]) -> np.ndarray:
    """All (a << 32 | b) of which one's bytes end with the other's, in order."""
    by_bytes: tuple[dict[bytes, list[int]], dict[bytes, list[int]]] = ({}, {})
    for known, tokens in zip(by_bytes, (a, b)):
        for i, token in enumerate(tokens):
            known.setdefault(token, []).append(i)
    ends = lambda token: (token[k:] for k in range(len(token)))
    found = {i << 32 | j for j, token in enumerate(b) for end in ends(token) for i in by_bytes[0].get(end, ())}
    found |= {i << 32 | j for i, token in enumerate(a) for end in ends(token) for j in by_bytes[1].get(end, ())}
    return np.array(sorted(found), np.int64)


class Aligner:
    """Aligns texts as tokenizers A (byte-level BPE) and B (pieces) cut them."""

    def __init__(self, vocabulary: str, model: bytes):
        self.encoder = Encoder(vocabulary, special=False)
        self.pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
        known = self.encoder.vocabulary.bytes
        self.a = Side([known[i] for i in range(len(known))])
        self.b = Side(piece_bytes(self.pieces))
        self.pairs = possible_pairs(self.a.bytes, self.b.bytes)
        ids = [b"%d" % i for i in range(max(len(known), len(self.b.bytes)))]
        self.digits = np.array([len(i) for i in ids])
        self.shown = np.frombuffer(b"".join([i.ljust(DIGITS) for i in ids]), np.uint8).reshape(-1, DIGITS)

    def encode(self, texts: list[str]) -> tuple[list[bytes], list[bytes]]:
        """Packed ids of A and B; none for texts that B does not encode byte by byte
        (A always does)."""
        a, b, known = self.encoder.encode([" " + t for t in texts]), [], self.b.bytes.__getitem__
        for i, (text, ids) in enumerate(zip(texts, self.pieces.encode(texts, num_threads=1))):
            true = text and b"".join(map(known, ids)) == (" " + text).encode()
            b.append(np.array(ids, "<u4").tobytes() if true else b"")
            a[i] = a[i] if true else b""
        return a, b

    def align_windows(self, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Groups of windows that stand one after another.

        Returns the last A token and the last B token of each group, the groups in
        writing (each ends with ``;``) and where each ends there.
        """
        a_ends, b_ends = np.cumsum(self.a.sizes[a]), np.cumsum(self.b.sizes[b])
        shared = np.intersect1d(a_ends, b_ends, assume_unique=True)
        a_last, b_last = np.searchsorted(a_ends, shared), np.searchsorted(b_ends, shared)
        # A group's A tokens come first, so each token moves up by the other side's before it.
        a_place = np.arange(len(a)) + np.append(0, b_last + 1)[np.searchsorted(shared, a_ends)]
        b_place = np.arange(len(b)) + (a_last + 1)[np.searchsorted(shared, b_ends)]
        token = np.empty(len(a) + len(b), np.int64)
        token[a_place], token[b_place] = a, b
        letters, size = np.empty((len(token), DIGITS + 1), np.uint8), self.digits[token]
        letters[:, :-1], mark = self.shown[token], np.full(len(token), ord(","), np.uint8)
        mark[a_place[a_last]], mark[b_place[b_last]] = ord("|"), ord(";")
        letters[np.arange(len(token)), size] = mark
        ends = np.cumsum(size + 1)[b_place[b_last]]
        return a_last, b_last, letters[np.arange(DIGITS + 1) <= size[:, None]], ends

    def align(self, texts: list[str]) -> list[tuple[int, int, str, bytes]]:
        """For each text: numbers of A and B tokens, groups, and packed link numbers."""
        a_ids, b_ids = self.encode(texts)
        a, b = (np.frombuffer(b"".join(ids), "<u4").astype(np.int64) for ids in (a_ids, b_ids))
        a_starts, b_starts = (np.cumsum(side.sizes[ids]) - side.sizes[ids] for side, ids in ((self.a, a), (self.b, b)))
        anchors = np.intersect1d(a_starts[self.a.spaced[a]], b_starts[self.b.spaced[b]], assume_unique=True)
        # Windows as ranges of tokens; equal pairs of ranges are one window.
        i, j = np.append(np.searchsorted(a_starts, anchors), len(a)), np.append(np.searchsorted(b_starts, anchors), len(b))
        key = mixed(Hashes(a).of(i[:-1], i[1:])) + mixed(Hashes(b).of(j[:-1], j[1:]) + np.uint64(BASE))
        _, first, window = np.unique(key, return_index=True, return_inverse=True)
        a_some, b_some = a[ranges(i[first], i[first + 1])], b[ranges(j[first], j[first + 1])]
        a_last, b_last, written, ends = self.align_windows(a_some, b_some)
        links = np.searchsorted(self.pairs, a_some[a_last] << 32 | b_some[b_last]).astype("<u4").tobytes()
        edges = np.searchsorted(a_last, np.append(0, np.cumsum(i[first + 1] - i[first])))  # groups before each window
        cuts, edges, written = np.append(0, ends)[edges].tolist(), edges.tolist(), written.tobytes()
        groups = [written[p:q] for p, q in zip(cuts, cuts[1:])]
        linked = [links[4 * p:4 * q] for p, q in zip(edges, edges[1:])]
        sizes = [len(ids) // 4 for ids in a_ids], [len(ids) // 4 for ids in b_ids]
        bounds = np.searchsorted(i[:-1], np.append(0, np.cumsum(sizes[0]))).tolist()
        out, window = [], window.tolist()
        for n_a, n_b, p, q in zip(*sizes, bounds, bounds[1:]):
            own = window[p:q]
            out.append((n_a, n_b, b"".join(map(groups.__getitem__, own))[:-1].decode(), b"".join(map(linked.__getitem__, own))))
        return out


@functools.lru_cache(maxsize=1)
def aligner(vocabulary: str, model: bytes) -> Aligner:
    """One aligner a process, so that what its encoder remembers serves all tasks."""
    return Aligner(vocabulary, model)


def align_texts(docs: DataFrame, vocabulary: str, model: bytes) -> DataFrame:
    """Alignments of rows (doc_id, text).

    Returns doc_id, n_a, n_b, groups (``a1,a2|b1;a3|b2,b3``: ids of A and B, group by
    group) and links (packed numbers in ``possible_pairs``, one a group).  Both tokenizers
    see the text after a space.  Null and empty texts, and those that B does not encode
    byte by byte, have no tokens.  Repeated and null doc_ids are rows like any other.
    """
    shipped = docs.sparkSession.sparkContext.broadcast((vocabulary, model))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        align = aligner(*shipped.value).align
        for batch in slices(batches, most=SLICE):
            found = align([text or "" for text in batch.column("text").to_pylist()])
            kinds = (pa.int64(), pa.int64(), pa.string(), pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *map(pa.array, zip(*found), kinds)],
                                             names=["doc_id", "n_a", "n_b", "groups", "links"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, n_a long, n_b long, groups string, links binary")


def count_links(aligned: DataFrame, possible: int) -> np.ndarray:
    """How often each possible pair is linked in all texts.  Tasks add up their own
    links first; what reaches the driver has at most ``possible`` rows."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(possible, np.int64)
        for batch in batches:
            for links in batch.column("links"):
                np.add.at(counts, np.frombuffer(links.as_buffer() or b"", "<u4"), 1)
        said = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(said), pa.array(counts[said])], names=["pair", "n"])

    rows = aligned.select("links").mapInArrow(run, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).toArrow()
    out = np.zeros(possible, np.int64)
    out[rows.column("pair").to_numpy()] = rows.column("n").to_numpy()
    return out


def judge_links(aligned: DataFrame, pairs: np.ndarray, counts: np.ndarray) -> DataFrame:
    """Add n_links, n_best (links whose count is the highest of their B token) and
    count_sum (over the text's links) in the place of ``links``."""
    token = pairs & 0xFFFFFFFF
    highest = np.zeros(int(token.max(initial=0)) + 1, np.int64)
    np.maximum.at(highest, token, counts)
    shipped: Broadcast = aligned.sparkSession.sparkContext.broadcast((counts, counts == highest[token]))
    rest = [c for c in aligned.columns if c != "links"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, best = shipped.value
        for batch in batches:
            links = [np.frombuffer(x.as_buffer() or b"", "<u4") for x in batch.column("links")]
            sums = [[len(x) for x in links], [int(best[x].sum()) for x in links], [int(counts[x].sum()) for x in links]]
            yield pa.RecordBatch.from_arrays([*map(batch.column, rest), *(pa.array(s, pa.int64()) for s in sums)],
                                             names=[*rest, "n_links", "n_best", "count_sum"])

    schema = ", ".join(f"`{name}` {kind}" for name, kind in aligned.select(rest).dtypes)
    return aligned.mapInArrow(run, schema + ", n_links long, n_best long, count_sum long")


def aligned_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Align all documents and say how well their links agree with the corpus."""
    vocabulary, model = read_vocabulary(), read_model()
    known = Vocabulary(vocabulary).bytes
    pairs = possible_pairs([known[i] for i in range(len(known))],
                           piece_bytes(sentencepiece.SentencePieceProcessor(model_proto=model)))
    groups = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    aligned = staged(align_texts(read_table(spark, folder, "documents"), vocabulary, model)
                     .select("doc_id", "n_a", "n_b", F.expr("octet_length(links) div 4").alias("n_groups"),
                             groups.alias("groups_sha256"), "links"), "aligned")
    return judge_links(aligned, pairs, count_links(aligned, len(pairs)))
