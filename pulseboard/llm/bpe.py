"""Byte-level BPE: texts to token ids and back.

A word's parts stand in one array and, beside it, the rank of joining each part with
the next.  The smallest rank is looked for again and again; the boundary there goes and
the two ranks beside it are refreshed.  Many words take these steps together, a row
each.  Words of more than ``SHORT`` bytes keep the
ranks in a heap instead, which gives the same tokens without a scan for each join.

Ids are packed as little-endian unsigned 32-bit integers, the form that training data
is stored in.
"""

from __future__ import annotations

import bisect
import functools
import heapq
import json
import os
import re
import struct
from collections.abc import Iterator
from itertools import zip_longest

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulseboard.llm.storage import read_table
from pulseboard.llm.text import slices
from pulseboard.llm.tokens import PATTERN

SHORT = 128
CACHED = 300_000
TOGETHER = 4096
NEVER, NOTHING = np.uint64(1 << 62), np.uint64(0xFFFFFFFF)
WHITE = r" \t-\r\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
# No pre-token holds white space after another character, so these stretches can be split on their own.
STRETCH = re.compile(f"[{WHITE}]*[^{WHITE}]+|[{WHITE}]+")


def byte_letters() -> dict[str, int]:
    """The letters that stand for bytes in vocabulary files: a printable Latin-1
    character for itself, those from U+0100 on for all other bytes in order."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class Vocabulary:
    """Tokens, joins and special tokens of a vocabulary file (its JSON text)."""

    def __init__(self, source: str):
        described, letter = json.loads(source), byte_letters()
        ids = described["model"]["vocab"]
        self.special = {t["content"]: t["id"] for t in described["added_tokens"]}
        self.bytes = {i: bytes(map(letter.__getitem__, token)) for token, i in ids.items() if token not in self.special}
        self.bytes |= {i: token.encode() for token, i in self.special.items()}
        self.byte_ids = [0] * 256
        for token, i in ids.items():
            if len(token) == 1:
                self.byte_ids[letter[token]] = i
        # (left, right) -> rank and joined token; each pair is one number
        merges = [(ids[a] << 32 | ids[b], rank << 32 | ids[a + b]) for rank, (a, b) in enumerate(described["model"]["merges"])]
        self.joins = dict(merges)
        self.pairs, self.ranks = np.array(sorted(merges), np.uint64).T.copy()
        self.letters = np.array(self.byte_ids, np.uint64)

    def rank_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pair = left << np.uint64(32) | right
        at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        return np.where(self.pairs[at] == pair, self.ranks[at], NEVER)

    def join(self, words: list[bytes]) -> list[bytes]:
        """Packed token ids of pre-tokens.  Words of about one length share the arrays."""
        packed = [b""] * len(words)
        order = sorted(range(len(words)), key=lambda i: len(words[i]))
        short = bisect.bisect_right(order, SHORT, key=lambda i: len(words[i]))
        for start in range(0, short, TOGETHER):
            some = order[start:min(start + TOGETHER, short)]
            for i, ids in zip(some, self.join_short([words[i] for i in some])):
                packed[i] = ids
        for i in order[short:]:
            packed[i] = np.array(self.join_long([self.byte_ids[b] for b in words[i]]), "<u4").tobytes()
        return packed

    def join_short(self, words: list[bytes]) -> list[bytes]:
        width = len(words[-1]) + 1
        sizes = np.array([len(w) for w in words])
        column, place = np.arange(width), np.arange(len(words))
        parts = self.letters[np.frombuffer(b"".join([w.ljust(width, b" ") for w in words]), np.uint8)].reshape(-1, width)
        parts[column >= sizes[:, None]] = NOTHING
        ranks = np.full(parts.shape, NEVER)
        ranks[:, :-1] = self.rank_of(parts[:, :-1], parts[:, 1:])
        done = np.empty(parts.shape, "<u4")
        while len(place):
            row, least = np.arange(len(place)), ranks.argmin(1)
            joined = ranks[row, least]
            going = joined < NEVER
            if not going.all():
                done[place[~going]] = parts[~going]
                place, parts, ranks, least, joined = place[going], parts[going], ranks[going], least[going], joined[going]
                row = row[:len(place)]
            sizes[place] -= 1
            # A boundary goes: what stands behind it moves up by one.
            behind = column[:-1] > least[:, None]
            parts[:, :-1] = np.where(behind, parts[:, 1:], parts[:, :-1])
            ranks[:, :-1] = np.where(behind | (column[:-1] == least[:, None]), ranks[:, 1:], ranks[:, :-1])
            parts[:, -1] = NOTHING
            parts[row, least] = joined & NOTHING
            ranks[row, least] = self.rank_of(parts[row, least], parts[row, np.minimum(least + 1, width - 1)])
            inner = np.flatnonzero(least)
            before = least[inner] - 1
            ranks[inner, before] = self.rank_of(parts[inner, before], parts[inner, before + 1])
        return [ids[:n].tobytes() for ids, n in zip(done, sizes)]

    def join_long(self, parts: list[int]) -> list[int]:
        rank_of, n = self.joins.get, len(parts)
        before, after = list(range(-1, n - 1)), list(range(1, n + 1))
        heap = [(rank, i) for i in range(n - 1) if (rank := rank_of(parts[i] << 32 | parts[i + 1])) is not None]
        heapq.heapify(heap)
        while heap:
            rank, i = heapq.heappop(heap)
            j = after[i]
            if parts[i] < 0 or j >= n or rank_of(parts[i] << 32 | parts[j]) != rank:
                continue  # one of the two has been joined since
            parts[i], parts[j], after[i] = rank & 0xFFFFFFFF, -1, after[j]
            if after[j] < n:
                before[after[j]] = i
            for a, b in ((before[i], i), (i, after[i])):
                if a >= 0 and b < n and (rank := rank_of(parts[a] << 32 | parts[b])) is not None:
                    heapq.heappush(heap, (rank, a))
        return [p for p in parts if p >= 0]


class Encoder:
    """Encodes and decodes whole texts.  Where ``special`` is off, the strings of
    special tokens are ordinary text."""

    def __init__(self, source: str, special: bool = True):
        self.vocabulary = Vocabulary(source)
        self.split = regex.compile(PATTERN)
        self.known: dict[str, bytes] = {}  # packed ids of stretches and of words
        marks = self.vocabulary.special if special else {}
        self.marks = {text: struct.pack("<I", i) for text, i in marks.items()}
        self.cut = re.compile("(" + "|".join(map(re.escape, sorted(marks, key=len, reverse=True))) + ")") if marks else None

    def learn(self, stretches: set[str]) -> None:
        """Add the packed ids of stretches to the known ones."""
        # Letters behind one space or none are a single word; most stretches are.
        whole = {stretch for stretch in stretches if stretch.removeprefix(" ").isalpha()}
        split = {stretch: self.split.findall(stretch) for stretch in stretches - whole}
        whole.update(*split.values())
        words = [word for word in whole if word not in self.known]
        self.known.update(zip(words, self.vocabulary.join([word.encode() for word in words])))
        for stretch, found in split.items():
            if len(found) > 1:
                self.known[stretch] = b"".join([self.known[word] for word in found])

    def encode(self, texts: list[str]) -> list[bytes]:
        """Packed ids of each text."""
        if len(self.known) > CACHED:
            self.known.clear()
        pieces = [self.cut.split(text) if self.cut else [text] for text in texts]
        found = [[STRETCH.findall(piece) for piece in text[::2]] for text in pieces]
        said = set().union(*(piece for text in found for piece in text))
        self.learn({stretch for stretch in said if stretch not in self.known})
        ids = self.known.__getitem__
        return [b"".join([part for piece, mark in zip_longest(text, marked[1::2])
                          for part in (b"".join(map(ids, piece)), self.marks.get(mark, b""))])
                for text, marked in zip(found, pieces)]

    def decode(self, packed: bytes) -> str:
        """The text of packed ids; bytes that are no UTF-8 become U+FFFD."""
        ids = memoryview(packed).cast("I").tolist()
        return b"".join(map(self.vocabulary.bytes.__getitem__, ids)).decode("utf-8", "replace")


@functools.lru_cache(maxsize=2)
def encoder(source: str, special: bool = True) -> Encoder:
    """One encoder a process, so that its memory of words serves all tasks."""
    return Encoder(source, special)


def read_vocabulary(path: str | None = None) -> str:
    """A vocabulary file's JSON text; by default the one in TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


def encode_texts(docs: DataFrame, vocabulary: str, special: bool = True) -> DataFrame:
    """Token ids of rows (doc_id, text): doc_id and ids (packed).

    A null or empty text has no ids; repeated and null doc_ids are rows like any other.
    """
    shipped = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(shipped.value, special).encode
        for batch in slices(batches):
            ids = encode([text or "" for text in batch.column("text").to_pylist()])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(ids, pa.binary())], names=["doc_id", "ids"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, ids binary")


def decode_tokens(encoded: DataFrame, vocabulary: str) -> DataFrame:
    """Texts of rows (doc_id, ids): doc_id, ids and text.  Null ids give an empty text."""
    shipped = encoded.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decode = encoder(shipped.value).decode
        for batch in slices(batches, "ids"):
            texts = [decode(ids.as_py() or b"") for ids in batch.column("ids")]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], names=["doc_id", "ids", "text"])

    kind = encoded.schema["doc_id"].dataType.simpleString()
    return encoded.select("doc_id", "ids").mapInArrow(run, f"doc_id {kind}, ids binary, text string")


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Encode all documents, decode the ids again, and digest both."""
    vocabulary = read_vocabulary()
    decoded = decode_tokens(encode_texts(read_table(spark, folder, "documents"), vocabulary), vocabulary)
    return decoded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                          F.sha2("ids", 256).alias("ids_sha256"), F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"))
