"""Token counts that follow edits.

A document keeps a segment tree: its leaves are runs of pre-tokens with their
characters and tokens, inner nodes hold sums.  An edit encodes again only from just
before the touched leaf up to the next leaf that begins where it did, and updates
the sums above.  Pre-tokens look ahead by a character and never back, so all other
leaves stay true.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator

import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame

# The split pattern that belongs to the public byte-level vocabularies.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LEAF = 64
CACHED = 400_000
EDIT = "struct<start: bigint, length: bigint, text: string>"


def read_ranks(path: str | None = None) -> dict[bytes, int]:
    """A rank file (base64 token and rank per line); by default the one in TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class Counter:
    """Counts tokens of pre-tokens; the most recent distinct ones are remembered."""

    def __init__(self, ranks: dict[bytes, int]):
        self.split = regex.compile(PATTERN)
        self.encoding = tiktoken.Encoding("counts", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.known: dict[str, int] = {}

    def of(self, piece: str) -> int:
        n = self.known.get(piece)
        if n is None:
            if len(self.known) >= CACHED:
                self.known.clear()
            n = self.known[piece] = len(self.encoding.encode_ordinary(piece))
        return n


class Tree:
    """Segment tree over leaves of (characters, tokens)."""

    def __init__(self, leaves: list[tuple[int, int]]):
        self.width = 1 << max(len(leaves) - 1, 0).bit_length()
        blank = [0] * self.width
        self.chars, self.tokens = (blank + [x[k] for x in leaves] + [0] * (self.width - len(leaves)) for k in (0, 1))
        for i in range(self.width - 1, 0, -1):
            self.add_up(i)

    def add_up(self, i: int) -> None:
        self.chars[i] = self.chars[2 * i] + self.chars[2 * i + 1]
        self.tokens[i] = self.tokens[2 * i] + self.tokens[2 * i + 1]

    def leaves(self) -> list[tuple[int, int]]:
        return list(zip(self.chars[self.width:], self.tokens[self.width:]))

    def find(self, place: int) -> tuple[int, int]:
        """The leaf that holds a character, and the leaf's first character."""
        i, start = 1, 0
        while i < self.width:
            i *= 2
            if place - start >= self.chars[i] and self.chars[i + 1]:
                start += self.chars[i]
                i += 1
        return i - self.width, start

    def replace(self, first: int, end: int, fresh: list[tuple[int, int]]) -> Tree:
        """Put ``fresh`` in the place of leaves [first, end).  Sums are updated on the
        way up; only where the new leaves do not fit is the tree laid out again."""
        if len(fresh) > end - first:
            old = self.leaves()
            return Tree([x for x in old[:first] + fresh + old[end:] if x[0]])
        touched = range(self.width + first, self.width + end)
        for i, leaf in zip(touched, fresh + [(0, 0)] * (end - first - len(fresh))):
            self.chars[i], self.tokens[i] = leaf
        level = set(touched)
        while level := {i // 2 for i in level if i > 1}:
            for i in level:
                self.add_up(i)
        return self


def gather(pieces: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Leaves of LEAF pre-tokens each."""
    return [tuple(map(sum, zip(*pieces[i:i + LEAF]))) for i in range(0, len(pieces), LEAF)]


def build(counter: Counter, text: str) -> Tree:
    found, known, of, leaves = counter.split.findall(text), counter.known, counter.of, []
    for i in range(0, len(found), LEAF):
        part = found[i:i + LEAF]
        leaves.append((sum(map(len, part)), sum([known.get(p) or of(p) for p in part])))
    return Tree(leaves)


def edit(counter: Counter, text: str, tree: Tree, start: int, length: int, new: str) -> tuple[str, Tree, int]:
    """The edited text, its tree, and how many characters were encoded again."""
    start = min(max(start, 0), len(text))
    end = min(start + max(length, 0), len(text))
    edited, moved = text[:start] + new + text[end:], len(new) - (end - start)
    first, at = tree.find(max(start - 2, 0))
    leaf, old_start = first + 1, at + tree.chars[tree.width + first]  # the next leaf that may still be true
    pieces, place = [], at
    for match in counter.split.finditer(edited, at):
        while leaf < tree.width and (old_start < end or old_start + moved < place):
            old_start += tree.chars[tree.width + leaf]
            leaf += 1
        if leaf < tree.width and place == old_start + moved and place >= start + len(new):
            break
        pieces.append((match.end() - match.start(), counter.of(match.group())))
        place = match.end()
    else:
        leaf = tree.width
    return edited, tree.replace(first, leaf, gather(pieces)), place - at


def count_tokens(docs: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Token counts before and after edits, from rows (doc_id, text, edits, ...).

    ``edits`` is an array of (start, length, text) in characters, applied in order,
    each to the text that the one before left; positions beyond the text are moved
    to its end, a null text inserts nothing, null edits change nothing.  Returns
    doc_id, n_tokens, n_tokens_after, n_chars_after and n_encoded (characters encoded
    for the edits).  A null text is empty.  Texts are encoded whole, one at a time.
    """
    shipped = docs.sparkSession.sparkContext.broadcast(ranks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = Counter(shipped.value)
        for batch in batches:
            out = []
            for text, edits in zip(batch.column("text"), batch.column("edits")):
                text, encoded = text.as_py() or "", 0
                tree = build(counter, text)
                before = tree.tokens[1]
                for change in edits.as_py() or ():
                    if change:
                        text, tree, n = edit(counter, text, tree, change["start"] or 0, change["length"] or 0, change["text"] or "")
                        encoded += n
                out.append((before, tree.tokens[1], len(text), encoded))
            columns = list(zip(*out)) or [()] * 4
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *(pa.array(c, pa.int64()) for c in columns)],
                                             names=["doc_id", "n_tokens", "n_tokens_after", "n_chars_after", "n_encoded"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text", "edits").mapInArrow(
        run, f"doc_id {kind}, n_tokens long, n_tokens_after long, n_chars_after long, n_encoded long")
