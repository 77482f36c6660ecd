"""Phrases whose words stand together more often than chance has it.

Phrase counts form a weighted acyclic automaton for each language: a state for every
beginning of a phrase, an arc for every word that follows, and on the arc how often it is
taken.  A state is known by the hash of the words that lead to it, so shards of text build
their arcs apart, from their sorted n-grams, and equal arcs are united by adding their
weights.  The automaton grows a word at a time: only arcs whose both parts are frequent
can be frequent themselves, and only those are counted.

The counts of a phrase's parts come from the automaton too.  The first words' counts lie
on the phrase's own path; those of the last words are handed on by the phrase without
its first word, which the round before has built.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pulseboard.llm.bitfilter import bit_filter, passes
from pulseboard.llm.storage import read_table, staged
from pulseboard.llm.text import BASE, LOWER, Hashes, mixed, slices, text_bytes

LEAST = 100
LONGEST = 5
MOST = 2000
GROUPS = 64

ENDS = np.zeros(256, bool)  # bytes that end a piece of text; no phrase crosses them
ENDS[[*b".,;:!?\n\v\f\r"]] = True
BETWEEN = ENDS.copy()
BETWEEN[[*b" \t"]] = True


def start_state(lang: str) -> int:
    return int.from_bytes(hashlib.blake2b(lang.encode(), digest_size=8).digest(), "little")


def follow(state: np.ndarray, label: np.ndarray) -> np.ndarray:
    """The state that a word leads to."""
    return mixed(state * np.uint64(BASE) + label)


class Pieces:
    """Words of a batch (text, lang), their pieces, and the states they start from."""

    def __init__(self, batch: pa.RecordBatch):
        data, bounds = text_bytes(batch.column("text"))
        self.data = data = LOWER[data]
        solid = ~BETWEEN[data]
        inner = bounds[(bounds > 0) & (bounds < len(data))]  # a text's edge also parts words
        first, last = solid.copy(), solid.copy()
        first[1:] &= ~solid[:-1]
        last[:-1] &= ~solid[1:]
        first[inner], last[inner - 1] = solid[inner], solid[inner - 1]
        self.starts, self.ends = np.flatnonzero(first), np.flatnonzero(last) + 1
        self.word = mixed(Hashes(data).of(self.starts, self.ends))
        text = np.searchsorted(bounds, self.starts, "right")
        self.piece = np.cumsum(ENDS[data])[self.starts] + text
        langs = batch.column("lang").dictionary_encode()
        self.langs = langs.dictionary.to_pylist()
        self.lang = langs.indices.to_numpy()[text - 1]
        self.root = np.array([start_state(x) for x in self.langs], np.uint64)[self.lang]

    def states(self, n: int) -> np.ndarray:
        """The state after ``n`` words, by first word; piece edges are not looked at."""
        state = self.root[:max(len(self.word) - n + 1, 0)]
        for k in range(n):
            state = follow(state, self.word[k:k + len(state)])
        return state


def arcs_of(state: np.ndarray, label: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A shard's distinct arcs, in order: where each occurs first, and how often."""
    order = np.lexsort((label, state))
    fresh = np.ones(len(order), bool)
    fresh[1:] = (np.diff(state[order]) != 0) | (np.diff(label[order]) != 0)
    at = np.flatnonzero(fresh)
    return order[at], np.diff(np.append(at, len(order)))


def count_words(docs: DataFrame) -> DataFrame:
    """(lang, word, n) of all words; in rows without a word, n is the number of all the
    language's words."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            text = Pieces(batch)
            at, n = arcs_of(text.root, text.word)
            raw = text.data.tobytes()
            words = [raw[a:b] for a, b in zip(text.starts[at].tolist(), text.ends[at].tolist())]
            totals = np.bincount(text.lang, minlength=len(text.langs))
            langs = text.langs + [text.langs[i] for i in text.lang[at]]
            word = pa.array([None] * len(text.langs) + words, pa.binary()).cast(pa.string())
            yield pa.RecordBatch.from_arrays([pa.array(langs, pa.string()), word, pa.array(np.concatenate([totals, n]), pa.int64())],
                                             names=["lang", "word", "n"])

    return docs.mapInArrow(run, "lang string, word string, n long").groupBy("lang", "word").agg(F.sum("n").alias("n"))


def with_states(words: DataFrame) -> DataFrame:
    """Add each word's label and the state it leads to.  Both follow from the word, so
    they are worked out for counted words and need not travel with every count."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "word"):
            data, bounds = text_bytes(batch.column("word"))
            label = mixed(Hashes(data).of(bounds[:-1], bounds[1:]))
            root = np.array([start_state(x) for x in batch.column("lang").to_pylist()], np.uint64)
            yield (batch.append_column("label", pa.array(label.view(np.int64)))
                   .append_column("target", pa.array(follow(root, label).view(np.int64))))

    return words.mapInArrow(run, "lang string, word string, n long, label long, target long")


def count_arcs(docs: DataFrame, length: int, frequent: np.ndarray) -> DataFrame:
    """(state, label, n) of phrases of ``length`` words whose first and last
    ``length - 1`` words may both be frequent."""
    shipped = docs.sparkSession.sparkContext.broadcast(frequent)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            text = Pieces(batch)
            state = text.states(length - 1)
            known = passes(shipped.value, state)
            near = text.piece[:len(state) - 1] == text.piece[length - 1:] if len(state) else np.empty(0, bool)
            first = np.flatnonzero(known[:-1] & known[1:] & near)
            state, label = state[first], text.word[first + length - 1]
            at, n = arcs_of(state, label)
            yield pa.RecordBatch.from_arrays([pa.array(state[at].view(np.int64)), pa.array(label[at].view(np.int64)), pa.array(n, pa.int64())],
                                             names=["state", "label", "n"])

    return docs.mapInArrow(run, "state long, label long, n long").groupBy("state", "label").agg(F.sum("n").alias("a"))


def with_targets(arcs: DataFrame) -> DataFrame:
    """Add the state that each arc leads to."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            state, label = (batch.column(c).to_numpy().view(np.uint64) for c in ("state", "label"))
            yield batch.append_column("target", pa.array(follow(state, label).view(np.int64)))

    return arcs.select("state", "label", "a").mapInArrow(run, "state long, label long, a long, target long")


def longer_phrases(arcs: DataFrame, shorter: DataFrame, words: DataFrame) -> DataFrame:
    """Walk each frequent arc from the phrase it continues.

    ``heads`` are the counts of the phrase's first 1, 2, ... words and ``tails`` those
    of what stands behind them.
    """
    head = shorter.select(F.col("target").alias("state"), "lang", F.col("phrase").alias("first"), F.col("a").alias("first_a"), "heads")
    tail = shorter.select("lang", F.col("phrase").alias("rest"), F.col("a").alias("rest_a"), "tails")
    phrase = F.concat_ws(" ", "first", "word")
    return (with_targets(arcs).join(head, "state").join(words, "label").withColumn("phrase", phrase)
            .withColumn("rest", F.expr("substring(phrase, instr(phrase, ' ') + 1)")).join(tail, ["lang", "rest"])
            .select("lang", "phrase", "target", "a", F.concat("heads", F.array("first_a")).alias("heads"),
                    F.concat(F.array("rest_a"), "tails").alias("tails"), "first", "rest"))


def weakest_cut(total: Column) -> Column:
    """The cut with the lowest score: (score, k, l, r).  Products are exact up to 38 digits."""
    wide = lambda c: c.cast("decimal(19,0)")

    def cut(left: Column, k: Column) -> Column:
        right = F.get("tails", k)
        score = F.call_function("div", F.lit(1000).cast("decimal(4,0)") * wide(F.col("a")) * wide(total), wide(left) * wide(right))
        return F.struct(score.alias("score"), k.alias("k"), left.alias("l"), right.alias("r"))
    return F.array_min(F.transform("heads", cut))


def collocations(docs: DataFrame, least: int = LEAST, longest: int = LONGEST, most: int = MOST) -> DataFrame:
    """The ``most`` best phrases of 2 to ``longest`` words in each language.

    From docs (text, lang): lang, rank, phrase, a (its count), l and r (those of its parts
    at the weakest cut), n (words of the language) and score, 1000 * a * n / (l * r).
    Words are lower-cased in A-Z; phrases stay between punctuation marks and line ends
    and occur ``least`` times.  A phrase that only occurs inside a longer one is left out.
    Null texts are empty, a null language is ``und``; repeated rows count each time.
    """
    docs = docs.select("text", F.coalesce("lang", F.lit("und")).alias("lang"))
    counted = staged(with_states(count_words(docs).where((F.col("n") >= least) | F.col("word").isNull())), "words")
    totals = counted.where("word IS NULL").select("lang", "n")
    words = counted.where("word IS NOT NULL")
    none = F.array().cast("array<long>")
    shorter = words.select("lang", F.col("word").alias("phrase"), "target", F.col("n").alias("a"), none.alias("heads"), none.alias("tails"))
    words, found = words.select("label", "word").distinct(), []
    for length in range(2, longest + 1):
        arcs = count_arcs(docs, length, bit_filter(shorter, "target")).where(F.col("a") >= least)
        shorter = staged(longer_phrases(arcs, shorter, words), f"phrases{length}")
        found.append(shorter)
    phrases = found[0]
    for more in found[1:]:
        phrases = phrases.unionByName(more)
    # What occurs as often inside a phrase longer by one word occurs only there.
    inside = phrases.select("lang", F.explode(F.array(F.struct(F.col("first").alias("phrase"), F.element_at("heads", -1).alias("a")),
                                                      F.struct(F.col("rest").alias("phrase"), F.get("tails", F.lit(0)).alias("a")))).alias("part"),
                            F.col("a").alias("whole")).where("part.a = whole").select("lang", "part.phrase").distinct()
    scored = (phrases.join(inside, ["lang", "phrase"], "left_anti").join(totals, "lang")
              .withColumn("cut", weakest_cut(F.col("n"))).select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score"))
    best = [F.desc("score"), F.desc("a"), "phrase"]
    group = F.pmod(F.xxhash64("phrase"), F.lit(GROUPS))
    for keys in (["lang", group], ["lang"]):  # a language's best are among the best of its groups
        scored = scored.withColumn("rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*best))).where(F.col("rank") <= most)
    return scored.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def document_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The best phrases of each language in all documents."""
    return collocations(read_table(spark, folder, "documents"))
