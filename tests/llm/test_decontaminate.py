"""Benchmark decontamination against a word-by-word greedy tiling."""

import random

import numpy as np

from pulseboard.llm import decontaminate as dc

DOCS, ITEMS = "doc_id long, text string", "item_id long, text string"


def greedy_tiles(item, text, least):
    """Covered words of ``item`` by trying every pair of positions."""
    free_i, free_t, covered = [True] * len(item), [True] * len(text), 0
    while True:
        best = (0, 0, 0)
        for i in range(len(item)):
            for j in range(len(text)):
                n = 0
                while i + n < len(item) and j + n < len(text) and free_i[i + n] and free_t[j + n] and item[i + n] == text[j + n]:
                    n += 1
                if n > best[0]:
                    best = (n, i, j)
        n, i, j = best
        if n < least:
            return covered
        covered += n
        free_i[i:i + n] = free_t[j:j + n] = [False] * n


def test_pairs_equal_plain_tiling(spark):
    rng = random.Random(8)
    vocabulary = [f"w{i}" for i in range(300)]
    items = [(i, rng.choices(vocabulary, k=rng.randrange(8, 40))) for i in range(12)]
    docs = []
    for d in range(60):
        words = rng.choices(vocabulary, k=rng.randrange(0, 60))
        for _, item in rng.sample(items, rng.randrange(0, 3)):
            parts = [item[a:a + 9] for a in range(0, len(item), 9)]
            rng.shuffle(parts)  # passages of the item in another order
            words += [w for p in parts[rng.randrange(0, 2):] for w in [*p, rng.choice(vocabulary)]]
        docs.append((d, words))
    want = sorted((d, i, greedy_tiles(item, words, 5)) for d, words in docs for i, item in items)
    got = dc.contamination(spark.createDataFrame([(d, " ".join(w).upper()) for d, w in docs], DOCS),
                           spark.createDataFrame([(i, " ".join(w)) for i, w in items], ITEMS)).collect()
    sizes = {i: len(w) for i, w in items}
    assert sorted((r.doc_id, r.item_id, r.n_covered) for r in got) == [w for w in want if w[2] >= 0.5 * sizes[w[1]]]
    assert got


def test_tiles_do_not_cross_marks_or_gaps():
    item, text = np.array([5, 6, 7, 8, 9, 5, 6, 7], np.uint64), np.array([5, 6, 7, 8, 9, 0, 5, 6], np.uint64)
    under, tiles = dc.tiled(item, text, 2)
    assert under.tolist() == [True] * 7 + [False] and tiles == 2


def test_odd_rows(spark):
    items = [(1, "one two"), (2, None), (3, ""), (4, "a b c d e f g h"), (4, "a b c d e f g h")]
    docs = [(1, "One two"), (2, "one two three"), (3, None), (4, ""), (None, "x a b c d e f g h"), (5, "a b c d e"), (5, "a b c d e")]
    got = dc.contamination(spark.createDataFrame(docs, DOCS), spark.createDataFrame(items, ITEMS)).collect()
    assert sorted((r.doc_id or 0, r.item_id, r.n_covered) for r in got) == [(1, 1, 2), (5, 4, 5)]
    assert dc.contamination(spark.createDataFrame([], DOCS), spark.createDataFrame([], ITEMS)).count() == 0


def test_items_that_repeat_themselves(spark):
    rng = random.Random(2)
    refrain, row = "sing it once again with me now".split(), "| 0 | 0 | 0 |".split()
    items = [(1, ["no"] * 40), (2, (refrain + ["la"]) * 4), (3, row * 6), (4, refrain + rng.choices("abcdefg", k=30))]
    docs = [(1, ["x"] + ["no"] * 40), (2, ["no"] * 21), (3, ["no"] * 19 + ["x"]), (4, refrain * 3 + ["la"]), (5, row * 3 + ["y"] + row), (6, refrain)]
    want = [(d, i, n) for d, words in docs for i, item in items if 2 * (n := greedy_tiles(item, words, 5)) >= len(item)]
    got = dc.contamination(spark.createDataFrame([(d, " ".join(w)) for d, w in docs], DOCS),
                           spark.createDataFrame([(i, " ".join(w)) for i, w in items], ITEMS)).collect()
    assert sorted((r.doc_id, r.item_id, r.n_covered) for r in got) == want and (1, 1, 40) in want
