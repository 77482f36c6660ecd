"""Counts after edits equal counts of the edited text encoded afresh."""

import random

import pytest

from pulseboard.llm import tokens


@pytest.fixture(scope="module")
def counter():
    return tokens.Counter(tokens.read_ranks())


def test_edits_keep_counts_exact(counter):
    rng = random.Random(2)
    pieces = ["the", " ", "  ", "\n", "'s", "don't", "42", "é", "!?", "\n\n  ", "a" * 30, "'", "re", " x"]
    for _ in range(150):
        text = "".join(rng.choices(pieces, k=rng.choice([0, 1, 40, 900])))
        tree = tokens.build(counter, text)
        for _ in range(8):
            start, length = rng.randrange(0, len(text) + 2), rng.choice([0, 1, 3, 200])
            new = "".join(rng.choices(pieces, k=rng.choice([0, 1, 5, 300])))
            want = text[:start] + new + text[start + length:]
            text, tree, _ = tokens.edit(counter, text, tree, start, length, new)
            assert text == want
            assert tree.tokens[1] == len(counter.encoding.encode_ordinary(text)) and tree.chars[1] == len(text)


def test_only_touched_regions_are_encoded(counter):
    text = "plain words here " * 20_000
    tree = tokens.build(counter, text)
    _, _, encoded = tokens.edit(counter, text, tree, 100_000, 3, "new")
    assert encoded < 1000


def test_odd_rows(spark):
    rows = [(1, None, None, 0), (1, "", [(5, 2, "hi")], 0), (None, "a b", [None, (0, 9, None)], 0)]
    df = spark.createDataFrame(rows, f"doc_id long, text string, edits array<{tokens.EDIT}>, n_tokens int")
    got = tokens.count_tokens(df, tokens.read_ranks()).collect()
    assert sorted((r.doc_id or 0, r.n_tokens, r.n_tokens_after, r.n_chars_after) for r in got) == [(0, 2, 0, 0), (1, 0, 0, 0), (1, 0, 1, 2)]
    assert tokens.count_tokens(df.limit(0), tokens.read_ranks()).count() == 0
