"""Near-duplicate groups against all pairs compared in plain Python."""

import random

import numpy as np

from pulseboard.llm import neardup

DOCS = "doc_id long, text string"


def brute_force(rows, n, percent=80):
    sets = []
    for _, text in rows:
        w = (text or "").lower().split(" ")
        w = [x for x in w if x]
        sets.append({tuple(w[i:i + n]) for i in range(max(1, len(w) - n + 1))} if w else set())
    group = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            both = len(sets[i] & sets[j])
            if sets[i] and group[i] != group[j] and 100 * both >= percent * len(sets[i] | sets[j]):
                old = group[i]
                group = [group[j] if g == old else g for g in group]
    low = {}
    for (doc, _), g in zip(rows, group):
        low[g] = min(low.get(g, doc), doc)
    return sorted((doc, len(s), low[g]) for (doc, _), s, g in zip(rows, sets, group))


def made_up_corpus(seed, groups=12):
    rng = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(900)]
    passage = rng.choices(vocabulary, k=45)
    texts = [None, "", "  ", "Only", "only", "two words", "two words here"]
    for g in range(groups):
        base = rng.choices(vocabulary, k=rng.choice([8, 40, 150, 400]))
        for _ in range(rng.choice([1, 2, 30])):
            copy = list(base)
            for _ in range(int(len(copy) * rng.choice([0, 0.01, 0.03, 0.06]))):
                copy[rng.randrange(len(copy))] = rng.choice(vocabulary)
            texts.append(" ".join(copy + (passage if g % 3 == 0 else [])))
    texts += [" ".join(rng.choices(vocabulary, k=20) + passage) for _ in range(40)]
    rng.shuffle(texts)
    return [(i * 3, t) for i, t in enumerate(texts)]


def test_groups_equal_brute_force(spark):
    for seed in (1, 2):
        rows = made_up_corpus(seed)
        got = neardup.near_duplicates(spark.createDataFrame(rows, DOCS), n=4).collect()
        assert sorted((r.doc_id, r.n_shingles, r.component_id) for r in got) == brute_force(rows, 4)
        assert all(r.kept == (r.doc_id == r.component_id) for r in got)


def test_large_family_is_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(neardup, "BLOCK", 8)
    rows = made_up_corpus(3, groups=6)
    got = neardup.near_duplicates(spark.createDataFrame(rows, DOCS).repartition(5), n=4).collect()
    assert sorted((r.doc_id, r.n_shingles, r.component_id) for r in got) == brute_force(rows, 4)


def test_copies_with_text_added_are_linked(spark):
    rng, rows = random.Random(4), []
    for k in range(150):
        base = [f"p{rng.randrange(10**6)}" for _ in range(200)]
        rows += [(2 * k, " ".join(base)), (2 * k + 1, " ".join(base + [f"q{rng.randrange(10**6)}" for _ in range(49)]))]
    got = neardup.near_duplicates(spark.createDataFrame(rows, DOCS), n=4).collect()
    assert sorted((r.doc_id, r.n_shingles, r.component_id) for r in got) == brute_force(rows, 4)


def test_chains_of_revisions_stay_whole(spark):
    rng, rows = random.Random(5), []
    for _ in range(25):
        text = [f"r{rng.randrange(10**6)}" for _ in range(600)]
        for _ in range(20):
            rows.append((len(rows), " ".join(text)))
            at = rng.randrange(550)
            text = text[:at] + [f"r{rng.randrange(10**6)}" for _ in range(48)] + text[at + 48:]
    got = neardup.near_duplicates(spark.createDataFrame(rows, DOCS), n=4).collect()
    assert sorted((r.doc_id, r.n_shingles, r.component_id) for r in got) == brute_force(rows, 4)


def test_repeated_ids_and_empty_table(spark):
    rows = [(1, "a b c d e f"), (1, "a b c d e f"), (1, "x y z"), (2, "x y z"), (None, None)]
    got = neardup.near_duplicates(spark.createDataFrame(rows, DOCS)).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in got) == [(0, 0), (1, 1), (1, 1), (1, 1), (2, 1)]
    assert neardup.near_duplicates(spark.createDataFrame([], DOCS)).count() == 0


def test_rows_are_compared_by_text_and_not_by_id(spark):
    rng = random.Random(6)
    long, other = ([f"v{rng.randrange(10**6)}" for _ in range(300)] for _ in range(2))
    rows = [(1, " ".join(other)), (1, " ".join(long)), (5, " ".join(long + ["end"])), (None, " ".join(other[2:])), (7, " ".join(other[1:]))]
    df = spark.createDataFrame([(*r, "x", 1) for r in rows], DOCS + ", class_id string, family long")
    got = neardup.near_duplicates(df).collect()
    assert sorted((r.doc_id or 0, r.component_id) for r in got) == [(0, 1), (1, 1), (1, 1), (5, 1), (7, 1)]


def test_small_sets_always_meet_in_a_list():
    rng = np.random.default_rng(7)
    for union in range(5, neardup.RETAINED + 1):
        for _ in range(40):
            values = np.sort(rng.integers(0, 1 << 63, union).astype(np.uint64))
            apart = rng.permutation(union)[:union // 5]
            half = rng.integers(0, len(apart) + 1)
            a, b = np.delete(values, apart[:half]), np.delete(values, apart[half:])
            keys, ends = neardup.list_keys(np.concatenate([a, b]), np.array([0, len(a), len(a) + len(b)]))
            assert set(keys[:ends[1]]) & set(keys[ends[1]:])
