"""Source mixing: targets, whole documents, closeness and odd rows."""

import re
from collections import defaultdict

from pulseboard.llm import mixing

DOCS = "doc_id long, source string, text string"


def targets_by_rounds(sizes, weights=(5, 2, 1)):
    """Reshare excess over three sizes until no source is above."""
    names = sorted((s for s in sizes if s is not None)) + [s for s in sizes if s is None]
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    target, free, left = {}, set(names), sum(sizes.values())
    while free:
        share = left / sum(weight[s] for s in free)
        over = {s for s in free if share * weight[s] >= 3 * sizes[s]}
        for s in over or free:
            target[s] = 3 * sizes[s] if over else share * weight[s]
        if not over:
            break
        free -= over
        left -= sum(target[s] for s in over)
    return target


def check(spark, rows):
    got = mixing.mix_sources(spark.createDataFrame(rows, DOCS)).collect()
    assert len(got) == len(rows)
    sizes, taken, longest = defaultdict(int), defaultdict(int), defaultdict(int)
    for _, source, text in rows:
        n = len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))
        sizes[source] += n
        longest[source] = max(longest[source], n)
    want = targets_by_rounds(dict(sizes))
    for r in got:
        assert r.source_size == sizes[r.source] and abs(r.target - want[r.source]) < 1e-6 * max(1, want[r.source])
        assert r.taken in {k * r.size for k in range(4)}
        taken[r.source] += r.taken
    for s in sizes:
        assert abs(taken[s] - want[s]) <= longest[s]
    return got


def test_targets_and_closeness(spark):
    rows = [(i, None if i % 11 == 0 else f"s{i % 7 if i % 3 else 0}", "w " * (i % 97)) for i in range(4000)]
    first = check(spark, rows)
    again = mixing.mix_sources(spark.createDataFrame(rows, DOCS).repartition(7)).collect()
    assert sorted(map(str, first)) == sorted(map(str, again))


def test_odd_rows(spark):
    check(spark, [(1, "a", None), (2, "a", ""), (2, "a", ""), (None, "b", "x y"), (3, None, "z")])
    check(spark, [(1, "a", None)])
    assert mixing.mix_sources(spark.createDataFrame([], DOCS)).count() == 0


def test_good_documents_come_first(spark):
    rows = [(i, "a", ("ordinary words here " if i % 2 else "x" * 40 + " ") * 9) for i in range(3000)]
    rows += [(9000 + i, "b", "w " * 200) for i in range(600)]
    got = [r for r in mixing.mix_sources(spark.createDataFrame(rows, DOCS)).collect() if r.source == "a"]
    share = {odd: sum(r.taken / r.size for r in got if r.doc_id % 2 == odd) for odd in (0, 1)}
    assert share[1] > share[0]
