"""Passage removal against every 50-byte string looked up in a dictionary."""

import random
import time

import numpy as np

from pulseboard.llm import passages

DOCS = "doc_id long, text string"


def brute_force(rows):
    first = {}
    for i, text in rows:
        raw = (text or "").encode()
        for p in range(len(raw) - 49):
            s = raw[p:p + 50]
            first[s] = min(first.get(s, i), i)
    out = []
    for i, text in rows:
        raw = (text or "").encode()
        gone = [False] * len(raw)
        for p in range(len(raw) - 49):
            if first[raw[p:p + 50]] < i:
                gone[p:p + 50] = [True] * 50
        spans = sum(g and not (k and gone[k - 1]) for k, g in enumerate(gone))
        out.append((i, len(raw), sum(gone), spans, bytes(b for b, g in zip(raw, gone) if not g)))
    return sorted(out)


def found(spark, rows, parts=3):
    got = passages.remove_repeats(spark.createDataFrame(rows, DOCS).repartition(parts)).collect()
    return sorted((r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in got)


def test_equals_brute_force(spark, monkeypatch):
    rng = random.Random(6)
    word = lambda: "".join(rng.choices("abcdeé ", k=rng.randrange(1, 9)))
    passage = [" ".join(word() for _ in range(n)) for n in (6, 9, 12, 15, 30, 200)]
    rows = [(i, " ".join(rng.choice([rng.choice(passage), word() * 3]) for _ in range(rng.randrange(0, 12)))) for i in range(150)]
    rows += [(500, None), (501, ""), (502, "x" * 49), (503, "x" * 50), (504, "x" * 400), (505, "ab" * 200), (506, "ab" * 90), (3, passage[-1]), (3, passage[-1])]
    # Near copies: one byte changed here and there.
    base = list(passage[-1] + passage[-2])
    for i in range(40):
        copy = list(base)
        copy[rng.randrange(len(copy))] = "#"
        rows.append((600 + i, "".join(copy)))
    rng.shuffle(rows)
    assert found(spark, rows) == brute_force(rows)
    monkeypatch.setattr(passages, "PAGE_BYTES", 3000)
    assert found(spark, rows) == brute_force(rows)


def test_empty_table(spark):
    assert passages.remove_repeats(spark.createDataFrame([], DOCS)).count() == 0


def test_keys_of_many_pages_are_matched_in_one_sort():
    rng = np.random.default_rng(3)
    pages = [np.unique(rng.integers(0, 1 << 19, 400).astype(np.uint64) << np.uint64(40)) for _ in range(1500)]
    rows = [passages.dealt(k, np.zeros(len(keys), np.int64), [keys, np.zeros(len(keys), bool)]) for k, keys in enumerate(pages)]
    table = passages.pa.Table.from_batches(rows)
    began = time.process_time()
    found, n = np.unique(np.concatenate(pages), return_counts=True)
    often = set(found[n > 1].tolist())
    sort = time.process_time() - began
    began = time.process_time()
    answers = passages.common_keys(table).column("answer").to_pylist()
    assert time.process_time() - began < 40 * sort + 1
    assert [passages.read_answers([{"answer": a}], np.uint64).tolist() for a in answers] == [[k for k in keys.tolist() if k in often] for keys in pages]
