"""Phrases equal a plain count of all n-grams."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa

from pulseboard.llm import phrases


def plain(rows, least, longest, most):
    counts, totals = defaultdict(Counter), Counter()
    for text, lang in rows:
        lower = re.sub("[A-Z]", lambda m: m.group().lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            for n in range(1, longest + 1):
                counts[lang or "und"].update(zip(*[words[i:] for i in range(n)]))
    out = []
    for lang, f in counts.items():
        known = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        inside = {p[i:j] for p, a in known.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1)
                  if j - i < len(p) and a >= f[p[i:j]]}
        rows = []
        for p, a in known.items():
            if p not in inside:
                score, k = min((1000 * a * totals[lang] // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                rows.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out += [(lang, i + 1, p.decode(), -a, l, r, totals[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(rows)[:most])]
    return sorted(out)


def test_equals_plain_counts(spark):
    rng = random.Random(4)
    pieces = ["New", "york", "city", "of", "the", "é", "ÉTÉ", "\t", ".", ", ", "\n", "a\x0bb", "state of the art", "x y", "the the the"]
    rows = [(" ".join(rng.choices(pieces, k=rng.choice([0, 1, 5, 60]))), rng.choice(["en", "en", "fr", None, "und"])) for _ in range(300)]
    rows += [(None, "en"), ("", None), ("only here once", "xx"), ("the end " * 3000, "de"), ("alone", "fr")] + [rows[0]] * 5
    df = spark.createDataFrame([(t, lang, 1, "x") for t, lang in rows], "text string, lang string, n long, phrase string").repartition(3)
    for least, most in ((5, 2000), (2, 7)):
        got = sorted(tuple(r) for r in phrases.collocations(df, least=least, most=most).collect())
        assert got == plain(rows, least, 5, most) and got


def test_empty_table(spark):
    assert phrases.collocations(spark.createDataFrame([], "text string, lang string")).count() == 0


def test_word_counts_are_shuffled_without_hashes(spark):
    docs = spark.createDataFrame([("A été, a b", "fr"), ("été a", "en"), (None, "en"), ("", "xx")], "text string, lang string")
    counted = phrases.count_words(docs)
    assert "label" not in counted._jdf.queryExecution().executedPlan().toString()
    got = phrases.with_states(counted).collect()
    assert {(r.lang, r.word, r.n) for r in got} == {("fr", None, 4), ("fr", "a", 2), ("fr", "été", 1), ("fr", "b", 1),
                                                    ("en", None, 2), ("en", "a", 1), ("en", "été", 1), ("xx", None, 0)}
    # A word's label and state are those it has inside a text.
    text = phrases.Pieces(pa.RecordBatch.from_pydict({"text": ["b A été"], "lang": ["fr"]}))
    known = {r.word: (r.label, r.target) for r in got if r.lang == "fr"}
    assert [known[w] for w in ("b", "a", "été")] == list(zip(text.word.view(np.int64).tolist(), text.states(1).view(np.int64).tolist()))
