"""Held-out ranking of the quality classifier, and odd rows."""

from __future__ import annotations

import numpy as np

from pulseboard.llm import quality


def test_held_out_documents_are_ranked_by_quality(spark, sf001):
    labels = spark.read.parquet(f"{sf001}/labels.parquet").select("doc_id", "quality")
    rows = quality.document_quality(spark, sf001).join(labels, "doc_id").where("held_out AND quality IN (0, 1)").collect()
    good, bad = ([r.score for r in rows if r.quality == q] for q in (1, 0))
    assert good and bad
    above = sum((g > b) + 0.5 * (g == b) for g in good for b in bad)
    assert above / (len(good) * len(bad)) >= 0.9
    assert all(r.predicted == (r.score >= 0.3) for r in rows)


def test_parts_of_a_long_text_answer_as_the_whole(monkeypatch):
    rng = np.random.default_rng(1)
    model = {"embed": rng.standard_normal((256, quality.WIDTH)), "shift": rng.standard_normal(quality.FILTERS),
             "filters": rng.standard_normal((quality.STEP * quality.WIDTH, quality.BLOCKS * quality.FILTERS))}
    for length in (0, 1, 63, 64, 65, 1000):
        data = rng.integers(1, 256, length).astype(np.uint8)
        whole = quality.pooled(model, data)
        monkeypatch.setattr(quality, "PART_BLOCKS", 5)
        assert np.allclose(quality.pooled(model, data), whole, atol=1e-4)
        monkeypatch.undo()


def test_odd_rows(spark, sf001):
    docs, labels = (spark.read.parquet(f"{sf001}/{t}.parquet") for t in ("documents", "labels"))
    model = quality.fit_quality(docs, labels)
    rows = [(1, None, 9.0), (2, "", 9.0), (None, "x", 9.0), (4, "a long text of plain words " * 40_000, 9.0), (4, "a", 9.0)]
    df = spark.createDataFrame(rows, "doc_id long, text string, score double")
    got = quality.score_quality(df, model).collect()
    assert len(got) == 5 and all(0 <= r.score <= 1 for r in got)
    assert len({r.score for r in got if r.doc_id in (1, 2)}) == 1
    assert quality.score_quality(df.limit(0), model).count() == 0
    assert quality.fit_quality(docs, labels.limit(0)) is None
    assert {r.score for r in quality.score_quality(df, None).collect()} == {0.5}
