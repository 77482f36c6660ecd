"""Held-out accuracy of language identification, and odd rows."""

from __future__ import annotations

from pulseboard.llm import language


def test_held_out_languages_are_recognised(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang", "text")
    got = language.document_languages(spark, sf001).join(docs, "doc_id").where("held_out AND lang IS NOT NULL AND length(text) > 40")
    right, n = got.where("lang = lang_pred").count(), got.count()
    assert n > 100 and right / n >= 0.95


def test_odd_rows(spark):
    known = {"de": b"der die das und nicht ist ein zu mit von " * 20, "en": b"the of and to in is that it was for " * 20}
    rows = [(1, None, 0.5), (2, "", 0.5), (3, " ² ½ 42 _", 0.5), (None, "the end of it was in the", 0.5), (5, "das ist nicht von mir und der " * 20_000, 0.5),
            (5, "das ist nicht von mir", 0.5)]
    df = spark.createDataFrame(rows, "doc_id long, text string, score double")
    got = language.identify(df, known).collect()
    assert sorted((r.doc_id or 0, r.lang_pred) for r in got) == [(0, "en"), (1, "und"), (2, "und"), (3, "und"), (5, "de"), (5, "de")]
    assert all(0 <= r.score <= 1 for r in got)
    assert language.identify(df.limit(0), known).count() == 0
    assert {r.lang_pred for r in language.identify(df, {}).collect()} == {"und"}
