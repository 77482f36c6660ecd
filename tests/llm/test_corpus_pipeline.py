"""The corpus pipeline on a small made-up corpus with one case for each stage."""

import random

import corpus_pipeline

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def corpus(folder, spark):
    rng = random.Random(3)
    words = lambda n: " ".join("".join(rng.choices("abcdefgé", k=rng.randrange(2, 8))) for _ in range(n))
    texts = {i: words(60) for i in range(120)}
    texts |= {i: "BUY!! " * 50 for i in range(120, 160)}  # made-up junk
    texts[200] = texts[3]
    texts[201] = texts[4] + " one more word"
    texts[202] = words(80) + " " + texts[5][:200] + " " + words(80)
    item = words(25)
    texts[203] = words(50) + " " + item + " " + words(50)
    rows = [(i, t, "en", f"s{i % 3}", len(t)) for i, t in texts.items()] + [(300, None, None, None, None), (None, words(40), None, "s1", 5)]
    spark.createDataFrame(rows, DOCS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, int(i < 120)) for i in range(160)], "doc_id long, quality int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return texts


def test_each_stage_takes_effect(spark, tmp_path):
    texts = corpus(tmp_path, spark)
    docs, seen = spark.read.parquet(f"{tmp_path}/documents.parquet"), {}
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES:
        docs = corpus_pipeline.staged(stage(spark, docs, str(tmp_path)), name)
        seen[name] = {r.doc_id: r for r in docs.collect()}
        assert name == "mixed_sources" or docs.columns == columns
    good, single, cut, clean, mix = seen.values()
    assert not any(i in good for i in range(120, 160)) and len(set(range(120)) & set(good)) > 110
    assert 200 not in single and 201 not in single and {3, 4, 5, 202} & set(good) <= set(single)
    assert len(cut[202].text) < len(texts[202]) - 150 and cut[202].n_chars == len(cut[202].text) and cut[5].text == texts[5]
    assert 203 in cut and set(cut) - set(clean) == {203}
    assert mix and all(r.taken > 0 for r in mix.values())


def test_documents_without_an_id_are_judged_by_their_text(spark, tmp_path):
    corpus(tmp_path, spark)
    item = spark.read.parquet(f"{tmp_path}/benchmark.parquet").where("item_id = 1").first().text
    rng = random.Random(9)
    plain, copied = (" ".join(rng.choices([f"k{i}" for i in range(500)], k=80)) for _ in range(2))
    texts = [(None, plain), (None, plain), (None, copied), (8, copied + " more"), (9, item), (None, "so " + item), (9, "another text")]
    docs = spark.createDataFrame([(i, t, "en", "s", len(t), "x") for i, t in texts], DOCS + ", hash string")
    single = corpus_pipeline.one_of_each(spark, docs, str(tmp_path))
    assert single.columns == docs.columns
    assert sorted((r.doc_id or 0, r.text) for r in single.collect()) == sorted([(0, plain), (8, copied + " more"), (9, item), (9, "another text")])
    clean = corpus_pipeline.without_benchmarks(spark, docs, str(tmp_path))
    assert clean.columns == docs.columns
    assert sorted(r.text for r in clean.collect()) == sorted([plain, plain, copied, copied + " more", "another text"])


def test_empty_documents(spark, tmp_path):
    corpus(tmp_path, spark)
    docs = spark.createDataFrame([], DOCS)
    for name, stage in corpus_pipeline.STAGES:
        docs = corpus_pipeline.staged(stage(spark, docs, str(tmp_path)), name)
        assert docs.count() == 0
