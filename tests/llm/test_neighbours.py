"""Nearest neighbours: every query gets as many as there are."""

from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from pulseboard.llm import neighbours

VECTORS = "vec_id long, embedding array<double>"


def test_outliers_and_small_groups_get_all_neighbours(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "LIST_SIZE", 8)
    rng = np.random.default_rng(3)
    far = rng.normal(size=(12, 6)) * 1000
    data = np.concatenate([far, np.repeat(rng.normal(size=(1, 6)) * 500, 5, axis=0), rng.normal(size=(600, 6))])
    rows = [(i, v.tolist()) for i, v in enumerate(data)]
    got = neighbours.nearest(spark.createDataFrame(rows, VECTORS), F.col("vec_id") < 30).collect()
    assert Counter(r.query_id for r in got) == {i: 10 for i in range(30)}


def test_repeated_ids_do_not_shorten_answers(spark):
    rows = [(i, [1.0, 0.0]) for i in (1, 2) for _ in range(300)] + [(i, [float(i), 500.0]) for i in range(3, 40)]
    got = neighbours.nearest(spark.createDataFrame(rows, VECTORS), F.col("vec_id") == 1).collect()
    assert sorted(r["rank"] for r in got) == list(range(1, 11))
