"""Catalog names move to a new run's rows without disappearing in between."""

from __future__ import annotations

import uuid

from pulseboard.sources import tables


def test_a_table_is_replaced_in_one_statement(spark, tmp_path, monkeypatch):
    name = f"swap_{uuid.uuid4().hex[:8]}.scores"
    tables.publish_bucketed(spark.range(10), f"{tmp_path}/scores", name, "id", 2, "first")
    before = spark.table(name)
    statements, run = [], type(spark).sql
    monkeypatch.setattr(type(spark), "sql", lambda self, text, *a, **k: statements.append(text) or run(self, text, *a, **k))
    after = tables.publish_bucketed(spark.range(25), f"{tmp_path}/scores", name, "id", 2, "second")
    monkeypatch.undo()
    assert not [s for s in statements if s.startswith("DROP")]
    assert (before.count(), after.count(), spark.table(name).count()) == (10, 25, 25)
    for rows in (after, spark.table(name)):
        plan = rows.groupBy("id").count()._jdf.queryExecution().executedPlan().toString()
        assert "Exchange" not in plan  # read by its buckets


def test_new_columns_or_buckets_replace_the_table(spark, tmp_path):
    name = f"swap_{uuid.uuid4().hex[:8]}.scores"
    tables.publish_bucketed(spark.range(10), f"{tmp_path}/scores", name, "id", 2, "first")
    wider = spark.range(7).selectExpr("id", "id * 2 AS double_id")
    tables.publish_bucketed(wider, f"{tmp_path}/scores", name, "id", 2, "second")
    assert spark.table(name).columns == ["id", "double_id"]
    more = tables.publish_bucketed(wider, f"{tmp_path}/scores", name, "id", 3, "third")
    assert more.count() == 7 and more.rdd.getNumPartitions() == 3


def test_the_same_run_of_two_lakes_keeps_them_apart(spark, tmp_path):
    name = f"swap_{uuid.uuid4().hex[:8]}.scores"
    one = tables.publish_bucketed(spark.range(3), f"{tmp_path}/one", name, "id", 2, "night")
    two = tables.publish_bucketed(spark.range(4), f"{tmp_path}/two", name, "id", 2, "night")
    again = tables.publish_bucketed(spark.range(99), f"{tmp_path}/one", name, "id", 2, "night")
    assert (one.count(), two.count(), again.count()) == (3, 4, 3)
