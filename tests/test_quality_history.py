"""Planted faults must make each check fail, clean rows must pass, and the
schema history must follow the type-2 rules.  All rows are made up."""

from __future__ import annotations

import datetime as dt
import uuid

from pulseboard.operators import history, quality
from pulseboard.runtime import shared_folder

NOW = dt.datetime(2024, 1, 31, 12, 0, 0)


def test_unique_not_null_accepted_relationship(spark):
    parent = spark.createDataFrame([("P1",), ("P2",), (None,)], "pk string")
    child = spark.createDataFrame([("K1", "P1"), ("K1", "P3"), ("k1", None), ("K2", "p1"), (None, "P2")],
                                  "id string, fk string")
    dup = quality.check_unique(child, "id").collect()
    assert [(r.value, r.occurrences) for r in dup] == [("K1", 2)]
    assert quality.check_not_null(child, "id").count() == 1
    orphans = sorted(r.fk for r in quality.check_relationship(child, "fk", parent, "pk").collect())
    assert orphans == ["P3", "p1"]
    scores = spark.createDataFrame([(0,), (10,), (11,), (-1,), (11,), (None,)], "score bigint")
    bad = sorted((r.value, r.occurrences) for r in quality.check_accepted_values(scores, "score", range(11)).collect())
    assert bad == [(-1, 1), (11, 2)]


def _inv(spark, rows):
    return spark.createDataFrame(rows, "schema_name string, table_name string, column_name string, "
                                       "data_type string, is_nullable string")


def test_schema_history_sequence(spark):
    path = f"{shared_folder(spark)}/tests_history_{uuid.uuid4().hex}"
    v1 = [("s", "t", "a", "string", "YES"), ("s", "t", "b", "double", "YES")]
    h1 = history.snapshot_run(spark, _inv(spark, v1), path, NOW)
    assert h1.count() == 2 and h1.where("valid_to IS NULL").count() == 2
    # Unchanged rerun writes nothing new.
    h1b = history.snapshot_run(spark, _inv(spark, v1), path, NOW + dt.timedelta(days=1))
    assert sorted(map(tuple, h1b.collect())) == sorted(map(tuple, h1.collect()))
    # Type change closes and reopens; a vanished column stays open; a new one opens.
    later = NOW + dt.timedelta(days=2)
    v2 = [("s", "t", "a", "bigint", "YES"), ("s", "t", "c", "string", "YES")]
    h2 = history.snapshot_run(spark, _inv(spark, v2), path, later).collect()
    a_rows = sorted([r for r in h2 if r.column_name == "a"], key=lambda r: r.valid_from)
    assert [(r.data_type, r.valid_to is None) for r in a_rows] == [("string", False), ("bigint", True)]
    assert [r.valid_to for r in h2 if r.column_name == "b"] == [None]
    assert len([r for r in h2 if r.column_name == "c"]) == 1 and len(h2) == 4
    # Optional delete tracking closes vanished keys.
    closed = history.scd2_snapshot(spark.createDataFrame(h2), _inv(spark, v2), history.SCHEMA_KEY,
                                   history.SCHEMA_CHECKED, later + dt.timedelta(days=1), close_missing=True)
    assert [r.valid_to is not None for r in closed.collect() if r.column_name == "b"] == [True]


def test_assertion_report_counts_match_sql(spark, data_root):
    import os

    from pulseboard.plans import jobs
    from tests.conftest import duck_views
    source = os.path.join(data_root, "odd")
    got = {r.assertion: r for r in jobs.quality_assertion_run(spark, source).collect()}
    con = duck_views(source)
    for t, c in quality.PRIMARY_KEYS:
        exp = con.sql(f"SELECT count(*) FROM (SELECT {c} FROM {t} WHERE {c} IS NOT NULL "
                      f"GROUP BY 1 HAVING count(*) > 1)").fetchall()[0][0]
        assert got[f"unique_{t}_{c}"].failures == exp
    for t, c in quality.REQUIRED_COLUMNS:
        exp = con.sql(f"SELECT count(*) FROM {t} WHERE {c} IS NULL").fetchall()[0][0]
        assert got[f"not_null_{t}_{c}"].failures == exp
    orphans = con.sql(quality.ORPHAN_CHILD_ROWS_SQL).fetchall()
    for child, fk, _, _ in quality.RELATIONSHIPS:
        exp = sum(1 for r in orphans if r[0] == child and r[1] == fk)
        assert got[f"relationships_{child}_{fk}"].failures == exp
    for child, fk, parent, pk in quality.OPTIONAL_RELATIONSHIPS:
        exp = con.sql(f"SELECT count(*) FROM {child} WHERE {fk} IS NOT NULL AND {fk} NOT IN "
                      f"(SELECT {pk} FROM {parent} WHERE {pk} IS NOT NULL)").fetchall()[0][0]
        assert got[f"relationships_{child}_{fk}"].failures == exp
    assert "not_null_customer_risk_risk_tier" in got and len(got) == 59
    assert all(r.status == ("pass" if r.failures == 0 else "fail") for r in got.values())


def test_assertion_report_reads_each_table_once(spark, sf001):
    from pulseboard.plans import jobs
    from pulseboard.plans.context import Sources
    src = Sources(spark, sf001)
    marts = [spark.createDataFrame([], df.schema) for df in (src.health(), src.risk())]
    monitor = [spark.createDataFrame([], "table_name string, row_count bigint"),
               spark.createDataFrame([], "table_name string, null_rate_pct double")]
    report = quality.quality_report(jobs.staged_tables(src), *marts, *monitor, optional=jobs.optional_tables(spark, sf001))
    plan = report._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan parquet") == len(quality.PRIMARY_KEYS) + len(quality.OPTIONAL_KEYS)
