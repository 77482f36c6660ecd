"""Sources and sinks: CSV round trip, raw load, versioned publishing, gapless
ids and the JDBC sink.  Text values are made up for the tests."""

from __future__ import annotations

import datetime as dt
import os
import uuid

from pyspark.sql import functions as F

from pulseboard.runtime import shared_folder
from pulseboard.schemas import RAW_SCHEMAS
from pulseboard.sources import csv_io, loader
from pulseboard.sources.tables import latest_version, publish, read_table
from pulseboard.sources.transactions import first_rows, sequence_ids

NOW = dt.datetime(2024, 1, 31, 2, 0, 0)


def _scratch(spark) -> str:
    return f"{shared_folder(spark)}/tests_{uuid.uuid4().hex}"


def test_csv_round_trip_keeps_values(spark):
    schema = RAW_SCHEMAS["saas_customers"]
    rows = [
        ("CUST-1", '  Acme, "Quoted" GmbH ', None, "DE", "starter", "SMB", 29.99, 359.88, "", "2023-01-01",
         True, None, "2023-01-01T08:00:00", "2023-01-01 08:00:00.123456", dt.datetime(2024, 1, 31, 2, 0, 0, 7)),
        ("CUST-2", "Ünïcödé Ltd", "tech", "FR", "growth", "SMB", 1e-7, 1.2345678901234567e10, "A@B.COM",
         "2023-02-01", False, "2024-03-01", "2023-02-01", "2023-02-01", dt.datetime(2024, 1, 31, 14, 30)),
    ]
    df = spark.createDataFrame(rows, schema)
    path = _scratch(spark)
    csv_io.csv_export(df, path)
    back = {r.customer_id: r for r in csv_io.csv_ingest(spark, path, schema).collect()}
    assert back["CUST-1"].company_name == '  Acme, "Quoted" GmbH '
    assert back["CUST-1"].email is None  # empty text reads back as NULL
    assert back["CUST-1"]._loaded_at == dt.datetime(2024, 1, 31, 2, 0, 0, 7)
    assert back["CUST-2"].company_name == "Ünïcödé Ltd" and back["CUST-2"].mrr == 1e-7
    assert back["CUST-2"].arr == 1.2345678901234567e10 and back["CUST-2"].is_churned is False


def test_publish_skips_incomplete_versions(spark):
    path = _scratch(spark)
    first = publish(spark.range(3), path, "r1")
    stopped = path.replace("file:", "") + "/run=r9"  # a stopped write: rows, but no _SUCCESS
    spark.range(100).write.parquet(stopped)
    os.remove(f"{stopped}/_SUCCESS")
    assert latest_version(spark, path) == first
    assert publish(spark.range(5), path, "r1") == first and read_table(spark, path).count() == 3
    publish(spark.range(5), path, "r9")
    assert read_table(spark, path).count() == 5


def test_raw_load_is_idempotent_and_keeps_missing_tables(spark, sf001):
    lake = _scratch(spark)
    tables = ["saas_accounts", "fin_loans"]
    r1 = {r.table_name: r.rows_loaded for r in
          loader.raw_source_load(spark, sf001, lake, NOW, "run1", tables).collect()}
    again = {r.table_name: r.rows_loaded for r in
             loader.raw_source_load(spark, sf001, lake, NOW, "run1", tables).collect()}
    assert r1 == again and r1["fin_loans"] == spark.read.parquet(f"{sf001}/fin_loans.parquet").count()
    raw = loader.read_raw(spark, lake, "fin_loans")
    assert raw.select("_loaded_at").distinct().collect()[0][0] == NOW
    missing = loader.raw_source_load(spark, "/nonexistent-folder", lake, NOW, "run2", tables).collect()
    assert {r.rows_loaded for r in missing} == {0}
    assert loader.read_raw(spark, lake, "fin_loans").count() == r1["fin_loans"]


def test_sequence_ids_are_gapless_in_order(spark):
    df = spark.range(0, 5000, 1, 7).select(((F.col("id") * 7919) % 5003).alias("k"), F.col("id"))
    got = sequence_ids(spark, df.repartition(5), [F.col("k"), F.col("id")]).collect()
    expected = sorted((r.k, r.id) for r in df.collect())
    assert sorted(r.position for r in got) == list(range(1, 5001))
    assert [(r.k, r.id) for r in sorted(got, key=lambda r: r.position)] == expected
    top = first_rows(spark, df, [F.col("k"), F.col("id")], 10).collect()
    assert [(r.k, r.id) for r in sorted(top, key=lambda r: r.position)] == expected[:10]


def test_materialize_views_and_tables(spark, sf001):
    from pulseboard.plans.context import Sources
    from pulseboard.sources.tables import materialize
    src = Sources(spark, sf001)
    lake = _scratch(spark)
    view = materialize(spark, src.staged("stg_saas_tickets"), lake, "staging", "stg_saas_tickets")
    assert view.count() == src.raw("support_tickets").count()
    first = materialize(spark, src.support(), lake, "intelligence", "int_saas_support")
    again = materialize(spark, src.support(), lake, "intelligence", "int_saas_support")
    assert first.count() == again.count() == spark.table("intelligence.int_saas_support").count()
    assert len([d for d in os.listdir(f"{lake}/intelligence/int_saas_support".replace("file:", ""))
                if d.startswith("run=")]) == 2


def test_staging_parses_iso_forms_and_rejects_junk(spark):
    import pytest

    from pulseboard.operators.staging import stage
    schema = RAW_SCHEMAS["support_tickets"]
    good = [("T1", "C1", "s", "high", "open", None, "2024-01-31", "2024-01-31T08:15:02",
             "2024-01-31 08:15:02.123456", NOW),
            ("T2", "C1", "s", "low", "open", None, "2024-02-01", None, "2024-02-01", NOW)]
    rows = {r.ticket_id: r for r in stage(spark.createDataFrame(good, schema), "stg_saas_tickets").collect()}
    assert rows["T1"].created_at == dt.datetime(2024, 1, 31)
    assert rows["T1"].resolved_at == dt.datetime(2024, 1, 31, 8, 15, 2)
    assert rows["T1"].updated_at == dt.datetime(2024, 1, 31, 8, 15, 2, 123456)
    assert rows["T2"].resolved_at is None
    # Deliberately malformed time text, made up for the test.
    junk = [("T3", "C1", "s", "low", "open", None, "31/01/2024", None, "2024-01-31", NOW)]
    with pytest.raises(Exception):
        stage(spark.createDataFrame(junk, schema), "stg_saas_tickets").collect()


def test_raw_load_reads_csv_extracts(spark, sf001):
    source = _scratch(spark)
    loans = spark.read.schema(RAW_SCHEMAS["fin_loans"]).parquet(f"{sf001}/fin_loans.parquet")
    csv_io.csv_export(loans.drop("_loaded_at"), f"{source}/fin_loans.csv")
    lake = _scratch(spark)
    report = {r.table_name: r.rows_loaded for r in
              loader.raw_source_load(spark, source, lake, NOW, "csv1", ["fin_loans", "fin_cards"]).collect()}
    assert report == {"fin_loans": loans.count(), "fin_cards": 0}
    raw = loader.read_raw(spark, lake, "fin_loans")
    text = [f.name for f in RAW_SCHEMAS["fin_loans"].fields if f.dataType.simpleString() == "string"]
    expected = loans.drop("_loaded_at").select(
        *[F.when(F.col(c) == "", None).otherwise(F.col(c)).alias(c) if c in text else F.col(c)
          for c in loans.columns if c != "_loaded_at"])
    assert sorted(map(tuple, raw.drop("_loaded_at").collect()), key=repr) == \
        sorted(map(tuple, expected.collect()), key=repr)


def test_first_rows_with_key_cutoff_is_exact(spark):
    # Repeated keys and NULL keys, made up for the test.
    rows = [((i * 37) % 900 if i % 50 else None, i) for i in range(5000)]
    df = spark.createDataFrame(rows, "k bigint, i bigint").repartition(9)
    order = [F.col("k").asc_nulls_first(), F.col("i").asc()]
    expected = sorted(rows, key=lambda r: (r[0] is not None, r[0] if r[0] is not None else 0, r[1]))[:300]
    got = first_rows(spark, df, order, 300, leading_key="k").collect()
    assert [(r.k, r.i) for r in sorted(got, key=lambda r: r.position)] == expected
    assert sorted(r.position for r in got) == list(range(1, 301))


def test_bucketed_pillars_join_without_shuffle(spark, sf001):
    from pulseboard.plans.context import Sources
    from pulseboard.sources.tables import publish_bucketed
    src = Sources(spark, sf001)
    root = _scratch(spark)
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        e = publish_bucketed(src.engagement(), f"{root}/e", "intelligence.test_e", "customer_id", 6, "r1")
        s = publish_bucketed(src.support(), f"{root}/s", "intelligence.test_s", "customer_id", 6, "r1")
        joined = e.join(s, "customer_id", "left")
        plan = joined._jdf.queryExecution().executedPlan().toString()
        assert "Exchange" not in plan and "SortMergeJoin" in plan
        assert joined.count() == src.engagement().count()
        files = [f for f in os.listdir(f"{root}/e/run=r1".replace("file:", "")) if f.endswith(".parquet")]
        assert len(files) <= 6
        again = publish_bucketed(src.engagement(), f"{root}/e", "intelligence.test_e", "customer_id", 6, "r1")
        assert again.count() == e.count()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)
