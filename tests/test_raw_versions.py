"""Raw tables follow the load that was committed last, and drifted files are refused."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pulseboard.plans import backtest, nightly
from pulseboard.runtime import lake_root
from pulseboard.sources import csv_io, loader
from pulseboard.sources.raw import  read_source
from pulseboard.schemas import SOURCE_TABLES


def test_a_load_after_a_nightly_run_is_seen(spark, data_root, tmp_path):
    for table in SOURCE_TABLES:
        os.symlink(os.path.join(data_root, "sf0.001", f"{table}.parquet"), tmp_path / f"{table}.parquet")
    source, lake = str(tmp_path), lake_root(spark, str(tmp_path))
    for day in (1, 2):
        steps = {r.step: r for r in nightly.nightly_customer_run(spark, source, dt.datetime(2024, 2, day)).collect()}
        assert {r.status for r in steps.values()} == {"done"}
        assert "fin_cards: error" in steps["freshness"].detail
    assert nightly.failed_assertions(spark.createDataFrame(list(steps.values()))) > 0
    loans = read_source(spark, os.path.join(data_root, "sf0.001"), "fin_loans").limit(5)
    (tmp_path / "fin_loans.parquet").unlink()
    loans.write.parquet(f"{source}/fin_loans.parquet")
    loader.raw_source_load(spark, source, lake, dt.datetime(2024, 2, 3), "20240203", ["fin_loans"])
    assert loader.read_raw(spark, lake, "fin_loans").count() == 5


def test_resolution_after_the_month_end_is_not_known_yet(spark):
    tickets = spark.sql("""SELECT * FROM VALUES (5.0D, TIMESTAMP_NTZ '2023-12-30 10:00:00'), (90.0D, TIMESTAMP_NTZ '2024-01-02 10:00:00'),
                           (NULL, NULL) AS t(resolution_hours, resolved_at)""")
    got = backtest.unresolved_after(tickets, backtest._end_of(dt.date(2023, 12, 31))).collect()
    assert sorted(str(r.resolution_hours) for r in got) == ["5.0", "None", "None"]


def test_csv_text_with_line_breaks_reloads(spark, tmp_path):
    # Made-up rows: text with a line break and quotes.
    df = spark.createDataFrame([("a", 'one\ntwo "three"'), ("b", None)], "id string, note string")
    csv_io.csv_export(df, f"{tmp_path}/notes.csv")
    assert sorted(map(tuple, csv_io.csv_ingest(spark, f"{tmp_path}/notes.csv", df.schema).collect())) == [("a", 'one\ntwo "three"'), ("b", None)]


def test_csv_files_are_read_by_their_own_headers(spark, tmp_path):
    # Made-up deliveries: columns in another order, one column missing, an empty file.
    (tmp_path / "t.csv").mkdir()
    for name, text in (("1", "id,note,n\na,x,1\n"), ("2", '"n","note","id"\n2,"y\nid,note,n",b\n'), ("3", "note,id\n  z\\ ,c\n"), ("4", "")):
        (tmp_path / "t.csv" / f"{name}.csv").write_text(text)
    schema = spark.createDataFrame([], "id string, note string, n long").schema
    got = csv_io.csv_ingest(spark, f"{tmp_path}/t.csv", schema).collect()
    assert sorted(map(tuple, got)) == [("a", "x", 1), ("b", "y\nid,note,n", 2), ("c", "  z\\ ", None)]
