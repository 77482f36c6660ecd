"""Incremental loads add each row once, also after a stop."""

from __future__ import annotations

import datetime as dt

import pytest

from pulseboard.sources import incremental

DAY = dt.datetime(2024, 1, 1)


def rows(spark, days):
    return spark.createDataFrame([(f"r{d}", DAY + dt.timedelta(days=d)) for d in days], "id string, _loaded_at timestamp_ntz")


def test_only_later_rows_are_added_and_a_stopped_load_is_made_good(spark, tmp_path, monkeypatch):
    folder = str(tmp_path)
    load = lambda days: [tuple(r) for r in incremental.load_new_rows(spark, {"t": rows(spark, days)}, folder).collect()]
    ids = lambda: sorted(r.id for r in incremental.loaded_rows(spark, folder, "t").collect())
    assert load([]) == [("t", 0, 0, None)] and incremental.loaded_rows(spark, folder, "t") is None
    assert load([1, 1, 2]) == [("t", 0, 3, DAY + dt.timedelta(days=2))]
    real = incremental.WATERMARK
    monkeypatch.setattr(incremental, "WATERMARK", "load string, rows_added bigint, last_updated_at date")  # stops after the rows are written
    with pytest.raises(Exception):
        load([1, 1, 2, 3, 3, 4])
    monkeypatch.setattr(incremental, "WATERMARK", real)
    assert ids() == ["r1", "r1", "r2"]
    assert load([1, 1, 2, 3, 3, 4]) == [("t", 3, 3, DAY + dt.timedelta(days=4))]
    assert load([1, 1, 2, 3, 3, 4]) == [("t", 6, 0, DAY + dt.timedelta(days=4))]
    assert ids() == ["r1", "r1", "r2", "r3", "r3", "r4"]
