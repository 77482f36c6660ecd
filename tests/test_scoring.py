"""Golden cases for the pillar scores and marts on small hand-built rows,
including both sides of every band edge, NULLs and odd spellings.  All rows
are made up for the tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

T = dt.datetime
AS_OF = dt.date(2024, 1, 31)

SESSIONS = "session_id string, customer_id string, session_date timestamp_ntz, duration_mins double, device string, created_at timestamp_ntz"
USAGE = "usage_id string, customer_id string, feature_name string, usage_count bigint, usage_date timestamp_ntz, created_at timestamp_ntz"


def _day(days_back: int) -> dt.datetime:
    return T(2024, 1, 31) - dt.timedelta(days=days_back)


def test_scalar_helpers(spark):
    from pyspark.sql import functions as F

    from pulseboard.functions import scoring
    df = spark.createDataFrame([(1, "a", "b", 3, 12345678901), (2, None, "b", 0, 7), (None, "a", None, 1, None)],
                               "flag bigint, x string, y string, v int, n bigint")
    rows = df.select(
        scoring.int_flag("flag").alias("f"), scoring.composite_key(["x", "y"]).alias("k"),
        scoring.clamp("v", 1, 2).alias("c"), scoring.format_id("TXN-", "n", 10).alias("id"),
        scoring.shift_days(F.lit("2024-03-01").cast("date"), -1).alias("d"),
        scoring.fill_default("x", "?").alias("x2")).collect()
    assert [r.f for r in rows] == [True, False, None]
    assert [r.k for r in rows] == ["a.b", None, None]
    assert [r.c for r in rows] == [2, 1, 1]
    assert [r.id for r in rows] == ["TXN-12345678901", "TXN-0000000007", None]
    assert rows[0].d == dt.date(2024, 2, 29) and [r.x2 for r in rows] == ["a", "?", "a"]
