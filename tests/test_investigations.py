"""Trails, groups, timelines and curves against SQL and on hand-built rows."""

from __future__ import annotations

import os
import random

import pytest
from pyspark.sql import functions as F

from pulseboard.operators import  groups, money_trail, quarantine, timeline
from pulseboard.plans import jobs
from tests.conftest import bag


def plain_trail(rows, window):
    """Hops by relaxing every transaction until nothing changes."""
    hop = {t: 0 for t, _, _, _, kind, fraud in rows if fraud == 1 and kind != "CASH_IN"}
    rows = [r for r in rows if r[4] != "CASH_IN"]
    changed = True
    while changed:
        changed = False
        for t, step, sender, _, _, _ in rows:
            near = [hop[u] + 1 for u, s, _, receiver, _, _ in rows if u in hop and receiver == sender and 1 <= step - s <= window]
            if near and min(near) < hop.get(t, 1 << 30):
                hop[t], changed = min(near), True
    return sorted(hop.items())


def test_trail_equals_relaxation(spark):
    rng = random.Random(6)
    rows = [(f"t{i}", rng.randrange(1, 90), f"a{rng.randrange(25)}", rng.choice(["hub", f"a{rng.randrange(25)}"]),
             rng.choice(["TRANSFER", "CASH_IN"]), rng.choice([1] + [0, None] * 20)) for i in range(250)]
    # A chain longer than the rounds kept apart, and money that is passed on too late.
    rows += [(f"c{i}", 100 + 24 * i, f"b{i}", f"b{i + 1}", "TRANSFER", int(i == 0)) for i in range(12)]
    rows += [("late", 100 + 24 * 12 + 1, "b12", "x", "TRANSFER", 0), ("same", 100, "b1", "x", "TRANSFER", 0)]
    df = spark.createDataFrame(rows, "transaction_id string, step long, sender_id string, receiver_id string, transaction_type string, is_fraud long")
    got = money_trail.money_trail(df.selectExpr("*", "1.0D AS amount"))
    assert sorted((r.transaction_id, r.hop) for r in got.collect()) == plain_trail(rows, 24)


def test_groups_follow_long_chains_and_shared_addresses(spark):
    # Made-up customers: a chain of 40, an address that 60 share, one alone without an address.
    names = [f"c{i:03}" for i in range(101)]
    shuffled = names[:40]
    random.Random(1).shuffle(shuffled)
    contacts = [(c, f"link{k}@x") for i, c in enumerate(shuffled) for k in (i, i + 1)]
    contacts += [(c, " HUB@x" if i % 2 else "hub@X ") for i, c in enumerate(names[40:100])] + [("absent", "hub@x"), ("absent", "link1@x")]
    customers = spark.createDataFrame([(c, " ", 1.005) for c in names], "customer_id string, email string, mrr double")
    got = groups.customer_groups(customers, spark.createDataFrame(contacts, "customer_id string, email string")).collect()
    want = [(c, "c000", 40) if i < 40 else (c, "c040", 60) if i < 100 else (c, c, 1) for i, c in enumerate(names)]
    assert sorted((r.customer_id, r.group_id, r.group_customers) for r in got) == want


def test_a_customer_with_most_events_is_spread_over_tasks(spark):
    happened = spark.range(0, 5000, 1, 4).selectExpr(
        "IF(id % 10 = 0, concat('c', id % 7), 'big') AS customer_id", "timestamp_ntz'2024-01-01' + make_interval(0, 0, 0, id % 97) AS event_at",
        "'session' AS event_type", "concat('s', id) AS event_id")
    got = timeline.numbered_events(happened)
    happened.createOrReplaceTempView("happened")
    want = spark.sql("""SELECT customer_id, row_number() OVER w AS event_number, event_at, event_type, event_id,
        datediff(event_at, lag(event_at) OVER w) AS days_since_previous FROM happened
        WINDOW w AS (PARTITION BY customer_id ORDER BY event_at, event_type, event_id)""")
    assert bag(got.collect()) == bag(want.collect())


def test_more_events_are_dealt_over_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(timeline, "ROWS_PER_TASK", 100, raising=False)
    happened = spark.range(5000).selectExpr("concat('c', id % 900) AS customer_id", "timestamp_ntz'2024-01-01' AS event_at",
                                            "'session' AS event_type", "concat('s', id) AS event_id")
    sizes = timeline.numbered_events(happened).groupBy(F.spark_partition_id()).count().collect()
    assert len(sizes) > 25 and max(r["count"] for r in sizes) < 600


def test_a_busy_customer_is_numbered_in_stretches(spark, monkeypatch):
    monkeypatch.setattr(timeline, "ROWS_PER_TASK", 300)
    # Made-up events: one busy customer, rows that occur twice, equal events that differ elsewhere, rows without customer or time.
    happened = spark.range(0, 4000, 1, 4).selectExpr(
        "CASE WHEN id % 50 = 1 THEN NULL WHEN id % 10 = 0 THEN concat('c', id % 70) ELSE 'big' END AS customer_id",
        "IF(id % 31 = 0, NULL, timestamp_ntz'2024-01-01' + make_interval(0, 0, 0, id % 97)) AS event_at",
        "IF(id % 2 = 0, 'session', 'nps') AS event_type", "concat('s', id div 20 * 10 + id % 10) AS event_id", "id % 1900 AS content")
    got = timeline.numbered_events(happened.unionByName(happened.where("content < 700")))
    happened.createOrReplaceTempView("happened")
    want = spark.sql("""SELECT customer_id, row_number() OVER w AS event_number, event_at, event_type, event_id,
        datediff(event_at, lag(event_at) OVER w) AS days_since_previous FROM (SELECT DISTINCT * FROM happened WHERE customer_id IS NOT NULL)
        WINDOW w AS (PARTITION BY customer_id ORDER BY event_at, event_type, event_id)""")
    assert bag(got.collect()) == bag(want.collect())


def test_a_timeline_scans_each_table_once_with_one_shuffle_and_sort(spark, sf001):
    plan = jobs.customer_event_timeline(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan parquet") == len(timeline.EVENTS) and plan.count("Exchange ") == plan.count("Sort ") == 1
