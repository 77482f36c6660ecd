"""The nightly run resumes after a stop: finished steps are skipped, the
failed step is redone, and no table gets a second version for the run."""

from __future__ import annotations

import datetime as dt
import os
import random

import pytest

from pulseboard.plans import nightly
from pulseboard.runtime import list_dirs
from pulseboard.sources.tables import latest_version, table_path


def test_nightly_resumes_after_a_stop(spark, data_root, monkeypatch):
    source = os.path.join(data_root, "sf0.001")
    now = dt.datetime(2024, 1, 31, 12, 0, 0) + dt.timedelta(seconds=random.randint(1, 10**6))
    real = nightly.publish_risk

    def stopped(*args, **kwargs):
        raise RuntimeError("executor lost")  # a stop made up for the test

    monkeypatch.setattr(nightly, "publish_risk", stopped)
    with pytest.raises(RuntimeError):
        nightly.NightlyRun(spark, source, now=now).run(tune_partitions=False)
    monkeypatch.setattr(nightly, "publish_risk", real)
    run = nightly.NightlyRun(spark, source, now=now)
    steps = {r.step: r.status for r in run.run(tune_partitions=False).collect()}
    assert [s for s, st in steps.items() if st == "resumed"] == ["freshness", "load", "staging", "snapshot",
                                                                  "customer_health"]
    assert steps["customer_risk"] == "done" and steps["assertions"] == "done"
    for layer, name in [("customer_360", "fct_customer_health"), ("customer_360", "fct_customer_risk"),
                        ("intelligence", "int_saas_engagement")]:
        versions = [v for v in list_dirs(spark, table_path(run.lake, layer, name)) if run.key in v]
        assert len(versions) == 1
    read = lambda name: spark.read.parquet(latest_version(spark, table_path(run.lake, "observability", name)))
    counts = {r.table_name: r.row_count for r in read("obs_row_counts").collect()}
    delivered = {t for t in nightly.LOADED_TABLES if os.path.exists(f"{source}/{t}.parquet")}
    assert set(counts) == delivered >= {"saas_contacts", "saas_invoices"}
    assert all(counts[t] == spark.read.parquet(f"{source}/{t}.parquet").count() for t in delivered)
    assert {"saas_contacts", "saas_invoices"} <= {r.table_name for r in read("source_freshness").collect()}
    assert read("obs_null_rates").where("table_name = 'saas_invoices' AND column_name = 'customer_id'").count() == 1
    again = {r.step: r.status for r in nightly.NightlyRun(spark, source, now=now)
             .run(tune_partitions=False).collect()}
    assert set(again.values()) == {"resumed"}


def test_nightly_restores_partition_settings(spark, data_root):
    source = os.path.join(data_root, "sf0.001")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "13")
    try:
        now = dt.datetime(2024, 1, 31, 12, 0, 0) + dt.timedelta(seconds=random.randint(10**6, 2 * 10**6))
        nightly.NightlyRun(spark, source, now=now).run()
        assert spark.conf.get("spark.sql.shuffle.partitions") == "13"
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
