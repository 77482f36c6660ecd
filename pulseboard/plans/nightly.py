"""The nightly customer run: check freshness, load, stage, snapshot schemas,
score and publish both marts, record monitors and run the assertions.

Each step leaves a marker under ``<lake>/runs/<run key>/`` once its outputs
are complete, and every table it writes is versioned by the run key, so a
run that stops and is started again with the same ``now`` skips finished
steps and never writes a table twice.  Staging reads the raw tables this
run loaded, not the source extracts.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulseboard.operators import monitors, quality
from pulseboard.operators.history import snapshot_run
from pulseboard.operators.staging import stage
from pulseboard.plans.context import Sources
from pulseboard.plans.jobs import staged_tables
from pulseboard.plans.refresh import publish_health, publish_risk
from pulseboard.runtime import (input_bytes, lake_root, path_exists, read_marker, size_partitions,
                                write_marker)
from pulseboard.schemas import SOURCE_TABLES
from pulseboard.sources import loader
from pulseboard.sources.raw import read_as_stored, source_path
from pulseboard.sources.tables import completed_version, publish, table_path

# Tables that not every delivery holds, with their staging views.
OPTIONAL_VIEWS = {"saas_contacts": "stg_saas_contacts", "saas_invoices": "stg_saas_invoices", "fin_transactions": "stg_fintech_transactions"}
LOADED_TABLES = (*SOURCE_TABLES, *OPTIONAL_VIEWS)
STEPS = ("freshness", "load", "staging", "snapshot", "customer_health", "customer_risk",
         "observability", "assertions")


class NightlyRun:
    """One run.  ``now`` (default: the clock, UTC) names it; ``as_of`` (default: the
    day of ``now``) is the date that customers are scored for."""

    def __init__(self, spark: SparkSession, source_dir: str, now: dt.datetime | None = None,
                 as_of: dt.date | None = None):
        now = now or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        self.spark = spark
        self.source_dir = source_dir
        self.now = now
        self.lake = lake_root(spark, source_dir)
        self.key = "nightly_" + now.strftime("%Y%m%dT%H%M%S")
        self.src = Sources(spark, source_dir, as_of or now.date(),
                           reader=lambda t: loader.read_raw(spark, self.lake, t))
        self.results: list[tuple[str, str, str]] = []

    def _marker(self, step: str) -> str:
        return f"{self.lake}/runs/{self.key}/{step}.done"

    def _write(self, df: DataFrame, layer: str, name: str) -> str:
        return publish(df, table_path(self.lake, layer, name), self.key)

    def step(self, name: str, fn) -> None:
        marker = self._marker(name)
        if path_exists(self.spark, marker):
            self.results.append((name, "resumed", read_marker(self.spark, marker) or ""))
            return
        detail = fn() or ""
        write_marker(self.spark, marker, detail)
        self.results.append((name, "done", detail))

    def raw(self) -> dict[str, DataFrame]:
        """The raw tables that have been loaded."""
        tables = {t: loader.read_raw(self.spark, self.lake, t) for t in LOADED_TABLES}
        return {t: df for t, df in tables.items() if df is not None}

    def extracts(self) -> dict[str, DataFrame]:
        """The Parquet extracts as delivered (CSV extracts carry no load stamp)."""
        return {t: read_as_stored(self.spark, self.source_dir, t) for t in LOADED_TABLES
                if path_exists(self.spark, source_path(self.source_dir, t))}

    def check_freshness(self) -> str:
        """Age of the extracts, before loading stamps them anew."""
        extracts = {t: df for t, df in self.extracts().items() if "_loaded_at" in df.columns}
        if not extracts:
            return "no stamped extracts"
        path = self._write(monitors.source_freshness(extracts, self.now).coalesce(1), "observability", "source_freshness")
        late = self.spark.read.parquet(path).where("status <> 'pass'").orderBy("table_name").collect()
        return ", ".join(f"{r.table_name}: {r.status}" for r in late) or "all fresh"

    def run(self, fail_on_assertions: bool = False, tune_partitions: bool = True) -> DataFrame:
        """Run or resume every step; partition sizing is restored afterwards."""
        keys = ("spark.sql.shuffle.partitions", "spark.sql.adaptive.advisoryPartitionSizeInBytes",
                "spark.sql.files.maxPartitionBytes")
        before = {k: self.spark.conf.get(k, None) for k in keys}
        try:
            if tune_partitions:
                extracts = [source_path(self.source_dir, t) for t in LOADED_TABLES]
                extracts += [f"{self.source_dir.rstrip('/')}/{t}.csv" for t in LOADED_TABLES]
                size_partitions(self.spark, input_bytes(self.spark, extracts))
            return self._run_steps(fail_on_assertions)
        finally:
            for k, v in before.items():
                if v is None:
                    self.spark.conf.unset(k)
                else:
                    self.spark.conf.set(k, v)

    def _run_steps(self, fail_on_assertions: bool) -> DataFrame:
        spark = self.spark
        self.step("freshness", self.check_freshness)
        self.step("load", lambda: str(loader.raw_source_load(
            spark, self.source_dir, self.lake, self.now, self.key, LOADED_TABLES)
            .agg(F.sum("rows_loaded")).first()[0]) + " rows")
        self.step("staging", lambda: ", ".join(sorted(staged_tables(self.src))))
        self.step("snapshot", lambda: str(snapshot_run(
            spark, monitors.column_inventory(spark, self.raw() | self.extracts()),
            table_path(self.lake, "snapshots", "schema_snapshot"), self.now).count()) + " history rows")
        self.step("customer_health", lambda: str(publish_health(spark, self.src, self.lake, self.key).count())
                  + " mart rows")
        self.step("customer_risk", lambda: str(publish_risk(spark, self.src, self.lake, self.key).count())
                  + " mart rows")

        def observe() -> str:
            raw = self.raw()
            watched = [(t, c) for t, c in (*monitors.NULL_RATE_COLUMNS, ("saas_invoices", "customer_id")) if t in raw]
            self._write(monitors.row_counts(raw, self.now).coalesce(1), "observability", "obs_row_counts")
            self._write(monitors.null_rates(raw, watched, self.now).coalesce(1), "observability", "obs_null_rates")
            return "row counts, null rates"
        self.step("observability", observe)

        def lake_tbl(layer: str, name: str) -> DataFrame:
            version = completed_version(spark, table_path(self.lake, layer, name), self.key)
            if version is None:
                raise RuntimeError(f"{layer}/{name} was not completed by run {self.key}")
            return spark.read.parquet(version)

        def assertions() -> str:
            loaded = self.raw()
            optional = {t: stage(loaded[t], view) for t, view in OPTIONAL_VIEWS.items() if t in loaded}
            report = quality.quality_report(
                staged_tables(self.src), lake_tbl("customer_360", "fct_customer_health"),
                lake_tbl("customer_360", "fct_customer_risk"),
                lake_tbl("observability", "obs_row_counts"), lake_tbl("observability", "obs_null_rates"),
                optional=optional)
            path = self._write(report.coalesce(1), "observability", "quality_report")
            failed = spark.read.parquet(path).where(F.col("status") == "fail").count()
            return f"{failed} failed"
        self.step("assertions", assertions)
        out = spark.createDataFrame(self.results, "step string, status string, detail string")
        if fail_on_assertions:
            failed = [r for r in self.results if r[0] == "assertions" and not r[2].startswith("0 ")]
            if failed:
                raise quality.QualityFailure(failed[0][2])
        return out


def nightly_customer_run(spark: SparkSession, source_dir: str, now: dt.datetime | None = None,
                         as_of: dt.date | None = None) -> DataFrame:
    """Run tonight's run, or resume the one of ``now``; one row per step with its outcome."""
    return NightlyRun(spark, source_dir, now, as_of).run()


def failed_assertions(steps: DataFrame) -> int:
    """How many assertions failed, read from a run's steps."""
    return int(steps.where("step = 'assertions'").first()["detail"].split()[0])
