"""Lazy access to raw and staged tables of one source folder.

Staged views are plain projections of the raw scans, so building them costs
nothing until an action runs; Catalyst prunes columns and pushes filters from
the models down to the Parquet scans.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from pulseboard.operators import fintech, saas
from pulseboard.operators.staging import stage
from pulseboard.schemas import STAGE_SPECS
from pulseboard.sources.raw import read_source

AS_OF = dt.date(2024, 1, 31)
NOW = dt.datetime(2024, 1, 31, 12, 0, 0)


class Sources:
    """Raw and staged tables of a source folder, plus the scoring models."""

    def __init__(self, spark: SparkSession, source_dir: str, as_of: dt.date = AS_OF,
                 reader: Callable[[str], DataFrame] | None = None):
        self.spark = spark
        self.source_dir = source_dir
        self.as_of = as_of
        self._reader = reader
        self._raw: dict[str, DataFrame] = {}

    def raw(self, table: str) -> DataFrame:
        """The raw table: the source extract, or what ``reader`` returns
        (for example the last loaded version in the lake)."""
        if table not in self._raw:
            self._raw[table] = (self._reader(table) if self._reader is not None
                                else read_source(self.spark, self.source_dir, table))
        return self._raw[table]

    def staged(self, view: str) -> DataFrame:
        return stage(self.raw(STAGE_SPECS[view].raw_table), view)

    # SaaS pillars and mart
    def engagement(self) -> DataFrame:
        return saas.saas_engagement(self.staged("stg_saas_sessions"),
                                    self.staged("stg_saas_feature_usage"), self.as_of)

    def commercial(self) -> DataFrame:
        return saas.saas_commercial(self.staged("stg_saas_accounts"),
                                    self.staged("stg_saas_payments"), self.as_of)

    def support(self) -> DataFrame:
        return saas.saas_support(self.staged("stg_saas_tickets"), self.as_of)

    def sentiment(self) -> DataFrame:
        return saas.saas_sentiment(self.staged("stg_saas_nps_responses"))

    def health(self) -> DataFrame:
        return saas.customer_health(self.staged("stg_saas_customers"), self.engagement(),
                                    self.commercial(), self.support(), self.sentiment())

    # Fintech pillars and mart
    def activity(self) -> DataFrame:
        return fintech.fintech_activity(self.staged("stg_fintech_accounts"),
                                        self.staged("stg_fintech_cards"), self.as_of)

    def repayment(self) -> DataFrame:
        return fintech.fintech_repayment(self.staged("stg_fintech_loans"),
                                         self.staged("stg_fintech_repayments"))

    def compliance(self) -> DataFrame:
        return fintech.fintech_compliance(self.staged("stg_fintech_customers"))

    def risk(self) -> DataFrame:
        return fintech.customer_risk(self.staged("stg_fintech_customers"), self.activity(), self.repayment())
