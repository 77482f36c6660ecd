"""Staging layer: one typed projection per raw table.

Each staging view keeps every row, selects a fixed column list, turns time
text into ``timestamp_ntz`` and drops the load stamp.  Nothing is filtered,
deduplicated, renamed, trimmed or recased: the scores downstream decide how
dirt counts.  All fifteen views come from one function and a table of specs
(:data:`pulseboard.schemas.STAGE_SPECS`), so each projection is a single narrow
``select`` that Spark fuses into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulseboard.functions.scoring import int_flag, parse_timestamp
from pulseboard.schemas import STAGE_SPECS


def stage(raw: DataFrame, view: str) -> DataFrame:
    """Project ``raw`` into the staging view named ``view`` (e.g. ``stg_saas_sessions``)."""
    spec = STAGE_SPECS[view]
    cols = []
    for name in spec.columns:
        if name in spec.time_columns:
            cols.append(parse_timestamp(name).alias(name))
        elif name in spec.int_flags:
            cols.append(int_flag(name).alias(name))
        else:
            cols.append(F.col(name))
    return raw.select(*cols)


def staging_sql(view: str) -> str:
    """Independent statement of a staging view over its raw table (DuckDB
    dialect), generated from the same column spec: time text cast to
    timestamps, 0/1 flags compared with 1, everything else copied."""
    spec = STAGE_SPECS[view]
    cols = []
    for name in spec.columns:
        if name in spec.time_columns:
            cols.append(f"CAST({name} AS TIMESTAMP) AS {name}")
        elif name in spec.int_flags:
            cols.append(f"{name} = 1 AS {name}")
        else:
            cols.append(name)
    return f"SELECT {', '.join(cols)} FROM {spec.raw_table}"


# One statement per staged source table, keyed by the staging view name.
STAGING_SQL = {view: staging_sql(view) for view in STAGE_SPECS if view != "stg_fintech_transactions"}
