"""Data-quality assertions.

Every check returns the offending rows (or offending values with counts);
an empty result means the check passes.  :func:`quality_report` evaluates a
whole suite and returns one row per assertion with its failure count, so only
a small report ever reaches the driver.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Stack frames by column name, keeping duplicates."""
    return reduce(lambda a, b: a.unionByName(b), dfs)


def check_unique(df: DataFrame, col: str) -> DataFrame:
    """One row per non-NULL value occurring more than once: ``(value, occurrences)``."""
    return (df.where(F.col(col).isNotNull()).groupBy(F.col(col).alias("value"))
            .agg(F.count("*").alias("occurrences")).where(F.col("occurrences") > 1))


def check_not_null(df: DataFrame, col: str) -> DataFrame:
    """Rows where ``col`` is NULL."""
    return df.where(F.col(col).isNull())


def check_accepted_values(df: DataFrame, col: str, values: Sequence) -> DataFrame:
    """One row per non-NULL value outside ``values``: ``(value, occurrences)``."""
    return (df.where(F.col(col).isNotNull() & ~F.col(col).isin(*values))
            .groupBy(F.col(col).alias("value")).agg(F.count("*").alias("occurrences")))


def orphan_keys(child: DataFrame, fk: str, parent: DataFrame, pk: str) -> DataFrame:
    """Foreign-key values naming no parent, with their child row counts:
    ``(<fk>, _rows)``.

    The child is first reduced to its distinct keys (a partial aggregate, so
    a key held by a third of the rows is one row per task), and only those
    keys meet the parent keys in the anti join.
    """
    keys = child.where(F.col(fk).isNotNull()).groupBy(fk).agg(F.count("*").alias("_rows"))
    parents = parent.select(F.col(pk).alias("_pk")).where(F.col("_pk").isNotNull())
    return keys.join(parents, F.col(fk) == F.col("_pk"), "left_anti")


def check_relationship(child: DataFrame, fk: str, parent: DataFrame, pk: str) -> DataFrame:
    """Child rows whose non-NULL foreign key names no parent.

    The rows are fetched by a semi join against the missing keys only;
    adaptive execution broadcasts that key set when it is small.
    """
    missing = orphan_keys(child, fk, parent, pk).select(F.col(fk).alias("_missing"))
    return child.join(missing, F.col(fk) == F.col("_missing"), "left_semi")


def check_not_empty(row_counts: DataFrame) -> DataFrame:
    """Monitored tables with zero rows."""
    return row_counts.where(F.col("row_count") == 0).select("table_name")


def check_null_rate(null_rates: DataFrame, max_pct: float = 5) -> DataFrame:
    """Monitored columns whose rounded NULL rate is strictly above ``max_pct``."""
    return (null_rates.where(F.col("null_rate_pct") > F.lit(max_pct))
            .select("table_name", "column_name", "null_rate_pct"))


# Primary keys of the staged tables (sessions and feature use carry none).
PRIMARY_KEYS: tuple[tuple[str, str], ...] = (
    ("saas_customers", "customer_id"), ("saas_accounts", "account_id"),
    ("support_tickets", "ticket_id"), ("payments", "payment_id"),
    ("nps_responses", "response_id"), ("fin_customers", "customer_id"),
    ("fin_accounts", "account_id"), ("fin_cards", "card_id"),
    ("fin_loans", "loan_id"), ("fin_repayments", "repayment_id"),
)
# Columns the staging layer declares required: every key plus the owners of accounts.
REQUIRED_COLUMNS: tuple[tuple[str, str], ...] = PRIMARY_KEYS + (
    ("saas_accounts", "customer_id"), ("fin_accounts", "customer_id"),
)
# Declared relationships (child table, child column, parent table, parent column).
RELATIONSHIPS: tuple[tuple[str, str, str, str], ...] = (
    ("saas_accounts", "customer_id", "saas_customers", "customer_id"),
    ("fin_accounts", "customer_id", "fin_customers", "customer_id"),
    ("fin_loans", "customer_id", "fin_customers", "customer_id"),
    ("fin_cards", "account_id", "fin_accounts", "account_id"),
    ("fin_repayments", "loan_id", "fin_loans", "loan_id"),
)
NPS_ACCEPTED_SCORES = tuple(range(0, 11))


def duplicate_primary_keys(tables: dict[str, DataFrame],
                           keys: Sequence[tuple[str, str]] = PRIMARY_KEYS) -> DataFrame:
    """``(table_name, key_value, occurrences)`` for every repeated key value."""
    parts = [check_unique(tables[t], c).select(
        F.lit(t).alias("table_name"), F.col("value").cast("string").alias("key_value"),
        F.col("occurrences")) for t, c in keys]
    return union_all(parts)


def missing_required_values(tables: dict[str, DataFrame],
                            columns: Sequence[tuple[str, str]] = REQUIRED_COLUMNS) -> DataFrame:
    """NULL counts for every required column, one aggregate per table."""
    by_table: dict[str, list[str]] = {}
    for t, c in columns:
        by_table.setdefault(t, []).append(c)
    parts = []
    for t, cols in by_table.items():
        agg = tables[t].agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
        stack = ", ".join(f"'{c}', `{c}`" for c in cols)
        parts.append(agg.selectExpr(f"'{t}' AS table_name",
                                    f"stack({len(cols)}, {stack}) AS (column_name, null_rows)"))
    out = union_all(parts)
    return out.withColumn("status", F.when(F.col("null_rows") == 0, "pass").otherwise("fail"))


def unexpected_category_values(responses: DataFrame,
                               accepted: Sequence[int] = NPS_ACCEPTED_SCORES) -> DataFrame:
    """NPS scores outside the accepted range with their counts."""
    return check_accepted_values(responses, "score", accepted)


def orphan_child_rows(tables: dict[str, DataFrame],
                      relationships: Sequence[tuple[str, str, str, str]] = RELATIONSHIPS) -> DataFrame:
    """Child rows whose foreign key names no parent, for every relationship."""
    parts = []
    for child, fk, parent, pk in relationships:
        first = tables[child].columns[0]
        orphans = check_relationship(tables[child], fk, tables[parent], pk)
        parts.append(orphans.select(
            F.lit(child).alias("child_table"), F.lit(fk).alias("child_column"),
            F.col(first).cast("string").alias("child_id"),
            F.col(fk).cast("string").alias("missing_key")))
    return union_all(parts)


# Keys and relationships of tables that are checked when the caller supplies them.
OPTIONAL_KEYS: tuple[tuple[str, str], ...] = (
    ("saas_contacts", "contact_id"), ("saas_invoices", "invoice_id"), ("fin_transactions", "transaction_id"))
OPTIONAL_RELATIONSHIPS: tuple[tuple[str, str, str, str], ...] = (
    ("saas_contacts", "customer_id", "saas_customers", "customer_id"),
    ("saas_invoices", "customer_id", "saas_customers", "customer_id"),
    ("payments", "invoice_id", "saas_invoices", "invoice_id"),
)
# Marts hold one row per customer; these columns must be present.
MART_KEYS: tuple[tuple[str, str], ...] = (("customer_health", "customer_id"), ("customer_risk", "customer_id"))
MART_COLUMNS: dict[str, tuple[str, ...]] = {
    "customer_health": ("engagement_score", "commercial_score", "support_score", "sentiment_score",
                        "health_score", "health_tier"),
    "customer_risk": ("activity_score", "repayment_health_score", "risk_health_score", "risk_tier",
                      "has_repayment_problem"),
}
TIERS = ("Healthy", "At Risk", "Critical")


def _entry(space: int, role: int, value: Column) -> Column:
    return F.struct(F.lit(space).alias("space"), F.lit(role).alias("role"), value.cast("string").alias("value"))


def quality_report(staged: dict[str, DataFrame], health: DataFrame, risk: DataFrame,
                   row_counts: DataFrame, null_rates: DataFrame, max_null_pct: float = 5,
                   optional: dict[str, DataFrame] | None = None) -> DataFrame:
    """Evaluate the full assertion suite; one row per assertion with its
    failure count and ``pass``/``fail`` status.

    Every table is read once.  Each row gives its key and its foreign keys as
    entries (space, role, value): a parent's key and all columns that refer to it
    share a space, where the key has role 0.  One count per value then tells repeated
    keys, missing values and children without a parent.  Row conditions (a missing
    score, an unknown tier) have a space of their own, with an entry only for rows
    that break them.  Counts combine map-side, so a hot key is one row per task.
    """
    tables = {**staged, **(optional or {}), "customer_health": health, "customer_risk": risk,
              "row_counts": row_counts, "null_rates": null_rates}
    entries: dict[str, list[Column]] = {}
    declared: list[tuple[str, str, str | None, str, int, str]] = []
    places: dict[tuple[str, str], tuple[int, int]] = {}

    def place(table: str, column: str, space: int) -> int:
        role = sum(s == space for s, _ in places.values())
        places[table, column] = (space, role)
        entries.setdefault(table, []).append(_entry(space, role, F.col(column)))
        return role

    def forbid(name: str, table: str, column: str | None, check: str, broken: Column) -> None:
        space = -1 - len(declared)
        entries.setdefault(table, []).append(F.when(broken, _entry(space, 0, F.lit(None))))
        declared.append((name, table, column, check, space, "absent0"))

    keys = [k for k in (*PRIMARY_KEYS, *OPTIONAL_KEYS, *MART_KEYS) if k[0] in tables]
    for space, (t, c) in enumerate(keys):
        place(t, c, space)
        declared.append((f"unique_{t}_{c}", t, c, "unique", space, "repeated"))
    for child, fk, parent, pk in (*RELATIONSHIPS, *OPTIONAL_RELATIONSHIPS):
        if child in tables and parent in tables:
            space = places[parent, pk][0]
            role = place(child, fk, space)
            declared.append((f"relationships_{child}_{fk}", child, fk, "relationships", space, f"orphans{role}"))
    required = dict.fromkeys([*REQUIRED_COLUMNS, *keys, *((t, c) for t, cols in MART_COLUMNS.items() for c in cols),
                              ("row_counts", "table_name"), ("row_counts", "row_count"), ("null_rates", "null_rate_pct")])
    for t, c in required:
        if (t, c) in places:
            space, role = places[t, c]
            declared.append((f"not_null_{t}_{c}", t, c, "not_null", space, f"absent{role}"))
        else:
            forbid(f"not_null_{t}_{c}", t, c, "not_null", F.col(c).isNull())
    for t, c, accepted in (("nps_responses", "score", NPS_ACCEPTED_SCORES), ("customer_health", "health_tier", TIERS),
                           ("customer_risk", "risk_tier", TIERS)):
        forbid(f"accepted_values_{t}_{c}", t, c, "accepted_values", ~F.col(c).isin(*accepted))
    forbid("assert_no_empty_tables", "row_counts", None, "sql", F.col("row_count") == 0)
    forbid("assert_null_rates_within_threshold", "null_rates", None, "sql", F.col("null_rate_pct") > F.lit(max_null_pct))

    census = union_all(tables[t].select(F.inline(F.array_compact(F.array(*of_row)))) for t, of_row in entries.items())
    roles = range(1 + max(role for _, role in places.values()))
    values = census.groupBy("space", "value").agg(*[F.count_if(F.col("role") == r).alias(f"rows{r}") for r in roles])
    given, no_parent = F.col("value").isNotNull(), F.col("rows0") == 0
    found = values.groupBy("space").agg(
        F.count_if(given & (F.col("rows0") > 1)).alias("repeated"),
        *[F.sum(F.when(~given, F.col(f"rows{r}")).otherwise(0)).alias(f"absent{r}") for r in roles],
        *[F.sum(F.when(given & no_parent, F.col(f"rows{r}")).otherwise(0)).alias(f"orphans{r}") for r in roles])
    measured = found.unpivot("space", [c for c in found.columns if c != "space"], "measure", "found")
    suite = health.sparkSession.createDataFrame(
        declared, "assertion string, table_name string, column_name string, check string, space int, measure string")
    failures = F.coalesce("found", F.lit(0))
    return suite.join(measured, ["space", "measure"], "left").select(
        "assertion", "table_name", "column_name", "check", failures.alias("failures"),
        F.when(failures == 0, "pass").otherwise("fail").alias("status"))


class QualityFailure(RuntimeError):
    """Raised when any assertion of a run fails."""


DUPLICATE_PRIMARY_KEYS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, CAST({c} AS VARCHAR) AS key_value, count(*) AS occurrences "
    f"FROM {t} WHERE {c} IS NOT NULL GROUP BY {c} HAVING count(*) > 1"
    for t, c in PRIMARY_KEYS)

MISSING_REQUIRED_VALUES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS null_rows, "
    f"CASE WHEN count(*) FILTER (WHERE {c} IS NULL) = 0 THEN 'pass' ELSE 'fail' END AS status FROM {t}"
    for t, c in REQUIRED_COLUMNS)

UNEXPECTED_CATEGORY_VALUES_SQL = """
SELECT score AS value, count(*) AS occurrences FROM nps_responses
WHERE score IS NOT NULL AND score NOT BETWEEN 0 AND 10 GROUP BY score
"""

ORPHAN_CHILD_ROWS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS child_table, '{fk}' AS child_column, CAST(ch.{first} AS VARCHAR) AS child_id, "
    f"CAST(ch.{fk} AS VARCHAR) AS missing_key FROM {c} ch WHERE ch.{fk} IS NOT NULL "
    f"AND NOT EXISTS (SELECT 1 FROM {p} pa WHERE pa.{pk} = ch.{fk})"
    for (c, fk, p, pk), first in zip(RELATIONSHIPS, ["account_id", "account_id", "loan_id", "card_id",
                                                       "repayment_id"]))
