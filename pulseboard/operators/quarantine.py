"""Set aside raw rows that break a declared rule, and all rows that depend on them.

``RULES`` lists the tables with parents before their children, so one pass settles a
chain of any length: a child only has to know whether its parent was kept.  Every
row is written once, in its table's folder ``outcome=kept`` or ``outcome=set_aside``;
both folders together hold the whole input, repeated rows once.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulseboard.runtime import cut_lineage


@dataclass(frozen=True)
class RowRule:
    """``key`` names a row of the table ``parent`` by that table's first column."""

    key: str | None = None
    parent: str | None = None
    required: bool = False
    bounds: tuple[str, int, int] | None = None


RULES: dict[str, RowRule] = {
    "saas_customers": RowRule(),
    "saas_accounts": RowRule("customer_id", "saas_customers", required=True),
    "saas_contacts": RowRule("customer_id", "saas_customers"),
    "saas_invoices": RowRule("customer_id", "saas_customers"),
    "payments": RowRule("invoice_id", "saas_invoices"),
    "nps_responses": RowRule(bounds=("score", 0, 10)),
    "fin_customers": RowRule(),
    "fin_accounts": RowRule("customer_id", "fin_customers", required=True),
    "fin_cards": RowRule("account_id", "fin_accounts"),
    "fin_loans": RowRule("customer_id", "fin_customers"),
    "fin_repayments": RowRule("loan_id", "fin_loans"),
}


def parent_outcomes(judged: DataFrame) -> DataFrame:
    """One row per id of a judged table: the fault that set it aside, or NULL if a row of that id was kept."""
    held = F.bool_or(F.col("outcome") == "kept")
    return (judged.groupBy(F.col(judged.columns[0]).alias("_parent_id"))
            .agg(F.when(~held, F.min("cause_id")).alias("_parent_cause")))


def faulty_keys(rows: DataFrame, key: str, parents: DataFrame) -> DataFrame:
    """Each key in ``rows`` that names no parent row or one that was set aside, with that one's cause.

    They are stored, so that Spark knows their size when it joins them: ``rows`` are only
    shuffled for that join if the faulty keys are too many to broadcast.
    """
    keys = rows.select(F.col(key).alias("_key")).where("_key IS NOT NULL").distinct()
    found = keys.join(parents, F.col("_key") == F.col("_parent_id"), "left").where("_parent_id IS NULL OR _parent_cause IS NOT NULL")
    return cut_lineage(found.select("_key", "_parent_cause"), "faulty_keys")


def judge_rows(rows: DataFrame, rule: RowRule, parents: DataFrame | None = None) -> DataFrame:
    """``rows``, each once, with reason, cause_id and outcome.

    ``parents`` comes from :func:`parent_outcomes`.  A row's own faults count before
    those of its parent.
    """
    record, given, rows = F.col(rows.columns[0]), rows, rows.distinct()
    reason = F.lit(None).cast("string")
    cause = record
    if parents is not None:
        rows = rows.join(faulty_keys(given, rule.key, parents), F.col(rule.key) == F.col("_key"), "left")
        reason = F.when(F.col("_parent_cause").isNotNull(), "parent_set_aside").when(F.col("_key").isNotNull(), "missing_parent")
        cause = F.coalesce("_parent_cause", record)
    if rule.bounds:
        column, low, high = rule.bounds
        reason = F.when(~F.col(column).between(low, high), "bad_score").otherwise(reason)
    if rule.required:
        reason = F.when(F.col(rule.key).isNull(), "missing_value").otherwise(reason)
    return (rows.withColumn("reason", reason)
            .withColumn("cause_id", F.when(F.col("reason").isNotNull(), cause))
            .withColumn("outcome", F.when(F.col("reason").isNull(), "kept").otherwise("set_aside"))
            .drop("_key", "_parent_cause"))


def quarantine(spark: SparkSession, tables: Mapping[str, DataFrame], folder: str) -> DataFrame:
    """Judge all tables and write them to ``<folder>/<table>``; one row per row set aside.

    Later steps read a table's sound rows from ``<folder>/<table>/outcome=kept``.
    """
    judged: dict[str, DataFrame] = {}
    for name, rule in RULES.items():
        rows = judge_rows(tables[name], rule, parent_outcomes(judged[rule.parent]) if rule.parent else None)
        rows.write.partitionBy("outcome").parquet(f"{folder}/{name}")
        judged[name] = spark.read.schema(rows.schema).parquet(f"{folder}/{name}")
    report = None
    for name, rows in judged.items():
        aside = rows.where("outcome = 'set_aside'").select(
            F.lit(name).alias("table_name"), F.col(rows.columns[0]).alias("record_id"), "reason", "cause_id")
        report = aside if report is None else report.unionByName(aside)
    return report


BROKEN_ROWS_SQL = """
WITH customers AS (SELECT customer_id AS id FROM saas_customers), bank AS (SELECT customer_id AS id FROM fin_customers),
own AS (
  SELECT DISTINCT 'saas_accounts' AS table_name, account_id AS record_id, CASE WHEN customer_id IS NULL THEN 'missing_value' ELSE 'missing_parent' END AS reason
    FROM saas_accounts WHERE customer_id IS NULL OR customer_id NOT IN (SELECT id FROM customers)
  UNION SELECT 'saas_contacts', contact_id, 'missing_parent' FROM saas_contacts WHERE customer_id NOT IN (SELECT id FROM customers)
  UNION SELECT 'saas_invoices', invoice_id, 'missing_parent' FROM saas_invoices WHERE customer_id NOT IN (SELECT id FROM customers)
  UNION SELECT 'payments', payment_id, 'missing_parent' FROM payments WHERE invoice_id NOT IN (SELECT invoice_id FROM saas_invoices)
  UNION SELECT 'nps_responses', response_id, 'bad_score' FROM nps_responses WHERE score NOT BETWEEN 0 AND 10
  UNION SELECT 'fin_accounts', account_id, CASE WHEN customer_id IS NULL THEN 'missing_value' ELSE 'missing_parent' END
    FROM fin_accounts WHERE customer_id IS NULL OR customer_id NOT IN (SELECT id FROM bank)
  UNION SELECT 'fin_cards', card_id, 'missing_parent' FROM fin_cards WHERE account_id NOT IN (SELECT account_id FROM fin_accounts)
  UNION SELECT 'fin_loans', loan_id, 'missing_parent' FROM fin_loans WHERE customer_id NOT IN (SELECT id FROM bank)
  UNION SELECT 'fin_repayments', repayment_id, 'missing_parent' FROM fin_repayments WHERE loan_id NOT IN (SELECT loan_id FROM fin_loans)),
links AS (
  SELECT 'payments' AS table_name, payment_id AS record_id, 'saas_invoices' AS parent, invoice_id AS parent_id FROM payments
  UNION SELECT 'fin_cards', card_id, 'fin_accounts', account_id FROM fin_cards
  UNION SELECT 'fin_repayments', repayment_id, 'fin_loans', loan_id FROM fin_repayments)
SELECT table_name, record_id, reason, record_id AS cause_id FROM own
UNION ALL SELECT l.table_name, l.record_id, 'parent_set_aside', o.record_id FROM links l JOIN own o ON o.table_name = l.parent AND o.record_id = l.parent_id
"""
