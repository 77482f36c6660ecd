"""Deterministic business rules of the subscription and lending products.

Each rule rebuilds what a record *should* hold from its own inputs, so that
stored values can be checked against it: the NPS category of a score, the
segment, annual value and renewal date of a plan, the invoices a
subscription implies and the instalments a loan has fallen due for.
Schedules are expanded with ``sequence`` + ``explode``: each output row is
produced inside the task that reads its parent row, with no shuffle.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulseboard.functions.scoring import days_between

AS_OF = dt.date(2024, 1, 31)
# Plan to customer segment (exact, case-sensitive).
PLAN_SEGMENTS = {"starter": "SMB", "growth": "SMB", "business": "Mid-Market",
                 "enterprise": "Enterprise"}
PERIOD_DAYS = 30
RENEWAL_DAYS = 365


def _as_of(as_of: dt.date):
    return F.lit(as_of.isoformat()).cast("date")


def nps_category(score):
    """Score 9+ is Promoter, 7-8 Passive, otherwise Detractor; NULL stays NULL."""
    s = F.col(score) if isinstance(score, str) else score
    return (F.when(s.isNull(), F.lit(None).cast("string")).when(s >= 9, "Promoter")
            .when(s >= 7, "Passive").otherwise("Detractor"))


def nps_category_derivation(responses: DataFrame) -> DataFrame:
    """Each response with its derived category and whether the stored one agrees."""
    return responses.select(
        "response_id", "score", "category",
        nps_category("score").alias("derived_category")
    ).withColumn("matches", F.col("category") == F.col("derived_category"))


def contract_terms_derivation(customers: DataFrame) -> DataFrame:
    """Segment from plan, annual value from monthly revenue, first renewal date."""
    seg = None
    for plan, segment in PLAN_SEGMENTS.items():
        cond = F.col("plan") == plan
        seg = F.when(cond, segment) if seg is None else seg.when(cond, segment)
    arr = F.round(F.col("mrr").cast("decimal(14,2)") * F.lit(Decimal(12)), 2).cast("decimal(14,2)")
    return customers.select(
        "customer_id",
        seg.otherwise(F.lit(None)).alias("derived_segment"),
        arr.alias("derived_arr"),
        arr.alias("derived_contract_value"),
        F.date_add(F.to_date("customer_since"), RENEWAL_DAYS).alias("derived_renewal_date"),
        "segment", "arr",
    ).select(
        "customer_id", "derived_segment", "derived_arr", "derived_contract_value",
        "derived_renewal_date",
        (F.col("segment") == F.col("derived_segment")).alias("segment_matches"),
        (F.col("arr").cast("decimal(14,2)") == F.col("derived_arr")).alias("arr_matches"))


def invoice_schedule(customers: DataFrame, as_of: dt.date = AS_OF) -> DataFrame:
    """Monthly invoices a subscription implies up to ``as_of``: at least one,
    then one per full 30 days since the start; churn does not stop it."""
    start = F.to_date("customer_since")
    n = F.greatest(F.lit(1), F.floor(days_between(_as_of(as_of), start) / PERIOD_DAYS).cast("int"))
    c = customers.where(F.col("customer_since").isNotNull()).select(
        "customer_id", start.alias("_start"), F.col("mrr").alias("amount"), n.alias("_n"))
    e = c.select("customer_id", "_start", "amount",
                 F.explode(F.sequence(F.lit(0), F.col("_n") - 1)).alias("invoice_number"))
    inv = F.date_add("_start", F.col("invoice_number") * PERIOD_DAYS)
    return e.select("customer_id", F.col("invoice_number").cast("int"),
                    inv.alias("invoice_date"), F.date_add(inv, PERIOD_DAYS).alias("due_date"), "amount")


def repayment_schedule(loans: DataFrame, as_of: dt.date = AS_OF) -> DataFrame:
    """Instalments fallen due by ``as_of`` (interest-free): one per full 30
    days since disbursal, at least one, at most the term."""
    start = F.to_date("disbursed_at")
    elapsed = F.greatest(F.lit(1), F.floor(days_between(_as_of(as_of), start) / PERIOD_DAYS).cast("int"))
    n = F.least(F.col("term_months").cast("int"), elapsed)
    amount_due = F.round(F.col("amount").cast("decimal(18,2)")
                         / F.col("term_months").cast("decimal(18,0)"), 2).cast("decimal(14,2)")
    base = loans.where(F.col("disbursed_at").isNotNull() & (F.col("term_months") >= 1)).select(
        "loan_id", start.alias("_start"), n.alias("_n"), amount_due.alias("amount_due"),
        F.date_add(start, (F.col("term_months") * PERIOD_DAYS).cast("int")).alias("maturity_date"))
    e = base.select("loan_id", "_start", "amount_due", "maturity_date",
                    F.explode(F.sequence(F.lit(1), F.col("_n"))).alias("instalment"))
    return e.select("loan_id", F.col("instalment").cast("int"),
                    F.date_add("_start", F.col("instalment") * PERIOD_DAYS).alias("due_date"),
                    "amount_due", "maturity_date")


NPS_CATEGORY_DERIVATION_SQL = """
SELECT response_id, score, category,
  CASE WHEN score IS NULL THEN NULL WHEN score >= 9 THEN 'Promoter' WHEN score >= 7 THEN 'Passive' ELSE 'Detractor' END
    AS derived_category,
  category = CASE WHEN score IS NULL THEN NULL WHEN score >= 9 THEN 'Promoter' WHEN score >= 7 THEN 'Passive'
    ELSE 'Detractor' END AS matches
FROM nps_responses
"""

INVOICE_SCHEDULE_SQL = """
WITH c AS (
  SELECT customer_id, mrr, CAST(CAST(customer_since AS TIMESTAMP) AS DATE) AS s,
    greatest(1, CAST(floor((DATE '2024-01-31' - CAST(CAST(customer_since AS TIMESTAMP) AS DATE)) / 30) AS INTEGER)) AS n
  FROM saas_customers WHERE customer_since IS NOT NULL)
SELECT customer_id, CAST(m AS INTEGER) AS invoice_number, CAST(s + CAST(30 * m AS INTEGER) AS DATE) AS invoice_date,
  CAST(s + CAST(30 * m + 30 AS INTEGER) AS DATE) AS due_date, mrr AS amount
FROM c, range(0, n) t(m)
"""

REPAYMENT_SCHEDULE_SQL = """
WITH l AS (
  SELECT loan_id, term_months, CAST(amount AS DECIMAL(18,2)) AS amt, CAST(CAST(disbursed_at AS TIMESTAMP) AS DATE) AS s,
    least(term_months, greatest(1, CAST(floor((DATE '2024-01-31' - CAST(CAST(disbursed_at AS TIMESTAMP) AS DATE)) / 30)
      AS BIGINT))) AS n
  FROM fin_loans WHERE disbursed_at IS NOT NULL AND term_months >= 1)
SELECT loan_id, CAST(m AS INTEGER) AS instalment, CAST(s + CAST(30 * m AS INTEGER) AS DATE) AS due_date,
  CAST(round(amt / term_months, 2) AS DECIMAL(14,2)) AS amount_due,
  CAST(s + CAST(30 * term_months AS INTEGER) AS DATE) AS maturity_date
FROM l, range(1, n + 1) t(m)
"""

CONTRACT_TERMS_DERIVATION_SQL = """
WITH c AS (
  SELECT customer_id, segment, arr,
    CASE plan WHEN 'starter' THEN 'SMB' WHEN 'growth' THEN 'SMB' WHEN 'business' THEN 'Mid-Market'
      WHEN 'enterprise' THEN 'Enterprise' END AS derived_segment,
    CAST(round(CAST(mrr AS DECIMAL(14,2)) * 12, 2) AS DECIMAL(14,2)) AS derived_arr,
    CAST(CAST(customer_since AS TIMESTAMP) AS DATE) + 365 AS derived_renewal_date
  FROM saas_customers)
SELECT customer_id, derived_segment, derived_arr, derived_arr AS derived_contract_value,
  CAST(derived_renewal_date AS DATE) AS derived_renewal_date, segment = derived_segment AS segment_matches,
  CAST(arr AS DECIMAL(14,2)) = derived_arr AS arr_matches
FROM c
"""
