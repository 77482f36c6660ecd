"""Invoices against payments, and revenue that stays with each month's new customers."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pulseboard.functions.scoring import cents, clamp, days_between, plain_text
from pulseboard.operators.timeline import once


def reconcile(invoices: DataFrame, payments: DataFrame, as_of: dt.date) -> DataFrame:
    """One row for each invoice id that either table names, with what was found.

    Exact repeats count once.  Payments are folded to one row per invoice before the
    join, and failed ones bring in nothing.
    """
    billed = once(invoices, "invoice_id", F.struct(F.col("customer_id").alias("customer"), cents("amount").alias("billed"),
                                                   "status", "due_date").alias("invoice")).groupBy("invoice_id").agg(F.min("invoice").alias("invoice"))
    received = F.when(plain_text("status") != "failed", cents("amount_paid"))
    paid = (once(payments, "invoice_id", F.col("customer_id").alias("payer"), received.alias("received")).groupBy("invoice_id")
            .agg(F.count("*").alias("payments"), F.sum("received").alias("paid"), F.min("payer").alias("payer")))
    both = billed.join(paid, "invoice_id", "full").select(
        "invoice_id", F.coalesce("invoice.customer", "payer").alias("customer_id"), "invoice.billed",
        F.coalesce("payments", F.lit(0)).alias("payments"), F.coalesce("paid", F.lit(0)).cast("decimal(18,2)").alias("paid"),
        "invoice.status", "invoice.due_date", F.col("invoice").isNotNull().alias("known"))
    finding = (F.when(~F.col("known"), "unknown_invoice").when(F.col("paid") == F.col("billed"), "settled")
               .when(F.col("paid") > F.col("billed"), "overpaid").when(F.col("paid") == 0, "unpaid").otherwise("short"))
    done = F.col("finding").isin("settled", "overpaid")
    overdue = clamp(days_between(F.lit(as_of), "due_date"), 0)
    return both.withColumn("finding", finding).select(
        "invoice_id", "customer_id", "billed", "payments", "paid", "finding",
        F.when(F.col("known"), (plain_text("status") == "paid") == done).alias("status_agrees"),
        F.when(F.col("known"), F.when(done, 0).otherwise(overdue)).alias("days_past_due"))


def revenue_retention(customers: DataFrame, as_of: dt.date) -> DataFrame:
    """What remains of each month's new customers at every later month end.

    Each customer leaves once, so exits are counted per cohort and month and taken off
    along the cohort's calendar; months in which nobody leaves are there too.
    """
    cohort = F.trunc(F.to_date("customer_since"), "MM")
    months = F.months_between(F.trunc(F.to_date("churned_at"), "MM"), "cohort_month").cast("int")
    left = F.when(F.col("is_churned"), clamp(F.coalesce(months, F.lit(0)), 0))
    moved = (customers.withColumn("cohort_month", cohort).groupBy("cohort_month", left.alias("month_number"))
             .agg(F.count("*").alias("n"), F.sum(cents("mrr")).alias("mrr")))
    last = F.months_between(F.trunc(F.lit(as_of + dt.timedelta(days=1)), "MM"), "cohort_month").cast("int") - 1
    calendar = (moved.groupBy("cohort_month").agg(F.sum("n").alias("customers"), F.sum("mrr").cast("decimal(18,2)").alias("starting_mrr"))
                .where(last >= 0).withColumn("month_number", F.explode(F.sequence(F.lit(0), last))))
    so_far = Window.partitionBy("cohort_month").orderBy("month_number")
    gone = lambda c: F.coalesce(F.sum(c).over(so_far), F.lit(0))
    kept = calendar.join(moved.where("month_number IS NOT NULL"), ["cohort_month", "month_number"], "left").select(
        "cohort_month", "month_number", "customers", (F.col("customers") - gone("n")).alias("retained_customers"),
        "starting_mrr", (F.col("starting_mrr") - gone("mrr")).cast("decimal(18,2)").alias("retained_mrr"))
    share = F.when(F.col("starting_mrr") != 0, F.round(100 * F.col("retained_mrr") / F.col("starting_mrr"), 2)).cast("decimal(5,2)")
    return kept.withColumn("revenue_retention_pct", share)


INVOICE_PAYMENT_RECONCILIATION_SQL = """
WITH i AS (SELECT DISTINCT * FROM saas_invoices),
p AS (SELECT invoice_id, count(*) AS payments, min(customer_id) AS payer,
  sum(CASE WHEN lower(trim(status)) <> 'failed' THEN CAST(amount_paid AS DECIMAL(18,2)) ELSE 0 END) AS paid
  FROM (SELECT DISTINCT * FROM payments) GROUP BY 1),
j AS (SELECT coalesce(i.invoice_id, p.invoice_id) AS invoice_id, coalesce(i.customer_id, payer) AS customer_id,
  CAST(amount AS DECIMAL(18,2)) AS billed, coalesce(payments, 0) AS payments, CAST(coalesce(paid, 0) AS DECIMAL(18,2)) AS paid,
  status, due_date, i.invoice_id IS NOT NULL AS known FROM i FULL JOIN p ON i.invoice_id = p.invoice_id),
f AS (SELECT *, CASE WHEN NOT known THEN 'unknown_invoice' WHEN paid = billed THEN 'settled' WHEN paid > billed THEN 'overpaid'
  WHEN paid = 0 THEN 'unpaid' ELSE 'short' END AS finding FROM j)
SELECT invoice_id, customer_id, billed, payments, paid, finding,
  CASE WHEN known THEN (lower(trim(status)) = 'paid') = (finding IN ('settled', 'overpaid')) END AS status_agrees,
  CAST(CASE WHEN NOT known THEN NULL WHEN finding IN ('settled', 'overpaid') THEN 0
    ELSE greatest(0, DATE '2024-01-31' - CAST(CAST(due_date AS TIMESTAMP) AS DATE)) END AS INTEGER) AS days_past_due
FROM f
"""

COHORT_REVENUE_RETENTION_SQL = """
WITH c AS (SELECT date_trunc('month', CAST(customer_since AS TIMESTAMP))::DATE AS cohort_month, CAST(mrr AS DECIMAL(18,2)) AS mrr,
  CASE WHEN is_churned THEN coalesce(CAST(CAST(churned_at AS TIMESTAMP) AS DATE), DATE '1900-01-01') ELSE DATE '9999-01-01' END AS lost FROM saas_customers),
g AS (SELECT cohort_month, k, mrr, lost, last_day(cohort_month + to_months(k)) AS month_end FROM c, (SELECT CAST(range AS INTEGER) AS k FROM range(600))
  WHERE last_day(cohort_month + to_months(k)) <= DATE '2024-01-31')
SELECT cohort_month, k AS month_number, count(*) AS customers, count(*) FILTER (WHERE lost > month_end) AS retained_customers,
  CAST(sum(mrr) AS DECIMAL(18,2)) AS starting_mrr, CAST(coalesce(sum(mrr) FILTER (WHERE lost > month_end), 0) AS DECIMAL(18,2)) AS retained_mrr,
  CASE WHEN sum(mrr) <> 0 THEN CAST(round(100 * CAST(coalesce(sum(mrr) FILTER (WHERE lost > month_end), 0) AS DOUBLE) / CAST(sum(mrr) AS DOUBLE) + 1e-9, 2)
    AS DECIMAL(5,2)) END AS revenue_retention_pct
FROM g GROUP BY cohort_month, k
"""
