"""Operational reports over the staged tables and the marts.

Each report is one grouped aggregate (map-side partial aggregation, so a hot
customer or status value is combined inside each task before the shuffle) or
a bounded top-k.  Money is summed exactly as ``decimal`` at two places.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pulseboard.functions.scoring import days_between

AS_OF = dt.date(2024, 1, 31)


def _as_of(as_of: dt.date) -> Column:
    return F.lit(as_of.isoformat()).cast("date")


def _money_sum(col: str) -> Column:
    return F.sum(F.col(col).cast("decimal(18,2)")).cast("decimal(18,2)")


def top_rows(df: DataFrame, order: Sequence[Column], k: int, columns: Sequence[str]) -> DataFrame:
    """First ``k`` rows in ``order`` with a 1-based ``rank_no``.

    The limit runs first as a per-partition top-k (memory bounded by ``k``);
    only those ``k`` rows are numbered.
    """
    top = df.orderBy(*order).limit(k)
    w = Window.orderBy(*order)
    return top.select(F.row_number().over(w).cast("int").alias("rank_no"), *columns)


def top_health_customers(health: DataFrame, k: int = 10) -> DataFrame:
    """Highest-scoring rows of the health mart."""
    return top_rows(health, [F.col("health_score").desc(), F.col("customer_id").asc()], k,
                    ["customer_id", "company_name", "segment", "health_score", "health_tier"])


def bottom_risk_customers(risk: DataFrame, k: int = 20) -> DataFrame:
    """Lowest risk health scores, for collections review."""
    return top_rows(risk, [F.col("risk_health_score").asc(), F.col("customer_id").asc()], k,
                    ["customer_id", "risk_health_score", "risk_tier", "missed_repayments",
                     "defaulted_loans"])


def mrr_at_risk_by_tier(health: DataFrame) -> DataFrame:
    """Revenue and customers per health tier and segment; each distinct
    (customer, tier) pair counts once."""
    pairs = health.select("customer_id", "health_tier", "segment", "mrr", "is_churned") \
        .dropDuplicates(["customer_id", "health_tier"])
    return pairs.groupBy("health_tier", "segment").agg(
        F.count("*").alias("customers"),
        F.count_if(F.col("is_churned") == F.lit(True)).alias("churned_customers"),
        _money_sum("mrr").alias("total_mrr"))


def renewal_exposure(health: DataFrame, horizon_days: int = 90) -> DataFrame:
    """Manually renewing contracts due within the horizon, with the customer's health."""
    due = (F.col("has_commercial_data") & ~F.coalesce(F.col("auto_renew"), F.lit(False))
           & F.col("days_to_renewal").between(0, horizon_days))
    return health.where(due).select("customer_id", "company_name", "mrr", "days_to_renewal",
                                    "auto_renew", "health_score", "health_tier")


def duplicate_account_customers(accounts: DataFrame) -> DataFrame:
    """Customers holding more than one contract account, with the sorted account ids.

    Customers are counted first, so only the few with several accounts have
    their ids collected.
    """
    several = accounts.groupBy("customer_id").agg(F.count("*").alias("accounts")).where("accounts > 1")
    return (accounts.join(several.select("customer_id"), "customer_id", "left_semi").groupBy("customer_id")
            .agg(F.count("*").alias("accounts"), F.sort_array(F.collect_list("account_id")).alias("account_ids")))


def nps_monthly_trend(responses: DataFrame) -> DataFrame:
    """Net promoter score per calendar month of submission, from scores."""
    valid = responses.where(F.col("submitted_at").isNotNull() & F.col("score").between(0, 10))
    agg = valid.groupBy(F.to_date(F.date_trunc("month", "submitted_at")).alias("month_start")).agg(
        F.count("*").alias("responses"),
        F.count_if(F.col("score") >= 9).alias("promoters"),
        F.count_if(F.col("score").between(7, 8)).alias("passives"),
        F.count_if(F.col("score") <= 6).alias("detractors"))
    nps = ((F.col("promoters") - F.col("detractors")).cast("decimal(20,0)") * 100
           / F.col("responses").cast("decimal(20,0)"))
    return agg.withColumn("nps", F.round(nps, 1).cast("decimal(4,1)"))


def daily_product_activity(sessions: DataFrame) -> DataFrame:
    """Sessions, distinct active customers and minutes per session day."""
    return (sessions.where(F.col("session_date").isNotNull())
            .groupBy(F.to_date("session_date").alias("session_day"))
            .agg(F.count("*").alias("sessions"),
                 F.countDistinct("customer_id").alias("active_customers"),
                 F.sum("duration_mins").alias("total_minutes"),
                 F.count_if(F.col("device") == "desktop").alias("desktop_sessions")))


def feature_adoption_summary(feature_usage: DataFrame) -> DataFrame:
    """Customers, usage days, total use and last use per product feature."""
    return (feature_usage.where(F.col("feature_name").isNotNull()).groupBy("feature_name")
            .agg(F.countDistinct("customer_id").alias("customers"),
                 F.count("*").alias("usage_days"),
                 F.sum("usage_count").alias("total_usage"),
                 F.max("usage_date").alias("last_used")))


def payment_failure_by_method(payments: DataFrame) -> DataFrame:
    """Failure and lateness rates per payment method."""
    return (payments.groupBy("method")
            .agg(F.count("*").alias("payments"),
                 F.count_if(F.col("status") == "failed").alias("failed"),
                 F.count_if(F.col("status") == "late").alias("late"),
                 _money_sum("amount_paid").alias("amount_collected"))
            .withColumn("failure_rate", F.col("failed") / F.col("payments"))
            .select("method", "payments", "failed", "late", "failure_rate", "amount_collected"))


def loan_portfolio_by_status(loans: DataFrame) -> DataFrame:
    """Loan book per status: count, borrowers, principal and mean rate."""
    return loans.groupBy("status").agg(
        F.count("*").alias("loans"),
        F.countDistinct("customer_id").alias("borrowers"),
        _money_sum("amount").alias("principal"),
        F.avg("interest_rate").alias("mean_interest_rate"))


def card_dormancy_report(cards: DataFrame, as_of: dt.date = AS_OF) -> DataFrame:
    """Cards per status by how recently they were used."""
    idle = days_between(_as_of(as_of), "last_used_at")
    return cards.groupBy("status").agg(
        F.count("*").alias("cards"),
        F.count_if(F.col("last_used_at").isNull()).alias("never_used"),
        F.count_if(idle <= 14).alias("used_14d"),
        F.count_if(idle > 90).alias("idle_over_90"))


def support_backlog_by_severity(tickets: DataFrame, as_of: dt.date = AS_OF) -> DataFrame:
    """Open tickets per severity with customers affected and age."""
    open_ = tickets.where(F.col("status").isin("open", "in_progress"))
    return open_.groupBy("severity").agg(
        F.count("*").alias("open_tickets"),
        F.countDistinct("customer_id").alias("customers"),
        F.min("created_at").alias("oldest_created_at"),
        F.avg(days_between(_as_of(as_of), "created_at")).alias("mean_age_days"))


def repayment_arrears_aging(repayments: DataFrame) -> DataFrame:
    """Late instalments bucketed by days paid after the due date."""
    late = repayments.where((F.col("status") == "late") & F.col("paid_at").isNotNull()
                            & F.col("due_date").isNotNull())
    d = days_between("paid_at", "due_date")
    bucket = (F.when(d <= 0, "0 or less").when(d <= 7, "1-7").when(d <= 30, "8-30").otherwise("31+"))
    return late.groupBy(bucket.alias("bucket")).agg(
        F.count("*").alias("instalments"),
        F.countDistinct("customer_id").alias("customers"),
        _money_sum("amount_paid").alias("amount_paid"))


def transaction_type_summary(transactions: DataFrame) -> DataFrame:
    """Transactions, amount and fraud count per transaction type."""
    return transactions.groupBy("transaction_type").agg(
        F.count("*").alias("transactions"),
        F.sum("amount").alias("total_amount"),
        F.count_if(F.col("is_fraud") == F.lit(True)).alias("fraud"))


DAILY_PRODUCT_ACTIVITY_SQL = """
SELECT CAST(CAST(session_date AS TIMESTAMP) AS DATE) AS session_day, count(*) AS sessions,
  count(DISTINCT customer_id) AS active_customers, sum(duration_mins) AS total_minutes,
  count(*) FILTER (WHERE device = 'desktop') AS desktop_sessions
FROM product_sessions WHERE session_date IS NOT NULL GROUP BY 1
"""

FEATURE_ADOPTION_SUMMARY_SQL = """
SELECT feature_name, count(DISTINCT customer_id) AS customers, count(*) AS usage_days,
  sum(usage_count) AS total_usage, max(CAST(usage_date AS TIMESTAMP)) AS last_used
FROM feature_usage WHERE feature_name IS NOT NULL GROUP BY 1
"""

PAYMENT_FAILURE_BY_METHOD_SQL = """
SELECT method, count(*) AS payments, count(*) FILTER (WHERE status = 'failed') AS failed,
  count(*) FILTER (WHERE status = 'late') AS late,
  count(*) FILTER (WHERE status = 'failed') / count(*) AS failure_rate,
  CAST(sum(CAST(amount_paid AS DECIMAL(18,2))) AS DECIMAL(18,2)) AS amount_collected
FROM payments GROUP BY 1
"""

LOAN_PORTFOLIO_BY_STATUS_SQL = """
SELECT status, count(*) AS loans, count(DISTINCT customer_id) AS borrowers,
  CAST(sum(CAST(amount AS DECIMAL(18,2))) AS DECIMAL(18,2)) AS principal, avg(interest_rate) AS mean_interest_rate
FROM fin_loans GROUP BY 1
"""

CARD_DORMANCY_REPORT_SQL = """
WITH c AS (SELECT status, last_used_at,
  DATE '2024-01-31' - CAST(CAST(last_used_at AS TIMESTAMP) AS DATE) AS idle FROM fin_cards)
SELECT status, count(*) AS cards, count(*) FILTER (WHERE last_used_at IS NULL) AS never_used,
  count(*) FILTER (WHERE idle <= 14) AS used_14d, count(*) FILTER (WHERE idle > 90) AS idle_over_90
FROM c GROUP BY 1
"""

SUPPORT_BACKLOG_BY_SEVERITY_SQL = """
SELECT severity, count(*) AS open_tickets, count(DISTINCT customer_id) AS customers,
  min(CAST(created_at AS TIMESTAMP)) AS oldest_created_at,
  avg(DATE '2024-01-31' - CAST(CAST(created_at AS TIMESTAMP) AS DATE)) AS mean_age_days
FROM support_tickets WHERE status IN ('open', 'in_progress') GROUP BY 1
"""

REPAYMENT_ARREARS_AGING_SQL = """
WITH r AS (
  SELECT customer_id, amount_paid,
    CAST(CAST(paid_at AS TIMESTAMP) AS DATE) - CAST(CAST(due_date AS TIMESTAMP) AS DATE) AS d
  FROM fin_repayments WHERE status = 'late' AND paid_at IS NOT NULL AND due_date IS NOT NULL)
SELECT CASE WHEN d <= 0 THEN '0 or less' WHEN d <= 7 THEN '1-7' WHEN d <= 30 THEN '8-30' ELSE '31+' END AS bucket,
  count(*) AS instalments, count(DISTINCT customer_id) AS customers,
  CAST(sum(CAST(amount_paid AS DECIMAL(18,2))) AS DECIMAL(18,2)) AS amount_paid
FROM r GROUP BY 1
"""

NPS_MONTHLY_TREND_SQL = """
WITH r AS (SELECT score, CAST(date_trunc('month', CAST(submitted_at AS TIMESTAMP)) AS DATE) AS month_start
  FROM nps_responses WHERE submitted_at IS NOT NULL AND score BETWEEN 0 AND 10)
SELECT month_start, count(*) AS responses, count(*) FILTER (WHERE score >= 9) AS promoters,
  count(*) FILTER (WHERE score BETWEEN 7 AND 8) AS passives, count(*) FILTER (WHERE score <= 6) AS detractors,
  CAST(round(CAST(count(*) FILTER (WHERE score >= 9) - count(*) FILTER (WHERE score <= 6) AS DECIMAL(20,0)) * 100
             / CAST(count(*) AS DECIMAL(20,0)), 1) AS DECIMAL(4,1)) AS nps
FROM r GROUP BY 1
"""

DUPLICATE_ACCOUNT_CUSTOMERS_SQL = """
SELECT customer_id, count(*) AS accounts, list_sort(list(account_id)) AS account_ids
FROM saas_accounts WHERE customer_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1
"""


def segment_health_summary(health: DataFrame) -> DataFrame:
    """Health mix per segment and plan: rows, mean score, tier counts, MRR.

    One row per (segment, plan) as stored, NULL its own group; every mart row
    counts (a customer with two accounts counts twice).
    """
    return health.groupBy("segment", "plan").agg(
        F.count("*").alias("rows"),
        F.avg(F.col("health_score").cast("double")).alias("mean_health_score"),
        F.count_if(F.col("health_tier") == "Healthy").alias("healthy"),
        F.count_if(F.col("health_tier") == "At Risk").alias("at_risk"),
        F.count_if(F.col("health_tier") == "Critical").alias("critical"),
        F.count_if(F.col("is_churned") == F.lit(True)).alias("churned"),
        _money_sum("mrr").alias("total_mrr"))
