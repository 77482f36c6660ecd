"""How loans fare by quarter and move between stages of arrears, and what fraud costs a day."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pulseboard.functions.scoring import cents, clamp, days_between, plain_text
from pulseboard.operators.timeline import once

MONTH_DAYS = 30
LONGEST_TERM = 36


def vintage_curves(loans: DataFrame, repayments: DataFrame, as_of: dt.date) -> DataFrame:
    """Share of each quarter's loans with a missed instalment, by months on the books.

    A loan is two numbers, the last month it reached and the month of its first miss.
    Loans are counted by both, and only these counts are spread over the months.
    """
    missed = repayments.where("status = 'missed'").groupBy("loan_id").agg(F.min(F.to_date("due_date")).alias("missed_on"))
    paid_out = F.to_date("disbursed_at")
    reached = F.least(F.floor(days_between(F.lit(as_of), paid_out) / MONTH_DAYS), F.lit(LONGEST_TERM)).cast("int")
    month = F.ceil(days_between("missed_on", paid_out) / MONTH_DAYS).cast("int")
    first_miss = F.when(month.isNotNull(), clamp(month, 1))  # none for loans that never missed
    counted = (loans.join(missed, "loan_id", "left")
               .groupBy(F.to_date(F.date_trunc("quarter", paid_out)).alias("vintage"), reached.alias("reached"), first_miss.alias("first_miss"))
               .agg(F.count("*").alias("n")).where("reached >= 1"))
    months = counted.withColumn("months_on_book", F.explode(F.sequence(F.lit(1), "reached")))
    late = F.sum(F.when(F.col("first_miss") <= F.col("months_on_book"), F.col("n")).otherwise(0))
    return (months.groupBy("vintage", "months_on_book").agg(F.sum("n").alias("loans"), late.alias("missed_loans"))
            .withColumn("missed_rate", F.col("missed_loans") / F.col("loans")))


def month_ends(first: Column, last: Column) -> Column:
    """All month ends from ``first``'s month to the one that ``last`` has reached, one a row."""
    count = F.months_between(F.trunc(F.date_add(last, 1), "MM"), F.trunc(first, "MM")).cast("int") - 1
    months = F.when(count >= 0, F.sequence(F.lit(0), count))
    return F.explode(F.transform(months, lambda k: F.last_day(F.add_months(F.trunc(first, "MM"), k))))


def roll_rates(loans: DataFrame, repayments: DataFrame, as_of: dt.date) -> DataFrame:
    """Share of loans that move from each stage of arrears to another within a month.

    An instalment counts at the month ends at which it is due and not yet paid in full;
    a loan's stage follows its oldest such instalment.  Loans without instalments
    have no stage.
    """
    today = F.lit(as_of)
    settled = F.when(cents("amount_paid") >= cents("amount_due"), F.to_date("paid_at"))
    due = (once(repayments, "loan_id", F.to_date("due_date").alias("due"), settled.alias("settled"))
           .join(loans.select("loan_id", F.to_date("due_date").alias("ends")), "loan_id"))
    still = F.least(today, F.date_sub("settled", 1))
    oldest = (due.select("loan_id", "due", month_ends(F.col("due"), still).alias("month_end"))
              .groupBy("loan_id", "month_end").agg(F.min("due").alias("oldest")))
    known = (due.groupBy("loan_id", "ends").agg(F.min("due").alias("first"))
             .select("loan_id", "ends", month_ends(F.col("first"), today).alias("month_end")))
    days = days_between("month_end", "oldest")
    stage = (F.when(days > 90, "over 90").when(days > 60, "61-90").when(days > 30, "31-60").when(days > 0, "1-30")
             .when(F.col("oldest").isNull() & (F.col("ends") <= F.col("month_end")), "repaid").otherwise("current"))
    own = Window.partitionBy("loan_id").orderBy("month_end")
    moved = (known.join(oldest, ["loan_id", "month_end"], "left").withColumn("to_stage", stage)
             .withColumn("from_stage", F.lag("to_stage").over(own)).where("from_stage <> 'repaid'")
             .groupBy("month_end", "from_stage", "to_stage").agg(F.count("*").alias("loans")))
    return moved.withColumn("share", F.col("loans") / F.sum("loans").over(Window.partitionBy("month_end", "from_stage")))


def fraud_losses(transactions: DataFrame) -> DataFrame:
    """Per day and payment type: all money, what fraud took, what the warning flag caught."""
    money = cents("amount")
    stolen, flagged = F.col("is_fraud") == 1, F.col("is_flagged_fraud") == 1
    total = lambda c: F.coalesce(F.sum(c), F.lit(0)).cast("decimal(18,2)")
    return transactions.groupBy(F.ceil(F.col("step") / 24).alias("day"), F.upper(plain_text("transaction_type")).alias("transaction_type")).agg(
        F.count("*").alias("transactions"), total(money).alias("amount"), F.count_if(stolen).alias("fraud_transactions"),
        total(F.when(stolen, money)).alias("fraud_amount"), total(F.when(stolen & flagged, money)).alias("caught_amount"),
        F.count_if(flagged & (F.col("is_fraud") == 0)).alias("false_alarms"))


LOAN_VINTAGE_SQL = """
WITH l AS (SELECT loan_id, CAST(CAST(disbursed_at AS TIMESTAMP) AS DATE) AS d FROM fin_loans),
m AS (SELECT loan_id, d, CAST(range AS INTEGER) AS months_on_book FROM l, range(1, 37) WHERE d + CAST(30 * range AS INTEGER) <= DATE '2024-01-31'),
r AS (SELECT loan_id, min(CAST(CAST(due_date AS TIMESTAMP) AS DATE)) AS missed_on FROM fin_repayments WHERE status = 'missed' GROUP BY 1)
SELECT date_trunc('quarter', d)::DATE AS vintage, months_on_book, count(*) AS loans,
  count(*) FILTER (WHERE missed_on <= d + 30 * months_on_book) AS missed_loans,
  count(*) FILTER (WHERE missed_on <= d + 30 * months_on_book) / count(*) AS missed_rate
FROM m LEFT JOIN r USING (loan_id) GROUP BY 1, 2
"""

FRAUD_LOSS_SQL = """
WITH t AS (SELECT *, CAST(amount AS DECIMAL(18,2)) AS money FROM fin_transactions)
SELECT CAST(ceil(step / 24) AS BIGINT) AS day, upper(trim(transaction_type)) AS transaction_type, count(*) AS transactions,
  CAST(sum(money) AS DECIMAL(18,2)) AS amount, count(*) FILTER (WHERE is_fraud = 1) AS fraud_transactions,
  CAST(coalesce(sum(money) FILTER (WHERE is_fraud = 1), 0) AS DECIMAL(18,2)) AS fraud_amount,
  CAST(coalesce(sum(money) FILTER (WHERE is_fraud = 1 AND is_flagged_fraud = 1), 0) AS DECIMAL(18,2)) AS caught_amount,
  count(*) FILTER (WHERE is_flagged_fraud = 1 AND is_fraud = 0) AS false_alarms
FROM t GROUP BY 1, 2
"""

ARREARS_ROLL_RATES_SQL = """
WITH e AS (SELECT last_day(DATE '2010-01-01' + to_months(CAST(range AS INTEGER))) AS month_end FROM range(169)),
r AS (SELECT r.loan_id, CAST(CAST(r.due_date AS TIMESTAMP) AS DATE) AS due, CAST(CAST(l.due_date AS TIMESTAMP) AS DATE) AS ends,
  CASE WHEN CAST(amount_paid AS DECIMAL(18,2)) >= CAST(amount_due AS DECIMAL(18,2)) THEN CAST(CAST(paid_at AS TIMESTAMP) AS DATE) END AS settled
  FROM (SELECT DISTINCT * FROM fin_repayments) r JOIN fin_loans l USING (loan_id)),
s AS (SELECT loan_id, month_end, max(ends) AS ends, month_end - min(due) FILTER (WHERE settled IS NULL OR settled > month_end) AS days
  FROM r JOIN e ON due <= month_end GROUP BY 1, 2),
t AS (SELECT loan_id, month_end, CASE WHEN days > 90 THEN 'over 90' WHEN days > 60 THEN '61-90' WHEN days > 30 THEN '31-60' WHEN days > 0 THEN '1-30'
  WHEN days IS NULL AND ends <= month_end THEN 'repaid' ELSE 'current' END AS stage FROM s)
SELECT b.month_end, a.stage AS from_stage, b.stage AS to_stage, count(*) AS loans,
  count(*) / sum(count(*)) OVER (PARTITION BY b.month_end, a.stage) AS share
FROM t a JOIN t b ON a.loan_id = b.loan_id AND last_day(a.month_end + 1) = b.month_end WHERE a.stage <> 'repaid' GROUP BY 1, 2, 3
"""
