"""Words that churned customers use more than others in tickets and survey comments."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Letters, combining marks and decimal digits of any script.
WORD = r"[\p{L}\p{M}\p{Nd}]+"


def churn_words(customers: DataFrame, tickets: DataFrame, answers: DataFrame) -> DataFrame:
    """One row per word: how many texts hold it, from how many customers, and its share
    among the texts of churned and of retained customers.

    Repeated rows count once, texts without a word or a known customer do not count.
    Counts are first taken per word and customer, so that a word in every text is
    summed from many tasks.
    """
    texts = (tickets.distinct().select("customer_id", F.col("subject").alias("body"))
             .unionByName(answers.distinct().select("customer_id", F.col("comment").alias("body"))))
    found = F.regexp_extract_all("body", F.lit(WORD), F.lit(0))
    held = (texts.select("customer_id", F.array_distinct(F.transform(found, F.lower)).alias("words"))
            .where(F.size("words") > 0)
            .join(customers.select("customer_id", F.coalesce("is_churned", F.lit(False)).alias("churned")), "customer_id"))
    sides = held.agg(F.count_if("churned").alias("churned"), F.count_if(~F.col("churned")).alias("retained"))
    by_customer = (held.select("customer_id", "churned", F.explode("words").alias("word"))
                   .groupBy("word", "customer_id", "churned").agg(F.count("*").alias("texts")))
    words = by_customer.groupBy("word").agg(
        F.sum("texts").alias("texts"), F.count("*").alias("customers"),
        F.sum(F.when(F.col("churned"), F.col("texts")).otherwise(0)).alias("from_churned"))
    shares = words.select(
        "word", "texts", "customers",
        F.try_divide("from_churned", sides.select("churned").scalar()).alias("churned_share"),
        F.try_divide(F.col("texts") - F.col("from_churned"), sides.select("retained").scalar()).alias("retained_share"))
    return shares.withColumn("lift", F.try_divide("churned_share", "retained_share"))


CHURN_WORDS_SQL = r"""
WITH texts AS (
  SELECT customer_id, subject AS body FROM (SELECT DISTINCT * FROM support_tickets)
  UNION ALL SELECT customer_id, comment FROM (SELECT DISTINCT * FROM nps_responses)),
held AS (
  SELECT customer_id, is_churned IS TRUE AS churned, list_distinct(regexp_extract_all(lower(body), '[\p{L}\p{M}\p{Nd}]+')) AS words
  FROM texts JOIN saas_customers USING (customer_id) WHERE regexp_matches(body, '[\p{L}\p{M}\p{Nd}]')),
sides AS (SELECT count(*) FILTER (churned) AS churned_texts, count(*) FILTER (NOT churned) AS retained_texts FROM held),
words AS (
  SELECT word, count(*) AS texts, count(DISTINCT customer_id) AS customers, count(*) FILTER (churned) AS from_churned
  FROM (SELECT customer_id, churned, unnest(words) AS word FROM held) GROUP BY 1)
SELECT word, texts, customers, from_churned / nullif(churned_texts, 0) AS churned_share,
  (texts - from_churned) / nullif(retained_texts, 0) AS retained_share, churned_share / nullif(retained_share, 0) AS lift
FROM words, sides
"""
