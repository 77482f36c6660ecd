"""Learn how likely each logged payment is fraud.

Features say what a payment does to both balances and how it relates to what
each party received and sent in the day before: stolen money is moved whole
and soon.  Histories count money, never labels, so they carry nothing from one fold
to another.  They are kept per account and step, so a wallet that takes a large
part of the log has a few rows a day.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pulseboard.functions.scoring import plain_text
from pulseboard.operators.quality import union_all
from pulseboard.plans.context import Sources
from pulseboard.plans.learning import roc_auc
from pulseboard.runtime import cut_lineage, lake_root, new_run_id
from pulseboard.sources.tables import publish, table_path

DAY = 24
KINDS = ("cash_in", "cash_out", "transfer", "payment", "debit")
PARTITIONS = 64


def account_history(transactions: DataFrame) -> DataFrame:
    """What each account received and sent in the ``DAY`` steps before each step it is active in."""
    side = lambda account, taken, sent: transactions.select(F.col(account).alias("account"), "step", taken.alias("taken"), sent.alias("sent"))
    none, amount = F.lit(0.0), F.coalesce("amount", F.lit(0.0))
    flows = (side("receiver_id", amount, none).unionByName(side("sender_id", none, amount)).groupBy("account", "step")
             .agg(F.sum("taken").alias("taken"), F.sum("sent").alias("sent"), F.count("*").alias("n")))
    before = Window.partitionBy("account").orderBy("step").rangeBetween(-DAY, -1)
    return flows.select("account", "step", *[F.coalesce(F.sum(c).over(before), F.lit(0)).cast("double").alias(c) for c in ("taken", "sent", "n")])


def fraud_features(transactions: DataFrame) -> tuple[DataFrame, list[str]]:
    """(transaction_id, label, features...) and the features' names; the label is NULL where unknown."""
    history = cut_lineage(account_history(transactions), "history")
    rows = transactions
    for party in ("sender", "receiver"):
        rows = rows.join(history.select(F.col("account").alias(f"{party}_id"), "step", *[F.col(c).alias(f"{party}_{c}") for c in ("taken", "sent", "n")]),
                         [f"{party}_id", "step"], "left")
    value = lambda c: F.coalesce(F.col(c).cast("double"), F.lit(0.0))
    flag = lambda c: F.coalesce(c, F.lit(False)).cast("double")
    log = lambda c: F.log1p(F.greatest(c, F.lit(0.0)))
    near = lambda a, b: (F.abs(a - b) <= 0.005 * F.greatest(a, b)) & (a > 0)
    amount, old, new = value("amount"), value("sender_old_balance"), value("sender_new_balance")
    kind, moved = plain_text("transaction_type"), plain_text("transaction_type").isin("transfer", "cash_out")
    drained = near(amount, old) & (new == 0)
    features: dict[str, Column] = {f"is_{k}": flag(kind == k) for k in KINDS} | {
        "amount": log(amount), "old_balance": log(old), "new_balance": log(new), "left_over": new / (old + 1),
        "receiver_balance": log(value("receiver_old_balance")), "drained": flag(drained), "drained_by_transfer": flag(drained & (kind == "transfer")),
        "drained_by_cash_out": flag(drained & (kind == "cash_out")), "large_move": flag(moved) * log(amount),
        "passed_on": flag(near(amount, value("sender_taken"))), "passed_on_by_cash_out": flag(near(amount, value("sender_taken")) & (kind == "cash_out")),
        "passed_on_by_transfer": flag(near(amount, value("sender_taken")) & (kind == "transfer")),
        "share_of_received": flag(moved) * F.least(value("sender_taken") / (amount + 1), F.lit(2.0)), "hour": F.col("step") % DAY / DAY,
        **{f"log_{c}": log(value(c)) for c in ("sender_taken", "sender_sent", "sender_n", "receiver_taken", "receiver_sent", "receiver_n")}}
    return rows.select("transaction_id", (F.col("is_fraud") == 1).cast("double").alias("label"),
                       *[c.cast("double").alias(name) for name, c in features.items()]), list(features)


def held_out_fraud_scores(transactions: DataFrame, folds: int = 5, seed: int = 42) -> DataFrame:
    """(transaction_id, label, fraud_probability), each scored by a model fitted on the other folds.

    Frauds are rare, so they weigh as much in all as the rest.  Rows are dealt and sorted by
    id before fitting: the same rows give the same scores in whatever order they arrive.
    Without both labels in the other folds, the share of frauds there is the score.
    """
    features, names = fraud_features(transactions)
    fold = F.pmod(F.xxhash64("transaction_id", F.lit(seed)), F.lit(folds)).alias("fold")
    data = cut_lineage(features.select("*", fold).repartition(PARTITIONS, "transaction_id").sortWithinPartitions("transaction_id"), "fraud_features")
    counts = {r.fold: (r.n, r.frauds or 0.0) for r in
              data.where("label IS NOT NULL").groupBy("fold").agg(F.count("*").alias("n"), F.sum("label").alias("frauds")).collect()}
    scored = []
    for k in range(folds):
        n, frauds = (sum(c[i] for f, c in counts.items() if f != k) for i in (0, 1))
        own = data.where(F.col("fold") == k)
        if not 0 < frauds < n:
            scored.append(own.select("transaction_id", "label", F.lit(frauds / n if n else 0.0).alias("fraud_probability")))
            continue
        weight = F.when(F.col("label") == 1, (n - frauds) / frauds).otherwise(1.0)
        model = Pipeline(stages=[VectorAssembler(inputCols=names, outputCol="features"),
                                 LogisticRegression(weightCol="weight", regParam=0.001, maxIter=60)])
        fitted = model.fit(data.where((F.col("fold") != k) & F.col("label").isNotNull()).withColumn("weight", weight))
        probability = F.round(vector_to_array("probability")[1], 6)
        scored.append(fitted.transform(own).select("transaction_id", "label", probability.alias("fraud_probability")))
    return union_all(scored)


def transaction_fraud_model(spark: SparkSession, source_dir: str, folds: int = 5, seed: int = 42) -> DataFrame:
    """Held-out fraud probability of every logged payment; writes the scores and their quality."""
    lake, run_id = lake_root(spark, source_dir), new_run_id()
    scored = held_out_fraud_scores(Sources(spark, source_dir).raw("fin_transactions"), folds, seed)
    scored = spark.read.parquet(publish(scored, table_path(lake, "ml", "fraud_scores"), run_id))
    judged = scored.where("label IS NOT NULL")
    metrics = spark.createDataFrame([("held_out_auc", roc_auc(judged, "fraud_probability")), ("folds", float(folds)), ("seed", float(seed))],
                                    "metric string, value double")
    publish(metrics.coalesce(1), table_path(lake, "ml", "fraud_metrics"), run_id)
    return scored.select("transaction_id", "fraud_probability")
