"""Held-out fraud scores rank well, cover every row and do not depend on row order."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from pulseboard.plans import fraud_model, learning
from pulseboard.sources.raw import read_source


def test_held_out_scores_rank_fraud_first(spark, data_root):
    log = read_source(spark, os.path.join(data_root, "sf0.1"), "fin_transactions")
    scored = fraud_model.held_out_fraud_scores(log).cache()
    assert scored.count() == log.count() == scored.select("transaction_id").distinct().count()
    assert scored.where("fraud_probability IS NULL OR fraud_probability NOT BETWEEN 0 AND 1").isEmpty()
    auc = learning.roc_auc(scored.where("label IS NOT NULL"), "fraud_probability")
    print("AUC", auc)
    assert auc >= 0.9


def test_row_order_does_not_matter(spark, data_root):
    log = read_source(spark, os.path.join(data_root, "odd"), "fin_transactions")
    first, second = ({r.transaction_id: r.fraud_probability for r in fraud_model.held_out_fraud_scores(rows, folds=2).collect()}
                     for rows in (log, log.repartition(7).orderBy(F.desc("amount"))))
    assert first.keys() == second.keys() and all(abs(first[k] - second[k]) <= 2e-6 for k in first)


def test_without_frauds(spark, data_root):
    log = read_source(spark, os.path.join(data_root, "odd"), "fin_transactions").withColumn("is_fraud", F.lit(0).cast("long"))
    assert {r.fraud_probability for r in fraud_model.held_out_fraud_scores(log, folds=2).collect()} == {0.0}
