"""Learn churn risk and pillar weights from outcomes, with Spark ML.

``churn_propensity_model`` scores every SaaS customer with a model (logistic
regression by default, boosted trees on request) that never saw that
customer: customers are split into K folds by
a hash of their id, each fold is scored by a model trained on the others,
and the held-out area under the ROC curve is recorded.

``pillar_weight_fit`` replaces the judgement weights of the health score by a
logistic regression of churn on the four pillars, and places the tier cuts
where churn actually changes along the refitted score.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import GBTClassifier, LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pulseboard.operators.quality import union_all
from pulseboard.plans.context import Sources
from pulseboard.runtime import cut_lineage, lake_root, new_run_id
from pulseboard.sources.tables import publish, table_path

PILLARS = ("engagement_score", "commercial_score", "support_score", "sentiment_score")
CATEGORICAL = ("plan", "segment", "industry")
NUMERIC = (
    "mrr", "days_since_last_session", "sessions_30d", "sessions_90d", "distinct_features_used",
    "engagement_score", "accounts", "auto_renew_any", "min_days_to_renewal", "failed_or_late_payments",
    "commercial_score", "tickets_90d", "high_severity_90d", "avg_resolution_hours", "support_score",
    "latest_nps_score", "sentiment_score", "has_engagement", "has_support", "has_sentiment",
    "has_commercial", "tenure_days",
)


def churn_features(src: Sources) -> DataFrame:
    """One row per SaaS customer: attributes, pillar signals and the label.

    Every pillar is already one row per customer (commercial is folded from
    accounts to customers first), so the joins never duplicate a customer.
    Missing signals are filled with neutral values next to a coverage flag.
    """
    customers = src.staged("stg_saas_customers")
    eng = src.engagement().select(
        "customer_id", "days_since_last_session", "sessions_30d", "sessions_90d",
        "distinct_features_used", "engagement_score", F.lit(1.0).alias("has_engagement"))
    com = src.commercial().groupBy("customer_id").agg(
        F.count("*").alias("accounts"),
        F.max(F.col("auto_renew").cast("double")).alias("auto_renew_any"),
        F.min("days_to_renewal").alias("min_days_to_renewal"),
        F.max("failed_or_late_payments").alias("failed_or_late_payments"),
        F.avg("commercial_score").alias("commercial_score"),
        F.lit(1.0).alias("has_commercial"))
    sup = src.support().select("customer_id", "tickets_90d", "high_severity_90d",
                               "avg_resolution_hours", "support_score", F.lit(1.0).alias("has_support"))
    sen = src.sentiment().select("customer_id", "latest_nps_score", "sentiment_score",
                                 F.lit(1.0).alias("has_sentiment"))
    as_of = F.lit(src.as_of.isoformat()).cast("date")
    j = (customers.select("customer_id", *CATEGORICAL, "mrr", "is_churned",
                          F.datediff(as_of, F.to_date("customer_since")).alias("tenure_days"))
         .join(eng, "customer_id", "left").join(com, "customer_id", "left")
         .join(sup, "customer_id", "left").join(sen, "customer_id", "left"))
    filled = [F.coalesce(F.col(c).cast("double"), F.lit(-1.0)).alias(c) for c in NUMERIC]
    cats = [F.coalesce(F.col(c), F.lit("(none)")).alias(c) for c in CATEGORICAL]
    label = F.when(F.col("is_churned") == F.lit(True), 1.0).otherwise(0.0).alias("label")
    return j.select("customer_id", *cats, *filled, label)


def _pipeline(seed: int, model: str = "logistic") -> Pipeline:
    """Feature encoding plus the classifier.

    ``logistic`` (default) is a regularised logistic regression on
    standardised features: one distributed pass per iteration, and on the
    subscription data it ranks churn at least as well as boosted trees.
    ``gbt`` fits gradient-boosted trees for non-linear signals.
    """
    idx = [StringIndexer(inputCol=c, outputCol=f"{c}_idx", handleInvalid="keep") for c in CATEGORICAL]
    ohe = OneHotEncoder(inputCols=[f"{c}_idx" for c in CATEGORICAL],
                        outputCols=[f"{c}_vec" for c in CATEGORICAL], handleInvalid="keep")
    vec = VectorAssembler(inputCols=list(NUMERIC) + [f"{c}_vec" for c in CATEGORICAL],
                          outputCol="features", handleInvalid="keep")
    if model == "gbt":
        clf = GBTClassifier(labelCol="label", featuresCol="features", maxIter=60, maxDepth=4,
                            stepSize=0.1, subsamplingRate=0.8, seed=seed)
    else:
        clf = LogisticRegression(labelCol="label", featuresCol="features", regParam=0.01,
                                 standardization=True, maxIter=100)
    return Pipeline(stages=[*idx, ohe, vec, clf])


def held_out_scores(features: DataFrame, folds: int = 5, seed: int = 7,
                    model: str = "logistic") -> DataFrame:
    """``(customer_id, label, churn_probability)`` where each customer is
    scored by the model trained on the other folds."""
    data = features.withColumn("_fold", F.pmod(F.xxhash64("customer_id", F.lit(seed)), F.lit(folds)))
    scored = []
    for k in range(folds):
        fitted = _pipeline(seed, model).fit(data.where(F.col("_fold") != k))
        pred = fitted.transform(data.where(F.col("_fold") == k))
        scored.append(pred.select("customer_id", "label",
                                  vector_to_array("probability")[1].alias("churn_probability")))
    return union_all(scored)


def roc_auc(scored: DataFrame, score: str = "churn_probability", label: str = "label") -> float:
    ev = BinaryClassificationEvaluator(rawPredictionCol=score, labelCol=label, metricName="areaUnderROC")
    return float(ev.evaluate(scored.select(F.col(score).cast("double").alias(score),
                                           F.col(label).cast("double").alias(label))))


def churn_propensity_model(spark: SparkSession, source_dir: str, folds: int = 5, seed: int = 7,
                           model: str = "logistic") -> DataFrame:
    """Held-out churn probability per customer; writes the scores and the AUC."""
    src = Sources(spark, source_dir)
    lake = lake_root(spark, source_dir)
    run_id = new_run_id()
    features = src.spark.read.parquet(publish(churn_features(src), table_path(lake, "ml", "churn_features"),
                                              run_id))
    scored = held_out_scores(features, folds, seed, model)
    version = publish(scored, table_path(lake, "ml", "churn_scores"), run_id)
    scored = spark.read.parquet(version)
    auc = roc_auc(scored)
    metrics = spark.createDataFrame([("held_out_auc", auc), ("folds", float(folds)), ("seed", float(seed))],
                                    "metric string, value double")
    publish(metrics.coalesce(1), table_path(lake, "ml", "churn_metrics"), run_id)
    return scored.select("customer_id", F.col("churn_probability").cast("double"))


def health_outcomes(health: DataFrame) -> DataFrame:
    """Scores and outcome of the mart's customers whose outcome is known, stored once.

    A fit passes over its rows many times, and each task of each pass reports the counters
    of its whole plan to the driver: from stored rows these are few, from the mart's joins many.
    """
    known = health.where(F.col("is_churned").isNotNull())
    return cut_lineage(known.select("customer_id", *PILLARS, "health_score", "is_churned"), "health_outcomes")


def fit_pillar_weights(health: DataFrame, pillars=PILLARS) -> dict[str, float]:
    """Weights proportional to each pillar's protective logistic coefficient."""
    data = health.where(F.col("is_churned").isNotNull()).select(
        *[F.col(p).cast("double").alias(p) for p in pillars],
        F.when(F.col("is_churned"), 1.0).otherwise(0.0).alias("label"))
    vec = VectorAssembler(inputCols=list(pillars), outputCol="features").transform(data)
    model = LogisticRegression(labelCol="label", featuresCol="features", regParam=0.001).fit(vec)
    raw = [max(0.0, -float(c)) for c in model.coefficients]
    total = sum(raw)
    if total == 0:
        return {p: 1.0 / len(pillars) for p in pillars}
    return {p: r / total for p, r in zip(pillars, raw)}


def weighted_pillars(weights: dict[str, float]) -> Column:
    return sum((F.col(p).cast("double") * F.lit(w) for p, w in weights.items()), F.lit(0.0))


def held_out_fitted(health: DataFrame, folds: int, seed: int) -> DataFrame:
    """``(current, fitted, label)``: each customer's present score, and the one by
    weights that were fitted on the customers of the other folds."""
    fold = F.pmod(F.xxhash64("customer_id", F.lit(seed)), F.lit(folds))
    label = F.when(F.col("is_churned"), 1.0).otherwise(0.0).alias("label")
    return union_all([
        health.where(fold == k).select(F.col("health_score").cast("double").alias("current"),
                                       weighted_pillars(fit_pillar_weights(health.where(fold != k))).alias("fitted"), label)
        for k in range(folds)])


def pillar_weight_fit(spark: SparkSession, source_dir: str, width: int = 5, folds: int = 3, seed: int = 7) -> DataFrame:
    """``(parameter, value)``: fitted weights, tier cuts and the AUC of the
    current and refitted scores against churn.

    Weights and cuts are fitted on all customers; both AUCs are taken on
    customers whose fold had no part in the weights that score them.

    The at-risk cut maximises Youden's J (churn caught minus retained
    flagged) over ``width``-point cut candidates; the healthy cut is the
    lowest candidate above it where churn at or above the cut is at most
    half the base rate.
    """
    health = health_outcomes(Sources(spark, source_dir).health())
    weights = fit_pillar_weights(health)
    scored = health.select(weighted_pillars(weights).alias("fitted_score"),
                           F.when(F.col("is_churned"), 1.0).otherwise(0.0).alias("label"))
    judged = held_out_fitted(health, folds, seed)
    auc_fit = roc_auc(judged.select((-F.col("fitted")).alias("s"), "label"), "s")
    auc_cur = roc_auc(judged.select((-F.col("current")).alias("s"), "label"), "s")
    buckets = scored.groupBy((F.floor(F.col("fitted_score") / width) * width).alias("cut")).agg(
        F.count("*").alias("n"), F.sum("label").alias("pos"))
    # Cumulative counts at or above each candidate (at most 100 / width rows).
    above = Window.orderBy(F.desc("cut")).rowsBetween(Window.unboundedPreceding, 0)
    every = Window.partitionBy()
    cuts = (buckets.select(
        "cut", F.sum("n").over(above).alias("n_above"), F.sum("pos").over(above).alias("pos_above"),
        F.sum("n").over(every).alias("n_all"), F.sum("pos").over(every).alias("pos_all"))
        .select("cut", "n_above", "pos_above", "n_all", "pos_all",
                (F.col("pos_above") / F.col("n_above")).alias("rate_above"),
                (1 - F.col("pos_above") / F.col("pos_all")).alias("tpr"),
                (1 - (F.col("n_above") - F.col("pos_above")) / (F.col("n_all") - F.col("pos_all"))).alias("fpr"))
        .collect())
    base = cuts[0]["pos_all"] / cuts[0]["n_all"] if cuts else 0.0
    best = max(cuts, key=lambda r: ((r["tpr"] or 0) - (r["fpr"] or 0), -r["cut"]), default=None)
    at_risk_cut = float(best["cut"]) if best else 50.0
    healthy = [r["cut"] for r in cuts if r["cut"] > at_risk_cut and r["rate_above"] <= base / 2]
    healthy_cut = float(min(healthy)) if healthy else at_risk_cut + width
    rows = [(f"weight_{p}", float(w)) for p, w in weights.items()]
    rows += [("cut_healthy", healthy_cut), ("cut_at_risk", at_risk_cut), ("base_churn_rate", float(base)),
             ("auc_current_score", auc_cur), ("auc_fitted_score", auc_fit)]
    return spark.createDataFrame(rows, "parameter string, value double")
