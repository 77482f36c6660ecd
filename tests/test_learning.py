"""Held-out churn model quality and the weight fit, on the sf0.01 tables."""

from __future__ import annotations

from pulseboard.plans import learning
from pulseboard.plans.context import Sources


def test_held_out_churn_model_ranks_well(spark, sf001):
    features = learning.churn_features(Sources(spark, sf001)).cache()
    n = features.count()
    scored = learning.held_out_scores(features, folds=3, seed=11).cache()
    rows = scored.collect()
    assert len(rows) == n and len({r.customer_id for r in rows}) == n
    assert all(0.0 <= r.churn_probability <= 1.0 for r in rows)
    assert learning.roc_auc(scored) >= 0.75


def test_pillar_weight_fit_outputs(spark, sf001):
    got = {r.parameter: r.value for r in learning.pillar_weight_fit(spark, sf001).collect()}
    weights = [v for k, v in got.items() if k.startswith("weight_")]
    assert len(weights) == 4 and abs(sum(weights) - 1.0) < 1e-9 and min(weights) >= 0
    assert got["cut_healthy"] > got["cut_at_risk"]
    assert 0.5 <= got["auc_current_score"] <= 1.0 and 0.5 <= got["auc_fitted_score"] <= 1.0


def test_weights_are_fitted_on_stored_rows(spark, sf001, monkeypatch):
    """No pass of a fit carries the mart's joins along, and all customers of known outcome take part."""
    fit, plans, counts = learning.fit_pillar_weights, [], []

    def recorded(health):
        plans.append(health._jdf.queryExecution().toString())
        counts.append(health.count())
        return fit(health)

    monkeypatch.setattr(learning, "fit_pillar_weights", recorded)
    learning.pillar_weight_fit(spark, sf001, folds=3)
    known = Sources(spark, sf001).health().where("is_churned IS NOT NULL").count()
    assert len(plans) == 4 and not any("Join" in p for p in plans)
    assert counts[0] == known and sum(counts[1:]) == 2 * known


def test_boosted_tree_option_and_repeatability(spark, sf001):
    features = learning.churn_features(Sources(spark, sf001)).cache()
    trees = learning.held_out_scores(features, folds=2, seed=3, model="gbt")
    assert learning.roc_auc(trees) >= 0.75
    a = {r.customer_id: r.churn_probability for r in learning.held_out_scores(features, 3, 5).collect()}
    b = {r.customer_id: r.churn_probability for r in learning.held_out_scores(features, 3, 5).collect()}
    assert a.keys() == b.keys() and all(abs(a[k] - b[k]) < 1e-9 for k in a)
