"""Test that Phi-k and regression recover known relationships from synthetic data."""

import math

import numpy as np
import pandas as pd
import pytest

from metricloom.operators import regression
from metricloom.operators.association import level_counts, rank_associations
from tests import brute_force
from tests.support import assert_same_rows, make_df, get_physical_plan


def test_phik_recovers_perfect_moderate_and_zero_correlation(spark):
    x, noise, unrelated = np.random.default_rng(5).normal(size=(3, 20_000))
    columns = {
        "x": x,
        "same": -x,
        "related": 0.6 * x + 0.8 * noise,
        "unrelated": unrelated,
    }
    df = spark.createDataFrame(pd.DataFrame(columns).assign(constant=1.0))
    ranked_pdf = rank_associations(
        level_counts(df, df.columns, df.columns), "x"
    ).toPandas()
    ranked_pdf = ranked_pdf.sort_values("feature_rank")
    assert list(ranked_pdf["feature"]) == ["same", "related", "unrelated", "constant"]
    assert list(ranked_pdf["phik"]) == pytest.approx(
        [1, 0.6, 0, math.nan], abs=0.06, nan_ok=True
    )


def test_linear_model_predicts_holdout_rows(spark):
    df = spark.range(20_000).selectExpr(
        "id",
        "nullif(id % 3, 0) AS kind",
        "id % 100 / 10 AS x",
        "5 + 2 * x + coalesce(kind, -4) + pmod(hash(id), 101) / 100 - 0.5 AS y",
    )
    model = regression.fit_linear(df.where("id < 15000"), "y", ["kind"], ["x"])
    holdout_df = model.predict(df.where("id >= 15000"), "expected")
    assert holdout_df.selectExpr("sqrt(avg(pow(y - expected, 2)))").first()[0] < 0.3
    assert dict(model.to_frame(spark).collect())["x"] == pytest.approx(2, abs=0.01)


def test_unseen_category_has_zero_weight(spark):
    model = regression.fit_linear(
        make_df(spark, "g string, y int", [("a", 1), ("", 3)]), "y", ["g"]
    )
    scored_df = model.predict(
        make_df(spark, "g string", zip(["a", "", "new", None])), "expected"
    )
    assert_same_rows(scored_df, [("a", 1.5), ("", 2.5), ("new", 2.0), (None, 2.0)])


def test_logistic_regression_converges_with_rare_predictive_category(spark):
    pdf = pd.DataFrame(
        {"g": ["rare"] * 30 + ["usual"] * 3000, "y": [1] * 31 + [0] * 2999}
    )
    x = brute_force.design_matrix(pdf, ["g"], [])
    probabilities = brute_force.logistic(
        x @ brute_force.logistic_weights(x, pdf["y"].to_numpy())
    )
    train_df = spark.createDataFrame(pdf)
    model = regression.fit_logistic(train_df, "y", ["g"])
    scored_df = model.predict(train_df.select("g"), "chance").distinct()
    assert_same_rows(
        scored_df, [("rare", probabilities[0]), ("usual", probabilities[-1])]
    )


def test_single_class_yields_empty_model_and_null_predictions(spark):
    df = make_df(spark, "x double, y int", [(1.0, 1), (2.0, 1), (3.0, None)])
    model = regression.fit_logistic(df, "y", numeric=["x"])
    assert model.predict(df, "chance").select("chance").collect() == [(None,)] * 3
    assert model.to_frame(spark).isEmpty()


def test_high_cardinality_model_converges_and_scores_via_join(spark):
    df = spark.range(120_000).selectExpr(
        "if(id % 6 = 0, 0, id % 50003) AS shop",
        "id % 7 AS day",
        "shop % 10 + day + sin(id) AS y",
    )
    model = regression.fit_linear(df, "y", ["shop", "day"])
    scored_df = model.predict(df, "expected")
    # At the optimum, each category's residuals sum to its weight.
    residuals = scored_df.selectExpr(
        "'shop=' || shop AS term", "y - expected AS error"
    ).groupBy("term")
    comparison_pdf = (
        residuals.sum("error").join(model.to_frame(spark), "term").toPandas()
    )
    assert len(comparison_pdf) > 50_000 and "Join" in get_physical_plan(scored_df)
    assert (comparison_pdf["sum(error)"] - comparison_pdf["weight"]).abs().max() < 1e-6
