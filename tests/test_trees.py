"""Tree models and blend weights, checked against their laws and plain calculations."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from pricebands.operators.blending import mean_overlap, search_weights


@pytest.fixture(scope="module")
def waves(spark):
    # Made-up rows for the test: a wave with noise, a useless feature and missing values that mean 5.
    rng = np.random.default_rng(3)
    rows = []
    for i in range(3000):
        x, missing = float(rng.uniform(-3, 3)), i % 7 == 0
        rows.append((i, None if missing else x, float(rng.normal()),
                     5.0 if missing else float(np.sin(x) + rng.normal() * 0.1)))
    df = spark.createDataFrame(rows, "row_id long, x double, z double, y double").cache()
    return df.where("row_id % 5 > 0"), df.where("row_id % 5 = 0")


def error(model, df):
    return df.agg(F.avg((F.col("y") - model.predict_column()) ** 2)).first()[0]


def test_blend_search_finds_the_good_model(spark):
    # Made-up forecasts for the test: model b is right, model a is shifted.
    rows = spark.range(50).select((F.col("id") + 0.0).alias("price_p05"), (F.col("id") + 1.0).alias("price_p95"))
    rows = rows.select("*", *((F.col(f"price_{b}") + shift).alias(f"{m}_{b}")
                              for b in ("p05", "p95") for m, shift in (("a", 0.5), ("b", 0.0))))
    targets = ["price_p05", "price_p95"]
    start = np.array([[[0.9, 0.1]] * 2])
    before = mean_overlap(rows, ["a", "b"], targets, start)[0]
    assert before == pytest.approx(0.55 / 1.45, abs=1e-4)
    weights, best = search_weights(rows, ["a", "b"], targets, [0.9, 0.1])
    assert best > 0.97 and np.allclose(weights.sum(1), 1) and (weights >= 0).all()
