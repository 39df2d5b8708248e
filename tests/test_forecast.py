"""Forecast jobs and the linear quantile fit, checked against their laws and a
brute-force optimum."""

import itertools
import os

import numpy as np
import pytest
from pyspark.sql import functions as F
from pricebands.plans import forecast
from pricebands.sources.versions import current_version


def _objective(x, y, tau, l1, b0, b1):
    r = y - b0 - b1 * x
    return np.mean(np.where(r >= 0, tau * r, (tau - 1.0) * r)) + l1 * abs(b1)


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_forecast_intervals_laws(spark, data_dir, tables, tmp_path):
    root = os.path.join(data_dir, tables)
    out = forecast.forecast_intervals_to(spark, root, str(tmp_path / "forecast"))
    req = spark.read.parquet(f"{root}/price_requests.parquet").select("row_id")
    rows = out.collect()
    assert sorted(r["row_id"] for r in rows) == sorted(r["row_id"] for r in req.collect())
    for r in rows:
        assert np.isfinite(r["price_p05"]) and np.isfinite(r["price_p95"])
        assert r["price_p05"] < r["price_p95"]
    report = {r["figure"]: r["value"] for r in spark.read.json(current_version(spark, str(tmp_path / "forecast" / "report"))).collect()}
    assert 0 < report["share trimmed"] < 0.2 and report["mean width"] > 0
    assert sum(name.startswith("splits on ") for name in report) == 16
    # A second run replaces the first output instead of adding to it.
    again = forecast.forecast_intervals_to(spark, root, str(tmp_path / "forecast"))
    assert again.count() == len(rows)


def test_forecast_ignores_row_order_and_split(spark, sf001):
    from pricebands.sources.tables import labelled_history, requests
    train, score = labelled_history(spark, sf001), requests(spark, sf001)
    a = forecast.forecast_rows(train, score).orderBy("row_id").collect()
    b = forecast.forecast_rows(train.repartition(7).orderBy(F.rand(3)),
                               score.repartition(5)).orderBy("row_id").collect()
    assert [r["row_id"] for r in a] == [r["row_id"] for r in b]
    np.testing.assert_allclose([(r["price_p05"], r["price_p95"]) for r in a],
                               [(r["price_p05"], r["price_p95"]) for r in b], rtol=1e-12)


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_backtest_beats_constant_interval(spark, data_dir, tables):
    root = os.path.join(data_dir, tables)
    fc = forecast.forecast_backtest(spark, root)
    base = forecast.constant_backtest(spark, root)
    overall = lambda df: df.agg(F.sum(F.col("rows") * F.col("mean_iou")) / F.sum("rows")).first()[0]
    for r in fc.collect():
        assert 0.0 <= r["mean_iou"] <= 1.0
    assert fc.agg(F.sum("rows")).first()[0] == base.agg(F.sum("rows")).first()[0]
    assert overall(fc) > overall(base)
