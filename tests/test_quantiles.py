"""Exact quantiles against numpy, with ties at the asked ranks and coarse sketches."""

import numpy as np
import pytest

from pricebands.functions.quantiles import exact_quantiles

PROBS = [0.0, 0.03, 0.25, 0.5, 0.75, 0.97, 1.0]


@pytest.mark.parametrize("accuracy", [20, 10_000])
def test_quantiles_equal_numpy(spark, accuracy):
    rng = np.random.default_rng(1)
    n = 4_001
    columns = {
        "spread": rng.normal(size=n),
        "half_tied": np.where(np.arange(n) < n // 2 + 1, 0.0, rng.random(n) + 1),  # the tie ends at the median
        "few_values": rng.integers(0, 3, n).astype(float),
        "constant": np.full(n, 7.0),
        "heavy_tail": np.exp(rng.normal(size=n) * 8),
    }
    rows = [tuple(float(v) for v in r) + (None,) for r in zip(*columns.values())]
    df = spark.createDataFrame(rows, ", ".join(f"{c} double" for c in [*columns, "empty"])).repartition(5)
    got = exact_quantiles(df, df.columns, PROBS, accuracy=accuracy)
    assert got.pop("empty") == [None] * len(PROBS)
    for c, values in columns.items():
        assert np.allclose(got[c], np.quantile(values, PROBS), rtol=1e-12, atol=0), c


def test_no_rows(spark):
    assert exact_quantiles(spark.createDataFrame([], "x double"), ["x"], [0.5]) == {"x": [None]}
