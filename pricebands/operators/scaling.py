"""Standard and robust scaling, and principal components of a few columns.

Each fit reduces the rows to a handful of statistics with one aggregate (the
PCA fit to a k x k covariance), and each apply is plain column arithmetic.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricebands.functions.quantiles import exact_quantiles


def fit_standard(df: DataFrame, cols: list[str]) -> dict[str, tuple[float | None, float]]:
    """Mean and population std per column; a zero (or undefined) std becomes 1."""
    row = df.agg(*[F.avg(c).alias(f"m_{c}") for c in cols] +
                 [F.stddev_pop(c).alias(f"s_{c}") for c in cols]).first()
    out = {}
    for c in cols:
        s = row[f"s_{c}"]
        out[c] = (row[f"m_{c}"], 1.0 if not s else float(s))
    return out


def standard_columns(params: dict[str, tuple[float | None, float]], suffix: str = "_scaled"
                     ) -> dict[str, Column]:
    """Scaled columns; one that was fitted on no value is null."""
    return {f"{c}{suffix}": (F.col(c) - F.lit(m).cast("double")) / F.lit(s) for c, (m, s) in params.items()}


def fit_robust(df: DataFrame, cols: list[str]) -> dict[str, tuple[float | None, float]]:
    """Median and interquartile range per column; a zero range becomes 1."""
    q = exact_quantiles(df, cols, [0.25, 0.5, 0.75])
    out = {}
    for c in cols:
        q1, med, q3 = q[c]
        iqr = None if q1 is None else q3 - q1
        out[c] = (med, 1.0 if not iqr else float(iqr))
    return out


def robust_columns(params: dict[str, tuple[float | None, float]], suffix: str = "_robust"
                   ) -> dict[str, Column]:
    """Scaled columns; one that was fitted on no value is null."""
    return {f"{c}{suffix}": (F.col(c) - F.lit(m).cast("double")) / F.lit(s) for c, (m, s) in params.items()}


class PCAFit:
    """Principal components of standardised columns.

    ``components[j]`` is the j-th unit eigenvector of the covariance of the
    standardised values, by descending eigenvalue, signed so that its
    largest-magnitude loading is positive.
    """

    def __init__(self, cols, means, scales, eigenvalues, components):
        self.cols = cols
        self.means = means
        self.scales = scales
        self.eigenvalues = eigenvalues
        self.components = components

    def explained_ratio(self) -> list[float]:
        total = float(np.sum(self.eigenvalues))
        return [float(v / total) if total > 0 else 0.0 for v in self.eigenvalues]

    def score_columns(self, k: int, prefix: str) -> dict[str, Column]:
        z = [(F.col(c) - F.lit(self.means[i])) / F.lit(self.scales[i]) for i, c in enumerate(self.cols)]
        out = {}
        for j in range(k):
            expr = None
            for i, zi in enumerate(z):
                term = zi * F.lit(float(self.components[j][i]))
                expr = term if expr is None else expr + term
            out[f"{prefix}{j}"] = expr
        return out


def fit_pca(df: DataFrame, cols: list[str]) -> PCAFit:
    """Fits on rows with every column present: one aggregate of first and
    second moments, then an eigen-decomposition of the small covariance."""
    rows = df.where(F.lit(True) if not cols else
                    F.expr(" AND ".join(f"`{c}` IS NOT NULL" for c in cols)))
    k = len(cols)
    aggs = [F.count(F.lit(1)).alias("n")] + [F.avg(c).alias(f"m{i}") for i, c in enumerate(cols)]
    aggs += [F.covar_pop(cols[i], cols[j]).alias(f"c{i}_{j}") for i in range(k) for j in range(i, k)]
    row = rows.agg(*aggs).first()
    means = np.array([row[f"m{i}"] for i in range(k)], dtype=float)
    cov = np.zeros((k, k))
    for i in range(k):
        for j in range(i, k):
            cov[i, j] = cov[j, i] = row[f"c{i}_{j}"]
    scales = np.sqrt(np.diag(cov))
    scales[scales == 0] = 1.0
    corr = cov / np.outer(scales, scales)
    vals, vecs = np.linalg.eigh(corr)
    order = np.argsort(vals)[::-1]
    vals, vecs = vals[order], vecs[:, order].T
    for j in range(k):
        if vecs[j][np.argmax(np.abs(vecs[j]))] < 0:
            vecs[j] = -vecs[j]
    return PCAFit(cols, means, scales, np.clip(vals, 0.0, None), vecs)
