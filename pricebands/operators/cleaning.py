"""Outlier trimming, clipping, imputation and null handling."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricebands.functions.intervals import cap_infinite
from pricebands.functions.quantiles import approx_quantiles, exact_quantiles


def fit_trim(df: DataFrame, cols: list[str], lo: float = 0.03, hi: float = 0.97,
             approximate: bool = False, accuracy: int = 10_000) -> list[tuple[str, float, float]]:
    """Cut points of a sequential trim: each column's inclusive [lo, hi]
    quantiles over the rows that survived the columns before it.

    With ``approximate`` each cut point comes from a one-pass sketch whose rank
    error is at most ``n / accuracy``; otherwise quantiles are exact. A column
    without values gives NaN bounds, which keep no row.
    """
    bounds = []
    out = df
    for c in cols:
        if approximate:
            a, b = approx_quantiles(out, [c], [lo, hi], accuracy)[c]
        else:
            a, b = exact_quantiles(out, [c], [lo, hi])[c]
        if a is None:
            a = b = float("nan")
        bounds.append((c, a, b))
        out = out.where(trim_condition(bounds[-1:]))
    return bounds


def trim_condition(bounds: list[tuple[str, float, float]]) -> Column:
    """True for rows inside every fitted range; null values fail."""
    cond = F.lit(True)
    for c, a, b in bounds:
        cond = cond & F.coalesce(F.col(c).between(F.lit(a), F.lit(b)), F.lit(False))
    return cond


def trim_percentile(df: DataFrame, cols: list[str], lo: float = 0.03, hi: float = 0.97,
                    approximate: bool = False, accuracy: int = 10_000) -> DataFrame:
    """Keep rows inside each column's inclusive [lo, hi] quantiles, one column
    after another: the second column's bounds come from the first's survivors.
    Rows with a null in a trimmed column drop."""
    return df.where(trim_condition(fit_trim(df, cols, lo, hi, approximate, accuracy)))


def fit_clip_bounds(df: DataFrame, cols: list[str], lo: float = 0.01,
                    hi: float = 0.99) -> dict[str, tuple[float | None, float | None]]:
    q = exact_quantiles(df, cols, [lo, hi])
    return {c: (q[c][0], q[c][1]) for c in cols}


def winsorize(df: DataFrame, cols: list[str], lo: float = 0.01, hi: float = 0.99,
              bounds: dict | None = None) -> DataFrame:
    """Clip each column to its own [lo, hi] quantiles; null stays null.

    ``least``/``greatest`` skip nulls, so the clip is guarded explicitly.
    """
    bounds = fit_clip_bounds(df, cols, lo, hi) if bounds is None else bounds
    exprs = {}
    for c in cols:
        a, b = bounds[c]
        if a is None:
            continue
        x = F.col(c)
        exprs[c] = F.when(x.isNotNull(), F.least(F.greatest(x, F.lit(a)), F.lit(b)))
    return df.withColumns(exprs)


def fit_medians(df: DataFrame, cols: list[str]) -> dict[str, float | None]:
    q = exact_quantiles(df, cols, [0.5])
    return {c: q[c][0] for c in cols}


def impute_median(df: DataFrame, cols: list[str], medians: dict[str, float | None]) -> DataFrame:
    """Fill nulls of each column with a median learned elsewhere (e.g. on train)."""
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(medians[c]).cast("double"))
                           for c in cols if medians.get(c) is not None})


def fill_constant(df: DataFrame, cols: list[str], value: float = 0.0) -> DataFrame:
    """Replace null and NaN by a constant."""
    return df.withColumns({c: F.coalesce(F.nanvl(F.col(c), F.lit(None).cast("double")),
                                         F.lit(float(value))) for c in cols})


def replace_infinite(df: DataFrame, cols: list[str], cap: float = 1e10) -> DataFrame:
    """+-infinity to +-cap; NaN to null; finite values, even beyond cap, unchanged."""
    return df.withColumns({c: cap_infinite(F.col(c), cap) for c in cols})


def drop_incomplete(df: DataFrame, cols: list[str]) -> DataFrame:
    """Rows where none of the columns is null or NaN."""
    cond = None
    for c in cols:
        ok = F.col(c).isNotNull() & ~F.isnan(F.col(c))
        cond = ok if cond is None else cond & ok
    return df.where(cond)


def align_features(train: DataFrame, score: DataFrame,
                   exclude: tuple[str, ...] = ("row_id", "dt", "loaded_at",
                                               "price_p05", "price_p95")) -> list[str]:
    """Model inputs: columns in both tables minus ids, dates, load times and
    targets, in ascending byte order so the result never depends on column order."""
    common = set(train.columns) & set(score.columns)
    return sorted((c for c in common if c not in exclude), key=lambda s: s.encode("utf-8"))
