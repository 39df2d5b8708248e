"""Product series feature jobs: lags, rolling, expanding, differences, trends.

All jobs number the current rows within their product (dt, then row_id) and
window over blocks of the series with halo rows, see
:mod:`pricebands.operators.series`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricebands.operators import series
from pricebands.sources.tables import (CURRENT_HISTORY_SQL, SERIES_KEY, SERIES_MEASURES,
                                       SERIES_ORDER, current_history)

LAGS = [1, 3, 7, 14, 21]
ROLLING = [3, 7, 14]


def numbered_history(spark: SparkSession, root: str, cols: list[str]) -> DataFrame:
    cur = current_history(spark, root).select("row_id", SERIES_KEY, "dt", *cols)
    return series.number_series(cur, SERIES_KEY, SERIES_ORDER)


def _windowed(numbered: DataFrame, lookback: int, build, block_rows: int) -> DataFrame:
    frame, w = series.block_frame(numbered, SERIES_KEY, lookback, block_rows=block_rows)
    cols = build(w)
    return frame.select("row_id", "_halo", *[e.alias(n) for n, e in cols.items()]) \
                .where(~F.col("_halo")).drop("_halo")


def price_lags(spark: SparkSession, root: str, block_rows: int = series.BLOCK_ROWS) -> DataFrame:
    num = numbered_history(spark, root, ["price_p05", "price_p95"])

    def build(w):
        out = {}
        for k in LAGS:
            lo = F.lag("price_p05", k).over(w)
            hi = F.lag("price_p95", k).over(w)
            out[f"price_p05_lag_{k}"] = lo
            out[f"price_p95_lag_{k}"] = hi
            out[f"price_spread_lag_{k}"] = hi - lo
        return out
    return _windowed(num, max(LAGS), build, block_rows)


def rolling_moments(spark: SparkSession, root: str, block_rows: int = series.BLOCK_ROWS) -> DataFrame:
    num = numbered_history(spark, root, SERIES_MEASURES)
    return _windowed(num, max(ROLLING) - 1,
                     lambda w: series.rolling_moments(w, SERIES_MEASURES, ROLLING), block_rows)


def rolling_extrema(spark: SparkSession, root: str, block_rows: int = series.BLOCK_ROWS) -> DataFrame:
    num = numbered_history(spark, root, SERIES_MEASURES)
    return _windowed(num, max(ROLLING) - 1,
                     lambda w: series.rolling_extrema(w, SERIES_MEASURES, ROLLING), block_rows)


def rolling_full(spark: SparkSession, root: str, block_rows: int = series.BLOCK_ROWS) -> DataFrame:
    num = numbered_history(spark, root, ["price_p05"])
    return _windowed(num, 6, lambda w: series.rolling_full(w, ["price_p05"], [3, 7]), block_rows)


def series_differences(spark: SparkSession, root: str,
                       block_rows: int = series.BLOCK_ROWS) -> DataFrame:
    num = numbered_history(spark, root, SERIES_MEASURES)
    return _windowed(num, 2, lambda w: series.differences(w, SERIES_MEASURES), block_rows)


def rolling_slope(spark: SparkSession, root: str, block_rows: int = series.BLOCK_ROWS) -> DataFrame:
    num = numbered_history(spark, root, SERIES_MEASURES)
    return _windowed(num, 6, lambda w: series.rolling_slope(w, SERIES_MEASURES, 7), block_rows)


def expanding_moments(spark: SparkSession, root: str,
                      block_rows: int = series.BLOCK_ROWS) -> DataFrame:
    num = numbered_history(spark, root, SERIES_MEASURES)
    out = series.expanding_moments(num, SERIES_KEY, SERIES_MEASURES, block_rows=block_rows)
    names = [f"{c}_expanding_{s}" for c in SERIES_MEASURES for s in ("mean", "std")]
    return out.select("row_id", *names)


def pct_change(spark: SparkSession, root: str, block_rows: int = series.BLOCK_ROWS) -> DataFrame:
    num = numbered_history(spark, root, SERIES_MEASURES)
    out = series.pct_change(num, SERIES_KEY, SERIES_MEASURES, block_rows=block_rows)
    return out.select("row_id", *[f"{c}_pct_change" for c in SERIES_MEASURES])


# ------------------------------------------------------------ reference SQL

_W = "WINDOW w AS (PARTITION BY product_id ORDER BY dt, row_id)"


def _frame(n: int) -> str:
    return f"(w ROWS BETWEEN {n - 1} PRECEDING AND CURRENT ROW)"


PRICE_LAGS_SQL = CURRENT_HISTORY_SQL + "\nSELECT row_id, " + ", ".join(
    f"lag(price_p05, {k}) OVER w AS price_p05_lag_{k}, lag(price_p95, {k}) OVER w AS price_p95_lag_{k}, "
    f"lag(price_p95, {k}) OVER w - lag(price_p05, {k}) OVER w AS price_spread_lag_{k}"
    for k in LAGS) + f" FROM current {_W}"

ROLLING_MOMENTS_SQL = CURRENT_HISTORY_SQL + "\nSELECT row_id, " + ", ".join(
    f"avg({c}) OVER {_frame(n)} AS {c}_rolling_mean_{n}, CASE WHEN count({c}) OVER {_frame(n)} >= 2 "
    f"THEN stddev_samp({c}) OVER {_frame(n)} ELSE 0.0 END AS {c}_rolling_std_{n}"
    for n in ROLLING for c in SERIES_MEASURES) + f" FROM current {_W}"

ROLLING_EXTREMA_SQL = CURRENT_HISTORY_SQL + "\nSELECT row_id, " + ", ".join(
    f"min({c}) OVER {_frame(n)} AS {c}_rolling_min_{n}, max({c}) OVER {_frame(n)} AS {c}_rolling_max_{n}, "
    f"max({c}) OVER {_frame(n)} - min({c}) OVER {_frame(n)} AS {c}_rolling_range_{n}"
    for n in ROLLING for c in SERIES_MEASURES) + f" FROM current {_W}"

ROLLING_FULL_SQL = CURRENT_HISTORY_SQL + "\nSELECT row_id, " + ", ".join(
    f"CASE WHEN count(*) OVER {_frame(n)} = {n} AND count(price_p05) OVER {_frame(n)} = {n} "
    f"THEN avg(price_p05) OVER {_frame(n)} END AS price_p05_rolling_mean_{n}, "
    f"CASE WHEN count(*) OVER {_frame(n)} = {n} AND count(price_p05) OVER {_frame(n)} = {n} "
    f"THEN stddev_samp(price_p05) OVER {_frame(n)} END AS price_p05_rolling_std_{n}"
    for n in (3, 7)) + f" FROM current {_W}"

_RUN = "(w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"

EXPANDING_MOMENTS_SQL = CURRENT_HISTORY_SQL + "\nSELECT row_id, " + ", ".join(
    f"avg({c}) OVER {_RUN} AS {c}_expanding_mean, CASE WHEN count({c}) OVER {_RUN} >= 2 "
    f"THEN stddev_samp({c}) OVER {_RUN} ELSE 0.0 END AS {c}_expanding_std"
    for c in SERIES_MEASURES) + f" FROM current {_W}"

SERIES_DIFFERENCES_SQL = CURRENT_HISTORY_SQL + """,
d AS (SELECT row_id, product_id, dt, row_number() OVER w AS seq, """ + ", ".join(
    f"CASE WHEN row_number() OVER w >= 2 THEN coalesce({c} - lag({c}) OVER w, 0.0) ELSE 0.0 END AS {c}_diff"
    for c in SERIES_MEASURES) + f" FROM current {_W})\nSELECT row_id, " + ", ".join(
    f"{c}_diff, CASE WHEN seq >= 2 THEN {c}_diff - lag({c}_diff) OVER w ELSE 0.0 END AS {c}_diff_2"
    for c in SERIES_MEASURES) + f" FROM d {_W}"

PCT_CHANGE_SQL = CURRENT_HISTORY_SQL + """,
f AS (SELECT row_id, product_id, dt, row_number() OVER w AS seq, """ + ", ".join(
    f"last_value({c} IGNORE NULLS) OVER {_RUN} AS {c}" for c in SERIES_MEASURES) + \
    f" FROM current {_W})\nSELECT row_id, " + ", ".join(
    f"CASE WHEN seq = 1 OR {c} IS NULL OR lag({c}) OVER w IS NULL THEN 0.0 "
    f"WHEN lag({c}) OVER w = 0 AND {c} = 0 THEN 0.0 "
    f"WHEN lag({c}) OVER w = 0 AND {c} > 0 THEN 'infinity'::DOUBLE "
    f"WHEN lag({c}) OVER w = 0 THEN '-infinity'::DOUBLE "
    f"ELSE {c} / lag({c}) OVER w - 1 END AS {c}_pct_change"
    for c in SERIES_MEASURES) + f" FROM f {_W}"

ROLLING_SLOPE_SQL = CURRENT_HISTORY_SQL + """,
s AS (SELECT *, row_number() OVER w AS seq FROM current """ + _W + ")\nSELECT row_id, " + ", ".join(
    f"CASE WHEN count(*) OVER {_frame(7)} >= 2 AND count({c}) OVER {_frame(7)} = count(*) OVER {_frame(7)} "
    f"THEN regr_slope({c}, seq) OVER {_frame(7)} ELSE 0.0 END AS {c}_trend_7"
    for c in SERIES_MEASURES) + f" FROM s {_W}"
