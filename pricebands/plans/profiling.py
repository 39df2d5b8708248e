"""Profiling jobs over the delivered history (every row, repeats included).

NaN counts as null throughout.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricebands.operators import profiling
from pricebands.sources.tables import (DELIVERED_HISTORY_SQL, MEASURES, TARGETS, delivered_history,
                                       history_raw, parse_date)

CORRELATION_COLUMNS = ["price_p05", "price_p95", "n_stores", "precpt", "avg_temperature",
                       "avg_humidity", "avg_wind_level", "month", "dow", "week_of_year"]
RANKED_FEATURES = ["n_stores", "precpt", "avg_temperature", "avg_humidity", "avg_wind_level",
                   "month", "dow", "week_of_year"]
HISTOGRAM_COLUMNS = ["price_p05", "price_p95", "n_stores", "avg_temperature"]
APPROX_COLUMNS = TARGETS + MEASURES
APPROX_PROBS = [0.01, 0.03, 0.97, 0.99]


def table_info(spark: SparkSession, root: str) -> DataFrame:
    return profiling.table_info(history_raw(spark, root))


def describe_columns(spark: SparkSession, root: str) -> DataFrame:
    return profiling.describe(delivered_history(spark, root))


def distinct_counts(spark: SparkSession, root: str) -> DataFrame:
    return profiling.distinct_counts(delivered_history(spark, root))


def approx_distinct_counts(spark: SparkSession, root: str) -> DataFrame:
    """HyperLogLog++ estimates (1% relative standard deviation) per column."""
    return profiling.distinct_counts(delivered_history(spark, root), approximate=True, rsd=0.01)


def null_counts(spark: SparkSession, root: str) -> DataFrame:
    return profiling.null_counts(history_raw(spark, root))


def duplicate_rows(spark: SparkSession, root: str) -> DataFrame:
    return profiling.duplicate_rows(history_raw(spark, root), ["row_id", "loaded_at"])


def histogram(spark: SparkSession, root: str) -> DataFrame:
    df = delivered_history(spark, root).select(*HISTOGRAM_COLUMNS)
    return profiling.histogram(df, HISTOGRAM_COLUMNS, 50)


def value_counts(spark: SparkSession, root: str) -> DataFrame:
    return profiling.value_counts(history_raw(spark, root))


def box_stats(spark: SparkSession, root: str) -> DataFrame:
    return profiling.box_stats(delivered_history(spark, root).select(*TARGETS), TARGETS)


def tail_counts(spark: SparkSession, root: str) -> DataFrame:
    return profiling.tail_counts(delivered_history(spark, root).select(*TARGETS), TARGETS, 0.03, 0.97)


def quantile_bounds(spark: SparkSession, root: str) -> DataFrame:
    df = delivered_history(spark, root).select(*MEASURES)
    return profiling.quantile_table(df, MEASURES, [0.01, 0.99], ["q01", "q99"])


def approx_quantile_bounds(spark: SparkSession, root: str) -> DataFrame:
    """1%, 3%, 97% and 99% cut points from one sketch pass; each value's rank
    is within n / 10,000 of the requested rank."""
    df = delivered_history(spark, root).select(*APPROX_COLUMNS)
    return profiling.approx_quantile_long(df, APPROX_COLUMNS, APPROX_PROBS, 10_000)


def calendar_counts(spark: SparkSession, root: str) -> DataFrame:
    return profiling.calendar_counts(parse_date(history_raw(spark, root).select("dt")))


def month_period_counts(spark: SparkSession, root: str) -> DataFrame:
    return profiling.month_period_counts(history_raw(spark, root).select("day_of_month"))


def correlation_matrix(spark: SparkSession, root: str) -> DataFrame:
    df = delivered_history(spark, root).select(*CORRELATION_COLUMNS)
    return profiling.correlation_matrix(df, CORRELATION_COLUMNS)


def target_correlation(spark: SparkSession, root: str) -> DataFrame:
    """Correlation of three interaction features with each price bound."""
    df = delivered_history(spark, root).select(
        (F.col("avg_temperature") * F.col("avg_humidity")).alias("temp_humidity_interaction"),
        (F.col("avg_temperature") * F.col("precpt")).alias("temp_precpt_interaction"),
        (F.col("n_stores") * F.col("month")).alias("stores_month"), *TARGETS)
    feats = ["temp_humidity_interaction", "temp_precpt_interaction", "stores_month"]
    return profiling.correlations(df, [(f, t) for f in feats for t in TARGETS], ("feature", "target"))


def correlation_ranking(spark: SparkSession, root: str) -> DataFrame:
    df = delivered_history(spark, root).select(*RANKED_FEATURES, *TARGETS)
    return profiling.correlation_ranking(df, RANKED_FEATURES, TARGETS)


# ------------------------------------------------------------ reference SQL

_ALL = ["row_id", "dt", "product_id", "management_group_id", "first_category_id",
        "second_category_id", "third_category_id", "n_stores", "precpt", "avg_temperature",
        "avg_humidity", "avg_wind_level", "holiday_flag", "activity_flag", "dow", "day_of_month",
        "week_of_year", "month", "price_p05", "price_p95", "loaded_at"]
_TYPES = {"row_id": "bigint", "dt": "string", "loaded_at": "timestamp"}
_DOUBLES = ["n_stores", "precpt", "avg_temperature", "avg_humidity", "avg_wind_level",
            "price_p05", "price_p95"]
_INTS = ["holiday_flag", "activity_flag", "dow", "day_of_month", "week_of_year", "month"]


def _type(c):
    return "double" if c in _DOUBLES else "int" if c in _INTS else _TYPES.get(c, "bigint")


def _union(parts):
    return "\nUNION ALL ".join(parts)


TABLE_INFO_SQL = DELIVERED_HISTORY_SQL + "\n" + _union(
    f"SELECT '{c}' AS column_name, CAST({i + 1} AS INT) AS position, '{_type(c)}' AS data_type, "
    f"count({c}) AS non_null, (SELECT count(*) FROM delivered) AS rows FROM delivered"
    for i, c in enumerate(_ALL))

NULL_COUNTS_SQL = DELIVERED_HISTORY_SQL + "\n" + _union(
    f"SELECT '{c}' AS column_name, count(*) - count({c}) AS missing FROM delivered" for c in _ALL)

DISTINCT_COUNTS_SQL = DELIVERED_HISTORY_SQL + "\n" + _union(
    f"SELECT '{c}' AS column_name, count(DISTINCT {c + ' + 0.0' if c in _DOUBLES else c}) AS distinct "
    f"FROM delivered" for c in _ALL)

_NUMERIC = [c for c in _ALL if c not in ("dt", "loaded_at")]

DESCRIBE_COLUMNS_SQL = DELIVERED_HISTORY_SQL + "\n" + _union(
    f"SELECT '{c}' AS column_name, count({c}) AS count, avg({c}) AS mean, stddev_samp({c}) AS std, "
    f"CAST(min({c}) AS DOUBLE) AS min, quantile_cont(CAST({c} AS DOUBLE), 0.25) AS q25, "
    f"quantile_cont(CAST({c} AS DOUBLE), 0.5) AS q50, quantile_cont(CAST({c} AS DOUBLE), 0.75) AS q75, "
    f"CAST(max({c}) AS DOUBLE) AS max FROM delivered" for c in _NUMERIC)

DUPLICATE_ROWS_SQL = """
SELECT row_id, CAST(loaded_at AS TIMESTAMP) AS loaded_at, count(*) - 1 AS extra
FROM price_history GROUP BY ALL_COLUMNS HAVING count(*) > 1""".replace("ALL_COLUMNS", ", ".join(_ALL))


def _hist_sql(c: str) -> str:
    lo = f"(CASE WHEN s.lo = s.hi THEN s.lo - 0.5 ELSE s.lo END)"
    hi = f"(CASE WHEN s.lo = s.hi THEN s.hi + 0.5 ELSE s.hi END)"
    return f"""SELECT '{c}' AS column_name, CAST(b.bin AS INT) AS bin, {lo} + b.bin * ({hi} - {lo}) / 50 AS bin_lo,
  {lo} + (b.bin + 1) * ({hi} - {lo}) / 50 AS bin_hi,
  (SELECT count(*) FROM delivered d WHERE d.{c} IS NOT NULL AND (
     (d.{c} >= {lo} + b.bin * ({hi} - {lo}) / 50 AND d.{c} < {lo} + (b.bin + 1) * ({hi} - {lo}) / 50)
     OR (b.bin = 49 AND d.{c} >= {lo} + 49 * ({hi} - {lo}) / 50))) AS rows
FROM (SELECT min({c}) AS lo, max({c}) AS hi FROM delivered) s, range(50) b(bin)"""


HISTOGRAM_SQL = DELIVERED_HISTORY_SQL + "\n" + _union(_hist_sql(c) for c in HISTOGRAM_COLUMNS)

VALUE_COUNTS_SQL = """
SELECT 'dt' AS column_name, dt AS value, count(*) AS rows,
       CAST(row_number() OVER (ORDER BY count(*) DESC, dt) AS INT) AS rank
FROM price_history WHERE dt IS NOT NULL GROUP BY dt"""


def _box_sql(c: str) -> str:
    return f"""SELECT '{c}' AS column_name, q1, med AS median, q3,
  (SELECT min({c}) FROM delivered WHERE {c} >= q1 - 1.5 * (q3 - q1)) AS whisker_lo,
  (SELECT max({c}) FROM delivered WHERE {c} <= q3 + 1.5 * (q3 - q1)) AS whisker_hi,
  (SELECT count(*) FROM delivered WHERE {c} < (SELECT min({c}) FROM delivered WHERE {c} >= q1 - 1.5 * (q3 - q1))
      OR {c} > (SELECT max({c}) FROM delivered WHERE {c} <= q3 + 1.5 * (q3 - q1))) AS outliers
FROM (SELECT quantile_cont({c}, 0.25) q1, quantile_cont({c}, 0.5) med, quantile_cont({c}, 0.75) q3
      FROM delivered)"""


BOX_STATS_SQL = DELIVERED_HISTORY_SQL + "\n" + _union(_box_sql(c) for c in TARGETS)

TAIL_COUNTS_SQL = DELIVERED_HISTORY_SQL + "\n" + _union(
    f"""SELECT '{c}' AS column_name, lo, hi,
  (SELECT count(*) FROM delivered WHERE {c} < lo) AS below,
  (SELECT count(*) FROM delivered WHERE {c} > hi) AS above
FROM (SELECT quantile_cont({c}, 0.03) lo, quantile_cont({c}, 0.97) hi FROM delivered)""" for c in TARGETS)

QUANTILE_BOUNDS_SQL = DELIVERED_HISTORY_SQL + "\n" + _union(
    f"SELECT '{c}' AS column_name, quantile_cont({c}, 0.01) AS q01, quantile_cont({c}, 0.99) AS q99 "
    f"FROM delivered" for c in MEASURES)

CALENDAR_COUNTS_SQL = """
WITH d AS (SELECT TRY_CAST(dt AS DATE) AS dt FROM price_history)
SELECT part, value, count(*) AS rows FROM (
  SELECT 'year' AS part, CAST(year(dt) AS INT) AS value FROM d WHERE dt IS NOT NULL
  UNION ALL SELECT 'month', CAST(month(dt) AS INT) FROM d WHERE dt IS NOT NULL
  UNION ALL SELECT 'weekday', CAST(isodow(dt) - 1 AS INT) FROM d WHERE dt IS NOT NULL
  UNION ALL SELECT 'quarter', CAST(quarter(dt) AS INT) FROM d WHERE dt IS NOT NULL)
GROUP BY part, value"""

MONTH_PERIOD_COUNTS_SQL = """
WITH p AS (SELECT CASE WHEN day_of_month <= 7 THEN 'start' WHEN day_of_month >= 22 THEN 'end'
                       ELSE 'middle' END AS period FROM price_history)
SELECT period, count(*) AS rows, 100.0 * count(*) / (SELECT count(*) FROM price_history) AS pct
FROM p GROUP BY period"""


def _corr_sql(a: str, b: str) -> str:
    return (f"CASE WHEN regr_count({b}, {a}) >= 2 AND regr_sxx({b}, {a}) > 0 AND regr_syy({b}, {a}) > 0 "
            f"THEN greatest(-1.0, least(1.0, regr_sxy({b}, {a}) / sqrt(regr_sxx({b}, {a}) * regr_syy({b}, {a})))) END")


CORRELATION_MATRIX_SQL = DELIVERED_HISTORY_SQL + "\n" + _union(
    f"SELECT '{a}' AS column_a, '{b}' AS column_b, {_corr_sql(a, b)} AS corr FROM delivered"
    for a in CORRELATION_COLUMNS for b in CORRELATION_COLUMNS)

TARGET_CORRELATION_SQL = DELIVERED_HISTORY_SQL + """,
f AS (SELECT avg_temperature * avg_humidity AS temp_humidity_interaction,
             avg_temperature * precpt AS temp_precpt_interaction, n_stores * month AS stores_month,
             price_p05, price_p95 FROM delivered)
""" + _union(f"SELECT '{f}' AS feature, '{t}' AS target, {_corr_sql(f, t)} AS corr FROM f"
             for f in ["temp_humidity_interaction", "temp_precpt_interaction", "stores_month"]
             for t in TARGETS)

CORRELATION_RANKING_SQL = DELIVERED_HISTORY_SQL + """,
c AS (""" + _union(f"SELECT '{f}' AS feature, {_corr_sql(f, t)} AS corr FROM delivered"
                   for f in RANKED_FEATURES for t in TARGETS) + """),
s AS (SELECT feature, avg(abs(corr)) AS score FROM c GROUP BY feature)
SELECT feature, score, CAST(row_number() OVER (ORDER BY score DESC NULLS LAST, feature) AS INT) AS rank
FROM s"""
