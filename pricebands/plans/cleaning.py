"""Cleaning jobs: trims, clips, imputation, null and infinity handling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricebands.operators import cleaning
from pricebands.session import stored
from pricebands.sources.tables import (CURRENT_HISTORY_SQL, MEASURES, REQUESTS_SQL, TARGETS,
                                       current_history, history_raw,
                                       read_table, REQUESTS, requests, submissions)


def trim_percentile(spark: SparkSession, root: str) -> DataFrame:
    """Current history rows inside the 3%-97% range of price_p05, then of
    price_p95 among the survivors."""
    cur = stored(current_history(spark, root).select("row_id", *TARGETS), "current")
    return cleaning.trim_percentile(cur, TARGETS, 0.03, 0.97)


def approx_trim_percentile(spark: SparkSession, root: str) -> DataFrame:
    """The same trim with one-pass sketched cut points (rank error <= 0.005 n
    per step, here 1 / 10,000), for inputs too large for exact quantiles."""
    cur = stored(current_history(spark, root).select("row_id", *TARGETS), "current")
    return cleaning.trim_percentile(cur, TARGETS, 0.03, 0.97, approximate=True, accuracy=10_000)


def trim_report(spark: SparkSession, root: str) -> DataFrame:
    """How many current history rows the two-step price trim removes."""
    cur = stored(current_history(spark, root).select("row_id", *TARGETS), "current")
    kept = cleaning.trim_condition(cleaning.fit_trim(cur, TARGETS, 0.03, 0.97))
    agg = cur.agg(F.count(F.lit(1)).alias("before"), F.count_if(kept).alias("after"))
    return agg.select(
        "before", "after", (F.col("before") - F.col("after")).alias("removed"),
        F.try_divide(F.lit(100.0) * (F.col("before") - F.col("after")), F.col("before"))
         .alias("removed_pct"))


def winsorize(spark: SparkSession, root: str) -> DataFrame:
    """Each measure clipped to its own 1% and 99% quantiles."""
    cur = stored(current_history(spark, root).select("row_id", *MEASURES), "current")
    return cleaning.winsorize(cur, MEASURES, 0.01, 0.99)


def impute_median(spark: SparkSession, root: str) -> DataFrame:
    """Request measures with nulls filled by the history median."""
    hist = current_history(spark, root).select(*MEASURES)
    medians = cleaning.fit_medians(hist, MEASURES)
    req = requests(spark, root).select("row_id", *MEASURES)
    return cleaning.impute_median(req, MEASURES, medians)


def fill_constant(spark: SparkSession, root: str) -> DataFrame:
    cur = current_history(spark, root).select("row_id", *MEASURES)
    return cleaning.fill_constant(cur, MEASURES, 0.0)


def replace_infinite(spark: SparkSession, root: str) -> DataFrame:
    sub = submissions(spark, root).select("submission_id", "row_id", *TARGETS)
    return cleaning.replace_infinite(sub, TARGETS, 1e10)


def drop_incomplete(spark: SparkSession, root: str) -> DataFrame:
    cols = MEASURES + TARGETS
    cur = current_history(spark, root).select("row_id", *cols)
    return cleaning.drop_incomplete(cur, cols)


def align_features(spark: SparkSession, root: str) -> DataFrame:
    """Model input columns: in both history and requests, minus ids, dates,
    load times and targets, numbered in byte order of their names."""
    names = cleaning.align_features(history_raw(spark, root), read_table(spark, root, REQUESTS))
    rows = [(n, i + 1) for i, n in enumerate(names)]
    return spark.createDataFrame(rows, "column_name string, position int")


# ------------------------------------------------------------ reference SQL

_TRIM_CTE = CURRENT_HISTORY_SQL + """,
b1 AS (SELECT quantile_cont(price_p05, 0.03) AS lo, quantile_cont(price_p05, 0.97) AS hi FROM current),
s1 AS (SELECT c.* FROM current c, b1 WHERE c.price_p05 BETWEEN b1.lo AND b1.hi),
b2 AS (SELECT quantile_cont(price_p95, 0.03) AS lo, quantile_cont(price_p95, 0.97) AS hi FROM s1),
s2 AS (SELECT s1.* FROM s1, b2 WHERE s1.price_p95 BETWEEN b2.lo AND b2.hi)"""

TRIMMED_PRICES_SQL = _TRIM_CTE + "\nSELECT row_id, price_p05, price_p95 FROM s2"

TRIM_REPORT_SQL = _TRIM_CTE + """
SELECT before, after, before - after AS removed, 100.0 * (before - after) / before AS removed_pct
FROM (SELECT (SELECT count(*) FROM current) AS before, (SELECT count(*) FROM s2) AS after)"""

WINSORIZED_MEASURES_SQL = CURRENT_HISTORY_SQL + """,
q AS (SELECT """ + ", ".join(
    f"quantile_cont({c}, 0.01) AS lo_{c}, quantile_cont({c}, 0.99) AS hi_{c}" for c in MEASURES) + """
FROM current)
SELECT row_id, """ + ", ".join(
    f"CASE WHEN {c} IS NULL THEN NULL ELSE least(greatest({c}, lo_{c}), hi_{c}) END AS {c}"
    for c in MEASURES) + " FROM current, q"

MEDIAN_IMPUTED_REQUESTS_SQL = CURRENT_HISTORY_SQL + ", " + REQUESTS_SQL + """,
m AS (SELECT """ + ", ".join(f"quantile_cont({c}, 0.5) AS m_{c}" for c in MEASURES) + """ FROM current)
SELECT row_id, """ + ", ".join(f"coalesce({c}, m_{c}) AS {c}" for c in MEASURES) + " FROM requests, m"

ZERO_FILLED_MEASURES_SQL = CURRENT_HISTORY_SQL + "\nSELECT row_id, " + ", ".join(
    f"coalesce({c}, 0.0) AS {c}" for c in MEASURES) + " FROM current"

CAPPED_SUBMISSIONS_SQL = "SELECT submission_id, row_id, " + ", ".join(
    f"CASE WHEN isnan({c}) THEN NULL WHEN {c} = 'infinity'::DOUBLE THEN 1e10 "
    f"WHEN {c} = '-infinity'::DOUBLE THEN -1e10 ELSE {c} END AS {c}" for c in TARGETS
) + " FROM interval_submissions"

COMPLETE_ROWS_SQL = CURRENT_HISTORY_SQL + "\nSELECT row_id, " + ", ".join(MEASURES + TARGETS) + \
    " FROM current WHERE " + " AND ".join(f"{c} IS NOT NULL" for c in MEASURES + TARGETS)
