"""Interval scoring jobs: encoding backtest and persistence of price intervals."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricebands.functions.intervals import interval_iou, repair_lower, repair_upper
from pricebands.operators import cleaning, encoding
from pricebands.operators.series import block_frame, number_series
from pricebands.session import stored
from pricebands.sources.tables import CURRENT_HISTORY_SQL, TARGETS, current_history, labelled_history

CUTOFF = _dt.date(2024, 5, 11)


def iou_by_group(scored: DataFrame, group: str, lo: str, hi: str,
                 true_lo: str = "price_p05", true_hi: str = "price_p95") -> DataFrame:
    """Rows and mean interval IoU per group."""
    return scored.groupBy(group).agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg(interval_iou(lo, hi, true_lo, true_hi)).alias("mean_iou"))


def product_encoding_backtest(spark: SparkSession, root: str, cutoff: _dt.date = CUTOFF,
                              smoothing: float = 10.0) -> DataFrame:
    """How well each product's smoothed mean price history predicts its later
    price interval, as mean IoU per management group.

    Train: labelled current rows before the cutoff, trimmed to the 3%-97% range
    of price_p05 and then of price_p95. Each target is encoded by product
    with the sigmoid-smoothed mean; products without training rows get the
    global mean. The two encodings, repaired into a proper interval, are
    scored against the observed prices of the rows from the cutoff on.
    """
    lab = stored(labelled_history(spark, root).select("row_id", "dt", "product_id", "management_group_id", *TARGETS), "current")
    train = lab.where(F.col("dt") < F.lit(cutoff))
    train = cleaning.trim_percentile(train, TARGETS, 0.03, 0.97)
    means, tables = encoding.fit_target_encoding(train, ["product_id"], TARGETS, smoothing)
    score = lab.where(F.col("dt") >= F.lit(cutoff))
    enc = encoding.apply_target_encoding(score, ["product_id"], TARGETS, means, tables)
    e05, e95 = "product_id_target_mean_price_p05", "product_id_target_mean_price_p95"
    fc = enc.withColumns({"_lo": repair_lower(e05, e95), "_hi": repair_upper(e05, e95)})
    return iou_by_group(fc, "management_group_id", "_lo", "_hi")


def persistence_iou(spark: SparkSession, root: str) -> DataFrame:
    """Per product: how well each day's interval repeats the previous observed
    one (pairs of consecutive labelled rows, mean IoU)."""
    lab = labelled_history(spark, root).select("row_id", "product_id", "dt", *TARGETS)
    num = number_series(lab, "product_id", ["dt", "row_id"])
    frame, w = block_frame(num, "product_id", 1)
    prev_lo = F.lag("price_p05", 1).over(w)
    prev_hi = F.lag("price_p95", 1).over(w)
    scored = frame.select("product_id", "_halo", "seq",
                          interval_iou(prev_lo, prev_hi, "price_p05", "price_p95").alias("iou")) \
                  .where(~F.col("_halo") & (F.col("seq") > 1))
    return scored.groupBy("product_id").agg(F.count(F.lit(1)).alias("pairs"),
                                            F.avg("iou").alias("mean_iou"))


# ------------------------------------------------------------ reference SQL


def iou_sql(a: str, b: str, c: str, d: str, eps: float = 1e-6) -> str:
    """IoU of [a, b] and [c, d] in SQL, bounds widened by eps / 2."""
    h = eps / 2
    inter = f"greatest(0.0, least(({b}) + {h}, ({d}) + {h}) - greatest(({a}) - {h}, ({c}) - {h}))"
    union = f"((({b}) - ({a}) + {eps}) + (({d}) - ({c}) + {eps}) - {inter})"
    return f"(CASE WHEN {union} > 0 THEN {inter} / {union} ELSE 0.0 END)"


ENCODING_BACKTEST_SQL = CURRENT_HISTORY_SQL + """,
lab AS (SELECT * FROM current WHERE price_p05 IS NOT NULL AND price_p95 IS NOT NULL),
tr AS (SELECT * FROM lab WHERE dt < DATE '2024-05-11'),
b1 AS (SELECT quantile_cont(price_p05, 0.03) lo, quantile_cont(price_p05, 0.97) hi FROM tr),
s1 AS (SELECT tr.* FROM tr, b1 WHERE price_p05 BETWEEN lo AND hi),
b2 AS (SELECT quantile_cont(price_p95, 0.03) lo, quantile_cont(price_p95, 0.97) hi FROM s1),
s2 AS (SELECT s1.* FROM s1, b2 WHERE price_p95 BETWEEN lo AND hi),
g AS (SELECT avg(price_p05) m05, avg(price_p95) m95 FROM s2),
e AS (SELECT product_id, count(*) n, avg(price_p05) g05, avg(price_p95) g95 FROM s2 GROUP BY 1),
sc AS (SELECT l.management_group_id, l.price_p05 c, l.price_p95 d,
         CASE WHEN e.n IS NULL THEN g.m05 ELSE (1 - 1 / (1 + exp(-(e.n - 10.0) / 10.0))) * g.m05
              + 1 / (1 + exp(-(e.n - 10.0) / 10.0)) * e.g05 END AS e05,
         CASE WHEN e.n IS NULL THEN g.m95 ELSE (1 - 1 / (1 + exp(-(e.n - 10.0) / 10.0))) * g.m95
              + 1 / (1 + exp(-(e.n - 10.0) / 10.0)) * e.g95 END AS e95
       FROM lab l CROSS JOIN g LEFT JOIN e ON l.product_id = e.product_id
       WHERE l.dt >= DATE '2024-05-11'),
fc AS (SELECT *, least(e05, e95 - 1e-6) AS lo FROM sc),
fc2 AS (SELECT *, greatest(e95, lo + 1e-6) AS hi FROM fc)
SELECT management_group_id, count(*) AS rows, avg(""" + iou_sql("lo", "hi", "c", "d") + """) AS mean_iou
FROM fc2 GROUP BY management_group_id"""

PERSISTENCE_IOU_SQL = CURRENT_HISTORY_SQL + """,
lab AS (SELECT *, lag(price_p05) OVER w AS a, lag(price_p95) OVER w AS b, row_number() OVER w AS seq
        FROM current WHERE price_p05 IS NOT NULL AND price_p95 IS NOT NULL
        WINDOW w AS (PARTITION BY product_id ORDER BY dt, row_id))
SELECT product_id, count(*) AS pairs, avg(""" + iou_sql("a", "b", "price_p05", "price_p95") + """) AS mean_iou
FROM lab WHERE seq > 1 GROUP BY product_id"""
