"""How far the rows to forecast differ from the history that a model learns from."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricebands.functions.quantiles import exact_quantiles
from pricebands.operators.cleaning import align_features
from pricebands.session import stored
from pricebands.sources.tables import (CURRENT_HISTORY_SQL, MEASURES, REQUESTS_SQL, current_history,
                                       requests)


def value_counts_by_side(rows: DataFrame, columns: list[str], kind: str) -> DataFrame:
    """``column_name``, ``value`` and how many history (``old``) and request (``new``) rows have it, nulls left out."""
    pairs = F.array(*(F.struct(F.lit(c).alias("column_name"), F.col(c).cast(kind).alias("value")) for c in columns))
    return (rows.select("_new", F.inline(pairs)).where("value is not null").groupBy("column_name", "value")
            .agg(F.count_if(~F.col("_new")).alias("old"), F.count_if("_new").alias("new")))


def running_share_gap(counts: DataFrame, totals: DataFrame) -> DataFrame:
    """Per column the largest difference, over all x, between both sides' shares of values up to x.

    Counts are dealt in value order, summed within each part and shifted by the
    parts before it, so no task sees more than its own range of values.
    """
    dealt = stored(counts.repartitionByRange("column_name", "value").withColumn("part", F.spark_partition_id()), "drift")
    before = Window.partitionBy("column_name").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    sums = dealt.groupBy("column_name", "part").agg(F.sum("old").alias("old"), F.sum("new").alias("new"))
    earlier = sums.select("column_name", "part", *(F.coalesce(F.sum(c).over(before), F.lit(0)).alias(f"{c}_before")
                                                   for c in ("old", "new")))
    within = Window.partitionBy("column_name", "part").orderBy("value")
    old, new = (F.sum(c).over(within) + F.col(f"{c}_before") for c in ("old", "new"))
    running = dealt.join(earlier, ["column_name", "part"]).select("column_name", old.alias("old_to"), new.alias("new_to"))
    return running.join(totals, "column_name").groupBy("column_name").agg(
        F.max(F.abs(F.try_divide("old_to", "n_old") - F.try_divide("new_to", "n_new"))).alias("distance"))


def input_drift(history: DataFrame, score: DataFrame, columns: list[str], measures: list[str]) -> DataFrame:
    """One row per column: null shares on both sides, share of unseen request values, and distance.

    A measure's value is unseen outside the history's 1%-99% range, and its
    distance is the largest gap between the two cumulative distributions. For
    other columns a value is unseen if no history row has it, and the distance
    is half the summed difference of the values' shares. Both are null if a side
    has no value.
    """
    rows = stored(history.select(F.lit(False).alias("_new"), *columns).unionByName(
        score.select(F.lit(True).alias("_new"), *columns)), "drift-rows")
    measures = [c for c in measures if c in columns]
    others = [c for c in columns if c not in measures]
    cuts = exact_quantiles(rows.where("not _new"), measures, [0.01, 0.99])

    def figures(c):
        held, new = F.col(c).isNotNull(), F.col("_new")
        outside = F.lit(None).cast("long")
        if c in measures and cuts[c][0] is not None:
            outside = F.count_if(new & ((F.col(c) < cuts[c][0]) | (F.col(c) > cuts[c][1])))
        return F.struct(F.lit(c).alias("column_name"), F.count_if(held & ~new).alias("n_old"), F.count_if(held & new).alias("n_new"),
                        F.count_if(~new).alias("rows_old"), F.count_if(new).alias("rows_new"), outside.alias("outside"))

    totals = rows.agg(F.array(*map(figures, columns)).alias("f")).select(F.inline("f"))
    n = totals.select("column_name", "n_old", "n_new")
    gaps = running_share_gap(value_counts_by_side(rows, measures, "double"), n).withColumn("unknown", F.lit(None).cast("long"))
    difference = F.abs(F.try_divide("old", "n_old") - F.try_divide("new", "n_new"))
    mixes = value_counts_by_side(rows, others, "string").join(n, "column_name").groupBy("column_name").agg(
        (F.sum(difference) / 2).alias("distance"), F.sum(F.when(F.col("old") == 0, F.col("new")).otherwise(0)).alias("unknown"))
    both = (F.col("n_old") > 0) & (F.col("n_new") > 0)
    return totals.join(gaps.unionByName(mixes), "column_name", "left").select(
        "column_name", F.try_divide(F.col("rows_old") - F.col("n_old"), "rows_old").alias("history_null"),
        F.try_divide(F.col("rows_new") - F.col("n_new"), "rows_new").alias("request_null"),
        F.when(both, F.coalesce("outside", "unknown") / F.col("n_new")).alias("unseen"),
        F.when(both, F.least("distance", F.lit(1.0))).alias("distance"))


def request_drift(spark: SparkSession, root: str) -> DataFrame:
    """Missing, unseen and shifted values of each model input in the request rows."""
    history, score = current_history(spark, root), requests(spark, root)
    return input_drift(history, score, align_features(history, score), MEASURES)


# ------------------------------------------------------------ reference SQL

_OTHERS = ["activity_flag", "day_of_month", "dow", "first_category_id", "holiday_flag", "management_group_id",
           "month", "product_id", "second_category_id", "third_category_id", "week_of_year"]
_SIDES = """n AS (SELECT (SELECT count({c}) FROM current) AS o, (SELECT count({c}) FROM requests) AS r),
v AS (SELECT {c} AS x, sum(o) AS o, sum(r) AS r FROM (
        SELECT {c}, 1 AS o, 0 AS r FROM current UNION ALL SELECT {c}, 0, 1 FROM requests) WHERE {c} IS NOT NULL GROUP BY 1)"""
_NULLS = """'{c}' AS column_name, (SELECT avg(CASE WHEN {c} IS NULL THEN 1.0 ELSE 0.0 END) FROM current) AS history_null,
  (SELECT avg(CASE WHEN {c} IS NULL THEN 1.0 ELSE 0.0 END) FROM requests) AS request_null"""
_MEASURE_DRIFT = "(WITH " + _SIDES + """,
q AS (SELECT quantile_cont({c}, 0.01) AS lo, quantile_cont({c}, 0.99) AS hi FROM current)
SELECT """ + _NULLS + """,
  (SELECT avg(CASE WHEN {c} < lo OR {c} > hi THEN 1.0 ELSE 0.0 END) FROM requests, q WHERE {c} IS NOT NULL) AS unseen,
  (SELECT max(abs(a / n.o - b / n.r)) FROM n, (SELECT sum(o) OVER (ORDER BY x) AS a, sum(r) OVER (ORDER BY x) AS b FROM v)) AS distance)"""
_VALUE_DRIFT = "(WITH " + _SIDES + """
SELECT """ + _NULLS + """,
  (SELECT sum(CASE WHEN v.o = 0 THEN v.r ELSE 0 END) / any_value(n.r) FROM v, n) AS unseen,
  (SELECT sum(abs(v.o / n.o - v.r / n.r)) / 2 FROM v, n) AS distance)"""
REQUEST_DRIFT_SQL = CURRENT_HISTORY_SQL + ", " + REQUESTS_SQL + "\n" + "\nUNION ALL\n".join(
    [_MEASURE_DRIFT.format(c=c) for c in MEASURES] + [_VALUE_DRIFT.format(c=c) for c in _OTHERS])
