"""The price history as it was known at any time: every version of each observation and when it was in force."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricebands.session import scratch_path
from pricebands.sources.tables import DELIVERED_HISTORY_SQL, history_raw, nan_to_null, parse_date
from pricebands.sources.versions import current_version, publish

DELIVERY = ["row_id", "loaded_at"]


def versions_of(deliveries: DataFrame) -> DataFrame:
    """One row per version: a delivery opens one unless it repeats the delivery before it in all but its time.

    Rows that share ``row_id`` and ``loaded_at`` must be copies.
    """
    values = [c for c in deliveries.columns if c not in DELIVERY]
    series = Window.partitionBy("row_id").orderBy("loaded_at")
    same = F.struct(*values).eqNullSafe(F.lag(F.struct(*values)).over(series))
    opened = deliveries.withColumn("_first", F.row_number().over(series) == 1).withColumn("_same", same)
    return opened.where(F.col("_first") | ~F.col("_same")).select(
        "row_id", F.row_number().over(series).alias("version"), F.col("loaded_at").alias("valid_from"),
        F.lead("loaded_at").over(series).alias("valid_to"), *values)


def merge_deliveries(spark: SparkSession, folder: str, batch: DataFrame) -> DataFrame:
    """Adds a batch to the deliveries kept in ``folder`` and returns the versions that follow from all of them.

    Deliveries are kept, not only the versions they opened: one that changed nothing
    does so no longer when an earlier one with other values arrives late. Merging a
    batch twice, or batches in another order, gives the same.
    """
    batch, kept = parse_date(nan_to_null(batch)), current_version(spark, folder)
    merged = batch if kept is None else spark.read.parquet(kept).unionByName(batch)
    path = publish(merged.dropDuplicates(DELIVERY), folder, lambda rows, path: rows.write.parquet(path))
    return versions_of(spark.read.parquet(path))


def history_versions(spark: SparkSession, root: str) -> DataFrame:
    """The versions of every observation in the delivered history."""
    return merge_deliveries(spark, scratch_path(spark, "history-versions"), history_raw(spark, root))


_VALUES = ["dt", "product_id", "management_group_id", "first_category_id", "second_category_id", "third_category_id",
           "n_stores", "precpt", "avg_temperature", "avg_humidity", "avg_wind_level", "holiday_flag", "activity_flag", "dow",
           "day_of_month", "week_of_year", "month", "price_p05", "price_p95"]

HISTORY_VERSIONS_SQL = DELIVERED_HISTORY_SQL + f""",
once AS (SELECT DISTINCT * REPLACE (TRY_CAST(dt AS DATE) AS dt) FROM delivered),
marked AS (SELECT *, row_number() OVER w = 1 OR ({' OR '.join(f'{c} IS DISTINCT FROM lag({c}) OVER w' for c in _VALUES)}) AS opens
           FROM once WINDOW w AS (PARTITION BY row_id ORDER BY loaded_at))
SELECT row_id, CAST(row_number() OVER v AS INT) AS version, loaded_at AS valid_from, lead(loaded_at) OVER v AS valid_to,
       {', '.join(_VALUES)}
FROM marked WHERE opens WINDOW v AS (PARTITION BY row_id ORDER BY loaded_at)"""
