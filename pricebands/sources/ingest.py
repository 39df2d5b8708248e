"""Typed ingest of the raw feeds with a quarantine for unusable rows.

A row is usable when ``dt`` is a valid ``YYYY-MM-DD`` date and ``row_id`` and
``product_id`` are present. Usable rows are written typed (``dt`` a date, NaN
as null in doubles); the others are written to a quarantine with the reason,
so output plus quarantine always equals input.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricebands.sources.tables import HISTORY, REQUESTS, nan_to_null, read_table
from pricebands.sources.versions import publish

DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def rejection_reason(columns: list[str], keys: tuple[str, ...] = ("row_id", "product_id")) -> Column:
    """Null for a usable row, else the first failed check; checks need their column among ``columns``.

    A ``problem`` that a reader found comes first.
    """
    reason = F.when(F.col("problem").isNotNull(), F.col("problem")) if "problem" in columns else F.when(F.lit(False), "")
    if "dt" in columns:
        d = F.col("dt")
        valid_date = d.isNotNull() & d.rlike(DATE_TEXT) & F.try_to_date(d, "yyyy-MM-dd").isNotNull()
        reason = reason.when(~F.coalesce(valid_date, F.lit(False)), F.lit("invalid dt"))
    for k in keys:
        if k in columns:
            reason = reason.when(F.col(k).isNull(), F.lit(f"null {k}"))
    return reason


def split_feed(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(typed usable rows in input column order, quarantined rows + reason)."""
    columns = [c for c in raw.columns if c != "problem"]
    tagged = raw.withColumn("_reason", rejection_reason(raw.columns)).select(*columns, "_reason")
    good = tagged.where(F.col("_reason").isNull()).drop("_reason")
    good = nan_to_null(good.withColumn("dt", F.to_date("dt", "yyyy-MM-dd")) if "dt" in columns else good)
    bad = tagged.where(F.col("_reason").isNotNull()).withColumnRenamed("_reason", "reason")
    return good.select(*columns), bad


def write_parquet(rows: DataFrame, path: str) -> None:
    rows.write.parquet(path)


def ingest_history(spark: SparkSession, root: str, out_dir: str, quarantine_dir: str) -> DataFrame:
    """Puts the typed history, partitioned by month, and its quarantine in force as
    new versions of their folders; returns the typed table read back."""
    raw = read_table(spark, root, HISTORY)
    good, bad = split_feed(raw)
    publish(bad, quarantine_dir, write_parquet)
    back = spark.read.parquet(publish(good, out_dir, lambda rows, path: rows.write.partitionBy("month").parquet(path)))
    return back.withColumn("month", F.col("month").cast("int")).select(*raw.columns)


def ingest_requests(spark: SparkSession, root: str, out_dir: str, quarantine_dir: str) -> DataFrame:
    """Puts the typed request rows and their quarantine in force as new versions; a
    ``row_id`` seen more than once among usable rows fails the job before anything is written."""
    raw = read_table(spark, root, REQUESTS)
    good, bad = split_feed(raw)
    repeated = good.groupBy("row_id").count().where(F.col("count") > 1).limit(1).collect()
    if repeated:
        raise ValueError(f"row_id {repeated[0]['row_id']} occurs more than once in the requests")
    publish(bad, quarantine_dir, write_parquet)
    return spark.read.parquet(publish(good, out_dir, write_parquet)).select(*raw.columns)
