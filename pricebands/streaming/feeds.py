"""Streaming upsert of the history, per-date summary, and submission checks."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricebands.plans.submissions import defect_counts
from pricebands.sources import upsert
from pricebands.sources.tables import nan_to_null, parse_date
from pricebands.functions.intervals import is_finite

# What the per-date summary needs of a row.
SUMMARISED = ["row_id", "loaded_at", "dt", "product_id", "price_p05", "price_p95"]


def _path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = upsert._fs(spark, path)
    return fs.exists(p)


def _run(stream_writer, checkpoint_dir: str, until_idle: bool = True):
    """Starts the query with an available-now trigger and waits for it."""
    q = (stream_writer.option("checkpointLocation", checkpoint_dir)
                      .trigger(availableNow=True).start())
    q.awaitTermination()
    return q


def feed_stream(spark: SparkSession, source_dir: str, schema: T.StructType,
                files_per_batch: int = 1) -> DataFrame:
    """Feed files as a stream, oldest files first."""
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch)
                 .parquet(source_dir))


def summarize_dates(current: DataFrame) -> DataFrame:
    """Per date: distinct products, rows, mean prices and late deliveries
    (loaded more than two days after the date's midnight)."""
    late = F.col("loaded_at") > F.col("dt").cast("timestamp") + F.expr("INTERVAL 2 DAYS")
    return current.groupBy("dt").agg(
        F.count_distinct("product_id").alias("products"), F.count(F.lit(1)).alias("rows"),
        F.avg("price_p05").alias("mean_p05"), F.avg("price_p95").alias("mean_p95"),
        F.count_if(late).alias("late"))


def upsert_history_stream(spark: SparkSession, source_dir: str, schema: T.StructType,
                          table_dir: str, checkpoint_dir: str, summary_dir: str | None = None,
                          files_per_batch: int = 1) -> None:
    """Merges each micro-batch into the current table keyed by row_id (version
    = batch id + 1) and, when ``summary_dir`` is given, refreshes the per-date
    summary for the dates the batch touched."""
    typed = parse_date(nan_to_null(feed_stream(spark, source_dir, schema, files_per_batch)))

    def merge(batch: DataFrame, batch_id: int) -> None:
        version = batch_id + 1
        upsert.merge_batch(spark, table_dir, batch, version=version)
        if summary_dir is None:
            return
        if version in upsert.finished_versions(spark, summary_dir):
            return
        touched = batch.select("dt")
        earlier = upsert.delivered(spark, table_dir, version - 1)
        if earlier is not None:  # a correction can move a row away from the date that it had
            touched = touched.union(earlier.select("row_id", "dt").join(batch.select("row_id"), "row_id", "left_semi").select("dt"))
        touched = F.broadcast(touched.distinct().coalesce(1).persist())  # one row per date
        fresh = summarize_dates(upsert.read_matching(spark, table_dir, touched, version, SUMMARISED))
        prior = [v for v in upsert.finished_versions(spark, summary_dir) if v < version]
        if prior:
            old = spark.read.parquet(f"{summary_dir}/version={prior[-1]}")
            fresh = old.join(touched, ["dt"], "left_anti").unionByName(fresh)
        fresh.write.mode("overwrite").parquet(os.path.join(summary_dir, f"version={version}"))
        touched.unpersist()

    _run(typed.writeStream.foreachBatch(merge), checkpoint_dir)


def check_submissions_stream(spark: SparkSession, source_dir: str, schema: T.StructType,
                             request_ids: DataFrame, log_dir: str, quarantine_dir: str,
                             checkpoint_dir: str, files_per_batch: int = 1) -> None:
    """Counts defects of handed-in rows batch by batch.

    Each batch writes its additive counts, and the (submission, row_id) keys
    not seen in earlier batches, under ``batch=<id>``; rows with an unknown
    row_id are set aside in the quarantine. Replaying a batch rewrites the
    same folders. Running totals are sums over the count log.
    """
    known = request_ids.select("row_id").withColumn("_known", F.lit(True))
    counts_dir, keys_dir = f"{log_dir}/counts", f"{log_dir}/keys"

    def step(batch: DataFrame, batch_id: int) -> None:
        tagged = batch.join(known, ["row_id"], "left").withColumn(
            "_known", F.coalesce(F.col("_known"), F.lit(False)))
        tagged.where(~F.col("_known")).drop("_known").write.mode("overwrite") \
              .parquet(f"{quarantine_dir}/batch={batch_id}")
        keys = tagged.select("submission_id", "row_id", "_known").distinct()
        if _path_exists(spark, keys_dir):
            # The schema is given because a stopped first batch can leave a folder without files.
            seen = spark.read.schema(keys.schema.add("batch", "int")).parquet(keys_dir).where(F.col("batch") < batch_id)
            keys = keys.join(seen.select("submission_id", "row_id"), ["submission_id", "row_id"],
                             "left_anti")
        keys.write.mode("overwrite").parquet(f"{keys_dir}/batch={batch_id}")
        new_keys = spark.read.parquet(f"{keys_dir}/batch={batch_id}").groupBy("submission_id").agg(
            F.count(F.lit(1)).alias("new_ids"), F.count_if("_known").alias("new_known_ids"))
        fin = is_finite("price_p05") & is_finite("price_p95")
        counts = tagged.groupBy("submission_id").agg(
            F.count(F.lit(1)).alias("rows"), F.count_if(~F.col("_known")).alias("unknown"),
            F.count_if(~fin).alias("non_finite"),
            F.count_if(fin & (F.col("price_p05") > F.col("price_p95"))).alias("crossed"))
        counts.join(new_keys, ["submission_id"], "full").na.fill(0) \
              .write.mode("overwrite").parquet(f"{counts_dir}/batch={batch_id}")

    _run(feed_stream(spark, source_dir, schema, files_per_batch).writeStream.foreachBatch(step),
         checkpoint_dir)


def running_defects(spark: SparkSession, log_dir: str, n_requests: int) -> DataFrame:
    """Defect counts per submission from the count log of all batches so far."""
    log = spark.read.parquet(f"{log_dir}/counts")
    t = log.groupBy("submission_id").agg(*[F.sum(c).cast("long").alias(c) for c in
                                           ["rows", "unknown", "non_finite", "crossed", "new_ids",
                                            "new_known_ids"]])
    out = t.select("submission_id", "rows",
                   (F.lit(n_requests) - F.col("new_known_ids")).alias("missing"),
                   (F.col("rows") - F.col("new_ids")).alias("repeated"),
                   "unknown", "non_finite", "crossed")
    return out.withColumn("valid", (F.col("missing") == 0) & (F.col("repeated") == 0) &
                          (F.col("unknown") == 0) & (F.col("non_finite") == 0) & (F.col("crossed") == 0))
