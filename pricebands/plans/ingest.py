"""Ingest and upsert jobs over the raw feeds."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from pricebands.session import checkpoint_root, scratch_path
from pricebands.sources import ingest, upsert
from pricebands.sources.csv_files import SCHEMAS, infer_types, read_csv, read_records
from pricebands.sources.tables import HISTORY, nan_to_null, parse_date, read_table
from pricebands.sources.versions import publish


def load_price_history(spark: SparkSession, root: str) -> DataFrame:
    """Typed history, in one folder below the shared checkpoint folder that reruns replace."""
    base = f"{checkpoint_root(spark)}/price-history"
    return ingest.ingest_history(spark, root, f"{base}/table", f"{base}/quarantine")


def load_price_requests(spark: SparkSession, root: str) -> DataFrame:
    """Typed request rows, in one folder below the shared checkpoint folder that reruns replace."""
    base = f"{checkpoint_root(spark)}/price-requests"
    return ingest.ingest_requests(spark, root, f"{base}/table", f"{base}/quarantine")


def load_csv_files(spark: SparkSession, csv_root: str, out_dir: str) -> DataFrame:
    """Typed tables from folders of CSV files, and the history among them.

    Reads ``price_history``, ``price_requests`` and ``submission_template`` under
    ``csv_root``. Each table becomes the version in force of ``out_dir/<name>``, its
    unusable records with their reasons that of ``out_dir/<name>-quarantine``.
    """
    written = {}
    for name, schema in SCHEMAS.items():
        good, bad = ingest.split_feed(read_csv(spark, f"{csv_root}/{name}", schema))
        publish(bad, f"{out_dir}/{name}-quarantine", ingest.write_parquet)
        written[name] = publish(good, f"{out_dir}/{name}", ingest.write_parquet)
    return spark.read.parquet(written[HISTORY])


def infer_csv_types(spark: SparkSession, csv_root: str, out_dir: str, tables: Sequence[str]) -> DataFrame:
    """Loads CSV tables without a schema and returns the type found for each column.

    Each of ``tables`` is a folder under ``csv_root``. It is loaded with the types
    that fit all of its text, NaN as null, into ``out_dir/<name>``; records with too few
    or too many fields go to ``out_dir/<name>-quarantine``.
    """
    report = []
    for name in tables:
        folder = f"{csv_root}/{name}"
        parts = read_records(spark, folder)
        columns = infer_types(spark, folder, parts)
        report += [(name, i, *column) for i, column in enumerate(columns, 1)]
        if columns:
            records = read_csv(spark, folder, ", ".join(f"`{c}` {kind}" for c, kind, _ in columns), parts)
            publish(records.where("problem is not null"), f"{out_dir}/{name}-quarantine", ingest.write_parquet)
            publish(nan_to_null(records.where("problem is null").drop("problem")), f"{out_dir}/{name}", ingest.write_parquet)
    return spark.createDataFrame(report, "table_name string, position int, column_name string, type string, missing long")


def typed_feed(df: DataFrame) -> DataFrame:
    return parse_date(nan_to_null(df))


def history_upsert_into(spark: SparkSession, root: str, table_dir: str) -> DataFrame:
    """Merges the whole delivered feed into the table keyed by row_id."""
    upsert.merge_batch(spark, table_dir, typed_feed(read_table(spark, root, HISTORY)))
    return upsert.read_current(spark, table_dir)


def history_upsert(spark: SparkSession, root: str) -> DataFrame:
    return history_upsert_into(spark, root, scratch_path(spark, "current-history"))
