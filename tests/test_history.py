"""Versions of the price history: reference SQL, and batches in any order."""

from pyspark.sql import functions as F

from pricebands.plans import history
from tests.compare import assert_same


def test_versions_match_reference_sql(spark, data_dir):
    root = f"{data_dir}/odd"
    assert_same(history.history_versions(spark, root), root, history.HISTORY_VERSIONS_SQL, ["row_id", "version"])


def test_late_and_repeated_batches_change_nothing(spark, tmp_path):
    # Made-up deliveries for the test: the second value came and went between two equal ones.
    rows = spark.createDataFrame([(1, 1, 5.0), (1, 3, 5.0), (1, 2, 7.0), (2, 1, None), (2, 4, None)],
                                 "row_id long, day int, price_p05 double")
    rows = rows.select("row_id", F.lit("2024-03-01").alias("dt"), F.timestamp_seconds(F.col("day") * 86400).alias("loaded_at"), "price_p05")
    folder = str(tmp_path / "kept")
    late = F.col("price_p05") == 7
    for batch in (rows.where(~F.coalesce(late, F.lit(False))), rows.where(late), rows.where(late)):
        merged = history.merge_deliveries(spark, folder, batch)
    got = [(r.row_id, r.version, r.price_p05, r.valid_to is None) for r in merged.orderBy("row_id", "version").collect()]
    assert got == [(1, 1, 5.0, False), (1, 2, 7.0, False), (1, 3, 5.0, True), (2, 1, None, True)]
