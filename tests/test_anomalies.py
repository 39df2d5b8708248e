"""The isolation forest flags sensor errors and about 2% of the history."""

from pyspark.sql import functions as F

from pricebands.plans.segments import isolation_anomalies
from pricebands.sources.tables import current_history


def test_sensor_errors_are_flagged(spark, sf01):
    flags = isolation_anomalies(spark, sf01).where("source = 'history'").select("row_id", "is_anomaly")
    errors = current_history(spark, sf01).select("row_id", (
        F.coalesce(F.abs("avg_temperature") == 99, F.lit(False)) | F.coalesce(F.col("n_stores") > 1e4, F.lit(False))).alias("error"))
    row = flags.join(errors, "row_id").agg(
        F.avg("is_anomaly").alias("rate"), F.sum(F.col("error").cast("int")).alias("errors"),
        F.sum(F.when(F.col("error"), F.col("is_anomaly"))).alias("caught")).first()
    assert row.errors > 0 and row.caught == row.errors
    assert 0.01 <= row.rate <= 0.03
