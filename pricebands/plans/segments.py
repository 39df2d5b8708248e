"""Scaling, principal components, clustering and anomaly jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricebands.functions.quantiles import exact_quantiles
from pricebands.operators import clustering, scaling
from pricebands.operators.anomalies import fit_isolation_forest
from pricebands.operators.cleaning import fill_constant
from pricebands.plans.features import PRODUCT_PROFILE
from pricebands.operators.encoding import profile
from pricebands.session import stored
from pricebands.sources.tables import (CURRENT_HISTORY_SQL, MEASURES, REQUESTS_SQL, WEATHER,
                                       current_history, requests)

KMEANS_COLUMNS = ["n_stores", "precpt", "avg_temperature", "avg_humidity", "avg_wind_level",
                  "week_of_year", "dow", "day_of_month", "month"]


def standard_scale(spark: SparkSession, root: str) -> DataFrame:
    """Request weather standardised by history mean and population std."""
    params = scaling.fit_standard(current_history(spark, root).select(*WEATHER), WEATHER)
    req = requests(spark, root).select("row_id", *WEATHER)
    return req.select("row_id", *[e.alias(n) for n, e in scaling.standard_columns(params).items()])


def robust_scale(spark: SparkSession, root: str) -> DataFrame:
    cur = stored(current_history(spark, root).select("row_id", *MEASURES), "current")
    params = scaling.fit_robust(cur, MEASURES)
    return cur.select("row_id", *[e.alias(n) for n, e in scaling.robust_columns(params).items()])


def _weather_fit(spark: SparkSession, root: str):
    cur = stored(current_history(spark, root).select("row_id", *WEATHER), "current")
    return cur, scaling.fit_pca(cur, WEATHER)


def weather_pca(spark: SparkSession, root: str) -> DataFrame:
    """Scores on the first three principal components of the standardised
    weather measures; null where a weather value is missing."""
    cur, fit = _weather_fit(spark, root)
    return cur.select("row_id", *[e.alias(n) for n, e in fit.score_columns(3, "weather_pca_").items()])


def pca_variance(spark: SparkSession, root: str) -> DataFrame:
    """Share of weather variance per component and its running sum.

    The eigenvalues come from a covariance aggregated over all current rows;
    the three result rows are built from that small fit.
    """
    _, fit = _weather_fit(spark, root)
    ratios = fit.explained_ratio()[:3]
    rows, run = [], 0.0
    for j, r in enumerate(ratios):
        run += r
        rows.append((j, float(r), float(min(run, 1.0))))
    return spark.createDataFrame(rows, "component int, ratio double, cumulative double")


def kmeans_assignments(spark: SparkSession, root: str, k: int = 5, restarts: int = 10,
                       seed: int = 42) -> DataFrame:
    cur = stored(current_history(spark, root).select("row_id", *KMEANS_COLUMNS).dropna(subset=KMEANS_COLUMNS), "current")
    params = scaling.fit_standard(cur, KMEANS_COLUMNS)
    z = cur.select("row_id", *[e.alias(n) for n, e in
                               scaling.standard_columns(params, "").items()])
    centres = clustering.fit_kmeans(z, KMEANS_COLUMNS, k, restarts, seed)
    return z.select("*", clustering.nearest_centre(centres, KMEANS_COLUMNS).alias("cluster"))


def kmeans_rows(spark: SparkSession, root: str) -> DataFrame:
    """Rows with all nine columns present, standardised, in five clusters (best
    of ten k-means restarts)."""
    return kmeans_assignments(spark, root).select("row_id", "cluster")


def cluster_sizes(spark: SparkSession, root: str) -> DataFrame:
    labels = kmeans_assignments(spark, root)
    # Written once, so that counting the clusters doesn't assign all rows again.
    sizes = stored(labels.groupBy("cluster").agg(F.count(F.lit(1)).alias("rows")), "sizes")
    n_clusters = sizes.count()
    return sizes.withColumn("clusters", F.lit(n_clusters).cast("long"))


PROFILE_COLUMNS = [f"{c}_{s}" for c, ss in PRODUCT_PROFILE.items() for s in ss]


def _segments(profiles: DataFrame, key: str, cols: list[str], k: int, restarts: int, seed: int, label: str) -> DataFrame:
    """``key`` and ``label``: robust-scaled profiles in at most ``k`` clusters; a missing statistic counts as 0."""
    filled = stored(fill_constant(profiles.select(key, *(F.col(c).cast("double").alias(c) for c in cols)), cols), "profiles")
    params = scaling.fit_robust(filled, cols)
    scaled = filled.select(key, *(e.alias(n) for n, e in scaling.robust_columns(params, "").items()))
    centres = clustering.fit_kmeans(scaled, cols, k, restarts, seed)
    return scaled.select(key, clustering.nearest_centre(centres, cols).alias(label))


def product_labels(rows: DataFrame, k: int = 20, restarts: int = 20, seed: int = 322) -> DataFrame:
    """The segment of each product, by the 16 values of its profile."""
    return _segments(profile(rows, "product_id", PRODUCT_PROFILE), "product_id", PROFILE_COLUMNS, k, restarts, seed,
                     "cluster_product")


def category_labels(rows: DataFrame, k: int = 10, restarts: int = 10, seed: int = 322) -> DataFrame:
    """The segment of each first-level category, by its mean prices and store level."""
    cols = ["price_p05", "price_p95", "n_stores"]
    means = rows.where("first_category_id IS NOT NULL").groupBy("first_category_id").agg(*(F.avg(c).alias(c) for c in cols))
    return _segments(means, "first_category_id", cols, k, restarts, seed, "cluster_category")


def product_segments(spark: SparkSession, root: str) -> DataFrame:
    """Every request row with its product's segment, null for a product without history."""
    return requests(spark, root).select("row_id", "product_id") \
        .join(product_labels(current_history(spark, root)), "product_id", "left").select("row_id", "cluster_product")


def category_segments(spark: SparkSession, root: str) -> DataFrame:
    """Every request row with its first-level category's segment, null for a category without history."""
    return requests(spark, root).select("row_id", "first_category_id") \
        .join(category_labels(current_history(spark, root)), "first_category_id", "left").select("row_id", "cluster_category")


def anomaly_flags(spark: SparkSession, root: str) -> DataFrame:
    hist = fill_constant(current_history(spark, root).select("row_id", *MEASURES), MEASURES)
    forest = fit_isolation_forest(hist, MEASURES, trees=100, sample_size=256, seed=322)
    scored = hist.select("row_id", forest.score_column().alias("score")).cache()
    threshold = exact_quantiles(scored, ["score"], [0.98])["score"][0]
    req = fill_constant(requests(spark, root).select("row_id", *MEASURES), MEASURES)
    both = scored.select(F.lit("history").alias("source"), "row_id", "score").unionByName(
        req.select(F.lit("request").alias("source"), "row_id", forest.score_column().alias("score")))
    flagged = F.col("score") > F.lit(threshold)
    return both.select("source", "row_id", "score",
                       F.when(flagged, F.lit(-1)).otherwise(F.lit(1)).alias("anomaly_score"),
                       F.when(flagged, F.lit(1)).otherwise(F.lit(0)).alias("is_anomaly"))


def isolation_anomalies(spark: SparkSession, root: str) -> DataFrame:
    """Isolation-forest flags for history and request rows; the threshold is
    the 98% quantile of history scores, so about 2% of history is flagged."""
    return anomaly_flags(spark, root).drop("score")


def anomaly_rate(spark: SparkSession, root: str) -> DataFrame:
    hist = anomaly_flags(spark, root).where(F.col("source") == "history")
    return hist.agg(F.count(F.lit(1)).alias("rows"), F.sum("is_anomaly").cast("long").alias("anomalies")) \
               .withColumn("anomaly_pct", F.lit(100.0) * F.col("anomalies") / F.col("rows"))


# ------------------------------------------------------------ reference SQL

STANDARD_SCALED_REQUESTS_SQL = CURRENT_HISTORY_SQL + ", " + REQUESTS_SQL + """,
p AS (SELECT """ + ", ".join(
    f"avg({c}) AS m_{c}, CASE WHEN coalesce(stddev_pop({c}), 0) = 0 THEN 1.0 ELSE stddev_pop({c}) END AS s_{c}"
    for c in WEATHER) + """ FROM current)
SELECT row_id, """ + ", ".join(f"({c} - m_{c}) / s_{c} AS {c}_scaled" for c in WEATHER) + " FROM requests, p"

ROBUST_SCALED_MEASURES_SQL = CURRENT_HISTORY_SQL + """,
p AS (SELECT """ + ", ".join(
    f"quantile_cont({c}, 0.5) AS m_{c}, CASE WHEN quantile_cont({c}, 0.75) - quantile_cont({c}, 0.25) = 0 "
    f"THEN 1.0 ELSE quantile_cont({c}, 0.75) - quantile_cont({c}, 0.25) END AS s_{c}"
    for c in MEASURES) + """ FROM current)
SELECT row_id, """ + ", ".join(f"({c} - m_{c}) / s_{c} AS {c}_robust" for c in MEASURES) + " FROM current, p"
