"""The feature matrix of the interval models: 230 features for each training and request row.

Training rows are the labelled current history, trimmed to the 3%-97% range of
``price_p05`` and then of ``price_p95``. The two tables are prepared alike, each
from its own rows: measures are clipped to their 1% and 99% quantiles, and group
statistics, ranks and series windows never mix history with requests. What is
learnt, such as encodings, segments and components, is learnt from the training
rows and looked up for both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricebands.functions import calendar, weather
from pricebands.functions.quantiles import exact_quantiles
from pricebands.functions.stats import sample_std_or_zero
from pricebands.operators import cleaning, encoding, scaling, series
from pricebands.operators.anomalies import fit_isolation_forest
from pricebands.plans.features import RANKS
from pricebands.plans.segments import category_labels, product_labels
from pricebands.plans.series import ROLLING
from pricebands.session import stored
from pricebands.sources.tables import (CATEGORY_LEVELS, KEYS, MEASURES, SERIES_MEASURES, SERIES_ORDER, TARGETS, WEATHER,
                                       labelled_history, requests)

TRAIN, REQUEST = "train", "request"
# What a row carries besides its features.
IDENTITY = ["source", "row_id", "dt", *TARGETS]


def clipped(df: DataFrame) -> DataFrame:
    """Clipped measures, and the logs that depend on their minima in the whole table."""
    return weather.shifted_log(cleaning.winsorize(df, MEASURES), ["n_stores", "precpt"])


def row_features(df: DataFrame) -> DataFrame:
    """Everything that follows from a row itself."""
    return weather.flag_interactions(weather.weather_features(calendar.calendar_features(df)))


def with_group_features(df: DataFrame) -> DataFrame:
    """Counts and mean measures of each row's product and categories within its own table."""
    totals = df.groupBy("source").agg(*(F.count(k).alias(f"_all_{k}") for k in KEYS))
    out = df.join(F.broadcast(totals), "source")  # one row per table
    for key in KEYS:
        stats = {f"{key}_count": F.count("*")}
        if key == "product_id":
            stats |= {"product_mean_temp": F.avg("avg_temperature"), "product_std_temp": sample_std_or_zero(F.col("avg_temperature")),
                      "product_mean_humidity": F.avg("avg_humidity"), "product_mean_n_stores": F.avg("n_stores")}
        if key in CATEGORY_LEVELS:
            stats |= {f"{key}_mean_temp": F.avg("avg_temperature"), f"{key}_mean_n_stores": F.avg("n_stores")}
        table = df.where(F.col(key).isNotNull()).groupBy("source", key).agg(*(c.alias(n) for n, c in stats.items()))
        count = F.coalesce(f"{key}_count", F.lit(0))
        out = out.join(table, ["source", key], "left").withColumns(
            {f"{key}_count": count, f"{key}_freq": F.coalesce(F.try_divide(count, F.col(f"_all_{key}")), F.lit(0.0)),
             f"{key}_log_count": F.log1p(count)})
    return out.withColumns({f"{short}_diff_from_product_mean": F.col(c) - F.col(f"product_mean_{short}") for short, c in
                            (("temp", "avg_temperature"), ("humidity", "avg_humidity"), ("n_stores", "n_stores"))})


def with_learnt_features(df: DataFrame, train: DataFrame) -> DataFrame:
    """Target encodings, segments, anomaly flags and weather components, all learnt from ``train``."""
    means, tables = encoding.fit_target_encoding(train, KEYS, TARGETS)
    out = encoding.apply_target_encoding(df, KEYS, TARGETS, means, tables)
    out = out.join(product_labels(train), "product_id", "left").join(category_labels(train), "first_category_id", "left")
    filled = cleaning.fill_constant(train.select("row_id", *MEASURES), MEASURES)
    forest = fit_isolation_forest(filled, MEASURES)
    threshold = exact_quantiles(filled.select(forest.score_column().alias("score")), ["score"], [0.98])["score"][0]
    kept = {f"_kept_{c}": F.col(c) for c in MEASURES}
    scored = cleaning.fill_constant(out.withColumns(kept), MEASURES).withColumn("_score", forest.score_column())
    out = scored.withColumns({c: F.col(f"_kept_{c}") for c in MEASURES}).withColumn(
        "is_anomaly", (F.col("_score") > F.lit(threshold)).cast("int"))
    components = scaling.fit_pca(train.select(*WEATHER), WEATHER).score_columns(3, "weather_pca_")
    return out.withColumns({"anomaly_score": 1 - 2 * F.col("is_anomaly"), **components})


def feature_matrix(labelled: DataFrame, score: DataFrame) -> tuple[DataFrame, list[str]]:
    """Training and request rows with their features, and the names of the features.

    Missing values stay null, so that each model can treat them in its own way;
    infinite ones become plus or minus ten billion. No row is lost.
    """
    train = cleaning.trim_percentile(labelled, TARGETS, 0.03, 0.97)
    both = clipped(train.withColumn("source", F.lit(TRAIN))).unionByName(
        clipped(score.withColumn("source", F.lit(REQUEST))), allowMissingColumns=True)
    both = stored(both.drop("loaded_at").withColumn("_series", F.concat_ws(":", "source", "product_id")), "matrix")
    numbered = stored(series.number_series(both, "_series", SERIES_ORDER), "matrix")
    # Each step starts from a written table, since planning time grows with all that a wide table has been through.
    place = ["_series", "seq"]
    ranks = series.average_ranks(numbered.select(*place, *RANKS), "_series", RANKS).drop(*RANKS)
    grouped = stored(with_group_features(numbered.join(ranks, place)), "matrix")
    learnt = stored(with_learnt_features(grouped, both.where(F.col("source") == TRAIN)), "matrix")
    # What follows from a row itself comes last, so that no join or sort has to carry it.
    learnt = row_features(series.all_series_features(learnt, "_series", SERIES_MEASURES, ROLLING))
    names = sorted(c for c in learnt.columns if c not in IDENTITY and c != "seq" and not c.startswith("_"))
    numbers = {c: F.col(c).cast("double") for c in names if c not in KEYS}
    return cleaning.replace_infinite(learnt.select(*IDENTITY, *names).withColumns(numbers), list(numbers)), names


def model_features(spark: SparkSession, root: str) -> DataFrame:
    """One row per training and request row: source, row_id and the 230 features of the interval models."""
    matrix, names = feature_matrix(stored(labelled_history(spark, root), "labelled"), requests(spark, root))
    return matrix.select("source", "row_id", *names)
