"""Price interval forecasts for request rows, and their backtest.

The forecaster learns from labelled history trimmed to the 3%-97% range of
price_p05 and then of price_p95. Each product has a price level: its smoothed
mean of each bound, which leans on the global mean for a product with few rows
and is the global mean for one without history. Boosted trees then learn how a
day departs from that level, from its calendar fields, holiday and promotion
flags, weather, stores and categories. The sum is repaired into a proper
interval, lower strictly below upper. A request row is never dropped: missing
measures and null categories have their own branch in the trees.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricebands.functions.intervals import repair_lower, repair_upper
from pricebands.operators import cleaning, encoding
from pricebands.operators.trees import Rule, Trees, fit_boosted
from pricebands.plans.scoring import CUTOFF, iou_by_group
from pricebands.plans.submissions import interval_summary_of, write_submission_csv
from pricebands.session import checkpoint_root, stored
from pricebands.sources.versions import publish
from pricebands.sources.tables import KEYS, TARGETS, current_history, labelled_history, requests

SMOOTHING = 10.0
# Departures from the level are learnt until the last days of the training rows gain no more from them.
DEPARTURES = Rule(trees=20, rate=0.5, tau=0.5, max_depth=4, max_leaves=15, min_leaf=20, row_share=0.8,
                  tree_features=0.8, patience=4)
CHECK_DAYS = 7
TOP_FEATURES = 30
CATEGORIES = KEYS
_LEVELS = [f"product_id_target_mean_{t}" for t in TARGETS]


@dataclass
class Forecaster:
    """Price levels by product, and one tree model per bound for the departures from them."""
    means: dict[str, float | None]
    tables: dict[str, DataFrame]
    departures: list[Trees]

    def predict(self, rows: DataFrame) -> DataFrame:
        """One forecast interval for each of ``rows``: row_id, price_p05, price_p95."""
        level = with_levels(rows, self.means, self.tables)
        low, high = (F.col(c) + m.predict_column() for c, m in zip(_LEVELS, self.departures))
        both = level.select("row_id", low.alias("_lo"), high.alias("_hi"))
        return both.select("row_id", repair_lower("_lo", "_hi").alias("price_p05"),
                           repair_upper("_lo", "_hi").alias("price_p95"))

    def top_features(self, n: int = TOP_FEATURES) -> list[tuple[str, int]]:
        """The features that the lower bound's trees split on most, with their splits."""
        return sorted(self.departures[0].split_counts().items(), key=lambda c: (-c[1], c[0]))[:n]


def with_levels(rows: DataFrame, means: dict, tables: dict) -> DataFrame:
    return encoding.apply_target_encoding(rows, ["product_id"], TARGETS, means, tables)


def fit_forecaster(train: DataFrame, features: list[str], smoothing: float = SMOOTHING) -> Forecaster:
    """Learns levels and departures from labelled rows, which are passed over several times."""
    trimmed = cleaning.trim_percentile(train, TARGETS, 0.03, 0.97)
    means, tables = encoding.fit_target_encoding(trimmed, ["product_id"], TARGETS, smoothing)
    # Rounded, since the last digits of a mean depend on the order in which rows are added up.
    rest = stored(with_levels(trimmed, means, tables).select(
        "row_id", "dt", *features, *(F.round(F.col(t) - F.col(c), 9).alias(t) for t, c in zip(TARGETS, _LEVELS))), "departures")
    last = trimmed.agg(F.max("dt")).first()[0]
    if last is None:
        raise ValueError("no labelled history row has both prices")
    recent = F.col("dt") > F.lit(last - _dt.timedelta(days=CHECK_DAYS))
    models = fit_boosted(rest.where(~recent), rest.where(recent), features, TARGETS, [DEPARTURES] * 2, CATEGORIES)
    return Forecaster(means, tables, models)


def forecast_rows(train: DataFrame, score: DataFrame, smoothing: float = SMOOTHING) -> DataFrame:
    """One forecast interval per ``score`` row: row_id, price_p05, price_p95."""
    return fit_forecaster(train, cleaning.align_features(train, score), smoothing).predict(score)


def trim_counts(train: DataFrame) -> DataFrame:
    """How many labelled training rows the two-step trim removes, and the share."""
    kept = cleaning.trim_condition(cleaning.fit_trim(train.select(*TARGETS), TARGETS, 0.03, 0.97))
    agg = train.agg(F.count(F.lit(1)).alias("before"), F.count_if(kept).alias("after"))
    return agg.select("before", "after", (F.col("before") - F.col("after")).alias("removed"),
                      F.try_divide(F.col("before") - F.col("after"), F.col("before"))
                       .alias("removed_share"))


def forecast_summary(forecasts: DataFrame) -> DataFrame:
    """Mean lower bound, mean upper bound and mean width of a forecast."""
    return interval_summary_of(forecasts.withColumn("submission_id", F.lit("forecast")))


def forecast_report(train: DataFrame, model: Forecaster, forecasts: DataFrame) -> DataFrame:
    """``figure`` and ``value``: rows trimmed and their share, mean bounds and width, splits of the top features."""
    trimmed, summary = trim_counts(train).first(), forecast_summary(forecasts).first()
    figures = [("rows trimmed", trimmed["removed"]), ("share trimmed", trimmed["removed_share"]),
               *((c.replace("_", " "), summary[c]) for c in ("mean_p05", "mean_p95", "mean_width")),
               *((f"splits on {name}", n) for name, n in model.top_features())]
    return train.sparkSession.createDataFrame(
        [(name, None if value is None else float(value)) for name, value in figures], "figure string, value double")


def forecast_intervals_to(spark: SparkSession, root: str, out_dir: str) -> DataFrame:
    """Forecasts every request row and returns the rows written.

    ``out_dir/submission`` gets ``row_id, price_p05, price_p95`` as CSV with a
    header, ``out_dir/report`` the figures of ``forecast_report`` as JSON. Both
    replace earlier output and are published only when complete, so a rerun
    after a stop leaves one whole output.
    """
    train, score = stored(labelled_history(spark, root), "labelled"), requests(spark, root)
    model = fit_forecaster(train, cleaning.align_features(train, score))
    written = write_submission_csv(model.predict(score), f"{out_dir}/submission")
    publish(forecast_report(train, model, written), f"{out_dir}/report", lambda df, path: df.coalesce(1).write.json(path))
    return written


def forecast_intervals(spark: SparkSession, root: str) -> DataFrame:
    """Forecast intervals for the request rows, in one folder below the shared
    checkpoint folder that reruns replace."""
    return forecast_intervals_to(spark, root, f"{checkpoint_root(spark)}/forecast")


def evaluation_split(spark: SparkSession, root: str, cutoff: _dt.date = CUTOFF):
    """(training rows before the cutoff, evaluation rows from it on with both
    prices present and price_p05 <= price_p95)."""
    cur = stored(current_history(spark, root), "current")
    train = cur.where((F.col("dt") < F.lit(cutoff)) & F.col("price_p05").isNotNull()
                      & F.col("price_p95").isNotNull())
    evals = cur.where((F.col("dt") >= F.lit(cutoff)) & F.col("price_p05").isNotNull()
                      & F.col("price_p95").isNotNull() & (F.col("price_p05") <= F.col("price_p95")))
    return train, evals


def forecast_backtest(spark: SparkSession, root: str, cutoff: _dt.date = CUTOFF) -> DataFrame:
    """Rows and mean interval IoU per management group: learn from current
    history before ``cutoff``, forecast the later rows with their prices
    hidden, and score the overlap with what was observed."""
    train, evals = evaluation_split(spark, root, cutoff)
    hidden = evals.drop(*TARGETS)
    fc = forecast_rows(train, hidden).withColumnsRenamed({"price_p05": "_lo", "price_p95": "_hi"})
    scored = evals.select("row_id", "management_group_id", *TARGETS).join(fc, ["row_id"])
    return iou_by_group(scored, "management_group_id", "_lo", "_hi")


def constant_backtest(spark: SparkSession, root: str, cutoff: _dt.date = CUTOFF) -> DataFrame:
    """The same score for the constant interval [5% quantile of training
    price_p05, 95% quantile of training price_p95], the bar a forecast must clear."""
    train, evals = evaluation_split(spark, root, cutoff)
    q = train.agg(F.percentile(F.col("price_p05"), 0.05).alias("lo"),
                  F.percentile(F.col("price_p95"), 0.95).alias("hi")).first()
    scored = evals.select("management_group_id", *TARGETS).withColumns(
        {"lo": F.lit(q["lo"]).cast("double"), "hi": F.lit(q["hi"]).cast("double")})
    return iou_by_group(scored, "management_group_id", "lo", "hi")
