"""Row and group feature jobs over the current history (and requests)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricebands.functions import calendar, weather
from pricebands.functions.stats import sample_std_or_zero
from pricebands.operators import encoding
from pricebands.operators.series import average_ranks
from pricebands.session import stored
from pricebands.sources.tables import (CATEGORY_LEVELS, CURRENT_HISTORY_SQL, KEYS, MEASURES,
                                       REQUESTS_SQL, TARGETS, current_history, requests)

CALENDAR_COLUMNS = [
    "row_id", "year", "quarter", "day_of_year", "week_of_year_norm", "is_weekend",
    "is_month_start", "is_month_middle", "is_month_end", "is_quarter_start", "is_quarter_end",
    "is_spring", "is_summer", "is_fall", "is_winter", "dow_sin", "dow_cos", "month_sin",
    "month_cos", "day_sin", "day_cos", "week_sin", "week_cos", "quarter_sin", "quarter_cos"]


RANKS = {"avg_temperature": "temp_rank", "avg_humidity": "humidity_rank", "n_stores": "n_stores_rank"}


def calendar_features(spark: SparkSession, root: str) -> DataFrame:
    cur = current_history(spark, root)
    return calendar.calendar_features(cur).select(*CALENDAR_COLUMNS)


def weather_features(spark: SparkSession, root: str) -> DataFrame:
    cur = current_history(spark, root)
    names = list(weather.PRODUCTS) + list(weather.POWERS) + list(weather.ROOTS) + ["comfort_index"]
    return weather.weather_features(cur).select("row_id", *names)


def flag_interactions(spark: SparkSession, root: str) -> DataFrame:
    cur = current_history(spark, root)
    return weather.flag_interactions(cur).select(
        "row_id", "holiday_activity", "holiday_weekend", "activity_weekend",
        "holiday_activity_weekend", "holiday_temp", "activity_temp", "weekend_temp")


def shifted_log(spark: SparkSession, root: str) -> DataFrame:
    cur = current_history(spark, root).select("row_id", "n_stores", "precpt")
    return weather.shifted_log(cur, ["n_stores", "precpt"]).select("row_id", "log_n_stores",
                                                                   "log_precpt")


def frequency_encode(spark: SparkSession, root: str) -> DataFrame:
    cur = stored(current_history(spark, root).select("row_id", *KEYS), "current")
    return encoding.frequency_encode(cur, KEYS)


def product_group_stats(spark: SparkSession, root: str) -> DataFrame:
    """Each row's product means of temperature, humidity and stores, the
    product's temperature spread, and the row's deviation from the means."""
    cur = stored(current_history(spark, root).select("row_id", "product_id", "avg_temperature", "avg_humidity", "n_stores"), "current")
    stats = encoding.group_means(cur, "product_id", {
        "product_mean_temp": F.avg("avg_temperature"),
        "product_std_temp": sample_std_or_zero(F.col("avg_temperature")),
        "product_mean_humidity": F.avg("avg_humidity"),
        "product_mean_n_stores": F.avg("n_stores"),
    })
    out = encoding.attach(cur, stats, "product_id")
    return out.select(
        "row_id", "product_mean_temp", "product_std_temp", "product_mean_humidity",
        "product_mean_n_stores",
        (F.col("avg_temperature") - F.col("product_mean_temp")).alias("temp_diff_from_product_mean"),
        (F.col("avg_humidity") - F.col("product_mean_humidity")).alias("humidity_diff_from_product_mean"),
        (F.col("n_stores") - F.col("product_mean_n_stores")).alias("n_stores_diff_from_product_mean"))


def category_group_stats(spark: SparkSession, root: str) -> DataFrame:
    cur = stored(current_history(spark, root).select("row_id", *CATEGORY_LEVELS, "avg_temperature", "n_stores"), "current")
    out = cur
    for lvl in CATEGORY_LEVELS:
        stats = encoding.group_means(cur, lvl, {f"{lvl}_mean_temp": F.avg("avg_temperature"),
                                                f"{lvl}_mean_n_stores": F.avg("n_stores")})
        out = encoding.attach(out, stats, lvl)
    names = [f"{lvl}_{s}" for lvl in CATEGORY_LEVELS for s in ("mean_temp", "mean_n_stores")]
    return out.select("row_id", *names)


def group_pct_rank(spark: SparkSession, root: str) -> DataFrame:
    """Average-tie rank of temperature, humidity and stores within the
    product, divided by the product's non-null count."""
    cur = stored(current_history(spark, root).select("row_id", "product_id", "avg_temperature", "avg_humidity", "n_stores"), "current")
    return average_ranks(cur, "product_id", RANKS).select("row_id", *RANKS.values())


def target_encode(spark: SparkSession, root: str) -> DataFrame:
    """Smoothed target mean and spread of history prices per key, looked up
    for every request row."""
    hist = stored(current_history(spark, root).select(*KEYS, *TARGETS), "current")
    means, tables = encoding.fit_target_encoding(hist, KEYS, TARGETS, 10.0)
    req = requests(spark, root).select("row_id", *KEYS)
    out = encoding.apply_target_encoding(req, KEYS, TARGETS, means, tables)
    names = [f"{k}_target_{s}_{t}" for t in TARGETS for k in KEYS for s in ("mean", "std")]
    return out.select("row_id", *names)


PRODUCT_PROFILE = {"price_p05": ["mean", "std", "min", "max"],
                   "price_p95": ["mean", "std", "min", "max"],
                   "n_stores": ["mean", "std"], "avg_temperature": ["mean", "std"],
                   "avg_humidity": ["mean", "std"], "holiday_flag": ["sum"],
                   "activity_flag": ["sum"]}


def product_profile(spark: SparkSession, root: str) -> DataFrame:
    cur = current_history(spark, root)
    prof = encoding.profile(cur, "product_id", PRODUCT_PROFILE)
    return prof.withColumns({"holiday_flag_sum": F.col("holiday_flag_sum").cast("long"),
                             "activity_flag_sum": F.col("activity_flag_sum").cast("long")})


def category_profile(spark: SparkSession, root: str) -> DataFrame:
    cur = current_history(spark, root)
    return cur.groupBy("first_category_id").agg(F.avg("price_p05").alias("price_p05"),
                                                F.avg("price_p95").alias("price_p95"),
                                                F.avg("n_stores").alias("n_stores"))


# ------------------------------------------------------------ reference SQL

def _flag_sql(cond: str) -> str:
    return f"CAST(CASE WHEN {cond} THEN 1 ELSE 0 END AS INT)"


_CYCLE_SQL = ", ".join(
    f"sin(2 * pi() * {src} / {p}) AS {n}_sin, cos(2 * pi() * {src} / {p}) AS {n}_cos"
    for n, src, p in [("dow", "dow", 7), ("month", "month", 12), ("day", "day_of_month", 31),
                      ("week", "week_of_year", 52), ("quarter", "quarter(dt)", 4)])

CALENDAR_FEATURES_SQL = CURRENT_HISTORY_SQL + f"""
SELECT row_id, CAST(year(dt) AS INT) AS year, CAST(quarter(dt) AS INT) AS quarter,
       CAST(dayofyear(dt) AS INT) AS day_of_year, week_of_year / 52.0 AS week_of_year_norm,
       {_flag_sql("dow >= 5")} AS is_weekend, {_flag_sql("day_of_month <= 7")} AS is_month_start,
       {_flag_sql("day_of_month > 7 AND day_of_month <= 21")} AS is_month_middle,
       {_flag_sql("day_of_month >= 22")} AS is_month_end,
       {_flag_sql("dt = CAST(date_trunc('quarter', dt) AS DATE)")} AS is_quarter_start,
       {_flag_sql("dt + 1 = CAST(date_trunc('quarter', dt + 1) AS DATE)")} AS is_quarter_end,
       {_flag_sql("month IN (3, 4, 5)")} AS is_spring, {_flag_sql("month IN (6, 7, 8)")} AS is_summer,
       {_flag_sql("month IN (9, 10, 11)")} AS is_fall, {_flag_sql("month IN (12, 1, 2)")} AS is_winter,
       {_CYCLE_SQL}
FROM current"""

WEATHER_FEATURES_SQL = CURRENT_HISTORY_SQL + """
SELECT row_id,
  avg_temperature * avg_humidity AS temp_humidity, avg_temperature * avg_wind_level AS temp_wind,
  avg_humidity * avg_wind_level AS humidity_wind, avg_temperature * precpt AS temp_precpt,
  avg_humidity * precpt AS humidity_precpt, avg_wind_level * precpt AS wind_precpt,
  avg_temperature * avg_humidity * avg_wind_level AS temp_humidity_wind,
  avg_temperature * avg_humidity * precpt AS temp_humidity_precpt,
  avg_temperature * avg_temperature AS temp_squared,
  avg_temperature * avg_temperature * avg_temperature AS temp_cubed,
  avg_humidity * avg_humidity AS humidity_squared,
  avg_humidity * avg_humidity * avg_humidity AS humidity_cubed,
  avg_wind_level * avg_wind_level AS wind_squared, precpt * precpt AS precpt_squared,
  n_stores * n_stores AS n_stores_squared,
  sqrt(abs(avg_temperature)) AS temp_sqrt, sqrt(abs(avg_humidity)) AS humidity_sqrt,
  0.4 * (1 - abs(avg_temperature)) + 0.3 * (1 - abs(avg_humidity))
    + 0.2 * (1 - abs(avg_wind_level)) + 0.1 * (1 - abs(precpt)) AS comfort_index
FROM current"""

FLAG_INTERACTIONS_SQL = CURRENT_HISTORY_SQL + f"""
SELECT row_id, holiday_flag * activity_flag AS holiday_activity,
  holiday_flag * {_flag_sql("dow >= 5")} AS holiday_weekend,
  activity_flag * {_flag_sql("dow >= 5")} AS activity_weekend,
  holiday_flag * activity_flag * {_flag_sql("dow >= 5")} AS holiday_activity_weekend,
  holiday_flag * avg_temperature AS holiday_temp, activity_flag * avg_temperature AS activity_temp,
  {_flag_sql("dow >= 5")} * avg_temperature AS weekend_temp
FROM current"""

SHIFTED_LOG_SQL = CURRENT_HISTORY_SQL + """
SELECT row_id, ln(n_stores + abs((SELECT min(n_stores) FROM current)) + 2) AS log_n_stores,
       ln(precpt + abs((SELECT min(precpt) FROM current)) + 2) AS log_precpt
FROM current"""

FREQUENCY_ENCODING_SQL = CURRENT_HISTORY_SQL + "\nSELECT row_id, " + ", ".join(
    f"CASE WHEN {k} IS NULL THEN 0 ELSE count(*) OVER (PARTITION BY {k}) END AS {k}_count, "
    f"CASE WHEN {k} IS NULL THEN 0.0 ELSE count(*) OVER (PARTITION BY {k}) * 1.0 "
    f"/ (SELECT count({k}) FROM current) END AS {k}_freq, "
    f"CASE WHEN {k} IS NULL THEN 0.0 ELSE ln(1 + count(*) OVER (PARTITION BY {k})) END AS {k}_log_count"
    for k in KEYS) + " FROM current"

PRODUCT_GROUP_STATS_SQL = CURRENT_HISTORY_SQL + """
SELECT row_id, product_mean_temp, product_std_temp, product_mean_humidity, product_mean_n_stores,
  avg_temperature - product_mean_temp AS temp_diff_from_product_mean,
  avg_humidity - product_mean_humidity AS humidity_diff_from_product_mean,
  n_stores - product_mean_n_stores AS n_stores_diff_from_product_mean
FROM (SELECT *, avg(avg_temperature) OVER p AS product_mean_temp,
        CASE WHEN count(avg_temperature) OVER p >= 2 THEN stddev_samp(avg_temperature) OVER p
             ELSE 0.0 END AS product_std_temp,
        avg(avg_humidity) OVER p AS product_mean_humidity, avg(n_stores) OVER p AS product_mean_n_stores
      FROM current WINDOW p AS (PARTITION BY product_id))"""

CATEGORY_GROUP_STATS_SQL = CURRENT_HISTORY_SQL + "\nSELECT row_id, " + ", ".join(
    f"CASE WHEN {l} IS NULL THEN NULL ELSE avg(avg_temperature) OVER (PARTITION BY {l}) END "
    f"AS {l}_mean_temp, CASE WHEN {l} IS NULL THEN NULL ELSE avg(n_stores) OVER (PARTITION BY {l}) "
    f"END AS {l}_mean_n_stores" for l in CATEGORY_LEVELS) + " FROM current"

GROUP_PCT_RANK_SQL = CURRENT_HISTORY_SQL + "\nSELECT row_id, " + ", ".join(
    f"CASE WHEN {c} IS NULL THEN NULL ELSE (rank() OVER (PARTITION BY product_id, {c} IS NULL "
    f"ORDER BY {c}) + (count(*) OVER (PARTITION BY product_id, {c}) - 1) / 2.0) "
    f"/ count({c}) OVER (PARTITION BY product_id) END AS {o}"
    for c, o in [("avg_temperature", "temp_rank"), ("avg_humidity", "humidity_rank"),
                 ("n_stores", "n_stores_rank")]) + " FROM current"


def _target_sql() -> str:
    parts = [CURRENT_HISTORY_SQL + ", " + REQUESTS_SQL,
             "g AS (SELECT " + ", ".join(f"avg({t}) AS m_{t}" for t in TARGETS) + " FROM current)"]
    for k in KEYS:
        cols = ", ".join(
            f"count({t}) AS n_{t}, avg({t}) AS g_{t}, "
            f"CASE WHEN count({t}) >= 2 THEN stddev_samp({t}) ELSE 0.0 END AS sd_{t}" for t in TARGETS)
        parts.append(f"e_{k} AS (SELECT {k}, {cols} FROM current WHERE {k} IS NOT NULL GROUP BY {k})")
    sel = []
    for t in TARGETS:
        for k in KEYS:
            lam = f"(1.0 / (1.0 + exp(-(e_{k}.n_{t} - 10.0) / 10.0)))"
            sel.append(f"CASE WHEN coalesce(e_{k}.n_{t}, 0) > 0 THEN (1 - {lam}) * g.m_{t} + {lam} * "
                       f"e_{k}.g_{t} ELSE g.m_{t} END AS {k}_target_mean_{t}")
            sel.append(f"coalesce(e_{k}.sd_{t}, 0.0) AS {k}_target_std_{t}")
    joins = " ".join(f"LEFT JOIN e_{k} ON r.{k} = e_{k}.{k}" for k in KEYS)
    return ",\n".join(parts) + "\nSELECT r.row_id, " + ", ".join(sel) + \
        f" FROM requests r CROSS JOIN g {joins}"


TARGET_ENCODING_SQL = _target_sql()

PRODUCT_PROFILE_SQL = CURRENT_HISTORY_SQL + """
SELECT product_id,
  avg(price_p05) AS price_p05_mean, stddev_samp(price_p05) AS price_p05_std,
  min(price_p05) AS price_p05_min, max(price_p05) AS price_p05_max,
  avg(price_p95) AS price_p95_mean, stddev_samp(price_p95) AS price_p95_std,
  min(price_p95) AS price_p95_min, max(price_p95) AS price_p95_max,
  avg(n_stores) AS n_stores_mean, stddev_samp(n_stores) AS n_stores_std,
  avg(avg_temperature) AS avg_temperature_mean, stddev_samp(avg_temperature) AS avg_temperature_std,
  avg(avg_humidity) AS avg_humidity_mean, stddev_samp(avg_humidity) AS avg_humidity_std,
  CAST(sum(holiday_flag) AS BIGINT) AS holiday_flag_sum,
  CAST(sum(activity_flag) AS BIGINT) AS activity_flag_sum
FROM current GROUP BY product_id"""

CATEGORY_PROFILE_SQL = CURRENT_HISTORY_SQL + """
SELECT first_category_id, avg(price_p05) AS price_p05, avg(price_p95) AS price_p95,
       avg(n_stores) AS n_stores
FROM current GROUP BY first_category_id"""
