"""The four price tables and the "current history" every job starts from.

The history feed re-sends rows: exact copies, and corrections of a ``row_id``
with a later ``loaded_at``. The current history keeps, per ``row_id``, the row
with the latest ``loaded_at``. Doubles may carry NaN for a missing value; the
jobs turn NaN into null at once, because Spark aggregates propagate NaN
instead of skipping it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

HISTORY = "price_history"
REQUESTS = "price_requests"
TEMPLATE = "submission_template"
SUBMISSIONS = "interval_submissions"

# Store and weather measures, in the order the jobs report them.
MEASURES = ["n_stores", "precpt", "avg_temperature", "avg_humidity", "avg_wind_level"]
# The series jobs list the measures in this order.
SERIES_MEASURES = ["n_stores", "avg_temperature", "avg_humidity", "precpt", "avg_wind_level"]
WEATHER = ["avg_temperature", "avg_humidity", "avg_wind_level", "precpt"]
KEYS = ["product_id", "first_category_id", "second_category_id", "third_category_id",
        "management_group_id"]
CATEGORY_LEVELS = ["first_category_id", "second_category_id", "third_category_id"]
TARGETS = ["price_p05", "price_p95"]
SERIES_KEY = "product_id"
SERIES_ORDER = ["dt", "row_id"]


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def double_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields
            if isinstance(f.dataType, (T.DoubleType, T.FloatType))]


def nan_to_null(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Replace NaN by null in the given (default: all) floating-point columns."""
    doubles = double_columns(df)
    cols = doubles if cols is None else [c for c in cols if c in doubles]
    if not cols:
        return df
    return df.withColumns({c: F.nanvl(F.col(c), F.lit(None).cast("double")) for c in cols})


def parse_date(df: DataFrame, col: str = "dt") -> DataFrame:
    """Text ``YYYY-MM-DD`` to a date; text that is not a valid date becomes null."""
    if isinstance(df.schema[col].dataType, T.DateType):
        return df
    return df.withColumn(col, F.try_to_date(F.col(col), "yyyy-MM-dd"))


def latest_per_key(df: DataFrame, key: str = "row_id", order: str = "loaded_at") -> DataFrame:
    """One row per ``key``: the row with the greatest ``order``.

    ``row_number() = 1`` lets Spark insert a partial group limit before the
    shuffle, so at most one row per key and map task crosses the network.
    Rows tied on (key, order) are identical copies by the feed's contract, so
    which copy survives does not change any value.
    """
    w = Window.partitionBy(key).orderBy(F.col(order).desc())
    return (df.withColumn("_latest_rank", F.row_number().over(w))
              .where(F.col("_latest_rank") == 1)
              .drop("_latest_rank"))


def current_rows(raw: DataFrame) -> DataFrame:
    """Current history: latest delivery per ``row_id``, NaN as null, ``dt`` a date."""
    return parse_date(nan_to_null(latest_per_key(raw)))


def history_raw(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, HISTORY)


def current_history(spark: SparkSession, root: str) -> DataFrame:
    return current_rows(history_raw(spark, root))


def delivered_history(spark: SparkSession, root: str) -> DataFrame:
    """Every delivered history row, repeats included, with NaN as null."""
    return nan_to_null(history_raw(spark, root))


def requests(spark: SparkSession, root: str) -> DataFrame:
    return parse_date(nan_to_null(read_table(spark, root, REQUESTS)))


def submissions(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, SUBMISSIONS)


def template(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, TEMPLATE)


def labelled_history(spark: SparkSession, root: str) -> DataFrame:
    """Current history rows with both prices present."""
    return current_history(spark, root).where(
        F.col("price_p05").isNotNull() & F.col("price_p95").isNotNull())


def _nan_null_sql(c: str) -> str:
    return f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END AS {c}"


_HISTORY_DOUBLES = ["n_stores", "precpt", "avg_temperature", "avg_humidity", "avg_wind_level",
                    "price_p05", "price_p95"]

# Reference SQL (DuckDB) for the current history: latest delivery per row_id,
# dt as a date, NaN as null. Query SQL elsewhere starts with this CTE.
CURRENT_HISTORY_SQL = (
    "WITH current AS (SELECT * EXCLUDE (_rn) REPLACE (TRY_CAST(dt AS DATE) AS dt, "
    + ", ".join(_nan_null_sql(c) for c in _HISTORY_DOUBLES)
    + ") FROM (SELECT *, row_number() OVER (PARTITION BY row_id ORDER BY loaded_at DESC) AS _rn"
    " FROM price_history) WHERE _rn = 1)"
)

# Reference SQL (DuckDB) for every delivered history row with NaN as null.
DELIVERED_HISTORY_SQL = (
    "WITH delivered AS (SELECT * REPLACE ("
    + ", ".join(_nan_null_sql(c) for c in _HISTORY_DOUBLES)
    + ") FROM price_history)"
)

# Reference SQL (DuckDB) for the request rows with dt as a date and NaN as null.
REQUESTS_SQL = (
    "requests AS (SELECT * REPLACE (TRY_CAST(dt AS DATE) AS dt, "
    + ", ".join(_nan_null_sql(c) for c in _HISTORY_DOUBLES[:5])
    + ") FROM price_requests)"
)
