"""Profiling reports as DataFrames: one aggregate pass per report wherever
possible, reshaped with ``inline`` so a report never collects rows.

Reports over many columns compute all their statistics in one ``agg`` and
unpivot the single result row into one row per column.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricebands.functions.quantiles import exact_quantiles
from pricebands.functions.stats import pearson
from pricebands.operators.series import number_series

NUMERIC = (T.LongType, T.IntegerType, T.ShortType, T.ByteType, T.DoubleType, T.FloatType)


def _present(df: DataFrame, c: str) -> Column:
    x = F.col(c)
    if isinstance(df.schema[c].dataType, (T.DoubleType, T.FloatType)):
        return x.isNotNull() & ~F.isnan(x)
    return x.isNotNull()


def _unpivot_row(agg: DataFrame, fields: list[tuple[str, list[Column]]], schema: str) -> DataFrame:
    """Turns a one-row aggregate into rows: one struct of columns per entry."""
    names = [s.strip().split(" ")[0] for s in schema.split(",")]
    structs = [F.struct(*[v.alias(n) for v, n in zip(vals, names)]) for _, vals in fields]
    return agg.select(F.inline(F.array(*structs)))


def table_info(df: DataFrame) -> DataFrame:
    """Per column: 1-based position, Spark type name, non-missing count (null
    or NaN is missing); and the table's row count on every row."""
    aggs = [F.count(F.lit(1)).alias("_rows")] + [
        F.count_if(_present(df, c)).alias(f"_nn{i}") for i, c in enumerate(df.columns)]
    agg = df.agg(*aggs)
    fields = [(c, [F.lit(c), F.lit(i + 1), F.lit(df.schema[c].dataType.simpleString()),
                   F.col(f"_nn{i}"), F.col("_rows")]) for i, c in enumerate(df.columns)]
    return _unpivot_row(agg, fields, "column_name, position, data_type, non_null, rows") \
        .withColumn("position", F.col("position").cast("int"))


def null_counts(df: DataFrame) -> DataFrame:
    agg = df.agg(*[F.count_if(~_present(df, c)).alias(f"_m{i}") for i, c in enumerate(df.columns)])
    return _unpivot_row(agg, [(c, [F.lit(c), F.col(f"_m{i}")]) for i, c in enumerate(df.columns)],
                        "column_name, missing")


def distinct_counts(df: DataFrame, approximate: bool = False, rsd: float = 0.01) -> DataFrame:
    """Distinct non-null (and non-NaN) values per column. Doubles compare by
    value, so 0.0 and -0.0 are one value; strings by bytes."""
    def val(c):
        x = F.when(_present(df, c), F.col(c))
        if isinstance(df.schema[c].dataType, (T.DoubleType, T.FloatType)):
            x = x + F.lit(0.0)  # folds -0.0 into 0.0
        return x
    if approximate:
        agg = df.agg(*(F.approx_count_distinct(val(c), rsd).alias(f"_d{i}") for i, c in enumerate(df.columns)))
        return _unpivot_row(agg, [(c, [F.lit(c), F.col(f"_d{i}").cast("long")])
                                  for i, c in enumerate(df.columns)], "column_name, estimate")

    def text(c):
        kind = df.schema[c].dataType
        if isinstance(kind, T.TimestampType):  # local times repeat when clocks are put back
            return F.unix_micros(val(c)).cast("string")
        if isinstance(kind, (T.ArrayType, T.StructType)):
            return F.to_json(val(c), {"ignoreNullFields": "false"})
        return val(c).cast("string")

    # A row per value is narrower than one with a place for each column, and so takes less memory to tell values apart.
    values = df.select(F.inline(F.array(*(F.struct(F.lit(i).alias("_column"), text(c).alias("_value"))
                                          for i, c in enumerate(df.columns)))))
    counts = values.where("_value IS NOT NULL").distinct().groupBy("_column").agg(F.count("*").alias("_distinct"))
    names = df.sparkSession.range(len(df.columns)).withColumn("_column", F.col("id").cast("int"))
    return names.join(F.broadcast(counts), "_column", "left").select(
        F.element_at(F.array(*map(F.lit, df.columns)), F.col("_column") + 1).alias("column_name"),
        F.coalesce("_distinct", F.lit(0)).cast("long").alias("distinct"))


def numeric_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, NUMERIC)]


def describe(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Count, mean, sample std (null below two values), min, quartiles and max
    of each numeric column's non-null values; quartiles interpolate linearly."""
    cols = numeric_columns(df) if cols is None else cols
    x = df.select(*[F.when(_present(df, c), F.col(c).cast("double")).alias(c) for c in cols])
    q = exact_quantiles(x, cols, [0.25, 0.5, 0.75])
    aggs = []
    for i, c in enumerate(cols):
        aggs += [F.count(c).alias(f"_n{i}"), F.avg(c).alias(f"_a{i}"),
                 F.stddev_samp(c).alias(f"_s{i}"), F.min(c).alias(f"_lo{i}"),
                 F.max(c).alias(f"_hi{i}")]
    agg = x.agg(*aggs)
    dbl = lambda v: F.lit(v).cast("double")
    fields = [(c, [F.lit(c), F.col(f"_n{i}"), F.col(f"_a{i}"), F.col(f"_s{i}"), F.col(f"_lo{i}"),
                   dbl(q[c][0]), dbl(q[c][1]), dbl(q[c][2]), F.col(f"_hi{i}")])
              for i, c in enumerate(cols)]
    return _unpivot_row(agg, fields, "column_name, count, mean, std, min, q25, q50, q75, max")


def duplicate_rows(df: DataFrame, report: list[str]) -> DataFrame:
    """Groups of rows equal in every column (null equals null, NaN equals NaN)
    with more than one member: the report columns and ``extra`` repeats."""
    g = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_members"))
    return g.where(F.col("_members") > 1).select(*report, (F.col("_members") - 1).alias("extra"))


def histogram(df: DataFrame, cols: list[str], bins: int = 50) -> DataFrame:
    """Counts in equal-width bins between each column's min and max (±0.5 for a
    constant column); bin b holds [lo + b w, lo + (b + 1) w), the last bin also
    the max. Empty bins are listed with 0."""
    spark = df.sparkSession
    mm = df.agg(*[F.min(c).alias(f"lo_{c}") for c in cols] +
                [F.max(c).alias(f"hi_{c}") for c in cols]).first()
    edges = {}
    for c in cols:
        lo, hi = mm[f"lo_{c}"], mm[f"hi_{c}"]
        if lo is None:
            continue
        if lo == hi:
            lo, hi = lo - 0.5, hi + 0.5
        edges[c] = (float(lo), float(hi), (float(hi) - float(lo)) / bins)
    entries = []
    for c, (lo, hi, w) in edges.items():
        x = F.col(c)
        b = F.floor((x - F.lit(lo)) / F.lit(w)).cast("int")
        b = F.when(x < F.lit(lo) + b.cast("double") * F.lit(w), b - 1) \
             .when(x >= F.lit(lo) + (b + 1).cast("double") * F.lit(w), b + 1).otherwise(b)
        b = F.least(F.greatest(b, F.lit(0)), F.lit(bins - 1))
        entries.append(F.when(x.isNotNull(), F.struct(F.lit(c).alias("column_name"), b.alias("bin"))))
    if not entries:
        return spark.createDataFrame([], "column_name string, bin int, bin_lo double, bin_hi double, rows long")
    counts = (df.select(F.explode(F.array(*entries)).alias("e")).where(F.col("e").isNotNull())
                .select("e.*").groupBy("column_name", "bin").agg(F.count(F.lit(1)).alias("rows")))
    grid = [F.struct(F.lit(c).alias("column_name"), F.lit(i).alias("bin"),
                     F.lit(lo + i * w).alias("bin_lo"), F.lit(lo + (i + 1) * w).alias("bin_hi"))
            for c, (lo, hi, w) in edges.items() for i in range(bins)]
    frame = spark.range(1).select(F.inline(F.array(*grid)))
    return (frame.join(counts, ["column_name", "bin"], "left")
                 .select("column_name", "bin", "bin_lo", "bin_hi",
                         F.coalesce(F.col("rows"), F.lit(0)).cast("long").alias("rows")))


def value_counts(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Rows per distinct non-null value of each (default: every string)
    column, ranked most frequent first, ties by value in byte order."""
    if cols is None:
        cols = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    entries = [F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
               for c in cols]
    counts = (df.select(F.explode(F.array(*entries)).alias("e")).select("e.*")
                .where(F.col("value").isNotNull())
                .groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("rows")))
    ranked = number_series(counts.withColumn("_neg", -F.col("rows")), "column_name",
                           ["_neg", "value"], seq="rank")
    return ranked.select("column_name", "value", "rows", F.col("rank").cast("int").alias("rank"))


def box_stats(df: DataFrame, cols: list[str]) -> DataFrame:
    """Quartiles, whiskers at the furthest values within 1.5 IQR of the box,
    and the number of values beyond the whiskers."""
    q = exact_quantiles(df, cols, [0.25, 0.5, 0.75])
    aggs = []
    for i, c in enumerate(cols):
        q1, _, q3 = q[c]
        if q1 is None:
            aggs += [F.lit(None).cast("double").alias(f"_wl{i}"), F.lit(None).cast("double").alias(f"_wh{i}")]
            continue
        iqr = q3 - q1
        x = F.col(c)
        aggs += [F.min(F.when(x >= F.lit(q1 - 1.5 * iqr), x)).alias(f"_wl{i}"),
                 F.max(F.when(x <= F.lit(q3 + 1.5 * iqr), x)).alias(f"_wh{i}")]
    whiskers = df.agg(*aggs).first()
    out = []
    for i, c in enumerate(cols):
        wl, wh = whiskers[f"_wl{i}"], whiskers[f"_wh{i}"]
        x = F.col(c)
        out.append(F.count_if((x < F.lit(wl)) | (x > F.lit(wh))).alias(f"_o{i}")
                   if wl is not None else F.lit(0).cast("long").alias(f"_o{i}"))
    agg = df.agg(*out)
    dbl = lambda v: F.lit(v).cast("double")
    fields = [(c, [F.lit(c), dbl(q[c][0]), dbl(q[c][1]), dbl(q[c][2]),
                   dbl(whiskers[f"_wl{i}"]), dbl(whiskers[f"_wh{i}"]), F.col(f"_o{i}")])
              for i, c in enumerate(cols)]
    return _unpivot_row(agg, fields, "column_name, q1, median, q3, whisker_lo, whisker_hi, outliers")


def tail_counts(df: DataFrame, cols: list[str], lo: float = 0.03, hi: float = 0.97) -> DataFrame:
    """Per column: its lo/hi quantiles and the values strictly outside them."""
    q = exact_quantiles(df, cols, [lo, hi])
    aggs = []
    for i, c in enumerate(cols):
        a, b = q[c]
        x = F.col(c)
        aggs += [F.count_if(x < F.lit(a)).alias(f"_b{i}"), F.count_if(x > F.lit(b)).alias(f"_a{i}")]
    agg = df.agg(*aggs)
    dbl = lambda v: F.lit(v).cast("double")
    fields = [(c, [F.lit(c), dbl(q[c][0]), dbl(q[c][1]), F.col(f"_b{i}"), F.col(f"_a{i}")])
              for i, c in enumerate(cols)]
    return _unpivot_row(agg, fields, "column_name, lo, hi, below, above")


def quantile_table(df: DataFrame, cols: list[str], probs: list[float], names: list[str]) -> DataFrame:
    """One row per column with its exact quantiles as named columns."""
    q = exact_quantiles(df, cols, probs)
    rows = [tuple([c] + [None if v is None else float(v) for v in q[c]]) for c in cols]
    schema = "column_name string, " + ", ".join(f"{n} double" for n in names)
    return df.sparkSession.createDataFrame(rows, schema)


def approx_quantile_long(df: DataFrame, cols: list[str], probs: list[float],
                         accuracy: int = 10_000) -> DataFrame:
    """One bounded-memory pass of ``percentile_approx``: (column, q, value)."""
    agg = df.agg(*[F.percentile_approx(F.col(c).cast("double"),
                                       F.array(*[F.lit(float(p)) for p in probs]),
                                       accuracy).alias(f"_q{i}") for i, c in enumerate(cols)])
    fields = [(c, [F.lit(c), F.lit(float(p)), F.col(f"_q{i}")[j]])
              for i, c in enumerate(cols) for j, p in enumerate(probs)]
    return _unpivot_row(agg, fields, "column_name, q, value")


def correlations(df: DataFrame, pairs: list[tuple[str, str]], names: tuple[str, str]) -> DataFrame:
    """Guarded Pearson correlation of each pair, one aggregate pass."""
    agg = df.agg(*[pearson(F.col(a), F.col(b)).alias(f"_r{i}") for i, (a, b) in enumerate(pairs)])
    fields = [(a, [F.lit(a), F.lit(b), F.col(f"_r{i}")]) for i, (a, b) in enumerate(pairs)]
    return _unpivot_row(agg, fields, f"{names[0]}, {names[1]}, corr")


def _comoment_pieces(cols: list[str], pivots: list[float]):
    """Per partition, for every ordered column pair (a, b) over the rows where
    both are present: n, sum(da), sum(db), sum(da^2), sum(db^2), sum(da db),
    with d = value - pivot. Six k x k blocks, flattened into one array."""
    mu = np.array(pivots, dtype=float)

    def run(batches):
        k = len(cols)
        acc = np.zeros((6, k, k))
        for pdf in batches:
            if pdf.empty:
                continue
            x = pdf[cols].to_numpy(dtype=float)
            m = (~np.isnan(x)).astype(float)
            d = np.where(m > 0, x - mu, 0.0)
            acc[0] += m.T @ m
            acc[1] += d.T @ m
            acc[2] += m.T @ d
            acc[3] += (d * d).T @ m
            acc[4] += m.T @ (d * d)
            acc[5] += d.T @ d
        yield pd.DataFrame({"piece": [acc.ravel()]})
    return run


def correlation_matrix(df: DataFrame, cols: list[str]) -> DataFrame:
    """Pearson correlation of every ordered column pair, diagonal included,
    over the rows where both are present (null when fewer than two such rows
    or either side is constant on them).

    One cheap pass finds each column's mean as a pivot; a second pass reduces
    each partition to pivot-centred co-moment matrices with numpy, and Spark
    sums the 6 k^2 numbers per partition. Centring keeps the sums accurate
    for columns with a large mean and a small spread.
    """
    k = len(cols)
    num = df.select(*[F.col(c).cast("double").alias(c) for c in cols])
    piv = num.agg(*[F.avg(c).alias(c) for c in cols]).first()
    pivots = [0.0 if piv[c] is None else float(piv[c]) for c in cols]
    sums = (num.mapInPandas(_comoment_pieces(cols, pivots), "piece array<double>")
               .select(F.posexplode("piece").alias("pos", "v"))
               .groupBy("pos").agg(F.sum("v").alias("v")))
    cell = F.col("pos") % F.lit(k * k)
    kinds = sums.select((F.col("pos") / F.lit(k * k)).cast("int").alias("kind"),
                        (cell / F.lit(k)).cast("int").alias("a"), (cell % F.lit(k)).alias("b"), "v")
    part = lambda j: F.sum(F.when(F.col("kind") == j, F.col("v")).otherwise(F.lit(0.0)))
    mom = kinds.groupBy("a", "b").agg(*[part(j).alias(f"s{j}") for j in range(6)])
    n, sa, sb, saa, sbb, sab = [F.col(f"s{j}") for j in range(6)]
    sxx = saa - sa * sa / n
    syy = sbb - sb * sb / n
    sxy = sab - sa * sb / n
    # A constant column leaves only rounding noise in its centred sum of squares.
    ok = (n >= 2) & (sxx > F.lit(1e-12) * saa) & (syy > F.lit(1e-12) * sbb) & (sxx > 0) & (syy > 0)
    r = F.greatest(F.lit(-1.0), F.least(F.lit(1.0), sxy / F.sqrt(sxx * syy)))
    names = F.array(*[F.lit(c) for c in cols])
    return mom.select(F.element_at(names, F.col("a") + 1).alias("column_a"),
                      F.element_at(names, F.col("b").cast("int") + 1).alias("column_b"),
                      F.when(ok, r).alias("corr"))


def correlation_ranking(df: DataFrame, features: list[str], targets: list[str]) -> DataFrame:
    """Features by mean absolute correlation with the targets, highest first,
    nulls last, ties by name."""
    corr = correlations(df, [(f, t) for f in features for t in targets], ("feature", "target"))
    score = corr.groupBy("feature").agg(F.avg(F.abs("corr")).alias("score"))
    w = Window.orderBy(F.col("score").desc_nulls_last(), F.col("feature"))
    return score.select("feature", "score", F.row_number().over(w).alias("rank"))


def calendar_counts(df: DataFrame, dt: str = "dt") -> DataFrame:
    """Rows per year, month, weekday (Monday 0) and quarter of a date column."""
    d = F.col(dt)
    parts = [("year", F.year(d)), ("month", F.month(d)), ("weekday", F.weekday(d)),
             ("quarter", F.quarter(d))]
    entries = F.array(*[F.struct(F.lit(p).alias("part"), v.cast("int").alias("value"))
                        for p, v in parts])
    return (df.where(d.isNotNull()).select(F.explode(entries).alias("e")).select("e.*")
              .groupBy("part", "value").agg(F.count(F.lit(1)).alias("rows")))


def month_period_counts(df: DataFrame, day: str = "day_of_month") -> DataFrame:
    d = F.col(day)
    agg = df.agg(F.count(F.lit(1)).alias("_all"), F.count_if(d <= 7).alias("_s"),
                 F.count_if(d >= 22).alias("_e"))
    agg = agg.withColumn("_m", F.col("_all") - F.col("_s") - F.col("_e"))
    fields = [(p, [F.lit(p), F.col(c), F.try_divide(F.lit(100.0) * F.col(c), F.col("_all"))])
              for p, c in [("start", "_s"), ("middle", "_m"), ("end", "_e")]]
    return _unpivot_row(agg, fields, "period, rows, pct")
