"""Product series: numbering and windows that survive a hot series key.

A product's series is its rows ordered by ``dt`` then ``row_id``; offsets
count rows, not days. ``Window.partitionBy(product)`` would send a hot product
(the feed's bulk code holds a tenth of all rows, and a key may hold a third)
to one task, so the series are numbered and windowed in two steps:

1. :func:`number_series` numbers rows within their key with a range-partitioned
   sort. The range partitioner samples the sort keys, so a hot key is spread
   over many partitions in order; per (partition, key) the first id and the row
   count form a small table whose prefix sums give each partition's offset.
2. :func:`block_frame` cuts every series into blocks of ``block_rows`` rows and
   copies the last ``lookback`` rows of each block into the next one ("halo"
   rows). A window over ``(key, block)`` then sees every row a bounded frame
   needs, and its partitions are never larger than a block plus its halo.
   Halo rows are dropped after the window. Unbounded frames (running moments,
   carried values) combine a per-block summary table, prefix-summed over
   blocks, with the running value inside the block.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricebands.session import shuffle_partitions, stored

# Rows per window block; a block and its halo must fit one task comfortably.
BLOCK_ROWS = 100_000


def number_series(df: DataFrame, key: str, order: list[str], seq: str = "seq",
                  partitions: int | None = None, pin: bool = True) -> DataFrame:
    """Adds ``seq``: the 1-based position of each row within ``key`` in ``order``.

    ``key`` plus ``order`` must identify rows uniquely. The sorted frame is
    checkpointed to the session's checkpoint folder before its ids are read
    twice, which pins the ids and cuts the lineage of the sort.
    """
    n = partitions or shuffle_partitions(df.sparkSession)
    cols = [F.col(key)] + [F.col(o) for o in order]
    tagged = (df.repartitionByRange(n, *cols)
                .sortWithinPartitions(*cols)
                .withColumn("_part", F.spark_partition_id())
                .withColumn("_mid", F.monotonically_increasing_id()))
    if pin:
        tagged = tagged.checkpoint(eager=True)
    spans = tagged.groupBy("_part", key).agg(F.min("_mid").alias("_first"),
                                              F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(key).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    spans = spans.withColumn("_before", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    out = tagged.join(spans.select("_part", key, "_first", "_before"), ["_part", key])
    return (out.withColumn(seq, (F.col("_mid") - F.col("_first") + F.col("_before") + 1).cast("long"))
               .drop("_part", "_mid", "_first", "_before"))


def block_frame(numbered: DataFrame, key: str, lookback: int, seq: str = "seq",
                block_rows: int = BLOCK_ROWS) -> tuple[DataFrame, Window]:
    """The numbered rows plus halo rows, and the window over ``(key, block)``.

    Every base row of a block sees at least ``lookback`` preceding rows of its
    series. Callers select their window expressions and keep ``~_halo`` rows.
    """
    if lookback > block_rows:
        raise ValueError("lookback must not exceed block_rows")
    s = F.col(seq) - 1
    base = numbered.withColumn("_block", F.floor(s / F.lit(block_rows)).cast("long")) \
                   .withColumn("_halo", F.lit(False))
    frame = base
    if lookback > 0:
        halo = (base.where(F.pmod(s, F.lit(block_rows)) >= block_rows - lookback)
                    .withColumn("_block", F.col("_block") + 1)
                    .withColumn("_halo", F.lit(True)))
        frame = base.unionByName(halo)
    w = Window.partitionBy(key, "_block").orderBy(seq)
    return frame, w


def block_summary(numbered: DataFrame, key: str, aggs: list[Column], seq: str = "seq",
                  block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Per (key, block) aggregates of base rows, for prefix sums over blocks."""
    s = F.col(seq) - 1
    return (numbered.withColumn("_block", F.floor(s / F.lit(block_rows)).cast("long"))
                    .groupBy(key, "_block").agg(*aggs))


# ---------------------------------------------------------------- features


def rows_frame(w: Window, n: int) -> Window:
    """The row and up to n - 1 rows before it."""
    return w.rowsBetween(1 - n, 0)


def lag_features(w: Window, cols: list[str], offsets: list[int]) -> dict[str, Column]:
    return {f"{c}_lag_{k}": F.lag(F.col(c), k).over(w) for k in offsets for c in cols}


def rolling_moments(w: Window, cols: list[str], sizes: list[int]) -> dict[str, Column]:
    """Mean and sample std over the last n rows; std is 0 below two values."""
    out = {}
    for n in sizes:
        f = rows_frame(w, n)
        for c in cols:
            x = F.col(c)
            out[f"{c}_rolling_mean_{n}"] = F.avg(x).over(f)
            out[f"{c}_rolling_std_{n}"] = F.when(F.count(x).over(f) >= 2,
                                                 F.stddev_samp(x).over(f)).otherwise(F.lit(0.0))
    return out


def rolling_extrema(w: Window, cols: list[str], sizes: list[int]) -> dict[str, Column]:
    out = {}
    for n in sizes:
        f = rows_frame(w, n)
        for c in cols:
            x = F.col(c)
            lo, hi = F.min(x).over(f), F.max(x).over(f)
            out[f"{c}_rolling_min_{n}"] = lo
            out[f"{c}_rolling_max_{n}"] = hi
            out[f"{c}_rolling_range_{n}"] = hi - lo
    return out


def rolling_full(w: Window, cols: list[str], sizes: list[int]) -> dict[str, Column]:
    """Mean and sample std, null unless the frame holds n rows all non-null."""
    out = {}
    for n in sizes:
        f = rows_frame(w, n)
        for c in cols:
            x = F.col(c)
            full = (F.count(F.lit(1)).over(f) == n) & (F.count(x).over(f) == n)
            out[f"{c}_rolling_mean_{n}"] = F.when(full, F.avg(x).over(f))
            out[f"{c}_rolling_std_{n}"] = F.when(full, F.stddev_samp(x).over(f))
    return out


def differences(w: Window, cols: list[str], seq: str = "seq") -> dict[str, Column]:
    """First difference (0 on the first row or a null) and the difference of
    the zero-filled first difference (0 on the first row)."""
    out = {}
    pos = F.col(seq)
    for c in cols:
        x = F.col(c)
        p1, p2 = F.lag(x, 1).over(w), F.lag(x, 2).over(w)
        d1 = F.when(pos >= 2, F.coalesce(x - p1, F.lit(0.0))).otherwise(F.lit(0.0))
        d1_prev = F.when(pos >= 3, F.coalesce(p1 - p2, F.lit(0.0))).otherwise(F.lit(0.0))
        out[f"{c}_diff"] = d1
        out[f"{c}_diff_2"] = F.when(pos >= 2, d1 - d1_prev).otherwise(F.lit(0.0))
    return out


def rolling_slope(w: Window, cols: list[str], size: int = 7, seq: str = "seq",
                  suffix: str | None = None) -> dict[str, Column]:
    """Least-squares slope against position over up to ``size`` rows; 0 for a
    one-row frame or any null in it. The slope ignores a shift of positions,
    so the series position itself serves as the x axis."""
    out = {}
    f = rows_frame(w, size)
    pos = F.col(seq).cast("double")
    rows = F.count(F.lit(1)).over(f)
    for c in cols:
        x = F.col(c)
        ok = (rows >= 2) & (F.count(x).over(f) == rows)
        name = f"{c}_trend_{size}" if suffix is None else f"{c}{suffix}"
        out[name] = F.when(ok, F.regr_slope(x, pos).over(f)).otherwise(F.lit(0.0))
    return out


# ------------------------------------------------------- unbounded frames
#
# A window gives the running values inside a block; what lies before the block
# comes from a table of one row per (key, block), prefix-summed over the blocks.


def _own(c: str) -> Column:
    """The value of ``c`` in the block's own rows; halo rows are counted in the block they come from."""
    return F.when(~F.col("_halo"), F.col(c))


def running_parts(w: Window, cols: list[str]) -> dict[str, Column]:
    """Count, mean, squared deviations, last and previous value of each column since the start of the block."""
    run, before = w.rowsBetween(Window.unboundedPreceding, 0), w.rowsBetween(Window.unboundedPreceding, -1)
    out = {}
    for c in cols:
        x = _own(c)
        out |= {f"_n_{c}": F.count(x).over(run), f"_m_{c}": F.avg(x).over(run),
                f"_q_{c}": F.coalesce(F.var_pop(x).over(run), F.lit(0.0)) * F.count(x).over(run),
                f"_cur_{c}": F.last(F.col(c), ignorenulls=True).over(run),
                f"_prev_{c}": F.last(F.col(c), ignorenulls=True).over(before)}
    return out


def earlier_blocks(numbered: DataFrame, key: str, cols: list[str], seq: str = "seq",
                   block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Count, mean, squared deviations and last value of each column before each block.

    Deviations are taken from the mean of the series' first block, not from zero, so
    that the squares of large values don't cancel out what lies between them.
    """
    aggs = []
    for c in cols:
        x = F.col(c)
        aggs += [F.count(x).alias(f"_bn_{c}"), F.avg(x).alias(f"_bm_{c}"),
                 (F.coalesce(F.var_pop(x), F.lit(0.0)) * F.count(x)).alias(f"_bq_{c}"),
                 F.max_by(x, F.when(x.isNotNull(), F.col(seq))).alias(f"_bl_{c}")]
    series = Window.partitionBy(key).orderBy("_block")
    before, whole = series.rowsBetween(Window.unboundedPreceding, -1), series.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing)
    table = block_summary(numbered, key, aggs, seq, block_rows).withColumns(
        {f"_a_{c}": F.first(f"_bm_{c}", ignorenulls=True).over(whole) for c in cols})
    out = []
    for c in cols:
        pivot, off = F.col(f"_a_{c}"), F.coalesce(F.col(f"_bm_{c}") - F.col(f"_a_{c}"), F.lit(0.0))
        n = F.coalesce(F.sum(f"_bn_{c}").over(before), F.lit(0))
        total = F.sum(F.col(f"_bn_{c}") * off).over(before)
        squares = F.sum(F.col(f"_bq_{c}") + F.col(f"_bn_{c}") * off * off).over(before)
        out += [n.alias(f"_pn_{c}"), F.when(n > 0, pivot + total / n).alias(f"_pm_{c}"),
                F.when(n > 0, F.greatest(F.lit(0.0), squares - total * total / n)).otherwise(0.0).alias(f"_pq_{c}"),
                F.last(f"_bl_{c}", ignorenulls=True).over(before).alias(f"_carry_{c}")]
    return table.select(key, "_block", *out)


def expanding_columns(cols: list[str]) -> dict[str, Column]:
    """Mean and sample std from the start of the series, merged from both parts."""
    out = {}
    for c in cols:
        n_i, m_i, q_i = (F.col(f"_{k}_{c}") for k in "nmq")
        n_p, m_p, q_p = (F.col(f"_p{k}_{c}") for k in "nmq")
        n, delta = n_i + n_p, F.coalesce(m_i - m_p, F.lit(0.0))
        mean = F.when(n_p == 0, m_i).when(n_i == 0, m_p).otherwise(m_p + delta * n_i / n)
        squares = q_i + q_p + F.when(n > 0, delta * delta * n_i * n_p / n).otherwise(0.0)
        out[f"{c}_expanding_mean"] = mean
        out[f"{c}_expanding_std"] = F.when(n >= 2, F.sqrt(squares / (n - 1))).otherwise(F.lit(0.0))
    return out


def change_columns(cols: list[str], seq: str = "seq") -> dict[str, Column]:
    """Relative change of the forward-filled value from the previous row."""
    out, inf = {}, F.lit(float("inf"))
    for c in cols:
        cur, prev = (F.coalesce(F.col(f"_{k}_{c}"), F.col(f"_carry_{c}")) for k in ("cur", "prev"))
        out[f"{c}_pct_change"] = (
            F.when(F.col(seq) == 1, F.lit(0.0))
             .when(cur.isNull() | prev.isNull(), F.lit(0.0))
             .when((prev == 0) & (cur == 0), F.lit(0.0))
             .when((prev == 0) & (cur > 0), inf)
             .when(prev == 0, -inf)
             .otherwise(cur / prev - F.lit(1.0)))
    return out


def _since_start(numbered: DataFrame, key: str, cols: list[str], made: dict[str, Column], seq: str,
                 block_rows: int) -> DataFrame:
    frame, w = block_frame(numbered, key, 0, seq, block_rows)
    return (frame.withColumns(running_parts(w, cols))
            .join(earlier_blocks(numbered, key, cols, seq, block_rows), [key, "_block"], "left").withColumns(made))


def expanding_moments(numbered: DataFrame, key: str, cols: list[str], seq: str = "seq",
                      block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Running mean and sample std of each column from the series start."""
    return _since_start(numbered, key, cols, expanding_columns(cols), seq, block_rows)


def pct_change(numbered: DataFrame, key: str, cols: list[str], seq: str = "seq",
               block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Relative change of the forward-filled value from the previous row.

    Nulls are filled with the last non-null value of the series (leading nulls
    stay). 0 on the first row, when either value is null, and for 0 / 0; a
    nonzero value over 0 gives +-infinity by sign.
    """
    return _since_start(numbered, key, cols, change_columns(cols, seq), seq, block_rows)


def all_series_features(numbered: DataFrame, key: str, cols: list[str], sizes: list[int], slope_size: int = 7,
                        seq: str = "seq", block_rows: int = BLOCK_ROWS) -> DataFrame:
    """``numbered`` with the rolling, running, difference and trend features of each column.

    All of them come from one pass over the series: one shuffle by (key, block) and
    one sort serve every window.
    """
    frame, w = block_frame(numbered, key, max(*sizes, slope_size) - 1, seq, block_rows)
    made = (rolling_moments(w, cols, sizes) | rolling_extrema(w, cols, sizes) | differences(w, cols, seq)
            | rolling_slope(w, cols, slope_size, seq))
    named = [c.alias(n) for n, c in (made | running_parts(w, cols)).items()]
    since_start = expanding_columns(cols) | change_columns(cols, seq)
    return (frame.select("*", *named).where(~F.col("_halo"))
            .join(earlier_blocks(numbered, key, cols, seq, block_rows), [key, "_block"], "left")
            .select(*numbered.columns, *made, *(c.alias(n) for n, c in since_start.items())))


# ------------------------------------------------------------------- ranks


def _running_totals(batches):
    """Adds ``_upto``: the sum of ``_count`` so far within each run of equal (key, measure), over sorted rows."""
    last, total = None, 0
    for batch in batches:
        group = ["_key", "_measure"]
        sums = batch.groupby(group, dropna=False)["_count"].cumsum()
        if len(batch) and (first := tuple(batch.loc[0, group])) == last:
            sums += total * (batch[group] == first).all(axis=1)
        if len(batch):
            last, total = tuple(batch[group].iloc[-1]), int(sums.iloc[-1])
        yield batch.assign(_upto=sums)


def average_ranks(df: DataFrame, key: str, outs: dict[str, str]) -> DataFrame:
    """``df`` with the rank of each column within ``key``, as a share; ``outs`` maps columns to names.

    Non-null values are ranked, ties get the average of their ranks, and ranks are
    divided by the key's non-null count; null stays null. Only distinct values are
    sorted, with their counts, all columns in the same sort.
    """
    values = F.inline(F.array(*(F.struct(F.lit(i).alias("_measure"), F.col(c).cast("double").alias("_value"))
                                for i, c in enumerate(outs))))
    counts = (df.select(F.col(key).alias("_key"), values).where("_value IS NOT NULL")
              .groupBy("_key", "_measure", "_value").agg(F.count("*").alias("_count")))
    order = ["_key", "_measure", "_value"]
    parts = counts.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("_part", F.spark_partition_id())
    schema = T.StructType([*parts.schema, T.StructField("_upto", T.LongType())])
    upto = stored(parts.mapInPandas(_running_totals, schema), "ranks")
    earlier = Window.partitionBy("_key", "_measure").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    spans = (upto.groupBy("_key", "_measure", "_part").agg(F.sum("_count").alias("_sum"))
             .select("_key", "_measure", "_part", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_before"),
                     F.sum("_sum").over(Window.partitionBy("_key", "_measure")).alias("_all")))
    middle = F.col("_before") + F.col("_upto") - (F.col("_count") - 1) / 2
    ranks = upto.join(spans, ["_key", "_measure", "_part"]).select(*order, (middle / F.col("_all")).alias("_rank"))
    for i, (c, out) in enumerate(outs.items()):
        one = ranks.where(F.col("_measure") == i).select(F.col("_key").alias(key), F.col("_value").alias("_v"),
                                                         F.col("_rank").alias(out))
        df = df.withColumn("_v", F.col(c).cast("double")).join(one, [key, "_v"], "left").drop("_v")
    return df
