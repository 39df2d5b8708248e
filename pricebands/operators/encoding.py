"""Key encoders and group statistics, as aggregates joined back to rows.

Statistics per key are computed with ``groupBy`` (partial aggregation before
the shuffle, so a hot key costs one row per map task) and joined back; AQE
broadcasts the small side at run time or splits a skewed key in a sort-merge
join. A window partitioned by the key would instead put a hot key in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricebands.functions.stats import sample_std_or_zero


def frequency_encode(df: DataFrame, keys: list[str], id_col: str = "row_id") -> DataFrame:
    """Per key: ``K_count`` rows sharing the non-null value, ``K_freq`` that
    count over rows with the key non-null, ``K_log_count`` = ln(1 + count).
    A null key gives 0, 0, 0."""
    out = df.select(id_col, *keys)
    totals = df.agg(*[F.count(F.col(k)).alias(k) for k in keys]).first()
    for k in keys:
        counts = df.where(F.col(k).isNotNull()).groupBy(k).agg(F.count(F.lit(1)).alias(f"{k}_count"))
        out = out.join(counts, [k], "left")
        cnt = F.coalesce(F.col(f"{k}_count"), F.lit(0)).cast("long")
        total = totals[k]
        out = out.withColumns({
            f"{k}_count": cnt,
            f"{k}_freq": (cnt / F.lit(float(total))) if total else F.lit(0.0),
            f"{k}_log_count": F.log1p(cnt.cast("double")),
        })
    return out.drop(*keys)


def group_means(df: DataFrame, key: str, cols: dict[str, Column]) -> DataFrame:
    """Aggregates by key (named columns), for joining back."""
    return df.where(F.col(key).isNotNull()).groupBy(key).agg(*[e.alias(n) for n, e in cols.items()])


def attach(df: DataFrame, stats: DataFrame, key: str) -> DataFrame:
    """Many-to-one left join of a per-key table; unmatched rows get nulls."""
    return df.join(stats, [key], "left")


def fit_target_encoding(train: DataFrame, keys: list[str], targets: list[str],
                        smoothing: float = 10.0) -> tuple[dict[str, float | None], dict[str, DataFrame]]:
    """Global target means and, per key, the smoothed mean and sample std.

    The weight of a group with n non-null targets is L = 1 / (1 + exp(-(n -
    s) / s)); its encoding is (1 - L) * global mean + L * group mean. The std
    is the group's sample std, 0 when n < 2.
    """
    glob = train.agg(*[F.avg(t).alias(t) for t in targets]).first()
    means = {t: glob[t] for t in targets}
    tables = {}
    s = float(smoothing)
    for k in keys:
        aggs = []
        for t in targets:
            aggs += [F.count(F.col(t)).alias(f"_n_{t}"), F.avg(t).alias(f"_g_{t}"),
                     sample_std_or_zero(F.col(t)).alias(f"_sd_{t}")]
        g = train.where(F.col(k).isNotNull()).groupBy(k).agg(*aggs)
        cols = [k]
        for t in targets:
            lam = F.lit(1.0) / (F.lit(1.0) + F.exp(-(F.col(f"_n_{t}") - F.lit(s)) / F.lit(s)))
            m = F.lit(means[t]).cast("double")
            enc = F.when(F.col(f"_n_{t}") > 0, (F.lit(1.0) - lam) * m + lam * F.col(f"_g_{t}")) \
                   .otherwise(m)
            cols += [enc.alias(f"{k}_target_mean_{t}"), F.col(f"_sd_{t}").alias(f"{k}_target_std_{t}")]
        tables[k] = g.select(*cols)
    return means, tables


def apply_target_encoding(df: DataFrame, keys: list[str], targets: list[str],
                          means: dict[str, float | None], tables: dict[str, DataFrame]) -> DataFrame:
    """Looks up each key's encoding; null or unseen keys get the global mean and 0."""
    out = df
    for k in keys:
        out = out.join(tables[k], [k], "left")
        fills = {}
        for t in targets:
            fills[f"{k}_target_mean_{t}"] = F.coalesce(F.col(f"{k}_target_mean_{t}"),
                                                       F.lit(means[t]).cast("double"))
            fills[f"{k}_target_std_{t}"] = F.coalesce(F.col(f"{k}_target_std_{t}"), F.lit(0.0))
        out = out.withColumns(fills)
    return out


def profile(df: DataFrame, key: str, stats: dict[str, list[str]]) -> DataFrame:
    """Per-key statistics named ``<col>_<stat>``; stat in mean, std (sample),
    min, max, sum. Every statistic skips nulls."""
    fn = {"mean": F.avg, "std": F.stddev_samp, "min": F.min, "max": F.max, "sum": F.sum}
    aggs = [fn[s](F.col(c)).alias(f"{c}_{s}") for c, ss in stats.items() for s in ss]
    return df.groupBy(key).agg(*aggs)
