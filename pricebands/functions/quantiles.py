"""Exact and approximate quantiles of whole columns.

Exact quantiles interpolate linearly between order statistics: the
``q``-quantile of ``n`` values sits at 0-based position ``(n - 1) q`` of the
sorted values. The order statistics are found by bracketing, at every size: a
bounded-memory sketch names two values close to the rank on either side, one
pass counts the values below and equal to them, and the rank is either on one
of them or strictly between two counted values. The next round sketches only
what lies between. Values are never sorted or gathered in one task, and a value
that many rows share is settled as soon as it borders a bracket.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SKETCH_ACCURACY = 10_000


def exact_quantiles(df: DataFrame, cols: list[str], probs: list[float],
                    accuracy: int = SKETCH_ACCURACY) -> dict[str, list[float | None]]:
    """Linearly interpolated quantiles of each column's non-null values.

    Returns ``{col: [value per prob]}``; a column without values gives Nones.
    """
    x = df.select(*(F.col(c).cast("double").alias(c) for c in cols)).persist()
    try:
        counts = x.agg(*(F.count(F.col(c)).alias(c) for c in cols)).first()
        ranks = {(c, k): counts[c] for c in cols if counts[c] for p in probs for k in _ranks(p, counts[c])}
        values = order_statistics(x, ranks, accuracy)
    finally:
        x.unpersist()
    out: dict[str, list[float | None]] = {}
    for c in cols:
        out[c] = []
        for p in probs:
            if not counts[c]:
                out[c].append(None)
                continue
            low, high = (values[c, k] for k in _ranks(p, counts[c]))
            fraction = (counts[c] - 1) * p % 1
            out[c].append(low + fraction * (high - low) if fraction > 0 else low)
    return out


def _ranks(p: float, n: int) -> tuple[int, int]:
    k = math.floor((n - 1) * p)
    return k, min(k + 1, n - 1)


def order_statistics(x: DataFrame, ranks: dict[tuple[str, int], int],
                     accuracy: int = SKETCH_ACCURACY) -> dict[tuple[str, int], float]:
    """The value at each (column, 0-based rank) of ``ranks``, which gives the column's non-null count.

    All ranks share the passes. Each round leaves at most about ``4 / accuracy``
    of the values in a bracket, and never its borders, so it always ends.
    """
    # Values strictly between low and high are still open; ``below`` are at or under low.
    brackets = {key: (None, None, 0, n) for key, n in ranks.items()}
    found: dict[tuple[str, int], float] = {}
    while brackets:
        shares: dict[tuple, list[float]] = {}
        for (c, k), (low, high, below, inside) in brackets.items():
            at, width = (k - below + 0.5) / inside, 2.0 / accuracy
            shares.setdefault((c, low, high), []).extend([max(0.0, at - width), min(1.0, at + width)])
        sketches = x.agg(*(F.percentile_approx(F.when(_between(c, low, high), F.col(c)), F.array(*map(F.lit, p)), accuracy)
                           for (c, low, high), p in shares.items())).first()
        pivots = sorted({(c, v) for (c, _, _), row in zip(shares, sketches) for v in row})
        counts = x.agg(*(f for c, v in pivots for f in (F.count_if(F.col(c) < v), F.count_if(F.col(c) == v)))).first()
        at = {pivot: (counts[2 * i], counts[2 * i + 1]) for i, pivot in enumerate(pivots)}
        still = {}
        for (c, k), (low, high, below, inside) in brackets.items():
            end = below + inside
            for v in sorted(v for column, v in pivots if column == c):
                under, equal = at[c, v]
                if under <= k < under + equal:
                    found[c, k] = float(v)
                    break
                if under + equal <= k and under + equal >= below:
                    low, below = v, under + equal
                elif k < under <= end:
                    high, end = v, under
            else:
                still[c, k] = (low, high, below, end - below)
        brackets = still
    return found


def _between(c: str, low: float | None, high: float | None) -> Column:
    inside = F.col(c).isNotNull()
    if low is not None:
        inside &= F.col(c) > low
    return inside if high is None else inside & (F.col(c) < high)


def approx_quantiles(df: DataFrame, cols: list[str], probs: list[float],
                     accuracy: int = 10_000) -> dict[str, list[float | None]]:
    """Bounded-memory quantiles in one pass: each value's rank is within
    ``n / accuracy`` of the requested rank ``q n``."""
    row = df.agg(*[F.percentile_approx(F.col(c).cast("double"),
                                       F.array(*[F.lit(float(p)) for p in probs]),
                                       accuracy).alias(c) for c in cols]).first()
    return {c: (list(row[c]) if row[c] is not None else [None] * len(probs)) for c in cols}
