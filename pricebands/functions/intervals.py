"""Interval expressions: overlap score, repair, finiteness and capping."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EPS = 1e-6
INF = float("inf")


def _c(x) -> Column:
    return F.col(x) if isinstance(x, str) else x


def interval_iou(a, b, c, d, eps: float = EPS) -> Column:
    """IoU of the forecast [a, b] with the observed [c, d].

    All four bounds are widened outward by eps / 2; I = max(0, min(b, d) -
    max(a, c)), U = (b - a + eps) + (d - c + eps) - I, and the score is I / U,
    or 0 when U <= 0. Crossed intervals enter as they are.
    """
    a, b, c, d = _c(a), _c(b), _c(c), _c(d)
    half = F.lit(eps / 2)
    a2, b2, c2, d2 = a - half, b + half, c - half, d + half
    inter = F.greatest(F.lit(0.0), F.least(b2, d2) - F.greatest(a2, c2))
    union = (b2 - a2) + (d2 - c2) - inter
    return F.when(union > 0, inter / union).otherwise(F.lit(0.0))


def repair_lower(lo, hi, eps: float = EPS) -> Column:
    """New lower bound: min(lo, hi - eps); null when either bound is null."""
    lo, hi = _c(lo), _c(hi)
    return F.when(lo.isNull() | hi.isNull(), F.lit(None).cast("double")).otherwise(
        F.least(lo, hi - F.lit(eps)))


def repair_upper(lo, hi, eps: float = EPS) -> Column:
    """New upper bound: max(hi, repaired lower + eps)."""
    lo, hi = _c(lo), _c(hi)
    new_lo = repair_lower(lo, hi, eps)
    return F.when(new_lo.isNull(), F.lit(None).cast("double")).otherwise(
        F.greatest(hi, new_lo + F.lit(eps)))


def is_finite(x) -> Column:
    """True when the value is present, not NaN and not infinite."""
    x = _c(x)
    return (x.isNotNull() & ~F.isnan(x) & (x != F.lit(INF)) & (x != F.lit(-INF)))


def cap_infinite(x, cap: float = 1e10) -> Column:
    """+inf -> cap, -inf -> -cap, NaN -> null; finite values unchanged."""
    x = _c(x)
    return (F.when(F.isnan(x), F.lit(None).cast("double"))
             .when(x == F.lit(INF), F.lit(cap))
             .when(x == F.lit(-INF), F.lit(-cap))
             .otherwise(x))
