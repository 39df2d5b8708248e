"""Weights that blend several interval forecasts into the one with the best overlap."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

EPS = 1e-6


def overlap(lower, upper, seen_lower, seen_upper) -> np.ndarray:
    """Intersection over union of intervals that are first widened by ``EPS``."""
    a, b, c, d = lower - EPS / 2, upper + EPS / 2, seen_lower - EPS / 2, seen_upper + EPS / 2
    both = np.maximum(0.0, np.minimum(b, d) - np.maximum(a, c))
    union = (b - a) + (d - c) - both
    return np.where(union > 0, both / np.where(union > 0, union, 1.0), 0.0)


def mean_overlap(rows: DataFrame, models: list[str], targets: list[str], candidates: np.ndarray) -> np.ndarray:
    """Mean overlap under each candidate (bound x model weights), all in one pass over the rows."""
    names = [[f"{m}_{t[-3:]}" for m in models] for t in targets]

    def score(batches):
        total, n = np.zeros(len(candidates)), 0
        for part in batches:
            lower, upper = (part[c].to_numpy(float) @ candidates[:, i].T for i, c in enumerate(names))
            seen = [part[t].to_numpy(float)[:, None] for t in targets]
            total, n = total + overlap(lower, upper, *seen).sum(0), n + len(part)
        yield pd.DataFrame({"at": np.arange(len(total)), "total": total, "n": n})

    sums = (rows.mapInPandas(score, "at int, total double, n long").groupBy("at")
            .agg(F.sum("total") / F.sum("n")).orderBy("at").collect())
    return np.array([r[1] or 0.0 for r in sums])


def search_weights(rows: DataFrame, models: list[str], targets: list[str], start: list[float],
                   smallest_step: float = 0.005) -> tuple[np.ndarray, float]:
    """Weights of each bound's models, each set in [0, 1] with sum 1, and their mean overlap.

    Every pass tries to move a share of weight between any two models of either
    bound, and takes the best move; where none helps, the share is halved.
    """
    weights, share = np.array([start, start], float), 0.32
    best = mean_overlap(rows, models, targets, weights[None])[0]
    while share >= smallest_step:
        moves = []
        for bound in range(2):
            for giver in range(len(models)):
                for taker in range(len(models)):
                    moved = min(share, weights[bound, giver])
                    if giver != taker and moved > 0:
                        moves.append(weights.copy())
                        moves[-1][bound, giver] -= moved
                        moves[-1][bound, taker] += moved
        scores = mean_overlap(rows, models, targets, np.array(moves))
        if scores.max() > best + 1e-9:
            weights, best = moves[int(scores.argmax())], float(scores.max())
        else:
            share /= 2
    return weights, float(best)
