"""Several penalized logistic regressions on the same rows, fitted together by Newton's method.

Each step is one pass over the rows, however many fits there are: every task adds up
the loss, gradient and curvature of all fits over its rows, and Spark adds up the tasks'
sums.  The driver then solves one small system per fit.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _sums(weights: np.ndarray, inputs: Sequence[str], label: str, weight: str):
    """Per task and fit: loss, gradient and curvature at the given weights, as numbered terms."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n = weights.shape[1]
        total = np.zeros((len(weights), 1 + n + n * n))
        for b in batches:
            x = np.column_stack([np.ones(b.num_rows), *(b.column(c).to_numpy(zero_copy_only=False) for c in inputs)])
            y, w = (b.column(c).to_numpy(zero_copy_only=False) for c in (label, weight))
            margin = x @ weights.T
            p = 1 / (1 + np.exp(-margin))
            total[:, 0] += w @ (np.logaddexp(0, margin) - y[:, None] * margin)
            total[:, 1:1 + n] += ((p - y[:, None]) * w[:, None]).T @ x
            for fit, curve in enumerate((p * (1 - p) * w[:, None]).T):
                total[fit, 1 + n:] += (x.T @ (x * curve[:, None])).ravel()
        yield pa.record_batch({"term": np.arange(total.size), "value": total.ravel()})
    return run


def fit_together(rows: DataFrame, inputs: Sequence[str], left_out: dict[str, Sequence[str]], label: str,
                 weight: str, tolerance: float = 1e-10, max_steps: int = 100) -> dict[str, np.ndarray]:
    """Fit one logistic regression per entry of ``left_out``, on all ``inputs`` but those it names.

    Each minimizes ``0.5 * |b|^2 + sum(weight * logloss)`` with a free intercept, which has one
    solution.  Returns the intercept and then one weight per input, 0 for inputs left out.
    ``rows`` should be stored: they are read once per step, about ten times in all.  A step that
    would raise a fit's loss is halved.  A fit that doesn't settle in ``max_steps`` fails.
    """
    rows = rows.select(*[F.col(c).cast("double").alias(c) for c in (*inputs, label, weight)])
    free = np.array([[True, *(c not in names for c in inputs)] for names in left_out.values()])
    fits, n = free.shape
    ridge = np.diag([0.0, *[1.0] * (n - 1)])
    settled, step = np.zeros((fits, n)), np.zeros((fits, n))
    best = np.full(fits, np.inf)
    for _ in range(max_steps):
        tried = settled + step
        # One row per number: a few hundred, whatever the number of tasks.
        sums = (rows.mapInArrow(_sums(tried, inputs, label, weight), "term bigint, value double")
                .groupBy("term").agg(F.sum("value").alias("value")).orderBy("term").toPandas()["value"])
        sums = sums.to_numpy().reshape(fits, -1) if len(sums) else np.zeros((fits, 1 + n + n * n))
        loss = sums[:, 0] + 0.5 * np.einsum("fi,ij,fj->f", tried, ridge, tried)
        for fit, keep in enumerate(free):
            if loss[fit] > best[fit] + 1e-9 * abs(best[fit]):
                step[fit] /= 2
                continue
            best[fit], settled[fit] = loss[fit], tried[fit]
            gradient = sums[fit, 1:1 + n] + ridge @ tried[fit]
            curvature = sums[fit, 1 + n:].reshape(n, n) + ridge
            step[fit] = 0
            step[fit, keep] = -np.linalg.lstsq(curvature[np.ix_(keep, keep)], gradient[keep], rcond=None)[0]
        if np.abs(step).max() < tolerance:
            return dict(zip(left_out, settled + step))
    raise ValueError(f"no solution within {max_steps} steps")
