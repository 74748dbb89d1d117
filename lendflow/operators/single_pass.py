"""Logistic regression in a single pass, one step per row.

Each task starts from zero weights and takes one step for each of its rows, as long as the rows seen so far leave doubt: it
keeps, with the weights, the precision (inverse covariance) that they have gained, and a step is large in directions
that few rows have spoken for. The tasks' models are then averaged, each weighted by its precision. So a model that
saw no renters has no say on renters, and how rows are spread over tasks matters little.
"""

from __future__ import annotations

from typing import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from lendflow.operators.linear import LinearModel

#: Precision that each task begins with.
START = 1.0


def learn_rows(y: np.ndarray, x: np.ndarray, weights: np.ndarray, spread: np.ndarray) -> np.ndarray:
    """One step per row, in order. `x` has a leading column of ones; `spread`, the covariance, is changed in place."""
    for label, row in zip(y, x):
        p = 1.0 / (1.0 + np.exp(-min(max(row @ weights, -30.0), 30.0)))
        reach = spread @ row
        certain = p * (1.0 - p)
        step = reach / (1.0 + certain * (row @ reach))
        weights = weights + step * (label - p)
        spread -= certain * np.outer(step, reach)
    return weights


def single_pass_fit(rows: DataFrame, slots: list[str], label: str, penalty: float = 0.00005) -> tuple[LinearModel, int]:
    """A model near the minimum of mean log loss + penalty * |w|^2, and the number of rows, from one pass over ``rows``."""
    width = len(slots) + 1

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, spread, n = np.zeros(width), np.eye(width) / START, 0
        for batch in batches:
            y, *columns = (c.to_numpy(zero_copy_only=False) for c in batch.columns)
            weights = learn_rows(y, np.column_stack([np.ones(len(y)), *columns]), weights, spread)
            n += len(y)
        if n:
            precision = np.linalg.inv(spread)
            found = np.concatenate([[n], precision @ weights, (precision - START * np.eye(width)).ravel()])
            yield pa.RecordBatch.from_arrays([pa.array([found.tolist()], pa.list_(pa.float64()))], ["found"])

    data = rows.selectExpr(f"CAST(`{label}` AS DOUBLE) AS y", *[f"CAST(`{s}` AS DOUBLE) AS x{i}" for i, s in enumerate(slots)])
    parts = [np.array(r["found"]) for r in data.mapInArrow(learn, "found array<double>").collect()]
    if not parts:
        return LinearModel.zeros(width - 1), 0
    total = sum(parts)
    n, prior = int(total[0]), np.eye(width) * 2 * penalty * total[0]
    prior[0, 0] = 1e-9  # the intercept is free
    weights = np.linalg.solve(total[width + 1 :].reshape(width, width) + prior, total[1 : width + 1])
    return LinearModel(tuple(weights[1:].tolist()), float(weights[0])), n
