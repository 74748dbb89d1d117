"""Logistic regression trained with distributed aggregates.

Every gradient step is one pass over the training rows: the executors compute
sigmoid residuals and their products with each feature slot, every task returns
its sums, and the driver adds them up and updates the weights. The weights travel
with the next pass, so the rows never leave the executors and driver memory does
not depend on the batch size.

The incremental update applied per batch (defaults: 5 steps, learning rate 1,
L2 strength 1e-4, intercept unpenalised):

    r = sigmoid(w . x + b) - y
    w = w - lr * (mean(r * x) + alpha * w)
    b = b - lr * mean(r)

A prediction is 1 when w . x + b > 0.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from typing import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

from lendflow.loans import L2_ALPHA, LEARNING_RATE, STEPS_PER_BATCH


@dataclass(frozen=True)
class LinearModel:
    """Weights, one per feature slot, and an intercept."""

    weights: tuple[float, ...]
    intercept: float = 0.0

    @staticmethod
    def zeros(width: int) -> "LinearModel":
        return LinearModel(tuple(0.0 for _ in range(width)), 0.0)


def margin_column(slots: list[Column], model: LinearModel) -> Column:
    """w . x + b as a column expression."""
    m = F.lit(float(model.intercept))
    for w, x in zip(model.weights, slots):
        if w != 0.0:
            m = m + F.lit(float(w)) * x
    return m


def sigmoid(m: Column) -> Column:
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-m))


def predict(m: Column) -> Column:
    """Class 1 when the margin is positive."""
    return F.when(m > F.lit(0.0), F.lit(1)).otherwise(F.lit(0)).cast("int")


def softplus(z: Column) -> Column:
    """log(1 + exp(z)) without overflow."""
    return F.greatest(z, F.lit(0.0)) + F.log1p(F.exp(-F.abs(z)))


def log_loss(m: Column, y: Column) -> Column:
    """-[y log p + (1 - y) log(1 - p)] with p = sigmoid(m), computed stably."""
    return F.when(y == F.lit(1), softplus(-m)).otherwise(softplus(m))


@dataclass
class GradientStats:
    """Sums over a set of rows for one model: count, right predictions, residual sums."""

    n: int
    correct: int
    sum_r: float
    sum_rx: np.ndarray
    sum_loss: float = 0.0


def _num(x: float) -> str:
    """A double as an exact SQL literal."""
    return f"({float(x)!r}D)"


def margin_sql(slots: list[str], model: LinearModel) -> str:
    """w . x + b as one SQL expression (a single plan-building call, whatever the width)."""
    terms = [_num(model.intercept)] + [f"{_num(w)} * `{s}`" for w, s in zip(model.weights, slots) if w != 0.0]
    return " + ".join(terms)


def gradient_stats(
    rows: DataFrame,
    slots: list[str],
    label: str,
    model: LinearModel,
    group: str | None = None,
    with_loss: bool = False,
    groups: list[int] | None = None,
) -> dict:
    """Per group: n, right predictions, sum(r) and sum(r * x_i), for one model, in one pass without a shuffle.

    Each task sums its rows and returns one row for each of ``groups`` (without
    them, all rows form one group, key None). The weights travel with the
    function, not in the plan, so every step of a training runs the same
    compiled plan.
    """
    weights, intercept, keys, width = np.array(model.weights, dtype=float), float(model.intercept), list(groups) if group else [None], len(slots)

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(keys), width + 4))
        for batch in batches:
            columns = [c.to_numpy(zero_copy_only=False) for c in batch.columns]
            y, x = columns[0], np.column_stack(columns[1 : width + 1]) if width else np.zeros((len(batch), 0))
            m = x @ weights + intercept
            r = 1.0 / (1.0 + np.exp(-np.clip(m, -700.0, 700.0))) - y
            each = np.column_stack([np.ones(len(y)), (m > 0) == (y == 1.0), r, np.logaddexp(0.0, m) - y * m, x * r[:, None]])
            for k, key in enumerate(keys):
                total[k] += each.sum(axis=0) if key is None else each[columns[-1] == key].sum(axis=0)
        yield pa.RecordBatch.from_arrays([pa.array(range(len(keys)), pa.int32()), pa.array(total.tolist(), pa.list_(pa.float64()))], ["k", "total"])

    data = rows.selectExpr(f"CAST(`{label}` AS DOUBLE) AS _y", *[f"CAST(`{s}` AS DOUBLE) AS _x{i}" for i, s in enumerate(slots)], *([f"`{group}` AS _b"] if group else []))
    total = np.zeros((len(keys), width + 4))
    for row in data.mapInArrow(sums, "k int, total array<double>").collect():
        total[row["k"]] += row["total"]
    return {
        key: GradientStats(n=int(t[0]), correct=int(t[1]), sum_r=float(t[2]), sum_rx=t[4:], sum_loss=float(t[3]) if with_loss else 0.0)
        for key, t in zip(keys, total)
        if t[0] > 0
    }


class TrainingRows:
    """Labels and feature slots as numpy blocks that stay on the executors between passes.

    A pass is one small job without SQL planning, so a training may make many. Each task returns one array of sums. Lost
    blocks are built again from the rows.
    """

    def __init__(self, rows: DataFrame, slots: list[str], label: str):
        columns = [f"CAST(`{label}` AS DOUBLE) AS y", *[f"CAST(`{s}` AS DOUBLE) AS x{i}" for i, s in enumerate(slots)]]

        def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                block = np.column_stack([c.to_numpy(zero_copy_only=False) for c in batch.columns])
                yield pa.RecordBatch.from_arrays([pa.array([block.tobytes()], pa.binary())], ["block"])

        self.width = len(slots)
        self.blocks = rows.selectExpr(*columns).mapInArrow(pack, "block binary").rdd.map(lambda r: bytes(r[0])).persist(StorageLevel.MEMORY_AND_DISK)

    def release(self) -> None:
        self.blocks.unpersist()

    def total(self, sums: Callable[[np.ndarray, np.ndarray], np.ndarray], other: "TrainingRows | None" = None) -> tuple[np.ndarray, np.ndarray]:
        """What ``sums`` gives for labels and slots, added up over all blocks; the second array is that of ``other``."""
        width = self.width

        def added(blocks: Iterator[bytes]) -> Iterator[np.ndarray | float]:
            total = 0.0
            for block in blocks:
                data = np.frombuffer(block).reshape(-1, width + 1)
                total = total + sums(data[:, 0], data[:, 1:])
            yield total

        blocks, own = self.blocks, self.blocks.getNumPartitions()
        if other is not None:
            blocks = blocks.context.union([blocks, other.blocks])
        parts = blocks.mapPartitions(added).collect()
        return sum(parts[:own], np.zeros(1)), sum(parts[own:], np.zeros(1))


def _gradient_sums(model: LinearModel) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """Rows, right predictions, and the sums of residuals and of residuals times each slot."""
    weights, intercept = np.array(model.weights, dtype=float), float(model.intercept)

    def sums(y: np.ndarray, x: np.ndarray) -> np.ndarray:
        m = x @ weights + intercept
        r = 1.0 / (1.0 + np.exp(-np.clip(m, -700.0, 700.0))) - y
        return np.concatenate([[len(y), np.count_nonzero((m > 0) == (y == 1.0)), r.sum()], r @ x])

    return sums


def _stats(total: np.ndarray) -> GradientStats | None:
    return GradientStats(n=int(total[0]), correct=int(total[1]), sum_r=float(total[2]), sum_rx=total[3:]) if total[0] > 0 else None


def gradient_step(model: LinearModel, st: GradientStats, lr: float, alpha: float) -> LinearModel:
    """Apply one update from the aggregated sums."""
    w = np.array(model.weights, dtype=float)
    g = st.sum_rx / st.n + alpha * w
    return LinearModel(tuple((w - lr * g).tolist()), model.intercept - lr * st.sum_r / st.n)


@dataclass
class BatchOutcome:
    """Result of updating the model on one batch."""

    batch_id: int
    model_id: int
    rows: int
    correct_before: int
    correct_after: int
    model: LinearModel
    extra: dict = field(default_factory=dict)

    @property
    def accuracy(self) -> float:
        return self.correct_after / self.rows if self.rows else 0.0

    @property
    def accuracy_before(self) -> float:
        return self.correct_before / self.rows if self.rows else 0.0


def train_batches(
    staged: DataFrame,
    batch_col: str,
    slots: list[str],
    label: str,
    model: LinearModel,
    batch_ids: list[int],
    first_model_id: int = 1,
    steps: int = STEPS_PER_BATCH,
    lr: float = LEARNING_RATE,
    alpha: float = L2_ALPHA,
    on_batch: Callable[[BatchOutcome], None] | None = None,
    batch_rows: dict[int, int] | None = None,
    rows_per_partition: int = 2_000_000,
) -> list[BatchOutcome]:
    """Update the model batch by batch, in the given order.

    ``staged`` holds the usable rows of every batch (ideally partitioned by
    ``batch_col`` on storage, so each batch reads only its own files). Each
    batch is cached as blocks while it is worked on and released afterwards, so
    at most two batches are held at once; with ``batch_rows`` known, it is
    coalesced to about ``rows_per_partition`` rows per partition, which keeps
    task overhead low for small batches and parallelism for large ones.
    The accuracy of batch d after its update and the first gradient of batch
    d + 1 use the same weights, so one pass computes both. ``on_batch`` is called in batch order as
    soon as a batch's outcome is final (for example to write metrics and a
    snapshot). Batches without rows are skipped and take no model id.
    """
    outcomes: list[BatchOutcome] = []
    prev: tuple[TrainingRows, BatchOutcome] | None = None
    next_id = first_model_id

    def finish(entry: tuple[TrainingRows, BatchOutcome], total: np.ndarray) -> None:
        rows, out = entry
        out.correct_after = int(total[1])
        rows.release()
        outcomes.append(out)
        if on_batch:
            on_batch(out)

    for d in batch_ids:
        cur = staged.where(F.col(batch_col) == F.lit(int(d)))
        if batch_rows and d in batch_rows:
            cur = cur.coalesce(max(1, -(-batch_rows[d] // rows_per_partition)))
        cur = TrainingRows(cur, slots, label)
        total, last = cur.total(_gradient_sums(model), prev[0] if prev else None)
        if prev is not None:
            finish(prev, last)
            prev = None
        st = _stats(total)
        if st is None:
            cur.release()
            continue
        before = st.correct
        model = gradient_step(model, st, lr, alpha)
        for _ in range(steps - 1):
            model = gradient_step(model, _stats(cur.total(_gradient_sums(model))[0]), lr, alpha)
        prev = (cur, BatchOutcome(int(d), next_id, st.n, before, 0, model))
        next_id += 1
    if prev is not None:
        finish(prev, prev[0].total(_gradient_sums(model))[0])
    return outcomes


def train_steps(
    rows: DataFrame,
    slots: list[str],
    label: str,
    model: LinearModel,
    steps: int,
    lr: float = LEARNING_RATE,
    alpha: float = L2_ALPHA,
) -> tuple[LinearModel, int, int]:
    """Run ``steps`` updates over one set of rows; returns (model, rows, right predictions after).

    Each step is one pass over the cached rows.
    """
    data = TrainingRows(rows, slots, label)
    try:
        for _ in range(steps):
            st = _stats(data.total(_gradient_sums(model))[0])
            if st is None:
                return model, 0, 0
            model = gradient_step(model, st, lr, alpha)
        st = _stats(data.total(_gradient_sums(model))[0])
        return (model, st.n, st.correct) if st else (model, 0, 0)
    finally:
        data.release()


def newton_fit(
    rows: DataFrame,
    slots: list[str],
    label: str,
    penalty: float = 0.00005,
    max_iter: int = 50,
    tol: float = 1e-12,
) -> tuple[LinearModel, float, float, int]:
    """Minimise mean log loss + penalty * |w|^2 (intercept unpenalised) by damped Newton steps.

    Each iteration is one pass that returns the sums of the loss, the gradient
    and the (d + 1) x (d + 1) Hessian; the driver solves the small linear system.
    Returns (model, objective, training accuracy, rows).
    """
    d = len(slots)
    data = TrainingRows(rows, slots, label)

    def evaluate(theta: np.ndarray):
        def sums(y: np.ndarray, x: np.ndarray) -> np.ndarray:
            x = np.column_stack([np.ones(len(y)), x])
            m = x @ theta
            p = 1.0 / (1.0 + np.exp(-np.clip(m, -700.0, 700.0)))
            loss = np.logaddexp(0.0, np.where(y == 1.0, -m, m)).sum()
            hessian = x.T @ (x * (p * (1.0 - p))[:, None])
            return np.concatenate([[len(y), np.count_nonzero((m > 0) == (y == 1.0)), loss], (p - y) @ x, hessian.ravel()])

        total = data.total(sums)[0]
        n = int(total[0])
        if n == 0:
            return 0, 0.0, 0, None, None
        w = theta[1:]
        g, h = total[3 : d + 4] / n, total[d + 4 :].reshape(d + 1, d + 1) / n
        g[1:] += 2 * penalty * w
        h[1:, 1:] += 2 * penalty * np.eye(d)
        return n, float(total[2]) / n + penalty * float(w @ w), int(total[1]), g, h

    try:
        theta = np.zeros(d + 1)
        n, obj, correct, g, h = evaluate(theta)
        if n == 0:
            return LinearModel.zeros(d), float("nan"), float("nan"), 0
        for _ in range(max_iter):
            step = np.linalg.solve(h, g)
            decrement = float(g @ step)
            if decrement / 2 < tol:
                break
            t = 1.0
            while True:
                cand = theta - t * step
                n2, obj2, correct2, g2, h2 = evaluate(cand)
                if obj2 <= obj + 1e-16 or t < 1e-8:
                    break
                t /= 2
            theta, obj, correct, g, h = cand, obj2, correct2, g2, h2
        return LinearModel(tuple(theta[1:].tolist()), float(theta[0])), obj, correct / n, n
    finally:
        data.release()
