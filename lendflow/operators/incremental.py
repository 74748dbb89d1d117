"""Batch-by-batch training over a table cut into ordered batches.

The usable rows are encoded once and written partitioned by batch, which cuts
the lineage and lets every later step read only its own batch's files. The
model then moves through the batches in order with ``train_batches``.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendflow.operators.features import FittedFeatures, slot_sql
from lendflow.operators.linear import BatchOutcome, LinearModel, train_batches
from lendflow.loans import L2_ALPHA, LEARNING_RATE, STEPS_PER_BATCH


@dataclass
class BatchCount:
    rows: int
    usable: int


def count_batches(rows: DataFrame, batch_col: str, usable: Column) -> dict[int, BatchCount]:
    """Rows and usable rows per batch, in one aggregate."""
    res = rows.groupBy(batch_col).agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.when(usable, 1).otherwise(0)).alias("u")
    ).collect()
    return {int(r[batch_col]): BatchCount(int(r["n"]), int(r["u"] or 0)) for r in res if r[batch_col] is not None}


def stage_by_batch(rows: DataFrame, batch_col: str, path: str) -> DataFrame:
    """Write rows partitioned by batch and return them re-read from storage.

    Later reads of one batch touch only that batch's files, and the lineage
    back to the source is cut. Rows are rebalanced by batch first, so a batch
    gets few files, and a large batch is split over several tasks.
    """
    spark = rows.sparkSession
    rows = rows.hint("rebalance", batch_col)
    rows.write.partitionBy(batch_col).parquet(path)  # ``path`` must be a new folder
    return spark.read.parquet(path)


def stage_encoded(rows: DataFrame, batch_col: str, label: str, features: FittedFeatures, path: str) -> tuple[DataFrame, list[str]]:
    """Write encoded rows (batch, label, slot columns) partitioned by batch; return them re-read."""
    slots = [f"s{i}" for i in range(features.width)]
    cols = [f"{e} AS {n}" for e, n in zip(slot_sql(features), slots)]
    enc = rows.selectExpr(f"CAST(`{batch_col}` AS BIGINT) AS `{batch_col}`", f"CAST(`{label}` AS INT) AS `{label}`", *cols)
    enc.write.partitionBy(batch_col).parquet(path)  # ``path`` must be a new folder
    spark = rows.sparkSession
    return spark.read.parquet(path), slots


def run_incremental(
    rows: DataFrame,
    batch_col: str,
    label: str,
    features: FittedFeatures,
    usable: Column,
    work_path: str,
    model: LinearModel | None = None,
    first_model_id: int = 1,
    batches: list[int] | None = None,
    on_batch: Callable[[BatchOutcome], None] | None = None,
    steps: int = STEPS_PER_BATCH,
    lr: float = LEARNING_RATE,
    alpha: float = L2_ALPHA,
    staged: bool = False,
) -> list[BatchOutcome]:
    """Train over the batches of ``rows`` in ascending order.

    With ``staged`` the rows are already stored partitioned by batch
    (``stage_by_batch``), so each batch is encoded on the fly from its own
    files; otherwise the encoded usable rows are written partitioned first.

    Every outcome carries ``extra['n_rows']`` (rows of its batch) and
    ``extra['n_dropped']`` (rows that were not usable). Batches without usable
    rows leave the model unchanged and give no outcome.
    """
    counts = count_batches(rows, batch_col, usable)
    order = sorted(b for b, c in counts.items() if c.usable > 0 and (batches is None or b in batches))
    model = model or LinearModel.zeros(features.width)
    if not order:
        return []
    if staged:
        slots = [f"s{i}" for i in range(features.width)]
        enc = rows.where(usable).selectExpr(
            f"`{batch_col}`", f"CAST(`{label}` AS INT) AS `{label}`", *[f"{e} AS {n}" for e, n in zip(slot_sql(features), slots)]
        )
    else:
        enc, slots = stage_encoded(rows.where(usable), batch_col, label, features, work_path)

    def enrich(out: BatchOutcome):
        c = counts[out.batch_id]
        out.extra.update(n_rows=c.rows, n_dropped=c.rows - c.usable)
        if on_batch:
            on_batch(out)

    usable_rows = {b: c.usable for b, c in counts.items()}
    return train_batches(
        enc, batch_col, slots, label, model, order, first_model_id, steps, lr, alpha, enrich, batch_rows=usable_rows
    )


def outcomes_frame(spark: SparkSession, outcomes: list[BatchOutcome], with_model: bool = False, with_before: bool = False) -> DataFrame:
    """Outcomes as a small DataFrame: batch_id, model_id, n_rows, n_dropped, accuracy, ..."""
    schema = "batch_id bigint, model_id bigint, n_rows bigint, n_dropped bigint, accuracy double, rows bigint, accuracy_before double, weights array<double>, intercept double"
    data = [
        (
            o.batch_id,
            o.model_id,
            o.extra.get("n_rows", o.rows),
            o.extra.get("n_dropped", 0),
            o.accuracy,
            o.rows,
            o.accuracy_before,
            list(o.model.weights),
            o.model.intercept,
        )
        for o in outcomes
    ]
    return spark.createDataFrame(data, schema)
