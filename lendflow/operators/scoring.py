"""Applying a saved model version to records: vectors, margins and predictions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendflow.operators.features import scorable, slot_columns
from lendflow.operators.linear import margin_column, predict, sigmoid
from lendflow.sources.store import Snapshot


def snapshot_margin(snapshot: Snapshot) -> tuple[Column, Column]:
    """(scorable condition, margin) of a snapshot, using its own vocabularies and moments."""
    slots = slot_columns(snapshot.features)
    return scorable(snapshot.features), margin_column(slots, snapshot.model)


def score_records(records: DataFrame, snapshot: Snapshot, keep: list[str] | None = None) -> DataFrame:
    """Rows the snapshot can encode, with margin, probability and prediction.

    A row is scored when each categorical equals one of the snapshot's labels
    exactly and each numeric is present and finite; other rows are absent.
    """
    ok, m = snapshot_margin(snapshot)
    keep = keep if keep is not None else records.columns
    out = records.where(ok).select(*keep, m.alias("margin"))
    return out.withColumn("probability", sigmoid(F.col("margin"))).withColumn("prediction", predict(F.col("margin")))
