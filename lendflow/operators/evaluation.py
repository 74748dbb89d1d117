"""Classifier evaluation as grouped aggregates: accuracy, confusion, log loss, AUC, calibration."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lendflow.operators.linear import log_loss


def labelled(df: DataFrame, label: str = "label") -> DataFrame:
    """Rows whose label is 0 or 1."""
    return df.where(F.coalesce(F.col(label).isin(0, 1), F.lit(False)))


def confusion_by(scored: DataFrame, group: list[str], label: str = "label", pred: str = "prediction") -> DataFrame:
    """tp, fp, tn, fn and accuracy per group (positive means prediction 1)."""
    y, p = F.col(label), F.col(pred)

    def cnt(c):
        return F.sum(F.when(c, 1).otherwise(0)).cast("bigint")

    agg = scored.groupBy(*group).agg(
        cnt((p == 1) & (y == 1)).alias("tp"),
        cnt((p == 1) & (y == 0)).alias("fp"),
        cnt((p == 0) & (y == 0)).alias("tn"),
        cnt((p == 0) & (y == 1)).alias("fn"),
    )
    return agg.withColumn("accuracy", (F.col("tp") + F.col("tn")) / (F.col("tp") + F.col("fp") + F.col("tn") + F.col("fn")))


def accuracy_by(scored: DataFrame, group: list[str], label: str = "label", pred: str = "prediction") -> DataFrame:
    """rows, accuracy, default_rate (mean label) and predicted_rate per group."""
    y, p = F.col(label), F.col(pred)
    return scored.groupBy(*group).agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.avg(F.when(p == y, 1.0).otherwise(0.0)).alias("accuracy"),
        F.avg(y.cast("double")).alias("default_rate"),
        F.avg(p.cast("double")).alias("predicted_rate"),
    )


def mean_log_loss(margin: str = "margin", label: str = "label"):
    """Aggregate expression: mean log loss of sigmoid(margin) against the label."""
    return F.avg(log_loss(F.col(margin), F.col(label)))


#: Slices of the probability scale in which scores are ranked apart.
AUC_SLICES = 4096


def auc_by(scored: DataFrame, group: list[str], label: str = "label", score: str = "margin") -> DataFrame:
    """Area under the ROC curve per group, ties counting one half, without gathering a group into one task.

    AUC = sum over distinct scores of pos * (negatives below + tied negatives / 2), divided by P * N.
    Rows are reduced to one row per (group, score) with positive and negative
    counts. A fixed, rising function of the score deals them into ``AUC_SLICES``
    slices. Running negative counts are computed within each (group, slice),
    and the negatives of lower slices are added from a table of slice totals.
    """
    y = F.col(label)
    share = 1 / (1 + F.exp(-F.col(score)))
    cut = F.when(F.isnan(score), F.lit(AUC_SLICES)).otherwise(F.floor(share * AUC_SLICES)).cast("int")  # NaN sorts last
    per_score = scored.groupBy(*group, score).agg(
        F.sum(F.when(y == 1, 1).otherwise(0)).cast("bigint").alias("_pos"),
        F.sum(F.when(y == 0, 1).otherwise(0)).cast("bigint").alias("_neg"),
    ).withColumn("_slice", cut)
    totals = scored.select(*group, cut.alias("_slice"), F.when(y == 0, 1).otherwise(0).alias("_n")).groupBy(*group, "_slice").agg(F.sum("_n").alias("_slice_neg"))
    before = Window.partitionBy(*group).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*group, "_slice", F.coalesce(F.sum("_slice_neg").over(before), F.lit(0)).alias("_offset"))
    w = Window.partitionBy(*group, "_slice").orderBy(score).rowsBetween(Window.unboundedPreceding, -1)
    local = per_score.withColumn("_below", F.coalesce(F.sum("_neg").over(w), F.lit(0)))
    ranked = local.join(offsets, [*group, "_slice"]).withColumn("_below", F.col("_below") + F.col("_offset"))
    agg = ranked.groupBy(*group).agg(
        F.sum("_pos").cast("bigint").alias("positives"),
        F.sum("_neg").cast("bigint").alias("negatives"),
        F.sum(F.col("_pos") * (F.col("_below") + F.col("_neg") / 2.0)).alias("_u"),
    )
    auc = F.when((F.col("positives") > 0) & (F.col("negatives") > 0), F.col("_u") / (F.col("positives") * F.col("negatives")))
    return agg.select(*group, "positives", "negatives", auc.alias("auc"))


def calibration_bins(scored: DataFrame, bins: int = 10, label: str = "label", prob: str = "probability") -> DataFrame:
    """Equal-width probability bins: rows, mean probability and observed default rate."""
    b = F.least(F.floor(F.col(prob) * bins), F.lit(bins - 1)).cast("int")
    return (
        scored.withColumn("bin", b)
        .groupBy("bin")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("rows"),
            F.avg(prob).alias("mean_probability"),
            F.avg(F.col(label).cast("double")).alias("default_rate"),
        )
    )
