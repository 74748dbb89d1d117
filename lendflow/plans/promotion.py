"""Retraining on older archive days, tested on the newest ones: which model should be in service?"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendflow.functions.timecols import utc_day_number
from lendflow.loans import CATEGORICAL, LABEL, NUMERIC
from lendflow.operators.features import fit_features, fitting_sql, slot_sql
from lendflow.operators.forest import default_probability, fit_forest
from lendflow.operators.linear import newton_fit
from lendflow.operators.versions import quality_on_shared_rows, version_sums
from lendflow.plans.common import archive, restore_snapshot
from lendflow.session import new_run_dir
from lendflow.sources.store import ModelStore, Snapshot

TEST_DAYS = 7


def split_by_day(rows: DataFrame, test_days: int = TEST_DAYS) -> tuple[DataFrame, DataFrame]:
    """Fitting rows with an event time, apart: those of the latest days that have any, and all earlier ones."""
    rows = rows.where(f"event_timestamp IS NOT NULL AND {fitting_sql(CATEGORICAL, NUMERIC, LABEL)}").withColumn("day", utc_day_number(F.col("event_timestamp")))
    latest = rows.select("day").distinct().orderBy(F.desc("day")).limit(test_days).agg(F.min("day")).first()[0]
    if latest is None:
        return rows.limit(0), rows.limit(0)
    return rows.where(F.col("day") < latest).drop("day"), rows.where(F.col("day") >= latest).drop("day")


def retrain(store: ModelStore, rows: DataFrame, current: Snapshot | None, run: str = "retrained", test_days: int = TEST_DAYS) -> DataFrame:
    """Train a new model on the older days of ``rows`` and promote it if it beats ``current`` on the newest ones.

    One row per model: model, rows, accuracy, log_loss, promoted. The model with the lower log loss on the rows that both
    can score wins; a tie keeps the current one. The store changes only if the new model wins: it gets the new version,
    complete, and then the switch that puts it in service. Without a current model the new one wins; without rows to train
    or test on, there is no result and no change.
    """
    spark = rows.sparkSession
    schema = "model string, rows bigint, accuracy double, log_loss double, promoted boolean"
    older, newest = split_by_day(rows, test_days)
    features = fit_features(older, CATEGORICAL, NUMERIC)
    slots = [f"s{i}" for i in range(features.width)]
    model, _, _, n = newton_fit(older.selectExpr(LABEL, *[f"{e} AS {s}" for e, s in zip(slot_sql(features), slots)]), slots, LABEL)
    if n == 0:
        return spark.createDataFrame([], schema)
    last = store.restore(run)
    new = Snapshot(run, last.batch_id + 1 if last else 0, last.model_id + 1 if last else 1, model, features)
    versions = [("current", current)] * (current is not None) + [("new", new)]
    sums = {r["version"]: r for r in version_sums(newest, [v for _, v in versions], quality_on_shared_rows).where("n > 0").collect()}
    if not sums:
        return spark.createDataFrame([], schema)
    losses = [sums[k]["loss"] / sums[k]["n"] for k in range(len(versions))]
    best = losses.index(min(losses))  # the first of equals: the current model
    if versions[best][1] is new:
        store.write_snapshots_many(run, [(new.batch_id, new.model_id, model, features)])
        store.promote(run, new.batch_id)
    return spark.createDataFrame([(name, sums[k]["n"], sums[k]["hits"] / sums[k]["n"], losses[k], k == best) for k, (name, _) in enumerate(versions)], schema)


def retrain_and_promote(spark: SparkSession, data_dir: str, query_id: str | None = None, run_dir: str | None = None) -> DataFrame:
    """Retrain on the archive without its last week, and put the better of the new and the saved model in service."""
    run = run_dir or new_run_dir(spark, "promotion")
    return retrain(ModelStore(spark, f"{run}/store"), archive(spark, data_dir), restore_snapshot(spark, data_dir, query_id))


def challenger_model(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """Default probabilities of the archive's last week from a forest of trees trained on all earlier days.

    The trained pipeline is saved under the run folder as ``challenger`` and scores later records after
    ``PipelineModel.load``. If the earlier days hold only one label, or no rows, their default rate (or one half) is
    everyone's probability.
    """
    run = run_dir or new_run_dir(spark, "challenger")
    older, newest = split_by_day(archive(spark, data_dir))
    keep = ["application_id", "event_timestamp", LABEL]
    rate = older.agg(F.avg(LABEL)).first()[0]
    if rate in (None, 0.0, 1.0):
        return newest.select(*keep, F.lit(0.5 if rate is None else rate).alias("probability"))
    model = fit_forest(older, CATEGORICAL, NUMERIC, LABEL)
    model.write().save(f"{run}/challenger")
    return default_probability(newest, model, keep)
