"""Training queries: synthetic applications, backfills, warm starts and full-batch fits."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendflow.functions.scoring import md5_bucket, noise_percentile, rule_score, threshold_label
from lendflow.loans import CATEGORICAL, HOME_OWNERSHIP, LABEL, LOAN_INTENT, NUMERIC, PRIOR_DEFAULT
from lendflow.operators.daily_fit import DailyStatistics
from lendflow.operators.features import FittedFeatures, fit_features, fitting_sql, slot_sql, vocabulary_sql
from lendflow.operators.incremental import outcomes_frame, run_incremental, stage_by_batch
from lendflow.operators.keyed import fit_keyed
from lendflow.operators.linear import LinearModel, gradient_stats, newton_fit, train_steps
from lendflow.operators.single_pass import single_pass_fit
from lendflow.operators.versions import version_sums
from lendflow.functions.timecols import utc_day_number
from lendflow.plans.common import archive, table
from lendflow.session import new_run_dir
from lendflow.sources.store import ModelStore, Snapshot


def _pick(values: list[str], idx) -> F.Column:
    return F.element_at(F.array(*[F.lit(v) for v in values]), (idx + 1).cast("int"))


def derive_applications(orders: DataFrame) -> DataFrame:
    """One deterministic synthetic application per order, with the sender's distributions.

    Every field is a function of the order key through ``md5_bucket``, so the
    result does not depend on partitioning and can be reproduced in SQL.
    """
    k = F.col("o_orderkey")
    income = F.lit(12000) + F.pmod(md5_bucket("income", k), F.lit(60001))
    amount = F.lit(1000) + F.pmod(md5_bucket("amount", k), F.lit(34001))
    rate_steps = F.expr("(pmod(_hr, 200) + 1) div 2")
    apps = orders.select(
        "o_orderkey",
        (F.year("o_orderdate") - F.lit(1995)).cast("int").alias("batch_id"),
        F.date_format("o_orderdate", "yyyy-MM-dd'T'HH:mm:ss").alias("timestamp"),
        F.md5(F.concat(F.lit("id:"), k.cast("string"))).alias("application_id"),
        income.alias("_inc"),
        _pick(HOME_OWNERSHIP, F.pmod(md5_bucket("home", k), F.lit(4))).alias("person_home_ownership"),
        amount.alias("_amt"),
        _pick(LOAN_INTENT, F.pmod(md5_bucket("intent", k), F.lit(6))).alias("loan_intent"),
        md5_bucket("rate", k).alias("_hr"),
        _pick(PRIOR_DEFAULT, F.pmod(md5_bucket("prior", k), F.lit(2))).alias("previous_loan_defaults_on_file"),
        noise_percentile(k).alias("_noise"),
    )
    apps = apps.withColumn("loan_int_rate", (F.lit(100) + rate_steps).cast("double") / F.lit(10.0))
    apps = apps.withColumn(
        "loan_percent_income", F.expr("cast((200 * _amt + _inc) div (2 * _inc) as double)") / F.lit(100.0)
    )
    apps = apps.withColumn("person_income", F.col("_inc").cast("int")).withColumn("loan_amnt", F.col("_amt").cast("int"))
    apps = apps.withColumn("score", rule_score())
    apps = apps.withColumn("label", threshold_label(F.col("score"), F.col("_noise")))
    return apps.drop("_inc", "_amt", "_hr", "_noise")


def synthetic_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    """One synthetic credit application per order, with its score and label."""
    return derive_applications(table(spark, data_dir, "orders")).select(
        "o_orderkey",
        "batch_id",
        "application_id",
        "person_income",
        "person_home_ownership",
        "loan_amnt",
        "loan_intent",
        "loan_int_rate",
        "loan_percent_income",
        "previous_loan_defaults_on_file",
        "score",
        "label",
    )


@dataclass(frozen=True)
class Backfill:
    """What a backfill trained, with its frozen features and the usable rows of every batch."""

    outcomes: list
    features: FittedFeatures | None = None
    usable: DataFrame | None = None


def _frozen_backfill(spark: SparkSession, rows: DataFrame, name: str, renumber: bool = False) -> Backfill:
    """Stage rows by batch, fit features on batch 0 and freeze them, then train batch by batch.

    With ``renumber`` the batch column holds absolute UTC day numbers; batches
    are then numbered from the first staged day, so the source is read once,
    by the staging write.
    """
    work = new_run_dir(spark, name)
    cols = ["batch_id", LABEL, *CATEGORICAL, *NUMERIC]
    staged = stage_by_batch(rows.select(*cols), "batch_id", f"{work}/rows")
    first = 0
    if renumber:
        first = staged.agg(F.min("batch_id")).first()[0]  # partition values only: no data columns are read
        if first is None:
            return Backfill([])
    fit_rows = fitting_sql(CATEGORICAL, NUMERIC, LABEL)
    features = fit_features(staged.where(f"batch_id = {int(first)} AND {fit_rows}"), CATEGORICAL, NUMERIC)
    usable = F.expr(f"{fit_rows} AND {vocabulary_sql(features)}")
    outs = run_incremental(staged, "batch_id", LABEL, features, usable, f"{work}/encoded", staged=True)
    for o in outs:
        o.batch_id -= int(first)
    return Backfill(outs, features, staged.where(usable).withColumn("batch_id", F.col("batch_id") - int(first)))


def orders_yearly_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per order year, the training accuracy of the incrementally updated default model.

    Applications are derived from orders, features are fitted on the first
    year and frozen, and each year updates the model with the default steps.
    """
    apps = derive_applications(table(spark, data_dir, "orders"))
    outs = _frozen_backfill(spark, apps, "orders-yearly").outcomes
    return outcomes_frame(spark, outs).select("batch_id", "model_id", "n_rows", "accuracy")


def _archive_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive rows with an event time, and its UTC day number as batch_id."""
    timed = archive(spark, data_dir).where(F.col("event_timestamp").isNotNull())
    return timed.withColumn("batch_id", utc_day_number(F.col("event_timestamp")))


def archive_backfill_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill from the record archive in daily batches of event time, reporting per-batch accuracy."""
    outs = _frozen_backfill(spark, _archive_days(spark, data_dir), "archive-backfill", renumber=True).outcomes
    return outcomes_frame(spark, outs).select("batch_id", "model_id", "n_rows", "n_dropped", "accuracy")


def holdout_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train through the archive day by day, save a model version per day, and score each version on later days only.

    One row per version and later day with usable rows. All versions are scored in one scan of the staged rows.
    """
    schema = "batch_id bigint, model_id bigint, holdout_batch_id bigint, rows bigint, accuracy double, log_loss double"
    trained = _frozen_backfill(spark, _archive_days(spark, data_dir), "holdout-backtest", renumber=True)
    if not trained.outcomes:
        return spark.createDataFrame([], schema)
    store = ModelStore(spark, f"{new_run_dir(spark, 'holdout-backtest')}/store")
    store.write_snapshots_many("holdout", [(o.batch_id, o.model_id, o.model, trained.features) for o in trained.outcomes])
    versions = [Snapshot.from_row(r) for r in store.snapshots().orderBy("model_id").collect()]
    names = spark.createDataFrame([(j, v.batch_id, v.model_id) for j, v in enumerate(versions)], "version int, batch_id bigint, model_id bigint")
    scored = version_sums(trained.usable, versions, group="batch_id").join(names, "version").where("grp > batch_id AND n > 0")
    return scored.selectExpr("batch_id", "model_id", "grp AS holdout_batch_id", "n AS rows", "hits / n AS accuracy", "loss / n AS log_loss")


def full_batch_logreg(spark: SparkSession, data_dir: str) -> DataFrame:
    """The L2-regularised logistic default model trained to convergence on all usable archive rows.

    Damped Newton steps, each one distributed aggregate of loss, gradient and
    Hessian sums; the objective is strictly convex, so the minimum is unique.
    """
    fit = fitting_sql(CATEGORICAL, NUMERIC, LABEL)
    rows = archive(spark, data_dir).where(fit)
    features = fit_features(rows, CATEGORICAL, NUMERIC)
    slots = [f"s{i}" for i in range(features.width)]
    enc = rows.where(vocabulary_sql(features)).selectExpr("label", *[f"{e} AS {n}" for e, n in zip(slot_sql(features), slots)])
    model, objective, acc, n = newton_fit(enc, slots, LABEL)
    data = [(i, w, objective, acc) for i, w in enumerate(model.weights)] + [(-1, model.intercept, objective, acc)]
    return spark.createDataFrame(data, "slot int, weight double, objective double, train_accuracy double")


def single_pass_training(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """The default model from one step per archive row in a single pass, saved as a complete version.

    One row per weight slot and one with slot -1 for the intercept, each with the rows used and the objective that
    ``full_batch_logreg`` minimises. Without usable rows the result is empty.
    """
    rows = archive(spark, data_dir).where(fitting_sql(CATEGORICAL, NUMERIC, LABEL))
    features = fit_features(rows, CATEGORICAL, NUMERIC)
    slots = [f"s{i}" for i in range(features.width)]
    encoded = rows.selectExpr(LABEL, *[f"{e} AS {n}" for e, n in zip(slot_sql(features), slots)])
    model, n = single_pass_fit(encoded, slots, LABEL)
    if n == 0:
        return spark.createDataFrame([], "slot int, weight double, rows bigint, objective double")
    run = run_dir or new_run_dir(spark, "single-pass")
    ModelStore(spark, f"{run}/store").write_snapshots_many("single-pass", [(0, 1, model, features)])
    loss = gradient_stats(encoded, slots, LABEL, model, with_loss=True)[None].sum_loss
    objective = loss / n + 0.00005 * sum(w * w for w in model.weights)
    data = [(i, w, n, objective) for i, w in enumerate(model.weights)] + [(-1, model.intercept, n, objective)]
    return spark.createDataFrame(data, "slot int, weight double, rows bigint, objective double")


def return_risk_training(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """How likely a line item is to be returned, from its part, supplier and price, with one weight for every key.

    One row per key value, numeric and the intercept: column_name, value, rows, weight, objective. The model is saved
    under the run folder; ``keyed.KeyedModel.load`` reads it to score later rows.
    """
    keys, numerics = ["l_partkey", "l_suppkey"], ["l_quantity", "l_extendedprice", "l_discount", "l_tax"]
    items = table(spark, data_dir, "lineitem").where(fitting_sql(["l_returnflag", *keys], numerics))
    items = items.selectExpr("IF(l_returnflag = 'R', 1, 0) AS returned", *keys, *numerics)
    model = fit_keyed(items, keys, numerics, "returned")
    if model is None:
        return spark.createDataFrame([], "column_name string, value string, rows bigint, weight double, objective double")
    run = run_dir or new_run_dir(spark, "return-risk")
    model.save(f"{run}/model")
    return model.table()


def incremental_feature_fit(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """Vocabularies and scaling moments after each archive day, merged from stored daily statistics."""
    run = run_dir or new_run_dir(spark, "daily-fit")
    rows = _archive_days(spark, data_dir).where(fitting_sql(CATEGORICAL, NUMERIC, LABEL))
    statistics = DailyStatistics(spark, f"{run}/statistics")
    statistics.add(rows.withColumn("batch_id", F.col("batch_id").cast("int")), "batch_id", CATEGORICAL, NUMERIC, "archive")
    return statistics.fits().withColumn("day", F.date_from_unix_date("day"))


def embeddings_one_vs_rest(spark: SparkSession, data_dir: str, c: int = 0, steps: int = 50, dim: int = 64) -> DataFrame:
    """The same logistic update on raw 64-dimensional embeddings, class ``c`` against the rest."""
    emb = table(spark, data_dir, "embeddings").where(
        f"label IS NOT NULL AND size(embedding) = {dim} AND "
        "forall(embedding, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) != float('infinity'))"
    )
    slots = [f"e{i}" for i in range(dim)]
    rows = emb.selectExpr(f"CASE WHEN label = {int(c)} THEN 1 ELSE 0 END AS y", *[f"CAST(embedding[{i}] AS DOUBLE) AS e{i}" for i in range(dim)])
    model, n, correct = train_steps(rows, slots, "y", LinearModel.zeros(dim), steps)
    acc = correct / n if n else None
    data = [(i, w, n, acc) for i, w in enumerate(model.weights)] + [(-1, model.intercept, n, acc)]
    return spark.createDataFrame(data, "slot int, weight double, rows bigint, accuracy double")


def prequential_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test-then-train over the topic's daily batches: accuracy before and after each update."""
    from lendflow.plans.common import decoded_topic

    d = decoded_topic(spark, data_dir).withColumn("batch_id", utc_day_number(F.col("msg_timestamp")))
    outs = _frozen_backfill(spark, d, "prequential", renumber=True).outcomes
    return outcomes_frame(spark, outs).select(
        "batch_id", "model_id", "rows", "accuracy_before", F.col("accuracy").alias("accuracy_after")
    )


def snapshot_warm_start_training(spark: SparkSession, data_dir: str, query_id: str | None = None) -> DataFrame:
    """Continue a saved model version on the archive's daily batches, with its stored features frozen."""
    from lendflow.operators.features import finite_sql
    from lendflow.plans.common import restore_snapshot

    schema = "batch_id bigint, model_id bigint, n_rows bigint, n_dropped bigint, accuracy double, weights array<double>, intercept double"
    snap = restore_snapshot(spark, data_dir, query_id)
    if snap is None:
        return spark.createDataFrame([], schema)
    a = archive(spark, data_dir)
    rows = a.where(F.col("event_timestamp").isNotNull()).withColumn("batch_id", utc_day_number(F.col("event_timestamp")))
    finite = " AND ".join(finite_sql(n) for n, _, _ in snap.features.numerics) or "true"
    usable = F.expr(f"{vocabulary_sql(snap.features)} AND {finite} AND coalesce(label IN (0, 1), false)")
    work = new_run_dir(spark, "warm-start")
    cols = ["batch_id", LABEL, *[n for n, _ in snap.features.categories], *[n for n, _, _ in snap.features.numerics]]
    staged = stage_by_batch(rows.select(*cols), "batch_id", f"{work}/rows")
    first = staged.agg(F.min("batch_id")).first()[0]  # partition values only
    if first is None:
        return spark.createDataFrame([], schema)
    outs = run_incremental(
        staged, "batch_id", LABEL, snap.features, usable, f"{work}/encoded", model=snap.model,
        first_model_id=snap.model_id + 1, staged=True,
    )
    for o in outs:
        o.batch_id -= int(first)
    return outcomes_frame(spark, outs).select("batch_id", "model_id", "n_rows", "n_dropped", "accuracy", "weights", "intercept")
