"""Queries over saved model versions and metrics: restore, scoring, backtests and store audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lendflow.functions.timecols import utc_date
from lendflow.loans import CATEGORICAL, NUMERIC, RECORD_FIELDS
from lendflow.operators.evaluation import accuracy_by, auc_by, calibration_bins, confusion_by, labelled
from lendflow.operators.features import slot_sql, sql_string, vocabulary_sql, finite_sql
from lendflow.operators.scoring import score_records
from lendflow.operators.versions import changes_to_next, version_sums
from lendflow.plans.common import archive, default_run, restore_snapshot, snapshots, table
from lendflow.session import new_run_dir
from lendflow.sources.store import CommittedStore, Snapshot, candidate_writes, latest_version_per_batch, restore_points

SCORED_SCHEMA = "application_id string, label int, margin double, probability double, prediction int"


def snapshot_restore(spark: SparkSession, data_dir: str, next_batch: int | None = None) -> DataFrame:
    """Per run, the snapshot a restart loads: its latest complete write (below ``next_batch`` if given)."""
    return restore_points(snapshots(spark, data_dir), next_batch)


def _scored_archive(spark: SparkSession, data_dir: str, query_id: str | None, keep: list[str]) -> DataFrame | None:
    snap = restore_snapshot(spark, data_dir, query_id)
    if snap is None:
        return None
    return score_records(archive(spark, data_dir), snap, keep)


def _empty(spark: SparkSession, schema: str) -> DataFrame:
    return spark.createDataFrame([], schema)


def snapshot_scoring(spark: SparkSession, data_dir: str, query_id: str | None = None) -> DataFrame:
    """A saved model version applied to the archive: margin, probability and prediction per scorable row."""
    out = _scored_archive(spark, data_dir, query_id, ["application_id", "label"])
    return out if out is not None else _empty(spark, SCORED_SCHEMA)


def _labelled_scores(spark, data_dir, query_id, extra=()):
    out = _scored_archive(spark, data_dir, query_id, ["application_id", "label", "event_timestamp", *extra])
    return labelled(out) if out is not None else None


def calibration_table(spark: SparkSession, data_dir: str, query_id: str | None = None) -> DataFrame:
    """Predicted probability against observed default rate in ten equal-width bins."""
    s = _labelled_scores(spark, data_dir, query_id)
    if s is None:
        return _empty(spark, "bin int, rows bigint, mean_probability double, default_rate double")
    return calibration_bins(s)


def snapshot_auc_by_day(spark: SparkSession, data_dir: str, query_id: str | None = None) -> DataFrame:
    """ROC AUC of a saved model's margins per UTC event day of the archive."""
    s = _labelled_scores(spark, data_dir, query_id)
    if s is None:
        return _empty(spark, "day date, positives bigint, negatives bigint, auc double")
    s = s.where(F.col("event_timestamp").isNotNull()).withColumn("day", utc_date(F.col("event_timestamp")))
    return auc_by(s, ["day"])


def snapshot_accuracy_by_day(spark: SparkSession, data_dir: str, query_id: str | None = None) -> DataFrame:
    """Confusion counts and accuracy of a saved model per UTC event day of the archive."""
    s = _labelled_scores(spark, data_dir, query_id)
    if s is None:
        return _empty(spark, "day date, tp bigint, fp bigint, tn bigint, fn bigint, accuracy double")
    s = s.where(F.col("event_timestamp").isNotNull()).withColumn("day", utc_date(F.col("event_timestamp")))
    return confusion_by(s, ["day"])


def segment_accuracy(spark: SparkSession, data_dir: str, query_id: str | None = None) -> DataFrame:
    """Accuracy, default rate and predicted rate of a saved model per home-ownership and intent segment."""
    s = _labelled_scores(spark, data_dir, query_id, ["person_home_ownership", "loan_intent"])
    if s is None:
        return _empty(spark, "person_home_ownership string, loan_intent string, rows bigint, accuracy double, default_rate double, predicted_rate double")
    return accuracy_by(s, ["person_home_ownership", "loan_intent"])


def top_risk_applications(spark: SparkSession, data_dir: str, query_id: str | None = None, k: int = 20) -> DataFrame:
    """Per event day, the k applications the saved model rates most likely to default.

    An id scored several times on a day keeps its highest probability (and,
    among equal ones, the largest label), reduced with partial aggregation.
    The per-day rank filter lets Spark cut each partition to its top k before
    the shuffle.
    """
    out = _scored_archive(spark, data_dir, query_id, ["application_id", "label", "event_timestamp"])
    if out is None:
        return _empty(spark, "day date, rank int, application_id string, probability double, label int")
    out = out.where(F.col("application_id").isNotNull() & F.col("event_timestamp").isNotNull())
    best = out.groupBy(utc_date(F.col("event_timestamp")).alias("day"), "application_id").agg(
        F.max(F.struct("probability", "label")).alias("b")
    )
    w = Window.partitionBy("day").orderBy(F.desc("b.probability"), F.asc("application_id"))
    ranked = best.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("day", F.col("rank").cast("int"), "application_id", F.col("b.probability").alias("probability"), F.col("b.label").alias("label"))


def logreg_gradient(spark: SparkSession, data_dir: str, query_id: str | None = None) -> DataFrame:
    """One distributed gradient and loss of the regularised log loss for a saved model over labelled archive rows."""
    from lendflow.operators.linear import gradient_stats

    schema = "slot int, weight double, gradient double, n bigint, loss double"
    snap = restore_snapshot(spark, data_dir, query_id)
    if snap is None:
        return _empty(spark, schema)
    rows = archive(spark, data_dir).where(f"{vocabulary_sql(snap.features)} AND coalesce(label IN (0, 1), false)")
    for name, _, _ in snap.features.numerics:
        rows = rows.where(finite_sql(name))
    slots = [f"s{i}" for i in range(snap.features.width)]
    enc = rows.selectExpr("label", *[f"{e} AS {n}" for e, n in zip(slot_sql(snap.features), slots)])
    st = gradient_stats(enc, slots, "label", snap.model, with_loss=True).get(None)
    if st is None:
        return _empty(spark, schema)
    w = list(snap.model.weights)
    loss = st.sum_loss / st.n + 0.00005 * sum(x * x for x in w)
    data = [(i, w[i], float(st.sum_rx[i] / st.n + 1e-4 * w[i]), st.n, loss) for i in range(len(w))]
    data.append((-1, snap.model.intercept, st.sum_r / st.n, st.n, loss))
    return spark.createDataFrame(data, schema)


def _versions(spark: SparkSession, data_dir: str, query_id: str | None) -> list[Snapshot]:
    snaps = snapshots(spark, data_dir)
    qid = query_id or default_run(snaps)
    rows = latest_version_per_batch(snaps, qid).orderBy("model_id", "batch_id").collect()
    return [Snapshot.from_row(r) for r in rows]


def _quality(rows: DataFrame, versions: list[Snapshot]) -> list[tuple]:
    """(scored rows, accuracy, log loss) of each version on labelled rows, all from one scan."""
    sums = {r["version"]: r for r in version_sums(rows, versions).where("n > 0").collect()}
    found = [sums.get(j) for j in range(len(versions))]
    return [(r["n"], r["hits"] / r["n"], r["loss"] / r["n"]) if r else (0, None, None) for r in found]


def version_backtest(spark: SparkSession, data_dir: str, query_id: str | None = None) -> DataFrame:
    """Every saved version of a run scored on the archive: scored rows, accuracy and log loss."""
    schema = "batch_id bigint, model_id bigint, scored bigint, accuracy double, log_loss double"
    versions = _versions(spark, data_dir, query_id)
    if not versions:
        return _empty(spark, schema)
    found = _quality(labelled(archive(spark, data_dir)), versions)
    return spark.createDataFrame([(v.batch_id, v.model_id, *q) for v, q in zip(versions, found, strict=True)], schema)


def version_disagreement(spark: SparkSession, data_dir: str, query_id: str | None = None) -> DataFrame:
    """For consecutive versions of a run, how many archive rows change predicted class."""
    schema = "model_id bigint, next_model_id bigint, compared bigint, changed bigint, changed_share double"
    versions = _versions(spark, data_dir, query_id)
    if len(versions) < 2:
        return _empty(spark, schema)
    sums = {r["version"]: (r["n"], r["hits"]) for r in version_sums(archive(spark, data_dir), versions, changes_to_next).collect()}
    data = []
    for j, (a, b) in enumerate(zip(versions, versions[1:])):
        n, c = sums.get(j, (0, 0))
        data.append((a.model_id, b.model_id, n, c, (c / n) if n else None))
    return spark.createDataFrame(data, schema)


def score_explanations(spark: SparkSession, data_dir: str, query_id: str | None = None) -> DataFrame:
    """Each scored application's margin split by feature column, and the column that raises its risk most.

    A column's effect is what its slots add to the margin, less the mean of that over all scored rows. A row's margin is
    the mean margin plus its effects.
    """
    columns = [*CATEGORICAL, *NUMERIC]
    snap = restore_snapshot(spark, data_dir, query_id)
    if snap is None:
        return _empty(spark, f"application_id string, margin double, {', '.join(f'{c}_effect double' for c in columns)}, main_reason string")
    terms = {c: ["0.0D"] for c in columns}
    for (name, _), weight, slot in zip(snap.features.slots(), snap.model.weights, slot_sql(snap.features)):
        terms[name].append(f"({float(weight)!r}D) * ({slot})")
    scored = score_records(archive(spark, data_dir), snap, ["application_id", *columns])
    parts = scored.selectExpr("application_id", "margin", *[f"{' + '.join(t)} AS {c}" for c, t in terms.items()])
    means = parts.selectExpr(*[f"coalesce(avg({c}), 0.0D) AS {c}" for c in columns]).first()
    effects = parts.selectExpr("application_id", "margin", *[f"{c} - ({means[c]!r}D) AS {c}_effect" for c in columns])
    largest = "array_max(array(" + ", ".join(f"named_struct('effect', {c}_effect, 'name', '{c}')" for c in columns) + ")).name"
    return effects.selectExpr("*", f"{largest} AS main_reason")


def snapshot_slot_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per feature slot of every complete saved version: column, category and weight."""
    s = candidate_writes(snapshots(spark, data_dir))
    slots = (
        "concat(flatten(transform(coalesce(categories, array()), c -> transform(slice(coalesce(c.labels, array()), 1, "
        "greatest(size(coalesce(c.labels, array())) - 1, 0)), l -> named_struct('column_name', c.name, 'category', l)))), "
        "transform(coalesce(numerics, array()), n -> named_struct('column_name', n.name, 'category', CAST(NULL AS STRING))))"
    )
    s = s.selectExpr("query_id", "batch_id", "written_at", "weights", f"{slots} AS _slots")
    s = s.selectExpr("*", "size(weights) = size(_slots) AS width_ok")
    e = s.selectExpr("query_id", "batch_id", "written_at", "weights", "width_ok", "posexplode(_slots) AS (slot, s)")
    return e.selectExpr(
        "query_id", "batch_id", "written_at", "CAST(slot AS INT) AS slot", "s.column_name AS column_name",
        "s.category AS category", "CASE WHEN slot < size(weights) THEN weights[slot] END AS weight", "width_ok",
    )


def model_weight_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run and version: weight norm and the size of the step from the previous version."""
    v = latest_version_per_batch(snapshots(spark, data_dir))
    v = v.selectExpr("query_id", "model_id", "batch_id", "intercept", "weights", "concat(weights, array(intercept)) AS theta")
    w = Window.partitionBy("query_id").orderBy("model_id", "batch_id")  # one run's versions
    v = v.withColumn("prev", F.lag("theta").over(w))
    return v.selectExpr(
        "query_id", "model_id", "batch_id", "intercept",
        "sqrt(aggregate(weights, 0.0D, (acc, x) -> acc + x * x)) AS weight_norm",
        "CASE WHEN prev IS NOT NULL AND size(prev) = size(theta) THEN "
        "sqrt(aggregate(zip_with(theta, prev, (a, b) -> (a - b) * (a - b)), 0.0D, (acc, x) -> acc + x)) END AS step_norm",
    )


def metrics_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each run's batch metrics reduced to the last record written per batch, with the number of writes."""
    m = table(spark, data_dir, "batch_metrics")
    g = m.groupBy("query_id", "batch_id").agg(
        F.max(F.struct("written_at", "model_id", "accuracy", "n_rows", "n_dropped")).alias("r"),
        F.count(F.lit(1)).cast("bigint").alias("writes"),
    )
    return g.select("query_id", "batch_id", "r.model_id", "r.accuracy", "r.n_rows", "r.n_dropped", "r.written_at", "writes")


def accuracy_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trailing means of each run's per-batch accuracy over its last five recorded batches."""
    h = metrics_history(spark, data_dir)
    w = Window.partitionBy("query_id").orderBy("batch_id").rowsBetween(-4, 0)
    wt = F.col("n_rows") - F.col("n_dropped")
    num = F.sum(F.col("accuracy") * wt).over(w)
    den = F.sum(wt).over(w)
    return h.select(
        "query_id", "batch_id", "accuracy",
        F.avg("accuracy").over(w).alias("trailing_mean"),
        F.when(den != 0, num / den).alias("weighted_mean"),
    )


def snapshot_as_of_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every batch in the metrics history, the snapshot a restart before it would load.

    An as-of lookup without a join: metrics keys and candidate snapshots are
    unioned per run and ordered by batch id (metrics first on equal ids), and
    each metrics row takes the last candidate seen before it.
    """
    m = table(spark, data_dir, "batch_metrics").select("query_id", "batch_id").distinct()
    c = candidate_writes(snapshots(spark, data_dir))
    best = c.groupBy("query_id", "batch_id").agg(F.max(F.struct("written_at", "model_id")).alias("r"))
    cands = best.select("query_id", "batch_id", F.lit(1).alias("kind"), F.struct(F.col("batch_id").alias("b"), F.col("r.model_id").alias("m")).alias("cand"))
    keys = m.select("query_id", "batch_id", F.lit(0).alias("kind"), F.lit(None).cast("struct<b:bigint,m:bigint>").alias("cand"))
    w = Window.partitionBy("query_id").orderBy("batch_id", "kind").rowsBetween(Window.unboundedPreceding, -1)
    u = keys.unionByName(cands).withColumn("prior", F.last("cand", ignorenulls=True).over(w))
    return u.where("kind = 0").select(
        "query_id", "batch_id", F.col("prior.b").alias("restore_batch_id"), F.col("prior.m").alias("restore_model_id")
    )


def snapshot_integrity_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Status of every snapshot write: incomplete, no_weights, bad_width, superseded or ok."""
    s = snapshots(spark, data_dir)
    width = (
        "aggregate(coalesce(categories, array()), 0, (acc, c) -> acc + greatest(size(coalesce(c.labels, array())) - 1, 0)) "
        "+ size(coalesce(numerics, array()))"
    )
    last = F.max("written_at").over(Window.partitionBy("query_id", "batch_id"))
    s = s.withColumn("_last", last)
    status = (
        "CASE WHEN NOT coalesce(complete, false) THEN 'incomplete' WHEN weights IS NULL THEN 'no_weights' "
        f"WHEN size(weights) != {width} THEN 'bad_width' WHEN _last > written_at THEN 'superseded' ELSE 'ok' END"
    )
    return s.selectExpr("query_id", "batch_id", "model_id", "written_at", f"{status} AS status")


def metrics_snapshot_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run and batch: whether metrics and a complete snapshot exist and agree on the model id."""
    m = table(spark, data_dir, "batch_metrics").groupBy("query_id", "batch_id").agg(
        F.max(F.struct("written_at", "model_id")).alias("mr")
    )
    c = candidate_writes(snapshots(spark, data_dir)).groupBy("query_id", "batch_id").agg(
        F.max(F.struct("written_at", "model_id")).alias("sr")
    )
    j = m.join(c, ["query_id", "batch_id"], "full_outer")
    return j.select(
        "query_id", "batch_id",
        F.col("mr").isNotNull().alias("has_metrics"),
        F.col("sr").isNotNull().alias("has_complete_snapshot"),
        F.when(F.col("mr").isNotNull() & F.col("sr").isNotNull(), F.col("mr.model_id") == F.col("sr.model_id")).alias("model_ids_agree"),
    )


def replay_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batches a run wrote more than once, and whether the rewrites changed the recorded results."""
    m = table(spark, data_dir, "batch_metrics")
    g = m.groupBy("query_id", "batch_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("writes"),
        F.min("written_at").alias("first_written_at"),
        F.max("written_at").alias("last_written_at"),
        F.countDistinct(F.struct("model_id", "accuracy", "n_rows", "n_dropped")).alias("_v"),
    )
    return g.where("writes >= 2").select(
        "query_id", "batch_id", "writes", "first_written_at", "last_written_at", (F.col("_v") > 1).alias("changed")
    )


def invalid_category_quarantine(spark: SparkSession, data_dir: str, query_id: str | None = None, output: str | None = None) -> DataFrame:
    """Split the archive by a saved model's vocabularies into valid rows and a quarantine with reasons.

    One write lays both out as partitions (``valid``) of a table; the quarantine is returned.
    """
    snap = restore_snapshot(spark, data_dir, query_id)
    a = archive(spark, data_dir).select(*RECORD_FIELDS)
    reason, bad = "CAST(NULL AS STRING)", "CAST(NULL AS STRING)"
    cases_r, cases_v = [], []
    for name, labels in (snap.features.categories if snap else ()):
        ok = f"coalesce(`{name}` IN ({', '.join(sql_string(x) for x in labels)}), false)" if labels else "false"
        cases_r.append(f"WHEN NOT {ok} THEN {sql_string(name)}")
        cases_v.append(f"WHEN NOT {ok} THEN `{name}`")
    if cases_r:
        reason = "CASE " + " ".join(cases_r) + " END"
        bad = "CASE " + " ".join(cases_v) + " END"
    tagged = a.selectExpr("*", f"{reason} AS reason", f"{bad} AS bad_value")
    tagged = tagged.withColumn("valid", F.col("reason").isNull())
    path = output or f"{new_run_dir(spark, 'category-quarantine')}/rows"
    tagged.write.partitionBy("valid").parquet(path)
    return spark.read.schema(tagged.schema).parquet(path).where("NOT valid").drop("valid")


def champion_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank every run's restore point by its log loss on the labelled archive rows it can score.

    All restore points are scored in one pass over the archive. Ranking is by log loss
    ascending, then accuracy descending, then run id; runs whose model scores
    no row are ranked last.
    """
    schema = "rank int, query_id string, batch_id bigint, model_id bigint, scored bigint, accuracy double, log_loss double"
    points = [Snapshot.from_row(r) for r in restore_points(snapshots(spark, data_dir)).orderBy("query_id").collect()]
    if not points:
        return _empty(spark, schema)
    found = _quality(labelled(archive(spark, data_dir)), points)
    stats = [(v.query_id, v.batch_id, v.model_id, *q) for v, q in zip(points, found, strict=True)]
    stats.sort(key=lambda s: (s[5] is None, s[5] if s[5] is not None else 0.0, -(s[4] or 0.0), s[0]))
    return spark.createDataFrame([(i + 1, *s) for i, s in enumerate(stats)], schema)


def feature_drift_by_day(spark: SparkSession, data_dir: str, query_id: str | None = None) -> DataFrame:
    """Per UTC event day of the topic, how far each feature has moved from a saved model's frozen fit.

    Numerics: rows with a finite value, their mean, and the shift of that mean
    in units of the fitted deviation ((mean - fit mean) / fit std; NULL when
    the fitted std is 0 or NULL). Categoricals: rows with a value and the share
    of them outside the fitted vocabulary, which would be dropped by scoring.
    """
    from lendflow.plans.common import decoded_topic

    schema = "day date, column_name string, rows bigint, mean double, mean_shift double, out_of_vocabulary_share double"
    snap = restore_snapshot(spark, data_dir, query_id)
    if snap is None:
        return _empty(spark, schema)
    d = decoded_topic(spark, data_dir).where(F.col("event_timestamp").isNotNull()).withColumn("day", utc_date(F.col("event_timestamp")))
    aggs, parts = [], []
    for i, (name, mean, std) in enumerate(snap.features.numerics):
        x = f"CASE WHEN {finite_sql(name)} THEN CAST(`{name}` AS DOUBLE) END"
        aggs += [f"count({x}) AS n{i}", f"avg({x}) AS m{i}"]
        shift = f"(m{i} - ({float(mean)!r}D)) / ({float(std)!r}D)" if std not in (None, 0.0) and mean is not None else "CAST(NULL AS DOUBLE)"
        parts.append(f"{sql_string(name)}, n{i}, m{i}, {shift}, CAST(NULL AS DOUBLE)")
    for j, (name, labels) in enumerate(snap.features.categories):
        inside = f"`{name}` IN ({', '.join(sql_string(x) for x in labels)})" if labels else "false"
        aggs += [f"count(`{name}`) AS cn{j}", f"sum(CASE WHEN `{name}` IS NOT NULL AND NOT ({inside}) THEN 1 ELSE 0 END) AS co{j}"]
        parts.append(f"{sql_string(name)}, cn{j}, CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE), CASE WHEN cn{j} > 0 THEN co{j} / cn{j} END")
    per_day = d.groupBy("day").agg(*[F.expr(a) for a in aggs])
    return per_day.selectExpr(
        "day", f"stack({len(parts)}, {', '.join(parts)}) AS (column_name, rows, mean, mean_shift, out_of_vocabulary_share)"
    ).selectExpr("day", "column_name", "CAST(rows AS BIGINT) AS rows", "mean", "mean_shift", "out_of_vocabulary_share")


def model_store_repair(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """One matching pair of metrics and model for each batch of every run, published at once; other writes are set aside."""
    store = CommittedStore(spark, f"{run_dir or new_run_dir(spark, 'store-repair')}/committed")
    store.publish(snapshots(spark, data_dir), table(spark, data_dir, "batch_metrics"))
    return store.pairs().select(
        "query_id", "batch_id", "model_id", "accuracy", "n_rows", "n_dropped", "metrics_written_at", "weights", "intercept", "snapshot_written_at"
    )
