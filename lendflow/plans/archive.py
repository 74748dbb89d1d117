"""Reports over the record archive: audits, scorecard analyses, deduplication and publishing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lendflow.functions.decode import encode_keyed_json
from lendflow.functions.scoring import exact_ratio_cents, noise_percentile, rule_score, rules_fired, scorecard_rules
from lendflow.loans import CATEGORICAL, NUMERIC, RECORD_FIELDS, SENDER_RANGES
from lendflow.operators.features import finite_sql, sql_string
from lendflow.plans.common import archive
from lendflow.session import new_run_dir
from lendflow.sources.topic import TopicSink, publish

LABELLED = "coalesce(label IN (0, 1), false)"


def training_row_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per first reason training must drop them (or 'usable'), with shares."""
    a = archive(spark, data_dir)
    null_cat = " OR ".join(f"`{c}` IS NULL" for c in CATEGORICAL)
    null_num = " OR ".join(f"`{c}` IS NULL" for c in NUMERIC)
    bad_num = " OR ".join(f"NOT {finite_sql(c)}" for c in NUMERIC)
    reason = (
        f"CASE WHEN {null_cat} THEN 'null_category' WHEN {null_num} THEN 'null_numeric' "
        f"WHEN {bad_num} THEN 'bad_numeric' WHEN NOT {LABELLED} THEN 'bad_label' ELSE 'usable' END"
    )
    counts = a.selectExpr(f"{reason} AS reason").groupBy("reason").agg(F.expr("count(1) AS rows"))
    total = F.sum("rows").over(Window.partitionBy())  # at most five groups
    return counts.select("reason", F.col("rows").cast("bigint"), (F.col("rows") / total).alias("share"))


def value_range_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per numeric column: non-null and NaN counts, values outside the sender's range, min and max."""
    a = archive(spark, data_dir)
    aggs, parts = [], []
    for i, c in enumerate(NUMERIC):
        lo, hi = SENDER_RANGES[c]
        x = f"CAST(`{c}` AS DOUBLE)"
        ok = f"(`{c}` IS NOT NULL AND NOT isnan({x}))"
        aggs += [
            f"count(`{c}`) AS nn{i}",
            f"sum(CASE WHEN `{c}` IS NOT NULL AND isnan({x}) THEN 1 ELSE 0 END) AS nan{i}",
            f"sum(CASE WHEN {ok} AND {x} < {lo!r}D THEN 1 ELSE 0 END) AS lo{i}",
            f"sum(CASE WHEN {ok} AND {x} > {hi!r}D THEN 1 ELSE 0 END) AS hi{i}",
            f"min(CASE WHEN {ok} THEN {x} END) AS mn{i}",
            f"max(CASE WHEN {ok} THEN {x} END) AS mx{i}",
        ]
        parts.append(
            f"{sql_string(c)}, CAST(nn{i} AS BIGINT), CAST(coalesce(nan{i}, 0) AS BIGINT), "
            f"CAST(coalesce(lo{i}, 0) AS BIGINT), CAST(coalesce(hi{i}, 0) AS BIGINT), mn{i}, mx{i}"
        )
    return a.selectExpr(*aggs).selectExpr(
        f"stack({len(NUMERIC)}, {', '.join(parts)}) AS (column_name, non_null, nan, below, above, min_value, max_value)"
    )


def ratio_consistency_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records whose stated loan-to-income ratio cannot be a two-decimal rounding of amount / income."""
    a = archive(spark, data_dir).where(
        "person_income IS NOT NULL AND person_income != 0 AND loan_amnt IS NOT NULL AND loan_percent_income IS NOT NULL"
    )
    bad = F.expr(
        "isnan(loan_percent_income) OR abs(loan_percent_income - CAST(loan_amnt AS DOUBLE) / CAST(person_income AS DOUBLE)) > 0.005D + 1e-9D"
    )
    return a.where(bad).select(
        "application_id",
        "person_income",
        "loan_amnt",
        "loan_percent_income",
        exact_ratio_cents(F.col("loan_amnt"), F.col("person_income")).alias("expected"),
    )


def rule_score_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scorecard points and number of rules fired for every archived application."""
    a = archive(spark, data_dir)
    return a.select("application_id", rule_score().alias("score"), rules_fired().alias("rules_fired"))


def scorecard_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sender's labelling rule applied to archived applications, compared with stored labels."""
    a = archive(spark, data_dir).select(
        "application_id", "label", rule_score().alias("score"), noise_percentile(F.col("application_id")).alias("_noise")
    )
    new = F.when(F.col("score") > 60, F.lit(1)).when(F.col("_noise") < 15, F.lit(1)).otherwise(F.lit(0)).cast("int")
    a = a.withColumn("new_label", new)
    return a.select("application_id", "score", "new_label", "label", (F.col("label") == F.col("new_label")).alias("agrees"))


def rule_hit_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each scorecard rule: how often it fires and the default rate with and without it."""
    a = archive(spark, data_dir).where(LABELLED)
    rules = scorecard_rules()
    aggs = [F.count(F.lit(1)).alias("n")]
    for i, (name, pts, cond) in enumerate(rules):
        aggs += [
            F.sum(F.when(cond, 1).otherwise(0)).alias(f"f{i}"),
            F.sum(F.when(cond, F.col("label")).otherwise(0)).alias(f"d{i}"),
            F.sum(F.when(~cond, F.col("label")).otherwise(0)).alias(f"e{i}"),
        ]
    wide = a.agg(*aggs)
    parts = ", ".join(
        f"{sql_string(name)}, {pts}, CAST(coalesce(f{i}, 0) AS BIGINT), "
        f"try_divide(CAST(coalesce(f{i}, 0) AS DOUBLE), n), "
        f"CASE WHEN f{i} > 0 THEN try_divide(CAST(d{i} AS DOUBLE), f{i}) END, "
        f"CASE WHEN n - coalesce(f{i}, 0) > 0 THEN try_divide(CAST(e{i} AS DOUBLE), n - coalesce(f{i}, 0)) END"
        for i, (name, pts, _) in enumerate(rules)
    )
    out = wide.selectExpr(
        f"stack({len(rules)}, {parts}) AS (rule, points, fired, fired_share, default_rate_fired, default_rate_not_fired)"
    )
    return out


def score_band_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applications and observed default rate per scorecard value, with the cumulative share."""
    a = archive(spark, data_dir).where(LABELLED).select(rule_score().alias("score"), "label")
    g = a.groupBy("score").agg(F.count(F.lit(1)).alias("applications"), F.sum("label").alias("defaults"))
    # at most 126 score values, so these windows see a tiny table
    cum = F.sum("applications").over(Window.orderBy("score").rowsBetween(Window.unboundedPreceding, 0))
    total = F.sum("applications").over(Window.partitionBy())
    return g.select(
        F.col("score").cast("int"),
        F.col("applications").cast("bigint"),
        F.col("defaults").cast("bigint"),
        (F.col("defaults") / F.col("applications")).alias("default_rate"),
        (cum / total).alias("cumulative_share"),
    )


def scorecard_baseline_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per daily batch of event time: accuracy of the score threshold alone and of the majority label.

    One pass: rows with an event time are grouped by absolute UTC day (days
    without labelled rows included, since the first of all days numbers the
    batches), then renumbered on the small per-day table.
    """
    from lendflow.functions.timecols import utc_day_number

    a = archive(spark, data_dir).where(F.col("event_timestamp").isNotNull())
    considered = F.coalesce(F.col("label").isin(0, 1), F.lit(False))
    rp = F.when(rule_score() > 60, 1).otherwise(0)
    g = a.groupBy(utc_day_number(F.col("event_timestamp")).alias("day")).agg(
        F.sum(F.when(considered, 1).otherwise(0)).alias("rows"),
        F.sum(F.when(considered & (rp == F.col("label")), 1).otherwise(0)).alias("right"),
        F.sum(F.when(considered, F.col("label")).otherwise(0)).alias("pos"),
    )
    # one row per day: the first day is a window minimum over this small table
    g = g.withColumn("batch_id", (F.col("day") - F.min("day").over(Window.partitionBy())).cast("bigint"))
    return g.where("rows > 0").select(
        "batch_id",
        F.col("rows").cast("bigint"),
        (F.col("right") / F.col("rows")).alias("rule_accuracy"),
        (F.greatest(F.col("pos"), F.col("rows") - F.col("pos")) / F.col("rows")).alias("majority_accuracy"),
    )


def default_rate_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observed default rate by exact home-ownership and loan-intent values."""
    a = archive(spark, data_dir).where(LABELLED)
    g = a.groupBy("person_home_ownership", "loan_intent").agg(
        F.count(F.lit(1)).cast("bigint").alias("applications"), F.sum("label").cast("bigint").alias("defaults")
    )
    return g.withColumn("default_rate", F.col("defaults") / F.col("applications"))


def latest_application_state(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """One current record per application id, the latest by event time, written as a table.

    A max over a struct led by the event time picks the latest row with
    partial aggregation, so a heavy id is reduced on the map side instead of
    being gathered into one task.
    """
    a = archive(spark, data_dir).where(F.col("application_id").isNotNull())
    g = a.groupBy("application_id").agg(
        F.max(F.struct("event_timestamp", *[c for c in RECORD_FIELDS if c != "application_id"])).alias("r"),
        F.count(F.lit(1)).cast("bigint").alias("versions"),
    )
    out = g.select(*[F.col(f"r.{c}").alias(c) if c != "application_id" else F.col(c) for c in RECORD_FIELDS], "versions")
    path = output or f"{new_run_dir(spark, 'latest-application-state')}/table"
    out.write.parquet(path)  # a new table: never replaces an existing folder
    return spark.read.parquet(path)


def approx_numeric_percentiles(spark: SparkSession, data_dir: str, percentiles=(0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99), accuracy: int = 10000) -> DataFrame:
    """Approximate percentiles of each numeric field in one pass with bounded memory.

    Spark's percentile sketch keeps O(accuracy) samples per column, so memory
    does not grow with the data; its rank error is at most n / accuracy.
    """
    a = archive(spark, data_dir)
    ps = "array(" + ", ".join(f"{p!r}D" for p in percentiles) + ")"
    aggs = []
    for i, c in enumerate(NUMERIC):
        x = f"CASE WHEN NOT isnan(CAST(`{c}` AS DOUBLE)) THEN CAST(`{c}` AS DOUBLE) END"
        aggs += [f"count({x}) AS n{i}", f"percentile_approx({x}, {ps}, {accuracy}) AS v{i}"]
    wide = a.selectExpr(*aggs)
    parts = ", ".join(f"{sql_string(c)}, n{i}, v{i}" for i, c in enumerate(NUMERIC))
    per_col = wide.selectExpr(f"stack({len(NUMERIC)}, {parts}) AS (column_name, n, v)").where("n > 0")
    return per_col.selectExpr(
        "column_name", f"posexplode({ps}) AS (i, p)", "CAST(n AS BIGINT) AS n", "v"
    ).selectExpr("column_name", "p", "n", "element_at(v, i + 1) AS value")


def application_publish(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Archived records as keyed JSON messages (application id as key), landed in a folder."""
    a = archive(spark, data_dir)
    msgs = encode_keyed_json(a, "application_id", RECORD_FIELDS)
    path = output or f"{new_run_dir(spark, 'application-publish')}/messages"
    publish(msgs, TopicSink.folder(path))  # a new folder: never replaces existing messages
    return spark.read.parquet(path)
