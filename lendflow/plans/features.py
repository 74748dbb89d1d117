"""Feature-fitting queries: vocabularies, moments and encoded vectors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lendflow.functions.timecols import utc_date, utc_day_number
from lendflow.loans import CATEGORICAL, LABEL, NUMERIC
from lendflow.operators.features import (
    category_counts,
    fit_features,
    fit_moments,
    finite_sql,
    fit_vocabularies,
    fitting_sql,
    index_counts,
    slot_sql,
    sql_string,
    vocabulary_sql,
)
from lendflow.plans.common import archive, decoded_topic, table


def _fitting_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return archive(spark, data_dir).where(fitting_sql(CATEGORICAL, NUMERIC, LABEL))


def category_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """String index of each categorical over the archive's fitting rows."""
    return fit_vocabularies(_fitting_rows(spark, data_dir), CATEGORICAL)


def numeric_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and sample deviation of each numeric over the archive's fitting rows."""
    return fit_moments(_fitting_rows(spark, data_dir), NUMERIC)


def encode(rows: DataFrame, features, keep: list[str]) -> DataFrame:
    """Rows with their assembled feature vector (one projection)."""
    slots = slot_sql(features)
    arr = f"array({', '.join(slots)})" if slots else "CAST(array() AS array<double>)"
    return rows.selectExpr(*[f"`{k}`" for k in keep], f"{arr} AS features")


def feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """One feature vector per usable archive row, with vocabularies and moments fitted on those rows."""
    rows = _fitting_rows(spark, data_dir)
    features = fit_features(rows, CATEGORICAL, NUMERIC)
    usable = rows.where(vocabulary_sql(features))
    return encode(usable, features, ["application_id", "label"])


def customer_feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same feature steps on the customer table: market segment one-hot, scaled balance."""
    cust = table(spark, data_dir, "customer").where(fitting_sql(["c_mktsegment"], ["c_acctbal"]))
    features = fit_features(cust, ["c_mktsegment"], ["c_acctbal"])
    labels = features.categories[0][1]
    idx = "array_position(array(" + ", ".join(sql_string(x) for x in labels) + "), c_mktsegment) - 1"
    enc = encode(cust, features, ["c_custkey", "c_mktsegment"])
    return enc.selectExpr("c_custkey", f"CAST({idx} AS INT) AS segment_idx", "features") if labels else enc.selectExpr(
        "c_custkey", "CAST(NULL AS INT) AS segment_idx", "features"
    )


def vocabulary_shift_by_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per daily topic batch, each categorical's refitted vocabulary and whether it matches the first batch's.

    One pass over the topic: each message is unpivoted into a day marker plus
    one (column, value) pair per categorical when it is a fitting row, and a
    single grouped count gives both the days present and the vocabularies.
    Days are renumbered from the first day on that small aggregated table.
    """
    dec = decoded_topic(spark, data_dir).withColumn("day", utc_day_number(F.col("msg_timestamp")))
    fit = fitting_sql(CATEGORICAL, NUMERIC, LABEL)
    pairs = ", ".join(f"{sql_string(c)}, CASE WHEN {fit} THEN CAST(`{c}` AS STRING) END" for c in CATEGORICAL)
    stacked = dec.selectExpr("day", f"stack({len(CATEGORICAL) + 1}, '', '', {pairs}) AS (column_name, value)")
    counts = stacked.where("value IS NOT NULL").groupBy("day", "column_name", "value").agg(F.expr("count(1) AS rows"))
    # at most (days x distinct values) rows: the first day is a window minimum over this small table
    counts = counts.withColumn("batch_id", (F.col("day") - F.min("day").over(Window.partitionBy())).cast("bigint"))
    ranked = index_counts(counts.where("column_name != ''"), ["batch_id"])
    vocab = ranked.groupBy("batch_id", "column_name").agg(
        F.expr("transform(array_sort(collect_list(struct(idx, value))), x -> x.value) AS vocabulary")
    )
    vocab = vocab.withColumn("width", (F.size("vocabulary") - 1).cast("int"))
    first = vocab.groupBy("column_name").agg(F.min_by("vocabulary", "batch_id").alias("first_vocabulary"))
    out = vocab.join(first, "column_name", "left")
    return out.select(
        "batch_id",
        "column_name",
        "vocabulary",
        "width",
        F.coalesce(F.col("vocabulary") == F.col("first_vocabulary"), F.lit(False)).alias("same_as_first"),
    )


#: Smallest share of a bin in the stability index.
LEAST_SHARE = 0.0001


def _numeric_values(rows: DataFrame, *keep: str) -> DataFrame:
    """One row per finite numeric value: the columns `keep`, column_name, value."""
    pairs = ", ".join(f"'{c}', CASE WHEN {finite_sql(c)} THEN CAST(`{c}` AS DOUBLE) END" for c in NUMERIC)
    return rows.selectExpr(*keep, f"stack({len(NUMERIC)}, {pairs}) AS (column_name, value)").where("value IS NOT NULL")


def decile_edges(values: DataFrame) -> DataFrame:
    """Per column_name, the different values that at least k tenths of `values` (column_name, value) don't exceed, for k
    from 1 to 9, in order: column_name, edges.

    Values are counted first; running counts are taken within slices of the value range and added up from the slices'
    totals, so no task has to order a whole column.
    """
    counts = values.groupBy("column_name", "value").agg(F.count("*").alias("n"))
    counts = counts.withColumn("slice", F.floor(F.signum("value") * F.log1p(F.abs("value")) * 64))
    before = Window.partitionBy("column_name").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = counts.groupBy("column_name", "slice").agg(F.sum("n").alias("m"))
    slices = slices.select("column_name", "slice", F.coalesce(F.sum("m").over(before), F.lit(0)).alias("below"), F.sum("m").over(Window.partitionBy("column_name")).alias("total"))
    inside = Window.partitionBy("column_name", "slice").orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
    ranked = counts.withColumn("upto", F.sum("n").over(inside)).join(slices, ["column_name", "slice"])
    edges = [F.min(F.when(10 * (F.col("upto") + F.col("below")) >= k * F.col("total"), F.col("value"))) for k in range(1, 10)]
    return ranked.groupBy("column_name").agg(F.array_sort(F.array_distinct(F.array(*edges))).alias("edges"))


def drift_psi_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per event day of the topic, the population stability index of each numeric feature against the archive's fitting
    rows, in bins between the fitting rows' deciles. High values say that it is time to refit."""
    fitting = _numeric_values(_fitting_rows(spark, data_dir))
    edges = {r["column_name"]: r["edges"] for r in decile_edges(fitting).collect()}  # nine values per column at most
    if not edges:
        return spark.createDataFrame([], "day date, column_name string, rows bigint, psi double")
    cases = " ".join(f"WHEN '{c}' THEN array({', '.join(f'{e!r}D' for e in values)})" for c, values in edges.items())
    bin_counts = [F.count_if(F.expr(f"size(filter(CASE column_name {cases} END, e -> value > e)) = {b}")) for b in range(10)]

    fitted = fitting.groupBy("column_name").agg(F.count("*").alias("rows"), F.array(*bin_counts).alias("bins")).collect()
    expected = " ".join(
        f"WHEN '{r['column_name']}' THEN array({', '.join(f'{max(n / r['rows'], LEAST_SHARE)!r}D' for n in r['bins'][: len(edges[r['column_name']]) + 1])})" for r in fitted
    )
    timed = decoded_topic(spark, data_dir).where("event_timestamp IS NOT NULL").withColumn("day", utc_date(F.col("event_timestamp")))
    days = _numeric_values(timed, "day").groupBy("day", "column_name").agg(F.count("*").alias("rows"), F.array(*bin_counts).alias("bins"))
    days = days.withColumn("expected", F.expr(f"CASE column_name {expected} END"))
    shares = days.withColumn("actual", F.expr(f"transform(slice(bins, 1, size(expected)), n -> greatest(n / rows, {LEAST_SHARE!r}D))"))
    psi = "aggregate(zip_with(actual, expected, (a, e) -> (a - e) * ln(a / e)), 0.0D, (total, x) -> total + x)"
    return shares.selectExpr("day", "column_name", "rows", f"{psi} AS psi")
