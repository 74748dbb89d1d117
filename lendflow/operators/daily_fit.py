"""Feature fits from daily statistics that add up.

What a day's rows say about the features is small: how often each category occurs, and the count, mean, squared deviation
and range of each numeric. These statistics are stored once per portion of rows. Fits up to any day are merged from them,
so a new day costs only its own rows, and rows that come late for an old day only add to it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lendflow.operators.features import FittedFeatures, sql_string
from lendflow.sources.store import path_exists

COUNTS = "day int, column_name string, value string, rows bigint, portion string"
MOMENTS = "day int, column_name string, rows bigint, mean double, m2 double, low double, high double, portion string"


def merged_moments(parts: str) -> str:
    """SQL: one struct (rows, mean, m2, low, high) for an array of them. Deviations are merged around the means, so large
    values lose no precision; a value that never changed keeps its exact mean and a deviation of 0."""
    mean = "a.mean + (x.mean - a.mean) * (x.rows / (a.rows + x.rows))"
    m2 = "a.m2 + x.m2 + (x.mean - a.mean) * (x.mean - a.mean) * (a.rows * (x.rows / (a.rows + x.rows)))"
    merged = f"named_struct('rows', a.rows + x.rows, 'mean', IF(a.low = x.low AND a.high = x.high AND a.low = a.high, a.low, {mean}), 'm2', IF(a.low = x.low AND a.high = x.high AND a.low = a.high, 0D, {m2}), 'low', least(a.low, x.low), 'high', greatest(a.high, x.high))"
    return f"aggregate(slice({parts}, 2, size({parts})), {parts}[0], (a, x) -> {merged})"


class DailyStatistics:
    """Stored statistics of the fitting rows of each day, in portions."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")

    def add(self, rows: DataFrame, day: str, categorical: list[str], numeric: list[str], portion: str) -> None:
        """Count one portion of fitting rows. A portion that is added again replaces its own statistics.

        ``day`` is an integer column of day numbers. Categoricals must be present and numerics finite.
        """
        pairs = ", ".join(f"{sql_string(c)}, CAST(`{c}` AS STRING)" for c in categorical)
        counts = rows.selectExpr(f"`{day}` AS day", f"stack({len(categorical)}, {pairs}) AS (column_name, value)").groupBy("day", "column_name", "value").agg(F.count("*").alias("rows"))
        x = [f"CAST(`{c}` AS DOUBLE)" for c in numeric]
        sums = [F.expr(f"named_struct('column_name', {sql_string(c)}, 'rows', count({v}), 'mean', IF(min({v}) = max({v}), min({v}), avg({v})), 'm2', IF(min({v}) = max({v}), 0D, var_pop({v}) * count({v})), 'low', min({v}), 'high', max({v}))").alias(f"m{i}") for i, (c, v) in enumerate(zip(numeric, x))]
        moments = rows.groupBy(F.col(f"`{day}`").alias("day")).agg(*sums).select("day", F.inline(F.array(*[f"m{i}" for i in range(len(numeric))])))
        counts.write.mode("overwrite").parquet(f"{self.path}/counts/portion={portion}")
        moments.write.mode("overwrite").parquet(f"{self.path}/moments/portion={portion}")

    def _read(self, name: str, schema: str) -> DataFrame:
        path = f"{self.path}/{name}"
        return self.spark.read.schema(schema).parquet(path) if path_exists(self.spark, path) else self.spark.createDataFrame([], schema)

    def fits(self) -> DataFrame:
        """The fit after each day: day, column_name, rows, vocabulary (of categoricals), mean and std (of numerics)."""
        moments = self._read("moments", MOMENTS)
        days = moments.select("day").distinct().withColumn("number", F.row_number().over(Window.orderBy("day")))  # one row per day
        last = days.agg(F.max("number")).first()[0] or 0

        own = self._read("counts", COUNTS).groupBy("day", "column_name", "value").agg(F.sum("rows").alias("rows")).join(F.broadcast(days), "day")
        so_far = Window.partitionBy("column_name", "value").orderBy("number")
        # A count holds from its day until the value's next one, so every value is there on every later day.
        until = F.coalesce(F.lead("number").over(so_far) - 1, F.lit(last))
        running = own.select("column_name", "value", F.sum("rows").over(so_far).alias("rows"), F.sequence("number", until).alias("numbers"))
        running = running.select("column_name", "value", "rows", F.explode("numbers").alias("number"))
        listed = running.groupBy("number", "column_name").agg(F.sum("rows").alias("rows"), F.sort_array(F.collect_list(F.struct((-F.col("rows")).alias("r"), "value"))).alias("v"))
        none = F.lit(None).cast("double")
        words = listed.select("number", "column_name", "rows", F.col("v.value").alias("vocabulary"), none.alias("mean"), none.alias("std"))

        daily = moments.groupBy("day", "column_name").agg(F.sort_array(F.collect_list(F.struct("portion", F.struct("rows", "mean", "m2", "low", "high").alias("s")))).alias("p"))
        daily = daily.select("day", "column_name", F.col("p.s").alias("p")).select("day", "column_name", F.expr(merged_moments("p")).alias("s")).join(F.broadcast(days), "day")
        earlier = Window.partitionBy("column_name").orderBy("number")
        total = daily.select("number", "column_name", F.collect_list("s").over(earlier).alias("p")).select("number", "column_name", F.expr(merged_moments("p")).alias("s"))
        std = F.when(F.col("s.rows") > 1, F.sqrt(F.col("s.m2") / (F.col("s.rows") - 1)))
        numbers = total.select("number", "column_name", "s.rows", F.lit(None).cast("array<string>").alias("vocabulary"), "s.mean", std.alias("std"))
        return words.unionByName(numbers).join(F.broadcast(days), "number").select("day", "column_name", "rows", "vocabulary", "mean", "std")

    def latest(self, categorical: list[str], numeric: list[str]) -> FittedFeatures:
        """The fit over all days, ready to encode rows."""
        fits = self.fits()
        found = {r["column_name"]: r for r in fits.where(F.col("day") == F.lit(fits.agg(F.max("day")).first()[0])).collect()}
        cats = tuple((c, tuple(found[c]["vocabulary"]) if c in found else ()) for c in categorical)
        return FittedFeatures(cats, tuple((c, found[c]["mean"], found[c]["std"]) if c in found else (c, None, None) for c in numeric))
