"""Logistic regression on categoricals with any number of values.

One-hot vectors of a million values are nearly all zeros, so no vector is ever built. Vocabularies and weights are tables
with one row per value, joined to the rows that hold it; a row carries its keys and its few numerics. Nothing with one
entry per value reaches the driver.

The values of one column exclude each other, so the Hessian of their slots is diagonal, and a Newton step over one column's
slots and all numerics together needs only sums per value and one small system. The columns take turns until no step would
lower the objective any more. Grouped sums are added up before the shuffle, so a value that most rows hold is no burden.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendflow.operators.features import category_counts, fit_moments
from lendflow.operators.linear import LinearModel, newton_fit
from lendflow.session import stored


@dataclass
class KeyedModel:
    """Weights of numerics on the driver and of key values in tables (value, w)."""

    keys: dict[str, DataFrame]
    numerics: list[tuple[str, float, float | None]]
    dense: np.ndarray  # the intercept, then one weight per numeric
    vocabulary: DataFrame | None = None
    rows: int = 0
    objective: float = float("nan")

    def weights(self) -> DataFrame:
        """column_name, value, weight of every key value, numeric and the intercept."""
        named = [w.selectExpr(f"'{c}' AS column_name", "value", "w AS weight") for c, w in self.keys.items()]
        spark = named[0].sparkSession
        dense = [(name, None, float(w)) for name, w in zip(["intercept", *(n for n, _, _ in self.numerics)], self.dense)]
        out = spark.createDataFrame(dense, "column_name string, value string, weight double")
        for part in named:
            out = out.unionByName(part)
        return out

    def table(self) -> DataFrame:
        """Every weight with the rows that it applies to and the objective reached."""
        joined = self.weights().join(self.vocabulary, ["column_name", "value"], "left")
        return joined.select("column_name", "value", F.coalesce("rows", F.lit(self.rows)).alias("rows"), "weight", F.lit(self.objective).alias("objective"))

    def save(self, path: str) -> None:
        """Write the model to a new folder."""
        moments = self.vocabulary.sparkSession.createDataFrame([(i, *n) for i, n in enumerate(self.numerics)], "place int, name string, mean double, std double")
        moments.write.parquet(f"{path}/numerics")
        self.weights().write.parquet(f"{path}/weights")

    @staticmethod
    def load(spark: SparkSession, path: str) -> "KeyedModel":
        numerics = [(r["name"], r["mean"], r["std"]) for r in spark.read.parquet(f"{path}/numerics").orderBy("place").collect()]
        weights = spark.read.parquet(f"{path}/weights")
        single = {r["column_name"]: r["weight"] for r in weights.where("value IS NULL").collect()}
        keyed = weights.where("value IS NOT NULL")
        names = [r[0] for r in keyed.select("column_name").distinct().collect()]
        tables = {c: keyed.where(F.col("column_name") == c).selectExpr("value", "weight AS w") for c in names}
        return KeyedModel(tables, numerics, np.array([single[n] for n in ["intercept", *(n for n, _, _ in numerics)]]))

    def score(self, rows: DataFrame) -> DataFrame:
        """Rows whose keys are all known, with their probability of label 1."""
        margin = " + ".join([f"({float(self.dense[0])!r}D)", *(f"({float(w)!r}D) * {x}" for w, x in zip(self.dense[1:], _scaled(self.numerics)))])
        out = rows.withColumn("_m", F.expr(margin))
        for c, table in self.keys.items():
            known = table.selectExpr("value AS _value", "w AS _w")
            out = out.join(known, F.col(f"`{c}`").cast("string") == F.col("_value")).withColumn("_m", F.col("_m") + F.col("_w")).drop("_value", "_w")
        return out.withColumn("probability", 1 / (1 + F.exp(-F.col("_m")))).drop("_m")


def _scaled(numerics: list[tuple[str, float, float | None]]) -> list[str]:
    return [f"((CAST(`{n}` AS DOUBLE) - ({float(m)!r}D)) / ({float(s)!r}D))" if s else "0D" for n, m, s in numerics]


def fit_keyed(rows: DataFrame, keys: list[str], numerics: list[str], label: str, penalty: float = 0.00005, tolerance: float = 1e-7, most_steps: int = 60) -> KeyedModel | None:
    """Minimise mean log loss + penalty * |w|^2 over one weight per key value and numeric (intercept unpenalised).

    Keys must be present, numerics finite and labels 0 or 1. The last value of each vocabulary (the rarest, of equals the
    greatest) has no slot, so its weight is 0. Returns None unless both labels occur.
    """
    found = fit_moments(rows, numerics).collect()
    scaling = [(n, r["mean"], r["std"]) for n in numerics for r in found if r["column_name"] == n]
    names = [f"k{i}" for i in range(len(keys))]
    slots = [f"x{i}" for i in range(len(numerics))]
    data = rows.selectExpr(f"CAST(`{label}` AS DOUBLE) AS y", *[f"CAST(`{k}` AS STRING) AS {n}" for k, n in zip(keys, names)], *[f"{e} AS {s}" for e, s in zip(_scaled([(n, m or 0.0, s) for n, m, s in scaling]), slots)])
    data = stored(data, "keyed-rows")
    total = data.agg(F.count("*").alias("n"), F.sum("y").alias("ones")).first()
    if not total["ones"] or total["ones"] == total["n"]:
        return None
    n, ridge = total["n"], 2 * penalty * total["n"]
    start, *_ = newton_fit(data, slots, "y", penalty)
    dense = np.array([start.intercept, *start.weights])

    vocabulary = stored(category_counts(data, names), "keyed-vocabulary")
    found = vocabulary.groupBy("column_name").agg(F.max(F.struct((-F.col("rows")).alias("r"), "value")).alias("v"), F.count("*").alias("values"), F.max("rows").alias("most")).collect()
    last = {r["column_name"]: r["v"]["value"] for r in found}
    # A value's sums are as wide as four rows. Where each task would send sums of most values, the rows are dealt by value
    # instead, unless one value holds more than a task's share of them.
    tasks = max(rows.sparkSession.sparkContext.defaultParallelism, n // 1_000_000)
    dealt = {r["column_name"] for r in found if 4 * r["values"] * tasks > n and r["most"] * tasks <= n}
    weights = {c: vocabulary.where(F.col("column_name") == c).selectExpr("value", "0D AS w") for c in names}

    ones = ["1D", *slots]
    size = len(ones)
    pairs = [(i, j) for i in range(size) for j in range(i, size)]
    calm, objective = 0, float("nan")
    for step in range(most_steps):
        column = names[step % len(names)]
        joined = [c for c in names[:step] if c != column] + [column]  # the others have only zeros yet; rows end up dealt by `column`, ready for its sums
        met = data
        for c in joined:
            table = weights[c].selectExpr(f"value AS {c}", f"w AS w_{c}")
            met = met.join(table.hint("merge") if c == column and c in dealt else table, c)
        margin = " + ".join([*(f"({float(w)!r}D) * {x}" for w, x in zip(dense, ones)), *(f"w_{c}" for c in joined)])
        met = met.selectExpr(f"{column} AS value", f"w_{column} AS w", "y", *slots, f"{margin} AS m").selectExpr("*", "1D / (1D + exp(-m)) AS p").selectExpr("*", "p * (1D - p) AS h")
        sums = [f"sum((p - y) * {x}) AS g{i}" for i, x in enumerate(ones)] + [f"sum(h * {ones[i]} * {ones[j]}) AS h{i}_{j}" for i, j in pairs]
        loss = "sum(greatest(m, 0D) + log1p(exp(-abs(m))) - y * m) AS loss"
        each = stored(met.groupBy("value").agg(F.max("w").alias("w"), *map(F.expr, [*sums, loss])), "keyed-sums")

        # Eliminate this column's slots: what remains is a system of the size of the numerics.
        slot = F.col("value") != F.lit(last[column])
        own, curve = F.expr(f"g0 + {ridge!r}D * w"), F.expr(f"h0_0 + {ridge!r}D")
        over = lambda e: F.sum(F.when(slot, e / curve).otherwise(0.0))
        aggregates = [F.sum("loss"), F.sum(F.col("w") * F.col("w")), over(own * own)]
        aggregates += [F.sum(f"g{i}") for i in range(size)] + [over(F.col(f"h0_{i}") * own) for i in range(size)]
        aggregates += [F.sum(f"h{i}_{j}") for i, j in pairs] + [over(F.col(f"h0_{i}") * F.col(f"h0_{j}")) for i, j in pairs]
        row = np.array(each.agg(*aggregates).first(), float)
        gradient = row[3 : 3 + size] + ridge * dense * (np.arange(size) > 0)
        reduced = gradient - row[3 + size : 3 + 2 * size]
        matrix = np.zeros((size, size))
        for (i, j), full, gone in zip(pairs, row[3 + 2 * size : 3 + 2 * size + len(pairs)], row[3 + 2 * size + len(pairs) :]):
            matrix[i, j] = matrix[j, i] = full - gone
        matrix += ridge * np.diag(np.arange(size) > 0)
        change = -np.linalg.lstsq(matrix, reduced, rcond=None)[0]
        gain = (row[2] - reduced @ change) / 2 / n  # what this step is about to win
        others = sum(weights[c].agg(F.sum(F.expr("w * w"))).first()[0] for c in names if c != column)
        objective = row[0] / n + penalty * (float(dense[1:] @ dense[1:]) + row[1] + others)
        calm = calm + 1 if gain < tolerance else 0
        if calm == len(names):
            break
        pull = " + ".join(f"({float(d)!r}D) * h0_{i}" for i, d in enumerate(change))
        moved = F.when(slot, F.col("w") - (own + F.expr(pull)) / curve).otherwise(0.0)
        weights[column], dense = each.select("value", moved.alias("w")), dense + change

    original = F.create_map(*[F.lit(x) for pair in zip(names, keys) for x in pair])
    vocabulary = vocabulary.select(original[F.col("column_name")].alias("column_name"), "value", "rows")
    return KeyedModel({k: weights[c] for k, c in zip(keys, names)}, [(a, b or 0.0, s) for a, b, s in scaling], dense, vocabulary, n, float(objective))
