"""Feature fitting and encoding as Spark aggregates and column expressions.

Fitting takes two passes over the data at most: one aggregate counts every
categorical value at once (string index), one aggregate computes every mean
and sample deviation at once (standard scaling). Only the fitted vocabularies
and moments, which are small, reach the driver. Encoding is a projection of
plain column expressions, so it stays inside whole-stage code generation and
serves tables and streams alike.

Encoding follows the usual index / one-hot / scale / assemble pipeline:
categories are numbered from 0 by descending count (ties by code point order),
each categorical becomes k - 1 indicator slots (the last category encodes as
all zeros), and each numeric becomes (x - mean) / std, 0.0 when std is 0 or
NULL. Slots are concatenated in column order.

Conditions and encodings come in two forms: Column expressions, for
composing with other DataFrame code, and SQL text (``*_sql``), which builds a
plan in one call however many slots or versions there are.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendflow.functions.scoring import is_finite


@dataclass(frozen=True)
class FittedFeatures:
    """Fitted vocabularies (labels in index order) and scaling moments."""

    categories: tuple[tuple[str, tuple[str, ...]], ...]
    numerics: tuple[tuple[str, float | None, float | None], ...]

    @property
    def width(self) -> int:
        """Number of feature slots."""
        return sum(max(len(labels) - 1, 0) for _, labels in self.categories) + len(self.numerics)

    def slots(self) -> list[tuple[str, str | None]]:
        """(column, category) per slot; category is None for numeric slots."""
        out: list[tuple[str, str | None]] = []
        for name, labels in self.categories:
            out.extend((name, lab) for lab in labels[:-1])
        out.extend((name, None) for name, _, _ in self.numerics)
        return out

    def to_columns(self) -> dict:
        """The fit as values of the ``categories`` and ``numerics`` store columns."""
        return {
            "categories": [{"name": n, "labels": list(labels)} for n, labels in self.categories],
            "numerics": [{"name": n, "mean": m, "std": s} for n, m, s in self.numerics],
        }

    @staticmethod
    def from_columns(categories, numerics) -> "FittedFeatures":
        """Rebuild a fit from stored ``categories`` and ``numerics`` values."""
        cats = tuple((c["name"], tuple(c["labels"] or ())) for c in categories or ())
        nums = tuple((n["name"], n["mean"], n["std"]) for n in numerics or ())
        return FittedFeatures(cats, nums)


def sql_string(value: str) -> str:
    """A SQL string literal for any text (quotes, backslashes and line breaks escaped)."""
    esc = value.replace("\\", "\\\\").replace("'", "\\'").replace("\n", "\\n").replace("\r", "\\r").replace("\t", "\\t")
    return f"'{esc}'"


def finite_sql(col: str) -> str:
    """SQL: the value is present and neither NaN nor infinite."""
    c = f"CAST(`{col}` AS DOUBLE)"
    return f"(`{col}` IS NOT NULL AND NOT isnan({c}) AND abs({c}) != double('infinity'))"


def fitting_sql(categorical: list[str], numeric: list[str], label: str | None = None) -> str:
    """SQL text of ``fitting_condition``."""
    parts = [f"`{c}` IS NOT NULL" for c in categorical] + [finite_sql(c) for c in numeric]
    if label is not None:
        parts.append(f"coalesce(`{label}` IN (0, 1), false)")
    return " AND ".join(parts) if parts else "true"


def vocabulary_sql(features: "FittedFeatures") -> str:
    """SQL text of ``in_vocabulary``."""
    parts = []
    for name, labels in features.categories:
        parts.append(f"coalesce(`{name}` IN ({', '.join(sql_string(x) for x in labels)}), false)" if labels else "false")
    return " AND ".join(parts) if parts else "true"


def slot_sql(features: "FittedFeatures") -> list[str]:
    """SQL text of every slot column, in slot order."""
    out = []
    for name, labels in features.categories:
        out += [f"CASE WHEN `{name}` = {sql_string(x)} THEN 1.0D ELSE 0.0D END" for x in labels[:-1]]
    for name, mean, std in features.numerics:
        if std is None or std == 0.0 or mean is None:
            out.append("0.0D")
        else:
            out.append(f"(CAST(`{name}` AS DOUBLE) - ({float(mean)!r}D)) / ({float(std)!r}D)")
    return out


def fitting_condition(categorical: list[str], numeric: list[str], label: str | None = None) -> Column:
    """Rows a fit may use: categoricals present, numerics finite, label 0 or 1."""
    cond = F.lit(True)
    for c in categorical:
        cond = cond & F.col(c).isNotNull()
    for c in numeric:
        cond = cond & is_finite(F.col(c))
    if label is not None:
        cond = cond & F.coalesce(F.col(label).isin(0, 1), F.lit(False))
    return cond


def category_counts(rows: DataFrame, categorical: list[str], group: list[str] | None = None) -> DataFrame:
    """Row count of every (column_name, value), in one pass over all categoricals.

    Each row is unpivoted into one (column_name, value) pair per categorical
    before a single grouped count, which Spark pre-aggregates on the map side.
    """
    group = group or []
    pairs = ", ".join(f"{sql_string(c)}, CAST(`{c}` AS STRING)" for c in categorical)
    return (
        rows.selectExpr(*[f"`{g}`" for g in group], f"stack({len(categorical)}, {pairs}) AS (column_name, value)")
        .where("value IS NOT NULL")
        .groupBy(*group, "column_name", "value")
        .agg(F.expr("count(1) AS rows"))
    )


def index_counts(counts: DataFrame, group: list[str] | None = None) -> DataFrame:
    """Number values from 0 by descending count, ties by ascending code point order."""
    group = group or []
    w = Window.partitionBy(*group, "column_name").orderBy(F.desc("rows"), F.asc("value"))
    return counts.withColumn("idx", (F.row_number().over(w) - 1).cast("int"))


def fit_vocabularies(rows: DataFrame, categorical: list[str]) -> DataFrame:
    """String index of every categorical: column_name, value, idx, rows."""
    return index_counts(category_counts(rows, categorical)).select(
        "column_name", "value", "idx", F.col("rows").cast("bigint")
    )


def fit_moments(rows: DataFrame, numeric: list[str]) -> DataFrame:
    """Count, mean and sample deviation of every numeric in one aggregate."""
    aggs = []
    for i, c in enumerate(numeric):
        x = f"CAST(`{c}` AS DOUBLE)"
        aggs += [f"count({x}) AS n{i}", f"avg({x}) AS m{i}", f"stddev_samp({x}) AS s{i}"]
    stacked = ", ".join(f"{sql_string(c)}, CAST(n{i} AS BIGINT), m{i}, s{i}" for i, c in enumerate(numeric))
    return rows.selectExpr(*aggs).selectExpr(f"stack({len(numeric)}, {stacked}) AS (column_name, n, mean, std)")


def fit_features(rows: DataFrame, categorical: list[str], numeric: list[str]) -> FittedFeatures:
    """Fit vocabularies and moments on the given rows (already restricted to fitting rows)."""
    vocab = fit_vocabularies(rows, categorical).collect()
    by_col: dict[str, list[tuple[int, str]]] = {c: [] for c in categorical}
    for r in vocab:
        by_col[r["column_name"]].append((r["idx"], r["value"]))
    cats = tuple((c, tuple(v for _, v in sorted(by_col[c]))) for c in categorical)
    mom = {r["column_name"]: r for r in fit_moments(rows, numeric).collect()}
    nums = tuple((c, mom[c]["mean"], mom[c]["std"]) for c in numeric)
    return FittedFeatures(cats, nums)


def in_vocabulary(features: FittedFeatures) -> Column:
    """True when every categorical equals one of its labels exactly (NULL-safe)."""
    cond = F.lit(True)
    for name, labels in features.categories:
        cond = cond & (F.col(name).isin(*labels) if labels else F.lit(False))
    return F.coalesce(cond, F.lit(False))


def numerics_finite(features: FittedFeatures) -> Column:
    """True when every numeric feature is present and finite."""
    cond = F.lit(True)
    for name, _, _ in features.numerics:
        cond = cond & is_finite(F.col(name))
    return cond


def scorable(features: FittedFeatures) -> Column:
    """Rows the fitted features can encode."""
    return in_vocabulary(features) & numerics_finite(features)


def one_hot_slots(col: str, labels: tuple[str, ...]) -> list[Column]:
    """k - 1 indicator slots for a k-label vocabulary; the last label is all zeros."""
    return [F.when(F.col(col) == F.lit(lab), F.lit(1.0)).otherwise(F.lit(0.0)) for lab in labels[:-1]]


def scaled_slot(col: str, mean: float | None, std: float | None) -> Column:
    """(x - mean) / std, or 0.0 when std is 0 or NULL."""
    if std is None or std == 0.0 or mean is None:
        return F.lit(0.0)
    return (F.col(col).cast("double") - F.lit(float(mean))) / F.lit(float(std))


def slot_columns(features: FittedFeatures) -> list[Column]:
    """One double column expression per feature slot, in slot order."""
    cols: list[Column] = []
    for name, labels in features.categories:
        cols.extend(one_hot_slots(name, labels))
    for name, mean, std in features.numerics:
        cols.append(scaled_slot(name, mean, std))
    return cols


def feature_array(features: FittedFeatures) -> Column:
    """All slots assembled into one ``array<double>`` feature vector."""
    cols = slot_columns(features)
    return F.array(*cols) if cols else F.array().cast("array<double>")


def index_column(col: str, labels: tuple[str, ...]) -> Column:
    """Index of the value in the vocabulary (NULL when absent)."""
    pos = F.array_position(F.array(*[F.lit(x) for x in labels]), F.col(col)) if labels else F.lit(0)
    return F.when(pos > 0, (pos - 1).cast("int"))
