"""Many saved model versions applied to records in one scan.

Each version keeps its own vocabularies and moments. They are folded into tables: a weight and a membership flag for
every (category label, version), and a factor for every (numeric column, version). A batch of rows then meets all
versions in a few array operations, however many there are, and each task returns one row of sums per version and group.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendflow.operators.features import finite_sql, sql_string
from lendflow.sources.store import Snapshot

#: Margins that a task holds at once.
MARGINS = 1 << 20


class _Tables:
    def __init__(self, versions: list[Snapshot]):
        self.labels: dict[str, dict[str, int]] = {}
        self.numerics: dict[str, int] = {}
        for v in versions:
            for name, values in v.features.categories:
                known = self.labels.setdefault(name, {})
                for value in values:
                    known.setdefault(value, len(known))
            for name, _, _ in v.features.numerics:
                self.numerics.setdefault(name, len(self.numerics))
        count = len(versions)
        # The last row of a label table stands for every other value.
        self.member = {name: np.ones((len(known) + 1, count), bool) for name, known in self.labels.items()}
        self.weight = {name: np.zeros((len(known) + 1, count)) for name, known in self.labels.items()}
        self.factor = np.zeros((len(self.numerics), count))
        self.needed = np.zeros((len(self.numerics), count))
        self.offset = np.array([float(v.model.intercept) for v in versions])
        for j, v in enumerate(versions):
            weights = iter(v.model.weights)
            for name, values in v.features.categories:
                rows = [self.labels[name][x] for x in values]
                self.member[name][:, j] = False
                self.member[name][rows, j] = True
                for row in rows[:-1]:
                    self.weight[name][row, j] = next(weights, 0.0)
            for name, mean, std in v.features.numerics:
                i, weight = self.numerics[name], next(weights, 0.0)
                self.needed[i, j] = 1.0
                if std and mean is not None:
                    self.factor[i, j] = weight / std
                    self.offset[j] -= weight * mean / std

    def columns(self) -> list[str]:
        """SQL of each row's label numbers and numeric values (NaN where a value is missing or not finite)."""
        codes = [
            f"CAST(coalesce(nullif(array_position(array({', '.join(sql_string(x) for x in known)}), `{name}`), 0), {len(known) + 1}) - 1 AS INT)" if known else "0"
            for name, known in self.labels.items()
        ]
        return codes + [f"CASE WHEN {finite_sql(name)} THEN CAST(`{name}` AS DOUBLE) ELSE double('NaN') END" for name in self.numerics]

    def margins(self, columns: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Margin of every row under every version, and whether the version can score the row."""
        codes, values = columns[: len(self.labels)], columns[len(self.labels) :]
        x = np.column_stack(values) if values else np.zeros((len(columns[0]) if columns else 0, 0))
        missing = np.isnan(x)
        margin = np.where(missing, 0.0, x) @ self.factor + self.offset
        valid = missing.astype(float) @ self.needed == 0
        for name, code in zip(self.labels, codes, strict=True):
            margin += self.weight[name][code]
            valid &= self.member[name][code]
        return margin, valid


Measure = Callable[[np.ndarray, np.ndarray, np.ndarray], list[np.ndarray]]


def fit_quality(margin: np.ndarray, valid: np.ndarray, label: np.ndarray) -> list[np.ndarray]:
    """Scored rows, right predictions and log loss."""
    y = label[:, None]
    return [valid, valid & ((margin > 0) == (y == 1)), np.where(valid, np.logaddexp(0.0, np.where(y == 1, -margin, margin)), 0.0)]


def quality_on_shared_rows(margin: np.ndarray, valid: np.ndarray, label: np.ndarray) -> list[np.ndarray]:
    """As ``fit_quality``, on the rows that all versions can score."""
    return fit_quality(margin, np.broadcast_to(valid.all(axis=1, keepdims=True), valid.shape), label)


def changes_to_next(margin: np.ndarray, valid: np.ndarray, label: np.ndarray) -> list[np.ndarray]:
    """Rows that a version and the next one both score, and those whose predicted class differs."""
    both = np.zeros_like(valid)
    both[:, :-1] = valid[:, :-1] & valid[:, 1:]
    changed = np.zeros_like(valid)
    changed[:, :-1] = both[:, :-1] & ((margin[:, :-1] > 0) != (margin[:, 1:] > 0))
    return [both, changed, np.zeros(both.shape)]


def version_sums(rows: DataFrame, versions: list[Snapshot], measure: Measure = fit_quality, group: str | None = None, label: str = "label") -> DataFrame:
    """What ``measure`` gives, summed per version (its place in ``versions``) and value of the integer column ``group``:
    grp, version, n, hits, loss. Groups without rows are left out."""
    tables = _Tables(versions)

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        step = max(1, MARGINS // len(versions))
        for batch in batches:
            for at in range(0, len(batch), step):
                groups, y, *columns = (c.to_numpy(zero_copy_only=False) for c in batch.slice(at, step).columns)
                measured = measure(*tables.margins(columns), y)
                for key in np.unique(groups).tolist():
                    own = groups == key
                    total[key] = total.get(key, 0.0) + np.stack([m[own].sum(axis=0, dtype=float) for m in measured])
        for key, (n, hits, loss) in total.items():
            columns = [pa.array([key] * len(n), pa.int64()), pa.array(range(len(n)), pa.int32()), pa.array(n.astype(np.int64)), pa.array(hits.astype(np.int64)), pa.array(loss)]
            yield pa.RecordBatch.from_arrays(columns, ["grp", "version", "n", "hits", "loss"])

    read = rows.selectExpr(f"CAST({f'`{group}`' if group else '0'} AS BIGINT) AS g", f"coalesce(`{label}`, -1) AS y", *[f"{e} AS c{i}" for i, e in enumerate(tables.columns())])
    parts = read.mapInArrow(sums, "grp bigint, version int, n bigint, hits bigint, loss double")
    return parts.groupBy("grp", "version").agg(F.sum("n").alias("n"), F.sum("hits").alias("hits"), F.sum("loss").alias("loss"))
