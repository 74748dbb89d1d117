"""Bounded-memory summaries."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def heavy_hitters(df: DataFrame, key: str, share: float) -> DataFrame:
    """Binary keys that may hold more than ``share`` of the N non-NULL keys, with approximate counts, in one pass.

    The sketch tracks 8 / share keys, so a count is off by less than half of share * N. Keys counted at least
    1.5 * share * N times are reported: all above twice the share, none below it.
    """
    keys = df.where(F.col(key).isNotNull()).select(F.hex(key).alias("k"))
    top = f"approx_top_k(k, {math.ceil(1 / share)}, {math.ceil(8 / share)})"
    found = keys.selectExpr("count(*) AS n", f"{top} AS top").selectExpr("n", "inline(top) AS (k, c)")
    return found.where(F.col("c") >= 1.5 * share * F.col("n")).select(F.unhex("k").alias("key"), F.col("c").alias("approx_messages"))
