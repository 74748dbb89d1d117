"""Topic decoding and event time agree with the plain-Python rules on every captured message."""

import datetime as dt
import math
import os

import pytest

from lendflow.plans.common import decoded_topic
from tests import pure


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_decoded_topic_matches_plain_python(spark, data_root, scale):
    d = os.path.join(data_root, scale)
    raw = {
        (r["partition"], r["offset"]): r["value"]
        for r in spark.read.parquet(os.path.join(d, "app_messages.parquet")).select("partition", "offset", "value").collect()
    }
    fields = pure.INT_FIELDS + pure.DOUBLE_FIELDS + pure.TEXT_FIELDS
    rows = decoded_topic(spark, d).select("partition", "offset", "event_timestamp", *fields).collect()
    assert len(rows) == len(raw)
    for r in rows:
        v = raw[(r["partition"], r["offset"])]
        want = pure.decode(bytes(v) if v is not None else None)
        for f in fields:
            a, b = r[f], want[f]
            assert a == b or (isinstance(a, float) and isinstance(b, float) and math.isnan(a) and math.isnan(b)), (f, a, b)
        got_t = r["event_timestamp"]
        got_t = got_t.astimezone(dt.timezone.utc).replace(tzinfo=None) if got_t is not None else None
        assert got_t == pure.event_time(want["timestamp"])
