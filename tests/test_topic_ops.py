"""Topic operators against brute force on a small built topic with a hot key, retries and tombstones."""

import datetime as dt
from collections import Counter, defaultdict

import pytest

from lendflow.loans import TOPIC_SCHEMA
from lendflow.operators.sketches import heavy_hitters
from lendflow.operators.topic_audit import compact, drop_retries, offset_audit, replay_from_time

T0 = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)


@pytest.fixture(scope="module")
def topic_rows():
    rows = []
    for p in range(3):
        off = 100 * p
        for i in range(300):
            off += 1 if i % 17 else 3  # gaps
            key = b"hot" if i % 3 == 0 else (None if i % 29 == 0 else f"k{i % 40}".encode())
            value = None if i % 31 == 0 else f"v{i % 7}".encode()
            ts = T0 + dt.timedelta(seconds=i * 10 - (60 if i % 13 == 0 else 0))
            rows.append((key, value, "t", p, off, ts, 0))
    return rows


@pytest.fixture(scope="module")
def topic_df(spark, topic_rows):
    return spark.createDataFrame(topic_rows, TOPIC_SCHEMA).repartition(4)


def test_compaction(topic_df, topic_rows):
    latest = {}
    for r in topic_rows:
        if r[0] is None:
            continue
        k = (r[2], r[3], r[0])
        if k not in latest or r[4] > latest[k][4]:
            latest[k] = r
    want = {k: (v[1], v[4]) for k, v in latest.items() if v[1] is not None}
    got = {(r["topic"], r["partition"], bytes(r["key"])): (r["value"] and bytes(r["value"]), r["offset"]) for r in compact(topic_df).collect()}
    assert got == want


def test_drop_retries(topic_df, topic_rows):
    groups = defaultdict(list)
    for r in topic_rows:
        groups[(r[2], r[3], r[0], r[1])].append(r[4])
    got = {(r["topic"], r["partition"], r["key"] and bytes(r["key"]), r["value"] and bytes(r["value"])): (r["offset"], r["copies"]) for r in drop_retries(topic_df).collect()}
    assert got == {k: (min(v), len(v)) for k, v in groups.items()}


def test_offset_audit_with_small_blocks(topic_df, topic_rows):
    got = {r["partition"]: r for r in offset_audit(topic_df, block=16).collect()}
    for p in range(3):
        rs = sorted((r for r in topic_rows if r[3] == p), key=lambda r: r[4])
        gaps = sum(1 for a, b in zip(rs, rs[1:]) if b[4] - a[4] > 1)
        ooo = sum(1 for a, b in zip(rs, rs[1:]) if b[5] < a[5])
        g = got[p]
        assert (g["messages"], g["gaps"], g["out_of_order"]) == (len(rs), gaps, ooo)
        assert g["missing"] == rs[-1][4] - rs[0][4] + 1 - len(rs)


def test_replay_from_time(topic_df, topic_rows):
    start = T0 + dt.timedelta(seconds=1500)
    got = sorted((r["partition"], r["offset"]) for r in replay_from_time(topic_df, start).collect())
    want = []
    for p in range(3):
        rs = [r for r in topic_rows if r[3] == p]
        first = min((r[4] for r in rs if r[5] >= start), default=None)
        want += [(p, r[4]) for r in rs if first is not None and r[4] >= first]
    assert got == sorted(want)


def test_heavy_hitter_bounds(topic_df, topic_rows):
    s = 0.05
    counts = Counter(r[0] for r in topic_rows if r[0] is not None)
    n = sum(counts.values())
    got = {bytes(r["key"]): r["approx_messages"] for r in heavy_hitters(topic_df, "key", s).collect()}
    for k, c in counts.items():
        if c > 2 * s * n:
            assert k in got
        if c < s * n:
            assert k not in got
        if k in got:
            assert abs(got[k] - c) <= s * n


def test_kafka_offset_options_name_only_given_partitions():
    import json

    from lendflow.sources.topic import kafka_offset_options

    opts = kafka_offset_options({0: ("earliest", 120), 3: (50, "latest")}, "apps")
    assert json.loads(opts["startingOffsets"]) == {"apps": {"0": -2, "3": 50}}
    assert json.loads(opts["endingOffsets"]) == {"apps": {"0": 120, "3": -1}}
