"""Decoding, event time and keyed-JSON encoding on hand-built rows."""

import datetime as dt

from pyspark.sql import functions as F

from lendflow.functions.decode import decode_json, decode_messages, decode_object, encode_keyed_json, is_json_object
from lendflow.functions.timecols import parse_event_time, utc_date
from lendflow.loans import RECORD_FIELDS, RECORD_SCHEMA
from tests.pure import decode

SCHEMA = "a int, d double, s string"


def _decode(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r["j"] for r in df.select(decode_json(F.col("v"), SCHEMA).alias("j")).collect()]


def test_bad_input_gives_all_null(spark):
    out = _decode(spark, ['{"a": 1, "d": 2', "plain text", "", None, "[1, 2]", "{'a': 1}", '{"a":1,}'])
    for r in out:
        assert r is None or (r["a"] is None and r["d"] is None and r["s"] is None)


def test_field_that_does_not_fit_is_null_alone(spark):
    a, b, c, d = _decode(spark, ['{"a": "1", "d": 2.5}', '{"a": 1.5, "s": "x"}', '{"a": 3000000000, "d": 1}', '{"a": true, "d": 2}'])
    assert a["a"] is None and a["d"] == 2.5
    assert b["a"] is None and b["s"] == "x"
    assert c["a"] is None and c["d"] == 1.0
    assert d["a"] is None and d["d"] == 2.0


def test_names_exact_unknown_ignored_last_duplicate_wins(spark):
    a, b = _decode(spark, ['{"A": 1, "x": 2, "d": 1}', '{"a": 1, "a": 2}'])
    assert a["a"] is None and a["d"] == 1.0
    assert b["a"] == 2


def test_nan_and_infinity_bare_or_quoted(spark):
    out = _decode(spark, ['{"d": NaN}', '{"d": "NaN"}', '{"d": Infinity}', '{"d": "-Infinity"}', '{"d": "abc"}'])
    assert out[0]["d"] != out[0]["d"] and out[1]["d"] != out[1]["d"]
    assert out[2]["d"] == float("inf") and out[3]["d"] == float("-inf")
    assert out[4]["d"] is None


def test_number_in_text_field_becomes_text(spark):
    (r,) = _decode(spark, ['{"s": 5}'])
    assert r["s"] == "5"


def test_json_object_check(spark):
    vals = ['{"a": 1}', " {} ", '{"a": NaN}', "[1]", '{"a": 1', "x", None, "{'a': 1}"]
    df = spark.createDataFrame([(v,) for v in vals], "v string")
    got = [r[0] for r in df.select(is_json_object(F.col("v"))).collect()]
    assert got == [True, True, True, False, False, False, False, False]


def test_event_time_grammar_and_zone_independence(spark):
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    vals = [
        ("2026-03-03T12:01:34.044632", dt.datetime(2026, 3, 3, 12, 1, 34, 44632)),
        ("2026-03-03 12:01:34", dt.datetime(2026, 3, 3, 12, 1, 34)),
        ("2026-03-03", dt.datetime(2026, 3, 3)),
        ("2026-03-03T12:01", dt.datetime(2026, 3, 3, 12, 1)),
        ("2026-03-03T12:01Z", dt.datetime(2026, 3, 3, 12, 1)),
        ("2026-03-03T12:01:34+07:00", dt.datetime(2026, 3, 3, 5, 1, 34)),
        ("  2026-03-03T00:00:00\n", dt.datetime(2026, 3, 3)),
        ("2026/03/03T12:01:34", None),
        ("1772468099", None),
        ("2026-3-3", None),
        ("2026-03-03T12:01:34+0700", None),
        ("0000-00-00T00:00:00", None),
        ("unknown", None),
        ("", None),
    ]
    df = spark.createDataFrame([(v,) for v, _ in vals], "v string")
    got = df.select(F.unix_micros(parse_event_time(F.col("v"))).alias("u")).collect()
    epoch = dt.datetime(1970, 1, 1)
    for (text, want), row in zip(vals, got):
        exp = None if want is None else int((want - epoch).total_seconds() * 1_000_000)
        assert row["u"] == exp, text
    day = df.select(utc_date(parse_event_time(F.lit("2026-03-03T23:30:00Z"))).alias("d")).first()["d"]
    assert day == dt.date(2026, 3, 3)
    spark.conf.set("spark.sql.session.timeZone", "America/Chicago")


def test_publish_round_trip(spark):
    # made-up application records for the test, including odd text and a NaN rate
    rows = [
        ("2026-01-01T00:00:00", "id-1", 20000, "RENT", 5000, "MEDICAL", float("nan"), 0.25, "Yes", 1),
        (None, "", None, " rent\n", -5, "ÉDUCATION", 12.5, None, None, None),
        ("x", "id-3", 1, 'quo"te\\', 2, "тест", 10.0, 0.01, "No", 0),
    ]
    df = spark.createDataFrame(rows, RECORD_SCHEMA)
    msgs = encode_keyed_json(df, "application_id", RECORD_FIELDS)
    back = msgs.select(F.col("key"), decode_json(F.col("value").cast("string")).alias("r")).select("key", "r.*").collect()
    assert sorted(r["key"] is None for r in back) == [False, False, True]
    for orig, got in zip(sorted(rows, key=lambda r: r[2] or 0), sorted(back, key=lambda r: r["person_income"] or 0)):
        for i, f in enumerate(RECORD_FIELDS):
            a, b = orig[i], got[f]
            assert (a != a and b != b) or a == b, f


def test_only_one_complete_object_is_decoded(spark):
    # made up: texts that only begin like a record
    texts = ['{"k":5}', ' {"k":5} \n', '{"k":5} junk', '{"k":5}{"k":6}', '{"k":5}}', '{"k":5} junk }', '{"k":5},"y":{"k":6}', '{"k":5},"z":{"k":6}', "[1]", "5", "", None]
    df = spark.createDataFrame([(t,) for t in texts], "v string")
    rows = df.select(decode_object(F.col("v"), "k bigint")["k"].alias("k"), is_json_object(F.col("v")).alias("whole")).collect()
    assert [r["k"] for r in rows] == [5, 5] + [None] * 10
    assert [r["whole"] for r in rows] == [True, True] + [False] * 10


def test_a_repeated_key_keeps_its_last_value_even_if_it_does_not_fit(spark):
    # made-up texts
    texts = [
        '{"person_income":5,"person_income":"x"}', '{"person_income":5,"label":1,"person_income" : 7}', '{"person_income":"x","person_income":7,"label":0}',
        '{"label":1,"loan_intent":"a \\"label\\": b"}', '{"label":1,"extra":{"label":2}}', '{"label":1,\n"label":null,"loan_intent":"A","loan_intent":"B"}',
    ]
    messages = spark.createDataFrame([(None, t.encode(), "t", 0, k, None) for k, t in enumerate(texts)], "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp")
    for r in decode_messages(messages).collect():
        want = decode(texts[r["offset"]].encode())
        assert {f: r[f] for f in want} == want, texts[r["offset"]]
