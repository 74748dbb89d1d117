"""Decoding and encoding of keyed JSON application messages."""

from __future__ import annotations

import re
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lendflow.functions.timecols import parse_event_time
from lendflow.loans import RECORD_SCHEMA

# Strict JSON: single-quoted strings are not JSON. NaN and Infinity stay
# accepted, bare or quoted, for floating-point fields.
JSON_OPTIONS = {"allowSingleQuotes": "false", "mode": "PERMISSIVE"}


def value_text(value: Column) -> Column:
    """Message bytes read as UTF-8 text."""
    return value.cast("string")


def decode_json(text: Column, schema: T.StructType = RECORD_SCHEMA) -> Column:
    """Parse JSON text against a declared struct schema.

    Names match exactly, unknown keys are ignored and a repeated key keeps its
    last value. A field whose value does not fit its type becomes NULL while
    the others are kept; null, empty, broken or non-object text gives NULL
    for every field.
    """
    return F.from_json(text, schema, JSON_OPTIONS)


def json_object_map(text: Column) -> Column:
    """Top-level members of a JSON object as map<string,string>; NULL if not an object."""
    return F.from_json(text, T.MapType(T.StringType(), T.StringType()), JSON_OPTIONS)


def _enclosed(text: Column) -> Column:
    """The text as a member of a larger object. Only one complete JSON value leaves that object as it should be."""
    return F.concat(F.lit('{"r":'), text, F.lit(',"z":1}'))


def _stands_alone(text: Column) -> Column:
    """True when the text starts like an object and adds no member of its own to the object around it. Only a text with
    something after an inner closing brace can, so only such a text is parsed for this."""
    members = F.map_keys(json_object_map(_enclosed(text)))
    return F.btrim(text, F.lit(" \t\n\r")).startswith("{") & (~text.rlike(r"\}\s*[,\]]") | (members == F.array(F.lit("r"), F.lit("z"))))


def is_json_object(text: Column) -> Column:
    """True when the text parses completely as one JSON object."""
    whole = F.from_json(_enclosed(text), "r map<string,string>, z int", JSON_OPTIONS)
    return F.coalesce(_stands_alone(text) & (whole["z"] == 1) & whole["r"].isNotNull(), F.lit(False))


def _last_of_each(text: Column, fields: list[str]) -> Column:
    """The text with earlier members of a repeated field renamed, so that only the last one is read, whether it fits or not."""
    earlier = f'(?s)"({"|".join(map(re.escape, fields))})"(\\s*:)(?=.*"\\1"\\s*:)'
    # The keys are named once, or Spark would list them for every text.
    again = F.transform(F.array(F.json_object_keys(text)), lambda keys: F.size(keys) > F.size(F.array_distinct(keys)))[0]
    twice = reduce(or_, (F.substring_index(text, f'"{f}"', 2) != text for f in fields))  # a plain search, cheap for the many texts without
    repeated = twice & text.rlike(earlier) & again  # the name may also stand in a member's own object
    return F.when(repeated, F.regexp_replace(text, earlier, '"-"$2')).otherwise(text)


def decode_object(text: Column, schema: T.StructType | str) -> Column:
    """As ``decode_json``, but NULL unless the text is one complete JSON object, with nothing after it."""
    inner = schema if isinstance(schema, T.StructType) else T.StructType.fromDDL(schema)
    whole = F.from_json(_enclosed(_last_of_each(text, inner.names)), T.StructType([T.StructField("r", inner), T.StructField("z", T.IntegerType())]), JSON_OPTIONS)
    return F.when(_stands_alone(text), F.transform(F.array(whole), lambda w: F.when(w["z"] == 1, w["r"]))[0])


def key_text(key: Column) -> Column:
    """Message key bytes as UTF-8 text (NULL for a NULL key)."""
    return key.cast("string")


def flatten_record(df: DataFrame, struct_col: str, fields: list[str]) -> DataFrame:
    """Replace a parsed struct column by its fields, keeping other columns."""
    keep = [c for c in df.columns if c != struct_col]
    return df.select(*keep, *[F.col(f"{struct_col}.{f}").alias(f) for f in fields])


def decode_messages(messages: DataFrame, schema: T.StructType = RECORD_SCHEMA) -> DataFrame:
    """Decode topic rows into application records with event time.

    A value counts only when it parses completely as one JSON object, so
    trailing text after an object makes every field NULL. Input columns:
    key, value, topic, partition, offset, timestamp (broker create time). Output: topic, partition, offset, key, key_text, value,
    msg_timestamp, the record fields and event_timestamp.
    """
    fields = [f.name for f in schema.fields]
    text = value_text(F.col("value"))
    parsed = messages.select(
        "topic",
        "partition",
        "offset",
        "key",
        key_text(F.col("key")).alias("key_text"),
        "value",
        F.col("timestamp").alias("msg_timestamp"),
        F.inline(F.array(decode_object(text, schema))).alias(*fields),  # filters stay above it, so a value is parsed once
    )
    return parsed.withColumn("event_timestamp", parse_event_time(F.col("timestamp")))


def encode_keyed_json(records: DataFrame, key_col: str, fields: list[str]) -> DataFrame:
    """Encode records as (key, value) message bytes.

    The key is the UTF-8 text of ``key_col``, NULL when it is NULL or empty.
    The value is a JSON object of ``fields``; NULL fields are omitted and text
    is written as stored. Non-finite doubles are written so they read back.
    """
    key = F.nullif(F.col(key_col), F.lit("")).cast("binary")
    value = F.to_json(F.struct(*[F.col(f) for f in fields])).cast("binary")
    return records.select(key.alias("key"), value.alias("value"))
