"""Parse bus messages and accept or reject each one with a reason.

A message is parsed once with the fixed schema. The text is wrapped in
``[`` ``]`` before parsing so that one pass also proves that it holds exactly
one JSON object: trailing text, a second object, empty text and a bare
``null`` all fail the wrapped parse or give an array of another size.

A valid message has ``reason`` NULL; otherwise ``reason`` is the first of
``malformed``, ``missing_id``, ``bad_guests``, ``bad_time``, ``bad_topic``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rsvpflow.functions.text import MAX_ISO_MS, MIN_ISO_MS, strict_int, strict_long
from rsvpflow.schema import TOPIC_TYPES_DDL, message_ddl

_TOPIC_TYPES_SCHEMA = f"ARRAY<STRUCT<{TOPIC_TYPES_DDL}>>"
# How the text of a JSON value starts that isn't a string: a number, true, false, an object or an array.
_NOT_A_STRING = r"^(-?[0-9]|true$|false$|[\[{])"
_TOPIC_TEXTS_SCHEMA = "ARRAY<STRUCT<`group`: STRUCT<group_topics: ARRAY<STRING>>>>"
# Strict JSON: no single-quoted strings and no NaN or Infinity (unquoted keys
# and leading zeros are rejected by default).
_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _bad_time(text: Column) -> Column:
    """True for a present, non-empty time that is not epoch ms of years 1-9999."""
    ms = strict_long(text)
    present = text.isNotNull() & (text != "")
    return present & (ms.isNull() | (ms < MIN_ISO_MS) | (ms > MAX_ISO_MS))


def _end_mark(value: Column) -> Column:
    """The id of an object put behind each message: a hash of its text, which the text itself can't hold.

    If the parser does not reach it right after one object, the text holds something else than that object.
    """
    return F.xxhash64(value).cast("string")


def _wrapped(value: Column) -> Column:
    return F.concat(F.lit("["), value, F.lit(',{"rsvp_id":"'), _end_mark(value), F.lit('"}]'))


def _has_non_string_topic_name(topics: Column, value: Column) -> Column:
    """True when some topic of the message has a name that is not a JSON string.

    Topic names are parsed as text, which cannot tell ``5`` from ``"5"``. The
    few messages with a name that could be either are parsed a
    second time with the names as VARIANT; repeated keys then resolve as in
    the main parse (the last one wins).
    """
    typed = F.get(F.from_json(_wrapped(value), _TOPIC_TYPES_SCHEMA, _JSON_OPTIONS), 0)
    not_text = F.exists(
        typed["group"]["group_topics"],
        lambda t: t.isNotNull() & (F.schema_of_variant(t["topic_name"]) != "STRING"),
    )
    suspicious = F.exists(topics, lambda t: t["topic_name"].rlike(_NOT_A_STRING))
    return F.when(suspicious, F.coalesce(not_text, F.lit(False))).otherwise(F.lit(False))


def _has_other_topic(topics: Column, value: Column) -> Column:
    """True when some element of the topic list is not an object.

    The main parse drops a list with such an element. So where it found none although the text
    has topics, or hides letters as escapes, the elements are parsed again as text, which any list passes.
    """
    texts = F.get(F.from_json(_wrapped(value), _TOPIC_TEXTS_SCHEMA, _JSON_OPTIONS), 0)["group"]["group_topics"]
    dropped = topics.isNull() & (value.contains("group_topics") | value.contains("\\u00"))
    return F.when(dropped, texts.isNotNull()).otherwise(F.lit(False))


def parse_messages(bus: DataFrame, columns=None) -> DataFrame:
    """Add the parsed message ``m`` (NULL when malformed) to each bus record.

    ``m`` holds the keys validation needs and those behind the flat
    ``columns`` (all by default).

    The parsed array comes out of a generator (``explode_outer`` of a one-element
    array) rather than a projection. Filters on its fields then stay above the
    generator instead of being pushed below it, so each text is parsed once.
    """
    schema = f"ARRAY<STRUCT<{message_ddl(columns)}>>"
    wrapped = F.from_json(_wrapped(F.col("value")), schema, _JSON_OPTIONS)
    parsed = bus.select("*", F.explode_outer(F.array(wrapped)).alias("m"))
    alone = (F.size("m") == 2) & (F.get("m", 1)["rsvp_id"] == _end_mark(F.col("value")))
    return parsed.withColumn("m", F.when(alone, F.get("m", 0)))


def rejection_reason(m: Column, value: Column) -> Column:
    """The first failing check of a parsed message, NULL when it is valid."""
    guests = m["guests"]
    topics = m["group"]["group_topics"]
    topic_missing = F.coalesce(F.exists(topics, lambda t: t.isNull() | t["topic_name"].isNull()), F.lit(False))
    return (
        F.when(m.isNull(), F.lit("malformed"))
        .when(m["rsvp_id"].isNull(), F.lit("missing_id"))
        .when(guests.isNotNull() & strict_int(guests).isNull(), F.lit("bad_guests"))
        .when(_bad_time(m["mtime"]) | _bad_time(m["event"]["time"]), F.lit("bad_time"))
        .when(topic_missing | _has_non_string_topic_name(topics, value) | _has_other_topic(topics, value), F.lit("bad_topic"))
    )


def validate_messages(bus: DataFrame, columns=None) -> DataFrame:
    """Bus records with the parsed message ``m`` and the rejection ``reason``.

    ``columns`` names the flat fields that will be read from ``m`` (all by
    default); validation itself always sees every key it checks.
    """
    parsed = parse_messages(bus, columns)
    return parsed.withColumn("reason", rejection_reason(F.col("m"), F.col("value")))


def quarantine(validated: DataFrame) -> DataFrame:
    """Rejected records with their reason and raw text, for a quarantine table."""
    return validated.filter(F.col("reason").isNotNull()).select(
        "bus_partition", "bus_offset", "bus_time", "reason", "value"
    )
