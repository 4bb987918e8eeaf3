"""Turn valid messages into flat typed RSVP records.

Missing values follow the stream job's rules: a missing block gives NULL text
and ``0.0`` coordinates, a missing or null key inside a present block gives
``''`` text and NaN coordinates, and a missing top-level key gives ``''``
(``guests`` 0). Times become ISO-8601 UTC text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rsvpflow.functions.text import iso_utc_millis, strict_double, strict_int, strict_long
from rsvpflow.operators.validation import validate_messages
from rsvpflow.schema import FLAT_COLUMNS, FLAT_SOURCES, FLAT_TYPES

BATCH_MS = 10_000


def _text(block: Column | None, field: Column) -> Column:
    """Block text: NULL without the block, '' for a missing key."""
    value = F.coalesce(field, F.lit(""))
    return value if block is None else F.when(block.isNotNull(), value)


def _coord(block: Column, field: Column) -> Column:
    """Block coordinate: 0.0 without the block, NaN when missing or not numeric."""
    return F.when(block.isNull(), F.lit(0.0)).otherwise(
        F.coalesce(strict_double(field), F.lit(float("nan")))
    )


def _iso_or_empty(text: Column) -> Column:
    return F.coalesce(iso_utc_millis(strict_long(text)), F.lit(""))


def batch_id(bus_time: Column | str = "bus_time", batch_ms: int = BATCH_MS) -> Column:
    """Arrival batch of a record: epoch ms of its bus time divided by the batch length."""
    t = F.col(bus_time) if isinstance(bus_time, str) else bus_time
    return F.floor(F.unix_millis(t) / F.lit(batch_ms)).cast("bigint")


def flat_columns(m: Column, columns=None) -> list[Column]:
    """Flat fields of a valid parsed message in archive order: ``columns``, or all 23."""
    wanted = FLAT_COLUMNS if columns is None else [c for c in FLAT_COLUMNS if c in set(columns)]
    return [expr for _, expr in _flat_expressions(m, wanted)]


def _block(m: Column, name: str, wanted) -> Column | None:
    return m[name] if any(FLAT_SOURCES[c][0] == name for c in wanted) else None


def _flat_expressions(m: Column, wanted):
    blocks = {b: _block(m, b, wanted) for b in ("event", "member", "group", "venue")}
    return [(name, _flat_expression(name, m, blocks)) for name in wanted]


def _flat_expression(name: str, m: Column, blocks: dict) -> Column:
    """One flat field from the parsed message ``m`` and its blocks."""
    block, key = FLAT_SOURCES[name]
    if name == "id":
        return m["rsvp_id"].alias("id")
    if name == "mtime":
        return _iso_or_empty(m["mtime"]).alias("mtime")
    if name == "guests":
        return F.coalesce(strict_int(m["guests"]), F.lit(0)).alias("guests")
    if block is None:
        return _text(None, m[key]).alias(name)
    b = blocks[block]
    if name == "event_time":
        return F.when(b.isNotNull(), _iso_or_empty(b["time"])).alias(name)
    if name == "group_topics":
        # With a lambda function in it, Spark makes all fields in methods short enough for the JVM to compile.
        topics = F.array_join(F.transform(b["group_topics"], lambda t: t["topic_name"]), ",")
        return F.when(b.isNotNull(), F.coalesce(topics, F.lit(""))).alias(name)
    if FLAT_TYPES[name] == "double":
        return _coord(b, b[key]).alias(name)
    return _text(b, b[key]).alias(name)


def flatten_valid(validated: DataFrame, columns=None) -> DataFrame:
    """Flat records of the valid rows of :func:`validate_messages`.

    ``columns`` limits the flat fields to those named (all 23 by default);
    the parse must have been made for at least those fields.

    Keeps the bus position and ``bus_time`` and adds ``batch_id``, the
    10-second arrival batch, and the epoch milliseconds ``mtime_ms`` and
    ``event_ms`` behind the ISO texts (NULL where the text is ``''`` or NULL).
    """
    m = F.col("m")
    wanted = FLAT_COLUMNS if columns is None else list(columns)
    times = []
    if "mtime" in wanted:
        times.append(strict_long(m["mtime"]).alias("mtime_ms"))
    if "event_time" in wanted:
        times.append(F.when(m["event"].isNotNull(), strict_long(m["event"]["time"])).alias("event_ms"))
    return validated.filter(F.col("reason").isNull()).select(
        "bus_partition",
        "bus_offset",
        "bus_time",
        batch_id().alias("batch_id"),
        *flat_columns(m, wanted),
        *times,
    )


def flatten_bus(bus: DataFrame, columns=None) -> DataFrame:
    """Validate and flatten bus records in one pass, keeping ``columns`` (all by default)."""
    return flatten_valid(validate_messages(bus, columns), columns)


def rsvp_flatten(bus: DataFrame) -> DataFrame:
    """Flat records with their bus position and arrival batch."""
    return flatten_bus(bus).select("bus_partition", "bus_offset", "batch_id", *FLAT_COLUMNS)
