"""Keyed RSVP state: the latest value of every field per RSVP id.

Updates merge column by column: each field takes its value from the
last-arriving row of the id in which it is not NULL. ``''`` and ``0.0``
therefore overwrite earlier values, while a message without a venue block
keeps the earlier venue id and name. Arrival order is ``(bus_time,
bus_partition, bus_offset)``; the message's own ``mtime`` never decides.

The merge is one aggregation per id, the maximum of values stamped with their
arrival; Spark combines it partially on the map side, so even an id with very
many updates ships one row per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rsvpflow.functions.text import jvm_double_text, strict_int
from rsvpflow.schema import CELL_FAMILIES, FAMILY_NAMES, FLAT_COLUMNS, FLAT_SOURCES, FLAT_TYPES

ARRIVAL = ["bus_time", "bus_partition", "bus_offset"]


# Fields of one message that are NULL together, by block: a message has a block or it hasn't.
# Top-level fields and coordinates are never NULL.
_NEVER_NULL = "message"


def _together(name: str) -> str:
    block, _ = FLAT_SOURCES[name]
    return _NEVER_NULL if block is None or FLAT_TYPES[name] == "double" else block


def _fields(df: DataFrame) -> list[str]:
    """The flat fields other than ``id`` that ``df`` carries, in archive order."""
    return [c for c in FLAT_COLUMNS if c != "id" and c in df.columns]


def partial_state(flat: DataFrame, order: list[str] | None = None, by_block: bool = True) -> DataFrame:
    """Mergeable latest state per id: the last non-NULL values, stamped with their arrival.

    Fields that are NULL together share a stamp; ``by_block=False`` stamps each field by itself,
    for rows that can lack single fields. A stamped value is ``latest_<name>: struct(<order columns>,
    <fields>)``; the latest is the largest struct. Partial states of any split of the rows merge into the state of
    all of them (:func:`merge_partial_states`), whatever the order in which
    the parts arrive, which is what lets a stream keep state batch by batch
    and compact it later.
    """
    order = order or ARRIVAL
    groups: dict[str, list[str]] = {}
    for name in _fields(flat):
        groups.setdefault(_together(name) if by_block else name, []).append(name)
    stamped = []
    for group, fields in groups.items():
        value = F.struct(*order, *fields)
        known = value if group == _NEVER_NULL else F.when(F.col(fields[0]).isNotNull(), value)
        stamped.append(F.max(known).alias(f"latest_{group}"))
    return flat.groupBy("id").agg(*stamped, F.count(F.lit(1)).alias("updates"), F.max("bus_time").alias("last_bus_time"))


def _stamped_columns(partial: DataFrame) -> list[str]:
    return [c for c in partial.columns if c.startswith("latest_")]


def merge_partial_states(partials: DataFrame) -> DataFrame:
    """Merge rows of partial states that share an id."""
    return partials.groupBy("id").agg(
        *[F.max(c).alias(c) for c in _stamped_columns(partials)],
        F.sum("updates").cast("bigint").alias("updates"),
        F.max("last_bus_time").alias("last_bus_time"),
    )


def finish_state(partial: DataFrame) -> DataFrame:
    """Plain latest-state rows from a partial state."""
    held = {f: F.col(c)[f].alias(f) for c in _stamped_columns(partial) for f in partial.schema[c].dataType.names}
    return partial.select("id", *[held[f] for f in FLAT_COLUMNS if f in held], "updates", "last_bus_time")


def latest_state(
    flat: DataFrame, order: list[str] | None = None, with_meta: bool = True, by_block: bool = True
) -> DataFrame:
    """One row per id with the latest non-NULL value of each flat field.

    Rows are ordered by ``order`` (arrival order by default). With
    ``with_meta``, ``updates`` counts the id's rows (re-sends included) and
    ``last_bus_time`` is the arrival time of the last one. ``by_block``: see :func:`partial_state`.
    """
    if order is not None and "bus_time" not in flat.columns:
        flat = flat.withColumn("bus_time", F.lit(None).cast("timestamp"))
    latest = finish_state(partial_state(flat, order, by_block))
    return latest if with_meta else latest.drop("updates", "last_bus_time")


def _cell_text(flat_column: str) -> Column:
    c = F.col(flat_column)
    if FLAT_TYPES[flat_column] == "double":
        return jvm_double_text(c)
    return c.cast("string")


def to_cells(flat: DataFrame) -> DataFrame:
    """Flat rows as keyed-state rows: ``row_key`` and five families of text cells.

    Guests are written in decimal and coordinates as JVM double text. A
    family whose cells are all NULL is NULL.
    """
    families = []
    for family, cells in CELL_FAMILIES:
        texts = [_cell_text(src).alias(cell) for cell, src in cells]
        any_cell = F.coalesce(*[F.col(src).cast("string") for _, src in cells]).isNotNull()
        families.append(F.when(any_cell, F.struct(*texts)).alias(family))
    return flat.select(F.col("id").alias("row_key"), *families)


def merge_cells(stored: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert keyed-state rows: every non-NULL cell of ``updates`` wins.

    Both sides have the keyed-state layout; ``updates`` holds at most one row
    per key (the latest state of the new messages). Cells an update leaves
    NULL keep their stored value, keys without an update are unchanged, and a
    family with no cell left is NULL.
    """
    s, u = stored.alias("s"), updates.alias("u")
    joined = s.join(u, F.col("s.row_key") == F.col("u.row_key"), "full_outer")
    families = []
    for family, cells in CELL_FAMILIES:
        merged = [
            F.coalesce(F.col(f"u.{family}.{cell}"), F.col(f"s.{family}.{cell}")).alias(cell) for cell, _ in cells
        ]
        any_cell = F.coalesce(*[m for m in merged]).isNotNull()
        families.append(F.when(any_cell, F.struct(*merged)).alias(family))
    return joined.select(F.coalesce("u.row_key", "s.row_key").alias("row_key"), *families)


def cells_to_flat(cells: DataFrame) -> DataFrame:
    """Keyed-state rows as typed flat records.

    Text cells are copied; ``guests`` is read as an int and coordinates as
    doubles, NULL where the text is not a number.
    """
    cols = {"id": F.col("row_key")}
    for family, mapping in CELL_FAMILIES:
        for cell, flat_column in mapping:
            if flat_column == "id":
                continue
            text = F.col(family)[cell]
            kind = FLAT_TYPES[flat_column]
            if kind == "int":
                cols[flat_column] = strict_int(text)
            elif kind == "double":
                cols[flat_column] = text.try_cast("double")
            else:
                cols[flat_column] = text
    return cells.select(*[cols[c].alias(c) for c in FLAT_COLUMNS])


def state_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Keys that ``after`` inserts or changes relative to ``before``.

    ``change`` is ``insert`` or ``update``; ``families`` lists the families
    that differ, in layout order (all of them for an insert). NULL compares
    as a value.
    """
    b, a = before.alias("b"), after.alias("a")
    joined = a.join(b, F.col("a.row_key") == F.col("b.row_key"), "left")
    inserted = F.col("b.row_key").isNull()
    differs = [
        F.when(inserted | ~F.col(f"a.{f}").eqNullSafe(F.col(f"b.{f}")), F.lit(f)) for f in FAMILY_NAMES
    ]
    return (
        joined.select(
            F.col("a.row_key").alias("row_key"),
            F.when(inserted, F.lit("insert")).otherwise(F.lit("update")).alias("change"),
            F.filter(F.array(*differs), lambda x: x.isNotNull()).alias("families"),
        )
        .filter(F.size("families") > 0)
    )
