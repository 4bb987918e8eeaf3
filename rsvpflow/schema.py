"""Fixed schemas of the RSVP workload.

The message schema is declared once and never inferred. Every leaf is read as
text and converted afterwards, because ids, times and counts arrive as JSON
numbers or as strings.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Keys of an RSVP message, in message order: the top-level scalars and the
# keys of each block. Unknown keys are ignored.
TOP_KEYS = ["rsvp_id", "mtime", "response", "guests", "visibility"]
BLOCK_KEYS: dict[str, list[str]] = {
    "event": ["event_id", "event_name", "time", "event_url"],
    "member": ["member_id", "member_name"],
    "group": ["group_id", "group_name", "group_city", "group_state", "group_country", "group_lon", "group_lat",
              "group_topics"],
    "venue": ["venue_id", "venue_name", "lon", "lat"],
}

# The message key behind each flat field, as (block, key); block None for a
# top-level key.
FLAT_SOURCES: dict[str, tuple[str | None, str]] = {
    "id": (None, "rsvp_id"),
    "mtime": (None, "mtime"),
    "response": (None, "response"),
    "guests": (None, "guests"),
    "visibility": (None, "visibility"),
    "venue_id": ("venue", "venue_id"),
    "venue_name": ("venue", "venue_name"),
    "venue_lon": ("venue", "lon"),
    "venue_lat": ("venue", "lat"),
    "event_id": ("event", "event_id"),
    "event_name": ("event", "event_name"),
    "event_time": ("event", "time"),
    "event_url": ("event", "event_url"),
    "mem_id": ("member", "member_id"),
    "mem_name": ("member", "member_name"),
    "group_id": ("group", "group_id"),
    "group_name": ("group", "group_name"),
    "group_topics": ("group", "group_topics"),
    "group_lon": ("group", "group_lon"),
    "group_lat": ("group", "group_lat"),
    "group_city": ("group", "group_city"),
    "group_state": ("group", "group_state"),
    "group_country": ("group", "group_country"),
}

# Keys that validation reads, whatever fields a job needs.
VALIDATION_SOURCES: list[tuple[str | None, str]] = [
    (None, "rsvp_id"),
    (None, "guests"),
    (None, "mtime"),
    ("event", "time"),
    ("group", "group_topics"),
]


def _key_type(key: str) -> str:
    return "ARRAY<STRUCT<topic_name: STRING>>" if key == "group_topics" else "STRING"


def message_ddl(columns=None) -> str:
    """Parse schema for validation plus the flat ``columns`` (all fields by default).

    Parsing only the keys a job uses saves the conversion work of every other
    field; the text is still checked in full.
    """
    wanted = set(VALIDATION_SOURCES) | {FLAT_SOURCES[c] for c in (FLAT_SOURCES if columns is None else columns)}
    parts = [f"{key}: {_key_type(key)}" for key in TOP_KEYS if (None, key) in wanted]
    for block, keys in BLOCK_KEYS.items():
        inner = [f"{key}: {_key_type(key)}" for key in keys if (block, key) in wanted]
        if inner:
            parts.append(f"`{block}`: STRUCT<{', '.join(inner)}>")
    return ", ".join(parts)


MESSAGE_DDL = message_ddl()

# The topic list alone, with each name as a VARIANT so that a name that is
# not a JSON string can be told apart from one that is.
TOPIC_TYPES_DDL = "`group`: STRUCT<group_topics: ARRAY<STRUCT<topic_name: VARIANT>>>"

# The 23 fields of a flat RSVP record, in archive order, with their types.
FLAT_FIELDS: list[tuple[str, str]] = [
    ("id", "string"),
    ("mtime", "string"),
    ("response", "string"),
    ("guests", "int"),
    ("visibility", "string"),
    ("venue_id", "string"),
    ("venue_name", "string"),
    ("venue_lon", "double"),
    ("venue_lat", "double"),
    ("event_id", "string"),
    ("event_name", "string"),
    ("event_time", "string"),
    ("event_url", "string"),
    ("mem_id", "string"),
    ("mem_name", "string"),
    ("group_id", "string"),
    ("group_name", "string"),
    ("group_topics", "string"),
    ("group_lon", "double"),
    ("group_lat", "double"),
    ("group_city", "string"),
    ("group_state", "string"),
    ("group_country", "string"),
]
FLAT_COLUMNS = [name for name, _ in FLAT_FIELDS]
FLAT_TYPES = dict(FLAT_FIELDS)

# Position of a message on the bus.
BUS_POSITION = ["bus_partition", "bus_offset"]

# Keyed-state layout: column families and, for each cell, the flat column
# that fills it.
CELL_FAMILIES: list[tuple[str, list[tuple[str, str]]]] = [
    ("basic_info", [("id", "id"), ("mtime", "mtime"), ("response", "response"),
                    ("guests", "guests"), ("visibility", "visibility")]),
    ("venue", [("id", "venue_id"), ("name", "venue_name"), ("lon", "venue_lon"),
               ("lat", "venue_lat")]),
    ("member", [("id", "mem_id"), ("name", "mem_name")]),
    ("event", [("id", "event_id"), ("name", "event_name"), ("time", "event_time"),
               ("url", "event_url")]),
    ("grp", [("id", "group_id"), ("name", "group_name"), ("topics", "group_topics"),
             ("lon", "group_lon"), ("lat", "group_lat"), ("city", "group_city"),
             ("state", "group_state"), ("country", "group_country")]),
]
FAMILY_NAMES = [family for family, _ in CELL_FAMILIES]

CELLS_SCHEMA = T.StructType(
    [T.StructField("row_key", T.StringType())]
    + [
        T.StructField(family, T.StructType([T.StructField(cell, T.StringType()) for cell, _ in cells]))
        for family, cells in CELL_FAMILIES
    ]
)

# Rejection reasons, in the order they are tested.
REJECT_REASONS = ["malformed", "missing_id", "bad_guests", "bad_time", "bad_topic"]
