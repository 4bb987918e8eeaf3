"""Column expressions shared by the batch and streaming jobs.

All of them are built-in Spark SQL expressions, so they run inside
whole-stage code generation with no Python on the data path.
"""

from rsvpflow.functions.text import (
    archive_field,
    event_date,
    iso_utc_millis,
    jvm_double_text,
    strict_int,
    strict_long,
    topic_keywords,
)

__all__ = [
    "archive_field",
    "event_date",
    "iso_utc_millis",
    "jvm_double_text",
    "strict_int",
    "strict_long",
    "topic_keywords",
]
