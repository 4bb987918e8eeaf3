"""Text, number and time expressions.

Every function takes and returns :class:`~pyspark.sql.Column` objects and is
independent of the session time zone: times are computed from epoch
milliseconds with integer arithmetic, so a cluster with any default zone gives
the same UTC text.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MS_PER_DAY = 86_400_000
# Epoch milliseconds of 0001-01-01T00:00:00Z and 9999-12-31T23:59:59.999Z,
# the range of times that can be written as a four-digit UTC year.
MIN_ISO_MS = -62_135_596_800_000
MAX_ISO_MS = 253_402_300_799_999

# Pattern of a decimal integer with an optional sign, whole text.
_INTEGER_TEXT = r"\A[+-]?[0-9]+\z"
# Pattern of a decimal number with an optional fraction and exponent, whole text.
_NUMBER_TEXT = r"\A[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
# Separators of topic keywords: a comma or a run of ASCII white space.
_KEYWORD_SPLIT = r",|[ \t\n\x0B\f\r]+"
# ASCII control characters and spaces at either end of a piece.
_EDGE_CONTROL = r"^[\x00-\x20\x7F]+|[\x00-\x20\x7F]+$"
# A keyword is made only of ASCII letters, digits and underscore.
_WORD = r"\A[A-Za-z0-9_]+\z"
# Keywords dropped in any letter case.
DEFAULT_STOPWORDS = ("and",)


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def strict_int(text: Column | str) -> Column:
    """Text of a signed decimal integer in int range as an int, else NULL."""
    t = _c(text)
    return F.when(t.rlike(_INTEGER_TEXT), t.try_cast("int"))


def strict_double(text: Column | str) -> Column:
    """Text of a decimal number, or ``NaN``, as a double, else NULL (``37.5d`` is no number)."""
    t = _c(text)
    return F.when(t.rlike(_NUMBER_TEXT) | (t == "NaN"), t.try_cast("double"))


def strict_long(text: Column | str) -> Column:
    """Text of a signed decimal integer in bigint range as a bigint, else NULL."""
    t = _c(text)
    return F.when(t.rlike(_INTEGER_TEXT), t.try_cast("bigint"))


def iso_utc_millis(ms: Column | str) -> Column:
    """Epoch milliseconds as ISO-8601 UTC text.

    ``2021-11-30T19:20:00.120Z``; a whole second has no fraction
    (``2021-12-01T18:00:00Z``). NULL stays NULL.
    """
    m = _c(ms).cast("bigint")
    day = F.floor(m / F.lit(MS_PER_DAY)).cast("int")
    tod = F.pmod(m, F.lit(MS_PER_DAY))
    frac = tod % 1000

    def two(x: Column) -> Column:
        return F.lpad(x.cast("string"), 2, "0")

    return F.concat(
        F.date_format(F.date_from_unix_date(day), "yyyy-MM-dd"),
        F.lit("T"),
        two(F.floor(tod / 3_600_000)),
        F.lit(":"),
        two(F.floor(tod / 60_000) % 60),
        F.lit(":"),
        two(F.floor(tod / 1000) % 60),
        F.when(frac != 0, F.concat(F.lit("."), F.lpad(frac.cast("string"), 3, "0"))).otherwise(F.lit("")),
        F.lit("Z"),
    )


def jvm_double_text(x: Column | str) -> Column:
    """A double as JVM text: ``-122.42``, ``-1.0E-4``, ``1.0E7``, ``NaN``, ``0.0``."""
    return _c(x).cast("string")


def event_date(event_time: Column | str) -> Column:
    """The UTC day of an ISO event time: its first 10 characters."""
    return F.substring(_c(event_time), 1, 10)


def topic_keywords(topics: Column | str, stopwords: tuple[str, ...] = DEFAULT_STOPWORDS) -> Column:
    """Keywords of a comma-joined topic list, in order, duplicates kept.

    The list is split at every comma and every run of ASCII white space, each
    piece loses ASCII control characters and spaces at both ends, and pieces
    made only of ASCII letters, digits and ``_`` are kept unless their lower
    case is a stop word. ``Food and Drink`` gives ``Food`` and ``Drink``;
    ``C++`` and ``Café`` are dropped whole. NULL gives NULL.
    """
    stops = [s.lower() for s in stopwords]
    pieces = F.transform(F.split(_c(topics), _KEYWORD_SPLIT), lambda p: F.regexp_replace(p, _EDGE_CONTROL, ""))

    def keep(p: Column) -> Column:
        return p.rlike(_WORD) & ~F.lower(p).isin(stops) if stops else p.rlike(_WORD)

    return F.filter(pieces, keep)


def archive_field(value: Column | str) -> Column:
    """A flat field as archive text: tab, CR and LF become one space each."""
    return F.translate(_c(value).cast("string"), "\t\r\n", "   ")
