"""Erasing members from the archive and the keyed state."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from rsvpflow.operators.erasure import erase_from_archive, erase_from_state


def without(line: str | None, erased: set[str]) -> str | None:
    parts = (line or "").split("\t")
    if len(parts) != 23:
        return None
    if parts[13] in erased:
        parts[13:15] = ["null", "null"]
    return "\t".join(parts)


def test_odd_lines(spark):
    # Lines are made up for the test.
    line = lambda member, name="Ann": "\t".join(["x"] * 13 + [member, name] + [""] * 8)
    rows = [("d", line("7")), ("d", line("7")), ("d", line("77")), (None, line("7", "")), ("d", line("7") + "\t"), ("d", "7"), ("d", None)]
    lines = spark.createDataFrame([(*r, 1) for r in rows], "batch_dir STRING, line STRING, mem_id INT")
    members = spark.createDataFrame([("7", "x")], "mem_id STRING, line STRING")
    erased = line("null", "null")
    got = Counter(map(tuple, erase_from_archive(lines, members).collect()))
    assert got == {("d", erased): 2, ("d", line("77")): 1, (None, erased): 1}
    assert erase_from_archive(lines, members.where(F.lit(False))).count() == 4
    state = spark.createDataFrame([("a", ("7", "Ann")), ("b", ("8", None)), ("c", None)], "row_key STRING, member STRUCT<id: STRING, name: STRING>")
    assert {r.row_key: r.member and r.member.id for r in erase_from_state(state, members).collect()} == {"a": None, "b": "8", "c": None}
