"""Reports on topics, message fields and withdrawals. All messages here are made up for the tests."""

from __future__ import annotations

import datetime as dt
import itertools
import json
import random

import pytest

import compare
from rsvpflow.operators.topic_sets import group_topic_sets
from rsvpflow.operators.trends import keyword_takeoffs
from rsvpflow.operators.withdrawals import quick_withdrawals
from rsvpflow.plans import batch, learning
from rsvpflow.streaming.withdrawals import WithdrawalLog

BUS = "bus_partition INT, bus_offset BIGINT, bus_time TIMESTAMP, value STRING"
START = dt.datetime(2026, 5, 1, tzinfo=dt.timezone.utc)


def all_topic_sets(groups: dict[str, set[str]]) -> dict[str, tuple[int, float]]:
    """Frequent sets level by level, each counted by looking at all groups."""
    groups = {g: own for g, own in groups.items() if own}
    least = max(5, len(groups) / 50)
    count = lambda items: sum(items <= own for own in groups.values())
    level = {frozenset([t]) for t in set().union(*groups.values())}
    share, found = {}, {}
    while level := {items for items in level if count(items) >= least}:
        for items in level:
            n = count(items)
            if len(items) == 1:
                share[next(iter(items))] = n / len(groups)
                continue
            expected = 1.0
            for topic in items:
                expected *= share[topic]
            found[",".join(sorted(items))] = (n, n / len(groups) / expected)
        level = {a | b for a, b in itertools.combinations(level, 2) if len(a | b) == len(a) + 1}
    return found


def test_topic_sets_equal_brute_force(spark, small):
    rows = batch.bus_flat(spark, small, ["group_id", "group_topics"]).collect()
    groups: dict[str, set[str]] = {}
    for r in rows:
        if r.group_id:
            groups.setdefault(r.group_id, set()).update(t for t in r.group_topics.split(",") if t)
    want = all_topic_sets(groups)
    got = {r.topics: (r.groups, r.lift) for r in learning.group_topic_sets(spark, small).collect()}
    assert {t: n for t, (n, _) in got.items()} == {t: n for t, (n, _) in want.items()}
    assert all(lift == pytest.approx(want[t][1]) for t, (_, lift) in got.items())
    made = [(str(g), ",".join(["a", "b", "c"][: 1 + g % 3] + ["", "a"])) for g in range(30)] * 2 + [("", "a,b"), (None, "a,b"), ("x", ""), ("y", None)]
    table = spark.createDataFrame(made, "group_id STRING, group_topics STRING")
    assert {(r.topics, r.groups) for r in group_topic_sets(table).collect()} == {("a,b", 20), ("a,c", 10), ("b,c", 10), ("a,b,c", 10)}
    assert group_topic_sets(table.limit(0)).count() == 0


def test_planted_takeoffs_are_found_and_flat_series_are_not(spark):
    draw, days, rows = random.Random(5), 60, []
    for k in range(120):
        jump = 20 + k % 25 if k % 6 == 0 else None
        for day in range(days):
            rate = 1.0 if jump is None else (0.4 if day < jump else 6.0)
            n = sum(draw.random() < rate / 20 for _ in range(20))
            if n:
                rows.append((str((START + dt.timedelta(days=day)).date()), f"k{k}", n))
    # One very large day isn't a takeoff, and neither is a steady keyword on the first day only.
    rows += [("2026-05-20", "once", 500), *((str((START + dt.timedelta(days=d)).date()), "steady", 40) for d in range(days)), ("", "k0", 900), (None, "k0", 900)]
    table = spark.createDataFrame(rows, "event_date STRING, keyword STRING, occ_num BIGINT")
    found = {r.keyword: (r.takeoff_date - START.date()).days for r in keyword_takeoffs(table).collect()}
    assert set(found) == {f"k{k}" for k in range(0, 120, 6)}
    assert all(abs(day - 20 - int(k[1:]) % 25) <= 2 for k, day in found.items())
    assert keyword_takeoffs(table.limit(0)).count() == 0


def answers(n: int = 600) -> list[tuple]:
    """Answers of a few RSVPs over some hours, on two bus partitions."""
    draw, rows = random.Random(9), []
    for i in range(n):
        text = {"rsvp_id": str(draw.randrange(25)), "response": draw.choice(["yes", "no", "waitlist"]), "guests": draw.randrange(3)}
        if i % 4:
            text["event"] = {"event_id": f"e{i % 7}"}
        rows.append((i % 2, i, START + dt.timedelta(seconds=draw.choice([0, 30]) + 25 * i), json.dumps(text)))
    return rows


def test_withdrawals_for_any_cut_of_the_stream(spark, tmp_path):
    rows = answers()
    whole = spark.createDataFrame(rows, BUS)
    want = {}
    last: dict[str, tuple] = {}
    for partition, offset, time, text in sorted(rows, key=lambda r: (r[2], r[0], r[1])):
        m = json.loads(text)
        before = last.get(m["rsvp_id"])
        if m["response"] == "no" and before and before[1]["response"] == "yes" and time - before[0] <= dt.timedelta(hours=1):
            want[partition, offset] = (m["rsvp_id"], before[1].get("event", {}).get("event_id"), before[1]["guests"] + 1)
        last[m["rsvp_id"]] = (time, m)
    found = lambda table: {(r.bus_partition, r.bus_offset): (r.id, r.event_id, r.places) for r in table.collect()}
    assert found(quick_withdrawals(batch.flatten_valid(batch.validate_messages(whole)))) == want and len(want) > 50
    for seed in range(2):
        draw, log = random.Random(seed), WithdrawalLog(str(tmp_path / str(seed)))
        assert log.read(spark).count() == 0
        cuts = [0, *sorted(draw.sample(range(1, 600), 5)), 600]
        for epoch, (a, b) in enumerate(zip(cuts, cuts[1:])):
            for _ in range(1 + epoch % 2):  # every other batch runs again, as after a restart
                log.write(spark.createDataFrame(rows[a:b], BUS), epoch)
        assert found(log.read(spark)) == want
        assert log.settled.read(spark).count() < len(want)
