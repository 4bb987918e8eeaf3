"""Hand-derived results on fourteen made-up messages."""

from __future__ import annotations

import math

import golden
from rsvpflow.operators import state, topics
from rsvpflow.operators.flatten import flatten_bus
from rsvpflow.operators.validation import validate_messages
from rsvpflow.plans import batch


def _nan_key(x):
    return "NaN" if isinstance(x, float) and math.isnan(x) else x


def test_validation_reasons(spark):
    rows = validate_messages(golden.bus_frame(spark)).collect()
    got = {r.bus_offset: r.reason for r in rows}
    assert {k for k, v in got.items() if v is None} == set(range(1, 10))
    assert {k: v for k, v in got.items() if v is not None} == golden.REASONS


def test_flat_fields(spark):
    flat = {r.bus_offset: r for r in flatten_bus(golden.bus_frame(spark)).collect()}
    one = flat[1]
    assert one.id == "1" and one.mtime == "2021-11-30T19:20:00.120Z" and one.guests == 2
    assert one.event_time == "2021-12-01T18:00:00Z" and one.mem_id == "10" and one.venue_id == "1"
    assert one.group_topics == "Food and Drink,Hiking"
    two = flat[2]
    assert two.mtime == "" and two.venue_lon == -122.42 and two.venue_name == "" and two.mem_id is None
    four = flat[4]
    assert four.venue_id == "" and math.isnan(four.venue_lon) and math.isnan(four.venue_lat)
    update = flat[5]
    assert update.venue_id is None and update.venue_lon == 0.0 and update.event_time == "2021-12-01T18:00:00Z"
    assert flat[6].event_time is None and flat[6].venue_id == "1" and flat[6].group_country == "US"
    seven = flat[7]
    assert seven.event_time == "" and seven.group_topics == ""
    nine = flat[9]
    assert nine.id == "8" and nine.venue_id is None and nine.group_topics == ""
    assert flat[8].group_topics is None and flat[8].group_lon == 0.0


def test_keyword_counts(spark):
    flat = flatten_bus(golden.bus_frame(spark))
    counts = topics.keyword_counts(topics.with_event_date(flat), ["event_date"])
    got = {(r.event_date, r.keyword): r.occ_num for r in counts.collect()}
    assert got == {
        ("2021-12-01", "Food"): 3,
        ("2021-12-01", "Drink"): 2,
        ("2021-12-01", "Hiking"): 2,
        ("2021-12-01", "food"): 1,
        ("2021-12-02", "Art"): 1,
        ("2021-12-02", "Tech"): 1,
        (None, "Chess"): 1,
    }


def test_hot_topic(spark):
    flat = flatten_bus(golden.bus_frame(spark))
    got = {(r.event_date, r.hot_topic, r.occ_num) for r in topics.daily_hot_topic(flat).collect()}
    assert got == {
        ("2021-12-01", "Food", 3),
        ("2021-12-02", "Art", 1),
        ("2021-12-03", "", 0),
        ("", "", 0),
        (None, "Chess", 1),
    }


def test_latest_state(spark):
    latest = {r.id: r for r in state.latest_state(flatten_bus(golden.bus_frame(spark))).collect()}
    assert len(latest) == 8
    one = latest["1"]
    assert one.response == "no" and one.guests == 0
    assert one.venue_id == "1" and one.venue_name == "Hall" and one.venue_lon == 0.0
    assert one.mem_name == "" and one.updates == 2


def test_topic_name_types(spark):
    # Made-up messages probing how a topic name's JSON type is judged.
    texts = [
        '{"rsvp_id":"a","group":{"group_topics":[{"topic_name":5}]}}',
        '{"rsvp_id":"b","group":{"group_topics":[{"topic_name":5,"topic_name":"x"}]}}',
        '{"rsvp_id":"c","extra":{"topic_name":5},"group":{"group_topics":[{"topic_name":"Chess"}]}}',
        '{"rsvp_id":"d","group":{"group_topics":[{"topic_name" : null}]}}',
        '{"rsvp_id":"e","group":{"group_topics":[{"topic_name":"5"}]}}',
        '{"rsvp_id":"f","group":{"group_topics":[{"topic_name":["x"]}]}}',
    ]
    rows = [(0, i, golden.bus_rows()[0][2], t) for i, t in enumerate(texts)]
    bus = spark.createDataFrame(rows, "bus_partition int, bus_offset bigint, bus_time timestamp, value string")
    got = {r.bus_offset: r.reason for r in validate_messages(bus).collect()}
    assert got == {0: "bad_topic", 1: None, 2: None, 3: "bad_topic", 4: None, 5: "bad_topic"}
    flat = {r.id: r.group_topics for r in flatten_bus(bus).collect()}
    assert flat == {"b": "x", "c": "Chess", "e": "5"}


def test_validation_job_writes_quarantine(spark, tmp_path):

    folder = tmp_path / "tables"
    folder.mkdir()
    golden.bus_frame(spark).write.parquet(str(folder / "rsvp_log.parquet"))
    out = str(tmp_path / "validation")
    rows = batch.message_validation(spark, str(folder), out).collect()
    assert all(r.valid == (r.reason is None) for r in rows)
    verdicts = {r.bus_offset: r.reason for r in rows}
    assert {k: v for k, v in verdicts.items() if v} == golden.REASONS
    quarantined = {r.bus_offset: (r.reason, r.value) for r in batch.quarantine_table(spark, out).collect()}
    assert quarantined == {k: (v, golden.MESSAGES[k - 1]) for k, v in golden.REASONS.items()}


# Made-up broken messages and the reason each must get.
STRICT = [
    ('{"rsvp_id":"1"}] junk', "malformed"),
    ('{"rsvp_id":"1"},{"rsvp_id":"2"}', "malformed"),
    ('{"rsvp_id":"1","guests":NaN}', "malformed"),
    ("", "malformed"),
    ('{"rsvp_id":"1","group":{"group_topics":[5]}}', "bad_topic"),
    ('{"rsvp_id":"1","group":{"group_topics":["a"]}}', "bad_topic"),
    ('{"rsvp_id":"1","group":{"group_topics":[[]]}}', "bad_topic"),
    ('{"rsvp_id":"1","group":{"group_topics":[{"topic_name":"A"},5]}}', "bad_topic"),
    ('{"rsvp_id":"1","group":{"group_topics":[{"topic_name":"A"}]}}', None),
    ('{"rsvp_id":"1","group":{"group_topics":[]}}', None),
]


def test_strict_validation(spark):
    rows = [(0, i, None, text) for i, (text, _) in enumerate(STRICT)]
    bus = spark.createDataFrame(rows, "bus_partition int, bus_offset bigint, bus_time timestamp, value string")
    got = {r.bus_offset: r.reason for r in validate_messages(bus).select("bus_offset", "reason").collect()}
    assert got == {i: reason for i, (_, reason) in enumerate(STRICT)}


def test_validation_of_empty_log(spark, tmp_path):
    schema = "bus_partition int, bus_offset bigint, bus_time timestamp, value string"
    spark.createDataFrame([], schema).write.parquet(str(tmp_path / "rsvp_log.parquet"))
    assert batch.message_validation(spark, str(tmp_path)).count() == 0
    assert batch.quarantined_messages(spark, str(tmp_path)).count() == 0
