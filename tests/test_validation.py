"""Acceptance of messages whose topic lists and ends are not what they seem. All messages are made up for the tests."""

from __future__ import annotations

import json
import random

import pytest

from rsvpflow.operators.validation import validate_messages


def reasons(spark, texts: list[str]) -> list[str | None]:
    rows = spark.createDataFrame(list(enumerate(texts)), "bus_offset BIGINT, value STRING")
    found = validate_messages(rows).select("bus_offset", "reason").collect()
    return [r.reason for r in sorted(found)]


def element(draw: random.Random):
    return draw.choice([
        {"topic_name": "A"}, {"topic_name": "B, {x", "urlkey": 1}, {"topic_name": 5}, {"topic_name": None}, {"topic_name": []}, {"topic_name": {}},
        {"topic_name": True}, {"urlkey": "y"}, "b", "{}", '{"topic_name":"q"}', "}, {", 1, 2.5, True, None, [{"topic_name": "A"}], [],
    ])


def test_topic_lists_of_anything(spark):
    draw = random.Random(1)
    lists = [[element(draw) if draw.random() < 0.3 else {"topic_name": "ok"} for _ in range(draw.randrange(5))] for _ in range(3000)]
    fine = lambda topic: isinstance(topic, dict) and isinstance(topic.get("topic_name"), str)
    want = [None if all(map(fine, topics)) else "bad_topic" for topics in lists]
    texts = [json.dumps({"rsvp_id": str(i), "group": {"group_topics": topics}}) for i, topics in enumerate(lists)]
    assert reasons(spark, texts) == want
    assert 500 < want.count(None) < 2500


@pytest.mark.parametrize(
    ("text", "reason"),
    [
        ('{"rsvp_id":"1"},{"rsvp_id":"end of message"}] junk', "malformed"),
        ('{"rsvp_id":"1"},{"rsvp_id":"2"}', "malformed"),
        ('{"rsvp_id":"1"}]', "malformed"),
        ('{"rsvp_id":"end of message"}', None),
        ('{"rsvp_id":"1","group":{"group_topics":null}}', None),
        ('{"rsvp_id":"1","group":{"group_topics":[{"topic_name":"A"},"b"]}}', "bad_topic"),
        (r'{"rsvp_id":"1","group":{"group_\u0074opics":["x"]}}', "bad_topic"),
        ('{"rsvp_id":"1","group":null,"note":"group_topics"}', None),
    ],
)
def test_single_messages(spark, text, reason):
    assert reasons(spark, [text]) == [reason]
