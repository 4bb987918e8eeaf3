"""Fourteen hand-written bus messages with hand-derived results.

The messages are made up for the tests. Messages 1-4 arrive in the first
10-second batch and 5-14 in the second; 10-14 are broken in one way each.
"""

from __future__ import annotations

import datetime as dt

MESSAGES = [
    '{"rsvp_id":"1","mtime":1638300000120,"response":"yes","guests":2,"visibility":"public","event":{"event_id":"e1","event_name":"Brunch","time":1638381600000,"event_url":"https://example.com/e1"},"member":{"member_id":10,"member_name":"Sam"},"group":{"group_id":7,"group_name":"Bay","group_city":"SF","group_state":"CA","group_country":"us","group_lon":-122.4,"group_lat":37.8,"group_topics":[{"topic_name":"Food and Drink"},{"topic_name":"Hiking"}]},"venue":{"venue_id":1,"venue_name":"Hall","lon":-122.42,"lat":37.77}}',
    '{"rsvp_id":"2","response":"no","event":{"time":1638388800000},"group":{"group_country":"us","group_topics":[{"topic_name":"Food"},{"topic_name":"food"},{"topic_name":"C++"},{"topic_name":"Self-Improvement"}]},"venue":{"venue_id":2,"lon":"-122.42","lat":37.77}}',
    '{"rsvp_id":"3","event":{"time":1638468000000},"group":{"group_country":"gb","group_topics":[{"topic_name":"Tech"},{"topic_name":"Art"}]},"venue":{"venue_id":3,"lon":-0.0001,"lat":51.5}}',
    '{"rsvp_id":"4","event":{"time":1638554400000},"group":{"group_country":"us","group_topics":[{"topic_name":"AND"},{"topic_name":"Café"}]},"venue":{}}',
    '{"rsvp_id":"1","response":"no","event":{"time":1638381600000},"member":{"member_id":10},"group":{"group_country":"us","group_topics":[{"topic_name":"Food and Drink"},{"topic_name":"Hiking"}]}}',
    '{"rsvp_id":"5","group":{"group_country":"US","group_topics":[{"topic_name":"Chess"}]},"venue":{"venue_id":1,"lon":-122.42,"lat":37.77}}',
    '{"rsvp_id":"6","event":{},"group":{"group_country":"us","group_topics":[]},"venue":{"venue_id":1,"lon":-122.42,"lat":37.77}}',
    '{"rsvp_id":"7"}',
    '{"rsvp_id":8,"event":{"time":1638468000000},"group":{"group_country":"us"},"venue":null}',
    '{"rsvp_id":"9"',
    '{"response":"yes"}',
    '{"rsvp_id":"10","guests":"two"}',
    '{"rsvp_id":"11","mtime":"yesterday"}',
    '{"rsvp_id":"12","group":{"group_country":"us","group_topics":[{"urlkey":"x"}]}}',
]

REASONS = {10: "malformed", 11: "missing_id", 12: "bad_guests", 13: "bad_time", 14: "bad_topic"}

ARCHIVE_LINES = {
    1: "1\t2021-11-30T19:20:00.120Z\tyes\t2\tpublic\t1\tHall\t-122.42\t37.77\te1\tBrunch\t2021-12-01T18:00:00Z\t"
    "https://example.com/e1\t10\tSam\t7\tBay\tFood and Drink,Hiking\t-122.4\t37.8\tSF\tCA\tus",
    3: "3\t\t\t0\t\t3\t\t-1.0E-4\t51.5\t\t\t2021-12-02T18:00:00Z\t\tnull\tnull\t\t\tTech,Art\tNaN\tNaN\t\t\tgb",
}


def bus_rows():
    """(bus_partition, bus_offset, bus_time, value) rows; offset = line number."""
    epoch = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    rows = []
    for line, text in enumerate(MESSAGES, start=1):
        ms = line * 1000 if line <= 4 else 10_000 + line * 100
        rows.append((0, line, epoch + dt.timedelta(milliseconds=ms), text))
    return rows


def bus_frame(spark):
    return spark.createDataFrame(bus_rows(), "bus_partition int, bus_offset bigint, bus_time timestamp, value string")
