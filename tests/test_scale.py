"""Jobs whose work must not pile up in one task, in the driver or in pairs that can't matter."""

from __future__ import annotations

from rsvpflow.operators import areas


def test_areas_are_not_broadcast(spark):
    points = spark.createDataFrame([(1.0, 2.0, 3), (1.001, 2.0, 1)], "event_lon DOUBLE, event_lat DOUBLE, events_num BIGINT")
    found = areas.hotspot_areas(points)
    assert [tuple(r) for r in found.collect()] == [(1.0, 2.0, 3, 2, 4)]
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()
