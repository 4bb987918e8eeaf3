"""Areas of nearby venue points."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rsvpflow.operators.graph import connected_components
from rsvpflow.plans.storage import materialize

EARTH_RADIUS_M = 6_371_000.0


def great_circle_m(lon_a: str, lat_a: str, lon_b: str, lat_b: str) -> Column:
    """Distance in metres on a sphere between two points given in degrees (haversine)."""
    a, b = F.radians(lat_a), F.radians(lat_b)
    across = F.pow(F.sin((F.radians(lon_b) - F.radians(lon_a)) / 2), F.lit(2))
    h = F.pow(F.sin((b - a) / 2), F.lit(2)) + F.cos(a) * F.cos(b) * across
    return F.asin(F.sqrt(F.least(h, F.lit(1.0)))) * (2 * EARTH_RADIUS_M)


def hotspot_areas(counts: DataFrame, reach_m: float = 500.0) -> DataFrame:
    """Merge points linked by steps of at most ``reach_m`` into areas.

    ``counts`` holds distinct points ``(event_lon, event_lat, events_num)``. Space is cut
    into cubes so small that all points of one cube are linked, which needs no comparison
    and has no seam at the 180th meridian or the poles. Only points of neighbouring cubes
    are compared, and the linked cubes' components are the areas. The points are never broadcast, as they may be many.
    """
    side = reach_m * 0.99 / math.sqrt(3)
    lon, lat = F.radians("event_lon"), F.radians("event_lat")
    place = {"x": F.cos(lat) * F.cos(lon), "y": F.cos(lat) * F.sin(lon), "z": F.sin(lat)}
    cube = F.struct(*(F.floor(v * (EARTH_RADIUS_M / side)).alias(k) for k, v in place.items()))
    points = materialize(counts.withColumn("cube", cube))

    cubes = points.select("cube").distinct()
    # Two cubes can hold linked points if they are at most two apart; one of each two directions is enough.
    steps = [(x, y, z) for x in range(-2, 3) for y in range(-2, 3) for z in range(-2, 3) if (x, y, z) > (0, 0, 0)]
    around = F.explode(
        F.array(*(F.struct(*((F.col(f"cube.{k}") + d).alias(k) for k, d in zip("xyz", step))) for step in steps))
    )
    near = cubes.select("cube", around.alias("next")).join(cubes.select(F.col("cube").alias("next")).hint("merge"), "next")
    others = points.select(
        F.col("cube").alias("next"), F.col("event_lon").alias("next_lon"), F.col("event_lat").alias("next_lat")
    )
    links = (
        near.join(points.hint("merge"), "cube")
        .join(others.hint("merge"), "next")
        .where(great_circle_m("event_lon", "event_lat", "next_lon", "next_lat") <= reach_m)
        .select("cube", "next")
        .distinct()
    )
    # A link is a member of both its cubes, and a cube is a member of itself.
    link = F.struct("cube", "next")
    edges = links.select(link.alias("mem_id"), F.explode(F.array("cube", "next")).alias("group_id"))
    edges = edges.unionByName(cubes.select(F.struct("cube", F.col("cube").alias("next")).alias("mem_id"), F.col("cube").alias("group_id")))
    areas = connected_components(edges).select(F.col("group_id").alias("cube"), "component")

    peak = F.min(F.struct((-F.col("events_num")).alias("n"), "event_lon", "event_lat"))
    return (
        points.join(areas.hint("merge"), "cube")
        .groupBy("component")
        .agg(peak.alias("peak"), F.count(F.lit(1)).alias("points"), F.sum("events_num").alias("events_num"))
        .select(
            F.col("peak.event_lon").alias("peak_lon"),
            F.col("peak.event_lat").alias("peak_lat"),
            (-F.col("peak.n")).alias("peak_num"),
            "points",
            "events_num",
        )
    )
