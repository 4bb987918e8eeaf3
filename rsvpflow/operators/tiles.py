"""Map tiles: venue points counted in a grid that gets finer with every zoom level.

At zoom ``z`` the Web Mercator world has ``2^z`` by ``2^z`` tiles, numbered from the north-west. The
four tiles below a tile cover it exactly, so each point is placed once, at the finest level, and
its coarser tiles follow by halving.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MOST_ZOOM = 16


def tile_x(lon: Column, zoom: int) -> Column:
    """Column of the tile; longitude 180 is in the last one."""
    return F.least(F.floor((lon + 180) / 360 * 2**zoom), F.lit(2**zoom - 1)).cast("int")


def tile_y(lat: Column, zoom: int) -> Column:
    """Row of the tile; points nearer to a pole than the map reaches are in its outermost row."""
    # The formula has no value at the poles; 89 degrees are already beyond the map.
    angle = F.radians(F.greatest(F.lit(-89.0), F.least(F.lit(89.0), lat)))
    row = F.floor((1 - F.log(F.tan(angle) + 1 / F.cos(angle)) / F.pi()) / 2 * 2**zoom)
    return F.greatest(F.lit(0), F.least(row, F.lit(2**zoom - 1))).cast("int")


def map_tiles(points: DataFrame, most_zoom: int = MOST_ZOOM) -> DataFrame:
    """Tiles of all zoom levels with their messages ``events_num`` and distinct ``points``.

    ``points`` has one row per coordinate pair: ``event_lon``, ``event_lat``, ``events_num``. Pairs off the map are left out.
    """
    on_map = F.col("event_lon").between(-180, 180) & F.col("event_lat").between(-90, 90)
    finest = points.where(on_map).groupBy(
        tile_x(F.col("event_lon"), most_zoom).alias("x"), tile_y(F.col("event_lat"), most_zoom).alias("y")
    ).agg(F.sum("events_num").alias("events_num"), F.count(F.lit(1)).alias("points"))
    levels = finest.select("*", F.explode(F.sequence(F.lit(0), F.lit(most_zoom))).alias("zoom"))
    coarser = lambda c: F.expr(f"shiftright({c}, {most_zoom} - zoom)").alias(c)
    return levels.groupBy("zoom", coarser("x"), coarser("y")).agg(
        F.sum("events_num").cast("bigint").alias("events_num"), F.sum("points").cast("bigint").alias("points")
    )
