"""Taxi zones of trips that are known only by their coordinates.

A zone's centre is the mean place of its pickups. A point belongs to the zone with the nearest
centre. Points are not compared with all centres: a grid is laid over the map, and for each cell
that holds a point, the index lists the few centres that can be nearest to any place in the cell.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cabsight.session import run_dir

# Side of a grid cell, in degrees.
CELL = 0.005
# No place in a cell is farther than this from its middle, in radians; a little is added for rounding.
_HALF_DIAGONAL = math.radians(CELL) * 0.708


def is_usable(longitude: Column, latitude: Column) -> Column:
    """Whether a point can be a real one: within the map, and neither coordinate is 0 or NULL."""
    return F.coalesce(longitude.between(-180, 180) & latitude.between(-90, 90)
                      & (longitude != 0) & (latitude != 0), F.lit(False))


def zone_centres(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Mean pickup place of every zone, to 6 decimals: ``LocationID``, ``Borough``, ``longitude``
    and ``latitude``. Zones of unknown borough, and ids that ``zones`` lacks, have no centre."""
    longitude, latitude = F.col("pickup_longitude"), F.col("pickup_latitude")

    def mean(x: Column) -> Column:
        # Decimal sums do not depend on the order of rows.
        return F.round(F.avg(x.cast(T.DecimalType(19, 15))), 6).cast("double")

    means = trips.where(is_usable(longitude, latitude)).groupBy(F.col("PULocationID").alias("LocationID")).agg(
        mean(longitude).alias("longitude"), mean(latitude).alias("latitude"))
    known = zones.where("Borough <> 'Unknown'").select("LocationID", "Borough")
    return known.join(means, "LocationID").select("LocationID", "Borough", "longitude", "latitude")


def half_chord_squared(lon_a: Column, lat_a: Column, lon_b: Column, lat_b: Column) -> Column:
    """Grows with the great-circle distance of two points: the squared sine of half its angle."""
    up, along = F.sin(F.radians(lat_b - lat_a) / 2), F.sin(F.radians(lon_b - lon_a) / 2)
    return F.pow(up, 2.0) + F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b)) * F.pow(along, 2.0)


def _cell(longitude: Column, latitude: Column) -> list[Column]:
    usable = is_usable(longitude, latitude)
    return [F.when(usable, F.floor(x / CELL).cast("int")).alias(name)
            for x, name in ((longitude, "cell_x"), (latitude, "cell_y"))]


def grid_index(cells: DataFrame, centres: DataFrame) -> DataFrame:
    """``near`` for every cell (``cell_x``, ``cell_y``): the centres that can be nearest to a
    place in it. ``centres`` has one row for each zone of a lookup, so every task gets all of them."""
    known = F.broadcast(centres.dropna(subset=["longitude", "latitude"]))
    lon, lat = F.col("longitude"), F.col("latitude")

    def with_centres(df: DataFrame) -> DataFrame:
        middle = (F.col("cell_x") + 0.5) * CELL, (F.col("cell_y") + 0.5) * CELL
        return df.crossJoin(known).withColumn("far", half_chord_squared(*middle, lon, lat))

    # Only the least distance is kept of all pairs, and then the pairs that are not much farther,
    # so no more than a few centres of each cell are held and sorted.
    least = with_centres(cells).groupBy("cell_x", "cell_y").agg(F.min("far").alias("least"))
    close = with_centres(least).where(F.sqrt("far") <= F.sqrt("least") + _HALF_DIAGONAL + 1e-9)
    best = F.min(F.struct("far", "longitude", "latitude")).over(Window.partitionBy("cell_x", "cell_y"))
    # The places as near to a centre as to the middle's nearest one lie on a plane through the
    # earth. If the whole cell is on the other side of it, the centre is never the nearest.
    apart = half_chord_squared(lon, lat, F.col("best.longitude"), F.col("best.latitude"))
    return (close.withColumn("best", best)
            .where(F.col("far") - F.col("best.far") <= _HALF_DIAGONAL * F.sqrt(apart) + 1e-12)
            .groupBy("cell_x", "cell_y")
            .agg(F.collect_list(F.struct("LocationID", "Borough", "longitude", "latitude")).alias("near")))


def add_nearest_zones(spark: SparkSession, trips: DataFrame, centres: DataFrame) -> DataFrame:
    """``trips`` with ``pickup_zone_id``, ``pickup_borough``, ``dropoff_zone_id`` and
    ``dropoff_borough``, those of the nearest centre by great-circle distance; the lowest id on a
    tie, and NULL for unusable points. The trips' own zone ids are not looked at.

    The index is written out, so Spark knows its size and sends it to every task only if small.
    """
    ends = {end: (F.col(f"{end}_longitude"), F.col(f"{end}_latitude")) for end in ("pickup", "dropoff")}
    cells = trips.select(F.explode(F.array(*[F.struct(*_cell(*p)) for p in ends.values()])).alias("cell"))
    path = f"{run_dir(spark, 'zone_grid')}/index"
    grid_index(cells.select("cell.*").dropna().distinct(), centres).write.parquet(path)
    index = spark.read.parquet(path)
    out = trips
    for end, (lon, lat) in ends.items():
        x, y = _cell(lon, lat)
        near = index.select(F.struct("cell_x", "cell_y").alias("_cell"), F.col("near").alias("_near"))
        found = F.array_min(F.transform("_near", lambda c: F.struct(
            half_chord_squared(lon, lat, c.longitude, c.latitude).alias("far"), c.alias("zone")))).zone
        out = (out.join(near, F.struct(x, y) == F.col("_cell"), "left").withColumn("_zone", found)
               .withColumns({f"{end}_zone_id": F.col("_zone.LocationID"), f"{end}_borough": F.col("_zone.Borough")})
               .drop("_cell", "_near", "_zone"))
    return out
