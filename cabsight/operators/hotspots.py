"""Places where pickups crowd together, however many there are.

The map is cut into small cells. From each cell one climbs to the busiest cell next to it until
none is busier; cells from which one reaches the same peak are one hotspot. Trips are only
counted per cell, so a crowded place is no burden.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cabsight.operators.chains import chain_ends
from cabsight.operators.places import is_usable
from cabsight.session import run_dir

CELLS_PER_DEGREE = 500


def cell_of(longitude: Column, latitude: Column) -> Column:
    """The cell (``x``, ``y``) of a point."""
    return F.struct(F.floor(longitude * CELLS_PER_DEGREE).alias("x"), F.floor(latitude * CELLS_PER_DEGREE).alias("y"))


def uphill(cells: DataFrame) -> DataFrame:
    """Each ``cell`` (``node``) and the busiest (``next``) of it and its eight neighbours by
    ``trips``; the lowest cell on a tie."""
    around = F.explode(F.array(*[
        F.struct((F.col("cell.x") + dx).alias("x"), (F.col("cell.y") + dy).alias("y"))
        for dx in (-1, 0, 1) for dy in (-1, 0, 1)]))
    best = F.min(F.struct((-F.col("trips")).alias("order"), "cell")).cell
    # Cells offer themselves to their neighbours; only those with pickups take part.
    offers = cells.select("trips", "cell", around.alias("node")).groupBy("node").agg(best.alias("next"))
    return offers.join(cells.select(F.col("cell").alias("node")), "node", "left_semi")


def covers(longitudes: Column, latitudes: Column, longitude: Column, latitude: Column) -> Column:
    """Whether a shape, given by its corners in order, holds a point, or has it on its border."""
    corners = F.arrays_zip(longitudes.alias("x"), latitudes.alias("y"))
    following = F.concat(F.slice(corners, 2, F.size(corners)), F.slice(corners, 1, 1))
    sides = F.arrays_zip(corners.alias("a"), following.alias("b"))

    def turn(s: Column) -> Column:
        return (s.b.x - s.a.x) * (latitude - s.a.y) - (s.b.y - s.a.y) * (longitude - s.a.x)

    def on_side(s: Column) -> Column:
        return ((turn(s) == 0) & longitude.between(F.least(s.a.x, s.b.x), F.greatest(s.a.x, s.b.x))
                & latitude.between(F.least(s.a.y, s.b.y), F.greatest(s.a.y, s.b.y)))

    def crossed(s: Column) -> Column:
        # A line from the point to the east crosses the side.
        return ((s.a.y > latitude) != (s.b.y > latitude)) & ((turn(s) > 0) == (s.b.y > s.a.y))

    return F.exists(sides, on_side) | (F.size(F.filter(sides, crossed)) % 2 == 1)


def zones_of_cells(cells: DataFrame, points: DataFrame, shapes: DataFrame) -> DataFrame:
    """``cell`` and ``LocationID``, the zone that holds most of its ``points``, for those of
    ``cells`` where any does; the lowest id on a tie. A point on a border counts for the lowest
    zone. Shapes are laid out over the cells they touch, so points meet only shapes nearby."""
    def span(corners: str) -> Column:
        low, high = F.array_min(corners), F.array_max(corners)
        return F.sequence(F.floor(low * CELLS_PER_DEGREE), F.floor(high * CELLS_PER_DEGREE))

    near = (shapes.where("size(longitudes) > 0").withColumn("x", F.explode(span("longitudes")))
            .withColumn("y", F.explode(span("latitudes")))
            .select(F.struct("x", "y").alias("cell"), "LocationID", "longitudes", "latitudes")
            .join(cells, "cell", "left_semi").groupBy("cell")
            .agg(F.collect_list(F.struct("LocationID", "longitudes", "latitudes")).alias("shapes")))
    inside = F.array_min(F.filter("shapes", lambda s: covers(
        s.longitudes, s.latitudes, F.col("longitude"), F.col("latitude"))).LocationID)
    return (points.join(near, "cell").select("cell", inside.alias("LocationID")).where("LocationID is not null")
            .groupBy("cell", "LocationID").agg((-F.count(F.lit(1))).alias("order"))
            .groupBy("cell").agg(F.min(F.struct("order", "LocationID")).LocationID.alias("LocationID")))


def named_hotspots(spark: SparkSession, trips: DataFrame, shapes: DataFrame, zones: DataFrame,
                   min_share: float = 0.001) -> DataFrame:
    """Hotspots with at least ``min_share`` of all pickups: the cell of the peak (``cell_x``,
    ``cell_y``), ``trip_count``, the mean ``longitude`` and ``latitude`` of its pickups, and
    ``LocationID``, ``zone_name`` and ``borough`` of the zone that the peak lies in, NULL without one.

    ``trips`` has one row for each trip; those without a usable pickup point are left out.
    """
    lon, lat = F.col("pickup_longitude"), F.col("pickup_latitude")
    points = trips.where(is_usable(lon, lat)).select(
        cell_of(lon, lat).alias("cell"), lon.alias("longitude"), lat.alias("latitude"))

    def total(x: str) -> Column:
        # Decimal sums do not depend on the order of rows.
        return F.sum(F.col(x).cast(T.DecimalType(19, 15))).alias(x)

    base = run_dir(spark, "hotspots")
    points.groupBy("cell").agg(F.count(F.lit(1)).alias("trips"), total("longitude"), total("latitude")).write.parquet(
        f"{base}/cells")
    cells = spark.read.parquet(f"{base}/cells")
    n_points = cells.agg(F.sum("trips")).first()[0] or 0
    peaks = chain_ends(spark, uphill(cells))

    def mean(x: str) -> Column:
        return (F.sum(x).cast("double") / F.sum("trips")).alias(x)

    (cells.join(peaks, F.col("cell") == F.col("node")).groupBy(F.col("end").alias("cell"))
     .agg(F.sum("trips").alias("trip_count"), mean("longitude"), mean("latitude"))
     .where(F.col("trip_count") >= F.lit(min_share) * n_points).write.parquet(f"{base}/hotspots"))
    hotspots = spark.read.parquet(f"{base}/hotspots")
    named = zones_of_cells(hotspots.select("cell"), points, shapes)
    return (hotspots.join(named, "cell", "left").join(zones.select("LocationID", "Zone", "Borough"), "LocationID", "left")
            .select(F.col("cell.x").alias("cell_x"), F.col("cell.y").alias("cell_y"), "trip_count", "longitude",
                    "latitude", "LocationID", F.col("Zone").alias("zone_name"), F.col("Borough").alias("borough")))
