"""Learned estimates over trips with Spark MLlib: fare and tip regression,
pickup hotspot clustering, and a seasonal demand forecast.

Training and scoring are distributed MLlib estimators over DataFrames; the
evaluation metrics are Spark aggregates over the scored test rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabsight.functions.features import duration_seconds
from cabsight.operators.places import half_chord_squared
from cabsight.operators.zones import join_zones

EARTH_MILES = 3959.0


def is_test_row(trip_id: str = "trip_id", every: int = 10) -> Column:
    """Held-out rows: trip_id divisible by ``every``; all copies of a record
    fall on the same side."""
    return F.pmod(F.col(trip_id), F.lit(every)) == 0


def regression_report(scored: DataFrame, label: str, baseline: float | None) -> DataFrame:
    """One row: test_rows, baseline_rmse (predicting ``baseline``), rmse of
    ``prediction``, and r2 = 1 - rmse^2 / variance of the test labels."""
    err = F.col("prediction") - F.col(label)
    base = F.lit(baseline).cast("double") - F.col(label)
    out = scored.agg(
        F.count(F.lit(1)).alias("test_rows"),
        F.sqrt(F.avg(base * base)).alias("baseline_rmse"),
        F.sqrt(F.avg(err * err)).alias("rmse"),
        F.var_pop(label).alias("_var"))
    return out.select("test_rows", "baseline_rmse", "rmse",
                      (F.lit(1.0) - F.col("rmse") * F.col("rmse") / F.col("_var")).alias("r2"))


@dataclass
class TrainedRegression:
    """A fitted pipeline, None if there was nothing to learn from, and its held-out report."""

    model: PipelineModel | None
    report: DataFrame


def _fit(stages: list, rows: DataFrame, model_path: str) -> TrainedRegression:
    """Fit ``stages`` on the training rows, save the model and report errors on the held-out ones.
    Without training rows no model is saved, and the report has no errors."""
    train, test = rows.where(~is_test_row()), rows.where(is_test_row())
    mean_label = train.agg(F.avg("label")).first()[0]
    if mean_label is None:
        unknown = F.lit(None).cast("double")
        return TrainedRegression(None, regression_report(test.withColumn("prediction", unknown), "label", None))
    model = Pipeline(stages=stages).fit(train)
    model.write().save(model_path)
    return TrainedRegression(model, regression_report(model.transform(test), "label", mean_label))


def _encoders(columns: Sequence[str]) -> list:
    """Stages that turn the values of ``columns`` into ``<column>_vec``, one place for each value
    seen in training and one for NULL and new values."""
    indexed, encoded = [f"{c}_idx" for c in columns], [f"{c}_vec" for c in columns]
    return [StringIndexer(inputCols=list(columns), outputCols=indexed, handleInvalid="keep"),
            OneHotEncoder(inputCols=indexed, outputCols=encoded, handleInvalid="keep")]


def fare_features(df: DataFrame) -> DataFrame:
    """Model inputs of a trip: distance, wall-clock minutes (on a signed log
    scale, so that meters left running for days do not dominate a linear fit),
    pickup hour and day of week, both zone ids, and the rate code."""
    minutes = duration_seconds() / F.lit(60.0)
    return df.select(
        "trip_id", F.col("fare_amount").alias("label"), "trip_distance",
        (F.signum(minutes) * F.log1p(F.abs(minutes))).alias("trip_minutes"),
        F.hour("tpep_pickup_datetime").alias("pickup_hour"),
        F.dayofweek("tpep_pickup_datetime").alias("pickup_dayofweek"),
        F.col("PULocationID").alias("pickup_zone"),
        F.col("DOLocationID").alias("dropoff_zone"),
        F.col("RateCodeID").alias("rate_code"))


_FARE_CATEGORIES = ("pickup_hour", "pickup_dayofweek", "pickup_zone", "dropoff_zone", "rate_code")


def train_fare_model(trips: DataFrame, model_path: str) -> TrainedRegression:
    """Fit a linear fare model (distance, minutes, and one-hot hour, weekday,
    zones and rate code) on the training rows of ``trips`` (valid, both times
    present), save it to ``model_path`` and report held-out errors; test rows
    are never used for fitting.

    Up to 4,096 features the solver needs a single distributed pass that sums the
    feature Gram matrix; beyond that it makes several passes over the trips.
    """
    rows = fare_features(trips.where(F.col("tpep_pickup_datetime").isNotNull()
                                     & F.col("tpep_dropoff_datetime").isNotNull()))
    stages = [
        *_encoders(_FARE_CATEGORIES),
        VectorAssembler(inputCols=["trip_distance", "trip_minutes",
                                   *[f"{c}_vec" for c in _FARE_CATEGORIES]], outputCol="features"),
        LinearRegression(featuresCol="features", labelCol="label", solver="auto"),
    ]
    return _fit(stages, rows, model_path)


def tip_features(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Inputs of a card-paid trip: fare, pickup hour and day of week, party
    size, and pickup and drop-off borough (from the zone lookup)."""
    card = trips.where((F.col("payment_type") == 1) & F.col("tpep_pickup_datetime").isNotNull())
    with_zones = join_zones(join_zones(card, zones, "PULocationID", "pickup"), zones,
                            "DOLocationID", "dropoff")
    return with_zones.select(
        "trip_id", F.col("tip_amount").alias("label"), "fare_amount",
        F.hour("tpep_pickup_datetime").alias("pickup_hour"),
        F.dayofweek("tpep_pickup_datetime").alias("pickup_dayofweek"),
        "passenger_count",
        F.coalesce("pickup_borough", F.lit("none")).alias("pickup_borough"),
        F.coalesce("dropoff_borough", F.lit("none")).alias("dropoff_borough"))


def train_tip_model(trips: DataFrame, zones: DataFrame, model_path: str) -> TrainedRegression:
    """Fit a linear tip model for card-paid trips (fare, and one-hot hour,
    weekday, party size and boroughs) in one distributed pass, save it and
    report held-out errors against predicting the mean tip."""
    rows = tip_features(trips, zones)
    categories = ["pickup_hour", "pickup_dayofweek", "passenger_count", "pickup_borough",
                  "dropoff_borough"]
    stages = [
        *_encoders(categories),
        VectorAssembler(inputCols=["fare_amount", *[f"{c}_vec" for c in categories]],
                        outputCol="features"),
        LinearRegression(featuresCol="features", labelCol="label", solver="auto"),
    ]
    return _fit(stages, rows, model_path)


def start_features(trips: DataFrame) -> DataFrame:
    """``trips`` with what the duration model knows of them, all of it known at the start: hour
    and kind of day, party size, and the distance between both places on a log scale, in miles;
    0 where a coordinate is unknown. Columns with these names are replaced."""
    places = ("pickup_longitude", "pickup_latitude", "dropoff_longitude", "dropoff_latitude")
    known = F.lit(True)
    for place in places:
        known = known & F.coalesce((F.col(place) != 0) & F.col(place).between(-180, 180), F.lit(False))
    lon_a, lat_a, lon_b, lat_b = map(F.col, places)
    miles = 2 * EARTH_MILES * F.asin(F.sqrt(F.least(half_chord_squared(lon_a, lat_a, lon_b, lat_b), F.lit(1.0))))
    far = F.when(known, F.log(miles + 0.1)).otherwise(0.0)
    weekend = F.dayofweek("tpep_pickup_datetime").isin(1, 7)
    return trips.withColumns({
        "has_places": known.cast("double"), "log_miles": far, "log_miles_squared": far * far,
        "party_size": F.coalesce("passenger_count", F.lit(1)),
        "start_hour": F.hour("tpep_pickup_datetime") + F.when(weekend, 24).otherwise(0)})


def train_duration_model(trips: DataFrame, model_path: str) -> PipelineModel | None:
    """Fit a model of a trip's minutes to the training rows of ``trips`` and save it to
    ``model_path``; None, and nothing saved, without such rows.

    It is linear in the logarithm of the minutes, so it learns typical durations, and meters left
    running for days do not sway it. Fitting takes one pass that sums up the features' products.
    """
    rows = start_features(trips.where(~is_test_row())).withColumn("label", F.log(duration_seconds() / 60.0))
    if rows.isEmpty():
        return None
    model = Pipeline(stages=[
        *_encoders(["start_hour"]),
        VectorAssembler(inputCols=["has_places", "log_miles", "log_miles_squared", "party_size", "start_hour_vec"],
                        outputCol="features"),
        LinearRegression(featuresCol="features", labelCol="label", solver="auto")]).fit(rows)
    model.write().save(model_path)
    return model


def estimate_durations(trips: DataFrame, model_path: str) -> DataFrame:
    """``trip_id`` and ``estimated_minutes`` of trips that start, by a saved duration model.
    Drop-off times, distances and amounts are not needed."""
    known = trips.select("trip_id", "tpep_pickup_datetime", "passenger_count", "pickup_longitude",
                         "pickup_latitude", "dropoff_longitude", "dropoff_latitude")
    return PipelineModel.load(model_path).transform(start_features(known)).select(
        "trip_id", F.exp("prediction").alias("estimated_minutes"))


def duration_report(trips: DataFrame, model_path: str) -> DataFrame:
    """Train and save a duration model, then estimate the held-out trips with the saved one. One
    row: ``test_trips``, ``baseline_mae`` (always the median duration of the training trips) and
    ``mae``, both in minutes; NULL without test or training trips.

    ``trips`` has one row for each trip; those that do not end after they start are left out.
    """
    timed = trips.where(F.col("tpep_dropoff_datetime") > F.col("tpep_pickup_datetime"))
    test = timed.where(is_test_row())
    model = train_duration_model(timed, model_path)
    if model is None:
        return test.agg(F.count(F.lit(1)).alias("test_trips"), F.lit(None).cast("double").alias("baseline_mae"),
                        F.lit(None).cast("double").alias("mae"))
    usual = timed.where(~is_test_row()).agg(F.median(duration_seconds())).first()[0] / 60
    minutes = test.select("trip_id", (duration_seconds() / 60.0).alias("minutes"))
    return minutes.join(estimate_durations(test, model_path), "trip_id").agg(
        F.count(F.lit(1)).alias("test_trips"), F.avg(F.abs(F.col("minutes") - usual)).alias("baseline_mae"),
        F.avg(F.abs(F.col("minutes") - F.col("estimated_minutes"))).alias("mae"))


def pickup_hotspots(trips: DataFrame, k: int = 8, seed: int = 11, max_iter: int = 30) -> DataFrame:
    """Cluster pickup coordinates into ``k`` hotspots with k-means (centres are
    refined until they settle) and report each centre and its trip count.

    Records without coordinates, with 0.0 coordinates or with coordinates off
    the globe are left out. Without any other record there are no hotspots.
    """
    lon, lat = F.col("pickup_longitude"), F.col("pickup_latitude")
    points = trips.where(lon.isNotNull() & lat.isNotNull() & (lon != 0) & (lat != 0)
                         & lon.between(-180, 180) & lat.between(-90, 90)
                         & ~F.isnan(lon) & ~F.isnan(lat)).select(
        lon.alias("pickup_longitude"), lat.alias("pickup_latitude"))
    if points.isEmpty():
        return trips.sparkSession.createDataFrame(
            [], "cluster int, center_longitude double, center_latitude double, trip_count long")
    vectors = VectorAssembler(inputCols=["pickup_longitude", "pickup_latitude"],
                              outputCol="features").transform(points)
    model = KMeans(k=k, seed=seed, maxIter=max_iter, featuresCol="features").fit(vectors)
    centres = [(i, float(c[0]), float(c[1])) for i, c in enumerate(model.clusterCenters())]
    centre_df = trips.sparkSession.createDataFrame(
        centres, "cluster int, center_longitude double, center_latitude double")
    counts = (model.transform(vectors).groupBy(F.col("prediction").cast("int").alias("cluster"))
              .agg(F.count(F.lit(1)).alias("trip_count")))
    return (centre_df.join(counts, "cluster", "left")
            .select("cluster", "center_longitude", "center_latitude",
                    F.coalesce("trip_count", F.lit(0)).alias("trip_count"))
            .orderBy("cluster"))


def fare_outliers(trips: DataFrame, model: PipelineModel | None, rmse: float | None,
                  k: float = 4.0) -> DataFrame:
    """Trips whose metered fare is more than ``k`` held-out rmse away from the
    fare model's estimate for their distance, duration, time and zones: trip_id,
    fare_amount, estimated_fare and residual (fare minus estimate), largest
    deviations first. Scoring is a distributed transform of the trips. Without a model or an rmse
    no trip is an outlier."""
    rows = fare_features(trips.where(F.col("tpep_pickup_datetime").isNotNull()
                                     & F.col("tpep_dropoff_datetime").isNotNull()))
    estimated = model.transform(rows) if model else rows.withColumn("prediction", F.lit(None).cast("double"))
    scored = estimated.select(
        "trip_id", F.col("label").alias("fare_amount"),
        F.col("prediction").alias("estimated_fare"),
        (F.col("label") - F.col("prediction")).alias("residual"))
    return (scored.where(F.abs(F.col("residual")) > F.lit(k) * F.lit(rmse).cast("double"))
            .orderBy(F.abs(F.col("residual")).desc(), "trip_id"))
