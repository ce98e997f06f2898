"""Runs of trips that one taxi could have driven.

A pickup takes the taxi that was freed first among those freed in its zone shortly before. Which
taxis are gone depends on all earlier pickups of the zone, yet zones need not be worked through
pickup by pickup. Taxis go in the order in which they were freed, so a zone's state is one
number: how many of its taxis are gone, taken or no longer waiting. Each pickup turns the number
x into ``min(max(x, lo) + 1, hi)``, and any row of such steps is again ``min(max(x + a, b), c)``.
So every zone is cut into blocks of time, each block is boiled down to a, b and c, a short pass
over these gives the number at each block's start, and then all blocks are linked side by side.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cabsight.functions.aggregates import exact_sum
from cabsight.operators.chains import chain_ends
from cabsight.operators.quality import dedup_trips
from cabsight.schema import DROPOFF, PICKUP
from cabsight.session import run_dir

# Length of a block; taxis must not wait longer than one.
BLOCK_SECONDS = 3600
MICROS = 1_000_000


def _micros(ts: str) -> Column:
    """Microseconds of a wall-clock time since 1970, the same in every session time zone."""
    passed = F.col(ts) - F.lit("1970-01-01").cast("timestamp_ntz")
    parts = {"DAY": 86_400 * MICROS, "HOUR": 3600 * MICROS, "MINUTE": 60 * MICROS, "SECOND": MICROS}
    return sum(((F.extract(F.lit(part), passed) * F.lit(size).cast("long")).cast("long") for part, size in parts.items()),
               F.lit(0))


def _blocks(trips: DataFrame, wait: int) -> DataFrame:
    """One row for each zone and block of time: its pickups, and the taxis ``freed`` in it or up
    to ``wait`` before it, each as (time, trip_id) in order."""
    length = BLOCK_SECONDS * MICROS

    def event(zone: str, at: Column, block: Column, is_freed: bool) -> Column:
        place = F.struct(at.alias("at"), F.col("trip_id"))
        none = F.lit(None).cast("struct<at:bigint,trip_id:bigint>")
        return F.struct(F.col(zone).alias("zone"), block.alias("block"), (place if is_freed else none).alias("freed"),
                        (none if is_freed else place).alias("pickup"))

    start, end = F.col("start"), F.col("end")
    own, later = F.floor(end / length), F.floor((end + wait) / length)
    events = F.array(event("PULocationID", start, F.floor(start / length), False),
                     event("DOLocationID", end, own, True),
                     F.when(later > own, event("DOLocationID", end, later, True)))
    return (trips.select(F.explode(events).alias("e")).where("e is not null").select("e.*").groupBy("zone", "block")
            .agg(F.array_sort(F.collect_list("freed")).alias("freed"),
                 F.array_sort(F.collect_list("pickup")).alias("pickups")))


def _reach(freed: list[int], at: int, wait: int) -> tuple[int, int]:
    """First and last place (exclusive) of the taxis that a pickup can take if none is gone."""
    return bisect_left(freed, at - wait), bisect_right(freed, at)


def _boil_down(wait: int):
    def run(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            rows = []
            for zone, block, freed, pickups in part.itertuples(index=False):
                freed = freed.tolist()
                a, b, c = 0, 0, len(freed)
                for at in pickups.tolist():
                    lo, hi = _reach(freed, at, wait)
                    a, b, c = a + 1, max(b, lo) + 1, min(max(c, lo) + 1, hi)
                # Taxis that the next block no longer lists.
                old = bisect_left(freed, (block + 1) * BLOCK_SECONDS * MICROS - wait)
                rows.append((zone, block, a, b, c, old))
            yield pd.DataFrame(rows, columns=["zone", "block", "a", "b", "c", "old"])
    return run


def _starts(blocks: pd.DataFrame) -> pd.DataFrame:
    """How many of the taxis that each block of one zone lists are gone at its start."""
    blocks = blocks.sort_values("block")
    gone, before, out = 0, None, []
    for block, a, b, c, old in blocks[["block", "a", "b", "c", "old"]].itertuples(index=False):
        gone = gone if before == block - 1 else 0
        out.append(gone)
        gone, before = max(min(max(gone + a, b), c) - old, 0), block
    return pd.DataFrame({"zone": blocks["zone"], "block": blocks["block"], "gone": out})


def _link(wait: int):
    def run(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            rows = []
            for gone, freed, freed_by, pickups, riders in part.itertuples(index=False):
                freed = freed.tolist()
                for at, trip in zip(pickups.tolist(), riders):
                    lo, hi = _reach(freed, at, wait)
                    gone = max(gone, lo)
                    if gone < hi:
                        rows.append((trip, freed_by[gone], at - freed[gone]))
                        gone += 1
            yield pd.DataFrame(rows, columns=["trip_id", "previous", "waited"]).astype("int64")
    return run


def linked_trips(spark: SparkSession, trips: DataFrame, max_wait_minutes: int = 15) -> DataFrame:
    """``trip_id``, the ``previous`` trip of its taxi and the microseconds ``waited`` between
    them, for all trips whose taxi had one. ``trips`` has ``trip_id``, both zone ids, and ``start``
    and ``end`` in microseconds. A task holds the trips of some blocks of a zone at a time."""
    wait = max_wait_minutes * 60 * MICROS
    if wait > BLOCK_SECONDS * MICROS:
        raise ValueError(f"taxis can wait {BLOCK_SECONDS // 60} minutes at most")
    path = f"{run_dir(spark, 'taxi_runs')}/blocks"
    _blocks(trips, wait).write.parquet(path)
    blocks = spark.read.parquet(path)
    steps = blocks.select("zone", "block", "freed.at", F.col("pickups.at").alias("pickups")).mapInPandas(
        _boil_down(wait), "zone int, block long, a long, b long, c long, old long")
    starts = steps.groupBy("zone").applyInPandas(_starts, "zone int, block long, gone long")
    return blocks.where("size(pickups) > 0 and size(freed) > 0").join(starts, ["zone", "block"]).select(
        "gone", F.col("freed.at").alias("freed"), F.col("freed.trip_id").alias("freed_by"),
        F.col("pickups.at").alias("pickups"), F.col("pickups.trip_id").alias("riders")).mapInPandas(
        _link(wait), "trip_id long, previous long, waited long")


def taxi_runs(spark: SparkSession, trips: DataFrame, max_wait_minutes: int = 15) -> DataFrame:
    """The fewest runs that cover all trips, if a taxi waits at most ``max_wait_minutes`` in the
    zone of its last drop-off: ``run_id`` (its first trip), ``trip_count``, ``run_start``,
    ``run_end``, ``waiting_minutes`` and ``revenue``.

    Pickups are served by time, ties by trip_id. Trips that do not end after they start, or lack
    a time, are left out; copies of a record count once.
    """
    once = dedup_trips(trips.where(F.col(DROPOFF) > F.col(PICKUP)).select(
        "trip_id", "PULocationID", "DOLocationID", PICKUP, DROPOFF, "total_amount"))
    path = f"{run_dir(spark, 'taxi_runs')}/linked"
    timed = once.select("trip_id", "PULocationID", "DOLocationID", _micros(PICKUP).alias("start"),
                        _micros(DROPOFF).alias("end"))
    once.join(linked_trips(spark, timed, max_wait_minutes), "trip_id", "left").write.parquet(path)
    linked = spark.read.parquet(path)
    first = chain_ends(spark, linked.select(
        F.col("trip_id").alias("node"), F.coalesce("previous", "trip_id").alias("next")))
    return (linked.join(first, F.col("trip_id") == F.col("node")).groupBy(F.col("end").alias("run_id"))
            .agg(F.count(F.lit(1)).alias("trip_count"), F.min(PICKUP).alias("run_start"),
                 F.max(DROPOFF).alias("run_end"),
                 (F.coalesce(F.sum("waited"), F.lit(0)) / (60.0 * MICROS)).alias("waiting_minutes"),
                 exact_sum("total_amount").alias("revenue")))
