"""Reconstruct hires from bike lock messages and reconcile them with recorded trips."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    explode,
    least,
    lit,
    sequence,
    struct,
    when,
)

from pannier.frames import union_all
from pannier.functions.times import time_bucket
from pannier.operators.timeline import KeyedTimelines
from pannier.session import settings
from pannier.sources.records import (
    ALLOW_DUPLICATE_JSON_KEYS,
    filter_valid_records,
    parse_json_lines,
)
from pannier.sources.tables import LOCK_MESSAGE_SCHEMA, Tables, read_table
from pannier.workspace import materialize

# Maximum allowed clock skew between a lock and the booking system.
CLOCK_TOLERANCE = timedelta(seconds=60)

# Time bucket size for matching unlocks to trips. A trip start near a boundary is replicated to the adjacent bucket.
MATCHING_BUCKET_SIZE = timedelta(minutes=15)


def hires_from_lock_messages(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return one row per unlock in ``lock_lines``: ``bike_id``, ``unlocked_at``, ``locked_at`` and ``trip_id``.

    ``locked_at`` is null unless the bike's next lock or unlock message is a lock; locks sort first on equal timestamps.
    ``trip_id`` is the same bike's trip with the nearest start within a minute, with ties broken by lowest id. A null
    ``trip_id`` indicates an unrecorded ride. Invalid lines are dropped and resent messages are deduplicated.
    """
    lines = read_table(spark, tables, "lock_lines").select("line")
    with settings(spark, ALLOW_DUPLICATE_JSON_KEYS):
        messages = filter_valid_records(
            parse_json_lines(lines, LOCK_MESSAGE_SCHEMA)
        ).where("kind IN ('lock', 'unlock')")
        messages = materialize(messages.select("bike_id", "ts", "kind").distinct())
    hires = (
        KeyedTimelines.of(messages, ["bike_id"], ["ts", "kind"], census=messages)
        .with_next("locked_at", when(col("kind") == "lock", col("ts")))
        .rows()
        .where("kind = 'unlock'")
        .selectExpr("bike_id", "ts AS unlocked_at", "locked_at")
    )
    return _with_nearest_trip(hires, read_table(spark, tables, "trips"))


def _with_nearest_trip(hires: DataFrame, trips: DataFrame) -> DataFrame:
    """Add the ``trip_id`` of the same bike's nearest trip start within ``CLOCK_TOLERANCE`` of each unlock.

    Unlocks and trip starts are unioned and sorted per bike and time bucket. This avoids a many-to-many join and
    spreads a busy bike's rows across partitions.
    """
    started_at = col("started_at")
    tolerance = lit(CLOCK_TOLERANCE)
    buckets = sequence(
        time_bucket(started_at - tolerance, MATCHING_BUCKET_SIZE),
        time_bucket(started_at + tolerance, MATCHING_BUCKET_SIZE),
    )
    trip_starts = (
        trips.where("bike_id IS NOT NULL AND started_at IS NOT NULL")
        .groupBy("bike_id", "started_at")
        .agg(F.min("trip_id").alias("trip_id"))
        .select(
            "bike_id",
            struct("started_at", "trip_id").alias("start"),
            explode(buckets).alias("slot"),
        )
    )
    events = union_all(
        [
            hires.withColumn("slot", time_bucket("unlocked_at", MATCHING_BUCKET_SIZE)),
            trip_starts,
        ]
    )
    events = events.withColumn("at", coalesce("unlocked_at", "start.started_at"))

    def build_candidate(start_col: str) -> Column:
        gap = F.abs(col(f"{start_col}.started_at") - col("unlocked_at"))
        return when(
            gap <= tolerance,
            struct(gap.alias("gap"), col(f"{start_col}.trip_id").alias("trip_id")),
        )

    bucket_window = Window.partitionBy("bike_id", "slot")
    return (
        events.withColumn("earlier", F.max("start").over(bucket_window.orderBy("at")))
        .withColumn("later", F.min("start").over(bucket_window.orderBy(desc("at"))))
        .where("unlocked_at IS NOT NULL")
        .select(
            *hires.columns,
            least(build_candidate("earlier"), build_candidate("later"))[
                "trip_id"
            ].alias("trip_id"),
        )
    )
