"""Predict a trip's destination at the time it starts.

Trips by the same rider, or from the same station, tend to end at a few destinations. The model stores the top
destinations per rider and per start station. Each trip combines its two lists by weighted voting, where a destination's
weight is its share of that rider's or station's trips. The stations with the highest totals are the prediction.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    col,
    collect_list,
    concat,
    desc,
    explode,
    flatten,
    lit,
    row_number,
    sort_array,
    struct,
    transform,
)

from pannier.frames import union_all
from pannier.functions.times import timestamp_ntz_lit
from pannier.models import DEFAULT_CUTOFF
from pannier.operators.lookup import lookup
from pannier.reports.common import filter_known_stations, read_station_lookup
from pannier.sources.tables import Tables, distinct_trips, read_table
from pannier.workspace import materialize

VOTE_KEYS = ("rider_id", "start_station_id")

# Smoothing pseudocount added to each rider's or station's trip total to down-weight short histories.
PRIOR_TRIPS = 4


def destination_prediction(
    spark: SparkSession,
    tables: Tables,
    cutoff: datetime = DEFAULT_CUTOFF,
    guesses: int = 3,
) -> DataFrame:
    """Return the actual end station and ranked predictions for each station-to-station trip from ``cutoff`` onwards.

    Training uses only trips before ``cutoff``. Predictions are ordered most likely first, and padded with the most
    popular stations overall if there are too few candidates.
    """

    def read_station_trips(condition: Column) -> DataFrame:
        return filter_known_stations(
            distinct_trips(
                spark, tables, *VOTE_KEYS, "end_station_id", where=condition
            ),
            tables,
        )

    is_holdout = col("started_at") >= timestamp_ntz_lit(cutoff)
    top_destinations = materialize(
        _rank_destinations(read_station_trips(~is_holdout), guesses)
    )

    holdout_trips = read_station_trips(is_holdout)
    raw_trips = read_table(spark, tables, "trips").where(is_holdout)
    for key in VOTE_KEYS:
        votes_by_key = top_destinations.where(col(key).isNotNull()).select(
            key, col("votes").alias(f"{key}_votes")
        )
        holdout_trips = lookup(holdout_trips, votes_by_key, key, census=raw_trips)

    votes = flatten(array_compact(array(*(f"{key}_votes" for key in VOTE_KEYS))))
    fallback_stations = _get_most_popular_stations(
        top_destinations, read_station_lookup(spark, tables, "station"), guesses
    )
    ranked = array_distinct(
        concat(
            _rank_by_total_votes(col("votes")),
            lit(fallback_stations).cast("array<bigint>"),
        )
    )
    predicted = F.slice(ranked, 1, guesses).alias("predicted")
    return holdout_trips.withColumn("votes", votes).select(
        "trip_id", "end_station_id", predicted
    )


def _rank_destinations(trips: DataFrame, top_k: int) -> DataFrame:
    """Return one row of ``votes`` per rider and per start station. Each window sorts at most one row per station."""
    window_spec = Window.partitionBy(*VOTE_KEYS)
    rank = row_number().over(window_spec.orderBy(desc("count"), "end_station_id"))
    return (
        trips.groupingSets(
            [[key, "end_station_id"] for key in VOTE_KEYS], *VOTE_KEYS, "end_station_id"
        )
        .count()
        .withColumns(
            {
                "vote": col("count") / (F.sum("count").over(window_spec) + PRIOR_TRIPS),
                "place": rank,
            }
        )
        .where(col("place") <= top_k)
        .groupBy(*VOTE_KEYS)
        .agg(
            collect_list(struct(col("end_station_id").alias("station"), "vote")).alias(
                "votes"
            )
        )
    )


def _get_most_popular_stations(
    top_destinations: DataFrame, stations: DataFrame, top_k: int
) -> list[int]:
    """Return the ``top_k`` stations that appear most often among the start stations' top destinations."""
    occurrences = top_destinations.where("start_station_id IS NOT NULL").select(
        explode("votes.station").alias("station")
    )
    ranking = (
        union_all([stations, occurrences])
        .groupBy("station")
        .count()
        .orderBy(desc("count"), "station")
    )
    return [row.station for row in ranking.take(top_k)]


def _rank_by_total_votes(votes: Column) -> Column:
    """Sort the stations in ``votes`` by descending vote total, breaking ties by lowest station ID."""

    def build_sort_key(candidate: Column) -> Column:
        station_votes = F.filter(
            votes, lambda entry: entry["station"] == candidate["station"]
        )
        negated_total = aggregate(
            station_votes, lit(0.0), lambda acc, entry: acc - entry["vote"]
        )
        return struct(
            negated_total.alias("deficit"), candidate["station"].alias("station")
        )

    return sort_array(transform(votes, build_sort_key))["station"]
