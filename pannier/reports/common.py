"""Station lookup helpers shared by several reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from pannier.operators.lookup import lookup
from pannier.sources.tables import Tables, read_table


def read_station_lookup(
    spark: SparkSession, tables: Tables, join_key: str, *attributes: str
) -> DataFrame:
    """Read the given station ``attributes``, along with ``station_id`` aliased to ``join_key``."""
    return read_table(spark, tables, "stations").select(
        col("station_id").alias(join_key), *attributes
    )


def with_start_station(trips: DataFrame, tables: Tables, *attributes: str) -> DataFrame:
    """Left join the start station's attributes, which are null if the station id is null or unmatched."""
    return lookup(
        trips,
        read_station_lookup(
            trips.sparkSession, tables, "start_station_id", *attributes
        ),
        "start_station_id",
    )


def filter_known_stations(
    trips: DataFrame, tables: Tables, *start_attributes: str
) -> DataFrame:
    """Keep the rows whose start and end stations both exist, and add attributes of the start station."""
    start_lookup = read_station_lookup(
        trips.sparkSession, tables, "start_station_id", *start_attributes
    )
    end_lookup = read_station_lookup(trips.sparkSession, tables, "end_station_id")
    return lookup(
        lookup(trips, start_lookup, "start_station_id", "inner"),
        end_lookup,
        "end_station_id",
        "inner",
        census=trips,
    )
