"""Warehouse trip tables: latest revisions, the denormalized reporting table, and daily aggregates."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, expr, lit

from pannier.frames import as_struct
from pannier.functions.times import date_of, seconds_between
from pannier.functions.values import clean_label
from pannier.operators.compaction import TARGET_FILE_BYTES, compact_table
from pannier.operators.feeds import Feed, LoadReport, load_feed
from pannier.operators.lookup import lookup
from pannier.operators.merge import KeyedTable, assign_id_segments
from pannier.operators.quarantine import LOAD_ID, get_latest_load_id
from pannier.operators.script import run_sql_script
from pannier.scripts import script_path
from pannier.sources.stores import Warehouse
from pannier.sources.tables import TRIP_LINE_SCHEMA, Tables, distinct_trips, read_table
from pannier.workspace import create_scratch_database

_MERGED_LOAD_ID_PROPERTY = "pannier.merged_load_id"


class CorrectedTrips:
    """A database's ``corrected_trips`` table, which holds the latest revision of each trip."""

    def __init__(self, spark: SparkSession, database: str):
        self._spark = spark
        self._corrections = f"{database}.trip_corrections"
        self._table = KeyedTable(
            f"{database}.corrected_trips", ("trip_id",), assign_id_segments("trip_id")
        )
        self._columns = as_struct(TRIP_LINE_SCHEMA).names

    def read(self) -> DataFrame:
        """Return the latest revision of each trip."""
        return self._table.read(self._spark)

    def seed(self, trips: DataFrame) -> None:
        """Initialize the table with ``trips`` as revision 0."""
        self._table.merge(trips.withColumn("revision", lit(0)).select(*self._columns))

    def merge_files(self, file_glob: str) -> LoadReport:
        """Load new files matching ``file_glob``, quarantine malformed lines, and upsert the rest into the seeded table.

        A table property records the last merged load ID, so the next run merges any load left by an interrupted run.
        """
        spark, name = self._spark, self._table.name
        report = load_feed(
            spark, Feed(self._corrections, file_glob, TRIP_LINE_SCHEMA, optional=True)
        )
        merged_id = int(
            dict(spark.sql(f"SHOW TBLPROPERTIES {name}").collect()).get(
                _MERGED_LOAD_ID_PROPERTY, 0
            )
        )
        latest_id = get_latest_load_id(spark, self._corrections)
        if latest_id > merged_id:
            self._table.merge(
                spark.table(self._corrections)
                .where(col(LOAD_ID) > merged_id)
                .select(*self._columns)
            )
            spark.sql(
                f"ALTER VIEW {name} SET TBLPROPERTIES ('{_MERGED_LOAD_ID_PROPERTY}' = '{latest_id}')"
            )
        return report


def trip_detail_table(
    spark: SparkSession, tables: Tables, database: str | None = None
) -> DataFrame:
    """Rebuild and return ``trip_details``: deduplicated trips enriched with rider, bike and station attributes."""
    dimensions = {
        "rider_id": ("riders", "rider_id", "city AS rider_city"),
        "bike_id": ("bikes", "bike_id", "model"),
        "start_station_id": (
            "stations",
            "station_id",
            "city AS start_city",
            "district AS start_district",
        ),
        "end_station_id": ("stations", "station_id", "district AS end_district"),
    }
    details = distinct_trips(
        spark,
        tables,
        date_of("started_at").alias("trip_date"),
        seconds_between("started_at", "ended_at").alias("duration_s"),
        "fare",
        clean_label("channel").alias("channel"),
        *dimensions,
    )
    trips = read_table(spark, tables, "trips")
    for column, (dim_table, key, *select_exprs) in dimensions.items():
        dim_df = read_table(spark, tables, dim_table).selectExpr(
            f"{key} AS {column}", *select_exprs
        )
        details = lookup(details, dim_df, column, census=trips)

    table = Warehouse(database or create_scratch_database(spark, "details")).table(
        "trip_details"
    )
    table.write(details.drop(*dimensions), "overwrite")
    return table.read(spark)


TRIP_DETAILS_SQL = """
SELECT trip_id, started_at::DATE AS trip_date, (epoch_us(ended_at) - epoch_us(started_at)) / 1e6 AS duration_s, fare,
       nullif(translate(trim(channel, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '') AS channel,
       riders.city AS rider_city, model, s.city AS start_city, s.district AS start_district, e.district AS end_district
FROM (SELECT DISTINCT * FROM trips)
LEFT JOIN riders USING (rider_id)
LEFT JOIN bikes USING (bike_id)
LEFT JOIN stations s ON s.station_id = start_station_id
LEFT JOIN stations e ON e.station_id = end_station_id
"""


def build_station_days(
    trips: DataFrame, database: str, received_before: datetime
) -> None:
    """Build ``station_days`` (trip counts and fares per day and start station) from trips received before a cutoff."""
    script = script_path("station_days_build")
    args = {"received_before": received_before.isoformat()}
    run_sql_script(
        trips.sparkSession, script, args, database=database, views={"trips": trips}
    )


def refresh_station_days(
    trips: DataFrame, database: str, received_since: datetime
) -> None:
    """Recompute ``station_days`` for only the start dates of trips received since ``received_since``."""
    script = script_path("station_days_refresh")
    args = {"received_since": received_since.isoformat()}
    run_sql_script(
        trips.sparkSession, script, args, database=database, views={"trips": trips}
    )


def refresh_late_days(
    spark: SparkSession,
    tables: Tables,
    database: str | None = None,
    built_at: datetime = datetime(2024, 5, 25),
) -> DataFrame:
    """Build ``station_days`` as of ``built_at``, then refresh it incrementally. ``refreshed`` flags rewritten days."""
    database = database or create_scratch_database(spark, "days")
    trips = read_table(spark, tables, "trips")
    build_station_days(trips, database, received_before=built_at)
    refresh_station_days(trips, database, received_since=built_at)
    return spark.table(f"{database}.station_days").selectExpr(
        "trip_date", "* EXCEPT (trip_date)"
    )


REFRESHED_STATION_DAYS_SQL = """
SELECT started_at::DATE AS trip_date, start_station_id, count(*) AS trips,
       coalesce(sum(fare), 0)::DECIMAL(18, 2) AS total_fare,
       max(max(received_at)) OVER (PARTITION BY trip_date) >= TIMESTAMP '2024-05-25' AS refreshed
FROM (SELECT DISTINCT * FROM trips)
GROUP BY trip_date, start_station_id
"""


def compact_trip_table(
    spark: SparkSession, table: str, target_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Compact a trip table partitioned by ``trip_date`` and return per-partition statistics.

    Includes the before and after file counts from ``compact_table``, plus each partition's ``row_count``, distinct
    ``trips`` and ``total_fare`` over all rows after compaction.
    """
    file_stats = compact_table(spark, table, target_bytes)
    trips_by_day = spark.table(table).groupBy(col("trip_date").alias("day"))
    daily_totals = trips_by_day.agg(
        count("*").alias("row_count"),
        count_distinct("trip_id").alias("trips"),
        expr("CAST(coalesce(sum(fare), 0) AS DECIMAL(18, 2)) AS total_fare"),
    )
    return file_stats.join(daily_totals, expr("trip_date <=> day")).drop("day")
