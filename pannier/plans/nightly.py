"""The service's feeds and nightly batches. Run a batch with ``run_batch``; ``*_files`` arguments are globs."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pannier.frames import create_small_df
from pannier.functions.sql import FIELD_PARSERS, register_functions
from pannier.operators.feeds import DeliveryRefused, Feed
from pannier.operators.land import Landing, land_files
from pannier.operators.script import run_sql_script
from pannier.operators.transfer import TransferFailed
from pannier.plans.batch import Batch, run_batch
from pannier.scripts import script_path
from pannier.sources.files import FileGlob, escape_glob
from pannier.sources.storage import StoragePath
from pannier.sources.stores import Store
from pannier.sources.tables import LOCK_MESSAGE_SCHEMA, SCHEMAS, TRIP_LINE_SCHEMA


def trip_feed(
    trip_files: str,
    table: str = "trip_records",
    strict: bool = False,
    optional: bool = False,
) -> Feed:
    """Build the feed for the nightly files of new and corrected trips."""
    return Feed(table, trip_files, TRIP_LINE_SCHEMA, strict=strict, optional=optional)


def lock_feed(lock_files: str, table: str = "lock_messages") -> Feed:
    """Build the feed for bike lock messages, with the position flattened into ``lat`` and ``lon``."""
    columns = ("msg_id", "bike_id", "ts", "kind", "battery", "pos.*", "alarms")
    return Feed(table, lock_files, LOCK_MESSAGE_SCHEMA, "json_lines", columns=columns)


def trip_totals_batch(
    trip_files: str, stations: DataFrame, database: str, sink: Store
) -> Batch:
    """Build a batch that publishes corrected trip, rider and fare totals ``by_day``, ``by_station`` and ``by_city``."""
    return Batch(
        database=database,
        feeds=[trip_feed(trip_files)],
        scripts=[script_path("trip_totals")],
        views={"stations": stations},
        results="by_*",
        sink=sink,
    )


def delivery_volume_batch(trip_files: str, database: str, sink: Store) -> Batch:
    """Build a batch that publishes ``station_day_lines``, showing duplicates and corrections by day and station."""
    feed = trip_feed(trip_files, optional=True)
    return Batch(
        database=database,
        feeds=[feed],
        scripts=[script_path("station_day_lines")],
        sink=sink,
    )


def gated_delivery_batch(trip_files: str, database: str, sink: Store) -> Batch:
    """Build a batch that publishes ``day_lines``. A delivery with any invalid line raises ``DeliveryRefused``."""
    feed = trip_feed(trip_files, strict=True, optional=True)
    return Batch(
        database=database, feeds=[feed], scripts=[script_path("day_lines")], sink=sink
    )


def run_gated_deliveries(
    spark: SparkSession, deliveries: Mapping[int, str], database: str, sink: Store
) -> DataFrame:
    """Process a backlog of deliveries, given as globs keyed by delivery number, continuing past rejected ones.

    Returns one row per ``drop_no`` with the ``outcome`` (published or refused), ``good_lines``, ``bad_lines`` and
    ``sink_lines``, the sum of ``line_count`` in the sink table after that delivery.
    """
    sink_table, results = sink.table("day_lines"), []
    for delivery_number, trip_files in sorted(deliveries.items()):
        try:
            report, outcome = (
                run_batch(
                    spark, gated_delivery_batch(trip_files, database, sink)
                ).loads[0],
                "published",
            )
        except DeliveryRefused as error:
            report, outcome = error.report, "refused"
        sink_lines = (
            sink_table.read(spark).agg(F.sum("line_count")).first()[0]
            if sink_table.exists(spark)
            else None
        )
        results.append(
            (
                delivery_number,
                outcome,
                report.good_lines,
                report.bad_lines,
                sink_lines or 0,
            )
        )
    schema = "drop_no INT, outcome STRING, good_lines BIGINT, bad_lines BIGINT, sink_lines BIGINT"
    return create_small_df(spark, results, schema)


def line_counts_batch(
    trip_files: str, job_folder: str, database: str, sink: Store
) -> Batch:
    """Build a batch that publishes accepted line counts ``by_bike``, ``by_day`` and ``by_station`` via job files."""
    feeds = [trip_feed(trip_files, optional=True)]
    scripts = [script_path("line_counts")]
    return Batch(
        database=database,
        feeds=feeds,
        scripts=scripts,
        results="by_*",
        sink=sink,
        job_folder=job_folder,
    )


def run_line_counts(spark: SparkSession, batch: Batch) -> DataFrame:
    """Run a ``line_counts_batch`` and summarize the sink, counting failed transfer jobs instead of raising.

    Returns one row per ``sink_table`` with ``sink_rows``, ``sink_lines`` (the sum of ``line_count``) and the run's
    ``failed_jobs``.
    """
    failed_jobs, results = 0, []
    try:
        run_batch(spark, batch)
    except TransferFailed as error:
        failed_jobs = len(error.failures)
    for name in batch.sink.table_names(spark):
        totals = (
            batch.sink.table(name)
            .read(spark)
            .selectExpr("count(*)", "coalesce(sum(line_count), 0)")
        )
        results.append((name, *totals.first(), failed_jobs))
    return create_small_df(
        spark,
        results,
        "sink_table STRING, sink_rows BIGINT, sink_lines BIGINT, failed_jobs INT",
    )


def trip_archive_batch(
    trip_files: str, landing_folder: str, database: str, sink: Store
) -> Batch:
    """Build a batch that lands new raw trip files, moves them to ``trip_archive`` and publishes ``archive_totals``."""
    return Batch(
        database=database,
        landings=[
            Landing(trip_files, landing_folder, table="trip_archive", optional=True)
        ],
        scripts=[script_path("archive_totals")],
        functions=FIELD_PARSERS,
        results="archive_totals",
        sink=sink,
    )


def run_trip_archive(spark: SparkSession, batch: Batch) -> DataFrame:
    """Run a ``trip_archive_batch`` and return a one-row summary.

    The row contains ``files_landed``, ``files_waiting`` (files left in the landing directory after the run), and the
    sink's current ``line_count`` and ``trips``.
    """
    landed_files = run_batch(spark, batch).landed_files
    pending_files = FileGlob(
        spark, f"{escape_glob(batch.landings[0].folder)}/*"
    ).names()
    totals = batch.sink.table("archive_totals").read(spark).first()
    schema = (
        "files_landed BIGINT, files_waiting BIGINT, line_count BIGINT, trips BIGINT"
    )
    return create_small_df(
        spark, [(len(landed_files), len(pending_files), *totals)], schema
    )


def bike_activity_batch(
    trip_files: str, lock_files: str, database: str, sink: Store
) -> Batch:
    """Build a batch that publishes ``bike_activity``, which combines each bike's trips with its lock messages."""
    feeds = [trip_feed(trip_files), lock_feed(lock_files)]
    return Batch(
        database=database,
        feeds=feeds,
        scripts=[script_path("bike_activity")],
        sink=sink,
    )


def daily_events_batch(event_files: str, database: str, sink: Store) -> Batch:
    """Build a batch that publishes ``daily_events`` from quoted CSV files of app events.

    A single malformed record rejects the entire delivery.
    """
    feed = Feed("event_records", event_files, SCHEMAS["events"], "csv", strict=True)
    return Batch(
        database=database,
        feeds=[feed],
        scripts=[script_path("daily_events")],
        sink=sink,
    )


def landed_reports_batch(landing: Landing, database: str, sink: Store) -> Batch:
    """Build a batch that publishes the ``rpt_*`` usage reports from raw trip files; all parsing happens in SQL."""
    return Batch(
        database=database,
        landings=[landing],
        scripts=[script_path("landed_trips"), script_path("landed_reports")],
        args={"landing_folder": landing.folder},
        functions=FIELD_PARSERS,
        results="rpt_*",
        sink=sink,
    )


def load_landed_trips(
    spark: SparkSession, landing: Landing, database: str
) -> DataFrame:
    """Land raw trip files and return the ``landed_trips`` table defined over them. Unparseable fields are null."""
    land_files(spark, landing)
    conf = register_functions(spark, database, *FIELD_PARSERS)
    args = {"landing_folder": str(StoragePath(spark, landing.folder))}
    run_sql_script(spark, script_path("landed_trips"), args, conf, database)
    return spark.table(f"{database}.landed_trips")
