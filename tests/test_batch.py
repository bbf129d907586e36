"""End-to-end tests for batch runs and table maintenance jobs. The malformed lines are synthetic."""

from dataclasses import replace
from datetime import date
from decimal import Decimal
from pathlib import Path

import pytest

from pannier import FileTable, Folder, Landing, ScriptFailed, TransferFailed, run_batch
from pannier.frames import create_small_df
from pannier.functions.sql import FIELD_PARSERS, temporary_functions
from pannier.operators.merge import KeyedTable
from pannier.plans import nightly
from pannier.sources.tables import SCHEMAS, read_table
from pannier.warehouse.quality import validate_trips
from pannier.warehouse.trips import (
    CorrectedTrips,
    build_station_days,
    refresh_station_days,
)
from tests.support import at, bag, write_files, write_tables

JUNE_1 = date(2024, 6, 1)


def line(
    trip_id: int, revision: int = 1, station: int | str = 101, fare: str = "1.50"
) -> str:
    return f"{trip_id},{revision},7,30,{station},102,2024-06-01 08:00:00,2024-06-01 08:20:00,{fare},app\n"


@pytest.fixture
def inbox(tmp_path):
    return tmp_path / "inbox"


@pytest.fixture
def sink(tmp_path):
    return Folder(str(tmp_path / "sink"))


@pytest.fixture(params=["alone", "with namesakes"])
def callers_functions(request, spark):
    """Run a test with and without temporary session functions whose names collide with the library's."""
    conflicting_functions = [
        parser._replace(body="NULL")
        for parser in FIELD_PARSERS
        if request.param != "alone"
    ]
    with temporary_functions(spark, *conflicting_functions):
        yield


def test_batch_loads_files_and_exports_totals(spark, database, inbox, any_store):
    write_files(
        inbox,
        {
            "a.csv": line(1) + line(2) + "header\n",
            "b.csv": line(2, 2, "", "") + line(1),
            "c": line(3),
        },
    )
    stations = spark.sql("SELECT 101L AS station_id, 'Ash' AS city")

    report = run_batch(
        spark, nightly.trip_totals_batch(f"{inbox}/*.*", stations, database, any_store)
    )

    assert report.sink_rows == {"by_city": 2, "by_day": 1, "by_station": 2}
    assert (report.loads[0].good_lines, report.loads[0].bad_lines) == (4, 1)
    paid = (1, 1, Decimal("1.50"))
    free = (1, 1, Decimal(0))
    assert bag(report.exported_rows(spark)) == bag(
        [
            ("by_city", "Ash", *paid),
            ("by_city", None, *free),
            ("by_station", "101", *paid),
            ("by_station", None, *free),
        ]
        + [("by_day", "2024-06-01", 2, 1, Decimal("1.50"))]
    )


def test_rerun_recovers_from_failure_after_load(spark, database, inbox, sink, tmp_path):
    batch = nightly.delivery_volume_batch(f"{inbox}/*.*", database, sink)
    sink_table = sink.table("station_day_lines")
    write_files(inbox, {"a.csv": line(1)})
    run_batch(spark, batch)

    write_files(inbox, {"a.csv": line(8), "b.csv": line(1, 2) + line(2)})
    failing_script = (
        write_files(tmp_path, {"broken.sql": "SELECT * FROM absent"}) / "broken.sql"
    )
    with pytest.raises(ScriptFailed):
        run_batch(spark, replace(batch, scripts=[*batch.scripts, failing_script]))
    with pytest.raises(TransferFailed):
        run_batch(spark, replace(batch, mode="errorifexists"))
    assert bag(sink_table.read(spark)) == bag([(JUNE_1, 101, 1, 1)])

    for _ in range(2):
        assert run_batch(spark, batch).sink_rows == {"station_day_lines": 1}
        assert bag(sink_table.read(spark)) == bag([(JUNE_1, 101, 3, 2)])


def test_batch_export_uses_edited_job_files(spark, database, inbox, sink, tmp_path):
    batch = replace(
        nightly.delivery_volume_batch(f"{inbox}/*.*", database, sink),
        job_folder=str(tmp_path / "jobs"),
    )
    write_files(inbox, {"a.csv": line(1)})
    assert run_batch(spark, batch).sink_rows == {"station_day_lines": 1}

    edited_job = '{"source": "station_day_lines", "sink": "history", "mode": "append"}'
    write_files(tmp_path / "jobs", {"station_day_lines.json": edited_job})
    assert run_batch(spark, batch).sink_rows == {"history": 1}

    write_files(tmp_path / "jobs", {"cut off.json": "{"})
    with pytest.raises(TransferFailed, match="cut off.json") as exc_info:
        run_batch(spark, batch)
    assert exc_info.value.delivered == {"history": 2}


def test_rejected_delivery_does_not_modify_sink(spark, database, inbox, sink):
    write_files(
        inbox,
        {
            "1/a.csv": line(1) + line(2, fare="n/a"),
            "2/a.csv": line(3) * 2 + "\n",
            "10/a.csv": "?\n",
        },
    )
    log = nightly.run_gated_deliveries(
        spark, {n: f"{inbox}/{n}/*.*" for n in (10, 1, 2)}, database, sink
    )
    assert log.collect() == [
        (1, "refused", 1, 1, 0),
        (2, "published", 2, 0, 2),
        (10, "refused", 0, 1, 2),
    ]
    assert bag(sink.table("day_lines").read(spark)) == bag([(JUNE_1, 2)])


def test_script_combines_two_feeds(spark, database, inbox, sink):
    message = '{"msg_id":1,"bike_id":31,"ts":"2024-06-01 09:00:00"}\n'
    write_files(
        inbox,
        {"trips/a.csv": line(1) + line(1, 2), "locks/a.json": message * 2 + "{\n"},
    )
    run_batch(
        spark,
        nightly.bike_activity_batch(
            f"{inbox}/trips/*.*", f"{inbox}/locks/*.*", database, sink
        ),
    )
    expected = [
        (30, 1, 0, at("06-01 08:00"), None),
        (31, 0, 1, None, at("06-01 09:00")),
    ]
    assert bag(sink.table("bike_activity").read(spark)) == bag(expected)
    assert spark.table(f"{database}.lock_messages_quarantine").count() == 1


def test_event_values_are_rounded_as_decimals_and_summed_exactly(
    spark, database, inbox, sink
):
    values = {
        "": [1.005, 2.675, 0.1, 0.2],
        " neg ": [-0.125],
        None: [None, float("nan"), float("-inf"), 1e16],
    }
    time = at("06-01 23:59:59.999999")
    events = [
        (1, time, 1, event_type, value, '{"a":\n1}')
        for event_type in values
        for value in values[event_type]
    ]
    FileTable(str(inbox), "csv").write(
        create_small_df(spark, events, SCHEMAS["events"])
    )
    run_batch(spark, nightly.daily_events_batch(f"{inbox}/*.*", database, sink))
    expected = [
        (JUNE_1, "", 4, 3.99),
        (JUNE_1, " neg ", 1, -0.13),
        (JUNE_1, None, 4, None),
    ]
    assert bag(sink.table("daily_events").read(spark)) == bag(expected)


@pytest.mark.usefixtures("callers_functions")
def test_landed_table_keeps_malformed_lines_and_includes_new_files(
    spark, database, inbox, tmp_path
):
    landing = Landing(f"{inbox}/*.*", str(tmp_path / "landed files"))
    write_files(inbox, {"a.csv": '1,x,"2,3"\r\n\r\n \n' + "4" + ",," * 15_000 + "\n"})
    assert nightly.load_landed_trips(spark, landing, database).count() == 3
    write_files(inbox, {"b.d/c": line(5).replace("app", " app ,surplus")})

    table = nightly.load_landed_trips(spark, landing, database)

    complete_row = (
        5,
        1,
        7,
        30,
        101,
        102,
        at("06-01 08:00"),
        at("06-01 08:20"),
        Decimal("1.50"),
        " app ",
    )
    assert bag(table) == bag(
        [complete_row] + [(trip_id, *[None] * 9) for trip_id in (1, None, 4)]
    )


@pytest.mark.usefixtures("callers_functions")
def test_reports_over_landed_files_are_exported(spark, database, inbox, sink, tmp_path):
    write_files(inbox, {"a.csv": line(1) + line(1, 2, fare="2.00") + "header\n"})
    batch = nightly.landed_reports_batch(
        Landing(f"{inbox}/*.*", str(tmp_path / "landed")), database, sink
    )
    groups = {
        "rpt_channels": "app",
        "rpt_hourly_demand": "2024-06-01 08",
        "rpt_ride_lengths": "10 to 30 min",
    }
    exported_df = run_batch(spark, batch).exported_rows(spark)
    assert bag(exported_df) == bag(
        [(*group, 1, Decimal(2)) for group in groups.items()]
    )


def test_next_run_merges_corrections_loaded_by_interrupted_run(
    spark, database, inbox, tmp_path, monkeypatch
):
    def interrupt(*_):
        raise InterruptedError

    table = CorrectedTrips(spark, database)
    table.seed(
        read_table(
            spark,
            write_tables(tmp_path, trips=[{"trip_id": n} for n in (1, 1, 2)]),
            "trips",
        )
    )
    write_files(
        inbox,
        {
            "1/a.csv": line(2, 3, fare="") + line(3) + "?\n",
            "2/a.csv": line(2, 2) + line(3, fare="9"),
        },
    )
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(KeyedTable, "merge", interrupt)
        table.merge_files(f"{inbox}/1/*.*")
    for delivery in "221":
        table.merge_files(f"{inbox}/{delivery}/*.*")
    merged_df = table.read().select("trip_id", "revision", "fare")
    assert bag(merged_df) == bag([(1, 0, None), (2, 3, None), (3, 1, Decimal(9))])


def test_refresh_rewrites_only_affected_date_partitions(spark, database, tmp_path):
    starts = [
        (at("05-01 10:00"), "05-01"),
        (at("05-02 10:00"), "05-02"),
        (None, "05-02"),
    ]
    starts += [(at("05-02 11:00"), "05-25"), (None, "05-26")]
    rows = [
        {"trip_id": n, "started_at": start, "received_at": at(day)}
        for n, (start, day) in enumerate(starts)
    ]
    trips = read_table(spark, write_tables(tmp_path, trips=rows), "trips")
    table_name = f"{database}.station_days"
    build_station_days(trips, database, at("05-25"))
    initial_files = set(spark.table(table_name).inputFiles())

    for _ in range(2):
        refresh_station_days(trips, database, at("05-25"))
        days = spark.table(table_name).selectExpr(
            "day(trip_date)", "trips", "refreshed"
        )
        assert bag(days) == bag([(1, 1, False), (2, 2, True), (None, 2, True)])
        assert {
            Path(file).parent.name for file in initial_files & set(days.inputFiles())
        } == {"trip_date=2024-05-01"}


def test_validation_splits_trips_into_clean_and_quarantine_tables_idempotently(
    spark, database, odd_tables
):
    trips = read_table(spark, odd_tables, "trips")
    validate_trips(spark, odd_tables, database)
    results = validate_trips(spark, odd_tables, database)
    clean = spark.table(f"{database}.clean_trips")
    quarantined = spark.table(f"{database}.clean_trips_quarantine")
    assert bag(clean.select(*trips.columns)) + bag(
        quarantined.select(*trips.columns)
    ) == bag(trips.distinct())
    assert bag(quarantined.select(*results.columns)) == bag(
        results.where("verdict <> 'ok'")
    )
