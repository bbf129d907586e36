"""Tests for streaming jobs covering duplicates, late data, restarts and micro-batch replay."""

import json
from dataclasses import replace
from decimal import Decimal
from pathlib import Path

import pytest

from pannier.frames import as_struct, create_small_df
from pannier.sources.tables import SCHEMAS
from pannier.streaming.inbox import Inbox
from pannier.streaming.locks import bike_state_table, stream_bike_last_state
from pannier.streaming.trips import (
    departures_table,
    stream_district_departures,
    stream_trips_to_table,
)
from tests.support import at, bag, write_files


@pytest.fixture
def inbox(tmp_path):
    return Inbox(f"{tmp_path}/in/*.*", str(tmp_path / "checkpoint"), files_per_batch=1)


@pytest.fixture
def deliver(spark, tmp_path):
    def write_trips(*trips: tuple) -> None:
        records = [
            dict(zip(("trip_id", "start_station_id", "started_at", "fare"), trip))
            for trip in trips
        ]
        rows = [
            [record.get(name) for name in as_struct(SCHEMAS["trips"]).names]
            for record in records
        ]
        create_small_df(spark, rows, SCHEMAS["trips"]).coalesce(1).write.parquet(
            str(tmp_path / "in"), "append"
        )

    return write_trips


def delete_last_commit(inbox: Inbox) -> None:
    """Delete the latest checkpoint commit to simulate a crash between writing a batch and committing it."""
    commits_dir = Path(inbox.checkpoint) / "commits"
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    for name in (f"{last_batch_id}", f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)


def test_each_trip_is_written_exactly_once(spark, database, inbox, deliver):
    first_trip = (1, 101, at("05-31 10:00"), Decimal(1))
    late_trip = (2, None, at("03-10 02:30:00.000001"), None)
    deliver(first_trip, first_trip)
    deliver((3, None, None, None), first_trip)
    stream_trips_to_table(spark, inbox, f"{database}.trips").awaitTermination()
    assert spark.table(f"{database}.trips").count() == 2

    delete_last_commit(inbox)
    deliver(late_trip, first_trip)
    stream_trips_to_table(spark, inbox, f"{database}.trips").awaitTermination()

    spark.catalog.refreshTable(f"{database}.trips")
    result_df = spark.table(f"{database}.trips").select(
        "trip_id", "start_station_id", "started_at", "fare"
    )
    assert bag(result_df) == bag([first_trip, late_trip, (3, None, None, None)])


def test_late_trips_update_old_windows(spark, database, inbox, deliver):
    def run_stream():
        stations_df = spark.sql(
            "SELECT 101L AS station_id, 'Ash' AS city, 'Docks' AS district"
        )
        stream_district_departures(
            spark, inbox, stations_df, f"{database}.board"
        ).awaitTermination()
        return departures_table(f"{database}.board").read(spark)

    first_trip = (1, 101, at("03-10 02:30"), Decimal(2))
    deliver(first_trip, (2, 101, None, Decimal(9)))
    deliver((3, 999, at("05-30 00:10"), None))
    assert run_stream().count() == 4
    delete_last_commit(inbox)
    deliver(first_trip, (4, 101, at("03-10 02:29:59.999999"), Decimal(-3)))

    assert bag(run_stream()) == bag(
        [
            ("Ash", "Docks", at("03-10 01:30"), 1, Decimal(-3)),
            ("Ash", "Docks", at("03-10 02:00"), 2, Decimal(-1)),
            ("Ash", "Docks", at("03-10 02:30"), 1, Decimal(2)),
            (None, None, at("05-29 23:30"), 1, Decimal(0)),
            (None, None, at("05-30 00:00"), 1, Decimal(0)),
        ]
    )


def test_late_message_does_not_overwrite_newer_value(spark, database, inbox, tmp_path):
    def make_msg(msg_id: int, bike_id: int, hour: int, **fields) -> str:
        return (
            json.dumps(
                {
                    "msg_id": msg_id,
                    "bike_id": bike_id,
                    "ts": f"2024-05-27 {hour}:00:00",
                    **fields,
                }
            )
            + "\n"
        )

    table = bike_state_table(f"{database}.states")
    latest = make_msg(5, 1, 12, pos={"lat": 999, "lon": 0})
    # The malformed line and the duplicate JSON key are synthetic test data.
    dup_key = make_msg(4, 1, 11, battery=1).replace("}", ', "battery": 40}')
    write_files(
        tmp_path / "in",
        {
            "a.json": latest + "gateway restarted\n",
            "b.json": dup_key + make_msg(6, 2, 10),
        },
    )
    stream_bike_last_state(spark, inbox, table.name).awaitTermination()
    delete_last_commit(inbox)

    query = stream_bike_last_state(spark, replace(inbox, every="1 second"), table.name)
    staging_dir = write_files(
        tmp_path,
        {
            "c.json": make_msg(3, 1, 11, battery=90, pos={"lat": -90, "lon": 180})
            + latest
        },
    )
    (staging_dir / "c.json").rename(tmp_path / "in/c.json")
    query.processAllAvailable()
    query.stop()

    assert bag(table.read(spark).drop("messages_seen")) == bag(
        [
            (1, at("05-27 12:00"), 40, -90.0, 180.0, at("05-27 11:00")),
            (2, at("05-27 10:00"), None, None, None, None),
        ]
    )
