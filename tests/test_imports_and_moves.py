"""Test JDBC partitioning with inferred bounds, and nightly runs that move files or use edited export jobs."""

import json

import pytest

from pannier.config import create_store
from pannier.operators.land import land_files, move_into_table
from pannier.plans import nightly
from pannier.sources.jdbc import Slices
from pannier.sources.stores import Folder, WriteRefused
from tests.support import bag, write_files


def trip_line(trip_id: int, bike_id: str = "") -> str:
    return f"{trip_id},0,,{bike_id},\\N,,2024-06-01 08:00:00,,1.50,app\n"


def test_store_config_sets_jdbc_partitioning_per_table():
    store = create_store(
        {
            "url": "jdbc:derby:unused",
            "slices": {"riders": {"column": "registered_at", "count": 3}},
        }
    )
    assert store.table("riders").slices == Slices("registered_at", count=3)
    assert store.table("bikes").slices is None


def test_moved_files_are_loaded_exactly_once_after_interrupted_run(
    spark, database, tmp_path
):
    inbox = tmp_path / "inbox"
    sink = Folder(str(tmp_path / "sink"))
    batch = nightly.trip_archive_batch(
        f"{inbox}/*.*", str(tmp_path / "landed"), database, sink
    )
    assert bag(nightly.run_trip_archive(spark, batch)) == bag([(0, 0, 0, 0)])

    # The last line is malformed on purpose.
    write_files(
        inbox,
        {
            "a.d/x.csv": trip_line(1) * 2 + "\r\n",
            "b.d/x.csv": trip_line(2) + trip_line(3, "x"),
        },
    )
    assert bag(nightly.run_trip_archive(spark, batch)) == bag([(2, 0, 4, 2)])

    write_files(inbox, {"a.d/x.csv": trip_line(4), "a.d/y.csv": trip_line(5)})
    assert land_files(spark, batch.landings[0]) == ["a.d/y.csv"]
    assert bag(nightly.run_trip_archive(spark, batch)) == bag([(0, 0, 5, 3)])
    assert len(list(inbox.glob("*/*.csv"))) == 3 and sink.table_names(spark) == [
        "archive_totals"
    ]


def test_move_into_table_rejects_schema_mismatch(spark, database, tmp_path):
    spark.sql(f"CREATE TABLE {database}.typed (id INT) USING parquet")
    with pytest.raises(WriteRefused):
        move_into_table(
            spark, str(write_files(tmp_path, {"a.csv": "1\n"})), f"{database}.typed"
        )
    assert (tmp_path / "a.csv").exists()


def test_run_uses_stored_jobs_and_continues_after_invalid_job(
    spark, database, tmp_path
):
    inbox = write_files(
        tmp_path / "inbox", {"a.csv": trip_line(1, "5") * 2 + trip_line(2)}
    )
    edited_job = json.dumps({"source": "by_day", "sink": "daily"})
    jobs_dir = write_files(tmp_path / "jobs", {"a.json": "", "by_day.json": edited_job})
    batch = nightly.line_counts_batch(
        f"{inbox}/*.*", str(jobs_dir), database, Folder(str(tmp_path / "sink"))
    )
    expected = [("by_bike", 2, 3, 1), ("by_station", 1, 3, 1), ("daily", 1, 3, 1)]
    assert bag(nightly.run_line_counts(spark, batch)) == bag(expected)
    assert (jobs_dir / "by_day.json").read_text() == edited_job
