"""Tests for table compaction and personal data erasure. All rider and trip data is synthetic."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from pannier.cli import main
from pannier.operators.compaction import compact_table
from pannier.sources.stores import WarehouseTable, WriteRefused
from pannier.sources.tables import read_table
from pannier.warehouse.erasure import PERSONAL_TABLES, erase_closed_accounts
from tests.support import at, bag, write_tables


def list_data_files(spark, table: str, dir_glob: str = "**") -> set[Path]:
    return set(
        Path(str(WarehouseTable(table).location(spark)).removeprefix("file:")).glob(
            f"{dir_glob}/*.parquet"
        )
    )


@pytest.fixture
def scattered(spark, database) -> str:
    """Create a table with six files of identical rows for day 1, six files for the null day and one for day 2."""
    df = spark.range(600, numPartitions=6).selectExpr(
        "id % 2 * id AS id", "if(id % 2 = 0, 1, NULL) AS day"
    )
    df.union(spark.sql("SELECT 7L, 2")).write.partitionBy("day").saveAsTable(
        f"{database}.rides"
    )
    return f"{database}.rides"


def test_compaction_rewrites_only_fragmented_partitions_and_preserves_rows(
    spark, scattered
):
    original_rows = bag(spark.table(scattered))
    untouched_files = list_data_files(spark, scattered, "day=2")
    assert bag(compact_table(spark, scattered).drop("bytes_before")) == bag(
        [(1, 6, 1), (None, 6, 1), (2, 1, 1)]
    )
    assert bag(spark.table(scattered)) == original_rows
    compacted_files = list_data_files(spark, scattered)
    assert len(compacted_files) == 3 and untouched_files < compacted_files
    assert main(["compact", scattered], spark) == 0
    assert list_data_files(spark, scattered) == compacted_files


def test_compaction_distributes_duplicate_rows_across_target_files(
    spark, scattered, no_broadcasts
):
    size_bytes = sum(
        file.stat().st_size for file in list_data_files(spark, scattered, "day=1")
    )
    assert bag(
        compact_table(spark, scattered, size_bytes // 3 + 1).where("day = 1")
    ) == bag([(1, 6, size_bytes, 3)])
    assert spark.table(scattered).count() == 601


def test_failed_compaction_leaves_files_unchanged(spark, scattered):
    original_files = list_data_files(spark, scattered)
    original_rows = bag(spark.table(scattered))
    file_to_corrupt = min(list_data_files(spark, scattered, "day=1"))
    original_bytes = file_to_corrupt.read_bytes()
    # Corrupt the file to force the rewrite to fail.
    file_to_corrupt.write_bytes(bytes(len(original_bytes)))
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        compact_table(spark, scattered)
    file_to_corrupt.write_bytes(original_bytes)
    assert (
        list_data_files(spark, scattered) == original_files
        and bag(spark.table(scattered)) == original_rows
    )


def test_compaction_skips_empty_table_and_rejects_unpartitioned_table(spark, database):
    spark.sql(
        f"CREATE TABLE {database}.by_day (id INT, day DATE) USING parquet PARTITIONED BY (day)"
    )
    spark.sql(f"CREATE TABLE {database}.flat (id INT) USING parquet")
    assert compact_table(spark, f"{database}.by_day").isEmpty()
    with pytest.raises(ValueError, match="one partition column"):
        compact_table(spark, f"{database}.flat")


@pytest.fixture
def accounts(spark, database, tmp_path) -> str:
    """Create the personal data tables and return their database name.

    Rider 1 is closed (the higher update_id breaks a timestamp tie), rider 2 reopened their account,
    rider 3 has no updates, and rider 9 is closed but has no row in riders.
    """
    updates = [
        (1, 1, "U", "03-01"),
        (2, 1, "D", "03-01"),
        (4, 2, "D", "03-01"),
        (3, 2, "I", "03-02"),
    ]
    updates += [(5, 9, "D", "03-01")] * 2
    trips = [(10, 1), (10, 1), (11, 2), (12, None), (13, 9)]
    tables = write_tables(
        tmp_path,
        riders=[
            {"rider_id": rider_id, "referred_by": referrer}
            for rider_id, referrer in [(1, 1), (2, 1), (3, 2)]
        ],
        rider_updates=[
            {"update_id": u, "rider_id": r, "op": op, "changed_at": at(day)}
            for u, r, op, day in updates
        ],
        trips=[
            {"trip_id": t, "rider_id": r, "end_lat": 1.5, "end_lon": 2.5, "bike_id": 7}
            for t, r in trips
        ],
        trip_tracks=[{"trip_id": trip_id} for trip_id in (10, 10, 11, 12, 13, 99)],
    )
    for name in PERSONAL_TABLES:
        warehouse_table = WarehouseTable(
            f"{database}.{name}", ("bike_id",) if name == "trips" else ()
        )
        warehouse_table.write(read_table(spark, tables, name))
    return database


def test_erasure_removes_closed_accounts_from_tables_and_data_files(spark, accounts):
    report = [
        ("riders", 1, 1, 2, 2),
        ("rider_updates", 4, 0, 2, 1),
        ("trips", 0, 3, 5, 1),
        ("trip_tracks", 3, 0, 3, 3),
    ]
    assert bag(erase_closed_accounts(spark, accounts)) == bag(report)
    assert bag(
        spark.table(f"{accounts}.riders").select("rider_id", "referred_by")
    ) == bag([(2, None), (3, 2)])
    files = list_data_files(spark, f"{accounts}.trips")
    stored_trips = pq.read_table(
        sorted(files), columns=["trip_id", "rider_id", "end_lat", "end_lon"]
    )
    anonymized_trips = [(trip_id, None, None, None) for trip_id in (10, 10, 13)]
    assert bag(stored_trips) == bag(
        [*anonymized_trips, (11, 2, 1.5, 2.5), (12, None, 1.5, 2.5)]
    )
    assert {file.parent.name for file in files} == {"bike_id=7"}

    assert main(["erase-closed-accounts", accounts], spark) == 0
    assert list_data_files(spark, f"{accounts}.trips") == files


def test_interrupted_erasure_completes_on_rerun(
    spark, accounts, monkeypatch, no_broadcasts
):
    original_write = WarehouseTable.write

    def fail_riders_write(table, df, mode):
        if table.name.endswith(".riders"):
            raise ConnectionError
        original_write(table, df, mode)

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(WarehouseTable, "write", fail_riders_write)
        erase_closed_accounts(spark, accounts)
    report = [
        ("riders", 1, 1, 2, 2),
        ("rider_updates", 4, 0, 2, 1),
        ("trips", 0, 0, 5, 1),
        ("trip_tracks", 0, 0, 3, 3),
    ]
    assert bag(erase_closed_accounts(spark, accounts)) == bag(report)


def test_erasure_rejects_external_table(spark, database, tmp_path):
    spark.sql(
        f"CREATE TABLE {database}.riders (rider_id BIGINT) USING parquet LOCATION '{tmp_path}'"
    )
    with pytest.raises(WriteRefused, match="not a managed table"):
        erase_closed_accounts(spark, database)
