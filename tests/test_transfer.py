"""Tests for single-table, pattern-based, job-file and incremental transfers between stores."""

from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import col, spark_partition_id

from pannier import (
    FileTable,
    Folder,
    Slices,
    TransferFailed,
    Warehouse,
    WriteRefused,
    transfer_table,
    transfer_tables,
)
from pannier.frames import create_small_df
from pannier.operators.increments import transfer_new_rows
from pannier.operators.job_folder import (
    parse_job,
    read_job_folder,
    run_job_entries,
    write_job_folder,
)
from pannier.operators.transfer import (
    RowsLost,
    TransferJob,
    derive_jobs,
    json_to_nested,
    nested_to_json,
)
from pannier.session import settings, temporary_views
from pannier.sources.jdbc import get_session_database
from pannier.sources.storage import StoragePath
from pannier.sources.stores import Table, WarehouseTable
from tests.support import at, bag, write_files

SCHEMA = "id BIGINT, note STRING, paid_at TIMESTAMP_NTZ, amount DECIMAL(8,2), ratio DOUBLE, day DATE, flag BOOLEAN"
ROWS = [
    (
        1,
        "",
        at("03-10 02:30:00.000001"),
        Decimal("-0.01"),
        0.1 + 0.2,
        date(2024, 2, 29),
        True,
    ),
    (
        1,
        "",
        at("03-10 02:30:00.000001"),
        Decimal("-0.01"),
        0.1 + 0.2,
        date(2024, 2, 29),
        True,
    ),
    (
        2**62,
        ' "Süß",\r\n小程序🚲 ',
        at("11-03 01:30:00"),
        Decimal("999999.99"),
        1e-300,
        date(1969, 12, 31),
        False,
    ),
    (-5, "NULL", None, None, None, None, None),
    (None,) * 7,
]


@pytest.fixture
def source(spark, database):
    table = Warehouse(database).table("source")
    table.write(create_small_df(spark, ROWS, SCHEMA))
    return table


def test_write_modes_preserve_rows_and_values(spark, source, any_store):
    sink = any_store.table("copy")
    assert bag(transfer_table(spark, source, sink)) == bag(ROWS)
    with pytest.raises(WriteRefused):
        transfer_table(spark, source, sink)
    assert bag(transfer_table(spark, source, sink, "append")) == bag(ROWS * 2)
    assert bag(transfer_table(spark, source, sink, "overwrite")) == bag(ROWS)
    assert sink.read(spark).dtypes == source.read(spark).dtypes
    assert any_store.table_names(spark) == ["copy"]


def test_append_matches_columns_by_name_and_overwrite_replaces_schema(spark, any_store):
    sink = any_store.table("copy")
    sink.write(spark.sql("SELECT 1 AS a, 2 AS b WHERE false"), "append")
    assert sink.exists(spark) and sink.read(spark).isEmpty()
    sink.write(spark.sql("SELECT 2 AS b, 1 AS a"), "append")
    with pytest.raises(WriteRefused):
        sink.write(spark.sql("SELECT 1 AS a, 3 AS c"), "append")
    assert bag(sink.read(spark)) == bag([(1, 2)])
    sink.write(spark.sql("SELECT 'x' AS c"), "overwrite")
    assert bag(sink.read(spark)) == bag([("x",)])


@pytest.mark.parametrize("in_catalog", [False, True])
def test_append_ignores_uncommitted_files_from_killed_job(
    spark, database, tmp_path, in_catalog
):
    sink = (
        Warehouse(database).table("numbers") if in_catalog else FileTable(str(tmp_path))
    )
    sink.write(spark.range(1))
    table_dir = sink.location(spark) if in_catalog else tmp_path
    spark.range(50).write.parquet(
        f"{table_dir}/_temporary/0/task_202401010000_0001_m_000000"
    )
    sink.write(spark.range(1), "append")
    assert sink.read(spark).count() == 2


def test_creating_file_table_preserves_existing_files(spark, tmp_path):
    FileTable(str(write_files(tmp_path, {".keep": ""}))).write(spark.range(1))
    assert (tmp_path / ".keep").exists()


def test_rejects_unknown_write_mode_and_in_place_transfer(spark, source, tmp_path):
    with pytest.raises(ValueError, match="write mode"):
        transfer_table(spark, source, FileTable(str(tmp_path)), "replace")
    with pytest.raises(ValueError, match="itself"):
        transfer_table(spark, source, source, "overwrite")


@pytest.mark.parametrize(
    "spelling", ["{}/x/", "file:{}/./x", "{}/y/../x", "{}/x/inner", "{}"]
)
def test_rejects_sink_whose_normalized_path_overlaps_source(spark, tmp_path, spelling):
    source = FileTable(f"{tmp_path}/x")
    source.write(spark.range(3))
    with pytest.raises(ValueError, match="overlaps"):
        transfer_table(spark, source, FileTable(spelling.format(tmp_path)), "overwrite")
    assert transfer_table(spark, source, FileTable(f"{tmp_path}/x2")).count() == 3


def test_rejects_sink_at_source_warehouse_table_location(spark, source):
    for sink in (
        FileTable(str(source.location(spark))),
        WarehouseTable(source.name.upper()),
    ):
        with pytest.raises(ValueError, match="overlaps"):
            transfer_table(spark, source, sink, "overwrite")


@pytest.mark.parametrize(
    ("kind", "values"),
    [("INT", [1, None, None, 2]), ("STRING", [None, "", " ", "\n", None])],
)
def test_single_column_table_preserves_nulls(spark, any_store, kind, values):
    df = create_small_df(spark, [(value,) for value in values], f"only {kind}")
    any_store.table("narrow").write(df)
    assert bag(any_store.table("narrow").read(spark)) == bag(df)


def test_single_column_csv_rejects_string_equal_to_null_marker(spark, tmp_path):
    with pytest.raises(Exception, match="would read back as null"):
        FileTable(str(tmp_path), "csv").write(
            create_small_df(spark, [("\\N",)], "only STRING")
        )


def test_transfer_raises_when_sink_is_missing_rows(spark, tmp_path):
    source = FileTable(f"{tmp_path}/a")
    empty_null_options = {"nullValue": "", "quoteAll": False}
    source.write(spark.sql("VALUES (1), (NULL)"))
    with pytest.raises(RowsLost, match="should hold 2 rows"):
        transfer_table(
            spark, source, FileTable(f"{tmp_path}/b", "csv", empty_null_options)
        )


def test_csv_without_string_columns_is_splittable(spark, tmp_path):
    table = FileTable(str(tmp_path), "csv")
    table.write(spark.range(0, 20_000, numPartitions=1))
    with settings(spark, {"spark.sql.files.maxPartitionBytes": 20_000}):
        assert (
            table.read(spark).rdd.getNumPartitions() > 1
            and table.count(spark) == 20_000
        )


@pytest.mark.parametrize(
    "value",
    [
        "cast(1e20BD + id AS DECIMAL(25))",
        "cast(id / 100 AS DECIMAL(8, 2))",
        "date_add(DATE'2024-02-01', int(id))",
        "timestampadd(MILLISECOND, id * 10001, TIMESTAMP_NTZ'2024-03-10 01:59:00')",
    ],
)
def test_jdbc_read_partitions_on_decimal_date_and_timestamp_columns(spark, value):
    df = (
        spark.range(800)
        .union(spark.sql("VALUES (NULL)"))
        .selectExpr(f"{value} AS value")
    )
    jdbc_table = get_session_database(spark).table("readings")
    jdbc_table.write(df)
    assert bag(jdbc_table.read(spark)) == bag(df)
    assert len(bag(jdbc_table.read(spark).select(spark_partition_id()))) == 8


@pytest.mark.parametrize(
    "slices", [None, Slices("id", 200, 800, 8), Slices("id", 5000, 9000, 3)]
)
def test_partitioned_jdbc_read_preserves_rows(spark, database, slices):
    df = spark.range(1000).union(spark.sql("VALUES (NULL), (NULL), (200), (800)"))
    jdbc_table = get_session_database(spark).table("numbers", slices)
    jdbc_table.write(df)
    assert jdbc_table.read(spark).rdd.getNumPartitions() == (
        slices.count if slices else 8
    )
    assert bag(
        transfer_table(spark, jdbc_table, Warehouse(database).table("numbers"))
    ) == bag(df)


def test_jdbc_read_rebalances_skewed_partition(spark):
    df = spark.range(3000).selectExpr(
        "nullif(id, 6) AS id", "if(id % 2 = 0, 101, nullif(id % 999, 7)) AS station"
    )
    jdbc_table = get_session_database(spark).table(
        "hires", Slices("station", 200, 800, 8)
    )
    jdbc_table.write(df)
    assert bag(jdbc_table.read(spark)) == bag(df)
    assert (
        max(bag(jdbc_table.read(spark).select(spark_partition_id())).values())
        < 3000 / 5
    )
    unbalanced_table = jdbc_table.database.table(
        "hires", Slices("station", 200, 800, 8, rebalance=False)
    )
    assert unbalanced_table.read(spark).rdd.getNumPartitions() == 8


def test_failed_write_leaves_table_unchanged(spark, any_store):
    any_store.table("numbers").write(spark.range(3))
    failing_df = spark.range(0, 100, numPartitions=4).selectExpr(
        "if(id = 99, raise_error('lost'), id) AS id"
    )
    for mode in ("append", "overwrite"):
        with pytest.raises(Exception, match="lost"):
            any_store.table("numbers").write(failing_df, mode)
    assert bag(any_store.table("numbers").read(spark)) == bag(spark.range(3))
    assert any_store.table_names(spark) == ["numbers"]


def test_overwrite_backs_up_old_files_and_rolls_back_failed_swap(
    spark, tmp_path, monkeypatch
):
    table = FileTable(f"{tmp_path}/numbers")
    original_rename = StoragePath.rename
    for row_count in (1, 2):
        table.write(spark.range(row_count), "overwrite")
    assert [
        FileTable(str(backup_dir)).count(spark)
        for backup_dir in tmp_path.glob("_replaced/numbers_*")
    ] == [1]

    def fail_staging_rename(path, target):
        if "_staging" in str(path):
            raise InterruptedError
        original_rename(path, target)

    monkeypatch.setattr(FileTable, "_create", FileTable._append)
    monkeypatch.setattr(StoragePath, "rename", fail_staging_rename)
    with pytest.raises(InterruptedError):
        table.write(spark.range(3), "overwrite")
    assert table.count(spark) == 2


def test_partitioned_warehouse_table_can_be_overwritten_from_itself(spark, database):
    table = WarehouseTable(f"{database}.numbers", partition_by=("odd",))
    table.write(spark.range(6).selectExpr("id", "id % 2 AS odd"))
    table.write(table.read(spark).where("id > 3"), "overwrite")
    assert bag(table.read(spark)) == bag([(4, 0), (5, 1)])


def test_repeated_task_commits_do_not_duplicate_jdbc_rows(spark, monkeypatch):
    original_save, calls = DataFrameWriter.save, []

    def save_twice_on_first_call(writer):
        for _ in range(1 if calls else 2):
            calls.append(original_save(writer.mode("append")))

    monkeypatch.setattr(DataFrameWriter, "save", save_twice_on_first_call)
    table = get_session_database(spark).table("numbers")
    table.write(spark.range(10))
    assert len(calls) == 3 and bag(table.read(spark)) == bag(spark.range(10))


def test_nested_columns_round_trip_through_flat_sink_as_json(spark, any_store):
    rows = [
        (1, [" A", None, "", " A"], {"lat": 0.1, "lon": float("nan")}),
        (2, [], {}),
        (3, None, None),
    ]
    nested_df = create_small_df(
        spark,
        rows,
        "id INT, parts ARRAY<STRING>, spot STRUCT<lat: DOUBLE, lon: DOUBLE>",
    )
    sink = any_store.table("flat")
    sink.write(nested_to_json(nested_df))
    assert sink.read(spark).dtypes == [
        ("id", "int"),
        ("parts_json", "string"),
        ("spot_json", "string"),
    ]
    assert bag(
        json_to_nested(sink.read(spark), nested_df.schema).select(*nested_df.columns)
    ) == bag(nested_df)


@pytest.fixture
def results(spark, database):
    warehouse = Warehouse(database)
    for name, row_count in {"rpt_b": 2, "rpt_a": 0, "rpt_c": 3, "stg_d": 4}.items():
        warehouse.table(name).write(spark.range(row_count))
    return warehouse


def test_matching_tables_are_transferred_in_name_order(spark, results):
    sink = get_session_database(spark)
    with temporary_views(spark, {"rpt_view": spark.range(1)}):
        report_df = transfer_tables(spark, results.database, sink, "RPT_*")
    assert report_df.collect() == [("rpt_a", 0), ("rpt_b", 2), ("rpt_c", 3)]
    assert transfer_tables(spark, results.database, sink, "none_*").isEmpty()


def test_attempts_all_tables_before_reporting_failures(spark, results, tmp_path):
    sink = Folder(str(tmp_path))
    transfer_tables(spark, results, sink, "rpt_a|rpt_c")
    with pytest.raises(TransferFailed, match="rpt_a .*; rpt_c ") as exc_info:
        transfer_tables(spark, results, sink)
    assert exc_info.value.delivered == {"rpt_b": 2, "stg_d": 4}


def test_job_folder_runs_in_code_point_order_and_continues_on_failure(
    spark, results, tmp_path
):
    append_job = '{"source": "rpt_c", "sink": "rpt_b", "mode": "append", "note": 1}'
    # The invalid jobs are synthetic test data.
    job_files = {
        "Z first.json": append_job,
        "rpt_c.json": append_job,
        "rpt_a.json": '{"source": "absent", "sink": "x"}',
    }
    non_job_files = {
        "binary.json": b"\xff",
        "old.json/a.json": append_job,
        "a.JSON": append_job,
    }
    jobs_dir = str(write_files(tmp_path / "jobs", job_files | non_job_files))
    write_job_folder(spark, derive_jobs(spark, results), jobs_dir)

    report = run_job_entries(
        spark, read_job_folder(spark, jobs_dir), results, Folder(str(tmp_path / "sink"))
    ).collect()

    assert [row[:3] for row in report] == [
        ("Z first.json", "done", 3),
        ("a.JSON", "skipped", None),
        ("binary.json", "failed", None),
        ("old.json", "skipped", None),
        ("rpt_a.json", "failed", None),
        ("rpt_b.json", "failed", None),
        ("rpt_c.json", "done", 6),
        ("stg_d.json", "done", 4),
    ]
    assert all(bool(row.reason) == (row.outcome == "failed") for row in report)


@pytest.mark.parametrize(
    "body",
    [
        None,
        "",
        "[]",
        '{"source": "a"}',
        '{"source": "a", "sink": 1}',
        '{"source": "a", "sink": "b"} x',
    ]
    + [
        f'{{"source": "a", "sink": "{name}"}}'
        for name in ("B", "1b", "../b", "b\\n", "é")
    ]
    + [
        f'{{"source": "a", "sink": "b", {field}}}'
        for field in ('"mode": null', '"mode": "Append"', '"x": NaN')
    ],
)
def test_rejects_invalid_job_definition(body):
    with pytest.raises(ValueError, match="The job"):
        parse_job(body)


def test_job_write_mode_defaults_to_errorifexists():
    assert parse_job('{"sink": "b_2", "source": "a"}') == TransferJob(
        "a", "b_2", "errorifexists"
    )


@pytest.mark.parametrize("rows_before_stop", [0, 1, 3])
def test_incremental_transfer_resumes_after_partial_write(
    spark, any_store, tmp_path, monkeypatch, rows_before_stop
):
    timestamps = (
        [at("03-10 02:30:00.000001")] * 2
        + [at("03-10 02:30:00.000002")] * 3
        + [at("04-01 00:00")]
    )
    rows = [(None, timestamp) for timestamp in timestamps]
    sink = any_store.table("increments")

    def run_transfer(row_count: int) -> bool:
        source_df = create_small_df(
            spark, rows[:row_count], "note STRING, received_at TIMESTAMP_NTZ"
        )
        return transfer_new_rows(
            source_df, sink, "received_at", str(tmp_path / "state")
        )

    def fail_after_partial_write(table, df, mode, original_write=Table.write):
        original_write(table, df.limit(rows_before_stop), mode)
        raise InterruptedError

    assert run_transfer(2)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Table, "write", fail_after_partial_write)
        run_transfer(5)
    assert run_transfer(6) and not run_transfer(6)
    assert bag(sink.read(spark)) == bag(rows)


def test_partitioned_export_writes_one_directory_per_value(spark, source, tmp_path):
    sink = FileTable(str(tmp_path), "csv", partition_by=("day",))
    assert bag(
        transfer_table(spark, source, sink).select(*source.read(spark).columns)
    ) == bag(ROWS)
    assert len(list(tmp_path.glob("day=*"))) == 3
    assert sink.read(spark).where(col("day").isNull()).count() == 2
