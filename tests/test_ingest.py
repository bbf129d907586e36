"""Test file selection, raw file landing and ingestion into a plain table."""

import gzip
import itertools
import os

import pytest

from pannier import FileTable, Landing, WriteRefused, ingest_files, land_files
from pannier.frames import create_small_df
from pannier.session import settings
from pannier.sources.files import FileGlob
from pannier.sources.tables import read_table
from tests.support import bag, write_files

MATCHING = [
    "a.csv",
    "b c+d%20.txt",
    "odd[1]{x}.csv",
    "sub.d/deep/er",
    "sub.d/in",
    "trailing.",
]
HIDDEN = [
    ".hidden.csv",
    "_u.csv",
    "_tmp.d/x.csv",
    ".d/x.csv",
    "sub.d/_x",
    "_metadata.csv",
]
NOT_MATCHING = ["noext", "plain/in.csv", *HIDDEN]


@pytest.fixture
def mixed_folder(tmp_path):
    return write_files(
        tmp_path / "_my drop für",
        {name: name + "\n" for name in MATCHING + NOT_MATCHING},
    )


def test_glob_listing_and_scan_select_same_files(spark, mixed_folder):
    file_glob = FileGlob(spark, f"{mixed_folder}/*.*")
    assert file_glob.names() == MATCHING
    for names in (None, MATCHING):
        scanned_df = file_glob.read("line STRING", "text", names=names).select(
            "line", file_glob.name_column()
        )
        assert bag(scanned_df) == bag([(name, name) for name in MATCHING])


@pytest.mark.parametrize("fmt", ["csv", "json", "orc", "parquet"])
def test_round_trip_preserves_values_in_each_format(
    spark, sample_tables, database, tmp_path, fmt
):
    trips_df = read_table(spark, sample_tables, "trips")
    FileTable(str(tmp_path), fmt).write(trips_df.repartition(3))
    assert bag(
        ingest_files(spark, f"{tmp_path}/*.*", f"{database}.t", trips_df.schema, fmt)
    ) == bag(trips_df)


def test_csv_round_trip_preserves_arbitrary_text(spark, database, tmp_path):
    tokens = [
        "",
        '"',
        ",",
        "\\",
        "\n",
        "\r",
        " ",
        "\t",
        "#",
        "\\N",
        "NULL",
        "\0",
        "\ufeff",
        "🚲",
    ]
    texts = [
        None,
        "long, " * 20_000,
        *map("".join, itertools.product(tokens, repeat=3)),
    ]
    df = create_small_df(
        spark, [(text, text) for text in texts], "first STRING, last STRING"
    )
    FileTable(str(tmp_path), "csv").write(df.repartition(3))
    assert bag(
        ingest_files(spark, f"{tmp_path}/*.*", f"{database}.t", df.schema)
    ) == bag(df)


def test_csv_ingest_accepts_crlf_line_endings(spark, database, tmp_path):
    write_files(tmp_path, {"a.csv": 'n,name\r\n1,plain\r\n2,"two\nlines"\r\n3,\r\n'})
    loaded_df = ingest_files(
        spark, f"{tmp_path}/*.*", f"{database}.t", "n INT, name STRING"
    )
    assert bag(loaded_df) == bag([(1, "plain"), (2, "two\nlines"), (3, None)])


def test_columnar_formats_resolve_columns_by_name(spark, database, tmp_path):
    spark.sql("SELECT 1 AS a").write.orc(str(tmp_path / "older"))
    spark.sql("SELECT 'x' AS b, 2 AS a, 0 AS unknown").write.parquet(
        str(tmp_path / "newer")
    )
    ingest_files(
        spark, f"{tmp_path}/older/*.*", f"{database}.t", "a INT, b STRING", "orc"
    )
    loaded_df = ingest_files(
        spark,
        f"{tmp_path}/newer/*.*",
        f"{database}.t",
        "a INT, b STRING",
        "parquet",
        mode="append",
    )
    assert bag(loaded_df) == bag([(1, None), (2, "x")])


def test_existing_table_is_not_overwritten(spark, database, tmp_path):
    write_files(tmp_path, {"a.csv": "n\n1\n"})
    loaded_df = ingest_files(spark, f"{tmp_path}/*.*", f"{database}.t", "n INT")
    with pytest.raises(WriteRefused):
        ingest_files(spark, f"{tmp_path}/*.*", f"{database}.t", "n INT")
    assert bag(loaded_df) == bag([(1,)])


def test_malformed_record_fails_load_until_fixed(spark, database, tmp_path):
    write_files(tmp_path, {"a.csv": "n\n1\n", "b.csv": "n\ntwo\n"})
    with pytest.raises(Exception, match="FAILED_READ_FILE|MALFORMED"):
        ingest_files(spark, f"{tmp_path}/*.*", f"{database}.t", "n INT")
    assert not spark.catalog.tableExists(f"{database}.t")

    write_files(tmp_path, {"b.csv": "n\n2\n"})
    assert bag(ingest_files(spark, f"{tmp_path}/*.*", f"{database}.t", "n INT")) == bag(
        [(1,), (2,)]
    )


def test_glob_with_no_matches_raises(spark, database, tmp_path):
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        ingest_files(spark, f"{tmp_path}/*.*", f"{database}.t", "n INT")
    with pytest.raises(FileNotFoundError):
        land_files(spark, Landing(f"{tmp_path}/*.*", str(tmp_path / "landed")))


def test_checkpointed_ingest_loads_each_path_once_regardless_of_file_age(
    spark, database, tmp_path
):
    def load():
        pattern = f"{tmp_path}/in/*.*"
        checkpoint = str(tmp_path / "checkpoint")
        return ingest_files(
            spark,
            pattern,
            f"{database}.t",
            "line STRING",
            "text",
            checkpoint=checkpoint,
        )

    write_files(tmp_path / "in", {"a.csv": "a1\n", "_tmp.d/x.csv": "hidden\n"})
    load()
    write_files(tmp_path / "in", {"a.csv": "a2\n", "b.csv": "b1\n"})
    os.utime(tmp_path / "in/b.csv", (10**9, 10**9))
    assert bag(load()) == bag([("a1",), ("b1",)])


def test_landing_copies_bytes_once_and_preserves_source(spark, mixed_folder, tmp_path):
    landing_dir = tmp_path / "landed"
    landing = Landing(f"{mixed_folder}/*.*", str(landing_dir))
    assert land_files(spark, landing) == MATCHING

    new_files = {"empty.csv": b"", "packed.csv.gz": gzip.compress(b"1\r\n\xff")}
    write_files(mixed_folder, {"a.csv": "changed", **new_files})
    assert land_files(spark, landing) == sorted(new_files)
    assert land_files(spark, landing) == []

    landed_files = {
        str(path.relative_to(landing_dir)): path.read_bytes()
        for path in landing_dir.rglob("*")
        if path.is_file()
    }
    assert landed_files == {name: f"{name}\n".encode() for name in MATCHING} | new_files
    assert all((mixed_folder / name).exists() for name in MATCHING)


def test_external_table_on_landing_dir_reads_all_rows_of_large_file(
    spark, database, tmp_path
):
    write_files(
        tmp_path / "in",
        {"large.csv": "".join(f"{n}\n" for n in range(50_000)), "small.csv": "1\n"},
    )
    land_files(spark, Landing(f"{tmp_path}/in/*.*", str(tmp_path / "landed")))
    spark.sql(
        f"CREATE TABLE {database}.t (n INT) USING csv LOCATION '{tmp_path}/landed'"
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": 50_000}):
        assert spark.table(f"{database}.t").rdd.getNumPartitions() > 2
        assert spark.table(f"{database}.t").count() == 50_001


def test_file_moved_out_of_landing_dir_is_not_landed_again(spark, tmp_path):
    landing = Landing(
        f"{write_files(tmp_path / 'in', {'a.csv': '1'})}/*.*",
        str(tmp_path / "landed [1]"),
    )
    land_files(spark, landing)
    (tmp_path / "landed [1]/a.csv").rename(tmp_path / "loaded.csv")
    assert land_files(spark, landing) == [] and not any(
        (tmp_path / "landed [1]").iterdir()
    )


@pytest.mark.parametrize("multi_line", [True, False])
@pytest.mark.parametrize(
    "content", ["1,10\n2,20\n", "v,id\n10,1\n"], ids=["no header", "swapped header"]
)
def test_csv_header_must_match_schema(spark, database, tmp_path, content, multi_line):
    write_files(tmp_path, {"a.csv": content})
    with pytest.raises(Exception, match="header|FAILED_READ_FILE"):
        ingest_files(
            spark,
            f"{tmp_path}/*.*",
            f"{database}.t",
            "id INT, v INT",
            options={"multiLine": multi_line},
        )


def test_headerless_csv_loads_all_rows_when_header_option_is_false(
    spark, database, tmp_path
):
    write_files(tmp_path, {"a.csv": "1,10\n2,20\n", "b.csv": "3,30\n"})
    loaded_df = ingest_files(
        spark,
        f"{tmp_path}/*.*",
        f"{database}.t",
        "id INT, v INT",
        options={"header": False},
    )
    assert bag(loaded_df) == bag([(1, 10), (2, 20), (3, 30)])
