"""Tests for incremental feed loads with a quarantine table. The malformed lines are synthetic."""

from dataclasses import replace

import pytest

from pannier import DeliveryRefused, Feed, FileTable, WriteRefused, load_feed
from pannier.operators import quarantine
from pannier.operators.feeds import get_file_outcomes
from pannier.sources.storage import StoragePath
from tests.support import bag, write_files


@pytest.fixture
def feed(database, tmp_path):
    return Feed(f"{database}.numbers", f"{tmp_path}/*.*", "n INT NOT NULL, name STRING")


def test_loads_valid_lines_and_quarantines_malformed_lines(spark, feed, tmp_path):
    write_files(
        tmp_path, {"a.csv": "n,name\n1,x\n1,x\n\n", "b c.d/night": "2,\r\n,y\r\n"}
    )

    report = load_feed(spark, feed)

    assert (report.good_lines, report.bad_lines, report.load_id) == (3, 2, 1)
    assert bag(spark.table(feed.table)) == bag(
        [(1, "x", "a.csv", 1)] * 2 + [(2, None, "b c.d/night", 1)]
    )
    assert bag(spark.table(f"{feed.table}_quarantine")) == bag(
        [("a.csv", "n,name", 1), ("b c.d/night", ",y", 1)]
    )


@pytest.mark.parametrize(
    ("fmt", "content", "bad_line"),
    [
        ("csv", 'n,name\n1,"x"\ntwo,y\n', "two,y"),
        ("json", '{"n":1,"name":"x"}\n{"n":\n', '{"n":'),
        ("json_lines", '{"n":1,"name":"x"}\n{"n":2,"name":3}\n', '{"n":2,"name":3}'),
    ],
)
def test_quarantines_malformed_lines_in_csv_and_json_formats(
    spark, feed, tmp_path, fmt, content, bad_line
):
    write_files(tmp_path, {"a.txt": content})
    load_feed(spark, replace(feed, format=fmt, columns=("n + 1 AS next", "name")))
    assert bag(spark.table(feed.table)) == bag([(2, "x", "a.txt", 1)])
    assert bag(spark.table(f"{feed.table}_quarantine")) == bag([("a.txt", bad_line, 1)])


@pytest.mark.parametrize("fmt", ["csv", "json", "orc", "parquet"])
def test_enforces_not_null_constraint_in_every_format(spark, feed, tmp_path, fmt):
    FileTable(str(tmp_path), fmt).write(
        spark.sql("FROM VALUES (1, NULL), (NULL, 'y') AS given (n, name)")
    )
    with pytest.raises(DeliveryRefused):
        load_feed(spark, replace(feed, format=fmt, strict=True))
    load_feed(spark, replace(feed, format=fmt))
    assert bag(spark.table(feed.table).select("n", "name")) == bag([(1, None)])
    assert bag(spark.table(f"{feed.table}_quarantine").select("corrupt_line")) == bag(
        [('{"name":"y"}',)]
    )


def test_loads_each_path_once_regardless_of_content(spark, feed, tmp_path):
    write_files(tmp_path, {"a.csv": "1,first\n", "all bad.csv": "?\n", "empty.csv": ""})
    load_feed(spark, feed)
    write_files(
        tmp_path,
        dict.fromkeys(
            ["a.csv", "all bad.csv", "empty.csv", "b.csv", "c", ".d.csv"],
            "2,later\n" * 2,
        ),
    )

    report = load_feed(spark, feed)

    assert bag(get_file_outcomes(spark, feed, report)) == bag(
        [("b.csv", "loaded", 2), ("c", "not_matched", 0), (".d.csv", "not_matched", 0)]
        + [
            (name, "already_landed", 0)
            for name in ("a.csv", "all bad.csv", "empty.csv")
        ]
    )
    assert load_feed(spark, feed).load_id is None
    assert bag(spark.table(feed.table)) == bag(
        [(1, "first", "a.csv", 1)] + [(2, "later", "b.csv", 2)] * 2
    )


def test_strict_feed_rejects_entire_delivery_until_fixed(spark, feed, tmp_path):
    strict_feed = replace(feed, strict=True)
    write_files(tmp_path, {"a.csv": "1,x\n", "b.csv": "2,y\n?\n"})
    with pytest.raises(DeliveryRefused) as exc_info:
        load_feed(spark, strict_feed)
    assert (exc_info.value.report.good_lines, exc_info.value.report.bad_lines) == (2, 1)
    assert spark.table(feed.table).isEmpty()

    write_files(tmp_path, {"b.csv": "2,y\n"})
    assert (
        load_feed(spark, strict_feed).good_lines == spark.table(feed.table).count() == 2
    )


def test_raises_when_no_files_match_unless_feed_is_optional(spark, feed, tmp_path):
    assert load_feed(spark, replace(feed, optional=True)).new_files == []
    write_files(tmp_path, {"noext": "1,x\n", ".hidden.csv": "1,x\n"})
    with pytest.raises(FileNotFoundError):
        load_feed(spark, feed)
    assert spark.table(feed.table).isEmpty()


def test_rejects_schema_change(spark, feed, tmp_path):
    write_files(tmp_path, {"a.csv": "1,x\n"})
    load_feed(spark, feed)
    with pytest.raises(WriteRefused):
        load_feed(spark, replace(feed, schema="n BIGINT, name STRING"))


@pytest.mark.parametrize(
    "stop_before",
    ["numbers_quarantine/load_id", "numbers/load_id", "telling the catalog"],
)
def test_interrupted_publish_does_not_lose_or_duplicate_rows(
    spark, feed, tmp_path, monkeypatch, stop_before
):
    write_files(tmp_path, {"a.csv": "1,x\n?\n"})
    rename = StoragePath.rename

    def interrupt(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(
            StoragePath,
            "rename",
            lambda src, dst: (
                interrupt() if stop_before in str(dst) else rename(src, dst)
            ),
        )
        patch.setattr(quarantine._LoadPartitionedTable, "register", interrupt)
        load_feed(spark, feed)
    assert spark.table(feed.table).isEmpty()

    load_feed(spark, feed)
    assert (
        spark.table(feed.table).count()
        == spark.table(f"{feed.table}_quarantine").count()
        == 1
    )
