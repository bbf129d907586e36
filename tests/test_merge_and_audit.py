"""Test upserts, reconciliation and column profiling."""

import itertools
import re
from pathlib import Path

import pytest
from pyspark.sql.functions import col, lit

from pannier.frames import create_small_df
from pannier.operators import merge
from pannier.operators.audit import (
    COPIES_PER_RUN,
    compare_checksums,
    find_missing_rows,
    profile_columns,
    reconcile,
)
from pannier.operators.merge import (
    KeyedTable,
    apply_change_feed,
    get_max_row_per_key,
    assign_id_segments,
)
from tests.support import bag, physical_plan

VERSION_SCHEMA = "id BIGINT, revision INT, note STRING"


@pytest.fixture
def keyed(database):
    return KeyedTable(
        f"{database}.keyed",
        ("id",),
        assign_id_segments("id", ids_per_run=10, segments=4),
    )


def test_max_row_per_key_breaks_ties_with_nulls_lowest_and_strings_by_code_point(spark):
    rows = [
        (1, 1, "z"),
        (1, 2, None),
        (2, 1, None),
        (2, 1, ""),
        (3, 1, "\uffff"),
        (3, 1, "🚲"),
        (None, None, "a"),
    ]
    max_rows_df = get_max_row_per_key(
        create_small_df(spark, rows, VERSION_SCHEMA), ["id"]
    )
    assert bag(max_rows_df) == bag(
        [(1, 2, None), (2, 1, ""), (3, 1, "🚲"), (None, None, "a")]
    )


@pytest.mark.parametrize("order", [(0, 1, 2), (2, 0, 1, 0)])
def test_merge_is_order_independent_and_idempotent(spark, keyed, order):
    batches = [
        [(1, 1, "a"), (-25, 1, "b")],
        [(1, 3, None), (1, 3, None), (40, 1, "c")],
        [(1, 2, "late")],
    ]
    for batch in [*(batches[index] for index in order), []]:
        keyed.merge(create_small_df(spark, batch, VERSION_SCHEMA))
    assert bag(keyed.read(spark)) == bag([(1, 3, None), (-25, 1, "b"), (40, 1, "c")])


def test_merge_only_appends_and_compaction_rewrites_only_affected_segments(
    spark, keyed
):
    keyed.merge(
        create_small_df(spark, [(n, 0, "old") for n in range(40)], VERSION_SCHEMA)
    )
    files_before = set(keyed.read(spark).inputFiles())
    keyed.merge(create_small_df(spark, [(12, 1, "new")], VERSION_SCHEMA))
    merged_rows = bag(keyed.read(spark))
    assert (
        files_before < set(keyed.read(spark).inputFiles()) and merged_rows.total() == 40
    )

    keyed.settle(spark)
    assert {
        Path(file).parent.name
        for file in files_before - set(keyed.read(spark).inputFiles())
    } == {"segment=1"}
    assert (
        bag(keyed.read(spark)) == merged_rows
        and spark.table(f"{keyed.name}_pending").isEmpty()
    )


def test_unchanged_rows_are_read_without_shuffle_or_sort(spark, keyed):
    for batch in ([(n, 0, "old") for n in range(40)], [(12, 1, "new")]):
        keyed.merge(create_small_df(spark, batch, VERSION_SCHEMA))
    unchanged_rows_plan, changed_rows_plan = re.split(
        r"\w+Aggregate", physical_plan(keyed.read(spark)), maxsplit=1
    )
    assert "LeftAnti" in unchanged_rows_plan and not re.search(
        r"Sort|\bExchange", unchanged_rows_plan
    )
    assert re.search("BroadcastHashJoin.*LeftSemi", changed_rows_plan)


@pytest.mark.parametrize("limit", ["SETTLE_ABOVE_BYTES", "MOST_PENDING_FILES"])
def test_pending_changes_are_compacted_above_threshold(
    spark, keyed, no_broadcasts, monkeypatch, limit
):
    monkeypatch.setattr(merge, limit, 1)
    for revision in range(4):
        keyed.merge(create_small_df(spark, [(1, revision, None)], VERSION_SCHEMA))
    assert (
        bag(keyed.read(spark)) == bag([(1, 3, None)])
        and spark.table(f"{keyed.name}_pending").count() <= 1
    )


def test_merge_key_matching_is_null_safe(spark, database):
    table = KeyedTable(f"{database}.keyed", ("id",), lit(0))
    existing_rows = [(n, 1, "old") for n in [None, *range(5000)]]
    table.merge(create_small_df(spark, existing_rows, VERSION_SCHEMA))
    table.merge(
        create_small_df(
            spark,
            [(None, 2, "new"), (0, 2, None), (1, 0, "late"), (-1, 0, "added")],
            VERSION_SCHEMA,
        )
    )
    assert bag(table.read(spark)) == bag(
        [(None, 2, "new"), (0, 2, None), (-1, 0, "added"), *existing_rows[2:]]
    )


def test_failed_merge_leaves_table_unchanged(spark, keyed):
    keyed.merge(create_small_df(spark, [(1, 0, "old")], VERSION_SCHEMA))
    with pytest.raises(Exception, match="lost"):
        keyed.merge(
            spark.range(5).selectExpr(
                "id", "1 AS revision", "if(id = 4, raise_error('lost'), '') AS note"
            )
        )
    assert bag(keyed.read(spark)) == bag([(1, 0, "old")])


def test_change_feed_applies_latest_change_per_key(spark, any_store):
    sink = any_store.table("people")
    people = [(1, "kept"), (2, "replaced"), (3, "deleted"), (4, "revived")]
    sink.write(create_small_df(spark, people, "id INT, note STRING"))
    changes = [
        (2, 1, "U", "x"),
        (2, 2, "?", None),
        (3, 2, "D", None),
        (3, 1, "U", "x"),
        (4, 1, "D", None),
    ]
    changes += [
        (4, 2, "U", "back"),
        (5, 1, "I", "new"),
        (5, 1, "I", "new"),
        (6, 1, "D", None),
    ]
    changes_df = create_small_df(
        spark, changes, "id INT, version INT, op STRING, note STRING"
    )
    for _ in range(2):
        apply_change_feed(sink, changes_df, "id", ["version"], col("op") == "D")
        assert bag(sink.read(spark)) == bag(
            [(1, "kept"), (2, None), (4, "back"), (5, "new")]
        )


def test_reconcile_detects_differences_when_row_counts_match(spark):
    common_rows = [(None, None, None), (5, 1, "")]
    source_df = create_small_df(
        spark,
        [(1, 1, "lost"), (2, 1, "doubled"), (3, 1, " changed"), *common_rows],
        VERSION_SCHEMA,
    )
    sink_df = create_small_df(
        spark,
        [(2, 1, "doubled"), (2, 1, "doubled"), (3, 1, "changed"), *common_rows],
        VERSION_SCHEMA,
    )
    assert bag(reconcile(source_df, sink_df.select("note", "id", "revision"))) == bag(
        [
            (1, 1, "lost", 1, 0),
            (2, 1, "doubled", 1, 2),
            (3, 1, " changed", 1, 0),
            (3, 1, "changed", 0, 1),
        ]
    )
    assert reconcile(source_df, source_df).isEmpty()


def test_checksums_identify_mismatched_groups(spark):
    groups = {
        None: ([(1, 2), (3, None)], [(3, None), (1, 2)], True),
        "null moved": ([(1, None)], [(None, 1)], False),
        "values swapped between rows": ([(1, 2), (3, 4)], [(1, 4), (3, 2)], False),
        "one pair of repeats for another": ([(1, 1)] * 2, [(2, 2)] * 2, False),
        "lost": ([(1, 1)], [], False),
    }
    source_df, sink_df = (
        create_small_df(
            spark,
            [(name, *row) for name in groups for row in groups[name][side]],
            "name STRING, a INT, b INT",
        )
        for side in (0, 1)
    )
    expected = [
        (name, len(source_rows), len(sink_rows), matches)
        for name, (source_rows, sink_rows, matches) in groups.items()
    ]
    assert bag(compare_checksums(source_df, sink_df, "name")) == bag(expected)


@pytest.mark.parametrize(
    "sides",
    [
        (
            "struct(1.5D AS lat, double(NULL) AS lon)",
            "struct(double(NULL) AS lat, 1.5D AS lon)",
        ),
        ("array('a', NULL)", "array('a')"),
        ("map('k', 1)", "map('k', int(NULL))"),
        (
            "array(TIMESTAMP_NTZ'2024-01-01 00:00:00.000001')",
            "array(TIMESTAMP_NTZ'2024-01-01 00:00:00')",
        ),
    ],
)
def test_checksums_detect_changes_in_nested_values(spark, sides):
    source_df, sink_df = (
        spark.sql(f"SELECT 1 AS day, {value} AS value") for value in sides
    )
    assert [
        compare_checksums(source_df, other_df, "day").first().matches
        for other_df in (source_df, sink_df)
    ] == [True, False]


def test_find_missing_rows_matches_except_all(spark):
    sizes = [1, 2, COPIES_PER_RUN + 1, COPIES_PER_RUN + 2, 3 * COPIES_PER_RUN]
    source_df = create_small_df(
        spark, itertools.chain(*([(size,)] * size for size in sizes)), "n INT"
    )
    sink_df = create_small_df(spark, [(size,) for size in [*sizes, 1, None]], "n INT")
    assert bag(find_missing_rows(source_df, sink_df)) == bag(
        source_df.exceptAll(sink_df)
    )


def test_column_profile_uses_type_specific_equality(spark):
    nan = float("nan")
    rows = [
        (x, label, None, "a")
        for x, label in [(0.0, ""), (-0.0, None), (nan, "a"), (nan, "A"), (nan, "a ")]
    ]
    df = create_small_df(
        spark, rows, "x DOUBLE, label STRING, unset INT, constant STRING"
    )
    expected = [
        ("x", 5, 0, 2, 3),
        ("label", 5, 1, 4, 1),
        ("unset", 5, 5, 0, 0),
        ("constant", 5, 0, 1, 5),
    ]
    assert bag(profile_columns(df)) == bag(expected)
    assert bag(profile_columns(df.limit(0))) == bag(
        [(name, 0, 0, 0, 0) for name in df.columns]
    )
