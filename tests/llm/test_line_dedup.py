"""Tests for line deduplication against a sequential reference implementation."""

import random
import re
from collections import Counter

import duckdb
import pytest

from pannier.llm.line_dedup import remove_repeated_lines
from pannier.llm.queries import TEXTS_WITHOUT_REPEATED_LINES_SQL, repeated_line_removal
from tests.llm.corpora import (
    assert_input_columns_preserved,
    documents,
    edge_case_rows,
    with_clashing_columns,
)
from tests.support import physical_plan


def brute_force_line_dedup(rows, window_size):
    seen = set()
    for doc_id, text in sorted(rows):
        lines, removed = text.split("\n"), set()
        for start in range(len(lines) - window_size + 1):
            passage = "\n".join(lines[start : start + window_size])
            if passage.strip() and passage in seen:
                removed.update(range(start, start + window_size))
            seen.add(passage)
        yield doc_id, "\n".join(
            line for index, line in enumerate(lines) if index not in removed
        ), len(removed)


@pytest.mark.parametrize("window", [1, 3])
def test_random_lines_match_brute_force(spark, window):
    rng = random.Random(1)
    rows = [
        (n, "\n".join(rng.choices([*"abcdefg", "", " ", "a "], k=rng.randint(0, 14))))
        for n in range(200)
    ]
    deduplicated = remove_repeated_lines(
        documents(spark, rng.sample(rows, len(rows))), window
    ).drop("removed_spans")
    assert sorted(map(tuple, deduplicated.collect())) == list(
        brute_force_line_dedup(rows, window)
    )


def test_overlapping_windows_merge_into_spans(spark):
    rows = [(1, "a\nb\nc\nd"), (2, "x\na\nb\nc\nd\ny\nb\nc\nd"), (3, "a\nb\nz\nc\nd")]
    deduplicated = (
        remove_repeated_lines(documents(spark, rows)).orderBy("doc_id").collect()
    )
    assert [row.text for row in deduplicated] == ["a\nb\nc\nd", "x\ny", "a\nb\nz\nc\nd"]
    assert [row.removed_spans for row in deduplicated] == [[], [(2, 5), (7, 9)], []]


def test_null_ids_sort_last_and_duplicate_rows_get_same_result(spark):
    rows = [
        (None, "a\nb\nc"),
        (5, "a\nb\nc"),
        (5, "a\nb\nc"),
        (6, None),
        (7, "\n\n\n\n"),
    ]
    deduplicated = (
        remove_repeated_lines(documents(spark, rows)).select("doc_id", "text").collect()
    )
    assert Counter(map(tuple, deduplicated)) == Counter([(None, ""), *rows[1:]])


def test_preserves_edge_case_rows_and_clashing_columns(spark):
    deduplicated = remove_repeated_lines(
        with_clashing_columns(documents(spark, edge_case_rows()))
    ).collect()
    expected = [
        (doc_id, "" if doc_id == 7 else text) for doc_id, text in edge_case_rows()
    ]
    assert Counter((row.doc_id, row.text) for row in deduplicated) == Counter(expected)
    assert_input_columns_preserved(deduplicated, "removed_lines")


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_lines(documents(spark, [])).collect() == []


def test_query_matches_reference_sql_without_python_udfs(spark, sample_tables):
    result = repeated_line_removal(spark, sample_tables).drop("removed_spans")
    docs_relation = duckdb.read_parquet(f"{sample_tables}/documents.parquet")
    expected = docs_relation.query(
        "documents", TEXTS_WITHOUT_REPEATED_LINES_SQL
    ).fetchall()
    assert Counter(map(tuple, result.collect())) == Counter(expected)
    assert not re.search("Python|Pandas|Arrow", physical_plan(result))
