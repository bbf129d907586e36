"""Tests that shards are balanced and contain every row exactly once, in a reproducible, uniformly random order."""

from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from pannier.llm import sharding
from pannier.llm.rows import with_row_keys, wrap_rows
from pannier.llm.sharding import write_shuffled_shards
from tests.llm.corpora import (
    assert_input_columns_preserved,
    documents,
    edge_case_rows,
    with_clashing_columns,
)

ROWS = [(doc_id, f"text {doc_id}") for doc_id in range(2003)]


def collect_ordered_ids(shards_df):
    return [row.doc_id for row in shards_df.orderBy("shard", "slot").collect()]


def test_shards_are_balanced_contiguous_and_uniformly_shuffled(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(sharding, "BUCKETS_PER_SECTION", 4)
    shards_df = write_shuffled_shards(
        documents(spark, ROWS), str(tmp_path / "out"), 7, bucket_bytes=9000
    )
    rows = shards_df.collect()
    assert sorted((row.doc_id, row.text) for row in rows) == ROWS
    sizes = Counter(row.shard for row in rows)
    assert set(sizes.values()) == {286, 287}
    assert {(row.shard, row.slot) for row in rows} == {
        (n, slot) for n in range(7) for slot in range(sizes[n])
    }

    order = np.array(collect_ordered_ids(shards_df))
    assert abs(np.corrcoef(order, np.arange(len(order)))[0, 1]) < 0.08
    assert (np.diff(order) > 0).mean() == pytest.approx(0.5, abs=0.03)
    for file in (tmp_path / "out").rglob("*.parquet"):
        assert (np.diff(pq.ParquetFile(file).read()["slot"]) > 0).all()


def test_order_depends_on_seed_and_not_on_input_partitioning(spark, tmp_path):
    def get_shuffled_ids(name, docs, seed):
        return collect_ordered_ids(
            write_shuffled_shards(
                docs, str(tmp_path / name), 3, seed, bucket_bytes=20_000
            )
        )

    baseline = get_shuffled_ids("a", documents(spark, ROWS), 1)
    assert baseline == get_shuffled_ids(
        "b", documents(spark, ROWS[::-1]).repartition(5), 1
    )
    assert baseline != get_shuffled_ids("c", documents(spark, ROWS), -2)


def test_duplicate_rows_get_distinct_keys(spark):
    keyed_df = with_row_keys(
        wrap_rows(
            documents(spark, [(1, "same")] * 3000 + [(None, None)] * 5 + ROWS[2:50])
        ),
        0,
    )
    assert len({row.key for row in keyed_df.collect()}) == keyed_df.count() == 3053


def test_edge_case_rows_and_clashing_columns_round_trip(spark, tmp_path):
    docs = with_clashing_columns(documents(spark, edge_case_rows()))
    rows = write_shuffled_shards(docs, str(tmp_path / "out"), 40).collect()
    assert Counter((row.doc_id, row.text) for row in rows) == Counter(edge_case_rows())
    assert len({row.shard for row in rows}) == len(rows) and {
        row.slot for row in rows
    } == {0}
    assert_input_columns_preserved(rows, "shard", "slot")


def test_empty_input_creates_empty_output_that_is_not_overwritten(spark, tmp_path):
    assert (
        write_shuffled_shards(documents(spark, []), str(tmp_path / "out"), 4).collect()
        == []
    )
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        write_shuffled_shards(documents(spark, ROWS), str(tmp_path / "out"), 4)
