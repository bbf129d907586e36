"""Tests that winnowing selects the rightmost minimum hash per window and always detects long shared passages."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pannier.frames import create_small_df
from pannier.llm.arrays import RollingHash
from pannier.llm.winnowing import (
    FINGERPRINT_ENTRY_DTYPE,
    Winnowing,
    compare_versions,
    matches,
    with_fingerprints,
)
from tests.llm.corpora import (
    assert_input_columns_preserved,
    documents,
    edge_case_rows,
    random_text,
    with_clashing_columns,
)
from tests.support import physical_plan


@given(
    text=st.text("ab\0🚲", max_size=60),
    gram=st.integers(1, 6),
    window=st.integers(1, 11),
)
@settings(max_examples=300, deadline=None, database=None, derandomize=True)
def test_fingerprints_match_brute_force(text, gram, window):
    winnowing = Winnowing(gram, window)
    grams = [
        text[start : start + gram]
        for start in range(max(len(text) - gram + 1, bool(text)))
    ]
    hashes = [int(winnowing.hashes(ngram, RollingHash())[0]) for ngram in grams]
    windows = [
        range(len(grams))[start : start + window]
        for start in range(max(len(grams) - window + 1, bool(grams)))
    ]
    selected = sorted(
        {
            min(reversed(positions), key=lambda pos: hashes[pos] >> 32)
            for positions in windows
        }
    )
    assert winnowing.marks(text, RollingHash()).tolist() == [
        (hashes[pos], pos) for pos in selected
    ]


def test_detects_every_shared_passage_at_guarantee_threshold():
    rng = random.Random(1)
    winnowing = Winnowing()
    hasher = RollingHash()
    for _ in range(300):
        passage, prefixes = random_text(rng, 40)[: winnowing.guarantee], [
            random_text(rng, rng.randint(0, 30)) for _ in range(2)
        ]
        fingerprints = [
            winnowing.marks(
                prefix + passage + random_text(rng, rng.randint(0, 30)), hasher
            )
            for prefix in prefixes
        ]
        passage_offsets = matches(*fingerprints).astype(int) - list(map(len, prefixes))
        assert any(
            0 <= first == second < winnowing.window for first, second in passage_offsets
        )


def test_similarity_is_proportional_to_text_overlap(spark):
    rng = random.Random(2)
    text = random_text(rng, 3000)
    unrelated_text = random_text(rng, 3000)
    rows = [(text, text[: len(text) // 2], unrelated_text), (None, "", "x")]
    versions = create_small_df(spark, rows, "a STRING, b STRING, c STRING").select(
        compare_versions("a", "b", "c")
    )
    similarities = [
        [entry.likeness for entry in entries] for (entries,) in versions.collect()
    ]
    assert similarities == [pytest.approx([1, 0.5, 0], abs=0.04), [1, 1, 0]]


def test_edge_case_rows_are_fully_fingerprinted_without_shuffle(spark):
    result = with_fingerprints(
        with_clashing_columns(documents(spark, edge_case_rows()))
    )
    rows = result.collect()
    assert [
        (row.doc_id, row.text) for row in rows
    ] == edge_case_rows() and "Exchange" not in physical_plan(result)
    for row in rows:
        entries = np.frombuffer(row.fingerprint, FINGERPRINT_ENTRY_DTYPE)
        assert entries.tolist() == Winnowing().marks(row.text, RollingHash()).tolist()
        assert (
            entries["position"][-1] >= len(row.text) - Winnowing().guarantee
            if row.text
            else not len(entries)
        )
    assert_input_columns_preserved(rows, "fingerprint")


def test_empty_input_returns_no_rows(spark):
    assert with_fingerprints(documents(spark, [])).collect() == []
