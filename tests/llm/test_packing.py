"""Packed sequences hold exactly the tokenizer's ids, and are filled by true BM25 scores."""

import math
import os
import pickle
import random
import re
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from pannier.llm import neighbours
from pannier.llm.bm25 import ShardIndex, corpus_statistics, compute_document_frequencies
from pannier.llm.neighbours import best_neighbours
from pannier.llm.packing import SequenceFormat, pack_by_retrieval, iter_retrieval_order
from pannier.llm.queries import retrieval_packing
from pannier.llm.tokens import DEFAULT_VOCABULARY, encode, load_vocabulary
from pannier.llm.words import ROW_BYTES
from pannier.session import BATCH_BYTES, BATCH_SETTING
from pannier.workspace import get_shared_folder
from tests.llm.corpora import (
    documents,
    edge_case_rows,
    random_text,
    with_clashing_columns,
    words,
)
from tests.support import physical_plan

FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x85\xa0  　﻿aZé7漢🚲.",
    "  ",
    "'s",
    "'ll",
    "<|endoftext|>",
    "<|",
]


@pytest.fixture(scope="module")
def vocabulary():
    return load_vocabulary()


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
    )
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@given(
    text=st.lists(
        st.sampled_from(FRAGMENTS) | st.characters(codec="utf-8"), max_size=30
    ).map("".join)
)
@settings(max_examples=500, deadline=None, database=None, derandomize=True)
def test_ids_are_those_of_the_tokenizers_library(vocabulary, ids_of, text):
    assert encode(vocabulary, text).tolist() == ids_of(text)


def test_another_kind_of_vocabulary_is_refused():
    with pytest.raises(ValueError, match="byte-level"):
        load_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def test_a_shards_scores_are_bm25_under_the_whole_corpus_statistics(spark):
    draw = random.Random(3)
    terms = words(draw, 150)
    texts = [
        " ".join(draw.choices(terms, range(150, 0, -1), k=draw.randint(1, 12))).title()
        for _ in range(200)
    ]
    corpus = corpus_statistics(documents(spark, enumerate(texts)))
    bags = [Counter(re.findall(r"\w+", text.lower())) for text in texts]
    frequency = Counter(term for bag in bags for term in bag)
    mean = sum(bag.total() for bag in bags) / 200

    def bm25(query, bag):
        idf = {
            term: math.log(1 + (200 - frequency[term] + 0.5) / (frequency[term] + 0.5))
            for term in query
        }
        return sum(
            idf[t] * bag[t] * 2.2 / (bag[t] + 1.2 * (0.25 + 0.75 * bag.total() / mean))
            for t in query
        )

    dealt = documents(spark, enumerate(texts)).selectExpr(
        "text", "doc_id DIV 120 AS shard"
    )
    idf = corpus.idf(compute_document_frequencies(dealt).where("shard = 0").toArrow())
    index = ShardIndex(pa.array(texts[:120]), idf, corpus.words / corpus.documents)
    for seed in range(0, 120, 7):
        expected = [bm25(bags[seed], bag) for bag in bags[:120]]
        assert np.delete(index.scores(seed), seed) == pytest.approx(
            np.delete(expected, seed), rel=1e-5
        )


def test_rare_terms_keep_their_own_frequency_in_a_large_vocabulary(spark):
    twice = " ".join(f"rare{n}" for n in range(50))
    texts = [
        twice,
        twice,
        *(" ".join(f"w{doc}x{n}" for n in range(10_000)) for doc in range(10)),
    ]
    packed = pack_by_retrieval(
        documents(spark, enumerate(texts)), SequenceFormat(97)
    ).selectExpr("inline(pieces)")
    expected = (
        50
        * math.log(1 + 10.5 / 2.5)
        * 2.2
        / (1 + 1.2 * (0.25 + 0.75 * 50 / (100_100 / 12)))
    )
    assert packed.agg({"bm25": "max"}).first()[0] == pytest.approx(expected, rel=1e-5)


def test_the_best_unused_neighbours_fill_a_window_and_the_one_that_overflows_seeds_the_next():
    texts = ["red green blue", "cat dog", "red dog bird", "red green", "dog bird"]
    index = ShardIndex(pa.array(texts), np.ones_like, 2.5)
    assert [place for place, _ in iter_retrieval_order(index, [4, 4, 4, 4, 4], 10)] == [
        0,
        3,
        2,
        4,
        1,
    ]


def test_documents_on_one_topic_share_sequences_however_the_input_is_partitioned(spark):
    draw = random.Random(4)
    topics = [words(draw, 40) for _ in range(4)]
    rows = [
        (number, " ".join(draw.choices(topics[number % 4], k=12)))
        for number in range(400)
    ]
    packed = [
        sorted(
            pack_by_retrieval(docs, SequenceFormat(128), shard_bytes=50_000).collect()
        )
        for docs in (
            documents(spark, rows),
            documents(spark, rows[::-1]).repartition(4),
        )
    ]
    assert packed[0] == packed[1]
    assert (
        np.mean(
            [len({piece.doc_id % 4 for piece in row.pieces}) == 1 for row in packed[0]]
        )
        > 0.85
    )
    assert (
        sum(row.n_tokens < 128 for row in packed[0])
        <= len({row.sequence_id >> 32 for row in packed[0]})
        == 3
    )


def test_related_documents_meet_among_many_shards(spark):
    draw = random.Random(6)
    topics = [words(draw, 40) for _ in range(300)]
    texts = [" ".join(topic + words(draw, 5)) for topic in topics for _ in range(2)]
    packed = pack_by_retrieval(
        documents(spark, enumerate(texts)), shard_bytes=8_000
    ).collect()
    shard = {
        piece.doc_id: row.sequence_id >> 32 for row in packed for piece in row.pieces
    }
    assert len(set(shard.values())) > 30
    assert (
        np.mean([shard[number] == shard[number + 1] for number in range(0, 600, 2)])
        > 0.6
    )


@pytest.fixture(scope="module")
def loosely_related():
    """Texts that have few terms in common, and each one's score for each other one's terms by brute force."""
    draw = random.Random(8)
    terms = words(draw, 3000)
    bags = [
        Counter(draw.choices(terms, k=draw.randint(10, 40))) for _ in range(398)
    ] + [Counter(["alone"]), Counter()]
    frequency = Counter(term for bag in bags for term in bag)
    mean = sum(bag.total() for bag in bags) / 400
    idf = {
        term: math.log(1 + (400 - count + 0.5) / (count + 0.5))
        for term, count in frequency.items()
    }

    def bm25(query, bag):
        damping = 1.2 * (0.25 + 0.75 * bag.total() / mean)
        return sum(
            idf[t] * bag[t] * 2.2 / (bag[t] + damping)
            for t in query.keys() & bag.keys()
            if query is not bag
        )

    return [" ".join(bag.elements()) for bag in bags], np.array(
        [[bm25(query, bag) for bag in bags] for query in bags]
    )


def test_best_neighbours_are_those_of_brute_force_over_all_shards(
    spark, loosely_related, monkeypatch
):
    monkeypatch.setattr("pannier.llm.neighbours.PART_DOCUMENTS", 100)
    texts, scores = loosely_related
    docs = documents(spark, enumerate(texts))
    dealt = docs.selectExpr(
        "doc_id AS key", "text", "if(doc_id < 398, doc_id % 3, doc_id) AS shard"
    )
    found = dict(best_neighbours(dealt, corpus_statistics(docs)).collect())
    assert [scores[n, found[n]] for n in range(400)] == pytest.approx(
        scores.max(axis=1), rel=1e-5
    )
    assert (found[398], found[399]) == (398, 399)


def test_short_queries_score_long_documents_exactly_and_fetch_only_the_postings_of_rare_shared_terms(
    monkeypatch,
):
    def part(weights, first_key):
        terms, holders = np.nonzero(weights.T)
        listed, starts = np.unique(terms, return_index=True)
        keys = first_key + np.arange(len(weights))
        bounds = np.append(starts, len(terms))
        return neighbours._Part(
            keys, listed, bounds, holders.astype(np.uint16), weights[holders, terms]
        )

    # Each query has one of 20 terms that all documents have, and one of 100 rare ones. 80 terms are in no query.
    asked, held, rows = (
        np.zeros((300, 200), np.float32),
        np.zeros((100, 200), np.float32),
        np.arange(300),
    )
    asked[rows, rows % 20] = asked[rows, 20 + rows % 100] = 1
    held[:, :20], held[:, 20:120], held[:, 120:] = 1, np.eye(100), 1
    held *= np.random.default_rng(10).integers(1, 50, held.shape)
    fetch, fetched = neighbours._postings_by_query, []
    monkeypatch.setattr(
        neighbours,
        "_postings_by_query",
        lambda *given: fetched.append(given[0]) or fetch(*given),
    )
    scores = np.vstack(
        [
            step
            for _, step in neighbours._iter_score_batches(
                part(asked, 0), part(held, 300)
            )
        ]
    )
    assert np.array_equal(scores, asked @ held.T)
    assert fetched[0].terms.tolist() == list(range(20, 120))


def test_the_search_sends_one_match_per_document_and_core_however_many_parts_there_are(
    spark, monkeypatch
):
    search = neighbours._matches_by_stripe
    sent = []
    cores = spark.sparkContext.defaultParallelism
    monkeypatch.setattr(neighbours, "PART_DOCUMENTS", 2)
    monkeypatch.setattr(
        neighbours,
        "_matches_by_stripe",
        lambda p: sent.append(search(p).count()) or search(p),
    )
    docs = documents(spark, enumerate(["the same words"] * 6 * cores))
    found = best_neighbours(
        docs.selectExpr("doc_id AS key", "text", "doc_id % 3 AS shard"),
        corpus_statistics(docs),
    )
    assert dict(found.collect()) == {key: int(key == 0) for key in range(6 * cores)}
    assert sent[0] <= docs.count() * cores


def test_packing_shuffles_texts_once_into_their_shards_and_leaves_no_index_behind(
    spark,
):
    folder = Path(get_shared_folder(spark))
    earlier = set(folder.rglob("part-*.parquet"))
    packed = pack_by_retrieval(
        documents(spark, enumerate(["red green", "green blue", "blue red"]))
    )
    assert len(packed.collect()) == 1
    assert re.search(
        r"ReusedExchange \[.*text#.*hashpartitioning\(shard", physical_plan(packed)
    )
    assert not any(
        "weights" in pq.read_schema(file).names
        for file in set(folder.rglob("part-*.parquet")) - earlier
    )


def test_texts_and_index_parts_reach_python_in_small_batches_and_the_session_is_left_as_it_was(
    spark, monkeypatch
):
    sizes = []

    def watched(step):
        return lambda *inputs: sizes.append(
            spark.conf.get(BATCH_SETTING, None)
        ) or step(*inputs)

    for step in (corpus_statistics, best_neighbours):
        monkeypatch.setattr(f"pannier.llm.packing.{step.__name__}", watched(step))
    assert pack_by_retrieval(documents(spark, [(1, "some words")])).count() == 1
    assert (
        sizes == [str(BATCH_BYTES)] * 2 and spark.conf.get(BATCH_SETTING, None) is None
    )


def test_documents_are_packed_in_the_shard_of_their_best_neighbour_in_the_corpus(
    spark, loosely_related
):
    texts, scores = loosely_related
    packed = pack_by_retrieval(
        documents(spark, enumerate(texts)), shard_bytes=16_000
    ).collect()
    shard = {
        piece.doc_id: row.sequence_id >> 32 for row in packed for piece in row.pieces
    }
    assert len(set(shard.values())) >= 10
    assert (
        np.mean(
            [
                shard[number] == shard[best]
                for number, best in enumerate(scores[:398].argmax(axis=1))
            ]
        )
        >= 0.9
    )


def test_a_large_group_of_copies_spreads_over_shards_of_the_usual_size(spark):
    draw = random.Random(7)
    texts = (
        [random_text(draw, 30)] * 1000
        + [None] * 500
        + [random_text(draw, 30) for _ in range(1000)]
    )
    corpus = corpus_statistics(documents(spark, enumerate(texts)))
    keys = np.frombuffer(draw.randbytes(20_000), "<i8")
    sizes = np.bincount(
        corpus.shards(pa.array(texts), keys, 50_000),
        [len(text or "") + ROW_BYTES for text in texts],
    )
    assert 30_000 < sizes.min() and sizes.max() < 65_000


def test_the_search_keeps_documents_of_one_vocabulary_and_length_together(spark):
    draw = random.Random(9)
    # Two languages made up for the test, whose words have the usual steep frequencies.
    kinds = [
        (language, length) for language in ("north", "south") for length in (150, 600)
    ] * 100
    ranks = range(2000)
    odds = [1 / (rank + 1) for rank in range(2000)]
    texts = [
        " ".join(f"{language}{n}" for n in draw.choices(ranks, odds, k=length))
        for language, length in kinds
    ]
    corpus = corpus_statistics(documents(spark, enumerate(texts)))
    keys = np.frombuffer(draw.randbytes(3200), "<i8")
    held = defaultdict(Counter)
    for shard, kind in zip(
        corpus.shards(pa.array(texts), keys, 50_000), kinds, strict=True
    ):
        held[shard][kind] += 1
    assert len(held) > 20
    assert sum(max(counts.values()) for counts in held.values()) >= 0.9 * len(texts)


def test_odd_rows_are_each_packed_whole(spark, ids_of):
    docs = with_clashing_columns(documents(spark, edge_case_rows()))
    unpacked = []
    for row in sorted(
        pack_by_retrieval(docs, SequenceFormat(100, end_id=0, pad_id=9)).collect()
    ):
        ids = np.frombuffer(row.token_ids, "<u4").tolist()
        assert ids[row.n_tokens :] == [9] * (
            0 if row.n_tokens.bit_count() == 1 else 100 - row.n_tokens
        )
        for piece in row.pieces:
            earlier = unpacked.pop()[1] if piece.start else []
            earlier += ids[piece.offset : piece.offset + piece.length]
            unpacked.append((piece.doc_id, earlier))
    assert Counter((n, *ids) for n, ids in unpacked) == Counter(
        (n, *ids_of(text), 0) for n, text in edge_case_rows()
    )


def test_an_empty_table_gives_no_sequence(spark):
    assert pack_by_retrieval(documents(spark, [])).collect() == []


def test_the_querys_pieces_tile_documents_and_sequences(spark, ids_of, tmp_path):
    draw = random.Random(5)
    texts = [None, *(random_text(draw, draw.choice([5, 200, 900])) for _ in range(30))]
    documents(spark, enumerate(texts)).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    done, filled = defaultdict(int), defaultdict(int)
    for piece in (
        retrieval_packing(spark, str(tmp_path))
        .orderBy("sequence_id", "offset")
        .collect()
    ):
        ids = np.array([*ids_of(texts[piece.doc_id]), 0], "<u4")
        assert (piece.start, piece.offset) == (
            done[piece.doc_id],
            filled[piece.sequence_id],
        )
        assert piece.doc_tokens == len(ids)
        assert piece.ids_crc32 == zlib.crc32(
            ids[piece.start : piece.start + piece.length]
        )
        done[piece.doc_id] += piece.length
        filled[piece.sequence_id] += piece.length
    assert done == {number: len(ids_of(text)) + 1 for number, text in enumerate(texts)}
    assert set(list(filled.values())[:-1]) == {1024}


def test_what_is_broadcast_can_be_read_without_this_package(spark, monkeypatch):
    broadcast, sent = spark.sparkContext.broadcast, []
    monkeypatch.setattr(
        spark.sparkContext,
        "broadcast",
        lambda value: sent.append(value) or broadcast(value),
    )
    assert (
        pack_by_retrieval(
            spark.sql("SELECT 1L AS doc_id, 'some words' AS text")
        ).count()
        == 1
    )
    assert sent and b"pannier.llm" not in pickle.dumps(sent)
