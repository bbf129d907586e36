"""BM25 retrieval: corpus-wide term statistics, sharding, and a per-shard inverted index.

Documents are partitioned by their *anchor*: their most frequent word (a proxy for language) and their approximate
length. Terms are then either common in a shard or nearly absent from it, and both cases are cheap to score. Anchors
only affect partitioning; they do not exclude any document as a candidate neighbour.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, PandasCogroupedOps, Window
from pyspark.sql import functions as F

from pannier.llm.arrays import (
    RollingHash,
    lengths_to_offsets,
    get_parent_indices,
    concat_ranges,
    find_runs,
)
from pannier.llm.words import ALPHANUMERIC, ROW_BYTES, Words, split_into_blocks

# Standard BM25 parameters for term frequency saturation and length normalisation.
K1, B = 1.2, 0.75

# Document bytes per anchor are counted in hash slots. One extra slice holds the corpus totals.
ANCHOR_SLICES, SLOTS_PER_SLICE = 16, 4096
ANCHOR_SLOTS = ANCHOR_SLICES * SLOTS_PER_SLICE
COUNTS_SHAPE = (ANCHOR_SLICES + 1, SLOTS_PER_SLICE)

# Each word has contiguous slots, one per log-scale document length class. The last class is unbounded.
LENGTH_CLASSES, CLASSES_PER_DOUBLING = 64, 4
WORD_SLOTS = ANCHOR_SLOTS // LENGTH_CLASSES

# A posting is packed into one integer: the document's index in its shard in these low bits, the term hash above them.
DOCUMENT_BITS = 20

# Postings for a term in at least this fraction of a shard's documents are stored as a dense row, which sums faster.
DENSE_TERM_FRACTION = 1 / 24

# Maps an array of terms to their inverse document frequencies.
Idf = Callable[[np.ndarray], np.ndarray]


@dataclass(frozen=True)
class CorpusStatistics:
    """Document and word counts for a corpus, and the size in bytes of each anchor's documents.

    With documents ordered by anchor slot, slot i spans the bytes from ``anchor_bounds[i]`` to ``anchor_bounds[i + 1]``.
    """

    documents: int
    words: int
    anchor_bounds: np.ndarray

    def idf(self, doc_frequencies: pa.Table) -> Idf:
        """Build an IDF function from a shard's ``compute_document_frequencies`` rows; absent terms have frequency 1."""

        def compute_idf(terms: np.ndarray) -> np.ndarray:
            row_indices = pc.index_in(
                pa.array(terms), doc_frequencies["term"].combine_chunks()
            )
            doc_frequency = (
                doc_frequencies["frequency"].take(row_indices).fill_null(1).to_numpy()
            )
            return np.log1p(
                (self.documents - doc_frequency + 0.5) / (doc_frequency + 0.5)
            )

        return compute_idf

    def shards(self, texts: pa.Array, keys: np.ndarray, shard_bytes: int) -> np.ndarray:
        """Return each text's shard, range-partitioning by anchor into equal shards of at most about ``shard_bytes``.

        A text's uniform 64-bit key acts as a salt within its anchor, so a common anchor spreads over many shards.
        """
        hasher = RollingHash()
        total_bytes = self.anchor_bounds[-1]
        slots = np.concatenate(
            [
                _compute_anchor_slots(*_extract_terms(texts[block], hasher))
                for block in split_into_blocks(texts)
            ]
        )
        starts = self.anchor_bounds[slots]
        ends = self.anchor_bounds[slots + 1]
        return (starts + keys % np.maximum(ends - starts, 1)) // (
            total_bytes // (total_bytes // shard_bytes + 1) + 1
        )


def corpus_statistics(docs: DataFrame) -> CorpusStatistics:
    """Compute statistics over ``docs.text``. Each task emits partial counts in slices that are summed independently."""
    schema = "slice INT, counts BINARY"
    totals_df = (
        docs.select("text")
        .mapInArrow(_partial_counts, schema)
        .groupBy("slice")
        .applyInArrow(_sum_partial_counts, schema)
    )
    totals = np.zeros(COUNTS_SHAPE, np.int64)
    for slice_index, counts in totals_df.collect():
        totals[slice_index] = np.frombuffer(counts, np.int64)
    num_docs, num_words = totals[-1, :2].tolist()
    return CorpusStatistics(
        num_docs, num_words, lengths_to_offsets(totals[:-1].ravel())
    )


def compute_document_frequencies(
    sharded_df: DataFrame, least_holders: int = 1
) -> DataFrame:
    """Return the corpus-wide document ``frequency`` for each ``shard`` and ``term``, where it is greater than 1.

    All documents are counted, but a term is listed only for shards where at least ``least_holders`` documents have it.
    """

    def count_docs_per_term(table: pa.Table) -> pa.Table:
        terms, _, _ = _count_postings(table["text"].combine_chunks())
        starts, lengths = find_runs(terms)
        return pa.table(
            {
                "shard": pa.repeat(table["shard"][0], len(starts)),
                "term": terms[starts],
                "holders": lengths,
            }
        )

    shard_counts_df = sharded_df.groupBy("shard").applyInArrow(
        count_docs_per_term, "shard BIGINT, term BIGINT, holders BIGINT"
    )
    doc_frequency = F.sum("holders").over(Window.partitionBy("term")).alias("frequency")
    return (
        shard_counts_df.select("*", doc_frequency)
        .where(f"frequency > 1 AND holders >= {least_holders}")
        .drop("holders")
    )


def cogroup_shards_with_frequencies(
    sharded_df: DataFrame, least_holders: int = 1
) -> PandasCogroupedOps:
    """Cogroup the rows of each ``shard`` with its rows from ``compute_document_frequencies``.

    Both sides group identical columns, so Spark shuffles the texts once and reuses the exchange.
    """
    return sharded_df.groupBy("shard").cogroup(
        compute_document_frequencies(sharded_df, least_holders).groupBy("shard")
    )


def build_weighted_postings(
    texts: pa.Array, idf: Idf, avg_doc_length: float
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the term, document index and BM25 weight of each distinct posting in ``texts``, sorted by term."""
    terms, doc_indices, term_counts = _count_postings(texts)
    length_norm = K1 * (
        1
        - B
        + B * np.bincount(doc_indices, term_counts, len(texts)) / (avg_doc_length or 1)
    )
    starts, lengths = find_runs(terms)
    idf_weights = np.repeat(idf(terms[starts]), lengths)
    return (
        terms,
        doc_indices,
        idf_weights * term_counts * (K1 + 1) / (term_counts + length_norm[doc_indices]),
    )


class ShardIndex:
    """An inverted index over a shard's ``texts``. Terms are words without punctuation, with ASCII case folded."""

    def __init__(self, texts: pa.Array, idf: Idf, avg_doc_length: float) -> None:
        self.size = len(texts)
        terms, doc_indices, weights = build_weighted_postings(
            texts, idf, avg_doc_length
        )

        # Drop terms that occur in only one document, since they cannot match any other.
        _, lengths = find_runs(terms)
        shared = np.flatnonzero(np.repeat(lengths > 1, lengths))
        doc_indices = doc_indices[shared]
        self._weights = weights[shared]
        lengths = lengths[lengths > 1]
        self._documents = doc_indices
        self._starts = lengths_to_offsets(lengths)[:-1]
        self._lengths = lengths

        term_indices = get_parent_indices(lengths)
        is_dense = lengths >= self.size * DENSE_TERM_FRACTION
        self._dense_row = np.where(is_dense, np.cumsum(is_dense) - 1, -1)
        self._dense = np.zeros((is_dense.sum(), self.size), np.float32)
        dense_mask = is_dense[term_indices]
        self._dense[
            self._dense_row[term_indices[dense_mask]], doc_indices[dense_mask]
        ] = self._weights[dense_mask]

        self._lists_of = np.sort(doc_indices << 32 | term_indices) & 0xFFFFFFFF
        self._bounds = lengths_to_offsets(np.bincount(doc_indices, minlength=self.size))

    def scores(self, query_doc: int) -> np.ndarray:
        """Return the BM25 score of every other document, using all terms of document ``query_doc`` as the query."""
        term_indices = self._lists_of[
            self._bounds[query_doc] : self._bounds[query_doc + 1]
        ]
        dense_rows = self._dense_row[term_indices]
        sparse_terms = term_indices[dense_rows < 0]
        postings = concat_ranges(
            self._starts[sparse_terms], self._lengths[sparse_terms]
        )
        sparse_scores = np.bincount(
            self._documents[postings], self._weights[postings], self.size
        )
        return sparse_scores + self._dense[dense_rows[dense_rows >= 0]].sum(axis=0)


def _extract_terms(texts: pa.Array, hasher: RollingHash) -> tuple[Words, np.ndarray]:
    words = Words(pc.ascii_lower(texts), ALPHANUMERIC)
    return words, words.hashes(hasher).view(np.int64) >> DOCUMENT_BITS


def _build_postings(words: Words, terms: np.ndarray, doc_offset: int) -> np.ndarray:
    """Return one posting per word, with document indices starting at ``doc_offset``."""
    return terms << DOCUMENT_BITS | (get_parent_indices(words.counts) + doc_offset)


def _count_postings(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct (term, document) pairs and their term frequencies, sorted by term."""
    if len(texts) > 1 << DOCUMENT_BITS:
        raise ValueError(
            f"An index holds {1 << DOCUMENT_BITS} documents at most; choose smaller shards."
        )
    hasher = RollingHash()
    block_postings = [
        _build_postings(*_extract_terms(texts[block], hasher), block.start)
        for block in split_into_blocks(texts)
    ]
    postings, term_counts = np.unique(
        np.concatenate(block_postings), return_counts=True
    )
    return postings >> DOCUMENT_BITS, postings & ((1 << DOCUMENT_BITS) - 1), term_counts


def _compute_anchor_slots(words: Words, terms: np.ndarray) -> np.ndarray:
    """Return each document's anchor slot, or 0 if it has no words."""
    postings, term_counts = np.unique(
        _build_postings(words, terms, 0), return_counts=True
    )
    terms = postings >> DOCUMENT_BITS
    doc_indices = postings & ((1 << DOCUMENT_BITS) - 1)
    top_term_keys = np.zeros(len(words.counts), np.int64)
    np.maximum.at(
        top_term_keys, doc_indices, term_counts * WORD_SLOTS + terms % WORD_SLOTS
    )
    length_class = (CLASSES_PER_DOUBLING * np.log2(words.counts + 1)).astype(np.int64)
    return top_term_keys % WORD_SLOTS * LENGTH_CLASSES + np.minimum(
        length_class, LENGTH_CLASSES - 1
    )


def _partial_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(COUNTS_SHAPE, np.int64)
    hasher = RollingHash()
    for batch in batches:
        for block in split_into_blocks(batch["text"]):
            words, terms = _extract_terms(batch["text"][block], hasher)
            np.add.at(
                counts.ravel(),
                _compute_anchor_slots(words, terms),
                np.diff(words.text_bounds) + ROW_BYTES,
            )
            counts[-1, :2] += len(words.counts), len(terms)
    if nonzero_slices := np.flatnonzero(counts.any(axis=1)).tolist():
        yield pa.record_batch(
            {
                "slice": pa.array(nonzero_slices, pa.int32()),
                "counts": [counts[i].tobytes() for i in nonzero_slices],
            }
        )


def _sum_partial_counts(
    key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    total = sum(
        np.frombuffer(counts, np.int64)
        for batch in batches
        for counts in batch["counts"].to_pylist()
    )
    yield pa.record_batch({"slice": pa.array(key), "counts": [total.tobytes()]})
