"""Pack topically related documents into training sequences."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from pannier.llm.arrays import lengths_to_offsets
from pannier.llm.bm25 import (
    CorpusStatistics,
    ShardIndex,
    corpus_statistics,
    cogroup_shards_with_frequencies,
)
from pannier.llm.neighbours import best_neighbours, shard_by_neighbours
from pannier.llm.rows import select_texts, with_row_keys, wrap_rows
from pannier.llm.tokens import encode, load_vocabulary
from pannier.session import settings, small_batch_settings
from pannier.workspace import materialize

SEQUENCE_SCHEMA = """
    sequence_id BIGINT, n_tokens BIGINT, token_ids BINARY,
    pieces ARRAY<STRUCT<
        doc_id: BIGINT, start: BIGINT, length: BIGINT, doc_tokens: BIGINT, offset: BIGINT, bm25: DOUBLE>>"""


@dataclass(frozen=True)
class SequenceFormat:
    """Sequence length, end-of-document token id and padding token id."""

    length: int = 1024
    end_id: int = 0
    pad_id: int = 0


def pack_by_retrieval(
    docs: DataFrame,
    sequence: SequenceFormat = SequenceFormat(),
    vocabulary_path: str | None = None,
    shard_bytes: int = 4 << 20,
    seed: int = 0,
) -> DataFrame:
    """Tokenize ``docs`` and pack each sequence with a seed document and its top unused BM25 neighbours.

    Finding each document's nearest neighbour across the corpus takes quadratic time. Documents are then partitioned
    into shards of about ``shard_bytes`` that co-locate neighbours. Each shard gets an inverted index weighted by
    corpus-wide statistics. The seed document's full text is the query, and unused documents in the shard fill its
    sequence in descending score order. A document that overflows is split and seeds the next sequence, so only a
    shard's last sequence can be short. It is padded to full length unless its length is already a power of two.

    Returns one row per sequence: ``sequence_id`` (unique, not consecutive), ``n_tokens`` excluding padding,
    ``token_ids`` as little-endian unsigned 32-bit integers, and ``pieces``. Each piece has a ``doc_id``, its
    ``start`` in the document, its ``length``, the document's total ``doc_tokens``, its ``offset`` in the sequence,
    and the document's ``bm25`` retrieval score (null if it was not retrieved).

    Every input token belongs to exactly one piece. A null or empty text yields only the end-of-document token, and a
    long text spans as many sequences as needed. Duplicate rows and rows with a null id are all packed; other columns
    are ignored. Score ties are broken by a seeded hash, so the result is independent of input partitioning.
    """
    if sequence.length < 1 or shard_bytes < 1:
        raise ValueError("Sequences and shards must have a positive size.")
    texts = select_texts(docs)
    spark = docs.sparkSession
    vocabulary = spark.sparkContext.broadcast(load_vocabulary(vocabulary_path))
    with settings(spark, small_batch_settings(spark)):
        # Broadcast a plain dict: classes are pickled by reference, and executors may not have this package installed.
        statistics = spark.sparkContext.broadcast(vars(corpus_statistics(texts)))
    # The search keeps no token ids in memory, so it can use larger shards and compare fewer shard pairs.
    search_bytes = 2 * shard_bytes

    def assign_shards(contents: pa.Array, keys: pa.Array) -> pa.Array:
        return pa.array(
            CorpusStatistics(**statistics.value).shards(
                contents, keys.to_numpy(), search_bytes
            )
        )

    def pack_shard(rows: pa.Table, frequencies: pa.Table) -> pa.Table:
        rows = rows.sort_by("key")
        corpus = CorpusStatistics(**statistics.value)
        contents = rows["text"].combine_chunks()
        end_id = np.uint32(sequence.end_id)
        token_ids = [
            np.append(encode(vocabulary.value, text.as_py()), end_id)
            for text in contents
        ]
        index = ShardIndex(
            contents, corpus.idf(frequencies), corpus.words / corpus.documents
        )
        order, scores = zip(
            *iter_retrieval_order(index, list(map(len, token_ids)), sequence.length),
            strict=True
        )
        ordered = pa.table(
            {
                "doc_id": rows["doc_id"].take(list(order)),
                "bm25": pa.array(scores, pa.float64()),
            }
        )
        return _split_into_sequences(
            ordered,
            [token_ids[i] for i in order],
            sequence,
            rows["shard"][0].as_py() << 32,
        )

    keyed_docs = with_row_keys(wrap_rows(texts), seed).select("row.*", "key")
    search_docs = keyed_docs.withColumn(
        "shard", arrow_udf(assign_shards, "BIGINT")("text", "key")
    )
    with settings(spark, small_batch_settings(spark)):
        neighbours = best_neighbours(search_docs, CorpusStatistics(**statistics.value))
    shards = materialize(shard_by_neighbours(keyed_docs, neighbours, shard_bytes))
    # A shuffle hash join avoids sorting the texts and keeps the per-document shard table off the driver.
    sharded_docs = keyed_docs.join(shards.hint("shuffle_hash"), "key")
    return cogroup_shards_with_frequencies(sharded_docs, least_holders=2).applyInArrow(
        pack_shard, SEQUENCE_SCHEMA
    )


def iter_retrieval_order(
    index: ShardIndex, lengths: list[int], window: int
) -> Iterator[tuple[int, float | None]]:
    """Yield each document index in a shard once, in packing order, with its BM25 score (None if not retrieved)."""
    unused = np.ones(len(lengths), bool)
    for seed_doc in range(len(lengths)):
        if not unused[seed_doc]:
            continue
        unused[seed_doc] = False
        yield seed_doc, None
        remaining_tokens = -lengths[seed_doc] % window
        while remaining_tokens:
            scores = np.where(unused, index.scores(seed_doc), -np.inf)
            while remaining_tokens > 0:
                best = int(scores.argmax())
                if not unused[best]:
                    return
                yield best, float(scores[best])
                unused[best], scores[best], remaining_tokens = (
                    False,
                    -np.inf,
                    remaining_tokens - lengths[best],
                )
            seed_doc = best
            remaining_tokens = remaining_tokens % window


def _split_into_sequences(
    docs: pa.Table, token_ids: list[np.ndarray], sequence: SequenceFormat, first_id: int
) -> pa.Table:
    """Concatenate ``token_ids`` and split them into sequences. Each document or sequence boundary starts a piece."""
    stream = np.concatenate(token_ids).astype("<u4")
    doc_bounds = lengths_to_offsets(np.array(list(map(len, token_ids))))
    starts = np.arange(0, len(stream), sequence.length)
    piece_bounds = np.union1d(doc_bounds, starts)
    doc_indices = np.searchsorted(doc_bounds, piece_bounds[:-1], side="right") - 1
    pieces = {
        "doc_id": docs["doc_id"].take(doc_indices).combine_chunks(),
        "start": piece_bounds[:-1] - doc_bounds[doc_indices],
        "length": np.diff(piece_bounds),
        "doc_tokens": np.diff(doc_bounds)[doc_indices],
        "offset": piece_bounds[:-1] % sequence.length,
        "bm25": docs["bm25"].take(doc_indices).combine_chunks(),
    }
    windows = np.split(stream, starts[1:])
    if len(windows[-1]).bit_count() != 1:
        windows[-1] = np.pad(
            windows[-1],
            (0, sequence.length - len(windows[-1])),
            constant_values=sequence.pad_id,
        )
    sequence_bounds = np.append(starts, len(stream))
    piece_offsets = np.searchsorted(piece_bounds, sequence_bounds).astype(np.int32)
    return pa.table(
        {
            "sequence_id": first_id + np.arange(len(starts)),
            "n_tokens": np.diff(sequence_bounds),
            "token_ids": [window.tobytes() for window in windows],
            "pieces": pa.ListArray.from_arrays(
                piece_offsets, pa.record_batch(pieces).to_struct_array()
            ),
        }
    )
