"""Find each document's nearest BM25 neighbour across the corpus, and shard the corpus to co-locate neighbours.

The search is exact: every pair of index parts is scored using all terms, so compute is quadratic in the corpus size.
Storage and shuffle volume grow linearly, and scoring runs in batches of bounded size.
"""

from collections.abc import Iterator
from itertools import accumulate, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    octet_length,
    spark_partition_id,
    struct,
)

from pannier.frames import create_small_df
from pannier.llm.arrays import (
    lengths_to_offsets,
    get_parent_indices,
    concat_ranges,
    find_runs,
)
from pannier.llm.bm25 import (
    CorpusStatistics,
    cogroup_shards_with_frequencies,
    build_weighted_postings,
)
from pannier.llm.words import ROW_BYTES
from pannier.operators.lookup import lookup
from pannier.sources.storage import StoragePath
from pannier.workspace import materialize, materialize_and_count, get_shared_folder

# Maximum documents per index part. Larger shards are split so that a query's scores fit in the CPU cache.
PART_DOCUMENTS = 8192

# Number of queries scored per batch.
QUERIES_PER_STEP = 256

# Approximate number of rare-term postings fetched per batch, sized to fit in the CPU cache.
MATCHES_PER_STEP = 1 << 16

# Posting lists are fetched in chunks of this length. The last chunk is padded with zero weights.
POSTINGS_PER_CHUNK = 8

# Dense matrix multiplication is faster for terms shared by at least this fraction of two parts' query-document pairs.
COMMON_PAIR_FRACTION = 1 / 128

# Minimum density of a term in both dense matrices, which keeps their size proportional to the number of postings.
MIN_FILL_RATIO = 1 / 32

# Each part is a multi-megabyte row. By default, Parquet would buffer 100 rows before checking their size.
SMALL_ROW_GROUP_OPTIONS = {
    "parquet.block.size": 1 << 20,
    "parquet.page.size.row.check.min": 1,
    "parquet.page.size.row.check.max": 1,
    "parquet.enable.dictionary": False,
}


class _Part(NamedTuple):
    """An inverted index over the documents in ``keys``. The postings for term i span ``bounds[i]:bounds[i + 1]``.

    ``weights`` can be omitted when the part is used as the query side.
    """

    keys: np.ndarray
    terms: np.ndarray
    bounds: np.ndarray
    documents: np.ndarray
    weights: np.ndarray | None = None

    def narrowed(self, indices: np.ndarray) -> "_Part":
        """Return an index over the same documents, restricted to the terms at ``indices``."""
        lengths = np.diff(self.bounds)[indices]
        postings = concat_ranges(self.bounds[indices], lengths)
        return _Part(
            self.keys,
            self.terms[indices],
            lengths_to_offsets(lengths),
            self.documents[postings],
            self.weights[postings],
        )


_STORED_TYPES = {
    "keys": "<i8",
    "terms": "<i8",
    "bounds": "<i4",
    "documents": "<u2",
    "weights": "<f4",
}


def best_neighbours(dealt: DataFrame, corpus: CorpusStatistics) -> DataFrame:
    """Return the top-scoring ``neighbour`` across all shards for each ``key`` in the sharded input ``dealt``.

    Each document's full ``text`` is its query. Ties are broken by the lower key, and a document that shares no terms
    with any other is its own neighbour. The search runs eagerly and deletes its temporary index afterwards.
    """

    def build_index(rows: pa.Table, frequencies: pa.Table) -> pa.Table:
        rows = rows.sort_by("key")
        idf = corpus.idf(frequencies)
        records = []
        for indices in np.array_split(
            np.arange(len(rows)), -(-len(rows) // PART_DOCUMENTS)
        ):
            keys = rows["key"].take(indices).to_numpy()
            texts = rows["text"].take(indices).combine_chunks()
            terms, documents, weights = build_weighted_postings(
                texts, idf, corpus.words / corpus.documents
            )
            shared = pc.is_in(
                pa.array(terms), frequencies["term"].combine_chunks()
            ).to_numpy(zero_copy_only=False)
            starts, lengths = find_runs(terms[shared])
            part = _Part(
                keys,
                terms[shared][starts],
                lengths_to_offsets(lengths),
                documents[shared],
                weights[shared],
            )
            records.append(
                {
                    name: getattr(part, name).astype(dtype).tobytes()
                    for name, dtype in _STORED_TYPES.items()
                }
            )
        return pa.Table.from_pylist(records)

    spark = dealt.sparkSession
    schema = ", ".join(f"{name} BINARY" for name in _STORED_TYPES)
    parts = cogroup_shards_with_frequencies(
        dealt.select("shard", "key", "text")
    ).applyInArrow(build_index, schema)
    with StoragePath(spark, get_shared_folder(spark)).staging() as folder:
        parts.write.options(**SMALL_ROW_GROUP_OPTIONS).parquet(str(folder / "index"))
        matches = _matches_by_stripe(
            spark.read.schema(schema).parquet(str(folder / "index"))
        )
        best = matches.groupBy("key").agg(
            F.min(struct((-col("score")).alias("cost"), "neighbour")).alias("best")
        )
        return materialize(
            best.selectExpr(
                "key", "if(best.cost < 0, best.neighbour, key) AS neighbour"
            )
        )


def shard_by_neighbours(
    docs: DataFrame, neighbours: DataFrame, shard_bytes: int
) -> DataFrame:
    """Assign each ``key`` in ``docs`` to evenly sized shards of at most about ``shard_bytes`` of ``text``.

    Documents are ordered depth-first within each tree of the ``neighbours`` graph, then split into contiguous shards.
    Leaf documents sort with their parent. Neighbours are separated only if their edge crosses a shard boundary.
    """
    parents = neighbours.selectExpr("neighbour AS key", "true AS chosen").distinct()
    sizes = docs.select(
        "key", (octet_length("text").cast("long") + ROW_BYTES).alias("bytes")
    )
    nodes = (
        _compute_root_paths(neighbours).join(parents, "key", "left").join(sizes, "key")
    )
    nodes = nodes.selectExpr(
        "key",
        "bytes",
        "if(chosen, lineage, slice(lineage, 1, size(lineage) - 1)) AS family",
    )
    nodes = materialize(
        nodes.repartitionByRange("family", "key").withColumn(
            "stretch", spark_partition_id()
        )
    )

    partition_bytes = dict(sorted(nodes.groupBy("stretch").sum("bytes").collect()))
    *offsets, total = accumulate(partition_bytes.values(), initial=0)
    offsets = create_small_df(
        docs.sparkSession,
        zip(partition_bytes, offsets, strict=True),
        "stretch INT, offset BIGINT",
    )
    local_offset = F.sum("bytes").over(
        Window.partitionBy("stretch").orderBy("family", "key")
    ) - col("bytes")
    starts = nodes.join(broadcast(offsets), "stretch").select(
        "key", (col("offset") + local_offset).alias("start")
    )
    return starts.selectExpr(
        "key", f"start DIV {total // (total // shard_bytes + 1) + 1} AS shard"
    )


def _compute_root_paths(neighbours: DataFrame) -> DataFrame:
    """Return each ``key`` with its ``lineage``, the path from the root of its tree to that key.

    Every chain of neighbours ends in a cycle, whose minimum key is the root. Each iteration doubles the path length
    (pointer jumping).
    """
    paths = neighbours.selectExpr(
        "key", "array_distinct(array(key, neighbour)) AS path"
    )
    any_extended = True
    while any_extended:
        ends = paths.selectExpr("key", "path", "element_at(path, -1) AS last")
        joined = lookup(
            ends, paths.selectExpr("key AS last", "path AS onward"), "last", "inner"
        )
        paths = joined.selectExpr(
            "key",
            "array_union(path, onward) AS path",
            "size(path) AS known",
            "array_min(onward) AS root",
        )
        paths, any_extended = materialize_and_count(paths, "size(path) > known")
    return paths.selectExpr(
        "key", "reverse(slice(path, 1, int(array_position(path, root)))) AS lineage"
    )


def _matches_by_stripe(parts: DataFrame) -> DataFrame:
    """Coalesce the index to one partition per core and find each document's best match in each partition.

    Each task buffers one file split of queries and streams its index partition one part at a time.
    """
    index = parts.select(struct("*").alias("index")).coalesce(
        parts.sparkSession.sparkContext.defaultParallelism
    )
    queries = parts.drop("weights").select(struct("*").alias("queries"))
    pairs = index.hint("shuffle_replicate_nl").crossJoin(queries)
    return pairs.mapInArrow(
        _find_best_matches, "key BIGINT, neighbour BIGINT, score FLOAT"
    )


def _find_best_matches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each query document's best match across all index parts paired with it in this task."""
    best = {}
    for pair in (
        pair
        for batch in batches
        for pair in zip(batch["queries"], batch["index"], strict=True)
    ):
        queries, index = (
            _Part(
                **{
                    name: np.frombuffer(value.as_buffer(), _STORED_TYPES[name])
                    for name, value in side.items()
                }
            )
            for side in pair
        )
        if queries.keys[0] not in best:
            best[queries.keys[0]] = (
                queries.keys.copy(),
                queries.keys.copy(),
                np.zeros(len(queries.keys), np.float32),
            )
        _, neighbours, scores = best[queries.keys[0]]
        candidates, candidate_scores = _find_best_in_part(queries, index)
        is_better = (candidate_scores > scores) | (
            (candidate_scores == scores) & (candidates < neighbours)
        )
        neighbours[is_better], scores[is_better] = (
            candidates[is_better],
            candidate_scores[is_better],
        )
    for columns in best.values():
        yield pa.record_batch(list(columns), ["key", "neighbour", "score"])


def _find_best_in_part(queries: _Part, index: _Part) -> tuple[np.ndarray, np.ndarray]:
    """Return the key and score of each query's top-scoring document in ``index``, scoring self-matches as zero."""
    best_indices, best_scores = [], []
    for rows, scores in _iter_score_batches(queries, index):
        if queries.keys[0] == index.keys[0]:
            scores[rows - rows[0], rows] = 0
        best_indices.append(scores.argmax(axis=1))
        best_scores.append(scores[rows - rows[0], best_indices[-1]])
    return index.keys[np.concatenate(best_indices)], np.concatenate(best_scores)


def _iter_score_batches(
    queries: _Part, index: _Part
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of query indices and BM25 scores, with one row per query and one column per indexed document."""
    query_count = len(queries.keys)
    doc_count = len(index.keys)
    index_term_ids = np.searchsorted(index.terms, queries.terms)
    query_term_ids = np.flatnonzero(index_term_ids < len(index.terms))
    query_term_ids = query_term_ids[
        index.terms[index_term_ids[query_term_ids]] == queries.terms[query_term_ids]
    ]
    index_term_ids = index_term_ids[query_term_ids].astype(np.int32)
    query_freqs = np.diff(queries.bounds)[query_term_ids]
    doc_freqs = np.diff(index.bounds)[index_term_ids]
    query_fill = query_freqs / query_count
    doc_fill = doc_freqs / doc_count
    is_dense = (query_fill * doc_fill >= COMMON_PAIR_FRACTION) & (
        np.minimum(query_fill, doc_fill) >= MIN_FILL_RATIO
    )
    dense = np.flatnonzero(is_dense)
    sparse = np.flatnonzero(~is_dense)

    def get_query_rows(terms: np.ndarray) -> np.ndarray:
        return queries.documents[
            concat_ranges(queries.bounds[query_term_ids[terms]], query_freqs[terms])
        ]

    incidence = np.zeros((query_count, len(dense)), np.float32)
    weights = np.zeros((len(dense), doc_count), np.float32)
    postings = concat_ranges(index.bounds[index_term_ids[dense]], doc_freqs[dense])
    incidence[get_query_rows(dense), get_parent_indices(query_freqs[dense])] = 1
    weights[get_parent_indices(doc_freqs[dense]), index.documents[postings]] = (
        index.weights[postings]
    )

    sparse_rows = get_query_rows(sparse)
    sparse_index = index.narrowed(index_term_ids[sparse])
    term_ids = np.repeat(np.arange(len(sparse), dtype=np.int32), query_freqs[sparse])[
        np.argsort(sparse_rows, kind="stable")
    ]
    matches = _postings_by_query(
        sparse_index,
        term_ids,
        lengths_to_offsets(np.bincount(sparse_rows, minlength=query_count)),
    )
    for start in range(0, query_count, QUERIES_PER_STEP):
        scores = incidence[start : start + QUERIES_PER_STEP] @ weights
        for row in scores:
            np.add.at(row, *next(matches))
        yield np.arange(start, start + len(scores)), scores


def _postings_by_query(
    index: _Part, terms: np.ndarray, bounds: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each query's matching documents and weights. Query i uses the terms ``terms[bounds[i]:bounds[i + 1]]``."""
    lengths = np.diff(index.bounds)
    chunks = -(-lengths // POSTINGS_PER_CHUNK)
    starts = lengths_to_offsets(chunks)[:-1]
    shape = (chunks.sum(), POSTINGS_PER_CHUNK)
    documents = np.zeros(shape, index.documents.dtype)
    weights = np.zeros(shape, np.float32)
    positions = concat_ranges(starts * POSTINGS_PER_CHUNK, lengths)
    documents.ravel()[positions], weights.ravel()[positions] = (
        index.documents,
        index.weights,
    )

    starts = starts.take(terms)
    chunks = chunks.take(terms)
    offsets = lengths_to_offsets(chunks)[bounds] * POSTINGS_PER_CHUNK
    batch_bounds = np.flatnonzero(np.diff(offsets[:-1] // MATCHES_PER_STEP)) + 1
    for first, last in pairwise([0, *batch_bounds.tolist(), len(bounds) - 1]):
        chunk_ids = _expand_chunk_ranges(
            starts[bounds[first] : bounds[last]], chunks[bounds[first] : bounds[last]]
        )
        columns = documents.take(chunk_ids, axis=0).ravel().astype(np.intp)
        values = weights.take(chunk_ids, axis=0).ravel()
        for start, end in pairwise(
            (offsets[first : last + 1] - offsets[first]).tolist()
        ):
            yield columns[start:end], values[start:end]


def _expand_chunk_ranges(starts: np.ndarray, chunks: np.ndarray) -> np.ndarray:
    """Compute ``concat_ranges`` faster using a cumulative sum. Requires at least one chunk per term."""
    steps = np.ones(chunks.sum(), np.intp)
    jumps = starts.copy()
    jumps[1:] -= starts[:-1] + chunks[:-1] - 1
    steps[chunks.cumsum() - chunks] = jumps
    return steps.cumsum(out=steps)
