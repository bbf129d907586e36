"""Cluster near-duplicate documents by their word shingles using BagMinHash, LSH banding and exact verification."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    collect_set,
    count,
    every,
    explode,
    expr,
    lit,
    min_by,
    sequence,
    struct,
    to_json,
    when,
    xxhash64,
)

from pannier.llm.arrays import (
    GOLDEN_GAMMA,
    RollingHash,
    lengths_to_offsets,
    mix64,
    get_parent_indices,
    concat_ranges,
    find_runs,
)
from pannier.llm.bagminhash import compute_signatures
from pannier.llm.components import find_connected_components, find_component_roots
from pannier.llm.id_filter import might_contain_id
from pannier.llm.rows import select_texts, wrap_rows
from pannier.llm.words import Words, split_into_blocks
from pannier.operators.lookup import lookup
from pannier.operators.skew import find_hot_keys, null_safe_isin
from pannier.workspace import materialize, materialize_and_count

# Per-document overhead, in shingles, added when sizing blocks. This also bounds the number of documents per block.
SHINGLES_PER_ROW = 256

# Number of shingle columns per matrix multiplication when counting intersections in a tile.
COLUMNS_PER_PRODUCT = 2048


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    Texts are lowercased and split on ASCII whitespace. Two texts match if the weighted Jaccard similarity of their
    bags (multisets) of ``shingle_words``-word shingles is at least ``threshold``. LSH misses a pair of similarity s
    with probability ``(1 - s**rows)**bands``: by default one in 20,000 at the threshold, and far less above it. Each
    task compares two blocks of about ``block_shingles`` shingles at a time.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 25
    rows: int = 5
    block_shingles: int = 1 << 17

    def __post_init__(self) -> None:
        if (
            not 0 < self.threshold <= 1
            or min(self.shingle_words, self.bands, self.rows, self.block_shingles) < 1
        ):
            raise ValueError(
                "The threshold must be above 0 and at most 1, and all sizes must be positive."
            )

    def bags(self, texts: pa.Array, hasher: RollingHash) -> list[np.ndarray]:
        """Return the sorted shingle hashes of each text, including duplicates."""
        words = Words(pc.utf8_lower(texts))
        starts, ends, counts = words.shingles(self.shingle_words)
        hashes = hasher.spans(words.hashes(hasher), starts, ends)
        return [
            np.sort(bag) for bag in np.split(hashes, lengths_to_offsets(counts)[1:-1])
        ]

    def sets(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield each text's bag as a set, numbering repeated shingles so set intersections respect multiplicity."""
        hasher = RollingHash()
        for block in split_into_blocks(texts):
            for bag in self.bags(texts[block], hasher):
                yield (
                    bag
                    + concat_ranges(0, find_runs(bag)[1]).astype(np.uint64)
                    * GOLDEN_GAMMA
                ).view(np.int64)

    def band_keys(self, bags: list[np.ndarray]) -> np.ndarray:
        """Return one LSH bucket key per band of each bag's signature."""
        bag_ids = get_parent_indices(np.array(list(map(len, bags))))
        elements = np.concatenate(bags)
        starts, weights = find_runs(bag_ids, elements)
        signatures = compute_signatures(
            bag_ids[starts],
            elements[starts],
            weights,
            len(bags),
            self.bands * self.rows,
        )
        # Round to float32 to mask last-digit differences in logarithms across CPUs.
        rows = (
            signatures.astype(np.float32)
            .view(np.uint32)
            .reshape(len(bags), self.rows, self.bands)
        )
        keys = np.arange(self.bands, dtype=np.uint64) * GOLDEN_GAMMA
        for row in range(self.rows):
            keys = mix64(keys + rows[:, row])
        return keys.view(np.int64)

    def links(
        self,
        overlap: np.ndarray | int,
        size: np.ndarray | int,
        other_size: np.ndarray | int,
    ) -> np.ndarray:
        """Return whether bags of the given sizes that share ``overlap`` shingles meet the Jaccard threshold."""
        return overlap / np.maximum(size + other_size - overlap, 1) >= self.threshold


def cluster_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return one row per ``doc_id``, with the minimum id in its cluster as ``class_id`` and a ``kept`` flag.

    Clusters are the connected components of the near-duplicate graph. Identical bags are deduplicated first. Each
    member of an LSH bucket is then verified against the member with the minimum id, which resolves a group of near
    duplicates of any size with one comparison per member. If a bucket still spans multiple clusters, its members are
    compared across clusters in tiles of bounded size. No candidate is skipped.

    A text shorter than one shingle is treated as a single shingle. Null, empty and blank texts match only each other.
    Rows with the same id count as one document, which can match through any of its texts. Rows with a null id are
    excluded from clustering and returned as a single kept row with a null ``class_id``. Other columns are ignored.
    """
    texts = select_texts(docs)
    sketches = materialize(_compute_sketches(texts, similarity))
    canonical_docs = (
        sketches.where("doc_id IS NOT NULL")
        .groupBy("digest", "size", "bands")
        .agg(F.min("doc_id"))
    )
    canonical_docs = materialize(
        canonical_docs.toDF("digest", "size", "bands", "doc_id")
    )
    id_mapping, shared_id_edges = _map_to_canonical_ids(sketches, canonical_docs)

    followers = materialize(_find_bucket_candidates(canonical_docs))
    candidates = _candidates(texts, followers)
    # Materialize the edges first: verifying and merging them in the same task would hold two Python workers.
    clusters = find_connected_components(
        materialize(
            shared_id_edges.union(
                _verify_leader_edges(followers, candidates, similarity)
            )
        )
    )

    unresolved, unresolved_count = materialize_and_count(
        _find_unresolved_members(followers, clusters)
    )
    if unresolved_count:
        extra_edges = _find_cross_cluster_edges(
            unresolved, _prefilter_texts_by_id(candidates, unresolved), similarity
        )
        clusters = find_connected_components(
            materialize(clusters.toDF("a", "b").union(extra_edges))
        )
    labelled = lookup(id_mapping, clusters.toDF("original", "class_id"), "original")
    labelled = labelled.withColumn("class_id", coalesce("class_id", "original"))
    return labelled.selectExpr("doc_id", "class_id", "doc_id <=> class_id AS kept")


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the document with the minimum id in each near-duplicate cluster, preserving all columns.

    If that id has multiple rows, the row with the lowest hash is kept. All rows with a null id are kept.
    """
    clusters = cluster_near_duplicates(docs, similarity)
    rows = wrap_rows(docs).withColumn("doc_id", col("row.doc_id"))
    affected = (
        rows.groupBy("doc_id")
        .count()
        .join(clusters, "doc_id")
        .where("count > 1 OR NOT kept")
    )
    affected, repeated_id_count = materialize_and_count(affected, "kept")
    maybe_affected = might_contain_id("doc_id", affected)
    deduped = rows.where(~maybe_affected).unionByName(
        rows.where(maybe_affected).join(affected, "doc_id", "left_anti")
    )
    if repeated_id_count:
        repeated = (
            rows.where(maybe_affected)
            .join(affected.where("kept"), "doc_id", "left_semi")
            .groupBy("doc_id")
        )
        deduped = deduped.unionByName(
            repeated.agg(min_by("row", xxhash64(to_json("row"))).alias("row"))
        )
    return deduped.select("row.*")


def _compute_sketches(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Compute the 128-bit ``digest``, ``size`` and LSH ``bands`` of each text's shingle bag."""

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = RollingHash()
        for rows in (
            batch[block]
            for batch in batches
            for block in split_into_blocks(batch["text"])
        ):
            bags = similarity.bags(rows["text"], hasher)
            summary = {
                "digest": list(map(xxhash.xxh3_128_digest, bags)),
                "size": list(map(len, bags)),
            }
            yield pa.record_batch(
                {
                    "doc_id": rows["doc_id"],
                    **summary,
                    "bands": list(similarity.band_keys(bags)),
                }
            )

    return texts.mapInArrow(
        sketch_batches, "doc_id BIGINT, digest BINARY, size BIGINT, bands ARRAY<BIGINT>"
    )


def _map_to_canonical_ids(
    sketches: DataFrame, canonical_docs: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the canonical id (``original``) of each ``doc_id``, and the edges implied by ids with multiple texts.

    Exact duplicates inherit their canonical document's cluster at the end, so they add no work to the connected
    components search.
    """
    matches = lookup(
        sketches.select("digest", "doc_id"),
        canonical_docs.selectExpr("digest", "doc_id AS held"),
        "digest",
    )
    matches = matches.selectExpr("doc_id", "if(doc_id IS NULL, NULL, held) AS held")
    id_mapping = matches.groupBy("doc_id").agg(
        F.min("held").alias("original"), F.max("held").alias("highest")
    )
    id_mapping, multi_text_count = materialize_and_count(
        id_mapping, "highest > original"
    )
    edges = matches.join(id_mapping.where("highest > original"), "doc_id").selectExpr(
        "held AS a", "original AS b"
    )
    return id_mapping.drop("highest"), edges.where(lit(bool(multi_text_count)))


def _find_bucket_candidates(canonical_docs: DataFrame) -> DataFrame:
    """Pair the minimum ``doc_id`` in each ``bucket`` (the ``leader``) with every other member (the followers).

    There is one row per document per band, so these rows are shuffled only once. Rows in hot buckets skip the shuffle
    and get their leader from a broadcast join. The number of hot buckets is at most twice the number of partitions.
    """
    members = canonical_docs.select("doc_id", "size", explode("bands").alias("bucket"))
    is_hot = null_safe_isin("bucket", find_hot_keys(members, "bucket"))
    non_hot = members.where(~is_hot)
    hot = members.where(is_hot)
    non_hot = non_hot.withColumn(
        "leader", F.min("doc_id").over(Window.partitionBy("bucket"))
    )
    hot = hot.join(
        broadcast(hot.groupBy("bucket").agg(F.min("doc_id").alias("leader"))), "bucket"
    )
    return non_hot.unionByName(hot).where("doc_id <> leader")


def _candidates(texts: DataFrame, followers: DataFrame) -> DataFrame:
    """Return the distinct follower and leader texts, each with its bucket ``leaders`` and a ``leads`` flag.

    A single shuffle by id filters the texts, deduplicates them and attaches their roles. The narrow roles table is
    the build side of a hash join, which avoids sorting the texts.
    """
    roles = (
        followers.select("doc_id", "leader")
        .union(followers.selectExpr("leader", "NULL"))
        .groupBy("doc_id")
    )
    roles = materialize(
        roles.agg(
            collect_set("leader").alias("leaders"), expr("any(leader IS NULL) AS leads")
        )
    )
    candidate_texts = texts.where(might_contain_id("doc_id", roles)).join(
        roles.hint("shuffle_hash"), "doc_id"
    )
    return materialize(candidate_texts.distinct())


def _prefilter_texts_by_id(texts: DataFrame, target_docs: DataFrame) -> DataFrame:
    """Filter ``texts`` to the ids in ``target_docs`` without a shuffle. A later join by id removes false positives."""
    ids = materialize(target_docs.select("doc_id").distinct())
    return materialize(
        texts.select("doc_id", "text").where(might_contain_id("doc_id", ids))
    )


def _verify_leader_edges(
    followers: DataFrame, candidates: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    def are_similar(texts: pa.Array, leader_texts: pa.Array) -> pa.Array:
        pairs = zip(similarity.sets(texts), similarity.sets(leader_texts), strict=True)
        counts = [
            (len(np.intersect1d(x, y, assume_unique=True)), len(x), len(y))
            for x, y in pairs
        ]
        return pa.array(similarity.links(*np.transpose(counts)))

    pairs = candidates.select("doc_id", "text", explode("leaders").alias("leader"))
    leaders = candidates.where("leads").selectExpr("doc_id AS leader", "text AS other")
    pairs = lookup(pairs, leaders, "leader", "inner", census=followers)
    return pairs.where(arrow_udf(are_similar, "BOOLEAN")("text", "other")).selectExpr(
        "doc_id AS a", "leader AS b"
    )


def _find_unresolved_members(followers: DataFrame, clusters: DataFrame) -> DataFrame:
    """Return the followers of every bucket whose followers span multiple clusters.

    ``major`` flags the bucket's largest cluster. Buckets with the same minimum cluster id share a ``family``.
    """
    members = followers.join(clusters.toDF("doc_id", "class_id"), "doc_id", "left")
    members = members.withColumn("class_id", coalesce("class_id", "doc_id"))
    largest_cluster = F.max(struct("count", "class_id"))["class_id"].alias("largest")
    buckets = members.groupBy("bucket", "class_id").count().groupBy("bucket")
    buckets = buckets.agg(
        largest_cluster, F.min("class_id").alias("family"), count("*").alias("n")
    )
    unresolved = lookup(
        members,
        materialize(buckets.where("n > 1")),
        "bucket",
        "inner",
        census=followers,
    )
    return unresolved.selectExpr(
        "family", "bucket", "doc_id", "size", "class_id", "class_id = largest AS major"
    )


def _find_cross_cluster_edges(
    members: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Compare each bucket's ``members`` across clusters and return enough edges to merge the matching clusters.

    Each pool's documents are hash-partitioned into blocks. Documents that are ``major`` in all their buckets go to
    the trailing major blocks, if any, and the rest go to the leading minor blocks. A tile is a pair of blocks that
    are not both major, or the pool's only block. Within a tile, all documents that share a bucket are compared,
    including those in the same block.
    """
    layout, large_count = materialize_and_count(
        _block_counts(members, similarity, "family", "bucket"), "major_blocks > 0"
    )
    if large_count:
        in_large_buckets = members.join(
            layout.where("major_blocks > 0"), "bucket", "left_semi"
        )
        low_overlap = in_large_buckets.join(
            _find_low_overlap_ids(in_large_buckets, texts, similarity),
            "doc_id",
            "left_semi",
        )
        members = materialize(
            members.join(low_overlap, ["bucket", "doc_id"], "left_anti")
        )
        layout = materialize(_block_counts(members, similarity, "family", "bucket"))

    in_major_block = col("major") & (col("major_blocks") > 0)
    block_id = when(
        in_major_block, expr("minor_blocks + pmod(xxhash64(doc_id), major_blocks)")
    )
    block_id = block_id.otherwise(expr("pmod(xxhash64(doc_id), minor_blocks)"))
    partner_count = col("minor_blocks") + when(in_major_block, 0).otherwise(
        col("major_blocks")
    )
    tile_id = expr("xxhash64(pool, least(own, partner), greatest(own, partner))")
    tiles = (
        lookup(
            members,
            materialize(_assign_bucket_pools(members, layout, similarity)),
            "bucket",
            "inner",
        )
        .groupBy("pool", "minor_blocks", "major_blocks", "doc_id", "class_id")
        .agg(every("major").alias("major"), collect_set("bucket").alias("buckets"))
        .select(
            "*",
            block_id.alias("own"),
            explode(sequence(lit(0), partner_count - 1)).alias("partner"),
        )
        .where("own <> partner OR minor_blocks + major_blocks = 1")
        .select("doc_id", "class_id", "buckets", tile_id.alias("tile"))
    )

    def find_tile_edges(tile: pa.Table) -> pa.Table:
        cluster_ids, cluster_indices = np.unique(
            tile["class_id"].to_numpy(), return_inverse=True
        )
        sets = list(similarity.sets(tile["text"].combine_chunks()))
        left, right = _find_similar_pairs(
            sets, tile["buckets"].to_pylist(), cluster_indices, similarity
        )
        root_ids = cluster_ids[
            find_component_roots(
                cluster_indices[left], cluster_indices[right], len(cluster_ids)
            )
        ]
        return pa.table(
            {
                "a": cluster_ids[root_ids != cluster_ids],
                "b": root_ids[root_ids != cluster_ids],
            }
        )

    return (
        tiles.join(texts, "doc_id")
        .groupBy("tile")
        .applyInArrow(find_tile_edges, "a BIGINT, b BIGINT")
    )


def _assign_bucket_pools(
    members: DataFrame, layout: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Assign each ``bucket`` in ``layout`` to a ``pool`` of buckets tiled together, with that pool's block counts.

    Similar texts collide in many buckets, so a ``family`` shares one pool if that shuffles less text to tiles than
    one pool per bucket.
    """
    docs = members.groupBy("family", "doc_id", "size").agg(
        every("major").alias("major")
    )
    unpooled_cost = layout.groupBy("family").agg(F.sum("sent").alias("sent_by_bucket"))
    family_pools = (
        _block_counts(docs, similarity, "family")
        .join(unpooled_cost, "family")
        .where("sent < sent_by_bucket")
    )
    family_pools = family_pools.selectExpr(
        "family",
        "xxhash64(family) AS pool",
        "minor_blocks AS family_minor",
        "major_blocks AS family_major",
    )
    return lookup(layout, materialize(family_pools), "family").selectExpr(
        "bucket",
        "coalesce(pool, bucket) AS pool",
        "coalesce(family_minor, minor_blocks) AS minor_blocks",
        "coalesce(family_major, major_blocks) AS major_blocks",
    )


def _block_counts(
    members: DataFrame, similarity: SimilarityConfig, *keys: str
) -> DataFrame:
    """Return each group's minor and major block counts, and its shuffle volume to tiles (``sent``) in blocks."""
    fraction = (col("size") + SHINGLES_PER_ROW) / similarity.block_shingles
    minor = F.sum(when(~col("major"), fraction))
    major = F.sum(when(col("major"), fraction).otherwise(0))
    sizes = (
        members.groupBy(*keys)
        .agg(minor.alias("minor"), major.alias("major"))
        .where("minor IS NOT NULL")
    )
    counts = sizes.selectExpr(
        "*",
        "ceil(minor) AS minor_blocks",
        "if(minor + major > 1, ceil(major), 0) AS major_blocks",
    )
    shuffle_volume = expr(
        "minor * greatest(minor_blocks + major_blocks - 1, 1) + major * minor_blocks"
    )
    return counts.select(
        *keys, "minor_blocks", "major_blocks", shuffle_volume.alias("sent")
    )


def _find_low_overlap_ids(
    members: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the ids of ``members`` that share too few shingles with all other clusters combined to match any of them.

    Such documents dominate the buckets that form when many unrelated documents quote the same passage. Pruning them
    takes linear time, whereas pairwise comparison would be quadratic.
    """
    shingle_udf = arrow_udf(
        lambda batch: pa.array(similarity.sets(batch), pa.list_(pa.int64())),
        "ARRAY<BIGINT>",
    )
    docs = _prefilter_texts_by_id(texts, members).join(
        members.select("doc_id", "class_id").distinct(), "doc_id"
    )
    docs = materialize(
        docs.select("doc_id", "class_id", shingle_udf("text").alias("bag"))
    )
    shingles = docs.select(
        "doc_id",
        "class_id",
        F.size("bag").alias("size"),
        explode("bag").alias("shingle"),
    )
    shingle_flags = shingles.groupBy("shingle").agg(
        (F.min("class_id") != F.max("class_id")).alias("shared")
    )
    shared = lookup(
        shingles, materialize(shingle_flags.where("shared")), "shingle", "inner"
    )
    eligibility = shared.groupBy("doc_id").agg(
        (count("*") / F.min("size") >= similarity.threshold).alias("able")
    )
    return (
        members.select("doc_id")
        .distinct()
        .join(eligibility.where("able"), "doc_id", "left_anti")
    )


def _find_similar_pairs(
    sets: list, buckets: list, clusters: np.ndarray, similarity: SimilarityConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the pairs in a tile that share a bucket and meet the similarity threshold."""
    sizes = np.array(list(map(len, sets)))
    shares_bucket = _count_intersections(buckets, clusters) > 0
    return np.nonzero(
        shares_bucket
        & similarity.links(_count_intersections(sets, clusters), sizes[:, None], sizes)
    )


def _count_intersections(sets: list, clusters: np.ndarray) -> np.ndarray:
    """Compute pairwise intersection sizes by multiplying incidence matrices. Only cross-cluster counts are exact."""
    sizes = np.array(list(map(len, sets)))
    elements = np.concatenate(sets)
    order = np.argsort(elements)
    set_ids, (starts, lengths) = get_parent_indices(sizes)[order], find_runs(
        elements[order]
    )
    spans_clusters = np.minimum.reduceat(
        clusters[set_ids], starts
    ) != np.maximum.reduceat(clusters[set_ids], starts)
    set_ids = set_ids[np.repeat(spans_clusters, lengths)]
    column_ids = get_parent_indices(lengths[spans_clusters])

    overlap = np.zeros((len(sizes), len(sizes)))
    column_count = int(spans_clusters.sum())
    for offset in range(0, column_count, COLUMNS_PER_PRODUCT):
        entries = slice(
            *np.searchsorted(column_ids, [offset, offset + COLUMNS_PER_PRODUCT])
        )
        incidence = np.zeros(
            (len(sizes), min(column_count - offset, COLUMNS_PER_PRODUCT)), np.float32
        )
        incidence[set_ids[entries], column_ids[entries] - offset] = 1
        overlap += incidence @ incidence.T
    return overlap
