"""Cosine similarity range search over one HNSW-indexed vector shard, with recall validated against brute force."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from pannier.llm.arrays import lengths_to_offsets, find_runs
from pannier.llm.components import find_component_roots
from pannier.llm.hnsw import BATCH_SIZE, Hnsw

# The graph uses single precision, so candidates within this margin below the threshold are also verified.
ROUNDING_MARGIN = 1e-4

# Maximum number of cosine similarities held in memory at once.
CELLS_PER_PRODUCT = 1 << 21


@dataclass(frozen=True)
class VectorSearchConfig:
    """The similarity threshold for matching vectors, plus sharding, indexing and search settings.

    Each shard holds about ``shard_bytes`` of double-precision vectors, and ``min_shards`` ensures that small tables are
    also parallelized. ``degree`` and ``build_beam`` configure each shard's HNSW graph. The search beam width starts
    at ``first_beam`` and doubles until two validation sets of ``audit_queries`` queries each reach ``recall``.
    """

    threshold: float = 0.9
    recall: float = 0.95
    audit_queries: int = 256
    first_beam: int = 24
    degree: int = 16
    build_beam: int = 48
    shard_bytes: int = 32 << 20
    min_shards: int = 4

    def __post_init__(self) -> None:
        sizes = (
            self.audit_queries,
            self.first_beam,
            self.degree - 1,
            self.build_beam,
            self.shard_bytes,
            self.min_shards,
        )
        if not 0 < self.threshold <= 1 or not 0 <= self.recall <= 1 or min(sizes) < 1:
            raise ValueError(
                "Threshold and recall must be at most 1, the degree at least 2, and all sizes positive."
            )


class Vectors:
    """Finite, non-zero double-precision vectors, each scaled by a power of two to avoid overflow when squaring."""

    def __init__(self, values: np.ndarray) -> None:
        values = values.astype(np.float64)
        self.values = np.ldexp(
            values, -np.frexp(np.abs(values).max(axis=1, keepdims=True))[1]
        )
        self.norms = np.linalg.norm(self.values, axis=1)

    def __len__(self) -> int:
        return len(self.values)

    def units(self, rows: np.ndarray | slice = slice(None)) -> np.ndarray:
        """Return the selected ``rows`` normalized to unit length."""
        return self.values[rows] / self.norms[rows, None]


# Query indices, shard vector indices, and a boolean matrix indicating which pairs match.
Links = tuple[np.ndarray, np.ndarray, np.ndarray]


class VectorShard:
    """A shard's ``vectors``, HNSW ``graph``, and connected components (``patches``) of edges that meet the threshold.

    A query that reaches any vector in a component is verified against the entire component. This finds a whole cluster
    of near-duplicates even when it is much larger than the beam width.
    """

    def __init__(
        self,
        vectors: Vectors,
        layers: list[np.ndarray],
        component_ids: np.ndarray,
        config: VectorSearchConfig,
    ) -> None:
        self.vectors = vectors
        self.patches = component_ids
        self.search = config
        self.graph = Hnsw(vectors.units().astype(np.float32), layers)
        self._by_patch = np.argsort(component_ids, kind="stable")
        self._patch_bounds = lengths_to_offsets(
            np.bincount(component_ids, minlength=len(component_ids))
        )

    @classmethod
    def build(cls, vectors: Vectors, config: VectorSearchConfig) -> "VectorShard":
        """Index ``vectors``, which must be in random order."""
        layers = Hnsw.build(vectors.units(), config.degree, config.build_beam).layers
        dot_products = np.column_stack(
            [
                (vectors.values * vectors.values[neighbors]).sum(axis=1)
                for neighbors in layers[0].T
            ]
        )
        node_idx, slot = np.nonzero(
            dot_products / (vectors.norms[:, None] * vectors.norms[layers[0]])
            >= config.threshold
        )
        return cls(
            vectors,
            layers,
            find_component_roots(node_idx, layers[0][node_idx, slot], len(vectors)),
            config,
        )

    def links(self, queries: Vectors, beam_width: int) -> Iterator[Links]:
        """Yield verified matches for ``queries`` by component. A beam at least as wide as the shard is exhaustive."""
        for offset in range(0, len(queries), BATCH_SIZE):
            batch = np.arange(offset, min(offset + BATCH_SIZE, len(queries)))
            query_idx, node_idx = self._candidates(queries, batch, beam_width)
            if queries is self.vectors:
                query_idx = np.append(query_idx, batch)
                node_idx = np.append(node_idx, batch)
                is_nontrivial = (query_idx != node_idx) | (
                    np.diff(self._patch_bounds)[self.patches[node_idx]] > 1
                )
                query_idx = query_idx[is_nontrivial]
                node_idx = node_idx[is_nontrivial]
            component_ids, query_idx = np.divmod(
                np.unique(self.patches[node_idx] * len(queries) + query_idx),
                len(queries),
            )
            for start, length in zip(*find_runs(component_ids), strict=True):
                members = self._by_patch[
                    self._patch_bounds[component_ids[start]] : self._patch_bounds[
                        component_ids[start] + 1
                    ]
                ]
                yield from self._verified(
                    queries, query_idx[start : start + length], members
                )

    def audited_beam(self, queries: Vectors) -> tuple[int, float]:
        """Double the beam width until recall against brute force meets the target, and return the width and recall.

        One validation set is sampled from ``queries``. Since these may have no matches or only easy ones, the other
        uses synthetic queries just within the threshold of an indexed vector. Both must meet the target on micro- and
        macro-averaged recall, so that the many matches in a large cluster cannot mask missed pairs.
        """
        rng = np.random.default_rng(len(queries))
        sample = Vectors(
            queries.values[rng.permutation(len(queries))[: self.search.audit_queries]]
        )
        all_nodes = np.arange(len(self.vectors))
        validation_sets = [
            (
                query_set,
                _count_links(
                    self._verified(query_set, np.arange(len(query_set)), all_nodes),
                    len(query_set),
                ),
            )
            for query_set in (sample, self._probes(rng))
        ]
        beam_width = self.search.first_beam
        while True:
            recall = min(
                (
                    _compute_recall(self.links(query_set, beam_width), true_counts)
                    for query_set, true_counts in validation_sets
                    if true_counts.any()
                ),
                default=1.0,
            )
            if recall >= self.search.recall or beam_width >= len(self.vectors):
                return beam_width, recall
            beam_width *= 2

    def _candidates(
        self, queries: Vectors, batch: np.ndarray, beam_width: int
    ) -> tuple[np.ndarray, np.ndarray]:
        min_similarity = self.search.threshold - ROUNDING_MARGIN
        if beam_width >= len(self.vectors):
            row_idx, node_idx = np.nonzero(
                queries.units(batch).astype(np.float32) @ self.graph.vectors.T
                >= min_similarity
            )
            return batch[row_idx], node_idx
        nodes, similarities = self.graph.search(queries.units(batch), beam_width)
        return (
            batch[np.nonzero(similarities >= min_similarity)[0]],
            nodes[similarities >= min_similarity],
        )

    def _verified(
        self, queries: Vectors, query_idx: np.ndarray, members: np.ndarray
    ) -> Iterator[Links]:
        chunk_size = max(CELLS_PER_PRODUCT // len(query_idx), 1)
        for chunk in (
            members[offset : offset + chunk_size]
            for offset in range(0, len(members), chunk_size)
        ):
            norms = np.outer(queries.norms[query_idx], self.vectors.norms[chunk])
            yield query_idx, chunk, queries.values[query_idx] @ self.vectors.values[
                chunk
            ].T / norms >= self.search.threshold

    def _probes(self, rng: np.random.Generator) -> Vectors:
        anchors = self.vectors.units(
            rng.integers(len(self.vectors), size=self.search.audit_queries)
        )
        orthogonal = rng.normal(size=anchors.shape)
        orthogonal -= (orthogonal * anchors).sum(axis=1, keepdims=True) * anchors
        orthogonal /= np.maximum(
            np.linalg.norm(orthogonal, axis=1, keepdims=True), 1e-12
        )
        cosine = min(self.search.threshold + ROUNDING_MARGIN, 1)
        return Vectors(cosine * anchors + np.sqrt(1 - cosine**2) * orthogonal)


def _count_links(links: Iterator[Links], num_queries: int) -> np.ndarray:
    counts = np.zeros(num_queries, np.int64)
    for query_idx, _, is_match in links:
        counts[query_idx] += is_match.sum(axis=1)
    return counts


def _compute_recall(links: Iterator[Links], true_counts: np.ndarray) -> float:
    """Return the lower of micro- and macro-averaged recall, ignoring queries with no true matches."""
    found_counts = _count_links(links, len(true_counts))
    return float(
        min(
            found_counts.sum() / true_counts.sum(),
            np.mean(found_counts[true_counts > 0] / true_counts[true_counts > 0]),
        )
    )
