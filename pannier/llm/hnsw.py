"""A hierarchical navigable small-world graph (Malkov and Yashunin, 2018) over the unit vectors of one shard.

Searches run in vectorized batches, so each step takes only a few array operations. Vectors must be in random order,
because the first n / degree of them form the second layer, the first n / degree**2 the third, and so on.
"""

from dataclasses import dataclass

import numpy as np

# Number of queries searched, or vectors inserted, per batch.
BATCH_SIZE = 256

# A beam entry is a packed integer that sorts by distance: the distance bits, then the node id, then an expanded flag.
NODE_MASK = 0x7FFFFFFF
EMPTY_ENTRY = np.int64(0x7F800000 << 32 | 1)

# Upper layers are only used to find entry points, so their beams are narrower by this factor.
UPPER_BEAM_DIVISOR = 8


@dataclass(frozen=True)
class Hnsw:
    """An HNSW index of float32 unit ``vectors``, with bottom-up ``layers`` of adjacency lists padded by self-loops."""

    vectors: np.ndarray
    layers: list[np.ndarray]

    @classmethod
    def build(cls, vectors: np.ndarray, degree: int, beam: int) -> "Hnsw":
        """Build the index, linking each new node to up to ``degree`` neighbours. Nodes keep at most twice that many."""
        sizes = [len(vectors)]
        while sizes[-1] >= 2 * degree:
            sizes.append(sizes[-1] // degree)
        graph = cls(vectors.astype(np.float32), [])
        for size in reversed(sizes):
            graph.layers.insert(0, graph._new_lowest_layer(size, degree, beam))
        return graph

    def search(self, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the ``beam`` nearest nodes found per unit query, best first, and their cosines (-inf if empty)."""
        queries = queries.astype(np.float32)
        return _decode_entries(
            self._explore(
                self.layers[0],
                queries,
                self._descend(self.layers[1:], queries, beam),
                beam,
            )
        )

    def _descend(
        self, layers: list[np.ndarray], queries: np.ndarray, beam: int
    ) -> np.ndarray:
        entries = self._entries(queries, np.zeros((len(queries), 1), np.int64))
        for layer in reversed(layers):
            entries = self._explore(
                layer, queries, entries, max(beam // UPPER_BEAM_DIVISOR, 1)
            )
        return entries

    def _explore(
        self,
        layer: np.ndarray,
        queries: np.ndarray,
        entry_points: np.ndarray,
        width: int,
    ) -> np.ndarray:
        """Run beam search on one layer, expanding each query's nearest unexpanded entry until none remain."""
        result = np.full((len(queries), width), EMPTY_ENTRY)
        result[:, : entry_points.shape[1]] = np.where(
            entry_points == EMPTY_ENTRY, EMPTY_ENTRY, entry_points & ~1
        )
        active = np.arange(len(queries))
        beams = result.copy()
        visited = np.zeros(len(queries) * len(layer), bool)
        visited[
            active[:, None] * len(layer)
            + _decode_nodes(
                np.where(entry_points == EMPTY_ENTRY, entry_points[:, :1], entry_points)
            )
        ] = True
        while True:
            position = (beams & 1).argmin(axis=1)
            nearest = beams[np.arange(len(active)), position]
            if (done := nearest & 1 == 1).any():
                result[active[done]] = beams[done]
                active = active[~done]
                beams = beams[~done]
                position = position[~done]
                nearest = nearest[~done]
            if not len(active):
                return result
            beams[np.arange(len(active)), position] |= 1
            neighbours = layer[_decode_nodes(nearest)].astype(np.int64)
            flat_indices = active[:, None] * len(layer) + neighbours
            candidates = np.where(
                visited[flat_indices],
                EMPTY_ENTRY,
                self._entries(queries[active], neighbours),
            )
            visited[flat_indices] = True
            beams = np.sort(np.hstack([beams, candidates]), axis=1)[:, :width]

    def _entries(self, queries: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        return _encode_entries(
            nodes, (self.vectors.take(nodes, axis=0) @ queries[:, :, None])[:, :, 0]
        )

    def _new_lowest_layer(self, size: int, degree: int, beam: int) -> np.ndarray:
        layer = np.repeat(np.arange(size, dtype=np.int32)[:, None], 2 * degree, axis=1)
        for start in range(0, size, BATCH_SIZE):
            nodes = np.arange(start, min(start + BATCH_SIZE, size))
            queries = self.vectors[nodes]
            # This batch isn't in the graph yet, so compare each node with the earlier ones by brute force.
            candidates = np.where(
                nodes < nodes[:, None],
                _encode_entries(nodes, queries @ queries.T),
                EMPTY_ENTRY,
            )
            if start:
                entry_points = self._descend(
                    [upper for upper in self.layers if len(upper) <= start],
                    queries,
                    beam,
                )
                candidates = np.hstack(
                    [
                        candidates,
                        self._explore(layer[:start], queries, entry_points, beam),
                    ]
                )
            layer[nodes, :degree] = self._diverse(
                nodes, np.sort(candidates, axis=1)[:, :beam], degree
            )
            self._link_back(layer, nodes, degree)
        return layer

    def _link_back(self, layer: np.ndarray, nodes: np.ndarray, degree: int) -> None:
        """Add reverse edges from each neighbour to its nearest new nodes, pruning adjacency lists that overflow."""
        sources = np.repeat(nodes, degree)
        targets = layer[nodes, :degree].ravel()
        sources, targets = sources[sources != targets], targets[sources != targets]
        reverse_entries = self._entries(self.vectors[targets], sources[:, None])[:, 0]
        order = np.lexsort((reverse_entries, targets))
        base_nodes, group_starts, group_ids = np.unique(
            targets[order], return_index=True, return_inverse=True
        )
        rank = np.arange(len(order)) - group_starts[group_ids]
        incoming = np.full((len(base_nodes), degree), EMPTY_ENTRY)
        incoming[group_ids[rank < degree], rank[rank < degree]] = reverse_entries[
            order
        ][rank < degree]

        existing = layer[base_nodes].astype(np.int64)
        existing = np.where(
            existing == base_nodes[:, None],
            EMPTY_ENTRY,
            self._entries(self.vectors[base_nodes], existing),
        )
        candidates = np.sort(np.hstack([existing, incoming]), axis=1)
        layer[base_nodes] = np.where(
            candidates == EMPTY_ENTRY, base_nodes[:, None], _decode_nodes(candidates)
        )[:, : 2 * degree]
        overflows = candidates[:, 2 * degree] != EMPTY_ENTRY
        layer[base_nodes[overflows]] = self._diverse(
            base_nodes[overflows], candidates[overflows], 2 * degree
        )

    def _diverse(
        self, base_nodes: np.ndarray, candidates: np.ndarray, max_neighbours: int
    ) -> np.ndarray:
        """Select neighbours nearest first, pruning candidates closer to a selected neighbour than to the base node."""
        nodes, cosines = _decode_entries(candidates)
        vectors = self.vectors.take(nodes, axis=0)
        dominates = vectors @ vectors.transpose(0, 2, 1) > cosines[:, None, :]
        selected = candidates != EMPTY_ENTRY
        for i in range(candidates.shape[1] - 1):
            selected[:, i + 1 :] &= ~(dominates[:, i, i + 1 :] & selected[:, i, None])
        neighbours = np.repeat(base_nodes[:, None], max_neighbours, axis=1)
        slot = np.cumsum(selected, axis=1) - 1
        row, column = np.nonzero(selected & (slot < max_neighbours))
        neighbours[row, slot[row, column]] = nodes[row, column]
        return neighbours


def _encode_entries(nodes: np.ndarray, cosines: np.ndarray) -> np.ndarray:
    return (2 - cosines).view(np.int32).astype(np.int64) << 32 | nodes << 1


def _decode_nodes(entries: np.ndarray) -> np.ndarray:
    return entries >> 1 & NODE_MASK


def _decode_entries(entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return _decode_nodes(entries), 2 - (entries >> 32).astype(np.int32).view(np.float32)
