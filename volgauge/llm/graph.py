"""A directed nearest-neighbour graph over one shard's vectors, with robust pruning (Vamana; Subramanya et al., 2019).

Similarity is the inner product, and pruning uses cosine distance. For unit vectors, both rank neighbours the same way
as Euclidean distance. Search and pruning are batched so that each step is a single vectorised operation.
"""

from dataclasses import dataclass

import numpy as np

NO_EDGE = -1

_BATCH_SIZE = 256


@dataclass(frozen=True)
class GraphSettings:
    """Graph construction parameters. ``degree`` is the maximum out-degree and ``beam`` is the beam width of the
    candidate search. An edge is pruned if a selected neighbour is ``relaxation`` times closer to its target than the
    source node is."""

    degree: int = 32
    relaxation: float = 1.2
    beam: int = 48


class Graph:
    """A graph over non-zero vectors. Each row of ``edges`` is a node's adjacency list, padded with ``NO_EDGE``."""

    def __init__(self, vectors: np.ndarray, edges: np.ndarray) -> None:
        self._directions, norms = _unit_vectors_and_norms(vectors)
        self._lengths = (norms / norms.max()).astype(np.float32)
        self.edges = edges

    @classmethod
    def build(cls, vectors: np.ndarray, settings: GraphSettings) -> "Graph":
        """Build a graph by inserting the vectors in input order, which should be random.

        The nodes expanded by a greedy search for each new vector are pruned to select its neighbours, and each
        neighbour gets a reverse edge.
        """
        graph = cls(
            vectors, np.full((len(vectors), settings.degree), NO_EDGE, np.int32)
        )
        num_inserted = 1
        while num_inserted < len(vectors):
            new_nodes = np.arange(
                num_inserted,
                min(
                    len(vectors), num_inserted + min(_BATCH_SIZE, num_inserted // 4 + 1)
                ),
            )
            _, expanded = graph._beam_search(
                graph._directions[new_nodes], min(settings.beam, num_inserted)
            )
            graph.edges[new_nodes] = graph._prune(new_nodes, expanded, settings)
            graph._link_back(new_nodes, settings)
            num_inserted += len(new_nodes)
        return graph

    def search(self, queries: np.ndarray, beam_width: int) -> np.ndarray:
        """Return the top ``beam_width`` nodes found for each query, unordered, or all nodes if there are fewer."""
        batches = np.split(
            _unit_vectors_and_norms(queries)[0],
            range(_BATCH_SIZE, len(queries), _BATCH_SIZE),
        )
        return np.concatenate(
            [
                self._beam_search(batch, min(beam_width, len(self.edges)))[0]
                for batch in batches
            ]
        )

    def _beam_search(
        self, queries: np.ndarray, beam_width: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each query's final beam and its expanded nodes, the latter padded with ``NO_EDGE``.

        The beam starts with the first ``beam_width`` nodes. Its best unexpanded node is expanded until none remain.
        """
        nodes = np.tile(np.arange(beam_width, dtype=np.int32), (len(queries), 1))
        scores = queries @ self._directions[:beam_width].T * self._lengths[:beam_width]
        unexpanded_scores = scores.copy()
        degree = self.edges.shape[1]
        seen = np.zeros((len(queries), len(self.edges) + 1), bool)
        seen[:, :beam_width] = seen[:, NO_EDGE] = True
        active, expanded = np.arange(len(queries)), []
        while len(active := active[unexpanded_scores[active].max(axis=1) > -np.inf]):
            best = unexpanded_scores[active].argmax(axis=1)
            unexpanded_scores[active, best] = -np.inf
            expanded.append(np.full(len(queries), NO_EDGE))
            expanded[-1][active] = nodes[active, best]
            neighbours = self.edges[nodes[active, best]]
            similarities = (self._directions[neighbours] @ queries[active, :, None])[
                ..., 0
            ] * self._lengths[neighbours]
            similarities[seen[active[:, None], neighbours]] = -np.inf
            seen[active[:, None], neighbours] = True
            top_indices = np.argpartition(
                np.hstack([scores[active], similarities]), degree
            )[:, degree:]
            top_indices += np.arange(len(active))[:, None] * (beam_width + degree)
            for state, new_values in (
                (nodes, neighbours),
                (scores, similarities),
                (unexpanded_scores, similarities),
            ):
                state[active] = np.hstack([state[active], new_values]).take(top_indices)
        return nodes, np.column_stack(expanded)

    def _prune(
        self, nodes: np.ndarray, candidates: np.ndarray, settings: GraphSettings
    ) -> np.ndarray:
        """Select diverse neighbours for each node from its distinct candidates, nearest first.

        Strict pruning runs first and relaxed pruning fills the remaining slots. This prevents a dense cluster from
        using all of a node's edges and trapping searches in a local optimum.
        """
        rows = np.arange(len(nodes))
        unit_vectors = self._directions[candidates]
        cosines = (unit_vectors @ self._directions[nodes, :, None])[..., 0]
        similarities = cosines * self._lengths[candidates]
        distances = np.where(candidates == NO_EDGE, np.inf, 1 - cosines)
        pairwise_distances = 1 - unit_vectors @ unit_vectors.swapaxes(1, 2)
        dist_to_selected = np.full_like(distances, np.inf)
        factors = np.ones((len(nodes), 1), np.float32)
        edges = np.full((len(nodes), settings.degree), NO_EDGE, np.int32)
        for slot in range(settings.degree):
            factors[~(dist_to_selected > distances).any(axis=1)] = (
                settings.relaxation**2
            )
            eligible = factors * dist_to_selected > distances
            nearest = np.where(eligible, similarities, -np.inf).argmax(axis=1)
            active = rows[eligible[rows, nearest]]
            edges[active, slot] = candidates[active, nearest[active]]
            dist_to_selected[active] = np.minimum(
                dist_to_selected[active], pairwise_distances[active, nearest[active]]
            )
            distances[active, nearest[active]] = np.inf
        return edges

    def _link_back(self, new_nodes: np.ndarray, settings: GraphSettings) -> None:
        """Add reverse edges to ``new_nodes`` from their neighbours, then prune nodes that exceed the maximum degree."""
        sources, slots = np.nonzero(self.edges[new_nodes] != NO_EDGE)
        targets = self.edges[new_nodes[sources], slots]
        order = np.argsort(targets, kind="stable")
        nodes, first_indices, rows = np.unique(
            targets[order], return_index=True, return_inverse=True
        )
        columns = np.arange(len(rows)) - first_indices[rows]
        reverse_edges = np.full((len(nodes), columns.max() + 1), NO_EDGE, np.int32)
        reverse_edges[rows, columns] = new_nodes[sources[order]]
        candidates = -np.sort(-np.hstack([self.edges[nodes], reverse_edges]))
        degrees = (candidates != NO_EDGE).sum(axis=1)
        self.edges[nodes] = candidates[:, : settings.degree]
        rows_to_prune = np.argsort(degrees, kind="stable")[
            np.count_nonzero(degrees <= settings.degree) :
        ]
        for start in range(0, len(rows_to_prune), _BATCH_SIZE):
            batch = rows_to_prune[start : start + _BATCH_SIZE]
            self.edges[nodes[batch]] = self._prune(
                nodes[batch], candidates[batch, : degrees[batch[-1]]], settings
            )


def _unit_vectors_and_norms(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return float32 unit vectors and the original L2 norms."""
    norms = np.hypot.reduce(vectors, axis=1, initial=0.0)
    return (vectors / norms[:, None]).astype(np.float32), norms
