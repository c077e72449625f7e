"""Exact maximum inner product search, with one sorted candidate list shared by each cluster of anchors.

If every member of a cluster is within angle ``b`` of its centroid and a candidate is at angle ``c``, the candidate is
at least ``c - b`` from every member. This gives an upper bound on its score for the whole cluster, so candidates are
sorted by that bound once. Each member scans the list and stops early once the bound proves that no remaining candidate
can enter its top k. See Abuzaid et al., "To Index or Not to Index: Optimizing Exact Maximum Inner Product Search"
(2019).

Labels with many anchors are clustered separately, so their lists of positive candidates contain only that label.
"""

from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from touchline.llm.arrays import (
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    run_offsets,
)

CLUSTER_ANCHORS = 48
# Initial and maximum number of candidates scored against a cluster's members in one matrix multiplication.
FIRST_STRETCH, LONGEST_STRETCH = 128, 2048

_CLUSTERING_STEPS = 4
_ROWS_AT_ONCE, _CLUSTERS_AT_ONCE = 256, 16
# Limits for exact integer arithmetic in single and double precision, with headroom for rounding error in the norms.
_EXACT_UP_TO = {np.float32: 2.0**23, np.float64: 2.0**52}
# Tolerance for rounding error in angles, which near zero is the square root of the error in their cosines.
_ANGLE_SLACK = 1e-6


class Vectors:
    """A batch of ``id``, ``label`` and integer ``vector`` rows, with vectors zero-padded or truncated to ``width``."""

    def __init__(self, rows: pa.RecordBatch, width: int | None = None):
        lengths = np.asarray(rows["vector"].value_lengths())
        max_length = lengths.max(initial=0)
        values = np.zeros((len(rows), max(max_length, width or 0)), np.int64)
        values[np.arange(values.shape[1]) < lengths[:, None]] = rows["vector"].flatten()
        self.ids = np.asarray(rows["id"])
        self.labels = rows["label"]
        self.values = values[:, :width]
        self.floats = self.values.astype(np.float64)
        self.norms = np.linalg.norm(self.floats, axis=1)

    @cached_property
    def directions(self) -> np.ndarray:
        """The L2-normalised vectors. Zero vectors stay zero and are orthogonal to every vector."""
        return _unit(self.floats)

    def exact_type(self, other: "Vectors") -> type:
        """Return the fastest dtype in which all inner products with ``other``, including partial sums, are exact."""
        max_score = max(self.norms.max(initial=0), 1) * max(
            other.norms.max(initial=0), 1
        )
        return next(
            (dtype for dtype, limit in _EXACT_UP_TO.items() if max_score < limit),
            np.int64,
        )


def _unit(vectors: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(vectors, axis=-1, keepdims=True)
    return np.divide(vectors, norms, out=np.zeros_like(vectors), where=norms > 0)


def _angles(cosines: np.ndarray) -> np.ndarray:
    return np.arccos(np.clip(cosines, -1, 1))


def _cosine_upper_bounds(cosines: np.ndarray, radius: float) -> np.ndarray:
    """Given candidates' cosines to a centroid, bound their cosine similarity to any vector within ``radius`` of it."""
    cosines = np.clip(cosines, -1, np.cos(radius))
    return (
        cosines * np.cos(radius)
        + np.sqrt(1 - cosines * cosines) * np.sin(radius)
        + _ANGLE_SLACK
    )


def cluster_directions(directions: np.ndarray) -> np.ndarray:
    """Cluster unit vectors by spherical k-means with farthest-first seeding. Any clustering keeps the search exact."""
    centroids, max_similarity = [], np.full(len(directions), -np.inf)
    for _ in range(-(-len(directions) // CLUSTER_ANCHORS)):
        farthest = max_similarity.argmin()
        centroids.append(directions[farthest])
        max_similarity = np.maximum(max_similarity, directions @ centroids[-1])
        max_similarity[farthest] = np.inf
    centroids, chunks = np.array(centroids), np.split(
        directions, range(_ROWS_AT_ONCE, len(directions), _ROWS_AT_ONCE)
    )
    for _ in range(_CLUSTERING_STEPS):
        cluster_ids = np.concatenate(
            [(chunk @ centroids.T).argmax(axis=1) for chunk in chunks]
        )
        cluster_sums = np.zeros_like(centroids)
        np.add.at(cluster_sums, cluster_ids, directions)
        centroids = _unit(cluster_sums)
    return cluster_ids


def cluster_anchors(anchors: Vectors) -> np.ndarray:
    """Return a cluster id for each anchor. Labels with too few anchors to fill a cluster are clustered together."""
    labels = anchors.labels.dictionary_encode().indices.to_numpy()
    group_ids = np.where(np.bincount(labels)[labels] >= CLUSTER_ANCHORS, labels, -1)
    order = np.argsort(group_ids, kind="stable")
    cluster_ids = np.empty(len(group_ids), np.int64)
    offsets = run_offsets(group_ids[order])
    for start, end in zip(offsets, offsets[1:]):
        cluster_ids[order[start:end]] = start + cluster_directions(
            anchors.directions[order[start:end]]
        )
    return cluster_ids


class _CandidateBlock(NamedTuple):
    """A block of candidates prepared for scanning, with the anchor vectors cast to the same dtype."""

    ids: np.ndarray
    labels: np.ndarray
    values: np.ndarray
    anchor_values: np.ndarray


class Search:
    """Incremental top-``k`` search for a batch of anchors, with one result list per score range query.

    ``anchors`` must be sorted by ``cluster``. Each has one or more queries in its ``quests`` column, with ``low`` and
    ``high`` score bounds. Candidates must have the anchor's label if ``same_label`` is true, and a different label
    otherwise. Empty result slots have a score below ``low``.
    """

    def __init__(self, anchors: pa.RecordBatch, k: int, same_label: bool):
        self.anchors = Vectors(anchors)
        self.scored_pairs = 0
        labels = anchors["label"].dictionary_encode()
        self._same_label = same_label
        self._labels = labels.indices.to_numpy()
        self._label_names = labels.dictionary
        self._quests = anchors["quests"].flatten()
        self._offsets = lengths_to_offsets(anchors["quests"].value_lengths())
        self._lows, self._highs = (
            np.asarray(self._quests.field(name)) for name in ("low", "high")
        )
        self._scores = np.repeat(self._lows[:, None] - 1, k, axis=1)
        self._ids = np.full_like(self._scores, np.iinfo(np.int64).min)
        self._clusters = run_offsets(
            np.asarray(anchors["cluster"]), np.arange(len(anchors)) // _ROWS_AT_ONCE
        )
        starts = self._clusters[:-1]
        directions = self.anchors.directions
        self._centres = _unit(np.add.reduceat(directions, starts))
        centroid_cosines = np.einsum(
            "ij,ij->i",
            directions,
            self._centres[offsets_to_segment_ids(self._clusters)],
        )
        self._radii = _angles(np.minimum.reduceat(centroid_cosines, starts))

    def visit(self, rows: pa.RecordBatch) -> None:
        """Update the results with a block of candidates. Results from earlier blocks let the scans stop sooner."""
        vectors = Vectors(rows, self.anchors.values.shape[1])
        labels = pc.index_in(vectors.labels, self._label_names).fill_null(-1).to_numpy()
        dtype = self.anchors.exact_type(vectors)
        candidates = _CandidateBlock(
            vectors.ids,
            labels,
            vectors.values.astype(dtype),
            self.anchors.values.astype(dtype),
        )
        centroid_chunks = np.split(
            self._centres,
            range(_CLUSTERS_AT_ONCE, len(self._centres), _CLUSTERS_AT_ONCE),
        )
        centroid_cosines = (
            cosines
            for centroids in centroid_chunks
            for cosines in centroids @ vectors.directions.T
        )
        for first, end, radius, cosines in zip(
            self._clusters, self._clusters[1:], self._radii, centroid_cosines
        ):
            eligible = self._eligible(np.unique(self._labels[first:end]), labels)
            bounds = vectors.norms[eligible] * _cosine_upper_bounds(
                cosines[eligible], radius
            )
            order = np.argsort(-bounds)
            self._walk(first, end, candidates, eligible[order], bounds[order])

    def _eligible(self, cluster_labels: np.ndarray, labels: np.ndarray) -> np.ndarray:
        """Return the indices of candidates that satisfy the label constraint for at least one cluster member."""
        if self._same_label:
            return np.flatnonzero(np.isin(labels, cluster_labels))
        return (
            np.flatnonzero(labels != cluster_labels[0])
            if len(cluster_labels) == 1
            else np.arange(len(labels))
        )

    def _walk(
        self,
        first: int,
        end: int,
        candidates: _CandidateBlock,
        shared_list: np.ndarray,
        bounds: np.ndarray,
    ) -> None:
        """Scan a cluster's sorted candidate list until no member's top k can improve.

        Score thresholds are only rounded when they lie outside the range of all scores, so comparisons stay exact.
        """
        queries = slice(*self._offsets[[first, end]])
        starts = self._offsets[first:end] - self._offsets[first]
        dtype = candidates.values.dtype
        position = 0
        chunk_size = FIRST_STRETCH
        max_scores = np.maximum.reduceat(self._highs[queries], starts).astype(dtype)
        while position < len(shared_list):
            min_scores = np.minimum.reduceat(self._scores[queries, -1], starts)
            active = np.flatnonzero(
                self.anchors.norms[first:end] * bounds[position] >= min_scores
            )
            if not len(active):
                return
            chunk = shared_list[position : position + chunk_size]
            scores = (
                candidates.anchor_values[first + active]
                @ candidates.values.take(chunk, axis=0).T
            )
            rows, columns = np.divmod(
                np.flatnonzero(scores >= min_scores[active, None].astype(dtype)),
                len(chunk),
            )
            members = first + active[rows]
            candidate_idx = chunk[columns]
            pair_scores = scores[rows, columns]
            valid = (
                self._labels[members] == candidates.labels[candidate_idx]
            ) == self._same_label
            if (valid := valid & (pair_scores <= max_scores[active[rows]])).any():
                self._offer(
                    members[valid],
                    candidates.ids[candidate_idx[valid]],
                    pair_scores[valid].astype(np.int64),
                )
            self.scored_pairs += scores.size
            position = position + chunk_size
            chunk_size = min(2 * chunk_size, LONGEST_STRETCH)

    def _offer(self, members: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        """Merge candidates into the top k of their anchors' queries, ordered by score descending, then id ascending."""
        sizes = (self._offsets[members + 1] - self._offsets[members]) * (
            ids != self.anchors.ids[members]
        )
        queries = concat_ranges(self._offsets[members], sizes)
        ids = np.repeat(ids, sizes)
        scores = np.repeat(scores, sizes)
        kth_score = self._scores[queries, -1]
        kth_id = self._ids[queries, -1]
        is_better = (scores <= self._highs[queries]) & (
            (scores > kth_score) | ((scores == kth_score) & (ids < kth_id))
        )
        updated = np.unique(queries[is_better])
        k = self._scores.shape[1]
        queries = np.concatenate([queries[is_better], np.repeat(updated, k)])
        ids = np.append(ids[is_better], self._ids[updated])
        scores = np.append(scores[is_better], self._scores[updated])
        order = np.lexsort((ids, ~scores, queries))
        top_k = order[queries[order].searchsorted(updated)[:, None] + np.arange(k)]
        self._ids[updated], self._scores[updated] = ids[top_k], scores[top_k]

    def found(self) -> dict:
        """Return the ``anchor_id``, ``quest``, ``id`` and ``score`` of every filled result slot."""
        queries, ranks = np.nonzero(self._scores >= self._lows[:, None])
        return {
            "anchor_id": self.anchors.ids[
                offsets_to_segment_ids(self._offsets)[queries]
            ],
            "quest": self._quests.take(queries),
            "id": self._ids[queries, ranks],
            "score": self._scores[queries, ranks],
        }
