"""Subword segmentation lattices with forward-backward inference."""

from __future__ import annotations

from collections.abc import Iterable
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa

from flowwarden.llm.arrays import flatten, run_bounds


class PieceTrie:
    """A byte-level vocabulary trie. Includes all 256 bytes, so any word can be segmented."""

    def __init__(self, pieces: Iterable[bytes]) -> None:
        pieces = sorted({*pieces, *(bytes([byte]) for byte in range(256))} - {b""})
        prefixes = sorted(
            {piece[:end] for piece in pieces for end in range(len(piece) + 1)}
        )
        node_ids = {prefix: node_id for node_id, prefix in enumerate(prefixes)}
        self.size = len(pieces)
        # Entry n - 1 encodes the transition into node n as 256 * parent + byte.
        self._branches = pd.Index(
            [256 * node_ids[prefix[:-1]] + prefix[-1] for prefix in prefixes[1:]]
        )
        self._piece_at = np.full(len(node_ids), -1, np.int32)
        self._piece_at[[node_ids[piece] for piece in pieces]] = np.arange(len(pieces))

    def occurrences(self, data: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
        """Return the start, end and piece ID (in byte order) of every match within a word."""
        matches = []
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[offsets] = True
        ends = np.arange(len(data))
        nodes = np.zeros(len(data), np.int64)
        while len(ends):
            nodes = self._branches.get_indexer(256 * nodes + data[ends]) + 1
            ends = ends + 1
            piece_ids = self._piece_at[nodes]
            matched = np.flatnonzero(piece_ids >= 0)
            matches.append(
                (ends[matched] - len(matches) - 1, ends[matched], piece_ids[matched])
            )
            active = np.flatnonzero((nodes > 0) & ~is_boundary[ends])
            nodes, ends = nodes[active], ends[active]
        return [np.concatenate(column) for column in zip(*matches, strict=True)]


class Lattice:
    """A segmentation lattice for a batch of non-empty words, with one edge per piece occurrence.

    Every segmentation passes through the cut points, the positions that no piece spans. Path sums
    factorise at these points, so the segments between them are processed as one vectorised batch,
    advancing one byte per step.
    """

    def __init__(self, trie: PieceTrie, words: pa.Array) -> None:
        data, offsets = flatten(words)
        self._starts, self._ends, self.pieces = trie.occurrences(data, offsets)
        self._size = len(data) + 1
        start_counts = np.bincount(self._starts + 1, minlength=self._size)
        self._is_cut = (
            np.cumsum(start_counts - np.bincount(self._ends, minlength=self._size)) == 0
        )
        self._cuts = np.flatnonzero(self._is_cut)
        self._stretches = (np.cumsum(self._is_cut) - 1)[self._starts]
        self._first_stretches = np.searchsorted(self._cuts, offsets[:-1])

    def words(self) -> np.ndarray:
        """Return the index of the word that contains each edge."""
        return np.searchsorted(self._first_stretches, self._stretches, "right") - 1

    def log_likelihoods(self, log_weights: np.ndarray) -> np.ndarray:
        """Compute each word's log-likelihood with the forward algorithm.

        ``log_weights`` has one row per edge and one column per model.
        """
        return np.add.reduceat(
            self._forward(log_weights)[self._cuts[1:]], self._first_stretches
        )

    def posteriors(self, log_weights: np.ndarray) -> np.ndarray:
        """Return the posterior probability of each edge given its word."""
        segment_ends = self._cuts[self._stretches + 1]
        forward = self._forward(log_weights)
        backward = self._sweep(
            self._ends, self._starts, segment_ends - self._starts, log_weights
        )
        edge_scores = (
            forward[self._slot(self._starts)]
            + log_weights
            + backward[self._slot(self._ends)]
        )
        return np.exp(edge_scores - forward[segment_ends])

    def _forward(self, log_weights: np.ndarray) -> np.ndarray:
        depths = self._ends - self._cuts[self._stretches]
        return self._sweep(self._starts, self._ends, depths, log_weights)

    def _sweep(
        self,
        sources: np.ndarray,
        targets: np.ndarray,
        depths: np.ndarray,
        log_weights: np.ndarray,
    ) -> np.ndarray:
        """Return each position's log-sum-exp over all paths from the previous cut point."""
        order = np.argsort(targets, kind="stable")
        depths = depths.astype(np.min_scalar_type(depths.max()))
        order = order[np.argsort(depths[order], kind="stable")]
        sources = self._slot(sources[order])
        targets = targets[order]
        bounds = run_bounds(targets)
        log_sums = np.zeros((self._size + 1, *log_weights.shape[1:]))
        for low, high in pairwise(run_bounds(depths[order[bounds[:-1]]]).tolist()):
            run_starts = bounds[low:high]
            edges = slice(bounds[low], bounds[high])
            path_scores = log_sums.take(sources[edges], axis=0) + log_weights.take(
                order[edges], axis=0
            )
            log_sums[targets[run_starts]] = np.logaddexp.reduceat(
                path_scores, run_starts - run_starts[0]
            )
        return log_sums

    def _slot(self, positions: np.ndarray) -> np.ndarray:
        """Map cut points to a sentinel slot that stays at zero, so path scores reset there."""
        return np.where(self._is_cut[positions], self._size, positions)
