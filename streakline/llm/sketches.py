"""One-permutation MinHash signatures and exact intersection sizes of shingle sets."""

import math
from dataclasses import dataclass
from functools import cached_property
from typing import Self

import numpy as np
import pyarrow as pa

from streakline.llm.arrays import RaggedArray
from streakline.llm.words import splitmix64_finalize

_MATRIX_CELLS = 2**22


@dataclass(frozen=True)
class MinHashLSH:
    """MinHash LSH with ``bands * rows`` bins. Sets whose signatures match in a band share a bucket.

    Each shingle is hashed once. The hash selects a bin, and each bin keeps its minimum hash. Each
    empty bin probes the others in its own random order and copies the first non-empty one
    (Shrivastava, "Optimal densification for fast and accurate minwise hashing", 2017).
    """

    bands: int
    rows: int

    @classmethod
    def for_threshold(cls, threshold: float, rows: int, miss_rate: float) -> Self:
        """Use the fewest bands that limit false negatives at ``threshold`` to ``miss_rate``."""
        band_miss_rate = max(1 - threshold**rows, miss_rate)
        return cls(math.ceil(math.log(miss_rate) / math.log(band_miss_rate)), rows)

    @cached_property
    def _probes(self) -> tuple[np.ndarray, np.ndarray]:
        """Each bin's probe order, and the inverse lookup from probed bin to attempt number."""
        bins = np.arange(self.bands * self.rows)
        offsets = np.random.default_rng(0).permuted(
            np.tile(bins[1:], (len(bins), 1)), axis=1
        )
        probe_order = (np.insert(offsets, 0, 0, axis=1) + bins[:, None]) % len(bins)
        return probe_order, np.argsort(probe_order, axis=1).T.astype(
            np.int16, order="C"
        )

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        """Compute a signature from shingle hashes in ascending order. An empty set gives zeros."""
        probe_order, attempts = self._probes
        min_hashes = np.zeros(len(probe_order), np.uint64)
        filled_bins, first_idx = np.unique(
            (shingles >> 32) * len(probe_order) >> 32, return_index=True
        )
        min_hashes[filled_bins] = shingles[first_idx]
        first_hit = attempts[filled_bins].min(axis=0, initial=len(probe_order) - 1)
        return min_hashes[probe_order[np.arange(len(probe_order)), first_hit]]

    def buckets(self, sets: RaggedArray) -> RaggedArray:
        """Return one LSH bucket key per band for each set."""
        signatures = np.array([self.signature(shingles) for shingles in sets])
        salted_hashes = splitmix64_finalize(
            signatures + np.arange(signatures.shape[1], dtype=np.uint64)
        )
        keys = salted_hashes.reshape(-1, self.rows).sum(axis=1).view(np.int64)
        return RaggedArray.of_lengths(keys, np.full(len(sets), self.bands))


def count_shared_shingles(
    sets: RaggedArray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Count shared shingles for each ``left`` and ``right`` pair. Self-pairs may be undercounted."""
    shingle_ids = np.asarray(pa.array(sets.values).dictionary_encode().indices)
    rows = sets.rows
    is_candidate = (np.bincount(shingle_ids) > 1) & (
        np.bincount(shingle_ids, np.isin(rows, left)) > 0
    )
    rows = rows[is_candidate[shingle_ids]]
    shingle_ids = shingle_ids[is_candidate[shingle_ids]]
    chunk_width = max(min(_MATRIX_CELLS // len(sets), is_candidate.sum()), 1)
    chunk_ids, columns = np.divmod(
        np.cumsum(is_candidate)[shingle_ids] - 1, chunk_width
    )

    shared_counts = np.zeros((len(left), len(right)), np.int64)
    for chunk_id in range(chunk_ids.max(initial=0) + 1):
        incidence = np.zeros((len(sets), chunk_width), np.float32)
        incidence[rows[chunk_ids == chunk_id], columns[chunk_ids == chunk_id]] = 1
        shared_counts += (incidence[left] @ incidence[right].T).astype(np.int64)
    return shared_counts
