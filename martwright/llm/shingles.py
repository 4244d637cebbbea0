"""Word shingle sets, with MinHash signatures and exact intersection sizes for small groups."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from martwright.llm.parcels import run_boundaries
from martwright.llm.words import WordHashes, mix64
from martwright.session import register_pickle_by_value

register_pickle_by_value(__name__)

_ELEMENTS_PER_MATMUL = 2048


@dataclass(frozen=True)
class SparseSets:
    """Sets in coordinate (COO) format, where ``elements[i]`` belongs to set ``owners[i]``.

    ``owners`` is sorted in ascending order, and ``elements`` may contain duplicates.
    """

    n_sets: int
    owners: np.ndarray
    elements: np.ndarray

    @classmethod
    def of_shingles(cls, texts: pa.Array, shingle_size: int) -> SparseSets:
        """Build a set of hashed, lowercased word shingles for each text.

        A text with fewer than ``shingle_size`` words produces a single shingle.
        """
        words = WordHashes.between_spaces(pc.utf8_lower(texts)).padded(shingle_size)
        owners, _, hashes = words.windows(shingle_size)
        return cls(len(texts), owners, hashes)

    @classmethod
    def of_lists(cls, lists: pa.ChunkedArray) -> SparseSets:
        """Build a set from each list of integers."""
        owners = np.repeat(
            np.arange(len(lists)), pc.list_value_length(lists).to_numpy()
        )
        return cls(len(lists), owners, pc.list_flatten(lists).to_numpy())

    def fingerprints(self) -> np.ndarray:
        """Return two 64-bit checksums per non-empty set of hashes, to identify exact duplicates."""
        starts = run_boundaries(self.owners)[:-1]
        addends = self.elements, mix64(self.elements)
        return np.array([np.add.reduceat(values, starts) for values in addends]).view(
            np.int64
        )

    def min_hashes(self, num_hashes: int) -> np.ndarray:
        """Return a MinHash signature of ``num_hashes`` values for each non-empty set.

        Two sets match at each position with a probability equal to their Jaccard similarity.
        """
        starts = run_boundaries(self.owners)[:-1]
        values = self.elements.astype(np.uint32) | 1
        multipliers = (
            mix64(np.arange(1, num_hashes + 1, dtype=np.uint64)).astype(np.uint32) | 1
        )
        minima = [
            np.minimum.reduceat(values * multiplier, starts)
            for multiplier in multipliers
        ]
        return np.column_stack(minima).view(np.int32)

    def overlaps(
        self, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the pairwise intersection sizes of the left and right sets, and all set sizes.

        Intersections are computed by multiplying binary incidence matrices. Only elements that
        occur in multiple sets are included, so the count for a set with itself is not meaningful.
        """
        _, element_ids = np.unique(self.elements, return_inverse=True)
        memberships = np.sort(element_ids * self.n_sets + self.owners)
        element_ids, set_ids = np.divmod(
            memberships[run_boundaries(memberships)[:-1]], self.n_sets
        )
        set_sizes = np.bincount(set_ids, minlength=self.n_sets)

        is_shared = np.bincount(element_ids) > 1
        set_ids = set_ids[is_shared[element_ids]]
        column_ids = (np.cumsum(is_shared) - 1)[element_ids[is_shared[element_ids]]]
        n_columns = int(is_shared.sum())
        intersection_sizes = np.zeros((len(left), len(right)))
        for offset in range(0, n_columns, _ELEMENTS_PER_MATMUL):
            width = min(_ELEMENTS_PER_MATMUL, n_columns - offset)
            chunk = slice(*column_ids.searchsorted([offset, offset + width]))
            incidence = np.zeros((self.n_sets, width), np.float32)
            incidence[set_ids[chunk], column_ids[chunk] - offset] = 1
            intersection_sizes += incidence[left] @ incidence[right].T
        return intersection_sizes, set_sizes
