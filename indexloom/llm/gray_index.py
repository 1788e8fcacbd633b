"""A hierarchical index for Hamming distance search over 64-bit fingerprints (based on Tang et al., EDBT 2015).

Fingerprints that are adjacent in Gray code order share many bits. Each internal node stores a masked
pattern of the bits that all its descendants share and no ancestor already covers. A search accumulates
the Hamming distance as it descends, and prunes a subtree as soon as the distance exceeds the threshold.
"""

from dataclasses import dataclass

import numpy as np

from indexloom.llm.arrays import expand_ranges, offsets

_FANOUT = 4
_VISITS_PER_BATCH = 1 << 14


def gray_rank(fingerprints: np.ndarray) -> np.ndarray:
    """Return the rank of each unsigned fingerprint in reflected Gray code order."""
    ranks = fingerprints.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        ranks ^= ranks >> np.uint64(shift)
    return ranks


@dataclass
class _IndexLevel:
    """One index level. `child_borders` are offsets into the level below; `last` is each node's last leaf index."""

    pattern: np.ndarray
    mask: np.ndarray
    child_borders: np.ndarray
    last: np.ndarray


class GrayIndex:
    """An index with one tree per page of fingerprints. Pages must not be empty."""

    def __init__(self, fingerprints: np.ndarray, page_sizes: np.ndarray):
        self._page_borders = offsets(page_sizes)
        page_ids = np.repeat(np.arange(len(page_sizes)), page_sizes)
        self.fingerprints = and_bits = or_bits = fingerprints[
            np.lexsort((gray_rank(fingerprints), page_ids))
        ]
        indices = np.arange(len(fingerprints))
        self._levels = [
            _IndexLevel(and_bits, ~np.zeros_like(and_bits), indices[:0], indices)
        ]
        n_nodes = np.asarray(page_sizes, np.int64)
        while (n_nodes > 1).any():
            child_level = self._levels[-1]
            starts = np.flatnonzero(
                expand_ranges(np.zeros_like(n_nodes), n_nodes) % _FANOUT == 0
            )
            boundaries = np.append(starts, len(and_bits))
            and_bits = np.bitwise_and.reduceat(and_bits, starts)
            or_bits = np.bitwise_or.reduceat(or_bits, starts)
            shared_mask = ~(and_bits ^ or_bits)
            child_level.mask &= ~np.repeat(shared_mask, np.diff(boundaries))
            self._levels.append(
                _IndexLevel(
                    and_bits,
                    shared_mask,
                    boundaries,
                    child_level.last[boundaries[1:] - 1],
                )
            )
            n_nodes = -(-n_nodes // _FANOUT)

    def connect(
        self, from_pages: np.ndarray, to_pages: np.ndarray, max_distance: int
    ) -> np.ndarray:
        """Find connected components by linking fingerprints within `max_distance` in the given page pairs.

        For each entry of `fingerprints`, returns the first fingerprint in its component.

        A page must be paired with itself or a later page. A search skips subtrees that are already in
        the query's component, which avoids comparing all pairs in a dense cluster.
        """
        sizes = np.diff(self._page_borders)[from_pages]
        queries = expand_ranges(self._page_borders[from_pages], sizes)
        components = self._components_by_level(np.arange(len(self.fingerprints)))
        stack = [
            (
                len(self._levels) - 1,
                queries,
                np.repeat(to_pages, sizes),
                np.zeros(len(queries), np.uint8),
            )
        ]
        while stack:
            height, *frontier = stack.pop()
            if len(frontier[0]) > _VISITS_PER_BATCH:
                stack.append(
                    (height, *(column[_VISITS_PER_BATCH:] for column in frontier))
                )
            queries, nodes, distances = (
                column[:_VISITS_PER_BATCH] for column in frontier
            )
            level = self._levels[height]
            diff_bits = (
                self.fingerprints[queries] ^ level.pattern[nodes]
            ) & level.mask[nodes]
            distances = distances + np.bitwise_count(diff_bits)
            hits = np.flatnonzero(
                (distances <= max_distance) & (level.last[nodes] > queries)
            )
            hits = hits[components[height][nodes[hits]] != components[0][queries[hits]]]
            if not len(hits):
                continue
            if height == 0:
                components = self._components_by_level(
                    _union_components(components[0], queries[hits], nodes[hits])
                )
                continue
            child_starts = level.child_borders[nodes[hits]]
            n_children = level.child_borders[nodes[hits] + 1] - child_starts
            parents = np.repeat(hits, n_children)
            children = expand_ranges(child_starts, n_children)
            stack.append((height - 1, queries[parents], children, distances[parents]))
        return self.fingerprints[components[0]]

    def _components_by_level(self, components: np.ndarray) -> list[np.ndarray]:
        """Return each node's component id by level, or -1 where its fingerprints span multiple components."""
        by_level = [components]
        for level in self._levels[1:]:
            min_id = np.minimum.reduceat(by_level[-1], level.child_borders[:-1])
            by_level.append(
                np.where(
                    min_id
                    == np.maximum.reduceat(by_level[-1], level.child_borders[:-1]),
                    min_id,
                    -1,
                )
            )
        return by_level


def _union_components(
    components: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Merge the components of each (`left`, `right`) edge by union-find. A component's id is its smallest member."""
    while (components[left] != components[right]).any():
        roots = components[left], components[right]
        np.minimum.at(components, np.maximum(*roots), np.minimum(*roots))
        while ((grandparents := components[components]) != components).any():
            components = grandparents
    return components
