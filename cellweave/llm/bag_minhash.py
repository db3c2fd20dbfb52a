"""BagMinHash signatures (Ertl, 2018) for bags with integer weights.

Every term has a unit-rate Poisson process for each weight level, and each of its points is assigned
to a random signature component. A bag includes the levels up to each term's count, and a component
is the arrival time of the earliest point in those levels. Two bags match on a component exactly
when the earliest point of their union belongs to both, so the collision probability is their
weighted Jaccard similarity.

The levels form binary trees. Each node stores the earliest point in its subtree, so a subtree is
pruned when that point is past the time horizon or its levels exceed the term's count.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from cellweave.llm.hashing import GOLDEN_RATIO, TermBags, mix, segment_ids

# About one bag in e^3 has an empty component at the first horizon and is retried with a larger one.
HORIZON_MARGIN = 3
# When few processes remain, each generates several points per step to reach this batch size.
POINTS_PER_STEP = 2**14


class _Processes(NamedTuple):
    """Parallel arrays of each process's bag entry index, seed, lowest level and next arrival."""

    entry: np.ndarray
    seed: np.ndarray
    level: np.ndarray
    time: np.ndarray

    def where(self, mask: np.ndarray) -> "_Processes":
        indices = np.flatnonzero(mask)
        return _Processes(*(field[indices] for field in self))


def signatures(bags: TermBags, size: int) -> np.ndarray:
    """Return a signature of ``size`` 64-bit components for each bag. Bags must be non-empty."""
    bag_ids = segment_ids(bags.first)
    bag_horizons = (
        size * (math.log(size) + HORIZON_MARGIN) / np.bincount(bag_ids, bags.counts)
    )
    min_times = np.full((len(bag_horizons), size), np.inf)
    entries = np.arange(len(bag_ids))
    while len(entries):
        horizon = bag_horizons[bag_ids]
        for leaves in _iter_leaf_processes(bags, entries, horizon):
            _record_points(leaves, bag_ids, horizon, min_times)
        entries = np.flatnonzero(np.isinf(min_times).any(axis=1)[bag_ids])
        bag_horizons *= 2
    return min_times.view(np.uint64)


def band_keys(signature_rows: np.ndarray, bands: int) -> np.ndarray:
    """Hash each signature in ``bands`` equal LSH bands, salted so that bands do not share keys."""
    grouped = signature_rows.reshape(len(signature_rows), bands, -1)
    keys = mix(np.arange(bands, dtype=np.uint64))
    for component in range(grouped.shape[2]):
        keys = mix(keys ^ grouped[:, :, component])
    return keys.view(np.int64)


def _iter_leaf_processes(
    bags: TermBags, entries: np.ndarray, horizon: np.ndarray
) -> Iterator[_Processes]:
    """Yield the bags' levels with a point before the horizon, per tree (0, 1, 2-3, 4-7 etc.)."""

    def prune(nodes: _Processes) -> _Processes:
        is_in_bag = nodes.level < bags.counts[nodes.entry]
        return nodes.where(is_in_bag & (nodes.time < horizon[nodes.entry]))

    min_level = 0
    while len(entries):
        width = max(min_level, 1)
        seed = mix(bags.terms[entries] + min_level)
        level = np.full(len(entries), min_level)
        nodes = prune(_Processes(entries, seed, level, _exponential(seed) / width))
        min_level += width
        while width > 1:
            width //= 2
            nodes = prune(_split_processes(nodes, width))
        yield nodes
        entries = entries[bags.counts[entries] > min_level]


def _split_processes(nodes: _Processes, width: int) -> _Processes:
    """Split each node: a random child inherits its first point and the sibling gets a later one."""
    shift = (nodes.seed & 1).astype(np.int64) * width
    child_seed = mix(nodes.seed + 1)
    sibling_seed = mix(nodes.seed + 2)
    return _Processes(
        np.tile(nodes.entry, 2),
        np.concatenate([child_seed, sibling_seed]),
        np.concatenate([nodes.level + shift, nodes.level + width - shift]),
        np.concatenate([nodes.time, nodes.time + _exponential(sibling_seed) / width]),
    )


def _record_points(
    leaves: _Processes, bag_ids: np.ndarray, horizon: np.ndarray, min_times: np.ndarray
) -> None:
    size = min_times.shape[1]
    offset = 0
    while len(leaves.entry):
        count = max(POINTS_PER_STEP // len(leaves.entry), 1)
        point_indices = np.arange(offset, offset + count, dtype=np.uint64)
        hashes = mix(point_indices[:, None] * GOLDEN_RATIO + leaves.seed)
        gaps = _exponential(hashes)
        gaps[0] += leaves.time
        times = np.vstack([leaves.time, gaps.cumsum(axis=0) if count > 1 else gaps])
        limit = horizon[leaves.entry]
        cells = bag_ids[leaves.entry] * size + (
            (hashes & (2**24 - 1)) * size >> 24
        ).view(np.int64)
        valid_times = np.where(times[:-1] < limit, times[:-1], np.inf)
        np.minimum.at(min_times.ravel(), cells.ravel(), valid_times.ravel())
        leaves = leaves._replace(time=times[-1]).where(times[-1] < limit)
        offset += count


def _exponential(hashes: np.ndarray) -> np.ndarray:
    """Return Exp(1) samples from the upper 40 bits, leaving the rest for other random choices."""
    return -np.log(((hashes >> 24).view(np.int64) + 0.5) * 2.0**-40)
