"""Weighted MinHash signatures using DartMinHash (Christiani, 2020).

Each element has a weight-by-rank plane of pseudorandom points (darts), positioned by hashing. A
dart hits a weighted set if it lies below the set's weight for that element, and each dart is
assigned to one coordinate of the signature. Two sets then share the lowest-ranked hit in a
coordinate with probability equal to their weighted Jaccard similarity.

Filling `k` coordinates takes only about the first `k log k` hits. A signature therefore costs that
plus the set's total weight, whereas classic MinHash costs `k` times the total weight.
"""

import math

import numpy as np

from tallyhouse.llm.hashing import combine_hashes, mix64, to_unit_interval
from tallyhouse.llm.lists import Lists

# CDF of the Poisson distribution with mean 1: a region of unit area has one dart on average.
_DARTS_PER_REGION = np.cumsum(
    [1 / (math.e * math.factorial(count)) for count in range(15)]
)


def dart_minhash_signatures(
    elements: Lists, weights: np.ndarray, num_hashes: int
) -> np.ndarray:
    """Compute one signature per list of distinct element hashes with positive `weights`.

    Each of the `num_hashes` coordinates holds the minimum rank of its darts, reinterpreted as
    uint64. All empty sets get the same signature.
    """
    set_ids = elements.owners()
    total_weights = elements.sums(weights)
    min_ranks = np.full((len(elements), num_hashes), np.inf)
    incomplete = total_weights > 0
    rank_limits = (
        num_hashes * (math.log(num_hashes) + 2) / np.where(incomplete, total_weights, 1)
    )
    while incomplete.any():
        active_idx = np.flatnonzero(incomplete[set_ids])
        hit_idx, ranks, fingerprints = _hits(
            elements.values[active_idx],
            weights[active_idx],
            rank_limits[set_ids[active_idx]],
        )
        coords = ((fingerprints & 0xFFFFFFFF) * num_hashes >> 32).view(np.int64)
        np.minimum.at(
            min_ranks.ravel(), set_ids[active_idx][hit_idx] * num_hashes + coords, ranks
        )
        incomplete &= np.isinf(min_ranks).any(axis=1)
        rank_limits *= 2
    return min_ranks.view(np.uint64)


def _hits(
    elements: np.ndarray, weights: np.ndarray, rank_limits: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the element index, rank and fingerprint of darts within the weight and rank limits.

    The plane is divided into unit squares, each seeded by its element and position, so that sets
    generate the same darts wherever their rectangles overlap.
    """
    num_rank_bins = np.ceil(rank_limits).astype(np.int64)
    regions = Lists.counting(np.ceil(weights).astype(np.int64) * num_rank_bins)
    element_idx = regions.owners()
    weight_bin, rank_bin = np.divmod(regions.values, num_rank_bins[element_idx])
    seeds = combine_hashes(elements[element_idx], weight_bin << 32 | rank_bin)

    darts = Lists.counting(np.searchsorted(_DARTS_PER_REGION, to_unit_interval(seeds)))
    region_idx = darts.owners()
    hashes = combine_hashes(seeds[region_idx], darts.values)
    ranks = rank_bin[region_idx] + to_unit_interval(hashes)
    in_range = np.flatnonzero(ranks <= rank_limits[element_idx][region_idx])
    region_idx = region_idx[in_range]
    ranks = ranks[in_range]
    fingerprints = mix64(hashes[in_range])
    is_hit = (
        to_unit_interval(fingerprints) < (weights[element_idx] - weight_bin)[region_idx]
    )
    return element_idx[region_idx[is_hit]], ranks[is_hit], fingerprints[is_hit]
