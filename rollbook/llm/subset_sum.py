"""Subset-sum sampling: choose how many documents of each length to select so that their total meets a word budget."""

import numpy as np

# Portion of the budget solved exactly by dynamic programming. The DP table has two entries per word of this portion.
EXACT_WORDS = 1 << 17


def sample_to_budget(
    lengths: np.ndarray,
    counts: np.ndarray,
    budget: int,
    rng: np.random.Generator,
    exact_words: int = EXACT_WORDS,
) -> np.ndarray:
    """Return how many of the ``counts`` documents of each length to select. Lengths must be positive.

    All but the last ``exact_words`` of the budget are allocated in proportion to the counts, which preserves the
    length distribution. A bounded knapsack then fills the remainder as closely as the unselected documents allow.
    """
    selected = _allocate_proportionally(
        lengths, counts, max(budget - exact_words, 0), rng
    )
    return selected + _solve_knapsack(
        lengths, counts - selected, budget - int(selected @ lengths), rng
    )


def _allocate_proportionally(
    lengths: np.ndarray, counts: np.ndarray, budget: int, rng: np.random.Generator
) -> np.ndarray:
    """Allocate each length its proportional quota, rounded down, then randomly round up while the budget allows."""
    quotas = counts * min(budget / max(int(counts @ lengths), 1), 1)
    selected = quotas.astype(np.int64)
    remaining = budget - int(selected @ lengths)
    fractional = np.flatnonzero(quotas > selected)
    for index in fractional[
        np.argsort(rng.random(len(fractional)) / (quotas - selected)[fractional])
    ]:
        if lengths[index] <= remaining:
            selected[index] += 1
            remaining -= lengths[index]
    return selected


def _solve_knapsack(
    lengths: np.ndarray, counts: np.ndarray, budget: int, rng: np.random.Generator
) -> np.ndarray:
    """Return the counts whose total length is closest to the budget, breaking ties toward the lower total."""
    selected = np.zeros_like(counts)
    if budget <= 0:
        return selected
    # Cap the table at twice the budget: a total that large is no closer than selecting nothing.
    reachable = np.zeros(2 * budget, bool)
    last_bundle = np.zeros(2 * budget, np.int32)
    reachable[0] = True
    bundles = rng.permutation(
        _binary_split_counts(np.minimum(counts, (2 * budget - 1) // lengths))
    )
    for bundle_id, (index, count) in enumerate(bundles):
        size = lengths[index] * count
        new_totals = np.flatnonzero(reachable[:-size] & ~reachable[size:]) + size
        reachable[new_totals], last_bundle[new_totals] = True, bundle_id
        if reachable[budget]:
            break

    totals = np.flatnonzero(reachable)
    total = totals[np.argmin(np.abs(totals - budget))]
    while total:
        index, count = bundles[last_bundle[total]]
        selected[index] += count
        total -= lengths[index] * count
    return selected


def _binary_split_counts(counts: np.ndarray) -> np.ndarray:
    """Split each count into (index, count) bundles of 1, 2, 4, ... and a remainder, whose subset sums span 0..count."""
    bundles = []
    for index, remaining in enumerate(counts.tolist()):
        size = 1
        while remaining:
            bundles.append((index, min(size, remaining)))
            remaining = remaining - min(size, remaining)
            size = 2 * size
    return np.array(bundles, np.int64).reshape(-1, 2)
