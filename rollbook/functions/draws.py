"""Deterministic pseudo-random values generated by hashing a row's key.

Unlike ``rand()``, they do not depend on row order or partitioning, so reruns and task retries
produce the same values.
"""

import math
from itertools import accumulate

# Poisson(1) CDF at 0, 1, 2, ... The truncated tail has probability below 1e-12.
_POISSON_CDF = list(
    accumulate(math.exp(-1) / math.factorial(count) for count in range(15))
)


def seeded_hash(seed: int, *keys: str) -> str:
    """Hash the seed and keys to a uniformly distributed bigint."""
    return f"xxhash64({seed:d}L, {', '.join(keys)})"


def uniform_int(num_buckets: int, hash_expr: str) -> str:
    """Map a hash to a uniform integer from 0 to ``num_buckets - 1``."""
    return f"int(pmod({hash_expr}, {num_buckets:d}))"


def poisson_count(hash_column: str) -> str:
    """Map a hash column to Poisson(1) counts: the number of times each row appears in a bootstrap sample."""
    thresholds = [int(probability * 2**64) - 2**63 for probability in _POISSON_CDF]
    cases = " ".join(
        f"WHEN {hash_column} < {threshold}L THEN {count}"
        for count, threshold in enumerate(thresholds)
    )
    return f"CASE {cases} ELSE {len(thresholds)} END"
