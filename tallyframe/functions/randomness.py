"""Deterministic pseudorandom numbers derived from a seed and a row key.

Unlike `rand()`, these values do not depend on partitioning or row order, so they are reproducible across
reruns, repartitioning and task retries. `purpose` salts the hash so draws that share a seed are independent.
"""

import math
import random
from itertools import accumulate

from pyspark.sql import Column
from pyspark.sql.functions import lit, shiftrightunsigned, when, xxhash64

from tallyframe.functions.columns import ColumnOrName, as_column

_FRACTION_BITS = 53
# P(X <= k) for X ~ Poisson(1). The remaining tail probability is negligible at double precision.
_POISSON_CDF = tuple(accumulate(math.exp(-1) / math.factorial(k) for k in range(18)))


def random_key(seed: int, purpose: str, *keys: ColumnOrName) -> Column:
    """Return a hash uniformly distributed over the bigint range. Sort by it to randomize row order."""
    return xxhash64(xxhash64(lit(f"{seed}:{purpose}")), *keys)


def uniform(seed: int, purpose: str, *keys: ColumnOrName) -> Column:
    """Return a double uniformly distributed over [0, 1)."""
    return (
        shiftrightunsigned(random_key(seed, purpose, *keys), 64 - _FRACTION_BITS)
        / 2.0**_FRACTION_BITS
    )


def bootstrap_count(uniform_value: ColumnOrName) -> Column:
    """Convert a uniform value to a Poisson(1) count: the number of times a row appears in a bootstrap resample."""
    uniform_value = as_column(uniform_value)
    count = when(uniform_value < _POISSON_CDF[0], 0)
    for k, cumulative_prob in enumerate(_POISSON_CDF[1:], 1):
        count = count.when(uniform_value < cumulative_prob, k)
    return count.otherwise(len(_POISSON_CDF))


def draw_uniform_scalar(seed: int, purpose: str) -> float:
    """Draw a single value in [0, 1) for a sampling design, such as the start offset of a systematic sample."""
    return random.Random(f"{seed}:{purpose}").random()
