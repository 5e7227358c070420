"""Seeded random values that are deterministic per row key, regardless of partitioning or retries."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_contains,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)


def random_int(bound: Column, seed: int, *key_cols: Column | str) -> Column:
    """Return a uniformly distributed integer in ``[0, bound)``."""
    return pmod(xxhash64(lit(seed), *key_cols), bound)


def random_fraction(seed: int, *key_cols: Column | str) -> Column:
    """Return a uniformly distributed double in ``[0, 1)``."""
    return random_int(lit(1 << 53), seed, *key_cols) / float(1 << 53)


def random_distinct_ints(
    bound: Column, count: Column, seed: int, *key_cols: Column | str
) -> Column:
    """Sample an array of ``count`` distinct integers below ``bound``, for ``1 <= count <= bound``.

    Uses Floyd's sampling algorithm: one draw per element, with every subset equally likely.
    """

    def append_sample(acc: Column, upper: Column) -> Column:
        draw = random_int(upper + 1, seed, *key_cols, upper)
        return array_append(acc, when(array_contains(acc, draw), upper).otherwise(draw))

    empty_array = array().cast("array<bigint>")
    return aggregate(sequence(bound - count, bound - 1), empty_array, append_sample)
