"""Deterministic pseudorandom numbers derived by hashing row keys.

Unlike ``rand()``, the values are stable across repartitioning, input reordering and task retries.
``purpose`` salts the hash so that uses of one seed, such as sampling and splitting, are independent.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MANTISSA_BITS = 53


def random_long(seed: int, purpose: str, *keys: Column | str) -> Column:
    """Return a deterministic pseudorandom 64-bit integer for the given key columns."""
    return F.xxhash64(F.lit(f"{purpose}:{seed}"), *keys)


def random_fraction(seed: int, purpose: str, *keys: Column | str) -> Column:
    """Return a deterministic pseudorandom number uniformly distributed on [0, 1)."""
    bits = F.shiftrightunsigned(random_long(seed, purpose, *keys), 64 - _MANTISSA_BITS)
    return bits / float(1 << _MANTISSA_BITS)


def random_choice(
    num_choices: int, seed: int, purpose: str, *keys: Column | str
) -> Column:
    """Return a deterministic pseudorandom integer in [0, ``num_choices``)."""
    return F.pmod(random_long(seed, purpose, *keys), F.lit(num_choices)).cast("int")
