"""Deterministic pseudo-random values from a row's key and a seed, independent of partitioning."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import lit, shiftrightunsigned, xxhash64


def row_hash(keys: Sequence[str], seed: int, salt: str) -> Column:
    """Return a uniformly distributed 64-bit hash of the key columns.

    Different salts give independent hashes, even with the same seed. The hash is one-to-one on
    a single bigint key, so distinct ids never collide.
    """
    return xxhash64(lit(f"{salt}:{seed}"), *keys)


def hash_to_unit_interval(hash_col: Column) -> Column:
    """Map a row hash to a double in [0, 1)."""
    return shiftrightunsigned(hash_col, 11) / float(2**53)
