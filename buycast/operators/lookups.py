"""Skew-resistant joins against lookup tables of any size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    explode,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from buycast.operators.frames import estimate_size_bytes, unique_column_name

MAX_LOOKUP_BYTES = 16 * 2**20

# Number of salt buckets per hot key. A key is hot if it has more than 1 / _SALTS of the rows.
_SALTS = 500


def join_lookup(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str],
    how: str = "left",
) -> DataFrame:
    """Join ``rows`` to ``lookup_df`` without concentrating a hot key in a single task.

    A small lookup table is broadcast. Otherwise, rows with hot keys are salted by hashing their
    ``spread_by`` columns, and only those keys' lookup rows are replicated. Both sides are
    read more than once, so an expensive lookup should be checkpointed first.
    """
    if estimate_size_bytes(lookup_df) <= MAX_LOOKUP_BYTES:
        return rows.join(broadcast(lookup_df), list(keys), how)

    key_hash = xxhash64(*keys)
    hot_key_hashes = (
        rows.select(key_hash.alias("key")).freqItems(["key"], 1 / _SALTS).first()[0]
    )
    n_salts = when(key_hash.isin(hot_key_hashes), _SALTS).otherwise(1)
    salt_col = unique_column_name("salt", rows, lookup_df)
    salted_df = rows.withColumn(salt_col, pmod(F.hash(*spread_by), n_salts))
    replicated_df = lookup_df.withColumn(
        salt_col, explode(sequence(lit(0), n_salts - 1))
    )
    return salted_df.join(replicated_df, [*keys, salt_col], how).drop(salt_col)
