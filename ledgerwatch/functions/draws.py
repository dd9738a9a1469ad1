"""Deterministic pseudorandom values derived from a seed and a row key.

Unlike ``rand``, the values are stable across repartitioning and task retries.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

SEED = 42


def seeded_hash(key: Column | str, seed: int, salt: str) -> Column:
    """Hash the key to a uniformly distributed 64-bit integer. Different salts give independent values."""
    return F.xxhash64(F.lit(f"{salt}:{seed}"), key)
