"""Deterministic sampling. Avoids ``rand``, which depends on partitioning and changes on retries."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from patronage.functions import quoted


def uniform(seed: int, *key_columns: str) -> Column:
    """Return a uniform value strictly between 0 and 1 by hashing the seed and key columns."""
    hash_expr = f"shiftrightunsigned(xxhash64({seed}L, {', '.join(map(quoted, key_columns))}), 12)"
    return F.expr(f"({hash_expr} + 0.5D) / {2**52}")


def weighted_sample_key(weight: Column, seed: int, *key_columns: str) -> Column:
    """Return a sort key whose lowest values select a weighted sample without replacement."""
    return -F.log(uniform(seed, *key_columns)) / weight
