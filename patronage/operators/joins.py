"""Skew-aware joins for tables dominated by a hot key, such as the guest account."""

import math
from collections import defaultdict
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage.functions import quoted
from patronage.operators.sizing import (
    can_broadcast,
    get_shuffle_partitions,
    get_source_bytes,
)
from patronage.sources.scratch import materialize

# A key is hot if it would fill half a partition by itself, or accounts for this share of the rows.
HOT_KEY_SHARE = 0.005
MAX_HOT_KEYS = 200_000

# Hot key detection samples about this many bytes per potential hot key, with the sample fraction
# clamped to these bounds. Sampling affects a join's partition balance, never its result.
SAMPLE_BYTES_PER_KEY = 20_000
MIN_SAMPLE_FRACTION = 1e-5
MAX_SAMPLE_FRACTION = 0.05

# Use more salt buckets than shuffle partitions so that hashing distributes hot keys evenly.
SALT_BUCKETS_PER_PARTITION = 8

MAX_BROADCAST_ROWS = 100_000


def join_null_safe(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner or left join on same-named columns using null-safe equality."""
    renames = {name: f"_right_{name}" for name in on}
    condition = " AND ".join(
        f"{quoted(old)} <=> {quoted(new)}" for old, new in renames.items()
    )
    joined = left.join(right.withColumnsRenamed(renames), F.expr(condition), how)
    return joined.drop(*renames.values())


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Collect a narrow ``df`` and add a broadcast hint if it is small, else return it unchanged."""
    head = df.limit(max_rows + 1).toArrow()
    if head.num_rows > max_rows:
        return df
    return F.broadcast(df.sparkSession.createDataFrame(head, df.schema))


def detect_hot_keys(df: DataFrame, on: Sequence[str]) -> dict[int, float]:
    """Map each hot key's ``xxhash64`` to its estimated share of the rows.

    The hot key threshold decreases as the number of shuffle partitions grows.
    """
    max_keys = min(
        max(round(1 / HOT_KEY_SHARE), 2 * get_shuffle_partitions(df.sparkSession)),
        MAX_HOT_KEYS,
    )
    target_fraction = max_keys * SAMPLE_BYTES_PER_KEY / max(get_source_bytes(df), 1)
    fraction = min(max(target_fraction, MIN_SAMPLE_FRACTION), MAX_SAMPLE_FRACTION)
    sampled_keys = (
        df.select(*on).sample(fraction, seed=0).select(F.xxhash64(*on).alias("key"))
    )
    top_k_expr = f"approx_top_k(key, {max_keys}, {max(10_000, 5 * max_keys)})"
    total, top_keys = sampled_keys.selectExpr("count(*)", top_k_expr).first()
    return {
        key: count / total
        for key, count in top_keys
        if count > max(1, total / max_keys)
    }


def build_hot_key_predicate(df: DataFrame, key: str) -> str:
    """Build a never-null SQL predicate that matches ``key`` against :func:`detect_hot_keys`."""
    hashes = ", ".join(f"{key_hash}L" for key_hash in detect_hot_keys(df, [key]))
    return f"xxhash64({quoted(key)}) IN ({hashes})" if hashes else "false"


def _salt_bucket_count_sql(
    key_hash: str, shares: Mapping[int, float], total_buckets: int
) -> str:
    """Build SQL for a key's salt bucket count. Powers of two limit the number of set lookups."""
    keys_by_count = defaultdict(list)
    for key, share in shares.items():
        keys_by_count[1 << (math.ceil(share * total_buckets) - 1).bit_length()].append(
            f"{key}L"
        )
    cases = [
        f"WHEN {key_hash} IN ({', '.join(keys)}) THEN {n}"
        for n, keys in keys_by_count.items()
    ]
    return f"CASE {' '.join(cases)} ELSE 1 END"


def join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    spread_by: str = "id",
    inspect: DataFrame | None = None,
) -> DataFrame:
    """Join ``df`` to a ``lookup`` with one row per key, using an inner, left, semi or anti join.

    The lookup is broadcast if its sources are known to be small. Otherwise each hot key is salted
    in proportion to its share of the rows, and only those keys' lookup rows are replicated.
    Adaptive query execution alone is not enough: it does not split a skewed join when one side is
    an aggregate or when the next step reuses the join's partitioning.

    ``spread_by`` is a column that varies within a key. The salt is a hash of it, so partitioning
    is deterministic across task retries. ``inspect`` is a table with the same hot keys as ``df``
    that is cheaper to scan.
    """
    on = [on] if isinstance(on, str) else list(on)
    if can_broadcast(lookup):
        return df.join(F.broadcast(lookup), on, how)
    hot_key_shares = detect_hot_keys(df if inspect is None else inspect, on)
    if not hot_key_shares:
        return df.join(lookup, on, how)

    total_buckets = SALT_BUCKETS_PER_PARTITION * get_shuffle_partitions(df.sparkSession)
    types = dict(df.dtypes)
    join_key = ", ".join(f"CAST({quoted(name)} AS {types[name]})" for name in on)
    n_buckets = _salt_bucket_count_sql(
        f"xxhash64({join_key})", hot_key_shares, total_buckets
    )
    salted = df.withColumn(
        "_salt", F.expr(f"pmod(hash({quoted(spread_by)}), {n_buckets})")
    )
    replicated = lookup.withColumn(
        "_salt", F.expr(f"explode(sequence(0, {n_buckets} - 1))")
    )
    return salted.join(replicated, [*on, "_salt"], how).drop("_salt")


class SizeSplit(NamedTuple):
    """The rows of small groups, the rows of large groups, and the keys of the large groups."""

    small: DataFrame
    large: DataFrame
    large_keys: DataFrame


def split_by_group_size(
    df: DataFrame, key: str, max_rows: int, spread_by: str
) -> SizeSplit:
    """Split off groups larger than ``max_rows`` so that the others can be collected in full.

    ``df`` is scanned once eagerly, and once more for each side of the split.
    """
    sizes = df.groupBy(key).count()
    large_keys = materialize(sizes.filter(F.col("count") > max_rows).select(key))
    return SizeSplit(
        join_lookup(df, large_keys, key, "left_anti", spread_by),
        join_lookup(df, large_keys, key, "left_semi", spread_by),
        large_keys,
    )
