"""Prune scans of a large table to the key ranges that a small batch references.

The batch's keys are summarized as a few ranges and pushed down to the scan as a predicate. Parquet
then skips the files and pages outside those ranges, which is most of a table sorted by key.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_RANGES = 32


def compute_key_ranges(batch: DataFrame, column: str) -> list[tuple[int, int]]:
    """Return at most ``MAX_RANGES`` inclusive ranges that cover all values of an integer column."""
    keys = batch.selectExpr(f"bigint({column}) AS key").dropna()
    low, high = keys.selectExpr("min(key)", "max(key)").first()
    if low == high:
        return [] if low is None else [(low, high)]
    bucket = f"least(floor((double(key) - {low}D) / {high - low}D * {MAX_RANGES}), {MAX_RANGES - 1})"
    bucket_bounds = (
        keys.groupBy(F.expr(bucket)).agg(F.min("key"), F.max("key")).collect()
    )
    return sorted((min_key, max_key) for _, min_key, max_key in bucket_bounds)


def build_range_predicate(
    column: str, ranges: list[tuple[int, int]], until: str | None = None
) -> str:
    """Build SQL to test if ``column``, or the interval from it to ``until``, overlaps any range."""
    predicates = [
        f"{column} <= {high}L AND {until or column} >= {low}L" for low, high in ranges
    ]
    return " OR ".join(predicates) or "false"


def build_pruning_predicate(batch: DataFrame, column: str) -> str:
    """Build a SQL range predicate on ``column`` that covers all of its values in the batch."""
    return build_range_predicate(column, compute_key_ranges(batch, column))


def filter_by_batch_keys(
    df: DataFrame, key: str, batch: DataFrame, column: str
) -> DataFrame:
    """Keep rows whose ``key`` is in the batch. A small batch avoids a full scan and shuffle."""
    keys = batch.selectExpr(f"{column} AS {key}")
    return df.filter(build_pruning_predicate(keys, key)).join(
        keys.distinct(), key, "left_semi"
    )
