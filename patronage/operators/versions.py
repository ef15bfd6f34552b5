"""Deduplication of row versions, to handle late-arriving and redelivered records safely."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class DeduplicationRule:
    """A rule that keeps the row with the highest ``rank`` (a SQL expression) for each ``key``."""

    key: tuple[str, ...]
    rank: str

    def winners(self, versions: DataFrame) -> DataFrame:
        """Return the highest-ranked row per key, using partial aggregation before the shuffle."""
        value_columns = ", ".join(
            name for name in versions.columns if name not in self.key
        )
        top_ranked = F.expr(f"max_by(struct({value_columns}), {self.rank}) AS _best")
        deduplicated = versions.groupBy(*self.key).agg(top_ranked)
        return deduplicated.select(*self.key, "_best.*").select(*versions.columns)

    def improvements(
        self, incoming: DataFrame, existing: DataFrame, recall: Sequence[str] = ()
    ) -> DataFrame:
        """Return the rows to upsert: those with a new key or a higher rank than the existing row.

        ``incoming`` must already be deduplicated. The existing row's ``recall`` columns are added
        as ``previous_<name>``.

        The existing table is first semi-joined to the incoming keys. For a small batch this is a
        broadcast join, so only the table's key and rank columns are scanned and it is not shuffled.
        """
        join_keys = list(self.key)
        matched = existing.join(incoming.select(*join_keys), join_keys, "left_semi")
        previous_columns = [f"{name} AS previous_{name}" for name in recall]
        return (
            incoming.join(
                matched.selectExpr(
                    *join_keys, *previous_columns, f"{self.rank} AS _rival"
                ),
                join_keys,
                "left",
            )
            .filter(f"_rival IS NULL OR {self.rank} > _rival")
            .select(*incoming.columns, *[f"previous_{name}" for name in recall])
        )


# Keep the latest change per item. Nulls rank lowest, so any change supersedes an unchanged row.
LATEST_CHANGE = DeduplicationRule(("id",), "struct(changed_at, change_id)")
