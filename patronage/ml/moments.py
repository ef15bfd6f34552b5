"""Sufficient statistics for linear models (means and covariances), computed in one aggregation."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Moments:
    """Row count, means and scatter matrix (centred sums of products) of non-null columns."""

    n: int
    means: np.ndarray
    scatter: np.ndarray

    @staticmethod
    def aggregate(columns: Sequence[str]) -> Column:
        """Build the aggregate expression whose result is parsed by :meth:`from_row`."""
        pairs = zip(*np.triu_indices(len(columns)))
        means_sql = ", ".join(f"nvl(avg({name}), 0)" for name in columns)
        covariances_sql = ", ".join(
            f"nvl(covar_pop({columns[i]}, {columns[j]}), 0)" for i, j in pairs
        )
        return F.expr(
            f"struct(count(*) n, array({means_sql}) means, array({covariances_sql}) covariances)"
        )

    @classmethod
    def from_row(cls, row: Row) -> "Moments":
        upper = np.zeros((len(row.means), len(row.means)))
        upper[np.triu_indices_from(upper)] = row.covariances
        return cls(row.n, np.array(row.means), row.n * (upper + np.triu(upper, 1).T))

    @classmethod
    def of(cls, df: DataFrame, columns: Sequence[str]) -> "Moments":
        return cls.from_row(df.agg(cls.aggregate(columns)).first()[0])

    @classmethod
    def pooled(cls, groups: Sequence["Moments"]) -> "Moments":
        """Merge per-group moments into the moments of the combined data."""
        n = sum(group.n for group in groups)
        means = sum(group.n * group.means for group in groups) / n
        between_scatter = sum(
            group.n * np.outer(group.means - means, group.means - means)
            for group in groups
        )
        return cls(n, means, sum(group.scatter for group in groups) + between_scatter)
