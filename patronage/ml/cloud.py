"""A distributed set of points, cached for iterative clustering."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from patronage.functions import ColumnOrName
from patronage.functions.sampling import uniform, weighted_sample_key
from patronage.ml import kernels
from patronage.ml.kernels import Block
from patronage.operators.sizing import choose_task_count
from patronage.sources.scratch import materialized

# Keep tasks large enough to amortise startup overhead and small enough to retry quickly.
MIN_POINTS_PER_TASK = 2_000
MAX_TASK_POINTS = 2_000_000

# Maximum partial sums collected to the driver. Above this, executors pre-aggregate them.
MAX_PARTIAL_SUMS = 32


@dataclass(frozen=True)
class PointCloud:
    """Deduplicated points with ``coordinates``, a ``weight`` (row count) and ``labels``."""

    rows: DataFrame
    coordinates: list[str]
    labels: list[str]
    n_points: int
    n_rows: int
    n_partitions: int

    @property
    def dimension(self) -> int:
        return len(self.coordinates)

    def total(self, kernel: Callable[[Block], np.ndarray], n_cols: int) -> np.ndarray:
        """Sum ``kernel`` over all points in one pass, as a matrix with ``n_cols`` columns."""
        map_fn = partial(kernels.sum_blocks, kernel, self.dimension)
        sums_df = self.rows.mapInArrow(map_fn, "total binary")
        if self.n_partitions > MAX_PARTIAL_SUMS:
            sums_df = sums_df.repartition(MAX_PARTIAL_SUMS).mapInArrow(
                kernels.sum_totals, sums_df.schema
            )
        return sum(np.frombuffer(row.total) for row in sums_df.collect()).reshape(
            -1, n_cols
        )

    def draw(
        self, size: int, seed: int, away_from: np.ndarray | None = None
    ) -> np.ndarray:
        """Sample up to ``size`` points without replacement, in proportion to their weight.

        If ``away_from`` is given, each weight is multiplied by the squared distance to the
        nearest of those points.
        """
        df, sampling_weight = self.rows, F.col("weight")
        if away_from is not None:
            schema = StructType([*df.schema, StructField("gap", DoubleType())])
            map_fn = partial(kernels.with_gaps, away_from, self.dimension)
            df = df.mapInArrow(map_fn, schema).filter("gap > 0")
            sampling_weight = F.expr("weight * gap")
        sample_df = df.orderBy(
            weighted_sample_key(sampling_weight, seed, *self.coordinates)
        ).limit(size)
        return np.array(sample_df.select(*self.coordinates).collect()).reshape(
            -1, self.dimension
        )

    def probes(
        self,
        label: Callable[[Block], np.ndarray],
        sampling_rates: Sequence[np.ndarray],
        seed: int,
    ) -> Block:
        """Collect a weighted stratified sample, with ``sampling_rates`` as per-cluster minimums."""
        map_fn = partial(kernels.drawn_probes, label, sampling_rates, self.dimension)
        with_random_df = self.rows.withColumn("lot", uniform(seed, *self.coordinates))
        return Block.of(
            with_random_df.mapInArrow(map_fn, self.rows.schema).toArrow(),
            self.dimension,
        )


@contextmanager
def point_cloud(
    df: DataFrame,
    coordinates: Sequence[ColumnOrName],
    labels: Sequence[ColumnOrName] = (),
    weight: ColumnOrName | None = None,
) -> Iterator[PointCloud]:
    """Yield a point cloud of the rows without nulls, cached until the ``with`` block exits.

    Duplicate rows are aggregated into one weighted point. This is lossless and reduces the data
    by orders of magnitude for integer features such as order counts.
    """
    coord_cols = [f"x{i}" for i in range(len(coordinates))]
    label_cols = [f"label{i}" for i in range(len(labels))]
    distinct_df = (
        df.select(*coordinates, *labels, F.lit(1) if weight is None else weight)
        .toDF(*coord_cols, *label_cols, "weight")
        .dropna()
        .groupBy(*coord_cols, *label_cols)
        .agg(F.expr("double(sum(weight)) AS weight"))
        .select(*coord_cols, "weight", *label_cols)
    )
    with materialized(distinct_df) as points_df:
        n_points, n_rows = points_df.selectExpr(
            "count(*)", "bigint(nvl(sum(weight), 0))"
        ).first()
        n_partitions = choose_task_count(
            df.sparkSession, n_points, MIN_POINTS_PER_TASK, MAX_TASK_POINTS
        )
        # Sort so that a partition recomputed after executor loss produces identical sums.
        cached_df = (
            points_df.repartition(n_partitions, *coord_cols)
            .sortWithinPartitions(*coord_cols)
            .persist()
        )
        try:
            yield PointCloud(
                cached_df, coord_cols, label_cols, n_points, n_rows, n_partitions
            )
        finally:
            cached_df.unpersist()
