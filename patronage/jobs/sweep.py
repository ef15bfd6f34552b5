"""Save every fit from a sweep over cluster counts, and promote the one an analyst selects."""

from collections.abc import Sequence
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage.jobs.train import model_table
from patronage.ml import kernels
from patronage.ml.cloud import point_cloud
from patronage.ml.kmeans import SEED
from patronage.ml.model import (
    ModelError,
    SegmentModel,
    load_models,
    models_to_dataframe,
)
from patronage.ml.segmentations import SegmentationSpec
from patronage.ml.sweeps import fit_each_count
from patronage.operators.cohorts import filter_repeat_buyers
from patronage.schemas import SEGMENT_MODELS
from patronage.sources.scratch import create_small_df
from patronage.sources.shop import Warehouse
from patronage.sources.tables import Table

CLUSTER_COUNTS = range(2, 21)

_FITS_SCHEMA = f"{SEGMENT_MODELS.ddl}, n_clusters int, inertia double"


def sweep_table(warehouse: Warehouse, name: str) -> Table:
    """Return the table of a model's latest sweep: model rows plus ``n_clusters`` and ``inertia``."""
    return warehouse.table("swept_models").companion(name)


def _assignments_table(fits_table: Table) -> Table:
    """Return the table of buyer features and cluster assignments recorded by the sweep.

    ``clusters`` has one entry per fit, ordered by cluster count.
    """
    return fits_table.companion("members")


def load_saved_fits(
    warehouse: Warehouse, name: str
) -> dict[int, tuple[SegmentModel, float]]:
    """Load each saved model and its inertia, keyed by cluster count in ascending order."""
    rows = sorted(
        sweep_table(warehouse, name).read().collect(), key=lambda row: row.n_clusters
    )
    return {row.n_clusters: (SegmentModel.from_row(row), row.inertia) for row in rows}


def save_sweep(
    customers: DataFrame,
    spec: SegmentationSpec,
    warehouse: Warehouse,
    cluster_counts: Sequence[int] = CLUSTER_COUNTS,
    seed: int = SEED,
) -> Table:
    """Fit the segmentation for each cluster count and overwrite its saved sweep."""
    buyers = filter_repeat_buyers(customers)
    table = sweep_table(warehouse, spec.name)
    space = spec.fit_space(buyers)
    training_df = buyers.dropna(subset=spec.features)
    with point_cloud(training_df, space.coordinates()) as points:
        fits = fit_each_count(points, sorted(set(cluster_counts)), seed)

    rows, metadata = [], {}
    for fit in fits:
        labels = spec.name_clusters(space.to_original(fit.centroids))
        model = SegmentModel(spec.name, space, fit.centroids.tolist(), labels)
        rows.append((*model.to_row(), len(fit.centroids), fit.inertia))
    if fits:
        features_df = training_df.select("id", *spec.features)
        coordinates = [
            column.alias(f"_x{i}") for i, column in enumerate(space.coordinates())
        ]
        assignments_df = features_df.select(*coordinates, "*").mapInArrow(
            partial(kernels.with_nearest, [fit.centroids for fit in fits]),
            f"{features_df.schema.toDDL()}, clusters array<int>",
        )
        metadata["members_version"] = (
            _assignments_table(table).replace(assignments_df).number
        )
    table.replace(
        create_small_df(warehouse.spark, rows, _FITS_SCHEMA).coalesce(1), notes=metadata
    )
    return table


def promote(warehouse: Warehouse, name: str, n_clusters: int) -> SegmentModel | None:
    """Publish a saved fit as the scoring model, or return None if there is no such fit.

    Nothing is refitted. Fails without publishing unless the model, reloaded from the staged files,
    reproduces the sweep's cluster assignment for every buyer.
    """
    fits = load_saved_fits(warehouse, name)
    table = sweep_table(warehouse, name)
    if n_clusters not in fits:
        return None
    assignments_df = _assignments_table(table).read(table.note("members_version"))
    expected_cluster = F.col("clusters")[list(fits).index(n_clusters)]

    def validate_assignments(staged_df: DataFrame) -> None:
        (reloaded,) = load_models(staged_df, [name])
        is_unchanged = expected_cluster.eqNullSafe(F.col(reloaded.cluster_column))
        reassigned_df = reloaded.assign(assignments_df).filter(~is_unchanged)
        if count := reassigned_df.count():
            raise ModelError(
                f"the saved {name!r} fit moves {count} customers to other clusters"
            )

    model, _ = fits[n_clusters]
    model_df = models_to_dataframe(warehouse.spark, [model])
    model_table(warehouse).upsert(model_df, [SEGMENT_MODELS.key], validate_assignments)
    return model


def score_saved_fits(
    customers: DataFrame, warehouse: Warehouse, name: str
) -> DataFrame:
    """Compute the repeat buyer count and inertia per saved fit and cluster in a single pass."""
    fits, rows = load_saved_fits(warehouse, name), []
    if fits:
        models = [model for model, _ in fits.values()]
        buyers = filter_repeat_buyers(customers).dropna(subset=models[0].features)
        compute_totals = partial(
            kernels.cluster_totals, [np.array(model.centroids) for model in models]
        )
        with point_cloud(buyers, models[0].space.coordinates()) as points:
            totals = iter(points.total(compute_totals, points.dimension + 2).tolist())
        rows = [
            (
                name,
                n_clusters,
                cluster,
                centroid,
                int(size),
                inertia,
                sweep_inertia,
                model.labels[cluster],
            )
            for n_clusters, (model, sweep_inertia) in fits.items()
            for cluster, (centroid, (size, inertia, *_)) in enumerate(
                zip(model.centroids, totals)
            )
        ]
    return create_small_df(
        warehouse.spark,
        rows,
        "model_name string, n_clusters int, cluster int, centroid array<double>,"
        " n_customers bigint, inertia double, swept_inertia double, segment string",
    )
