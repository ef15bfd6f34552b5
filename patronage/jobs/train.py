"""Train segmentation models and save them to the model table used for scoring."""

from collections.abc import Mapping, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame

from patronage.ml.kmeans import SEED
from patronage.ml.model import (
    ModelError,
    SegmentModel,
    load_models,
    models_to_dataframe,
)
from patronage.ml.segmentations import SegmentationSpec, refine_model
from patronage.operators.cohorts import filter_repeat_buyers
from patronage.operators.segments import with_segments
from patronage.schemas import SEGMENT_MODELS
from patronage.session import map_concurrently
from patronage.sources.shop import Warehouse
from patronage.sources.tables import Table


def model_table(warehouse: Warehouse) -> Table:
    """Return the warehouse table of saved models, with one row per model."""
    return warehouse.table(SEGMENT_MODELS.name)


def score_saved_and_trained(
    customers: DataFrame,
    trained_models: Sequence[SegmentModel],
    saved_models_df: DataFrame,
) -> DataFrame:
    """Score with both the reloaded models and the in-memory ones, renamed ``trained_<name>``."""
    reloaded = load_models(saved_models_df, [model.name for model in trained_models])
    renamed = [replace(model, name=f"trained_{model.name}") for model in trained_models]
    return with_segments(customers, [*reloaded, *renamed])


def save_models(
    buyers: DataFrame, models: Sequence[SegmentModel], table: Table
) -> None:
    """Upsert models by name, leaving other saved models unchanged.

    Fails without publishing if reloading the models from the staged files changes a buyer's label.
    """

    def validate_round_trip(staged_df: DataFrame) -> None:
        label_columns = [
            name
            for model in models
            for name in (model.cluster_column, model.segment_column)
        ]
        labels_match = " AND ".join(
            f"{name} <=> trained_{name}" for name in label_columns
        )
        scored_df = score_saved_and_trained(buyers, models, staged_df)
        (n_changed,) = scored_df.selectExpr(f"count_if(NOT ({labels_match}))").first()
        if n_changed:
            raise ModelError(
                f"saving the models changes the labels of {n_changed} customers"
            )

    table.upsert(
        models_to_dataframe(table.spark, models),
        [SEGMENT_MODELS.key],
        validate_round_trip,
    )


def train_models(
    customers: DataFrame,
    specs: Sequence[SegmentationSpec],
    table: Table,
    seed: int = SEED,
) -> list[SegmentModel]:
    """Fit each segmentation on a stored table's repeat buyers and save the models atomically."""
    buyers = filter_repeat_buyers(customers)
    models = map_concurrently(table.spark, lambda spec: spec.train(buyers, seed), specs)
    save_models(buyers, models, table)
    return models


def refine_models(
    customers: DataFrame, names: Sequence[str], table: Table
) -> list[SegmentModel]:
    """Refine saved models on current buyers. Unlike retraining, this keeps cluster IDs and labels."""
    buyers = filter_repeat_buyers(customers)
    saved_models = load_models(table.read(), names)
    models = map_concurrently(
        table.spark, lambda model: refine_model(buyers, model)[0], saved_models
    )
    save_models(buyers, models, table)
    return models


def rename_clusters(table: Table, name: str, labels: Mapping[int, str]) -> SegmentModel:
    """Apply user-supplied labels to some or all clusters of a saved model."""
    (model,) = load_models(table.read(), [name])
    unknown_clusters = sorted(labels.keys() - range(len(model.centroids)))
    if unknown_clusters:
        raise ModelError(f"model {name!r} has no clusters {unknown_clusters}")
    renamed = replace(model, labels={**model.labels, **labels})
    table.upsert(models_to_dataframe(table.spark, [renamed]), [SEGMENT_MODELS.key])
    return renamed
