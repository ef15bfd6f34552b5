"""Segmentation model serialisation and scoring with native column expressions."""

import json
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from patronage.functions import double_literal, quoted
from patronage.functions.cleaning import map_values
from patronage.ml.space import FeatureSpace
from patronage.schemas import SEGMENT_MODELS
from patronage.sources.scratch import create_small_df


class ModelError(ValueError):
    """Raised when a model is missing or malformed."""


@dataclass(frozen=True)
class SegmentModel:
    """Centroids in a feature space. ``labels`` maps cluster IDs (centroid indices) to names."""

    name: str
    space: FeatureSpace
    centroids: list[list[float]]
    labels: dict[int, str]

    @property
    def features(self) -> list[str]:
        return self.space.features

    @property
    def cluster_column(self) -> str:
        return f"{self.name}_cluster"

    @property
    def segment_column(self) -> str:
        return f"{self.name}_segment"

    @property
    def distance_column(self) -> str:
        return f"{self.name}_distance"

    def original_centroids(self) -> list[list[float]]:
        """Return the centroids in original feature units, inverting projection and scaling."""
        return self.space.to_original(self.centroids)

    def assign(self, customers_df: DataFrame, where: str = "true") -> DataFrame:
        """Add columns for the nearest cluster and the squared distance to it, without a shuffle.

        Ties go to the lowest cluster ID. Both columns are null for rows that do not satisfy
        ``where`` or have a null feature.
        """
        missing_features = [
            name for name in self.features if name not in customers_df.columns
        ]
        if missing_features:
            raise ModelError(
                f"model {self.name!r} needs unknown features {missing_features}"
            )
        # Rows with nulls are masked below. Avoiding null checks keeps generated code much smaller.
        coord_cols = {
            f"_x{i}": F.coalesce(coord, F.lit(0.0))
            for i, coord in enumerate(self.space.coordinates())
        }
        distances_sql = ", ".join(
            " + ".join(
                f"pow({coord} - {double_literal(value)}, 2)"
                for coord, value in zip(coord_cols, centroid)
            )
            for centroid in self.centroids
        )
        not_null_sql = " AND ".join(
            f"{quoted(name)} IS NOT NULL" for name in self.features
        )
        min_distance_sql = "array_min(_distances)"
        return (
            customers_df.withColumns(coord_cols)
            .withColumn(
                "_distances",
                F.expr(
                    f"IF(({where}) AND {not_null_sql}, array({distances_sql}), NULL)"
                ),
            )
            .withColumns(
                {
                    self.distance_column: F.expr(min_distance_sql),
                    self.cluster_column: F.expr(
                        f"int(array_position(_distances, {min_distance_sql})) - 1"
                    ),
                }
            )
            .drop(*coord_cols, "_distances")
        )

    def score(self, customers_df: DataFrame, where: str = "true") -> DataFrame:
        """Run :meth:`assign` and add the segment name, which is null for unlabelled clusters."""
        segment = map_values(self.cluster_column, self.labels)
        return self.assign(customers_df, where).withColumn(self.segment_column, segment)

    def to_row(self) -> tuple:
        """Serialise the model to a row of the model table."""
        space = self.space
        label_map = {
            str(cluster): name for cluster, name in sorted(self.labels.items())
        }
        params = (space.center, space.spread, space.origin, space.axes, self.centroids)
        return (self.name, space.features, *params, json.dumps(label_map))

    @classmethod
    def from_row(cls, row: Row) -> "SegmentModel":
        """Deserialise a row of the model table, raising :class:`ModelError` if it is invalid."""
        try:
            _validate_model_parameters(row)
            labels = parse_label_map(row.label_map)
        except (TypeError, ValueError) as error:
            raise ModelError(
                f"model {row.model_name!r} is ill-formed: {error}"
            ) from error
        space = FeatureSpace(row.features, row.center, row.spread, row.origin, row.axes)
        return cls(row.model_name, space, row.centroids, labels)


def parse_label_map(text: str) -> dict[int, str]:
    """Parse a JSON object such as ``{"0": "Regular"}`` into segment names keyed by cluster ID."""
    label_map = json.loads(text)
    if not isinstance(label_map, dict) or not all(
        isinstance(name, str) for name in label_map.values()
    ):
        raise ModelError("a name map must be a JSON object whose values are text")
    return {int(cluster): name for cluster, name in label_map.items()}


def _validate_model_parameters(row: Row) -> None:
    expected_shapes = dict.fromkeys(
        ("center", "spread", "origin"), (len(row.features),)
    ) | {
        "axes": (len(row.axes), len(row.features)),
        "centroids": (len(row.centroids), len(row.axes)),
    }
    for field, shape in expected_shapes.items():
        values = np.array(row[field], dtype=float)
        if values.shape != shape or not values.size or not np.isfinite(values).all():
            raise ValueError(f"{field} must hold finite numbers in the shape {shape}")
    if min(row.spread) <= 0:
        raise ValueError("spread must be positive")
    if not all(any(axis) for axis in row.axes):
        raise ValueError("an axis must not be all zero")


def models_to_dataframe(
    spark: SparkSession, models: Sequence[SegmentModel]
) -> DataFrame:
    """Convert models to a DataFrame with the model table schema, storing label maps as JSON."""
    return create_small_df(
        spark, [model.to_row() for model in models], SEGMENT_MODELS.ddl
    ).coalesce(1)


def load_models(models_df: DataFrame, names: Sequence[str]) -> list[SegmentModel]:
    """Load the named models from the model table, in the order requested."""
    rows = models_df.filter(F.col("model_name").isin(*names)).take(len(names) + 1)
    found_names = sorted(row.model_name for row in rows)
    if found_names != sorted(names):
        raise ModelError(
            f"expected one model each of {sorted(names)} but found {found_names}"
        )
    rows_by_name = {row.model_name: row for row in rows}
    return [SegmentModel.from_row(rows_by_name[name]) for name in names]
