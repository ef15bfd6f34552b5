"""Update the label columns of the stored customer table.

The labelling configuration is saved as table metadata so jobs that update customers can reapply it.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, Row

from patronage.ml.model import SegmentModel, load_models
from patronage.ml.segmentations import SEGMENTATIONS
from patronage.operators.churn import (
    DEFAULT_RULE,
    ChurnRule,
    ReferenceTime,
    parse_clock,
    with_churn_status,
)
from patronage.operators.segments import with_segments
from patronage.schemas import SEGMENT_MODELS
from patronage.sources.tables import DataCheck, Table


@dataclass(frozen=True)
class Labelling:
    """Configuration for customer churn and segment labels.

    If the reference time ``clock`` is set, churn is flagged using ``rule``. Each model assigns one
    segment column.
    """

    clock: ReferenceTime | None = None
    rule: ChurnRule = DEFAULT_RULE
    models: Sequence[SegmentModel] = ()

    def __bool__(self) -> bool:
        return bool(self.clock or self.models)

    @classmethod
    def of(cls, customers: Table) -> "Labelling":
        """Load the configuration that produced the table's current labels."""
        config = customers.note("labelling")
        if not config:
            return cls()
        row_factory = Row(*SEGMENT_MODELS.columns)
        models = [
            SegmentModel.from_row(row_factory(*values)) for values in config["models"]
        ]
        return cls(
            config["clock"] and parse_clock(config["clock"]),
            ChurnRule(**config["rule"]),
            models,
        )

    def as_note(self) -> dict:
        model_rows = [model.to_row() for model in self.models]
        reference_time = str(self.clock) if self.clock else None
        return {
            "clock": reference_time,
            "rule": asdict(self.rule),
            "models": model_rows,
        }

    def then(self, overrides: "Labelling") -> "Labelling":
        """Return this configuration merged with ``overrides``, which takes precedence."""
        churn_config = overrides if overrides.clock else self
        models_by_name = {
            model.name: model for model in (*self.models, *overrides.models)
        }
        return Labelling(
            churn_config.clock, churn_config.rule, list(models_by_name.values())
        )

    def apply(self, customers: DataFrame) -> DataFrame:
        flagged = (
            with_churn_status(customers, self.clock, self.rule)
            if self.clock
            else customers
        )
        return with_segments(flagged, self.models)


def update_labels(
    customers: Table,
    labelling: Labelling,
    notes: Mapping | None = None,
    transform: Callable[[DataFrame], DataFrame] = lambda df: df,
    check: DataCheck | None = None,
) -> None:
    """Apply ``transform`` and then ``labelling`` to the customer table in a single write.

    Other labels are preserved. A segment column is added for any model that does not have one yet.
    """
    new_notes = {
        **(notes or {}),
        "labelling": Labelling.of(customers).then(labelling).as_note(),
    }
    segment_columns = [model.segment_column for model in labelling.models]
    customers.update(
        lambda df: labelling.apply(transform(df)), new_notes, segment_columns, check
    )


def update_churn_flags(
    customers: Table,
    reference_time: ReferenceTime = "latest_order",
    rule: ChurnRule = DEFAULT_RULE,
) -> None:
    """Update ``inactive_days`` and ``lifetime_status`` as of ``reference_time``."""
    update_labels(customers, Labelling(reference_time, rule))


def update_segments(
    customers: Table,
    stored_models: DataFrame,
    model_names: Sequence[str] = tuple(SEGMENTATIONS),
) -> None:
    """Update segment columns using the named models from the model table, without retraining."""
    update_labels(customers, Labelling(models=load_models(stored_models, model_names)))
