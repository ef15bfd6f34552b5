"""Pipelines that produce the dashboard files: the full refresh and the daily incremental update."""

import hashlib
import logging
from dataclasses import replace
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame

from patronage import schemas
from patronage.jobs.changes import refresh_customers
from patronage.jobs.enrich import (
    customer_table,
    item_table,
    publish_items,
    rebuild_customers,
)
from patronage.jobs.export import (
    dashboard_export,
    export_audience,
    export_dashboard,
    build_stored_audience,
)
from patronage.jobs.labels import Labelling, update_labels
from patronage.ml.model import load_models
from patronage.ml.segmentations import SEGMENTATIONS
from patronage.operators.churn import ReferenceTime
from patronage.session import run_concurrently
from patronage.sources.scratch import scratch_scope
from patronage.sources.shop import Shop, Warehouse

log = logging.getLogger(__name__)

_INPUTS = (
    schemas.ITEMS,
    schemas.INVENTORY,
    schemas.DISTRIBUTION_CENTERS,
    schemas.ACCOUNTS,
    schemas.ORDERS,
)


def full_refresh(
    shop: Shop,
    model_source: Shop,
    warehouse: Warehouse,
    reference_time: ReferenceTime = "latest_order",
    as_of: datetime | None = None,
) -> list[str]:
    """Enrich items and customers, flag churn, segment and export. Return the stages that ran.

    ``model_source`` is the directory containing the model table. The run ID is derived from the
    inputs, the reference time and the number of completed runs, and each stage records it in the
    metadata of the version it publishes. A restart therefore skips completed stages, while a call
    after a completed run, or with different inputs, runs every stage.
    """
    sources = [(shop, spec) for spec in _INPUTS] + [
        (model_source, schemas.SEGMENT_MODELS)
    ]
    for source, spec in sources:
        spec.check_schema(source.read(spec, as_stored=True))
    saved_models = load_models(
        model_source.read(schemas.SEGMENT_MODELS), list(SEGMENTATIONS)
    )

    items = item_table(warehouse)
    customers = customer_table(warehouse)
    dashboard = dashboard_export(warehouse)
    fingerprints = [source.fingerprint(spec) for source, spec in sources]
    run_key = (
        fingerprints,
        shop.merge_count(warehouse),
        reference_time,
        as_of,
        dashboard.current().number,
    )
    run_id = hashlib.sha256(repr(run_key).encode()).hexdigest()

    stages = {
        "items": (items, partial(publish_items, shop, warehouse)),
        "customers": (customers, partial(rebuild_customers, shop, warehouse, as_of)),
        "labels": (
            customers,
            partial(
                update_labels, customers, Labelling(reference_time, models=saved_models)
            ),
        ),
        "export": (dashboard, partial(export_dashboard, warehouse, shop.orders)),
    }
    executed_stages = []
    for name, (output, run_stage) in stages.items():
        if executed_stages or output.note(f"{name}_run") != run_id:
            log.info("running stage %s", name)
            run_stage(notes={f"{name}_run": run_id})
            executed_stages.append(name)
    return executed_stages


@scratch_scope()
def daily_update(
    shop: Shop,
    model_source: Shop,
    warehouse: Warehouse,
    changes: DataFrame,
    reference_time: ReferenceTime = "latest_order",
) -> None:
    """Propagate item changes to the stored items, customers, labels, dashboard and audience.

    The result matches a :func:`full_refresh` on the merged items, however the changes are batched,
    ordered or replayed. Rerun it to recover from an interruption. No model is fitted.
    """
    saved_models = load_models(
        model_source.read(schemas.SEGMENT_MODELS), list(SEGMENTATIONS)
    )
    labelling = replace(
        Labelling.of(customer_table(warehouse)),
        clock=reference_time,
        models=saved_models,
    )
    refresh_customers(shop, warehouse, changes, labelling)
    run_concurrently(
        warehouse.spark,
        lambda: export_dashboard(warehouse, shop.orders),
        lambda: export_audience(build_stored_audience(shop, warehouse), warehouse),
    )
