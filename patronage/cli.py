"""Command-line interface. Run ``python -m patronage``, or ``spark-submit`` with ``__main__.py``."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from patronage.jobs import changes, enrich, export, labels, load, refresh, sweep, train
from patronage.ml.kmeans import SEED
from patronage.ml.model import ModelError, parse_label_map
from patronage.ml.segmentations import SEGMENTATIONS
from patronage.operators.churn import DEFAULT_RULE, ChurnRule, parse_clock
from patronage.operators.profiling import find_duplicate_rows
from patronage.plans.catalog import QUERIES
from patronage.schemas import (
    BASE_TABLES,
    CSV_RECORDS,
    CUSTOMERS,
    ITEM_CHANGES,
    SEGMENT_MODELS,
    DataQualityError,
)
from patronage.session import get_session
from patronage.sources.csv_blocks import TASK_BYTES
from patronage.sources.database import Database
from patronage.sources.files import Location
from patronage.sources.shop import Shop, Warehouse
from patronage.streaming.feeds import FEEDS

Arguments = argparse.Namespace
Command = Callable[[SparkSession, Arguments], None]

_BASE_TABLES = {spec.name: spec for spec in BASE_TABLES}

_OPTIONS = {
    "--data": {"required": True, "help": "folder of the shop's tables"},
    "--warehouse": {"required": True, "help": "folder of the published tables"},
    "--models": {"required": True, "help": "folder that holds the model table"},
    "--files": {"required": True, "help": "folder with a CSV file or folder per table"},
    "--task-bytes": {
        "type": int,
        "default": TASK_BYTES,
        "help": "bytes of CSV that a task reads",
    },
    "--as-of": {
        "type": datetime.fromisoformat,
        "help": "count absences to this time, not to now",
    },
    "--clock": {
        "type": parse_clock,
        "default": "latest_order",
        "help": "or now, or a time",
    },
    "--sigmas": {
        "type": float,
        "default": DEFAULT_RULE.sigmas,
        "help": "deviations allowed",
    },
    "--limit": {
        "type": int,
        "default": DEFAULT_RULE.global_limit,
        "help": "days allowed anyone",
    },
    "--names": {
        "nargs": "+",
        "default": list(SEGMENTATIONS),
        "help": "the models to use",
    },
    "--clusters": {
        "type": int,
        "help": "number of clusters, if not each model's usual one",
    },
    "--seed": {"type": int, "default": SEED, "help": "seed of the starting centroids"},
    "--table": {"default": CUSTOMERS.name, "help": "name of the database table"},
    "--interval": {"help": "keep running at this interval, such as '1 minute'"},
    "--output": {
        "help": "write the result to this new Parquet folder instead of showing it"
    },
    "base_table": {"choices": _BASE_TABLES},
    "file": {"help": "a CSV file of any size"},
    "column": {"help": "name of a column"},
    "n_clusters": {"type": int, "help": "number of clusters of the saved fit"},
    "feed": {"choices": FEEDS},
    "query": {
        "choices": QUERIES,
        "metavar": "QUERY",
        "help": "a name that 'list' shows",
    },
    "model": {"help": "name of the model"},
    "name_map": {"help": 'file with a JSON object such as {"0": "Regular"}'},
    "statement": {"help": "SQL text"},
}

_COMMANDS: dict[str, tuple[Command, Sequence[str]]] = {}


def _command(name: str, *options: str) -> Callable[[Command], Command]:
    def register(handler: Command) -> Command:
        _COMMANDS[name] = (handler, options)
        return handler

    return register


def _write_or_show(df: DataFrame, output_path: str | None) -> None:
    if output_path:
        df.write.parquet(output_path)
    else:
        df.show(50, truncate=40)


@_command("load-files", "--files", "--warehouse", "--task-bytes")
def _load_files(spark: SparkSession, args: Arguments) -> None:
    """Load CSV files into the base tables, failing on any bad record."""
    load.load_files(args.files, Warehouse(spark, args.warehouse), args.task_bytes)


@_command("load-file", "base_table", "file", "--warehouse", "--task-bytes")
def _load_file(spark: SparkSession, args: Arguments) -> None:
    """Load one CSV file into one base table, failing on any bad record."""
    warehouse = Warehouse(spark, args.warehouse)
    load.load_file(args.file, _BASE_TABLES[args.base_table], warehouse, args.task_bytes)


@_command("load-records", "--data", "--warehouse")
def _load_records(spark: SparkSession, args: Arguments) -> None:
    """Load raw CSV records into the base tables, quarantining bad records."""
    records = Shop(spark, args.data).read(CSV_RECORDS)
    results = load.load_records(records, Warehouse(spark, args.warehouse))
    _write_or_show(
        results.groupBy("target_table", "verdict").count().orderBy("target_table"), None
    )


@_command("enrich-items", "--data", "--warehouse")
def _enrich_items(spark: SparkSession, args: Arguments) -> None:
    """Rebuild the enriched item table."""
    enrich.publish_items(Shop(spark, args.data), Warehouse(spark, args.warehouse))


@_command("enrich-customers", "--data", "--warehouse", "--as-of")
def _enrich_customers(spark: SparkSession, args: Arguments) -> None:
    """Rebuild the customer table and purchase histories from the enriched items."""
    enrich.rebuild_customers(
        Shop(spark, args.data), Warehouse(spark, args.warehouse), args.as_of
    )


@_command("flag-churn", "--warehouse", "--clock", "--sigmas", "--limit")
def _flag_churn(spark: SparkSession, args: Arguments) -> None:
    """Set the lifetime status of the stored customers."""
    customers = enrich.customer_table(Warehouse(spark, args.warehouse))
    labels.update_churn_flags(customers, args.clock, ChurnRule(args.sigmas, args.limit))


@_command("train", "--warehouse", "--models", "--names", "--clusters", "--seed")
def _train(spark: SparkSession, args: Arguments) -> None:
    """Train segmentation models on the stored customers and save them."""
    customers = enrich.customer_table(Warehouse(spark, args.warehouse)).read()
    model_table = train.model_table(Warehouse(spark, args.models))
    configs = [SEGMENTATIONS[name] for name in args.names]
    if args.clusters:
        configs = [replace(config, n_clusters=args.clusters) for config in configs]
    for model in train.train_models(customers, configs, model_table, args.seed):
        print(f"{model.name}: {', '.join(model.features)}")
        for cluster, centroid in enumerate(model.original_centroids()):
            print(
                f"{cluster:4}",
                *[f"{value:10.2f}" for value in centroid],
                model.labels[cluster],
            )


@_command("sweep", "--warehouse", "--models", "--names", "--seed")
def _sweep(spark: SparkSession, args: Arguments) -> None:
    """Fit models with 2 to 20 clusters, save each one, and show their inertia."""
    customers = enrich.customer_table(Warehouse(spark, args.warehouse)).read()
    model_store = Warehouse(spark, args.models)
    for name in args.names:
        fits = sweep.save_sweep(
            customers, SEGMENTATIONS[name], model_store, seed=args.seed
        ).read()
        _write_or_show(
            fits.select("model_name", "n_clusters", "inertia").orderBy("n_clusters"),
            None,
        )


@_command("promote", "model", "n_clusters", "--models")
def _promote(spark: SparkSession, args: Arguments) -> None:
    """Promote a model saved by a sweep for use in scoring."""
    if not sweep.promote(Warehouse(spark, args.models), args.model, args.n_clusters):
        raise ModelError(
            f"no {args.model!r} fit with {args.n_clusters} clusters is saved"
        )


@_command("refine", "--warehouse", "--models", "--names")
def _refine(spark: SparkSession, args: Arguments) -> None:
    """Refine trained models on the stored customers, keeping their clusters and names."""
    customers = enrich.customer_table(Warehouse(spark, args.warehouse)).read()
    train.refine_models(
        customers, args.names, train.model_table(Warehouse(spark, args.models))
    )


@_command("name-clusters", "model", "name_map", "--models")
def _name_clusters(spark: SparkSession, args: Arguments) -> None:
    """Rename the clusters of a trained model from a JSON file."""
    label_map = parse_label_map(Location(spark, args.name_map).read_text())
    train.rename_clusters(
        train.model_table(Warehouse(spark, args.models)), args.model, label_map
    )


@_command("segment", "--warehouse", "--models", "--names")
def _segment(spark: SparkSession, args: Arguments) -> None:
    """Assign segments to the stored customers using saved models."""
    customers = enrich.customer_table(Warehouse(spark, args.warehouse))
    labels.update_segments(
        customers, Shop(spark, args.models).read(SEGMENT_MODELS), args.names
    )


@_command("export", "--data", "--warehouse")
def _export(spark: SparkSession, args: Arguments) -> None:
    """Export the dashboard CSV files and print the output path."""
    orders = Shop(spark, args.data).orders
    print(export.export_dashboard(Warehouse(spark, args.warehouse), orders).path)


@_command("export-audience", "--data", "--warehouse")
def _export_audience(spark: SparkSession, args: Arguments) -> None:
    """Export the win-back audience from the stored customers as CSV and print the output path."""
    warehouse = Warehouse(spark, args.warehouse)
    audience = export.build_stored_audience(Shop(spark, args.data), warehouse)
    print(export.export_audience(audience, warehouse).path)


@_command("refresh", "--data", "--models", "--warehouse", "--clock")
def _refresh(spark: SparkSession, args: Arguments) -> None:
    """Enrich, flag churn, segment and export. Rerun to resume after an interruption."""
    warehouse = Warehouse(spark, args.warehouse)
    refresh.full_refresh(
        Shop(spark, args.data), Shop(spark, args.models), warehouse, args.clock
    )
    print(export.dashboard_export(warehouse).folder().path)


@_command("apply-changes", "--data", "--warehouse")
def _apply_changes(spark: SparkSession, args: Arguments) -> None:
    """Merge item changes, recompute the affected customers, and keep all labels up to date."""
    shop = Shop(spark, args.data)
    warehouse = Warehouse(spark, args.warehouse)
    refreshed_ids = changes.refresh_customers(shop, warehouse, shop.read(ITEM_CHANGES))
    print(f"{refreshed_ids.count()} customers refreshed")


@_command("daily-update", "--data", "--models", "--warehouse", "--clock")
def _daily_update(spark: SparkSession, args: Arguments) -> None:
    """Propagate item changes to the stored tables, labels, dashboard and audience."""
    shop = Shop(spark, args.data)
    warehouse = Warehouse(spark, args.warehouse)
    item_changes = shop.read(ITEM_CHANGES)
    refresh.daily_update(
        shop, Shop(spark, args.models), warehouse, item_changes, args.clock
    )
    print(export.dashboard_export(warehouse).folder().path)
    print(export.audience_export(warehouse).folder().path)


@_command("publish-database", "--warehouse", "--table")
def _publish_database(spark: SparkSession, args: Arguments) -> None:
    """Copy the stored customers to the database at PATRONAGE_JDBC_URL."""
    customers = enrich.customer_table(Warehouse(spark, args.warehouse)).read()
    Database.from_environment(spark).replace_table(customers, args.table, CUSTOMERS.key)


@_command("stream", "feed", "--data", "--warehouse", "--interval")
def _stream(spark: SparkSession, args: Arguments) -> None:
    """Update a table incrementally as files arrive in an input folder."""
    table = Warehouse(spark, args.warehouse).table(args.feed)
    FEEDS[args.feed](Shop(spark, args.data), table, args.interval).awaitTermination()


@_command("query", "query", "--data", "--output")
def _query(spark: SparkSession, args: Arguments) -> None:
    """Run a predefined query."""
    _write_or_show(QUERIES[args.query](spark, args.data), args.output)


@_command("duplicates", "base_table", "column", "--data", "--output")
def _duplicates(spark: SparkSession, args: Arguments) -> None:
    """Show the rows of a base table that have duplicate values in a column."""
    df = Shop(spark, args.data).read(_BASE_TABLES[args.base_table])
    _write_or_show(find_duplicate_rows(df, args.column), args.output)


@_command("sql", "statement", "--data", "--output")
def _sql(spark: SparkSession, args: Arguments) -> None:
    """Run SQL over the tables of an input folder or a warehouse."""
    _write_or_show(Shop(spark, args.data).sql(args.statement), args.output)


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "patronage", description="Customer analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    subparsers.add_parser("list", help="Show the ready-made queries.")
    for name, (handler, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        for option in options:
            subparser.add_argument(option, **_OPTIONS[option])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command. Exit with a message and a nonzero status if data is missing or invalid."""
    args = _parser().parse_args(argv)
    if args.command == "list":
        for name, query in QUERIES.items():
            print(f"{name:30} {inspect.getdoc(query).splitlines()[0]}")
        return
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    handler, _ = _COMMANDS[args.command]
    try:
        handler(get_session(f"patronage {args.command}"), args)
    except (DataQualityError, FileNotFoundError, ModelError) as error:
        raise SystemExit(f"patronage {args.command}: {error}") from error
