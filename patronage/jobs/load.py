"""Load CSV input files into the seven typed base tables."""

from collections.abc import Sequence
from functools import partial
from graphlib import TopologicalSorter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage.operators.constraints import require_valid
from patronage.operators.reshape import union_all
from patronage.schemas import BASE_TABLES, TableSpec
from patronage.session import map_concurrently
from patronage.sources import csv_records
from patronage.sources.csv_blocks import TASK_BYTES
from patronage.sources.csv_files import read_csv
from patronage.sources.files import Location
from patronage.sources.scratch import materialize
from patronage.sources.shop import Warehouse
from patronage.sources.tables import StagedWrite, Table

QUARANTINE = "quarantine"


def _find_files(input_dir: Location, spec: TableSpec) -> str:
    stems = (spec.name, spec.name.removeprefix("shop_"))
    candidates = [stem + suffix for stem in stems for suffix in (".csv", "")]
    for name in candidates:
        if (input_dir / name).exists():
            return (input_dir / name).path
    raise FileNotFoundError(f"{input_dir.path} has none of {candidates}")


def _stage_validated_file(
    path: str, spec: TableSpec, warehouse: Warehouse, task_bytes: int
) -> StagedWrite:
    df = read_csv(warehouse.spark, path, spec, task_bytes)
    return warehouse.table(spec.name).draft(df, partial(require_valid, spec=spec))


def load_file(
    path: str, spec: TableSpec, warehouse: Warehouse, task_bytes: int = TASK_BYTES
) -> Table:
    """Overwrite one base table from a CSV file of any size, reading ``task_bytes`` per task.

    Fails without publishing on a malformed record, a duplicate key or a missing required value.
    """
    table = warehouse.table(spec.name)
    table.publish(_stage_validated_file(path, spec, warehouse, task_bytes))
    return table


def load_files(
    input_dir: str, warehouse: Warehouse, task_bytes: int = TASK_BYTES
) -> None:
    """Load each base table from its file or directory, such as ``users.csv`` or ``shop_users/``.

    If any table has a malformed record, a duplicate key or a missing required value, the load
    fails and no table is published.
    """
    spark = warehouse.spark
    paths = {
        spec: _find_files(Location(spark, input_dir), spec) for spec in BASE_TABLES
    }
    staged_writes: dict[str, StagedWrite] = {}

    def stage_table(spec: TableSpec) -> None:
        staged_writes[spec.name] = _stage_validated_file(
            paths[spec], spec, warehouse, task_bytes
        )

    try:
        map_concurrently(spark, stage_table, BASE_TABLES)
    except Exception:
        for staged in staged_writes.values():
            staged.folder.discard()
        raise
    for name, staged in staged_writes.items():
        warehouse.table(name).publish(staged)


def validate_records(
    records: DataFrame, specs: Sequence[TableSpec]
) -> dict[str, DataFrame]:
    """Return each table's records with typed columns and the validation result in ``verdict``.

    ``specs`` must include all parent tables. Records are parsed once. The primary and foreign key
    checks then use only the key columns, and tables are processed in topological order, one
    dependency level at a time.
    """
    spark = records.sparkSession
    specs_by_name = {spec.name: spec for spec in specs}
    deduplicated: dict[str, DataFrame] = {}

    def parse(name: str) -> DataFrame:
        return materialize(csv_records.parse_records(records, specs_by_name[name]))

    def deduplicate(name: str) -> DataFrame:
        return materialize(
            csv_records.deduplicate_valid_records(
                parsed[name], specs_by_name[name], deduplicated
            )
        )

    parsed = dict(zip(specs_by_name, map_concurrently(spark, parse, specs_by_name)))
    sorter = TopologicalSorter(
        {
            spec.name: [foreign_key.parent for foreign_key in spec.foreign_keys]
            for spec in specs
        }
    )
    sorter.prepare()
    while ready := sorter.get_ready():
        deduplicated.update(zip(ready, map_concurrently(spark, deduplicate, ready)))
        sorter.done(*ready)
    return {
        name: csv_records.finalize_validation(parsed[name], spec, deduplicated[name])
        for name, spec in specs_by_name.items()
    }


def filter_valid_records(validated_df: DataFrame) -> DataFrame:
    """Return the records from :func:`validate_records` that passed every check."""
    return validated_df.filter(F.col("verdict") == csv_records.LOADED)


def load_records(records: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Load valid records into the base tables and rejected records into the quarantine table.

    Returns the validation result for every record except headers.
    """
    validated = validate_records(records, BASE_TABLES)
    unknown_table_df = (
        csv_records.drop_headers(records)
        .filter(~F.col("target_table").isin(*validated))
        .withColumn("verdict", F.lit(csv_records.MALFORMED))
    )
    columns = csv_records.QUARANTINE_COLUMNS
    results_df = union_all(
        [
            *(df.select(*columns, "row_key") for df in validated.values()),
            unknown_table_df,
        ]
    )

    outputs = {
        spec.name: spec.conform(filter_valid_records(validated[spec.name]))
        for spec in BASE_TABLES
    }
    outputs[QUARANTINE] = results_df.filter(
        F.col("verdict") != csv_records.LOADED
    ).select(*columns)
    map_concurrently(
        warehouse.spark,
        lambda name: warehouse.table(name).replace(outputs[name]),
        outputs,
    )
    return results_df.select("record_id", "target_table", "verdict", "row_key")
