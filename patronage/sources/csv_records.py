"""Parse raw CSV records, one per row, assigning each a validation status instead of failing."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage.functions.csv_fields import parse_fields, split_raw_fields, cast_strict
from patronage.operators.joins import join_lookup
from patronage.schemas import CSV_RECORDS, TableSpec

# Validation statuses for the verdict column, in order of precedence.
MALFORMED = "malformed"
BAD_VALUE = "bad_value"
MISSING_REQUIRED = "missing_required"
TOO_LONG = "too_long"
DUPLICATE_KEY = "duplicate_key"
MISSING_PARENT = "missing_parent"
LOADED = "loaded"

QUARANTINE_COLUMNS = (*CSV_RECORDS.columns, "verdict")


def drop_headers(records: DataFrame) -> DataFrame:
    """Drop the first record of each file."""
    return records.filter("record_no != 1")


def _build_validation_expr(spec: TableSpec) -> str:
    error_checks = {
        MALFORMED: ["_texts IS NULL"],
        BAD_VALUE: [
            f"{name} IS NULL AND _texts[{position}] IS NOT NULL"
            for position, name in enumerate(spec.columns)
        ],
        MISSING_REQUIRED: [f"{name} IS NULL" for name in spec.required],
        TOO_LONG: [
            f"length({field.name}) > {field.max_length}"
            for field in spec.fields
            if field.max_length
        ],
    }
    cases = [
        f"WHEN {' OR '.join(checks)} THEN '{status}'"
        for status, checks in error_checks.items()
        if checks
    ]
    return f"CASE {' '.join(cases)} END"


def parse_records(records: DataFrame, spec: TableSpec) -> DataFrame:
    """Parse the records for one table, adding its typed columns.

    ``verdict`` holds the first row-level validation error, or null if there is none.
    """
    typed_columns = {
        field.name: cast_strict(F.expr(f"_texts[{position}]"), field)
        for position, field in enumerate(spec.fields)
    }
    return (
        drop_headers(records)
        .filter(F.col("target_table") == spec.name)
        .withColumn("_raw", split_raw_fields("record_text"))
        .withColumn("_texts", parse_fields("record_text", "_raw", len(spec.fields)))
        .withColumns(typed_columns)
        .withColumn("verdict", F.expr(_build_validation_expr(spec)))
        .drop("_raw", "_texts")
    )


def deduplicate_valid_records(
    parsed_df: DataFrame, spec: TableSpec, parents: Mapping[str, DataFrame]
) -> DataFrame:
    """Return ``row_key``, ``record_id`` and ``has_parents`` for the first valid record per key.

    ``parents`` holds this function's results for the tables that ``spec`` references, so rejecting
    a record cascades to the records that depend on it.
    """
    valid_df = parsed_df.filter("verdict IS NULL")
    deduped_df = valid_df.groupBy(F.expr(f"{spec.key} AS row_key")).agg(
        F.expr("min(record_id) AS record_id"),
        F.expr("true AS has_parents"),
        *[
            F.expr(f"min_by({fk.name}, record_id) AS {fk.name}")
            for fk in spec.foreign_keys
        ],
    )
    for fk in spec.foreign_keys:
        loaded_parents = parents[fk.parent].filter("has_parents")
        parent_keys = loaded_parents.selectExpr(
            f"row_key AS {fk.name}", "true AS found"
        )
        deduped_df = (
            join_lookup(
                deduped_df,
                parent_keys,
                fk.name,
                "left",
                spread_by="record_id",
                inspect=valid_df,
            )
            .withColumn(
                "has_parents", F.expr(f"has_parents AND nvl(found, {fk.name} IS NULL)")
            )
            .drop("found")
        )
    return deduped_df.select("row_key", "record_id", "has_parents")


def finalize_validation(
    parsed_df: DataFrame, spec: TableSpec, deduped_df: DataFrame
) -> DataFrame:
    """Set final statuses from :func:`deduplicate_valid_records`.

    Records that passed row-level validation also get their ``row_key``.
    """
    status_expr = f"""CASE WHEN verdict IS NOT NULL THEN verdict
                       WHEN has_parents THEN '{LOADED}'
                       WHEN NOT has_parents THEN '{MISSING_PARENT}'
                       ELSE '{DUPLICATE_KEY}' END"""
    return (
        parsed_df.join(
            deduped_df.select("record_id", "has_parents"), "record_id", "left"
        )
        .withColumn("row_key", F.expr(f"IF(verdict IS NULL, {spec.key}, NULL)"))
        .withColumn("verdict", F.expr(status_expr))
    )
