"""Lossless reading and writing of CSV files with headers.

Embedded quotes are doubled. An unquoted empty field is null; a quoted one is an empty string.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StructType

from patronage.functions.csv_fields import (
    parse_fields,
    cast_allow_scientific,
    split_raw_fields,
)
from patronage.schemas import Field, TableSpec
from patronage.sources.csv_blocks import MAX_RECORD_BYTES, TASK_BYTES, read_records

TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"

_CSV_OPTIONS = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_csv(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    timestamp_format: str = TIMESTAMP_FORMAT,
    header: bool = True,
) -> None:
    """Write CSV files to a new directory, one per task, serializing nested columns as JSON."""
    json_options = {"timestampNTZFormat": timestamp_format, "ignoreNullFields": "false"}
    json_columns = {
        field.name: F.to_json(field.name, json_options)
        for field in df.schema
        if isinstance(field.dataType, ArrayType | MapType | StructType)
    }
    writer = df.withColumns(json_columns).write.partitionBy(*partition_by)
    writer.options(
        **_CSV_OPTIONS, header=header, timestampNTZFormat=timestamp_format
    ).csv(path)


def _cast_or_raise(field: Field, table_name: str) -> Column:
    text = F.col(field.name)
    if field.type == "string":
        return text
    error_message = F.concat(
        F.lit(f"{table_name}.{field.name} is no {field.type}: "), text
    )
    value = F.coalesce(cast_allow_scientific(text, field), F.raise_error(error_message))
    return F.when(text.isNotNull(), value).alias(field.name)


def read_csv(
    spark: SparkSession, path: str, spec: TableSpec, task_bytes: int = TASK_BYTES
) -> DataFrame:
    """Read a CSV file or directory, casting columns by position to the types in ``spec``.

    Fails on a stray or unclosed quote, a wrong field count or an unparseable value. Files of all
    sizes use the same parser, so neither results nor errors depend on ``task_bytes``.
    """
    error_expr = F.expr(
        "raise_error('malformed record in ' || file || ': ' || left(record, 200))"
    )
    parsed_fields = parse_fields("record", "raw", len(spec.fields))
    within_size_limit = F.octet_length("record") < MAX_RECORD_BYTES
    return (
        read_records(spark, path, task_bytes)
        .withColumn("raw", F.when(within_size_limit, split_raw_fields("record")))
        .withColumn("texts", F.coalesce(parsed_fields, error_expr))
        .selectExpr(
            *[
                f"texts[{position}] AS {name}"
                for position, name in enumerate(spec.columns)
            ]
        )
        .select(*[_cast_or_raise(field, spec.name) for field in spec.fields])
    )
