"""Split CSV records and cast their fields without raising on malformed input."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from patronage.functions import ColumnOrName, to_column
from patronage.schemas import TIMESTAMP, Field

# Matches a field and its leading comma. Possessive quantifiers avoid stack overflow on long fields.
_FIELD = r',("(?:[^"]++|"")*+"|[^,"]*+)'

# Accepted value formats. Group 1 captures the part to cast.
_INTEGER = r"\A(-?[0-9]+)\z"
_INTEGER_WITH_ZERO_FRACTION = r"\A(-?[0-9]+)(?:\.0)?\z"
_DECIMAL = r"\A(-?[0-9]+(?:\.[0-9]+)?)\z"
_SCIENTIFIC = (
    r"\A([-+]?(?:(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][-+]?[0-9]+)?|Infinity)|NaN)\z"
)
_TIMESTAMP = (
    r"\A([0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]{1,6})?)"
    r"(?: UTC|[-+][0-9]{2}:[0-9]{2})?\z"
)


def split_raw_fields(record: ColumnOrName) -> Column:
    """Split a record into fields, preserving quotes. Text around a stray quote is skipped."""
    return F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(_FIELD), 1)


def _unquote(field: Column) -> Column:
    unescaped = F.replace(
        F.substr(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(field.startswith('"'), unescaped).when(field != "", field)


def parse_fields(record: ColumnOrName, fields: ColumnOrName, n_fields: int) -> Column:
    """Unquote the ``fields`` that :func:`split_raw_fields` extracted from ``record``.

    Returns null unless the record has exactly ``n_fields`` well-formed fields. An unquoted empty
    field becomes null, and a quoted one becomes an empty string.
    """
    is_well_formed = (F.size(fields) == n_fields) & (
        F.array_join(fields, ",") == to_column(record)
    )
    return F.when(is_well_formed, F.transform(fields, _unquote))


def cast_strict(text: ColumnOrName, field: Field) -> Column:
    """Cast text in plain notation to the field's type; return null if malformed or out of range.

    Monetary amounts are rounded half up. A timestamp's time zone suffix is ignored, not applied.
    """
    if field.type == "string":
        return to_column(text)
    if field.type == TIMESTAMP:
        pattern = _TIMESTAMP
    elif field.type in ("int", "bigint"):
        pattern = _INTEGER_WITH_ZERO_FRACTION if field.zero_fraction else _INTEGER
    else:
        pattern = _DECIMAL
    value = F.regexp_extract(text, pattern, 1).try_cast(field.type)
    return (
        F.when(F.abs(value) < float("inf"), value) if field.type == "double" else value
    )


def cast_allow_scientific(text: ColumnOrName, field: Field) -> Column:
    """Cast like :func:`cast_strict`, but also accept scientific notation such as ``1.5E-4``."""
    if field.type == "double" or field.type.startswith("decimal"):
        return F.regexp_extract(text, _SCIENTIFIC, 1).try_cast(field.type)
    return cast_strict(text, field)
