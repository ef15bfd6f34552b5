"""Validate tables against their primary key, not-null, length and foreign key constraints."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage.operators.reshape import aggregate_rows, union_all
from patronage.schemas import DataQualityError, TableSpec

# A row-level constraint: (column, rule name, SQL predicate that matches violations).
RowRule = tuple[str, str, str]


def require_valid(rows: DataFrame, spec: TableSpec) -> None:
    """Raise ``DataQualityError`` on duplicate keys or nulls in required columns."""
    checks = {f"repeated {spec.key}": f"count({spec.key}) - count(DISTINCT {spec.key})"}
    checks |= {f"null {name}": f"count(*) - count({name})" for name in spec.required}
    counts = rows.selectExpr(*checks.values()).first()
    errors = [
        f"{count} rows with a {label}" for label, count in zip(checks, counts) if count
    ]
    if errors:
        raise DataQualityError(f"{spec.name}: {'; '.join(errors)}")


def _build_row_rules(spec: TableSpec) -> list[RowRule]:
    not_null_rules = [(name, "not_null", f"{name} IS NULL") for name in spec.required]
    length_rules = [
        (field.name, "max_length", f"length({field.name}) > {field.max_length}")
        for field in spec.fields
        if field.max_length
    ]
    return not_null_rules + length_rules


def _summarize_violations(
    counts: DataFrame, column: str, rule: str, violations: str
) -> DataFrame:
    return counts.selectExpr(
        f"'{column}' AS column_name",
        f"'{rule}' AS rule_name",
        "coalesce(sum(n), 0) AS n_rows",
        f"coalesce(sum({violations}), 0) AS violations",
    )


def check_constraints(
    rows: DataFrame,
    spec: TableSpec,
    parents: Mapping[str, DataFrame],
    extra_rules: Sequence[RowRule] = (),
) -> DataFrame:
    """Count the rows that violate each constraint, including constraints with no violations.

    ``parents`` holds the referenced tables by name. Row rules share one scan. Foreign keys are
    counted per value before joining to the parent, so a hot key is a single row in the join.
    """

    def count_by_value(column: str) -> DataFrame:
        return rows.groupBy(F.expr(f"{column} AS value")).agg(F.expr("count(*) AS n"))

    row_exprs = [
        f"'{column}' AS column_name, '{rule}' AS rule_name, count(*) AS n_rows,"
        f" count_if({predicate}) AS violations"
        for column, rule, predicate in [*_build_row_rules(spec), *extra_rules]
    ]
    results = [
        aggregate_rows(rows, row_exprs),
        _summarize_violations(
            count_by_value(spec.key), spec.key, "primary_key", "n - 1"
        ),
    ]
    for field in spec.foreign_keys:
        parent = parents[field.parent]
        keys = parent.selectExpr(f"{parent.columns[0]} AS value").distinct()
        joined = count_by_value(field.name).join(
            keys.selectExpr("value", "true found"), "value", "left"
        )
        orphan_count = "IF(value IS NOT NULL AND found IS NULL, n, 0)"
        results.append(
            _summarize_violations(joined, field.name, "foreign_key", orphan_count)
        )
    return union_all(results)
