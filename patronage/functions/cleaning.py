"""Cleaning rules for item statuses, missing product attributes and country names."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from patronage.functions import ColumnOrName, to_column

# Item statuses that reverse a sale.
CANCELLED = "Cancelled"
RETURNED = "Returned"

# Placeholder for a missing brand, and the separator used in generated product names.
NO_BRAND = "<<NO_BRAND>>"
NAME_SEPARATOR = " - "

# Maps localized country names to English.
COUNTRY_NAMES = {"España": "Spain", "Deutschland": "Germany"}


def is_valid_item(
    status: ColumnOrName = "status",
    excluded_statuses: Sequence[str] = (CANCELLED, RETURNED),
) -> Column:
    """Return whether an item counts as sold. A null status yields null, so filters drop the row."""
    return ~to_column(status).isin(*excluded_statuses)


def fill_missing_brand(brand: ColumnOrName) -> Column:
    """Replace a null brand with a placeholder. Empty strings are left unchanged."""
    return F.coalesce(brand, F.lit(NO_BRAND))


def fill_missing_name(
    name: ColumnOrName,
    brand: ColumnOrName,
    department: ColumnOrName,
    category: ColumnOrName,
) -> Column:
    """Replace a null name with ``brand - department - category``, always with both separators."""
    parts = [F.coalesce(part, F.lit("")) for part in (department, category)]
    return F.coalesce(
        name, F.concat_ws(NAME_SEPARATOR, fill_missing_brand(brand), *parts)
    )


def map_values(column: ColumnOrName, mapping: Mapping[object, str]) -> Column:
    """Look up each value in ``mapping``, returning null if there is no match."""
    if not mapping:
        return F.lit(None).cast("string")
    entries = [F.lit(part) for entry in mapping.items() for part in entry]
    return F.try_element_at(F.create_map(*entries), to_column(column))


def normalize_country(
    country: ColumnOrName, mapping: Mapping[str, str] = COUNTRY_NAMES
) -> Column:
    """Normalize a country name to English. Only exact matches are replaced."""
    return F.coalesce(map_values(country, mapping), country)
