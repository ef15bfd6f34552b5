"""Schemas and constraints for every table that the library reads or publishes."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

TIMESTAMP = "timestamp_ntz"
MONEY = "decimal(10,2)"


class DataQualityError(ValueError):
    """Raised when a table violates a constraint required to use or publish it."""


@dataclass(frozen=True)
class Field:
    """A column definition and its constraints.

    ``parent`` names the table that a foreign key references. ``zero_fraction`` marks an integer
    column that exports may format as ``17.0``.
    """

    name: str
    type: str
    required: bool = False
    max_length: int | None = None
    parent: str | None = None
    zero_fraction: bool = False


@dataclass(frozen=True)
class TableSpec:
    """A table schema with columns in file order. The first column is the primary key."""

    name: str
    fields: tuple[Field, ...]

    @property
    def key(self) -> str:
        return self.fields[0].name

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def required(self) -> list[str]:
        return [field.name for field in self.fields if field.required]

    @property
    def foreign_keys(self) -> list[Field]:
        return [field for field in self.fields if field.parent]

    @property
    def ddl(self) -> str:
        return ", ".join(f"{field.name} {field.type}" for field in self.fields)

    def conform(self, df: DataFrame, *extra_exprs: str) -> DataFrame:
        """Order and cast columns as declared, then add ``extra_exprs``. Missing columns are null."""
        existing_columns = set(df.columns)
        cast_exprs = [
            f"CAST({field.name if field.name in existing_columns else 'NULL'} AS {field.type}) {field.name}"
            for field in self.fields
        ]
        return df.selectExpr(*cast_exprs, *extra_exprs)

    def check_schema(self, df: DataFrame) -> None:
        """Raise ``DataQualityError`` if a declared column is missing or has the wrong type."""
        actual_types = dict(df.dtypes)
        errors = [
            f"{field.name} should be {field.type} but is {actual_types.get(field.name, 'absent')}"
            for field in self.fields
            if actual_types.get(field.name) != field.type
        ]
        if errors:
            raise DataQualityError(f"{self.name}: {'; '.join(errors)}")


def _table_spec(name: str, *fields: Field) -> TableSpec:
    return TableSpec(name, fields)


def _id_field(
    name: str, parent: TableSpec | None = None, required: bool = True
) -> Field:
    return Field(name, "bigint", required, parent=parent.name if parent else None)


def _string_field(
    name: str, max_length: int | None = 255, required: bool = False
) -> Field:
    return Field(name, "string", required, max_length)


def _optional_fields(data_type: str, *names: str) -> list[Field]:
    return [Field(name, data_type) for name in names]


DISTRIBUTION_CENTERS = _table_spec(
    "shop_distribution_centers",
    _id_field("id"),
    _string_field("name", required=True),
    Field("latitude", "double", required=True),
    Field("longitude", "double", required=True),
)

PRODUCTS = _table_spec(
    "shop_products",
    _id_field("id"),
    Field("cost", MONEY, required=True),
    _string_field("category"),
    _string_field("name"),
    _string_field("brand"),
    Field("retail_price", MONEY),
    _string_field("department"),
    _string_field("sku"),
    _id_field("distribution_center_id", DISTRIBUTION_CENTERS),
)

INVENTORY = _table_spec(
    "shop_inventory_items",
    _id_field("id"),
    _id_field("product_id", PRODUCTS),
    Field("created_at", TIMESTAMP, required=True),
    Field("sold_at", TIMESTAMP),
    Field("cost", MONEY, required=True),
    _string_field("product_category"),
    _string_field("product_name"),
    _string_field("product_brand"),
    Field("product_retail_price", MONEY),
    _string_field("product_department"),
    _string_field("product_sku"),
    _id_field("product_distribution_center_id", DISTRIBUTION_CENTERS),
)

ACCOUNTS = _table_spec(
    "shop_users",
    _id_field("id"),
    _string_field("first_name"),
    _string_field("last_name"),
    _string_field("email", required=True),
    Field("age", "int"),
    _string_field("gender", 10),
    _string_field("state", 50),
    _string_field("street_address"),
    _string_field("postal_code", 20),
    _string_field("city"),
    _string_field("country"),
    *_optional_fields("double", "latitude", "longitude"),
    _string_field("traffic_source"),
    Field("created_at", TIMESTAMP, required=True),
)

ORDERS = _table_spec(
    "shop_orders",
    _id_field("order_id"),
    _id_field("user_id", ACCOUNTS),
    _string_field("status", 50),
    _string_field("gender", 10),
    Field("created_at", TIMESTAMP, required=True),
    *_optional_fields(TIMESTAMP, "returned_at", "shipped_at", "delivered_at"),
    Field("num_of_item", "int", required=True),
)

ITEMS = _table_spec(
    "shop_order_items",
    _id_field("id"),
    _id_field("order_id", ORDERS),
    _id_field("user_id", ACCOUNTS),
    _id_field("product_id", PRODUCTS),
    _id_field("inventory_item_id", INVENTORY, required=False),
    _string_field("status", 50),
    Field("created_at", TIMESTAMP, required=True),
    *_optional_fields(TIMESTAMP, "shipped_at", "delivered_at", "returned_at"),
    Field("sale_price", MONEY),
)

EVENTS = _table_spec(
    "shop_events",
    _id_field("id"),
    Field("user_id", "bigint", zero_fraction=True),
    Field("sequence_number", "int", required=True),
    _string_field("session_id"),
    Field("created_at", TIMESTAMP, required=True),
    _string_field("ip_address", None),
    _string_field("city"),
    _string_field("state"),
    _string_field("postal_code", 20),
    _string_field("browser"),
    _string_field("traffic_source"),
    _string_field("uri", None),
    _string_field("event_type"),
)

# In dependency order: parent tables precede the tables that reference them.
BASE_TABLES = (
    DISTRIBUTION_CENTERS,
    PRODUCTS,
    INVENTORY,
    ACCOUNTS,
    ORDERS,
    ITEMS,
    EVENTS,
)

ITEM_CHANGES = _table_spec(
    "shop_item_changes",
    _id_field("change_id"),
    Field("changed_at", TIMESTAMP, required=True),
    *ITEMS.fields,
)

CSV_RECORDS = _table_spec(
    "shop_csv_records",
    _id_field("record_id"),
    _string_field("target_table", None, required=True),
    _string_field("file_name", None, required=True),
    Field("record_no", "int", required=True),
    _string_field("record_text", None, required=True),
)

SEGMENT_MODELS = _table_spec(
    "shop_segment_models",
    _string_field("model_name", None, required=True),
    Field("features", "array<string>", required=True),
    Field("center", "array<double>", required=True),
    Field("spread", "array<double>", required=True),
    Field("origin", "array<double>", required=True),
    Field("axes", "array<array<double>>", required=True),
    Field("centroids", "array<array<double>>", required=True),
    _string_field("label_map", None, required=True),
)

INPUT_TABLES = (*BASE_TABLES, ITEM_CHANGES, CSV_RECORDS, SEGMENT_MODELS)

ENRICHED_ITEMS = _table_spec(
    "order_items_enriched",
    _id_field("id"),
    _id_field("order_id"),
    _id_field("user_id"),
    _id_field("product_id"),
    _id_field("inventory_item_id", required=False),
    Field("status", "string"),
    *_optional_fields(
        TIMESTAMP, "created_at", "shipped_at", "delivered_at", "returned_at"
    ),
    *_optional_fields("double", "sale_price", "cost"),
    *_optional_fields(
        "string", "product_category", "product_department", "product_brand"
    ),
    *_optional_fields("string", "product_name", "distribution_center"),
    Field("user_age", "int"),
    *_optional_fields(
        "string", "user_gender", "user_country", "user_city", "user_traffic_source"
    ),
)

# Reset to null when the customer table is rebuilt, then populated by the labelling jobs.
LABEL_COLUMNS = (
    "loyalty_segment",
    "order_value_segment",
    "category_choice_segment",
    "lifetime_status",
)

CUSTOMERS = _table_spec(
    "users_enriched",
    _id_field("id"),
    Field("age", "int"),
    *_optional_fields("string", "gender", "country", "city", "traffic_source"),
    *_optional_fields(
        TIMESTAMP, "created_at", "first_order_timestamp", "last_order_timestamp"
    ),
    *_optional_fields("int", "days_to_activation", "active_days", "inactive_days"),
    *_optional_fields("int", "avg_days_to_order", "std_days_to_order"),
    *_optional_fields("int", "n_orders", "avg_order_items", "max_order_items"),
    *_optional_fields(
        "double",
        "avg_item_value",
        "max_item_value",
        "avg_order_value",
        "max_order_value",
    ),
    Field("n_categories", "int"),
    Field("fav_category", "string"),
    *_optional_fields("double", "fav_cat_purchases", "fav_cat_avg_item_value"),
    *_optional_fields("double", "fav_cat_freq_strength", "fav_cat_spending_strength"),
    *_optional_fields("string", *LABEL_COLUMNS),
)
