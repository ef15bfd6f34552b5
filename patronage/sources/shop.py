"""Access to the shop's input tables and the warehouse that jobs publish to."""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from patronage import schemas
from patronage.schemas import DataQualityError, TableSpec
from patronage.sources.files import Location
from patronage.sources.tables import Export, Table

# Cap the micro-batch size so that an interruption during a backlog loses at most one batch of work.
STREAM_BATCH_BYTES = 2**38


@dataclass(frozen=True)
class Warehouse:
    """A folder of published tables and exports."""

    spark: SparkSession
    path: str

    def location(self, name: str) -> Location:
        return Location(self.spark, self.path) / name

    def table(self, name: str) -> Table:
        return Table(self.spark, self.location(name).path)

    def export(self, name: str) -> Export:
        return Export(self.spark, self.location(name).path)

    @property
    def tracked_items(self) -> Table:
        """The copy of the order items table that item changes are merged into."""
        return self.table("tracked_order_items")


class Shop:
    """A folder of input tables, each either plain ``<name>.parquet`` or published by a load job."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.folder = Warehouse(spark, path)

    def _plain(self, spec: TableSpec) -> Location:
        return self.folder.location(f"{spec.name}.parquet")

    def has(self, spec: TableSpec) -> bool:
        return self._plain(spec).exists() or self.folder.table(spec.name).exists()

    def read(self, spec: TableSpec, as_stored: bool = False) -> DataFrame:
        """Read a table with its declared schema, or with its file schema if ``as_stored``."""
        location = self._plain(spec)
        if location.exists():
            reader = self.spark.read if as_stored else self.spark.read.schema(spec.ddl)
            return reader.parquet(location.path)
        if not self.has(spec):
            raise FileNotFoundError(
                f"{self.folder.path} has neither {location.name} nor {spec.name}"
            )
        return self.folder.table(spec.name).read()

    def stream_source(self, spec: TableSpec) -> str:
        """Return the path for :meth:`stream`. Reject patched tables, which can repeat rows."""
        if self._plain(spec).exists():
            # A glob pattern matches a single file as well as a folder of files.
            return self.folder.location(f"{{{spec.name}.parquet}}").qualified()
        table = self.folder.table(spec.name)
        if not table.exists():
            raise FileNotFoundError(f"{self.folder.path} has no {spec.name} to stream")
        folders = table.current().folders
        if len(folders) != 1:
            raise DataQualityError(
                f"{table.location.path} has patches and cannot be streamed"
            )
        return (table.location / folders[0]).qualified()

    def stream(self, spec: TableSpec) -> DataFrame:
        """Stream plain Parquet files as they arrive, or a published table's current version."""
        reader = self.spark.readStream.option("maxBytesPerTrigger", STREAM_BATCH_BYTES)
        return reader.schema(spec.ddl).parquet(self.stream_source(spec))

    def fingerprint(self, spec: TableSpec) -> str:
        """Return a fingerprint that changes when the table is reloaded, but not when moved."""
        location = self._plain(spec)
        if location.exists():
            return location.digest()
        return " ".join(self.folder.table(spec.name).current().folders)

    def merge_count(self, warehouse: Warehouse) -> int | None:
        """Return the number of merges applied to this load of items, or None if it is untracked."""
        metadata = warehouse.tracked_items.current().notes
        if metadata and metadata.get("delivery") == self.fingerprint(schemas.ITEMS):
            return metadata["merges"]
        return None

    def merged_items(self, warehouse: Warehouse) -> DataFrame:
        """Return the order items, including all changes merged in ``warehouse``."""
        if self.merge_count(warehouse):
            return warehouse.tracked_items.read().select(schemas.ITEMS.columns)
        return self.read(schemas.ITEMS)

    def register_views(self) -> None:
        """Register each available input and enriched table as a temp view of the same name."""
        for spec in (*schemas.INPUT_TABLES, schemas.ENRICHED_ITEMS, schemas.CUSTOMERS):
            if self.has(spec):
                self.read(spec).createOrReplaceTempView(spec.name)

    def sql(
        self, statement: str, parameters: Mapping[str, object] | None = None
    ) -> DataFrame:
        """Run SQL against the tables, binding ``parameters`` to markers such as ``:status``."""
        self.register_views()
        return self.spark.sql(statement, args=dict(parameters or {}))

    @cached_property
    def centers(self) -> DataFrame:
        return self.read(schemas.DISTRIBUTION_CENTERS)

    @cached_property
    def products(self) -> DataFrame:
        return self.read(schemas.PRODUCTS)

    @cached_property
    def inventory(self) -> DataFrame:
        return self.read(schemas.INVENTORY)

    @cached_property
    def accounts(self) -> DataFrame:
        return self.read(schemas.ACCOUNTS)

    @cached_property
    def orders(self) -> DataFrame:
        return self.read(schemas.ORDERS)

    @cached_property
    def items(self) -> DataFrame:
        """The current order items, including merged changes if this folder is a warehouse."""
        return self.merged_items(self.folder)

    @cached_property
    def events(self) -> DataFrame:
        return self.read(schemas.EVENTS)
