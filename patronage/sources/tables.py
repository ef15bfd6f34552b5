"""Publish tables and exports atomically, so that readers never see a partial write.

Spark's overwrite mode deletes the old files first: an interrupted write loses the table, and a job
cannot overwrite a table it reads. Here every write goes to a new folder and is committed by
creating a small, numbered manifest that references the folder::

    users_enriched/_versions/0000000002.json
    users_enriched/data-3f9c.../part-00000....parquet

Earlier versions are retained for active readers. Each location supports one writer at a time: an
update or upsert that conflicts with a concurrent commit fails rather than overwriting it.
"""

import json
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from patronage.operators.joins import join_lookup
from patronage.sources.files import UniqueFolder, Location

# Validates staged rows as read back from disk, and raises to abort the commit.
DataCheck = Callable[[DataFrame], None]

# Compact patches into the preceding folder once they reach this fraction of its size. This keeps
# write amplification logarithmic and leaves only a few folders to merge on read.
COMPACTION_RATIO = 0.5

# Earlier versions stay on disk, so use stronger compression than Spark's default.
COMPRESSION = "zstd"


@dataclass(frozen=True)
class Version:
    """A committed snapshot. Rows in later ``folders`` replace earlier rows with the same ``key``.

    For skewed keys, ``spread_by`` names a column that distinguishes rows sharing a key.
    """

    number: int
    folders: list[str]
    schema: dict | None = None
    key: list[str] = field(default_factory=list)
    notes: dict = field(default_factory=dict)
    spread_by: str | None = None


UNPUBLISHED = Version(0, [])


class VersionedLocation:
    """A location whose content is replaced atomically through numbered versions."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.location = Location(spark, path)

    def _version_file(self, number: int) -> Location:
        return self.location / "_versions" / f"{number:010d}.json"

    def exists(self) -> bool:
        return self._version_file(1).exists()

    def version(self, number: int) -> Version:
        return Version(**json.loads(self._version_file(number).read_text()))

    def current(self) -> Version:
        """Return the latest version. Numbers are contiguous, so binary search avoids a listing."""
        low, high = 0, 1
        while self._version_file(high).exists():
            low, high = high, high * 2
        while high - low > 1:
            mid = (low + high) // 2
            if self._version_file(mid).exists():
                low = mid
            else:
                high = mid
        return self.version(low) if low else UNPUBLISHED

    def note(self, name: str) -> object:
        """Return the current version's metadata value for ``name``, or None if it is not set."""
        return self.current().notes.get(name)

    def unused_folders(self) -> list[str]:
        """List data paths the current version does not use. Delete them only while no job runs."""
        referenced = self.current().folders
        names = [name for name in self.location.children() if name.startswith("data-")]
        return [(self.location / name).path for name in names if name not in referenced]

    def _published(self) -> Version:
        version = self.current()
        if version is UNPUBLISHED:
            raise FileNotFoundError(f"nothing is published at {self.location.path}")
        return version

    def _fill_new_folder(self, write: Callable[[Location], None]) -> UniqueFolder:
        folder = UniqueFolder(self.location, "data")
        try:
            write(folder)
        except Exception:
            folder.discard()
            raise
        return folder

    def _commit(self, version: Version) -> Version:
        self._version_file(version.number).create_text(json.dumps(asdict(version)))
        return version


class Export(VersionedLocation):
    """A versioned set of files for a downstream system, such as a dashboard."""

    def replace(
        self, write: Callable[[Location], None], notes: Mapping | None = None
    ) -> Location:
        """Call ``write`` on a new folder and commit that folder as the current export."""
        number = self.current().number + 1
        folder = self._fill_new_folder(write)
        self._commit(Version(number, [folder.name], notes=dict(notes or {})))
        return self.location / folder.name

    def folder(self) -> Location:
        """Return the folder containing the current export."""
        return self.location / self._published().folders[0]


@dataclass(frozen=True)
class StagedWrite:
    """Data that has been written and validated but not yet committed."""

    folder: UniqueFolder
    schema: dict


class Table(VersionedLocation):
    """A versioned Parquet table."""

    def read(self, number: int | None = None, keys: str = "true") -> DataFrame:
        """Read the current version, or version ``number`` if given.

        ``keys`` is a SQL predicate on key columns only. It is pushed down to every patch scan.
        """
        return self._overlay(
            self._published() if number is None else self.version(number), keys
        )

    def companion(self, name: str) -> "Table":
        """Return an auxiliary table stored inside this table's folder."""
        return Table(self.spark, (self.location / name).path)

    def create(self, schema: StructType) -> "Table":
        """Create an empty table if it does not exist."""
        if not self.exists():
            self._commit(Version(1, [], schema.toNullable().jsonValue()))
        return self

    def draft(self, df: DataFrame, check: DataCheck | None = None) -> StagedWrite:
        """Stage and validate ``df``, so several tables can be written before any is committed."""

        def write(folder: Location) -> None:
            df.write.parquet(folder.path, compression=COMPRESSION)
            if check:
                check(self.spark.read.schema(df.schema).parquet(folder.path))

        return StagedWrite(self._fill_new_folder(write), df.schema.jsonValue())

    def publish(self, staged: StagedWrite, notes: Mapping | None = None) -> Version:
        """Commit a staged write as the full contents of the table."""
        number = self.current().number + 1
        folders = [staged.folder.name]
        return self._commit(
            Version(number, folders, staged.schema, notes=dict(notes or {}))
        )

    def replace(
        self,
        df: DataFrame,
        check: DataCheck | None = None,
        notes: Mapping | None = None,
    ) -> Version:
        """Overwrite the table. ``df`` may be derived from the table itself."""
        return self.publish(self.draft(df, check), notes)

    def update(
        self,
        transform: Callable[[DataFrame], DataFrame],
        notes: Mapping | None = None,
        added_columns: Sequence[str] = (),
        check: DataCheck | None = None,
    ) -> Version:
        """Rewrite the table with ``transform``, preserving its schema and metadata.

        New columns produced by ``transform`` are dropped unless listed in ``added_columns``.
        """
        base = self._published()
        existing_df = self.read(base.number)
        updated_df = transform(existing_df)
        new_fields = [
            updated_df.schema[name]
            for name in added_columns
            if name not in existing_df.columns
        ]
        staged = self.draft(
            updated_df.to(StructType([*existing_df.schema, *new_fields])), check
        )
        folders = [staged.folder.name]
        notes = base.notes | dict(notes or {})
        return self._commit(
            Version(base.number + 1, folders, staged.schema, notes=notes)
        )

    def upsert(
        self,
        df: DataFrame,
        key: Sequence[str],
        check: DataCheck | None = None,
        notes: Mapping | None = None,
        spread_by: str | None = None,
        in_key_order: bool = False,
    ) -> Version:
        """Replace all existing rows whose non-null ``key`` occurs in ``df``, and insert the rest.

        Only ``df`` is written, as a patch, so the cost scales with the change and not the table.
        ``in_key_order`` adds a sort on write, which lets selective key reads skip most files.
        """
        base, key = self.current(), list(key)
        if base.key and base.key != key:
            raise ValueError(f"{self.location.path} is keyed by {base.key}, not {key}")
        if base.schema:
            df = df.to(StructType.fromJson(base.schema).toNullable())
        patch = self.draft(df.orderBy(*key) if in_key_order else df, check)
        folders = [*base.folders, patch.folder.name]
        notes = base.notes | dict(notes or {})
        patched = Version(base.number + 1, folders, patch.schema, key, notes, spread_by)
        version = self._commit(self._folded(patched, in_key_order))
        if patch.folder.name not in version.folders:
            patch.folder.discard()
        return version

    def _folded(self, version: Version, in_key_order: bool) -> Version:
        sizes = [(self.location / name).size() for name in version.folders]
        start = len(sizes) - 1
        while start > 0 and sum(sizes[start:]) >= COMPACTION_RATIO * sizes[start - 1]:
            start -= 1
        if start == len(sizes) - 1:
            return version
        merged_df = self._overlay(replace(version, folders=version.folders[start:]))
        compacted = self.draft(
            merged_df.orderBy(*version.key) if in_key_order else merged_df
        )
        return replace(
            version, folders=[*version.folders[:start], compacted.folder.name]
        )

    def _overlay(self, version: Version, keys: str = "true") -> DataFrame:
        reader = self.spark.read.schema(StructType.fromJson(version.schema))
        key = version.key
        if not version.folders:
            return reader.parquet().limit(0)
        paths = [(self.location / name).path for name in reversed(version.folders)]
        newest_first = [reader.parquet(path).filter(keys) for path in paths]
        live_dfs = newest_first[:1]
        for index, layer_df in enumerate(newest_first[1:], start=1):
            newer_keys_df = reduce(DataFrame.union, newest_first[:index]).select(*key)
            if version.spread_by:
                live_df = join_lookup(
                    layer_df,
                    newer_keys_df.distinct(),
                    key,
                    "left_anti",
                    version.spread_by,
                )
            else:
                live_df = layer_df.join(newer_keys_df, key, "left_anti")
            live_dfs.append(live_df)
        return reduce(DataFrame.unionByName, live_dfs)
