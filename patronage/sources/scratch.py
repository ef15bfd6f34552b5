"""Intermediate results, written to the shared folder named by ``spark.checkpoint.dir``.

A written table outlives any executor, cuts the lineage, is read column by column and tells the
optimizer its true size. That makes it the way to share a result between several branches or passes.
"""

import atexit
import functools
import tempfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from patronage.session import is_local_mode
from patronage.sources.files import UniqueFolder, Location

SCRATCH_SETTING = "spark.checkpoint.dir"

_SCOPE: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


@functools.cache
def _get_local_scratch_root() -> str:
    temp_dir = tempfile.TemporaryDirectory(
        prefix="patronage-", ignore_cleanup_errors=True
    )
    atexit.register(temp_dir.cleanup)
    return temp_dir.name


def get_scratch_root(spark: SparkSession) -> str:
    """Return the scratch root shared by all executors. It must be set except in local mode."""
    shared_dir = (
        spark.conf.get(SCRATCH_SETTING, None) or spark.sparkContext.getCheckpointDir()
    )
    if shared_dir:
        return shared_dir
    if is_local_mode(spark):
        return _get_local_scratch_root()
    raise RuntimeError(
        f"set {SCRATCH_SETTING} to a folder that all executors can reach"
    )


def new_scratch_folder(spark: SparkSession, label: str) -> UniqueFolder:
    """Return a unique folder location under the scratch root."""
    return UniqueFolder(Location(spark, get_scratch_root(spark)), f"patronage-{label}")


def _write_and_read(rows: DataFrame, folder: Location) -> DataFrame:
    rows.write.parquet(folder.path)
    return folder.spark.read.schema(rows.schema).parquet(folder.path)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete everything :func:`materialize` writes in this block on exit, even after an error.

    Can also decorate a job that publishes its results and returns no intermediate DataFrame.
    """
    with ExitStack() as stack:
        stack.callback(_SCOPE.reset, _SCOPE.set(stack))
        yield


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to scratch storage and return a DataFrame backed by those files.

    The files are deleted when the innermost :func:`scratch_scope` ends, or else at process exit.
    """
    if (stack := _SCOPE.get()) is not None:
        return stack.enter_context(materialized(rows))
    folder = new_scratch_folder(rows.sparkSession, "stage")
    materialized_df = _write_and_read(rows, folder)
    folder.discard_at_exit()
    return materialized_df


@contextmanager
def materialized(
    rows: DataFrame, spark: SparkSession | None = None
) -> Iterator[DataFrame]:
    """Like :func:`materialize`, but delete the files at the end of the ``with`` block.

    The result is read back in ``spark``, which defaults to the session of ``rows``.
    """
    folder = new_scratch_folder(spark or rows.sparkSession, "stage")
    try:
        yield _write_and_read(rows, folder)
    finally:
        folder.discard()


def materialize_steps(
    rows: DataFrame, steps: Iterable[Callable[[DataFrame], DataFrame]]
) -> DataFrame:
    """Apply ``steps`` in order, materializing each result, and return the last one.

    Each result is deleted as soon as the next is written, so at most two are on disk at a time.
    Anything a step materializes internally is deleted when that step ends.
    """
    previous_folder = None
    for step in steps:
        folder = new_scratch_folder(rows.sparkSession, "stage")
        with scratch_scope():
            rows = _write_and_read(step(rows), folder)
        folder.discard_at_exit()
        if previous_folder:
            previous_folder.discard()
        previous_folder = folder
    return rows


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], ddl: str
) -> DataFrame:
    """Create a small DataFrame, e.g. of model parameters, that needs no Python worker to read."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
