"""Locate and count documents in flat token files that have no index."""

from collections.abc import Iterator
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from patronage.llm.batches import to_list_array
from patronage.operators.sizing import choose_task_count
from patronage.sources.scratch import materialize

BLOCK_TOKENS = 2**22
MAX_BLOCKS_PER_TASK = 32


def list_token_files(spark: SparkSession, path: str) -> DataFrame:
    """List the ``path`` and byte ``length`` of files in a folder or glob without opening them."""
    return spark.read.format("binaryFile").load(path).select("path", "length")


def resolve_file_system(path: str) -> tuple[FileSystem, str]:
    """Resolve a Spark path to an Arrow file system and the path within it."""
    return FileSystem.from_uri(
        path if path.startswith("/") else quote(path, safe=":/@")
    )


def _find_document_ends(
    blocks: DataFrame, separator: int, dtype: np.dtype
) -> DataFrame:
    """Find the document end offsets within each block. EOF ends an unterminated document."""

    def scan_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_index, block in enumerate(batch.to_pylist()):
                fs, path = resolve_file_system(block["path"])
                with fs.open_input_file(path) as file:
                    file.seek(block["first"] * dtype.itemsize)
                    content = file.read_buffer(block["size"] * dtype.itemsize)
                tokens = np.frombuffer(content, dtype, block["size"])
                ends = np.flatnonzero(tokens == separator)
                if (
                    block["first"] + len(tokens) == block["file_tokens"]
                    and tokens[-1] != separator
                ):
                    ends = np.append(ends, len(tokens))
                if len(ends):
                    ends_array = to_list_array(ends[None].astype(np.int32))
                    yield batch.slice(row_index, 1).append_column("ends", ends_array)

    return blocks.mapInArrow(scan_blocks, f"{blocks.schema.toDDL()}, ends array<int>")


def scan_documents(
    files: DataFrame,
    separator: int,
    token_type: str = "<u2",
    block_tokens: int = BLOCK_TOKENS,
) -> DataFrame:
    """Return ``path``, ``ordinal``, ``start``, ``n_tokens`` and ``is_terminated`` per document.

    ``files`` lists the ``path`` and ``length`` of files containing only token ids of NumPy dtype
    ``token_type``. Blocks are read independently, so even one huge file is scanned in parallel on
    all executors. A prefix scan over per-block summaries then gives each block the number of
    preceding documents and where the last one ended, so documents can span any number of blocks.

    Ordinals and start offsets are 0-based per file, and ``n_tokens`` excludes the ``separator``.
    Consecutive separators produce an empty document. Tokens after the last separator form an
    unterminated document, and a trailing partial token is ignored. Empty files and rows with a null
    path or length produce no documents. Duplicate paths are read once, extra columns are ignored,
    and empty input returns an empty result.
    """
    dtype = np.dtype(token_type)
    file_sizes = (
        files.filter(f"path IS NOT NULL AND length >= {dtype.itemsize}")
        .groupBy("path")
        .agg(F.expr(f"max(length) div {dtype.itemsize} AS file_tokens"))
    )
    blocks = file_sizes.selectExpr(
        "*", f"explode(sequence(0L, file_tokens - 1, {block_tokens})) AS first"
    ).selectExpr("*", f"least({block_tokens}, file_tokens - first) AS size")
    n_tasks = choose_task_count(
        files.sparkSession, blocks.count(), 1, MAX_BLOCKS_PER_TASK
    )
    scanned_blocks = materialize(
        _find_document_ends(blocks.repartition(n_tasks), separator, dtype)
    )

    summaries = scanned_blocks.selectExpr(
        "path",
        "first",
        "size(ends) AS n_ends",
        "first + element_at(ends, -1) + 1 AS next_start",
    )
    preceding_window = (
        Window.partitionBy("path")
        .orderBy("first")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    block_offsets = summaries.select(
        "path",
        "first",
        F.coalesce(F.sum("n_ends").over(preceding_window), F.lit(0)).alias("n_before"),
        F.coalesce(F.max("next_start").over(preceding_window), F.lit(0)).alias(
            "open_start"
        ),
    )
    spans = (
        "transform(ends, (stop, i) -> named_struct('ordinal', n_before + i, 'stop', first + stop,"
        " 'start', if(i = 0, open_start, first + ends[i - 1] + 1)))"
    )
    return (
        scanned_blocks.join(block_offsets, ["path", "first"])
        .selectExpr("path", "file_tokens", f"inline({spans})")
        .selectExpr(
            "path",
            "ordinal",
            "start",
            "stop - start AS n_tokens",
            "stop < file_tokens AS is_terminated",
        )
    )


def compute_file_totals(documents: DataFrame) -> DataFrame:
    """Aggregate :func:`scan_documents` by ``path``: ``n_documents``, ``n_tokens``, ``longest``."""
    return documents.groupBy("path").agg(
        F.count("*").alias("n_documents"),
        F.sum("n_tokens").alias("n_tokens"),
        F.max("n_tokens").alias("longest"),
    )
