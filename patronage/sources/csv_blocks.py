"""Split CSV files of any size into records in parallel, with support for multiline fields.

An unquoted LF, CRLF or CR ends a record. A position is unquoted if an even number of quotes
precedes it. The first pass counts quotes per block, so the second can start each block in the
correct quote state and merge its lines. Only records that span block boundaries are shuffled.
"""

import sys
from collections.abc import Iterator, Mapping
from functools import partial
from itertools import chain, groupby, islice, starmap
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.functions import text_literal
from patronage.schemas import DataQualityError
from patronage.sources.files import Location

cloudpickle.register_pickle_by_value(sys.modules[__name__])

TASK_BYTES = 2**27

# Without a limit, any amount of data between two stray quotes would be read as a single record.
MAX_RECORD_BYTES = 2**26

_SNIFF_BYTES = 2**16
_ARROW_BATCH_ROWS = 4096

_QUOTE_COUNT_EXPR = """octet_length(line) - octet_length(replace(line, '"'))"""
_RECORD_PATTERN = r'(?:[^"\r\n]++|"[^"]*+")++'


class _BlockLayout(NamedTuple):
    """Block metadata from the first pass, with at most one entry per task.

    ``continuing`` maps each (file, block) that starts inside quotes to the block where its open
    record began. ``late_headers`` maps a file to its header's block when leading blank lines push
    the header past block 0.
    """

    continuing: Mapping[tuple[str, int], int]
    late_headers: Mapping[str, int]


def _read_lines(spark: SparkSession, path: str, task_bytes: int) -> DataFrame:
    """Read each ``line`` with its terminator, source ``file`` and ``block`` offset.

    The detected line separator affects partition balance, but never the resulting records.
    """
    unquoted = b"".join(Location(spark, path).head(_SNIFF_BYTES).split(b'"')[::2])
    line_sep = "\r" if unquoted.count(b"\r") > 2 * unquoted.count(b"\n") else "\n"
    read_session = spark.newSession()
    read_session.conf.set("spark.sql.files.maxPartitionBytes", task_bytes)
    lines = read_session.read.text(path, lineSep=line_sep).select(
        F.expr("_metadata.file_path AS file"),
        F.expr("_metadata.file_block_start AS block"),
        F.concat(F.validate_utf8("value"), F.lit(line_sep)).alias("line"),
    )
    # Each query would recompute file splits from its own settings and the available executors.
    # Converting to a JVM RDD pins the splits, so both passes see the same blocks.
    pinned_jdf = spark._jsparkSession.createDataFrame(
        lines._jdf.rdd(), lines._jdf.schema()
    )
    return DataFrame(pinned_jdf, spark)


def _scan_block_layout(lines: DataFrame) -> _BlockLayout:
    block_stats = lines.groupBy("file", "block").agg(
        F.expr(f"count_if(({_QUOTE_COUNT_EXPR}) % 2 = 1) AS n_odd_lines"),
        F.expr(r"any(trim(LEADING '\r\n' FROM line) != '') AS has_text"),
    )
    layout = _BlockLayout({}, {})
    for file, file_blocks in groupby(sorted(block_stats.collect()), itemgetter(0)):
        start_block, has_header = None, False
        for _, block, n_odd_lines, has_text in file_blocks:
            if has_text and block and not has_header:
                layout.late_headers[file] = block
            has_header |= has_text
            if starts_in_quotes := start_block is not None:
                layout.continuing[file, block] = start_block
            if n_odd_lines:
                start_block = block if (starts_in_quotes + n_odd_lines) % 2 else None
        if start_block is not None:
            raise DataQualityError(f"{file} has a stray or unclosed quote")
    return layout


def _merge_quoted_lines(
    layout: _BlockLayout, lines: Iterator[tuple]
) -> Iterator[tuple]:
    """Merge each block's lines until quotes balance, tagging fragments of cross-block records."""
    for (file, block), block_lines in groupby(lines, itemgetter(0, 1)):
        start_block = layout.continuing.get((file, block))
        in_quotes, buffer = start_block is not None, []
        header_pending = block == layout.late_headers.get(file, 0)
        for _, _, line in block_lines:
            buffer.append(line)
            in_quotes ^= line.count(b'"') % 2
            if not in_quotes:
                text = b"".join(buffer)
                yield file, block, start_block, header_pending, text
                header_pending = header_pending and not text.strip(b"\r\n")
                start_block, buffer = None, []
        if buffer:
            yield file, block, (
                block if start_block is None else start_block
            ), header_pending, b"".join(buffer)


def _merge_quoted_line_batches(
    layout: _BlockLayout, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    names = ["file", "block", "began_in", "has_header", "text"]
    types = [pa.string(), pa.int64(), pa.int64(), pa.bool_(), pa.binary()]
    columns = (
        [c.to_numpy(zero_copy_only=False).tolist() for c in b.columns] for b in batches
    )
    merged_lines = _merge_quoted_lines(
        layout, chain.from_iterable(starmap(zip, columns))
    )
    while rows := list(islice(merged_lines, _ARROW_BATCH_ROWS)):
        yield pa.record_batch(list(zip(*rows)), schema=pa.schema(zip(names, types)))


def _reassemble_split_records(fragments: DataFrame) -> DataFrame:
    size_expr = "sum(length(text)) OVER (PARTITION BY file, began_in) AS size"
    error_expr = "raise_error('malformed record in ' || file)"
    sorted_texts = "sort_array(collect_list(struct(block, string(text) AS text))).text"
    return (
        fragments.selectExpr("*", size_expr)
        .filter(f"IF(size <= {MAX_RECORD_BYTES}, true, {error_expr})")
        .groupBy("file", "began_in")
        .agg(
            F.expr("any(has_header) AS has_header"),
            F.expr(f"array_join({sorted_texts}, '') AS text"),
        )
        .drop("began_in")
    )


def read_records(
    spark: SparkSession, path: str, task_bytes: int = TASK_BYTES
) -> DataFrame:
    """Read each ``record`` with its source ``file``, skipping headers and blank records.

    Each task reads about ``task_bytes``. Raises eagerly if a file has an odd number of quotes.
    """
    lines = _read_lines(spark, path, task_bytes)
    layout = _scan_block_layout(lines)

    def merge_lines(df: DataFrame) -> DataFrame:
        return df.withColumn("line", F.col("line").cast("binary")).mapInArrow(
            partial(_merge_quoted_line_batches, layout),
            "file string, block long, began_in long, has_header boolean, text binary",
        )

    complete_records = merge_lines(lines).filter("began_in IS NULL")
    texts = complete_records.selectExpr("file", "has_header", "string(text) AS text")
    if spanned_blocks := {
        block
        for (_, last), first in layout.continuing.items()
        for block in (first, last)
    }:
        fragments = merge_lines(
            lines.filter(f"block IN ({', '.join(map(str, spanned_blocks))})")
        )
        texts = texts.union(
            _reassemble_split_records(fragments.filter("began_in IS NOT NULL"))
        )
    explode_expr = f"posexplode(regexp_extract_all(text, {text_literal(_RECORD_PATTERN)}, 0)) AS (place, record)"
    return (
        texts.selectExpr("file", "has_header", explode_expr)
        .filter("place > 0 OR NOT has_header")
        .select("file", "record")
    )
