"""String lookup index, stored as sorted digests that executors memory-map and binary search."""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronage.llm.batches import sizes_to_parent_indices, concat_ranges
from patronage.llm.shared_files import broadcast_file
from patronage.sources.scratch import materialized

# Target size of an index segment. Only one segment is held in memory at a time.
SEGMENT_BYTES = 2**25

# Each executor keeps a copy on local disk, which scales to a few hundred million entries.
MAX_INDEX_BYTES = 2**34


def _search_segment(
    segment: pa.RecordBatch, keys: pa.Array, digests: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the indices of the ``keys`` found in the segment and of their matching entries."""
    segment_digests = segment["digest"].to_numpy()
    starts = np.searchsorted(segment_digests, digests, "left")
    counts = np.searchsorted(segment_digests, digests, "right") - starts
    key_indices = sizes_to_parent_indices(counts)
    entry_indices = concat_ranges(starts, counts)
    is_match = np.asarray(
        pc.equal(keys.take(key_indices), segment["key"].take(entry_indices))
    )
    return key_indices[is_match], entry_indices[is_match]


def _lookup_longest_matches(files: Sequence[str], probes: pa.Array) -> pa.Array:
    keys, digests = pc.list_flatten(probes).flatten()
    digests = digests.to_numpy()
    row_indices = sizes_to_parent_indices(pc.list_value_length(probes).to_numpy())
    segment_ids = digests % len(files)
    hits, values = [], []
    for segment_id, filename in enumerate(files):
        segment = pa.ipc.open_file(pa.memory_map(SparkFiles.get(filename))).get_batch(0)
        probe_indices = np.flatnonzero(segment_ids == segment_id)
        key_indices, entry_indices = _search_segment(
            segment, keys.take(probe_indices), digests[probe_indices]
        )
        hits.append(probe_indices[key_indices])
        values.append(segment["value"].take(entry_indices))

    hit_indices = np.concatenate(hits)
    keys = keys.take(hit_indices)
    values = pa.concat_arrays(values)
    longest_first = np.lexsort((hit_indices, -pc.utf8_length(keys).to_numpy()))
    matched_rows, first_indices = np.unique(
        row_indices[hit_indices[longest_first]], return_index=True
    )
    best_matches = np.full(len(probes), -1)
    best_matches[matched_rows] = longest_first[first_indices]
    take_indices = pa.array(best_matches, mask=best_matches < 0)
    return pa.StructArray.from_arrays(
        [keys.take(take_indices), values.take(take_indices)], ["key", "value"]
    )


def _serialize_segment(segment: pa.Table) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_file(sink, segment.schema) as writer:
        columns = [column.combine_chunks() for column in segment.columns]
        writer.write_batch(pa.record_batch(columns, schema=segment.schema))
    return sink.getvalue().to_pybytes()


@dataclass(frozen=True)
class DigestIndex:
    """Arrow ``files`` of digest, key and value, sorted by digest and distributed to executors.

    Tasks on the same host share the memory-mapped pages and load only those a lookup touches.
    Lookups never shuffle the input rows.
    """

    files: Sequence[str]
    digest: Callable[[Column], Column]

    @classmethod
    def build(
        cls,
        entries: DataFrame,
        digest: Callable[[Column], Column] = F.xxhash64,
        segment_bytes: int = SEGMENT_BYTES,
    ) -> "DigestIndex":
        """Build an index from non-null ``key`` and ``value`` strings. Keys must be unique."""
        spark = entries.sparkSession
        total_bytes = (
            entries.selectExpr("sum(16 + octet_length(key || value))").first()[0] or 1
        )
        if total_bytes > MAX_INDEX_BYTES:
            raise ValueError(
                f"a list of {total_bytes} bytes is too large to copy to every executor"
            )
        n_segments = math.ceil(total_bytes / segment_bytes)

        hashed = entries.select(digest(F.col("key")).alias("digest"), "key", "value")
        segmented = hashed.withColumn("segment", F.pmod("digest", F.lit(n_segments)))
        partitioned = segmented.repartition(n_segments, "segment").sortWithinPartitions(
            "segment"
        )
        files = []
        with materialized(partitioned) as staged:
            for segment_id in range(n_segments):
                segment = (
                    staged.filter(f"segment = {segment_id}").drop("segment").toArrow()
                )
                files.append(
                    broadcast_file(
                        spark, "digests", _serialize_segment(segment.sort_by("digest"))
                    )
                )
        return cls(files, digest)

    def longest_listed(self, keys: Column) -> Column:
        """Return the ``key`` and ``value`` of the longest string in ``keys`` found in the index.

        Both are null if nothing matches, and ties go to the first string. Digest matches are
        verified by comparing the strings, so hash collisions cannot cause false positives.
        """
        files = self.files

        def search(probes: pa.Array) -> pa.Array:
            return _lookup_longest_matches(files, probes)

        probes = F.transform(
            keys,
            lambda key: F.struct(key.alias("key"), self.digest(key).alias("digest")),
        )
        return F.arrow_udf(search, "key string, value string")(probes)
