"""Read-only data that tasks memory-map, so that an executor holds one copy, not one per core."""

from typing import NamedTuple

import numpy as np
from pyspark import SparkFiles
from pyspark.sql import SparkSession

from patronage.sources.scratch import new_scratch_folder


def broadcast_file(spark: SparkSession, label: str, content: bytes) -> str:
    """Distribute a file to all executors and return its name for ``SparkFiles.get``.

    The file stays in scratch storage until the application exits, so that executors added later
    can fetch it.
    """
    folder = new_scratch_folder(spark, label)
    file = folder / f"{folder.name}.bin"
    file.create_bytes(content)
    folder.discard_at_exit()
    spark.sparkContext.addFile(file.path)
    return file.name


class BroadcastArray(NamedTuple):
    """A memory-mapped array backed by a file distributed with :func:`broadcast_file`."""

    file: str
    dtype: np.dtype
    shape: tuple[int, ...]

    @property
    def value(self) -> np.ndarray:
        return np.asarray(
            np.memmap(SparkFiles.get(self.file), self.dtype, "r", shape=self.shape)
        )


def broadcast_array(
    spark: SparkSession, label: str, array: np.ndarray
) -> BroadcastArray:
    return BroadcastArray(
        broadcast_file(spark, label, array.tobytes()), array.dtype, array.shape
    )
