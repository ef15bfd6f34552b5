"""Read corpus tables such as ``documents``, ``labels`` and ``benchmark`` from a directory."""

from pyspark.sql import DataFrame, SparkSession

from patronage.llm.columns import in_fold
from patronage.operators.sizing import get_source_bytes
from patronage.sources.files import Location

# A table of this size has enough work for all cores, but may be one row group read by one task.
REPARTITION_BYTES_RANGE = range(2**21, 2**26)

_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def use_small_batches(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python to 8 MiB, unless the session already sets a limit.

    Spark's default suits short rows. Batches of long texts are held in several off-heap copies,
    adding hundreds of megabytes per executor. This setting does not affect the results.
    """
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, "8m")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet((Location(spark, data_dir) / f"{name}.parquet").path)


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all documents, repartitioning small tables across the cores but not large ones."""
    use_small_batches(spark)
    docs = read_table(spark, data_dir, "documents")
    if get_source_bytes(docs) in REPARTITION_BYTES_RANGE:
        return docs.repartition(spark.sparkContext.defaultParallelism)
    return docs


def read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the quality labels, excluding the 20% holdout fold."""
    return read_table(spark, data_dir, "labels").filter(~in_fold(0, 5))
