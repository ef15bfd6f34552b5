"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory containing the
``labels`` and ``benchmark`` tables. All stages but the last preserve the input columns, including
any extra ones. Every stage returns an empty DataFrame for empty input.
"""

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.llm.corpus import (
    read_documents,
    read_table,
    read_training_labels,
    use_small_batches,
)
from patronage.llm.decontamination import drop_contaminated
from patronage.llm.packing import pack_documents
from patronage.llm.quality import drop_low_quality
from patronage.llm.secret_examples import generate_synthetic_findings
from patronage.llm.secret_scan import fit_secret_forest, redacted_text
from patronage.llm.simhash import drop_near_duplicates
from patronage.llm.tokens import get_default_vocabulary_path
from patronage.session import get_session
from patronage.sources.scratch import materialize_steps


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects or that have null or empty text.

    Duplicate documents get the same classification.
    """
    use_small_batches(spark)
    return drop_low_quality(docs, read_training_labels(spark, sf_dir))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the smallest id in each group.

    Identical rows count as duplicates, and all null and empty texts form a single group.
    """
    use_small_batches(spark)
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item, along with all rows that share their id.

    Null and empty texts are kept.
    """
    use_small_batches(spark)
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials with a placeholder and recompute ``n_chars`` (null for null text).

    All rows are kept, including duplicates.
    """
    forest = fit_secret_forest(generate_synthetic_findings(spark))
    redacted = docs.withColumn("text", redacted_text(forest, path_column="source"))
    return redacted.withColumn("n_chars", F.length("text").cast("long"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids and position in a 2,048-token sequence.

    All rows are packed, including duplicates. Null or empty text produces only the end token.
    """
    use_small_batches(spark)
    return pack_documents(docs, get_default_vocabulary_path())


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("secret_scan", redact_secrets),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing intermediate results as Parquet."""
    *filter_stages, final_stage = (
        partial(stage, spark, sf_dir=sf_dir) for _, stage in STAGES
    )
    return final_stage(materialize_steps(read_documents(spark, sf_dir), filter_stages))


def main() -> None:
    parser = argparse.ArgumentParser(
        description="From raw documents to packed training sequences."
    )
    parser.add_argument(
        "data", help="folder with the documents, labels and benchmark tables"
    )
    parser.add_argument("output", help="new Parquet folder for the packed pieces")
    args = parser.parse_args()
    run(get_session("corpus pipeline"), args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
