"""Predefined queries that each apply one operator to a directory of corpus tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.llm.columns import in_fold
from patronage.llm.context_mixing import fit_context_mixing, with_likelihood
from patronage.llm.corpus import read_documents, read_table, read_training_labels
from patronage.llm.decontamination import find_leaks
from patronage.llm.language import fit_language_model, identify_languages
from patronage.llm.neighbours import nearest_neighbours
from patronage.llm.packing import pack_pieces, max_piece_count, tokenize_into_pieces
from patronage.llm.quality import MIN_QUALITY_SCORE, score_quality
from patronage.llm.secret_examples import generate_synthetic_findings
from patronage.llm.secret_scan import find_secrets, fit_secret_forest
from patronage.llm.simhash import find_near_duplicate_groups
from patronage.llm.tokens import get_default_vocabulary_path
from patronage.llm.unigrams import fit_unigrams, compute_unigram_scores
from patronage.llm.url_filter import UrlRules, classify_urls
from patronage.sources.scratch import create_small_df

# Allow/block rules for crawled pages, as (host, path, verdict).
CRAWL_RULES = (
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
)

# DuckDB equivalent of :func:`url_verdicts`.
URL_VERDICTS_SQL = f"""
WITH rules(host, path, verdict) AS (VALUES {", ".join(map(str, CRAWL_RULES))}),
tails AS (
    SELECT page_id, coalesce(substr(url, nullif(strpos(url, '://'), 0) + 3), '') AS tail FROM pages
),
places AS (SELECT page_id, split_part(split_part(tail, '#', 1), '?', 1) AS place FROM tails),
addresses AS (
    SELECT page_id,
           translate(split_part(place, '/', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           substr(place, length(split_part(place, '/', 1)) + 1) AS path
    FROM places
)
SELECT a.page_id, a.host, a.path, r.host || r.path AS rule, coalesce(r.verdict, 'allow') AS verdict
FROM addresses a
LEFT JOIN rules r ON ends_with('.' || a.host, '.' || r.host) AND starts_with(a.path, r.path)
QUALIFY row_number() OVER (PARTITION BY a.page_id ORDER BY length(r.host || r.path) DESC) = 1
"""


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the 10 nearest neighbours of each id divisible by 100."""
    vectors = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(vectors, vectors.filter("vec_id % 100 = 0"), k=10)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's host, path, matching rule and verdict. Pages are allowed by default."""
    rules = create_small_df(
        spark, CRAWL_RULES, "host string, path string, verdict string"
    )
    return classify_urls(read_table(spark, data_dir, "pages"), UrlRules.build(rules))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find documents that contain benchmark items, even with altered numbers, names or units."""
    return find_leaks(
        read_documents(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's quality probability, holding out 20% of labels for evaluation."""
    scores = score_quality(
        read_documents(spark, data_dir), read_training_labels(spark, data_dir)
    )
    predicted = (F.col("score") >= MIN_QUALITY_SCORE).cast("int").alias("predicted")
    return scores.select("doc_id", in_fold(0, 5).alias("held_out"), "score", predicted)


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's position in the training sequences and its token id checksum."""
    docs = read_documents(spark, data_dir)
    pieces = tokenize_into_pieces(docs, get_default_vocabulary_path()).withColumn(
        "ids_crc32", F.crc32("ids")
    )
    return pack_pieces(pieces.drop("ids"), expected_pieces=max_piece_count(docs))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under the context-mixing and unigram models.

    Both models are trained on 80% of the documents.
    """
    docs = read_documents(spark, data_dir)
    held_out = in_fold(1, 5)
    unigram_model = fit_unigrams(docs, ~held_out)
    mixing_model = fit_context_mixing(docs.filter(~held_out))
    scores = with_likelihood(
        spark,
        mixing_model,
        lambda sums: compute_unigram_scores(docs, unigram_model, "doc_id", sums),
    )
    return scores.select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(unigram_model.n_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "bits_per_byte",
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Locate credentials in documents, reporting SHA-256 digests to avoid leaking the values."""
    forest = fit_secret_forest(generate_synthetic_findings(spark))
    return find_secrets(read_documents(spark, data_dir), forest, "source").selectExpr(
        "doc_id",
        "start",
        "length(value) AS length",
        "kind",
        "score",
        "sha2(value, 256) AS sha256",
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the first document in its near-duplicate group."""
    return find_near_duplicate_groups(read_documents(spark, data_dir)).selectExpr(
        "doc_id",
        "lpad(lower(hex(fingerprint)), 16, '0') AS fingerprint",
        "component_id",
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out 25% of documents for evaluation."""
    docs = read_documents(spark, data_dir)
    held_out = in_fold(2, 4)
    predictions = identify_languages(docs, fit_language_model(docs.filter(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )
