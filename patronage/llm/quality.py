"""Quality classifier using kernel ridge regression on text statistics, with calibration."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronage.llm.batches import to_list_array, to_matrix
from patronage.llm.columns import MAX_BROADCAST_IDS, filter_by_id
from patronage.llm.text_statistics import STATISTICS, text_statistics
from patronage.sources.scratch import materialize, materialized

MIN_QUALITY_SCORE = 0.3

# Bin width for calibrating ridge scores, which fall roughly between 0 and 1.
CALIBRATION_STEP = 1e-3


@dataclass(frozen=True)
class FourierFeatures:
    """Random Fourier features that approximate a Gaussian kernel (Rahimi and Recht, 2007)."""

    mean: np.ndarray
    scale: np.ndarray
    frequencies: np.ndarray

    @classmethod
    def draw(
        cls,
        mean: np.ndarray,
        scale: np.ndarray,
        n_features: int,
        bandwidth: float,
        seed: int,
    ) -> "FourierFeatures":
        samples = np.random.default_rng(seed).standard_normal(
            (len(mean), n_features // 2)
        )
        return cls(mean, scale, samples / bandwidth)

    def __call__(self, statistics: np.ndarray) -> np.ndarray:
        angles = (statistics - self.mean) / self.scale @ self.frequencies
        return np.hstack([np.cos(angles), np.sin(angles)]) / np.sqrt(angles.shape[1])


@dataclass(frozen=True)
class QualityModel:
    """Ridge ``weights`` and a monotonic calibration curve from ridge scores to probabilities."""

    features: FourierFeatures
    weights: np.ndarray
    base_rate: float
    knots: np.ndarray
    chances: np.ndarray

    def score(self, statistics: Column) -> Column:
        """Predict P(label = 1) from :func:`text_statistics`. Text with no words scores 0."""

        def predict_proba(batch: pa.Array) -> pa.Array:
            values = to_matrix(batch)
            raw_scores = self.base_rate + self.features(values) @ self.weights
            has_words = values[:, STATISTICS.index("log_words")] > 0
            return pa.array(
                np.interp(raw_scores, self.knots, self.chances).clip(0, 1) * has_words
            )

        return F.arrow_udf(predict_proba, "double")(statistics)


def isotonic_regression(values: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Fit a non-decreasing sequence to ``values`` with the pool adjacent violators algorithm."""
    pools: list[tuple[float, float, int]] = []
    for mean, weight in zip(values, weights):
        size = 1
        while pools and pools[-1][0] > mean:
            prev_mean, prev_weight, prev_size = pools.pop()
            mean = (mean * weight + prev_mean * prev_weight) / (weight + prev_weight)
            weight, size = weight + prev_weight, size + prev_size
        pools.append((mean, weight, size))
    return np.repeat([mean for mean, _, _ in pools], [size for _, _, size in pools])


def compute_normal_equations(
    examples: DataFrame, features: FourierFeatures, base_rate: float
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the Gram matrix ``X.T @ X`` and ``X.T @ y`` for features X and centred labels y.

    Partial sums are computed per partition, then merged using one group per matrix row.
    """

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = None
        for batch in batches:
            design = features(to_matrix(batch["statistics"]))
            products = design.T @ np.column_stack(
                [design, batch["label"].to_numpy() - base_rate]
            )
            sums = products if sums is None else sums + products
        if sums is not None:
            yield pa.record_batch(
                {"place": np.arange(len(sums)), "sums": to_list_array(sums)}
            )

    def merge_sums(rows: pa.Table) -> pa.Table:
        total = to_matrix(rows["sums"]).sum(axis=0, keepdims=True)
        return pa.table({"place": rows["place"][:1], "sums": to_list_array(total)})

    schema = "place long, sums array<double>"
    rows = (
        examples.mapInArrow(compute_partial_sums, schema)
        .groupBy("place")
        .applyInArrow(merge_sums, schema)
    )
    augmented_matrix = to_matrix(rows.toArrow().sort_by("place")["sums"])
    return augmented_matrix[:, :-1], augmented_matrix[:, -1]


def _fit_calibration(
    examples: DataFrame,
    features: FourierFeatures,
    gram_inverse: np.ndarray,
    weights: np.ndarray,
    base_rate: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit isotonic calibration on leave-one-out scores and return its knots and probabilities."""

    def predict_leave_one_out(statistics: pa.Array, labels: pa.Array) -> pa.Array:
        design = features(to_matrix(statistics))
        leverage = np.einsum("ij,ij->i", design @ gram_inverse, design)
        influence = leverage * (labels.to_numpy() - base_rate)
        return pa.array(
            (base_rate + (design @ weights - influence) / (1 - leverage)).clip(-1, 2)
        )

    score = F.arrow_udf(predict_leave_one_out, "double")("statistics", "label")
    binned = examples.select(F.round(score / CALIBRATION_STEP).alias("step"), "label")
    bin_stats = binned.groupBy("step").agg(F.avg("label"), F.count("*"))
    bins, positive_rates, counts = np.array(sorted(bin_stats.collect())).T
    return bins * CALIBRATION_STEP, isotonic_regression(positive_rates, counts)


def fit_quality(
    statistics: DataFrame,
    labels: DataFrame,
    n_features: int = 384,
    bandwidth: float = 5.0,
    l2_penalty: float = 0.03,
    seed: int = 0,
) -> QualityModel:
    """Fit on all rows of ``statistics`` whose ``doc_id`` has a ``quality`` of 0 or 1 in ``labels``.

    ``bandwidth`` is measured in standard deviations of the statistics. Null ids and null or
    non-binary labels are ignored. Multiple labels for one id are averaged. If no documents are
    labelled, every text with at least one word scores 0.5.
    """
    targets = (
        labels.filter("quality IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.expr("avg(quality) label"))
    )
    joined = statistics.select("doc_id", "statistics").join(targets, "doc_id")
    with materialized(joined.select("statistics", "label")) as examples:
        columns = [F.col("statistics")[i] for i in range(len(STATISTICS))]
        base_rate, mean, scale = examples.select(
            F.avg("label"),
            F.array([F.coalesce(F.avg(column), F.lit(0.0)) for column in columns]),
            # Set a minimum scale so that near-constant statistics do not dominate the distances.
            F.array(
                [F.greatest(F.stddev_pop(column), F.lit(0.05)) for column in columns]
            ),
        ).first()
        features = FourierFeatures.draw(
            *np.array([mean, scale]), n_features, bandwidth, seed
        )
        if base_rate is None:
            weights = np.zeros(n_features // 2 * 2)
            return QualityModel(
                features, weights, 0.5, np.array([0.5]), np.array([0.5])
            )

        gram, moments = compute_normal_equations(examples, features, base_rate)
        gram_inverse = np.linalg.inv(gram + l2_penalty * np.eye(len(gram)))
        weights = gram_inverse @ moments
        calibration = _fit_calibration(
            examples, features, gram_inverse, weights, base_rate
        )
    return QualityModel(features, weights, base_rate, *calibration)


def _compute_statistics(docs: DataFrame) -> DataFrame:
    return docs.select("doc_id", text_statistics("text").alias("statistics"))


def score_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Train a model with :func:`fit_quality` and return each row's ``doc_id`` and ``score``.

    Each text is read once, in full. Scores depend only on the text, so duplicates get the same
    score, and null, empty or blank text scores 0. Rows with a null or duplicate id are scored
    normally. Extra columns are ignored, and empty input produces an empty result.
    """
    statistics = materialize(_compute_statistics(docs))
    model = fit_quality(statistics, labels)
    return statistics.select("doc_id", model.score(F.col("statistics")).alias("score"))


def drop_low_quality(
    docs: DataFrame, labels: DataFrame, min_score: float = MIN_QUALITY_SCORE
) -> DataFrame:
    """Keep rows whose :func:`score_quality` is at least ``min_score``, preserving all columns.

    Statistics are computed twice for labelled texts, which is cheaper than shuffling every text to
    join it with its score.
    """
    can_broadcast = labels.count() <= MAX_BROADCAST_IDS
    examples = filter_by_id(docs, labels, "left_semi") if can_broadcast else docs
    model = fit_quality(_compute_statistics(examples), labels)
    return docs.filter(model.score(text_statistics("text")) >= min_score)
