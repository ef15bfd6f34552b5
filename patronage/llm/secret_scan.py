"""Credential detection and redaction: patterns extract candidates and a random forest scores them.

Scanning uses only SQL functions, so texts never leave the JVM.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from patronage.functions import double_literal, quoted, text_literal
from patronage.llm.forest import Forest, fit_forest
from patronage.llm.secret_candidates import (
    QUOTES,
    features_sql,
    has_candidate_sql,
    has_parts_sql,
    segments_sql,
)

MIN_SECRET_SCORE = 0.5
PLACEHOLDER = "<REDACTED>"

_SEGMENT_SCHEMA = (
    "struct<plain: string, value: string, kind: string, before: string, after: string>"
)


def fit_secret_forest(
    findings: DataFrame,
    max_findings: int = 100_000,
    n_trees: int = 25,
    max_depth: int = 9,
) -> Forest:
    """Train a random forest on findings labelled with a boolean ``is_secret`` column.

    Requires the ``value``, ``kind``, ``before``, ``after`` and ``path`` columns returned by
    :func:`find_secrets`. Samples at most ``max_findings`` rows. Rows without a value or label are
    ignored; if none remain, the model classifies every candidate as a secret.
    """
    examples = (
        findings.filter("value != ''")
        .selectExpr(
            "struct(value, kind, before, after) AS candidate", "path", "is_secret"
        )
        .selectExpr(
            f"{features_sql('candidate', 'path')} AS features", "is_secret AS label"
        )
    )
    return fit_forest(examples, max_findings, n_trees, max_depth)


def _path_sql(path_column: str | None) -> str:
    return f"CAST({quoted(path_column) if path_column else 'NULL'} AS string)"


def _scored_segments_sql(
    forest: Forest, path_column: str | None, secret_from: float
) -> str:
    """Build SQL that splits the ``text`` column into (``segment``, ``score``) structs.

    The score is null for segments without a candidate. A quoted value that scores below the
    threshold may still contain secrets, so it is split again without its closing quote. Nesting
    depth is bounded by the number of quote types.
    """
    features = features_sql("segment", "doc.path")
    score = (
        f"transform(array({features}), features -> {forest.vote_sql('features')})[0]"
    )
    scored_segment = f"named_struct('segment', segment, 'score', if(segment.value != '', {score}, NULL))"
    doc = f"named_struct('text', text, 'path', {_path_sql(path_column)})"
    root_segment = "struct(struct('', doc.text, 'text', '', ''), NULL)"
    initial = f"array(CAST({root_segment} AS struct<segment: {_SEGMENT_SCHEMA}, score: double>))"
    needs_split = (
        "piece.segment.kind = 'text'"
        f" OR piece.score < {double_literal(secret_from)} AND {has_parts_sql('piece.segment')}"
    )
    segments = segments_sql("piece.segment.plain || piece.segment.value")
    subsegments = f"if({needs_split}, transform({segments}, segment -> {scored_segment}), array(piece))"
    split_step = (
        f"(pieces, depth) -> flatten(transform(pieces, piece -> {subsegments}))"
    )
    scored_segments = f"aggregate(sequence(0, {len(QUOTES)}), {initial}, {split_step})"
    return f"transform(array({doc}), doc -> {scored_segments})[0]"


def find_secrets(
    docs: DataFrame,
    forest: Forest,
    path_column: str | None = None,
    secret_from: float = MIN_SECRET_SCORE,
) -> DataFrame:
    """Return candidates whose score (fraction of trees voting secret) is at least ``secret_from``.

    Output columns are ``doc_id``, ``start`` (0-based character offset), ``value``, ``kind``,
    ``score``, the context ``before`` and ``after``, and ``path`` (from ``path_column``). Use a
    threshold of 0 to get every candidate for review and training. Only candidates are shuffled,
    never full texts.

    Texts are scanned in full regardless of length; null and empty texts have no findings. A null
    path is treated as unknown. Rows are deduplicated on id, text and path, and a null id is treated
    like any other id. Extra columns are ignored, and empty input returns an empty result.
    """
    path = _path_sql(path_column)
    candidates = (
        docs.filter(has_candidate_sql("text"))
        .selectExpr(
            "doc_id",
            f"{path} AS path",
            "xxhash64(text) AS version",
            f"posexplode({_scored_segments_sql(forest, path_column, secret_from)}) AS (place, judged)",
        )
        .selectExpr(
            "doc_id", "path", "version", "place", "judged.score", "judged.segment.*"
        )
        .withColumn("plain", F.length("plain"))
    )
    doc_keys = ("doc_id", "path", "version")
    running_window = (
        Window.partitionBy(*doc_keys)
        .orderBy("place")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    start = F.sum(F.expr("plain + nvl(length(value), 0)")).over(
        running_window
    ) - F.length("value")
    return (
        candidates.repartition(*doc_keys)
        .distinct()
        .select(
            "doc_id",
            start.alias("start"),
            "value",
            "kind",
            "score",
            "before",
            "after",
            "path",
        )
        .filter(F.col("score") >= secret_from)
    )


def redacted_text(
    forest: Forest,
    path_column: str | None = None,
    secret_from: float = MIN_SECRET_SCORE,
    placeholder: str = PLACEHOLDER,
) -> Column:
    """Return ``text`` with each value that :func:`find_secrets` reports replaced by ``placeholder``.

    All other content is unchanged, and null texts stay null. Requires no shuffle.
    """
    is_secret = f"judged.score >= {double_literal(secret_from)}"
    output_value = (
        f"if({is_secret}, {text_literal(placeholder)}, nvl(judged.segment.value, ''))"
    )
    scored_segments = _scored_segments_sql(forest, path_column, secret_from)
    redacted_segments = f"transform({scored_segments}, judged -> judged.segment.plain || {output_value})"
    return F.expr(
        f"if({has_candidate_sql('text')}, array_join({redacted_segments}, ''), text)"
    )
