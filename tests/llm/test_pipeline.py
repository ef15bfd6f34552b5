"""Pipeline tests on a corpus with one injected case per stage. The credential is fake."""

import hashlib

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from patronage.llm.secret_scan import PLACEHOLDER
from patronage.llm.tokens import get_default_vocabulary_path
from patronage.sources.scratch import materialize, create_small_df
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    create_documents_df,
    generate_low_quality_text,
    generate_prose,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, collect_rows

BENCHMARK_ITEM = generate_prose(7000, 30)
SECRET_DOC_TEMPLATE = generate_prose(502) + ' token = "{}"'

CLEAN_DOCS = [(n, generate_prose(n, 60 + n)) for n in range(150)]
LOW_QUALITY_DOCS = [(n, generate_low_quality_text(n)) for n in range(150, 210)]
INJECTED_DOCS = [
    (500, CLEAN_DOCS[3][1].replace(". ", ".\n")),
    (501, f"{generate_prose(501)} {BENCHMARK_ITEM}"),
    (502, SECRET_DOC_TEMPLATE.format(hashlib.sha1(b"made up").hexdigest())),
]


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("corpus")
    labels = [(n, int(n < 150)) for n in range(210)]
    tables = {
        "documents": create_documents_df(
            spark,
            CLEAN_DOCS + LOW_QUALITY_DOCS + INJECTED_DOCS + [(600, None), (601, "")],
        ),
        "labels": create_small_df(spark, labels, "doc_id long, quality int"),
        "benchmark": create_small_df(
            spark, [(1, BENCHMARK_ITEM)], "item_id long, text string"
        ),
    }
    for name, df in tables.items():
        df.write.parquet(str(data_dir / f"{name}.parquet"))
    return str(data_dir)


def test_packed_tokens_decode_to_only_clean_and_redacted_documents(spark, corpus_dir):
    tokenizer = Tokenizer.from_file(get_default_vocabulary_path())
    pieces = collect_rows(
        corpus_pipeline.run(spark, corpus_dir).select("doc_id", "ids")
    )
    decoded_docs = [
        (doc_id, tokenizer.decode(np.frombuffer(ids, "<u4")[:-1].tolist()))
        for doc_id, ids in pieces
    ]
    assert_rows_equal(
        decoded_docs, [*CLEAN_DOCS, (502, SECRET_DOC_TEMPLATE.format(PLACEHOLDER))]
    )


@pytest.mark.parametrize(
    ("name", "stays", "goes"),
    [
        ("quality_classifier", [9006, 9006, 9007, 9007, None], [9001, 9002, 9003]),
        ("simhash_near_dedup", [9001, 9006, 9007, 9007, 9008, None], [9002, 9003]),
        ("benchmark_decontamination", [doc_id for doc_id, _ in EDGE_CASE_ROWS], []),
        ("secret_scan", [doc_id for doc_id, _ in EDGE_CASE_ROWS], []),
        ("best_fit_packing", [9001, 9002, 9006, 9006, None], []),
    ],
)
def test_each_stage_handles_edge_cases_and_empty_input(
    spark, corpus_dir, name, stays, goes
):
    stage = dict(corpus_pipeline.STAGES)[name]
    docs_df = materialize(
        with_conflicting_columns(create_documents_df(spark, EDGE_CASE_ROWS))
    )
    result_df = materialize(stage(spark, docs_df, corpus_dir))
    actual = [
        row
        for row in collect_rows(result_df.select("doc_id"))
        if row[0] in stays + goes
    ]
    assert_rows_equal(actual, zip(stays))
    assert (
        result_df.dtypes == docs_df.dtypes
        or (name, stage) == corpus_pipeline.STAGES[-1]
    )
    assert_rows_equal(stage(spark, materialize(docs_df.limit(0)), corpus_dir), [])


def test_redaction_recomputes_n_chars(spark, corpus_dir):
    redacted_df = corpus_pipeline.redact_secrets(
        spark, create_documents_df(spark, INJECTED_DOCS[2:]), corpus_dir
    )
    assert redacted_df.first().n_chars == len(SECRET_DOC_TEMPLATE.format(PLACEHOLDER))
