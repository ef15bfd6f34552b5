"""Tests for secret detection and redaction. All credentials are synthetic and deterministic."""

import random
import re
import string

import numpy as np
import pytest

from patronage.llm.forest import Forest, fit_forest
from patronage.llm.queries import secret_findings
from patronage.llm.secret_examples import generate_synthetic_findings
from patronage.llm.secret_scan import (
    PLACEHOLDER,
    find_secrets,
    fit_secret_forest,
    redacted_text,
)
from patronage.sources.scratch import create_small_df
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    create_documents_df,
    generate_prose,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, get_physical_plan, collect_rows

RNG = random.Random(4)


def random_string(length, alphabet=string.ascii_letters + string.digits):
    return "".join(RNG.choices(alphabet, k=length))


def random_hex(length):
    return random_string(length, "0123456789abcdef")


PEM_BOUNDARY_TEMPLATE = "-----{} EC PRIVATE KEY-----"

# Each entry is (context template, secret, kind).
SECRETS = [
    (
        "{}",
        "AKIA" + random_string(16, string.ascii_uppercase + "234567"),
        "aws_access_key",
    ),
    ("({})", "ghp_" + random_string(36), "github_token"),
    (
        "{}",
        f"{PEM_BOUNDARY_TEMPLATE.format('BEGIN')}\n{random_string(64)}\n{PEM_BOUNDARY_TEMPLATE.format('END')}",
        "private_key",
    ),
    ('🧵 token = "{}"', random_hex(40), "assignment"),
    ("DB_PASSWORD={}", random_hex(18), "assignment"),
    ('{{"clientSecret": "{}"}}', random_string(32), "assignment"),
    ("mysql://shop:{}@db.example.test/", random_string(14), "url_password"),
    ("send Bearer {}", random_string(44), "long_string"),
]

NON_SECRETS = [
    'api_key = "your_api_key_here"',
    "password: ${DB_PASSWORD}",
    "token = request.get_token()",
    "password=********",
    "the secret: nothing is hidden",
    "ghp_" + "x" * 36,
    "https://user:password@example.test/",
    f"commit {random_hex(40)}",
    f"sha256 {random_hex(64)}",
    "how-to-reset-your-account-in-2024",
]


@pytest.fixture(scope="module")
def forest(spark):
    return fit_secret_forest(generate_synthetic_findings(spark))


def embed_in_prose(snippets):
    return [
        (n, f"{generate_prose(n, 20)} {snippet} {generate_prose(-n, 20)}")
        for n, snippet in enumerate(snippets)
    ]


def test_finds_secrets_and_forest_filters_false_positives(spark, forest):
    rows = embed_in_prose(
        [template.format(secret) for template, secret, _ in SECRETS] + NON_SECRETS
    )
    docs = create_documents_df(spark, rows)
    assert_rows_equal(
        find_secrets(docs, forest, secret_from=0).select("doc_id"),
        docs.select("doc_id"),
    )
    assert_rows_equal(
        find_secrets(docs, forest).select("doc_id", "start", "value", "kind"),
        [
            (n, rows[n][1].index(value), value, kind)
            for n, (_, value, kind) in enumerate(SECRETS)
        ],
    )


def test_human_chosen_password_is_flagged_except_in_test_files(spark, forest):
    paths = ["tests/test_signup.py", "config/production.yml", None]
    docs = create_documents_df(
        spark, [(1, "password: Admin2019!", None, path) for path in paths]
    )
    assert_rows_equal(
        find_secrets(docs, forest, "source").select("path"), zip(paths[1:])
    )


def test_redacts_only_secrets_without_shuffle_or_python_udf(spark, forest):
    def build_text(replacement):
        lines = [
            template.format(replacement or value) for template, value, _ in SECRETS
        ]
        return "\n".join(lines + NON_SECRETS)

    docs = with_conflicting_columns(
        create_documents_df(spark, [*EDGE_CASE_ROWS, (1, build_text(None))])
    )
    redacted_df = docs.select("doc_id", redacted_text(forest, "source"))
    assert_rows_equal(redacted_df, [*EDGE_CASE_ROWS, (1, build_text(PLACEHOLDER))])
    assert not re.search("Exchange|Python|Arrow", get_physical_plan(redacted_df))


def generate_fake_private_key(n_lines, line_break="\n", footer=True):
    rng = random.Random(n_lines)
    alphabet = string.ascii_letters + string.digits + "+/"
    lines = [
        "".join(rng.choices(alphabet, k=length)) for length in [*[64] * n_lines, 12]
    ]
    return line_break.join(
        [
            PEM_BOUNDARY_TEMPLATE.format("BEGIN"),
            *lines,
            *[PEM_BOUNDARY_TEMPLATE.format("END")] * footer,
        ]
    )


def assert_fully_redacted(spark, forest, cases):
    """Assert that exactly the secret in each (template, secret, kind) case is found and redacted."""
    rows = embed_in_prose([template.format(secret) for template, secret, _ in cases])
    docs = create_documents_df(spark, rows)
    assert_rows_equal(
        find_secrets(docs, forest).select("doc_id", "start", "value", "kind"),
        [
            (n, rows[n][1].index(value), value, kind)
            for n, (_, value, kind) in enumerate(cases)
        ],
    )
    assert_rows_equal(
        docs.select("doc_id", redacted_text(forest)),
        embed_in_prose([template.format(PLACEHOLDER) for template, _, _ in cases]),
    )


def test_full_size_private_keys_are_fully_redacted(spark, forest):
    keys = [
        (
            '{{"private_key": "{}\\n", "type": "service"}}',
            generate_fake_private_key(26, "\\n"),
        ),
        ('PRIVATE_KEY="{}"', generate_fake_private_key(26)),
        ("PRIVATE_KEY='\\n{}'", generate_fake_private_key(26, "\\r\\n")),
        ("PRIVATE_KEY={}", generate_fake_private_key(26, "\\n")),
        ("private_key: |\n  {}\n", generate_fake_private_key(26, "\n  ")),
        ("private_key: {}", generate_fake_private_key(50, " ")),
        (
            """CREDENTIALS='{{"private_key": "{}"}}'""",
            generate_fake_private_key(26, "\\n"),
        ),
        ('key = "{}"', generate_fake_private_key(3000)),
        ('key = "{}"', generate_fake_private_key(3000, "\\n", footer=False)),
    ]
    assert_fully_redacted(spark, forest, [(*case, "private_key") for case in keys])


def test_quoted_values_of_any_length_are_redacted_to_their_closing_quote(spark, forest):
    parts = [random_string(20) for _ in range(3000)]
    values = [sep.join(parts[:30]) for sep in (" ", ",", ";", "\n", "'", '\\"')] + [
        " ".join(parts)
    ]
    assert_fully_redacted(
        spark, forest, [('secret = "{}"', value, "assignment") for value in values]
    )


def test_detects_secrets_despite_benign_or_unterminated_quoted_strings(spark, forest):
    filler = "replace this with your value " * 20
    key = SECRETS[0][1]
    token = SECRETS[3][1]
    cases = [
        (f'token_help = "{filler}{{}} {filler}"', key, "aws_access_key"),
        (
            f"""token_help = "{filler}key: '{filler}{{}} {filler}'" """,
            key,
            "aws_access_key",
        ),
        (f'token_help = "{filler}" {{}}', key, "aws_access_key"),
        (f'token_help = "{filler}\ntoken = "{{}}"', token, "assignment"),
        (f'token = "{{}}\n{filler}"', token, "assignment"),
    ]
    assert_fully_redacted(spark, forest, cases)


def test_handles_duplicate_rows_null_ids_and_long_text_with_many_secrets(
    cluster_like, forest
):
    key = SECRETS[0][1]
    text_with_many_keys = " ".join([LONG_TEXT, *[key] * 2000])
    rows = [
        (1, key),
        (1, key),
        (1, f"- {key}"),
        (None, key),
        (2, text_with_many_keys),
        (3, "a1" * 200_000),
    ]
    docs = with_conflicting_columns(
        create_documents_df(cluster_like, EDGE_CASE_ROWS + rows)
    )
    expected_offsets = [(2, len(LONG_TEXT) + 1 + 21 * n) for n in range(2000)]
    findings_df = find_secrets(docs, forest, "source").select("doc_id", "start")
    assert_rows_equal(findings_df, [(1, 0), (1, 2), (None, 0), *expected_offsets])


def test_forest_learns_path_features_from_reviewed_findings(spark, forest):
    rows = [
        (
            n,
            f"token={random_string(30)}",
            None,
            "tests/login.py" if n % 2 else "config/prod.yml",
        )
        for n in range(200)
    ]
    docs = create_documents_df(spark, rows)
    reviewed_df = find_secrets(
        docs.where("doc_id < 150"), forest, "source", secret_from=0
    )
    retrained_forest = fit_secret_forest(
        reviewed_df.selectExpr("*", "doc_id % 2 = 0 AS is_secret")
    )
    findings_df = find_secrets(docs.where("doc_id >= 150"), retrained_forest, "source")
    assert_rows_equal(findings_df.select("doc_id"), [(n,) for n in range(150, 200, 2)])


def test_sql_forest_generalises_and_is_independent_of_partitioning(spark):
    points = np.random.default_rng(0).uniform(-1, 1, (1500, 2)).tolist()
    rows = [
        (n, point, point[0] ** 2 + point[1] ** 2 < 0.5)
        for n, point in enumerate(points)
    ]
    examples_df = create_small_df(
        spark, rows, "n int, features array<double>, label boolean"
    )
    baseline_forest, repartitioned_forest = (
        fit_forest(
            examples_df.where("n < 1200").repartition(n_partitions),
            1000,
            n_trees=9,
            max_depth=7,
        )
        for n_partitions in (1, 3)
    )
    is_correct_sql = f"int(({baseline_forest.vote_sql('features')} > 0.5) = label)"
    assert (
        examples_df.where("n >= 1200").selectExpr(f"avg({is_correct_sql})").first()[0]
        > 0.93
    )
    assert baseline_forest == repartitioned_forest


def test_empty_inputs(spark, forest):
    assert_rows_equal(find_secrets(create_documents_df(spark, []), forest), [])
    assert fit_secret_forest(
        generate_synthetic_findings(spark, per_recipe=0)
    ) == Forest([1])


def test_query_finds_token_assignments_and_runs_entirely_in_jvm(spark, sample_dir):
    rows = collect_rows(
        spark.read.parquet(f"{sample_dir}/documents.parquet").select("doc_id", "text")
    )
    expected = [
        (doc_id, match.start(1), 40)
        for doc_id, text in rows
        for match in re.finditer(r'(?i)token = "([0-9a-f]{40})"', text)
    ]
    findings_df = secret_findings(spark, sample_dir)
    assert expected
    assert_rows_equal(findings_df.select("doc_id", "start", "length"), expected)
    assert not re.search(
        "Python|Pandas|Arrow|ExistingRDD", get_physical_plan(findings_df)
    )
