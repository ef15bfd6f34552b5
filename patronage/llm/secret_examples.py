"""Synthetic labelled findings to bootstrap the secret scanner until reviewed findings are available.

All values are generated from hashes of the row id. None is, or ever was, a real credential.
"""

from pyspark.sql import DataFrame, SparkSession

from patronage.functions import text_literal
from patronage.llm.secret_candidates import DICTIONARY, EXAMPLE_PATHS, segments_sql

_FILLER_WORDS = "the of and to in was with der und mit les des que con para it set use then see".split()

_PATHS = (
    *("", "web", "crawl/part-7", "src/client.py", "app/main.js", "notes.txt"),
    *(
        ".env",
        "config/settings.yml",
        "deploy/prod.ini",
        "tests/test_login.py",
        "docs/setup.md",
    ),
)


def _random_int_sql(salt: int, low: int, high: int) -> str:
    return f"({low} + pmod(hash(id, {salt}), {high - low + 1}))"


def _random_choice_sql(salt: int, *options: str) -> str:
    return f"elt({_random_int_sql(salt, 1, len(options))}, {', '.join(map(text_literal, options))})"


def _random_hex_sql(salt: int, min_length: int, max_length: int) -> str:
    return f"left(sha2(id || '/{salt}', 512), {_random_int_sql(salt, min_length, max_length)})"


def _random_string_sql(salt: int, min_length: int, max_length: int) -> str:
    characters = (
        f"regexp_replace(base64(unhex(sha2(id || '/{salt}', 512))), '[^A-Za-z0-9]', '')"
    )
    return f"left({characters}, {_random_int_sql(salt, min_length, max_length)})"


def _example_templates() -> list[tuple[str, str]]:
    """Return (label, snippet) SQL pairs with one candidate each. Labels may depend on ``path``."""
    word1, word2, word3, word4 = (
        _random_choice_sql(salt, *DICTIONARY) for salt in range(10, 14)
    )
    key_name = _random_choice_sql(
        1, "password", "PASSWORD", "token", "TOKEN", "api_key", "secret", "authToken"
    )
    operator = _random_choice_sql(2, "=", " = ", ": ")
    quote = _random_choice_sql(3, "", '"', "'")
    prefix = _random_choice_sql(4, "ghp_", "glpat-", "xoxb-", "sk_live_")
    uuid = " || '-' || ".join(
        _random_hex_sql(20 + i, n, n) for i, n in enumerate((8, 4, 4, 4, 12))
    )
    header, footer = (
        f"'-----{marker} RSA PRIVATE KEY-----'" for marker in ("BEGIN", "END")
    )

    def assignment_sql(value: str) -> str:
        return f"{key_name} || {operator} || {quote} || {value} || {quote}"

    def connection_url_sql(password: str) -> str:
        return f"'postgres://' || {word1} || ':' || {password} || '@localhost/shop'"

    secrets = [
        f"'AKIA' || upper({_random_string_sql(5, 16, 16)})",
        f"'AKIA' || translate(upper({_random_string_sql(5, 16, 16)}), '0189', 'QZWX')",
        f"{prefix} || {_random_string_sql(5, 30, 40)}",
        f"{prefix} || {_random_hex_sql(5, 30, 40)}",
        f"'AIza' || {_random_string_sql(5, 35, 35)}",
        f"concat_ws('.', 'eyJ' || {_random_string_sql(5, 17, 33)}, {_random_string_sql(6, 30, 70)}, {_random_string_sql(7, 43, 43)})",
        f"concat_ws(char(10), {header}, {_random_string_sql(5, 64, 64)}, {_random_string_sql(6, 0, 64)}, {footer})",
        f"concat_ws(char(10), {header}, {_random_string_sql(5, 24, 64)})",
        assignment_sql(_random_hex_sql(5, 12, 24)),
        assignment_sql(_random_hex_sql(5, 24, 64)),
        assignment_sql(f"upper({_random_hex_sql(5, 12, 64)})"),
        assignment_sql(_random_string_sql(5, 10, 48)),
        assignment_sql(f"{prefix} || {_random_string_sql(5, 30, 40)}"),
        assignment_sql(
            f"{_random_string_sql(5, 4, 9)} || {_random_choice_sql(6, *'!#$%&*+@')} || {_random_string_sql(7, 3, 9)}"
        ),
        assignment_sql(uuid),
        connection_url_sql(_random_string_sql(5, 8, 24)),
        f"{_random_choice_sql(6, 'Bearer ', 'my API key is ', 'use the token ')} || {_random_string_sql(5, 28, 64)}",
        f"{_random_choice_sql(6, 'Bearer ', 'the secret is ', 'with password ')} || {_random_hex_sql(5, 32, 64)}",
    ]
    hard_negatives = [
        f"'AKIA' || upper({_random_string_sql(5, 9, 9)}) || 'EXAMPLE'",
        f"'AKIA' || repeat({_random_choice_sql(5, 'X', '0', 'A')}, 16)",
        f"{prefix} || repeat({_random_choice_sql(5, 'x', 'X', '0')}, {_random_int_sql(6, 30, 40)})",
        assignment_sql(
            f"concat_ws({_random_choice_sql(5, '_', '-', '')}, 'your', {word1}, 'here')"
        ),
        assignment_sql(f"upper(concat_ws('_', {word1}, {word2}, {word3}))"),
        assignment_sql(
            f"repeat({_random_choice_sql(5, 'x', 'X', '*', '.', '0')}, {_random_int_sql(6, 6, 40)})"
        ),
        assignment_sql(
            f"format_string({_random_choice_sql(5, '${%s}', '{{%s}}', '<%s>', '$%s_')}, upper({word1}))"
        ),
        assignment_sql(
            f"{word1} || '.' || {word2} || {_random_choice_sql(5, '', '()', '[0]', '_id')}"
        ),
        assignment_sql(f"{word1} || initcap({word2})"),
        assignment_sql(
            _random_choice_sql(
                5,
                "required",
                "something",
                "whenever",
                "forgotten",
                "changeme",
                "between",
            )
        ),
        assignment_sql(
            f"concat({', '.join(_random_choice_sql(salt, *_FILLER_WORDS) for salt in range(5, 9))})"
        ),
        assignment_sql(f"concat_ws('/', '', {word1}, {word2}, {word3}) || '.pem'"),
        f"'max_tokens = ' || {_random_int_sql(5, 100_000, 9_000_000)}",
        f"'public_key = ' || {_random_string_sql(5, 32, 64)}",
        connection_url_sql(
            _random_choice_sql(
                5, "password", "pass", "secret", "${PASSWORD}", "xxxxxx", "<password>"
            )
        ),
        f"{_random_choice_sql(6, 'commit ', 'sha256 ', 'md5 ', 'checksum ', '', '')} || {_random_hex_sql(5, 32, 64)}",
        f"{_random_choice_sql(6, 'request id ', 'uuid ', '')} || {uuid}",
        f"{_random_choice_sql(6, 'integrity sha512-', 'etag ', '', '')} || {_random_string_sql(5, 28, 70)}",
        f"concat_ws({_random_choice_sql(5, '-', '_')}, {word1}, {word2}, {word3}, {word4}, {_random_int_sql(6, 1990, 2030)})",
        f"{word1} || initcap({word2}) || {_random_int_sql(5, 2, 64)} || initcap({word3}) || initcap({word4})",
    ]
    # A human-chosen password counts as a secret unless it appears in tests or documentation.
    human_password = f"initcap({word1}) || {_random_int_sql(5, 100, 2030)} || {_random_choice_sql(6, '', '!', '#')}"
    is_non_example_path = f"NOT regexp_like(path, {text_literal(EXAMPLE_PATHS)})"
    return [
        *[("true", sql) for sql in secrets],
        *[("false", sql) for sql in hard_negatives],
        *[
            (is_non_example_path, sql)
            for sql in (
                assignment_sql(human_password),
                connection_url_sql(human_password),
            )
        ],
    ]


def generate_synthetic_findings(
    spark: SparkSession, per_recipe: int = 100
) -> DataFrame:
    """Generate labelled findings from synthetic secrets and hard negatives in random context."""
    templates = _example_templates()
    filler = [_random_choice_sql(salt, *_FILLER_WORDS) for salt in range(30, 34)]
    snippets = ", ".join(
        f"struct({label} AS is_secret, {sql} AS text)" for label, sql in templates
    )
    # Spark interprets expressions inside a lambda, which is faster than code generation for so few
    # rows.
    example = f"transform(array(id), id -> array({snippets})[int(id % {len(templates)})])[0] AS made"
    text = f"concat_ws(' ', {filler[0]}, {filler[1]}, made.text, {filler[2]}, {filler[3]}) AS text"
    return (
        spark.range(0, per_recipe * len(templates), numPartitions=4)
        .selectExpr("id", f"{_random_choice_sql(40, *_PATHS)} AS path")
        .selectExpr("id", "path", example)
        .selectExpr("made.is_secret", "path", text)
        .selectExpr("is_secret", "path", f"inline({segments_sql('text')})")
        .filter("value IS NOT NULL")
        .drop("plain")
    )
