"""Tests for URL filtering against Python and SQL references. All URLs are synthetic."""

import random
import re

import duckdb
import pytest
from pyspark.sql import functions as F

from patronage.llm import digest_index
from patronage.llm.queries import CRAWL_RULES, URL_VERDICTS_SQL, url_verdicts
from patronage.llm.url_filter import UrlRules, drop_blocked, classify_urls
from patronage.sources.scratch import create_small_df
from tests.llm.corpora import with_conflicting_columns
from tests.support import assert_rows_equal, get_physical_plan

LONG_PATH = "/en/" + "x/" * 500_000

# Maps each URL to its expected (host, path, rule, verdict) under CRAWL_RULES.
CASES = {
    "https://Blog.EXAMPLE.com/en/a?b#c": (
        "blog.example.com",
        "/en/a",
        "example.com/en/",
        "block",
    ),
    "http://a.www.example.com/en/": (
        "a.www.example.com",
        "/en/",
        "www.example.com/en/",
        "allow",
    ),
    "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
    "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
    "http://example.com/en": ("example.com", "/en", "com/", "allow"),
    "http://example.com?q=/en/": ("example.com", "", None, "allow"),
    "http://example.net:80/es/": ("example.net:80", "/es/", None, "allow"),
    "x://net/fr/\n://example.com/": (
        "net",
        "/fr/\n://example.com/",
        "net/fr/",
        "block",
    ),
    "http://É.net/es/": ("É.net", "/es/", "net/es/", "block"),
    f"http://example.com{LONG_PATH}": (
        "example.com",
        LONG_PATH,
        "example.com/en/",
        "block",
    ),
    "file:///es/": ("", "/es/", None, "allow"),
    "example.net/es/": ("", "", None, "allow"),
    "": ("", "", None, "allow"),
    None: ("", "", None, "allow"),
}


def build_url_rules(spark, rows, **options):
    rules_df = create_small_df(spark, rows, "host string, path string, verdict string")
    return UrlRules.build(rules_df, **options)


def create_pages_df(spark, rows):
    return create_small_df(spark, rows, "page_id long, url string")


def test_classifies_edge_cases_duplicates_and_null_ids_without_shuffle(spark):
    rows = [*enumerate(CASES), (0, next(iter(CASES))), (None, "")]
    pages_df = with_conflicting_columns(create_pages_df(spark, rows))
    rules = build_url_rules(spark, CRAWL_RULES)
    classified_df = classify_urls(pages_df, rules)
    assert_rows_equal(classified_df, [(page_id, *CASES[url]) for page_id, url in rows])
    assert "Exchange" not in get_physical_plan(classified_df)
    allowed_df = drop_blocked(pages_df, rules)
    assert allowed_df.columns == pages_df.columns
    assert_rows_equal(
        allowed_df.select("page_id", "url"),
        [row for row in rows if CASES[row[1]][3] == "allow"],
    )


def test_query_matches_reference_sql(spark, sample_dir, tmp_path):
    create_pages_df(spark, enumerate(CASES)).write.parquet(
        str(tmp_path / "pages.parquet")
    )
    for data_dir in (sample_dir, str(tmp_path)):
        connection = duckdb.connect()
        connection.register(
            "pages", spark.read.parquet(f"{data_dir}/pages.parquet").toArrow()
        )
        assert_rows_equal(
            url_verdicts(spark, data_dir), connection.sql(URL_VERDICTS_SQL).fetchall()
        )


@pytest.mark.parametrize("digest", [F.xxhash64, lambda key: F.xxhash64(key) % 7])
def test_multi_segment_index_matches_reference_despite_hash_collisions(spark, digest):
    rng = random.Random(1)

    def random_host_and_path():
        host = ".".join(rng.choices(["a", "b", "ab"], k=rng.randint(1, 4)))
        return host, ("/" + "".join(rng.choices("pq/", k=4)))[: rng.randint(0, 5)]

    rules = {random_host_and_path(): rng.choice(["allow", "block"]) for _ in range(60)}
    urls = [random_host_and_path() for _ in range(500)]

    def reference_classify(host, path):
        matches = [
            (
                len(rule_host + path_prefix),
                len(rule_host),
                rule_host + path_prefix,
                verdict,
            )
            for (rule_host, path_prefix), verdict in rules.items()
            if re.search(rf"(^|\.){re.escape(rule_host)}$", host)
            and path.startswith(path_prefix)
        ]
        return max(matches)[2:] if matches else (None, "block")

    rule_rows = [(*rule, verdict) for rule, verdict in rules.items()]
    url_rules = build_url_rules(
        spark, rule_rows, default="block", digest=digest, segment_bytes=700
    )
    pages_df = create_pages_df(
        spark, [(n, f"http://{host}{path}") for n, (host, path) in enumerate(urls)]
    )
    assert len(url_rules.index.files) > 1
    assert_rows_equal(
        classify_urls(pages_df, url_rules),
        [(n, *url, *reference_classify(*url)) for n, url in enumerate(urls)],
    )


def test_handles_edge_case_rules(spark):
    rules = [("A.test", None, "allow"), ("a.test", "", "block"), (None, "/", "block")]
    rules += [("b.test", "/", None), ("b.tes", "t", "block"), ("", "/", "block")]
    pages_df = create_pages_df(
        spark, enumerate(["http://a.test", "http://b.test/", "http:///"])
    )
    classified_df = classify_urls(pages_df, build_url_rules(spark, rules)).select(
        "page_id", "rule", "verdict"
    )
    assert_rows_equal(
        classified_df, [(0, "a.test", "block"), (1, None, "allow"), (2, None, "allow")]
    )


def test_empty_rules_allow_all_and_empty_input_returns_no_rows(spark):
    empty_rules = build_url_rules(spark, [])
    assert_rows_equal(
        classify_urls(create_pages_df(spark, [(1, "x://a/")]), empty_rules),
        [(1, "a", "/", None, "allow")],
    )
    assert_rows_equal(classify_urls(create_pages_df(spark, []), empty_rules), [])


def test_rejects_rules_exceeding_max_index_size(spark, monkeypatch):
    monkeypatch.setattr(digest_index, "MAX_INDEX_BYTES", 10)
    with pytest.raises(ValueError, match="too large"):
        build_url_rules(spark, CRAWL_RULES)
