"""Tests for benchmark decontamination. All benchmark questions are synthetic."""

import re

from patronage.llm.decontamination import (
    LeakRule,
    drop_contaminated,
    find_leaks,
    find_matching_windows,
)
from patronage.llm.queries import benchmark_leaks
from patronage.sources.scratch import create_small_df
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    create_documents_df,
    generate_prose,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, collect_rows

TEMPLATE = (
    "{0} walks {4} {7} to school and {1} walks {5} {7} more than {2} does. "
    "If {3} rests for {6} minutes, how far has {0} walked?"
)
QUESTION = TEMPLATE.format("Ada", "Ben", "Ada", "Ben", 3, 2, 10, "km")
SUM = "What is 12 + 7 * 3 - 4 / 2 + 19 - 6 * 8?"
SHORT_QUESTION = "name the largest moon of saturn"
BENCHMARK_PASSAGE = generate_prose(77, 50, "xc")
BENCHMARK_ITEMS = [
    (1, QUESTION),
    (2, SUM),
    (3, SHORT_QUESTION),
    (4, BENCHMARK_PASSAGE),
    (5, "the end"),
    (6, None),
    (7, ""),
]


def create_benchmark_df(spark, rows=BENCHMARK_ITEMS):
    return create_small_df(spark, rows, "item_id long, text string")


def collect_leaks_by_passage(spark, passages):
    """Map each flagged passage's name to (item_id, matched_tokens, exchanged_slots)."""
    texts = [
        f"{generate_prose(n)} {passage} {generate_prose(-n)}"
        for n, passage in enumerate(passages.values())
    ]
    leaks = find_leaks(
        create_documents_df(spark, enumerate(texts)), create_benchmark_df(spark)
    ).collect()
    return {
        list(passages)[row.doc_id]: (
            row.item_id,
            row.matched_tokens,
            row.exchanged_slots,
        )
        for row in leaks
    }


def test_detects_only_consistent_value_substitutions(spark):
    passages = {
        "copied": QUESTION,
        "exchanged": TEMPLATE.format(
            "Zoë", "Omar", "Zoë", "Omar", "1,200.5", "six", 45, "miles"
        ),
        "scrambled": TEMPLATE.format("Zoë", "Zoë", "Kim", "Lee", 8, 9, 45, "miles"),
        "other sum": "What is 1 + 2 * 9 - 5 / 7 + 11 - 3 * 4?",
        "same sum": SUM,
    }
    assert collect_leaks_by_passage(spark, passages) == {
        "copied": (1, 26, 0),
        "exchanged": (1, 26, 10),
        "same sum": (2, 10, 0),
    }


def test_detects_substitutions_in_items_with_many_names_numbers_and_units(spark):
    race_template = (
        "{} ran {} km in {} minutes and {} ran {} km in {} minutes. Who ran faster?"
    )
    list_templates = [
        "{} what is their sum",
        "find the median of {}",
        "sort these {} from least",
    ]
    old_values, new_values = (
        " ".join(map(str, range(start, start + 30))) for start in (0, 100)
    )
    items = [
        race_template.format("Tom", 5, 20, "Sue", 3, 15),
        *(text.format(old_values) for text in list_templates),
    ]
    leaked = [
        race_template.format("Ann", 7, 31, "Raj", 4, 12),
        *(text.format(new_values) for text in list_templates),
    ]
    clean = [
        leaked[0].replace("ran", "swam"),
        new_values,
        f"find the mean of {new_values}",
    ]
    texts = [
        f"{generate_prose(n)} {text} {generate_prose(-n)}"
        for n, text in enumerate(leaked + clean)
    ]
    leaks_df = find_leaks(
        create_documents_df(spark, enumerate(texts)),
        create_benchmark_df(spark, enumerate(items)),
    )
    assert_rows_equal(
        leaks_df.select("doc_id", "item_id", "matched_tokens", "exchanged_slots"),
        [(0, 0, 18, 6), (1, 1, 34, 30), (2, 2, 34, 30), (3, 3, 34, 30)],
    )


def test_detection_tolerates_case_spacing_edits_and_truncation(cluster_like):
    words = BENCHMARK_PASSAGE.split()
    passages = {
        "lower": BENCHMARK_PASSAGE.lower(),
        "upper": BENCHMARK_PASSAGE.upper(),
        "title": BENCHMARK_PASSAGE.title(),
        "respaced": " |\n".join(words),
        "edited": " ".join([*words[:20], "two insertions", *words[21:]]),
        "half": " ".join(words[:25]),
        "short item": SHORT_QUESTION.capitalize() + "!",
        "phrase": " ".join(words[:9]),
        "too short to tell": "the end",
    }
    assert collect_leaks_by_passage(cluster_like, passages) == {
        **dict.fromkeys(["lower", "upper", "title", "respaced"], (4, 50, 0)),
        "edited": (4, 49, 0),
        "half": (4, 25, 0),
        "short item": (3, 6, 0),
    }


def test_boilerplate_counts_towards_match_but_generates_no_candidate_pairs(
    cluster_like,
):
    prefix = "which of the following is the best answer to"
    item_texts = {
        n or None: f"{prefix} {generate_prose(n, 30, 'xb').lower()}" for n in range(40)
    }
    clean_rows = [(n, f"{prefix} {generate_prose(n)}") for n in range(100)]
    # Without the boilerplate prefix, only 12 of these 14 tokens would match.
    contaminated_rows = [
        (500, " ".join(item_texts[7].split()[:14])),
        (None, item_texts[None]),
    ]
    docs_df = create_documents_df(cluster_like, clean_rows + contaminated_rows)
    benchmark_df = create_benchmark_df(cluster_like, item_texts.items())
    assert_rows_equal(
        find_leaks(docs_df, benchmark_df).select(
            "doc_id", "item_id", "matched_tokens", "first_token"
        ),
        [(500, 7, 14, 0), (None, None, 39, 0)],
    )
    assert_rows_equal(
        find_matching_windows(docs_df, benchmark_df, LeakRule()).filter("doc_id < 100"),
        [],
    )


def test_detects_all_boilerplate_only_items(spark):
    benchmark_df = create_benchmark_df(
        spark, [(n, BENCHMARK_PASSAGE) for n in range(40)]
    )
    leaks_df = find_leaks(
        create_documents_df(spark, [(1, BENCHMARK_PASSAGE)]), benchmark_df
    )
    assert_rows_equal(
        leaks_df.select("item_id", "matched_tokens"), [(n, 50) for n in range(40)]
    )


def test_matches_do_not_cross_document_boundaries(spark):
    halves = [(1, "name the largest"), (2, "moon of saturn")]
    assert_rows_equal(
        find_leaks(
            create_documents_df(spark, halves).coalesce(1), create_benchmark_df(spark)
        ),
        [],
    )


def test_handles_edge_cases_and_leak_at_end_of_long_text(spark):
    contaminated_rows = [
        (1, f"{LONG_TEXT} {SHORT_QUESTION}"),
        (2, SHORT_QUESTION),
        (2, SHORT_QUESTION),
        (None, SHORT_QUESTION),
    ]
    docs_df = with_conflicting_columns(
        create_documents_df(spark, EDGE_CASE_ROWS + contaminated_rows)
    )
    benchmark_df = with_conflicting_columns(
        create_benchmark_df(
            spark, [(3, SHORT_QUESTION), (3, SHORT_QUESTION), (None, SHORT_QUESTION)]
        )
    )
    assert_rows_equal(
        find_leaks(docs_df, benchmark_df).select(
            "doc_id", "item_id", "first_token", "last_token"
        ),
        [
            (doc_id, item_id, first_token, first_token + 5)
            for doc_id, first_token in [(1, 250_000), (2, 0), (None, 0)]
            for item_id in (3, None)
        ],
    )
    assert_rows_equal(
        drop_contaminated(docs_df, benchmark_df), docs_df.filter("doc_id NOT IN (1, 2)")
    )


def test_empty_inputs(spark):
    docs_df = create_documents_df(spark, [(1, QUESTION)])
    assert_rows_equal(
        drop_contaminated(docs_df, create_benchmark_df(spark, [])), docs_df
    )
    assert_rows_equal(
        find_leaks(create_documents_df(spark, []), create_benchmark_df(spark)), []
    )


def test_benchmark_leaks_query_matches_ngram_overlap_reference(spark, sample_dir):
    def iter_ngram_sets(table_name):
        for row in collect_rows(
            spark.read.parquet(f"{sample_dir}/{table_name}.parquet")
        ):
            words = re.findall(r"\w+", row[1].casefold())
            yield row[0], set(zip(*(words[shift:] for shift in range(13))))

    items = list(iter_ngram_sets("benchmark"))
    expected = [
        (doc_id, item_id)
        for doc_id, doc_ngrams in iter_ngram_sets("documents")
        for item_id, item_ngrams in items
        if doc_ngrams & item_ngrams
    ]
    assert expected
    assert_rows_equal(
        benchmark_leaks(spark, sample_dir).select("doc_id", "item_id"), expected
    )
