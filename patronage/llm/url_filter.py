"""Allow or block pages using URL host and path rules."""

import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronage.functions import ColumnOrName, to_column
from patronage.llm.columns import let
from patronage.llm.digest_index import DigestIndex

ALLOW, BLOCK = "allow", "block"

# Each URL needs one lookup per distinct (host label count, path length) pair in the rules.
MAX_RULE_PATTERNS = 20_000

_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def extract_url_host(url: ColumnOrName) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` up to ``/``, ``?`` or ``#``.

    Returns an empty string if the URL has no host.
    """
    return _ascii_lower(
        F.regexp_extract(
            F.coalesce(to_column(url), F.lit("")), _HOST_AND_PATH_PATTERN, 1
        )
    )


def extract_url_path(url: ColumnOrName) -> Column:
    """Extract the path up to ``?`` or ``#``, or an empty string if the URL has no ``://``."""
    return F.regexp_extract(
        F.coalesce(to_column(url), F.lit("")), _HOST_AND_PATH_PATTERN, 2
    )


@dataclass(frozen=True)
class UrlRules:
    """Rules that match URLs by host, including subdomains, and path prefix.

    A rule's key is its host followed by its path. The longest matching rule takes precedence,
    with ties broken by the longer host.
    """

    index: DigestIndex
    shapes: Sequence[tuple[int, int]]
    default: str = ALLOW

    @classmethod
    def build(
        cls, rules_df: DataFrame, default: str = ALLOW, **index_options
    ) -> "UrlRules":
        """Build rules from ``host``, ``path`` and ``verdict`` (``allow`` or ``block``) columns.

        A null path matches every path. If a rule appears with both verdicts, ``block`` takes
        precedence. Rows with a missing host or invalid verdict are ignored, as are rules that
        cannot match any URL.
        """
        valid_df = rules_df.select(
            _ascii_lower(F.col("host")).alias("host"),
            F.expr("nvl(path, '') AS path"),
            "verdict",
        ).filter(
            f"verdict IN ('{ALLOW}', '{BLOCK}') AND host != '' AND NOT contains(host, '/')"
            " AND (path = '' OR startswith(path, '/'))"
        )
        shapes_df = valid_df.selectExpr(
            "size(split(host, '[.]'))", "length(path)"
        ).distinct()
        shapes = sorted(
            map(tuple, shapes_df.limit(MAX_RULE_PATTERNS + 1).collect()), reverse=True
        )
        if len(shapes) > MAX_RULE_PATTERNS:
            raise ValueError(
                f"the rules have over {MAX_RULE_PATTERNS} host depths and path lengths"
            )
        entries_df = valid_df.groupBy(F.expr("host || path AS key")).agg(
            F.expr("max(verdict) AS value")
        )
        return cls(DigestIndex.build(entries_df, **index_options), shapes, default)

    def _fitting_rules(self, url: ColumnOrName) -> Column:
        """Generate the URL's candidate lookup keys for all rule shapes, longest host first."""
        url_parts = F.struct(
            extract_url_host(url).alias("host"), extract_url_path(url).alias("path")
        )
        shapes_sql = ", ".join(
            f"array({n_labels}, {path_length})" for n_labels, path_length in self.shapes
        )
        candidate_keys = F.zip_with(
            F.array_repeat(url_parts, len(self.shapes)),
            F.expr(f"CAST(array({shapes_sql}) AS array<array<int>>)"),
            lambda parts, shape: F.concat(
                F.call_function(
                    "substring_index", parts["host"], F.lit("."), -shape[0]
                ),
                F.substring(parts["path"], 1, shape[1]),
            ),
        )
        return F.array_distinct(candidate_keys)

    def judge(self, url: ColumnOrName) -> Column:
        """Return a struct of the best matching ``rule`` and its ``verdict``.

        If no rule matches, ``rule`` is null and ``verdict`` is the default.
        """
        return let(
            self.index.longest_listed(self._fitting_rules(url)),
            lambda best_match: F.struct(
                best_match["key"].alias("rule"),
                F.coalesce(best_match["value"], F.lit(self.default)).alias("verdict"),
            ),
        )


def classify_urls(pages_df: DataFrame, rules: UrlRules) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, ``rule`` and ``verdict`` for each row's ``url``.

    A URL that is null, empty or missing ``://`` gets an empty host and path and the default
    verdict. There is no URL length limit, and rows with null or duplicate IDs are classified
    normally. Extra columns are ignored, and empty input produces empty output.
    """
    host = extract_url_host("url").alias("host")
    path = extract_url_path("url").alias("path")
    classified_df = pages_df.select(
        "page_id", host, path, rules.judge("url").alias("decision")
    )
    return classified_df.select("page_id", "host", "path", "decision.*")


def drop_blocked(pages_df: DataFrame, rules: UrlRules) -> DataFrame:
    """Keep the rows that :func:`classify_urls` allows, preserving all columns."""
    return pages_df.filter(rules.judge("url")["verdict"] == ALLOW)
