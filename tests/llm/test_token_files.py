"""Tests for recovering document boundaries from flat token files."""

import numpy as np
import pytest

from patronage.llm.token_files import (
    compute_file_totals,
    list_token_files,
    scan_documents,
)
from patronage.sources.scratch import create_small_df
from tests.llm.corpora import with_conflicting_columns
from tests.support import assert_rows_equal

SEPARATOR = 0x0102


def write_tokens(path, lengths, token_type="<u2", tail=b""):
    """Write documents of the given lengths and return the expected scan rows.

    The filler token is chosen so that the separator's byte pattern appears, unaligned, across
    two adjacent tokens.
    """
    token_ids = [
        token for length in lengths for token in [*[0x0201] * length, SEPARATOR]
    ]
    path.write_bytes(np.array(token_ids, token_type).tobytes() + tail)
    offsets = np.cumsum([0, *lengths]) + np.arange(len(lengths) + 1)
    return [
        (path.name, n, int(offsets[n]), length, True)
        for n, length in enumerate(lengths)
    ]


def with_file_basename(df):
    return df.selectExpr("substring_index(path, '/', -1)", *df.columns[1:])


@pytest.mark.parametrize(
    "token_type, block", [("<u2", 1), ("<u2", 7), (">u4", 8), ("<u4", 999)]
)
def test_scans_documents_across_block_boundaries(
    cluster_like, tmp_path, token_type, block
):
    expected = write_tokens(
        tmp_path / "a b%20.bin", [0, 6, 7, 0, 0, 90, 1, 5], token_type
    )
    expected += write_tokens(tmp_path / "c.bin", [3], token_type)
    files_df = list_token_files(cluster_like, str(tmp_path))
    assert_rows_equal(
        with_file_basename(scan_documents(files_df, SEPARATOR, token_type, block)),
        expected,
    )


def test_handles_unterminated_documents_empty_files_and_listing_edge_cases(
    spark, tmp_path
):
    expected = write_tokens(tmp_path / "open", [2], tail=bytes(2 * 9 + 1))
    write_tokens(tmp_path / "endless", [], tail=bytes(2 * 8))
    write_tokens(tmp_path / "empty", [])
    file_rows = [(str(path), path.stat().st_size) for path in tmp_path.iterdir()] * 2
    files_df = create_small_df(
        spark, [*file_rows, (None, 4), ("/absent", None)], "path string, length long"
    )
    docs = scan_documents(with_conflicting_columns(files_df), SEPARATOR, block_tokens=4)
    assert_rows_equal(
        with_file_basename(docs),
        [*expected, ("open", 1, 3, 9, False), ("endless", 0, 0, 8, False)],
    )
    assert_rows_equal(
        with_file_basename(compute_file_totals(docs)),
        [("open", 2, 11, 9), ("endless", 1, 8, 8)],
    )


def test_scans_document_longer_than_default_block_size(spark, tmp_path):
    expected = write_tokens(tmp_path / "long", [5, 2**22 + 9, 0])
    files_df = list_token_files(spark, str(tmp_path))
    assert_rows_equal(with_file_basename(scan_documents(files_df, SEPARATOR)), expected)


def test_empty_input_returns_no_rows(spark):
    assert_rows_equal(
        scan_documents(
            create_small_df(spark, [], "path string, length long"), SEPARATOR
        ),
        [],
    )
