"""Tests for materializing and cleaning up intermediate results."""

import pytest

from patronage.jobs.enrich import read_histories
from patronage.jobs.refresh import daily_update, full_refresh
from patronage.schemas import ITEM_CHANGES
from patronage.session import map_concurrently
from patronage.sources.files import Location
from patronage.sources.scratch import (
    materialize,
    materialize_steps,
    get_scratch_root,
    scratch_scope,
)
from tests.support import assert_rows_equal


def list_scratch_folders(spark):
    return Location(spark, get_scratch_root(spark)).children()


def test_failed_scope_cleans_up_only_files_written_by_its_threads(spark):
    with scratch_scope():
        outer_df = materialize(spark.range(2))
        before = list_scratch_folders(spark)
        with pytest.raises(InterruptedError), scratch_scope():
            map_concurrently(spark, materialize, [outer_df, outer_df])
            assert len(list_scratch_folders(spark)) == len(before) + 2
            raise InterruptedError
        assert list_scratch_folders(spark) == before
        assert_rows_equal(outer_df, [(0,), (1,)])


def test_recurring_jobs_clean_up_scratch_space(spark, awkward, warehouse):
    before = list_scratch_folders(spark)
    full_refresh(awkward, awkward, warehouse)
    daily_update(awkward, awkward, warehouse, awkward.read(ITEM_CHANGES))
    assert list_scratch_folders(spark) == before
    assert not read_histories(warehouse).isEmpty()


def test_materialize_steps_keeps_only_input_and_final_result(spark):
    input_files = []

    def double_ids(df):
        input_files.append(Location(spark, df.inputFiles()[0]))
        return df.selectExpr("2 * id AS id")

    result_df = materialize_steps(materialize(spark.range(3)), [double_ids] * 3)
    assert_rows_equal(result_df, [(0,), (8,), (16,)])
    assert [file.exists() for file in input_files] == [True, False, False]
