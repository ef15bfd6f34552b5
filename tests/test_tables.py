"""Tests for published tables, scratch storage and the database."""

from pathlib import Path
from unittest import mock
from urllib.parse import urlparse

import pytest

from patronage.schemas import DataQualityError
from patronage.sources.scratch import materialized, get_scratch_root
from tests.support import assert_rows_equal, get_physical_plan, stopping_at_commit


@pytest.fixture
def table(warehouse):
    return warehouse.table("numbers")


def create_range_df(spark, start, end, tag):
    return spark.range(start, end, numPartitions=1).selectExpr("id", f"'{tag}' AS tag")


def test_reading_unpublished_table_raises(table):
    with pytest.raises(FileNotFoundError):
        table.read()


def test_create_initializes_empty_table_and_preserves_existing_rows(spark, table):
    df = create_range_df(spark, 0, 2, "a")
    assert_rows_equal(table.create(df.schema).read(), [])
    table.upsert(df, ["id"])
    assert_rows_equal(table.create(df.schema).read(), df)


def test_update_overwrites_table_while_reader_keeps_its_snapshot(spark, table):
    table.replace(create_range_df(spark, 0, 2, "a"), notes={"origin": "test"})
    snapshot_df = table.read()
    table.update(
        lambda df: df.selectExpr("'extra'", "upper(tag) AS tag", "int(id) AS id")
    )
    assert_rows_equal(snapshot_df, [(0, "a"), (1, "a")])
    assert_rows_equal(table.read(), [(0, "A"), (1, "A")])
    assert table.read().dtypes == snapshot_df.dtypes
    assert table.note("origin") == "test"
    assert [Path(path).name for path in table.unused_folders()] == table.version(
        1
    ).folders


def test_failed_writes_preserve_previous_version(spark, table):
    table.replace(create_range_df(spark, 0, 1, "old"))
    with pytest.raises(Exception, match="broken"):
        table.replace(
            spark.range(9).selectExpr("id", "string(raise_error('broken')) AS tag")
        )
    with pytest.raises(DataQualityError):
        table.replace(
            create_range_df(spark, 0, 1, "new"), mock.Mock(side_effect=DataQualityError)
        )
    assert not table.unused_folders()
    with stopping_at_commit(1):
        table.upsert(create_range_df(spark, 0, 1, "new"), ["id"])
    assert_rows_equal(table.read(), [(0, "old")])


def test_update_fails_on_concurrent_write(spark, table):
    def simulate_concurrent_write(df):
        table.replace(create_range_df(spark, 0, 1, "rival"))
        return df

    table.replace(create_range_df(spark, 0, 1, "a"))
    with pytest.raises(FileExistsError):
        table.update(simulate_concurrent_write)
    assert_rows_equal(table.read(), [(0, "rival")])


def test_small_upserts_do_not_rewrite_base_and_patch_sizes_decrease_geometrically(
    spark, table
):
    expected = dict.fromkeys(range(20_000), "base")
    base_folders = table.replace(create_range_df(spark, 0, 20_000, "base")).folders
    for step in range(7):
        start = 19_990 + 3 * step
        version = table.upsert(create_range_df(spark, start, start + 5, step), ["id"])
        expected |= dict.fromkeys(range(start, start + 5), str(step))
        sizes = [(table.location / name).size() for name in version.folders]
        assert version.folders[:1] == base_folders
        assert all(
            size > sum(sizes[next_index:])
            for next_index, size in enumerate(sizes, start=1)
        )
    assert table.current().number == 8
    assert_rows_equal(table.read(), expected.items())


def test_latest_patch_takes_precedence_and_large_upsert_triggers_full_compaction(
    spark, table
):
    table.replace(create_range_df(spark, 0, 50_000, "a"))
    table.upsert(create_range_df(spark, 0, 5000, "b"), ["id"])
    assert len(table.upsert(create_range_df(spark, 0, 10, "c"), ["id"]).folders) == 3
    assert_rows_equal(
        table.read().groupBy("tag").count(), [("a", 45_000), ("b", 4990), ("c", 10)]
    )
    assert (
        len(table.upsert(create_range_df(spark, 5, 40_000, "d"), ["id"]).folders) == 1
    )
    assert_rows_equal(
        table.read().groupBy("tag").count(), [("a", 10_000), ("c", 5), ("d", 39_995)]
    )


def test_upsert_replaces_all_rows_for_key_and_rejects_different_key_columns(
    spark, table
):
    table.replace(
        create_range_df(spark, 0, 3, "a").union(create_range_df(spark, 3, 4, "b"))
    )
    table.upsert(create_range_df(spark, 9, 10, "a"), ["tag"])
    assert_rows_equal(table.read(), [(3, "b"), (9, "a")])
    with pytest.raises(ValueError, match="keyed by"):
        table.upsert(create_range_df(spark, 0, 1, "c"), ["id"])


def test_hot_key_patch_is_applied_with_salted_join(cluster_like, table):
    cold_df = create_range_df(cluster_like, 0, 2, "cold")
    table.replace(create_range_df(cluster_like, 0, 20_000, "hot").union(cold_df))
    patch_df = create_range_df(cluster_like, 5, 50, "hot")
    table.upsert(patch_df, ["tag"], spread_by="id")
    assert "_salt" in get_physical_plan(table.read())
    assert_rows_equal(table.read(), patch_df.union(cold_df))


def test_materialized_files_are_deleted_on_context_exit(spark):
    with materialized(spark.range(3)) as df:
        file_path = Path(urlparse(df.inputFiles()[0]).path)
        assert file_path.exists() and df.count() == 3
    assert not file_path.parent.exists() and file_path.parent.parent.exists()


def make_session(master, checkpoint_dir=None):
    session = mock.Mock()
    session.conf.get.return_value = checkpoint_dir
    session.sparkContext.getCheckpointDir.return_value = None
    session.sparkContext.master = master
    return session


def test_scratch_root_requires_checkpoint_dir_on_cluster():
    assert (
        get_scratch_root(make_session("yarn", "hdfs:///scratch")) == "hdfs:///scratch"
    )
    assert Path(get_scratch_root(make_session("local[2]"))).is_dir()
    for master in ("yarn", "local-cluster[2,1,1024]"):
        with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
            get_scratch_root(make_session(master))
