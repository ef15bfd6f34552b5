"""Tests for batch jobs: warehouse outputs, idempotency and recovery from interruption."""

import csv
import json
import os
import shutil
from datetime import datetime
from pathlib import Path
from unittest import mock

import pyarrow.parquet as pq
import pytest

from patronage import cli
from patronage.jobs import changes, enrich, export
from patronage.jobs.labels import update_churn_flags, update_segments
from patronage.jobs.load import load_files
from patronage.jobs.refresh import daily_update, full_refresh
from patronage.operators.history import CHUNK_SIZE, explode_history_chunks
from patronage.plans.catalog import QUERIES
from patronage.plans.inputs import AS_OF, publish_customer_table
from patronage.schemas import (
    BASE_TABLES,
    INVENTORY,
    ITEM_CHANGES,
    ITEMS,
    LABEL_COLUMNS,
    ORDERS,
    SEGMENT_MODELS,
    DataQualityError,
    TableSpec,
)
from patronage.sources.csv_files import write_csv
from patronage.sources.scratch import create_small_df
from patronage.sources.shop import Shop, Warehouse
from tests.shops import (
    GUEST_ID,
    generate_edge_case_tables,
    models,
    write_rows,
    write_shop,
)
from tests.support import (
    assert_rows_equal,
    create_df,
    fetch_sql_rows,
    stopping_at_commit,
)

STAGES = ["items", "customers", "labels", "export"]


@pytest.fixture(scope="module")
def tables():
    """Edge-case tables with more guest purchases than fit in one history chunk."""
    base = generate_edge_case_tables()
    sale = base[ITEMS][0] | {"user_id": GUEST_ID, "status": "Complete"}
    return base | {
        ITEMS: base[ITEMS] + [sale | {"id": 10_000 + n} for n in range(CHUNK_SIZE)]
    }


@pytest.fixture(scope="module")
def shop_dir(tmp_path_factory, tables):
    return write_shop(tmp_path_factory.mktemp("shop"), tables)


@pytest.fixture(scope="module")
def shop(spark, shop_dir):
    return Shop(spark, shop_dir)


@pytest.fixture(scope="module")
def finished(spark, shop, tmp_path_factory):
    """A warehouse after one uninterrupted full refresh. Tests must not modify it."""
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("finished")))
    assert full_refresh(shop, shop, warehouse, as_of=AS_OF) == STAGES
    return warehouse


@pytest.fixture
def copied(finished, warehouse):
    shutil.copytree(finished.path, warehouse.path)
    return warehouse


def read_customers(warehouse):
    return enrich.customer_table(warehouse).read()


def read_csv_rows(folder):
    csv.field_size_limit(2**30)
    for path in sorted(Path(folder.path).glob("*.csv")):
        with open(path, newline="", encoding="utf-8") as file:
            yield from csv.DictReader(file)


def test_resumed_refresh_skips_completed_stages(shop, warehouse, finished):
    for commit in (1, 3, 3, 2):
        with stopping_at_commit(commit):
            full_refresh(shop, shop, warehouse, as_of=AS_OF)
    assert not export.dashboard_export(warehouse).exists()
    assert full_refresh(shop, shop, warehouse, as_of=AS_OF) == ["export"]
    assert enrich.item_table(warehouse).current().number == 1
    assert enrich.customer_table(warehouse).current().number == 2
    assert_rows_equal(read_customers(warehouse), read_customers(finished))


def test_second_refresh_reruns_all_stages_and_is_idempotent(shop, copied, finished):
    assert full_refresh(shop, shop, copied, as_of=AS_OF) == STAGES
    assert_rows_equal(read_customers(copied), read_customers(finished))
    assert (
        len(list(read_csv_rows(export.dashboard_export(copied).folder() / "orders")))
        == shop.orders.count()
    )


def test_interrupted_refresh_restarts_when_reference_time_changes(shop, warehouse):
    for reference_time in ("latest_order", AS_OF):
        with stopping_at_commit(1, after=True):
            full_refresh(shop, shop, warehouse, reference_time, AS_OF)
    assert enrich.item_table(warehouse).current().number == 2


def test_refresh_validates_schemas_before_writing(spark, tables, tmp_path, warehouse):
    invalid_shop = Shop(spark, write_shop(tmp_path / "shop", tables))
    write_rows(
        tmp_path / "shop" / "shop_orders.parquet", TableSpec("", ORDERS.fields[:-1]), []
    )
    with pytest.raises(
        DataQualityError, match="num_of_item should be int but is absent"
    ):
        full_refresh(invalid_shop, invalid_shop, warehouse)
    assert not Path(warehouse.path).exists()


def test_publish_items_rejects_duplicate_ids(spark, tables, tmp_path, copied):
    duplicates_dir = write_shop(
        tmp_path / "shop", tables | {ITEMS: tables[ITEMS] + tables[ITEMS][:1]}
    )
    with pytest.raises(DataQualityError, match="1 rows with a repeated id"):
        enrich.publish_items(Shop(spark, duplicates_dir), copied)
    assert enrich.item_table(copied).current().number == 1


def test_label_jobs_are_order_independent_and_update_only_their_columns(
    shop, copied, finished
):
    table = enrich.customer_table(copied)
    unlabelled_df = table.read(1)
    assert_rows_equal(unlabelled_df.select(*LABEL_COLUMNS).distinct(), [(None,) * 4])
    table.replace(unlabelled_df)
    update_segments(table, shop.read(SEGMENT_MODELS))
    for _ in range(2):
        update_churn_flags(table)
    assert_rows_equal(table.read(), read_customers(finished))
    assert table.read().dtypes == unlabelled_df.dtypes
    updated_columns = (*LABEL_COLUMNS, "inactive_days")
    assert_rows_equal(
        table.read().drop(*updated_columns), unlabelled_df.drop(*updated_columns)
    )


def test_warehouse_reports_read_stored_customer_table(spark, shop_dir, finished):
    for name in (
        "churn_by_acquisition",
        "feature_correlations",
        "customer_feature_summary",
    ):
        assert_rows_equal(
            QUERIES[name](spark, finished.path), fetch_sql_rows(shop_dir, name)
        )


def test_exported_files_match_stored_tables(shop, finished):
    folder = export.dashboard_export(finished).folder()
    stored_dfs = [
        enrich.item_table(finished).read(),
        read_customers(finished),
        shop.orders,
    ]
    for spec, expected_df in zip(export.DASHBOARD_FILES, stored_dfs, strict=True):
        assert_rows_equal(
            export.read_exported(folder, spec).drop("order_items"), expected_df
        )


def test_exported_histories_are_complete_when_read_without_spark(shop_dir, finished):
    def parse_entry(entry):
        return entry | {"created_at": datetime.fromisoformat(entry["created_at"])}

    folder = export.dashboard_export(finished).folder()
    continuation_rows = list(read_csv_rows(folder / export.HISTORY_CONTINUED.name))
    entries = [
        (int(row["id"]), entry_no, *parse_entry(entry).values())
        for row in [*read_csv_rows(folder / "users_enriched"), *continuation_rows]
        for entry_no, entry in enumerate(
            json.loads(row["order_items"] or "[]"), int(row.get("first_entry_no", 1))
        )
    ]
    assert continuation_rows
    assert_rows_equal(entries, fetch_sql_rows(shop_dir, "purchase_history"))


def test_audience_export_partitions_by_segment_and_overwrites_previous(
    spark, warehouse
):
    for segments in (["Gone"], ["Regular", "Devoted"]):
        audience_df = create_small_df(
            spark, list(enumerate(segments)), "id int, loyalty_segment string"
        )
        export.export_audience(audience_df, warehouse)
    folder = export.audience_export(warehouse).folder()
    assert [name for name in folder.children() if "=" in name] == [
        "loyalty_segment=Devoted",
        "loyalty_segment=Regular",
    ]
    assert list(read_csv_rows(folder / "loyalty_segment=Devoted")) == [{"id": "1"}]


def test_publish_by_signup_sorts_customers_across_files(cluster_like, shop, warehouse):
    table = warehouse.table("ordered")
    export.publish_by_signup(shop.accounts.select("id", "created_at"), table)
    files = sorted(Path(table.location.path).glob("data-*/*.parquet"))
    rows = [row for file in files for row in pq.read_table(file).to_pylist()]
    assert len(files) > 1
    assert [row["row_no"] for row in rows] == list(range(1, shop.accounts.count() + 1))
    assert rows == sorted(rows, key=lambda row: (row["created_at"], row["id"]))


def test_merge_changes_is_independent_of_batching_and_order(shop, shop_dir, warehouse):
    items = changes.tracked_items(shop, warehouse)
    for batch_filter in (
        "day(changed_at) = 3",
        "change_id % 2 = 0",
        "day(changed_at) < 3",
        "true",
    ):
        changes.merge_changes(items, shop.read(ITEM_CHANGES).filter(batch_filter))
    merged_df = items.read().select(*ITEMS.columns, "change_id", "outcome")
    assert_rows_equal(merged_df, fetch_sql_rows(shop_dir, "merge_item_changes"))


@pytest.fixture(scope="module")
def merged_dir(shop_dir, tables, tmp_path_factory):
    """Directory containing a snapshot of the source tables with all item changes applied."""
    merged_items = [
        dict(zip(ITEMS.columns, row))
        for row in fetch_sql_rows(shop_dir, "merge_item_changes")
    ]
    return write_shop(tmp_path_factory.mktemp("merged"), tables | {ITEMS: merged_items})


def assert_matches_full_refresh(warehouse, data_dir):
    """Assert that items, customers, histories and labels match the output of a full refresh."""
    customers_df = read_customers(warehouse)
    label_columns = ["id", "inactive_days", *LABEL_COLUMNS]
    histories_df = explode_history_chunks(enrich.read_histories(warehouse))
    assert_rows_equal(
        enrich.item_table(warehouse).read(),
        fetch_sql_rows(data_dir, "order_items_enriched"),
    )
    assert_rows_equal(
        customers_df.drop(*label_columns[1:]),
        fetch_sql_rows(data_dir, "users_enriched", "* EXCLUDE (inactive_days)"),
    )
    assert_rows_equal(
        customers_df.select(label_columns),
        fetch_sql_rows(data_dir, "full_refresh_run", ", ".join(label_columns)),
    )
    assert_rows_equal(histories_df, fetch_sql_rows(data_dir, "purchase_history"))


def read_exported_audience(warehouse):
    folder = export.audience_export(warehouse).folder()
    rows = [row for name in folder.children() for row in read_csv_rows(folder / name)]
    return [
        (int(row["id"]), float(row["spend"]), int(row["spend_rank"])) for row in rows
    ]


def test_resumed_incremental_refresh_matches_full_refresh(
    shop, merged_dir, copied, finished
):
    for commit in (2, 3):
        with stopping_at_commit(commit):
            changes.refresh_customers(shop, copied, shop.read(ITEM_CHANGES))
    assert_rows_equal(enrich.read_histories(copied), enrich.read_histories(finished))
    refreshed_df = changes.refresh_customers(
        shop, copied, shop.read(ITEM_CHANGES).limit(0)
    )
    assert 0 < refreshed_df.count() < read_customers(copied).count()
    assert_matches_full_refresh(copied, merged_dir)

    version = enrich.customer_table(copied).current()
    assert changes.refresh_customers(shop, copied, shop.read(ITEM_CHANGES)).isEmpty()
    assert enrich.customer_table(copied).current() == version


def test_incremental_refresh_skips_inventory_join_when_enriched_items_are_current(
    shop, merged_dir, copied
):
    with mock.patch.object(
        changes, "with_product_attributes", side_effect=AssertionError
    ):
        changes.refresh_customers(shop, copied, shop.read(ITEM_CHANGES))
    assert_matches_full_refresh(copied, merged_dir)


def test_incremental_refresh_ignores_items_enriched_from_stale_inventory(
    spark, tables, tmp_path
):
    shop = Shop(spark, write_shop(tmp_path / "shop", tables))
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    enrich.publish_items(shop, warehouse)
    renamed_inventory = [
        unit | {"product_name": "Renamed"} for unit in tables[INVENTORY]
    ]
    shop = Shop(
        spark, write_shop(tmp_path / "later", tables | {INVENTORY: renamed_inventory})
    )
    publish_customer_table(shop, warehouse, histories=True)
    changes.refresh_customers(shop, warehouse, shop.read(ITEM_CHANGES))
    names_df = explode_history_chunks(enrich.read_histories(warehouse)).select(
        "product_name"
    )
    assert_rows_equal(names_df.dropna().distinct(), [("Renamed",)])


def test_end_to_end_pipeline_keeps_warehouse_consistent(
    spark, shop, merged_dir, warehouse, tmp_path
):
    for spec in BASE_TABLES:
        write_csv(shop.read(spec), str(tmp_path / "files" / spec.name))
    load_files(str(tmp_path / "files"), warehouse)
    loaded_shop = Shop(spark, warehouse.path)
    changes_df = shop.read(ITEM_CHANGES)
    full_refresh(loaded_shop, shop, warehouse, as_of=AS_OF)

    changes.refresh_customers(
        loaded_shop, warehouse, changes_df.filter("day(changed_at) = 3")
    )
    assert read_customers(warehouse).filter("lifetime_status IS NULL").isEmpty()
    enrich.publish_items(loaded_shop, warehouse)
    enrich.rebuild_customers(loaded_shop, warehouse, AS_OF)
    daily_update(loaded_shop, shop, warehouse, changes_df.filter("day(changed_at) < 3"))

    assert_matches_full_refresh(warehouse, merged_dir)
    expected_audience = fetch_sql_rows(
        merged_dir, "retargeting_audience", "id, spend, spend_rank"
    )
    assert_rows_equal(read_exported_audience(warehouse), expected_audience)
    exported_df = export.read_exported(
        export.dashboard_export(warehouse).folder(), export.DASHBOARD_FILES[1]
    )
    assert_rows_equal(exported_df.drop("order_items"), read_customers(warehouse))
    for name in ("retargeting_audience", "order_gaps", "cohort_churn_limit"):
        assert_rows_equal(
            QUERIES[name](spark, warehouse.path), fetch_sql_rows(merged_dir, name)
        )


def test_audience_uses_and_requires_stored_churn_flags(shop, copied):
    update_churn_flags(enrich.customer_table(copied), datetime(2040, 1, 1))
    audience_df = export.build_stored_audience(shop, copied).select("id")
    assert_rows_equal(
        audience_df, read_customers(copied).filter("n_orders > 1").select("id")
    )
    publish_customer_table(shop, copied)
    with pytest.raises(DataQualityError, match="no churn flags"):
        export.build_stored_audience(shop, copied)


def test_incremental_refresh_updates_segment_column_of_additional_model(
    spark, shop, copied
):
    basket_model_df = create_df(
        spark, SEGMENT_MODELS, [models()[1] | {"model_name": "basket"}]
    )
    update_segments(enrich.customer_table(copied), basket_model_df, ["basket"])
    changes.refresh_customers(shop, copied, shop.read(ITEM_CHANGES))
    customers_df = read_customers(copied)
    assert not customers_df.filter("basket_segment IS NOT NULL").isEmpty()
    assert customers_df.filter("NOT basket_segment <=> order_value_segment").isEmpty()


def test_new_items_snapshot_invalidates_merged_changes_and_stored_customers(
    spark, tables, tmp_path
):
    shop = Shop(spark, write_shop(tmp_path, tables))
    changes.merge_changes(
        changes.tracked_items(shop, shop.folder), shop.read(ITEM_CHANGES)
    )
    publish_customer_table(shop, shop.folder)
    assert enrich.has_current_customers(shop) and shop.merge_count(shop.folder) == 1

    write_rows(tmp_path / f"{ITEMS.name}.parquet", ITEMS, tables[ITEMS][:5])
    assert not enrich.has_current_customers(shop)
    assert shop.merged_items(shop.folder).count() == 5
    with pytest.raises(DataQualityError, match="shop_order_items delivered anew"):
        changes.refresh_customers(shop, shop.folder, shop.read(ITEM_CHANGES))


def test_fingerprint_depends_on_file_mtime_not_directory_mtime(spark, tables, tmp_path):
    folder = tmp_path / f"{ITEMS.name}.parquet"
    shop = Shop(spark, str(tmp_path))
    write_rows(folder / "first.parquet", ITEMS, tables[ITEMS][:1])
    before = shop.fingerprint(ITEMS)
    os.utime(folder, (0, 0))
    assert shop.fingerprint(ITEMS) == before
    os.utime(folder / "first.parquet", (0, 0))
    assert shop.fingerprint(ITEMS) != before


def test_cli_runs_pipeline_from_base_tables_to_labels(
    spark, awkward_dir, warehouse, capsys
):
    data_args = ["--data", awkward_dir]
    warehouse_args = ["--warehouse", warehouse.path]
    model_args = ["--models", warehouse.path, "--names", "loyalty"]
    cli.main(["enrich-items", *data_args, *warehouse_args])
    cli.main(["enrich-customers", *data_args, *warehouse_args, "--as-of", "2025-01-01"])
    cli.main(["flag-churn", *warehouse_args, "--clock", "2030-01-01"])
    cli.main(["train", *warehouse_args, *model_args])
    cli.main(["sweep", *warehouse_args, *model_args])
    cli.main(["promote", "loyalty", "7", *model_args[:2]])
    cli.main(["refine", *warehouse_args, *model_args])
    cli.main(["segment", *warehouse_args, *model_args])
    top_buyers_sql = "SELECT lifetime_status, loyalty_segment FROM users_enriched WHERE n_orders > 100"
    cli.main(["sql", top_buyers_sql, "--data", warehouse.path])
    assert "Churned|High-Frequency Loyal Customer" in capsys.readouterr().out


def test_cli_lists_and_runs_queries(spark, awkward_dir, tmp_path, capsys):
    cli.main(["list"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        QUERIES
    )
    cli.main(
        [
            "query",
            "purchase_tiers",
            "--data",
            awkward_dir,
            "--output",
            str(tmp_path / "out"),
        ]
    )
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "out")),
        fetch_sql_rows(awkward_dir, "purchase_tiers"),
    )


def test_cli_lists_rows_with_duplicate_values(spark, awkward_dir, capsys):
    cli.main(["duplicates", "shop_distribution_centers", "name", "--data", awkward_dir])
    output = capsys.readouterr().out
    assert output.count("South") == 2 and "North" not in output


def test_cli_exits_with_error_on_missing_table(spark, warehouse):
    with pytest.raises(SystemExit, match="nothing is published at .*users_enriched"):
        cli.main(["flag-churn", "--warehouse", warehouse.path])
