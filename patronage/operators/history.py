"""Customer purchase histories as sorted arrays of structs, split into chunks when very long."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage.operators.joins import join_lookup, split_by_group_size
from patronage.operators.ordering import with_row_number
from patronage.sources.scratch import materialize

CHUNK_SIZE = 1000

_ENTRY_SQL = """struct(
    order_id, product_name, product_department AS department, product_category AS category,
    product_brand AS brand, double(sale_price) AS sale_price, created_at
) AS entry"""

_DETAIL_COLUMNS = (
    "order_id",
    "product_name",
    "product_department",
    "product_category",
    "product_brand",
    "sale_price",
)

_SORTED_ENTRIES_SQL = f"sort_array(collect_list(struct(created_at, item_id, {_ENTRY_SQL}))).entry AS order_items"


def build_history_chunks(
    purchases: DataFrame, customers: DataFrame, piece_size: int = CHUNK_SIZE
) -> DataFrame:
    """Return chunks of ``id``, ``first_entry_no`` and ``order_items``, sorted by time and item id.

    ``customers`` maps each ``email`` to its ``id``. Every customer gets a chunk starting at entry
    1, with a null array for non-buyers. No array exceeds ``piece_size``: the few longer histories
    are numbered across tasks and split into multiple chunks.
    """
    entries = purchases.selectExpr(
        "email", "created_at", "id AS item_id", *_DETAIL_COLUMNS
    )
    small_groups, large_groups, large_keys = split_by_group_size(
        entries, "email", piece_size, "item_id"
    )

    # Repartition first: partial arrays are larger than flat rows and would need a pre-shuffle sort.
    histories = (
        small_groups.repartition("email")
        .groupBy("email")
        .agg(F.expr(_SORTED_ENTRIES_SQL))
    )
    single_chunk = (
        customers.join(large_keys, "email", "left_anti")
        .join(histories, "email", "left")
        .selectExpr("id", "1L AS first_entry_no", "order_items")
    )

    large_ids = materialize(customers.join(large_keys, "email", "left_semi"))
    with_ids = join_lookup(
        large_groups, large_ids, "email", "inner", "item_id", inspect=entries
    ).drop("email")
    multi_chunk = (
        with_row_number(with_ids, "entry_no", ["created_at", "item_id"], within=["id"])
        .groupBy(
            "id", F.expr(f"entry_no - (entry_no - 1) % {piece_size} AS first_entry_no")
        )
        .agg(F.expr(_SORTED_ENTRIES_SQL))
    )
    return single_chunk.unionByName(multi_chunk)


def explode_history_chunks(chunks: DataFrame) -> DataFrame:
    """Explode :func:`build_history_chunks` into one row per entry, numbered from 1 per customer."""
    return chunks.selectExpr(
        "id", "first_entry_no", "posexplode(order_items) AS (position, entry)"
    ).selectExpr("id", "int(first_entry_no + position) AS entry_no", "entry.*")
