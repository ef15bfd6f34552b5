"""Column expressions and joins shared by the corpus operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronage.functions import ColumnOrName, to_column

# A broadcast table of this many IDs takes about 64 MiB.
MAX_BROADCAST_IDS = 500_000


def utf8_bytes(text: ColumnOrName) -> Column:
    """Cast text to UTF-8 bytes, treating null as empty."""
    return F.coalesce(to_column(text).cast("binary"), F.lit(b""))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Apply ``body`` to ``value``, which is evaluated once per row however often it is used."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def in_fold(fold: int, n_folds: int) -> Column:
    """Test whether ``doc_id``, cast to string, hashes to ``fold`` by CRC-32. Null always matches."""
    return F.expr(f"coalesce(crc32(CAST(doc_id AS string)) % {n_folds} = {fold}, true)")


def filter_by_id(docs: DataFrame, ids: DataFrame, how: str) -> DataFrame:
    """Filter ``docs`` with a null-safe semi or anti join on ``doc_id``. ``ids`` is read twice.

    Broadcasts the IDs if there are few enough, to avoid shuffling the texts. Otherwise uses a
    shuffle hash join, which shuffles the texts once without sorting them.
    """
    strategy = "broadcast" if ids.count() <= MAX_BROADCAST_IDS else "shuffle_hash"
    distinct_ids = ids.select("doc_id").distinct().hint(strategy).alias("listed")
    return docs.alias("docs").join(
        distinct_ids, F.expr("docs.doc_id <=> listed.doc_id"), how
    )
