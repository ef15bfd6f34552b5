"""Deduplicate accounts into customers by exact email match, as people sign up more than once."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage.functions.cleaning import normalize_country
from patronage.operators.items import filter_valid_items, with_product_attributes
from patronage.operators.joins import join_lookup


def merge_accounts(accounts: DataFrame) -> DataFrame:
    """Deduplicate by email, keeping the latest id and attributes and the earliest sign-up time.

    Ties on creation time go to the highest id. This uses one aggregation rather than a window, so
    skew from a placeholder email is reduced before the shuffle and streaming input is supported.
    """
    attributes = "struct(age, gender, country, city, traffic_source)"
    return (
        accounts.groupBy("email")
        .agg(
            F.expr("max(struct(created_at, id)).id AS id"),
            F.expr(f"max_by({attributes}, struct(created_at, id)) AS latest"),
            F.expr("min(created_at) AS created_at"),
            F.expr("count(*) AS n_accounts"),
        )
        .select("email", "id", "latest.*", "created_at", "n_accounts")
        .withColumn("country", normalize_country("country"))
    )


def get_customer_ids(accounts: DataFrame) -> DataFrame:
    """Map each ``email`` to its ``id`` in the customer table."""
    return merge_accounts(accounts).select("email", "id")


def find_shared_email_accounts(accounts: DataFrame) -> DataFrame:
    """Return accounts with a duplicate email, along with the surviving account they merge into."""
    duplicate_emails = (
        merge_accounts(accounts)
        .filter("n_accounts > 1")
        .selectExpr(
            "email", "n_accounts", "id AS survivor_id", "created_at AS first_created_at"
        )
    )
    return join_lookup(accounts, duplicate_emails, "email").select(
        *accounts.columns, *duplicate_emails.columns[1:]
    )


def build_customer_purchases(
    items: DataFrame,
    accounts: DataFrame,
    stock_units: DataFrame | None = None,
    how: str = "inner",
) -> DataFrame:
    """Join valid items to their buyer's ``email`` so that merged accounts share one history.

    Pass ``stock_units`` to add product attributes. Items with no matching account are dropped
    unless ``how`` is ``"left"``.
    """
    emails = accounts.selectExpr("id AS user_id", "email")
    purchases = join_lookup(
        filter_valid_items(items), emails, "user_id", how, inspect=items
    )
    return (
        purchases
        if stock_units is None
        else with_product_attributes(purchases, stock_units, inspect=items)
    )
