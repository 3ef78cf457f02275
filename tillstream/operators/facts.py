"""Build the two fact tables from typed events.

Cleaning only drops rows with a null in a required column. Duplicates, all statuses, empty strings
and outliers are kept. ``carry`` lists additional passthrough columns, such as ``batch_id``.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstream.functions.money import REVERSAL_TYPES
from tillstream.schemas import (
    FACT_TRANSACTIONS,
    FACT_USER_EVENTS,
    FACTS,
    PRODUCT,
    TRANSACTION,
)

# product_id is required on every line item, although the fact table does not store it.
LINE_COLUMNS = (*FACTS[FACT_TRANSACTIONS].names, "product_id")
EVENT_COLUMNS = tuple(FACTS[FACT_USER_EVENTS].names)

# Maps each line item column to its source field in the transaction or its exploded ``product``.
LINE_FIELDS = {
    name: f"product.{name}" if name in PRODUCT.names else name for name in LINE_COLUMNS
} | {"country": "billing_address.country"}

# Transaction fields needed to build line items.
ORDER_FIELDS = (
    *(name for name in TRANSACTION.names if name in LINE_COLUMNS),
    "products",
    "billing_address",
)


def all_not_null(fields: Iterable[str]) -> str:
    """Build a SQL predicate that all fields are non-null. Unlike ``dropna``, it is pushed down."""
    return " AND ".join(f"{field} IS NOT NULL" for field in fields) or "true"


def drop_null_rows(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any of the given columns."""
    return df.filter(all_not_null(columns))


def explode_products(transactions: DataFrame) -> DataFrame:
    """Explode transactions to one row per ``product``. Null or empty arrays produce no rows."""
    return transactions.selectExpr(
        "* EXCEPT (products)", "explode(products) AS product"
    )


def flatten_transactions(exploded: DataFrame, *carry: str) -> DataFrame:
    """Flatten exploded transactions into line items, repeating the order ``total`` on each."""
    columns = [f"{field} AS {name}" for name, field in LINE_FIELDS.items()]
    return exploded.selectExpr(*columns, *carry)


def clean_transactions(line_items: DataFrame) -> DataFrame:
    """Drop line items with a null in a required column, keeping the rest of the order."""
    return drop_null_rows(line_items, *LINE_COLUMNS)


def fact_transactions(transactions: DataFrame, *carry: str) -> DataFrame:
    """Build the transaction fact table, with one row per complete line item."""
    line_items = flatten_transactions(explode_products(transactions), *carry)
    return clean_transactions(line_items).drop("product_id")


def flatten_user_events(events: DataFrame, *carry: str) -> DataFrame:
    """Select the user event columns stored in the fact table."""
    return events.selectExpr(*EVENT_COLUMNS, *carry)


def clean_user_events(events: DataFrame) -> DataFrame:
    """Drop events with a null in a required column."""
    return drop_null_rows(events, *EVENT_COLUMNS)


def fact_user_events(events: DataFrame, *carry: str) -> DataFrame:
    """Build the user event fact table, with one row per complete event."""
    return clean_user_events(flatten_user_events(events, *carry))


def filter_purchases(transactions: DataFrame, status: str | None = None) -> DataFrame:
    """Return purchase records, optionally filtered by status."""
    purchases = transactions.filter(F.col("transaction_type") == "purchase")
    return purchases if status is None else purchases.filter(F.col("status") == status)


def filter_settled(transactions: DataFrame) -> DataFrame:
    """Return completed purchase, refund and chargeback records with a non-null transaction ID."""
    is_known_type = F.col("transaction_type").isin("purchase", *REVERSAL_TYPES)
    return drop_null_rows(transactions, "transaction_id").filter(
        is_known_type & (F.col("status") == "completed")
    )


def explode_product_ids(transactions: DataFrame, *columns: Column | str) -> DataFrame:
    """Explode transactions to one row per non-null ``product_id``, with the given columns."""
    exploded = transactions.select(
        *columns, F.explode("products.product_id").alias("product_id")
    )
    return drop_null_rows(exploded, "product_id")
