"""Deduplicated purchases shared by the order-level models."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.operators.facts import filter_purchases
from tillstream.operators.ranking import top_k_per_group
from tillstream.operators.sequences import filter_timed_events


def get_placed_orders(transactions: DataFrame) -> DataFrame:
    """Deduplicate purchases of any status, keeping the earliest timestamped record of each."""
    billing = F.col("billing_address")
    shipping = F.col("shipping_address")
    destination = F.concat_ws(
        "|", *[F.trim(shipping[name]) for name in ("street", "zip_code")]
    )
    attributes = {
        "user_id": F.col("user_id"),
        "status": F.col("status"),
        "total": F.col("total"),
        "currency": F.col("currency"),
        "payment_method": F.col("payment_method"),
        "destination": F.nullif(F.lower(destination), F.lit("")),
        "ships_abroad": billing["country"] != shipping["country"],
        "ships_elsewhere": billing["zip_code"] != shipping["zip_code"],
    }
    purchases = filter_timed_events(
        filter_purchases(transactions), "transaction_id"
    ).select(
        "transaction_id",
        "time",
        *[value.alias(name) for name, value in attributes.items()]
    )
    sort_order = [F.asc_nulls_last(name) for name in ("time", *attributes)]
    earliest = top_k_per_group(purchases, ["transaction_id"], sort_order, 1).drop(
        "position"
    )
    return earliest.withColumn("log_total", F.log1p(F.abs("total")))
