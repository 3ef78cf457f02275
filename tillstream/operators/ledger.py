"""Order-level accounting reports that depend on transaction status and reversals."""

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillstream.functions import money
from tillstream.functions.aggregates import any_row, sum_if
from tillstream.functions.times import HOUR, MINUTE, to_micros, utc_date
from tillstream.operators.facts import drop_null_rows, filter_purchases, filter_settled
from tillstream.operators.joins import lookup_join
from tillstream.operators.ranking import top_k_per_group
from tillstream.operators.sequences import (
    running_min,
    filter_timed_events,
    with_running_aggregates,
    with_time,
)
from tillstream.operators.skew import find_hot_keys
from tillstream.session import materialize

# Minimum and maximum tax rates charged by the shop.
TAX_RATES = (Decimal("0.05"), Decimal("0.10"))


def order_summary(transactions: DataFrame) -> DataFrame:
    """Return one ledger entry per record, with its payment direction, amount and item count."""
    summary = money.order_summary(F.col("total"), F.col("products")).alias("summary")
    passthrough_cols = ["transaction_id", "transaction_type", "status"]
    return transactions.select(*passthrough_cols, summary).select(
        *passthrough_cols, "summary.*"
    )


def order_amount_audit(
    transactions: DataFrame, tax_rates: tuple[Decimal, Decimal] = TAX_RATES
) -> DataFrame:
    """Recompute each record's amounts and flag mismatches. Missing amounts give null flags."""
    subtotal = F.col("subtotal")
    tax = F.col("tax")
    txn_type = F.col("transaction_type")
    lower_bound, upper_bound = (
        money.order_total(subtotal, F.lit(rate), txn_type) for rate in tax_rates
    )
    expected = {
        "line_subtotal": money.order_subtotal(F.col("products")),
        "tax_low": lower_bound["tax"],
        "tax_high": upper_bound["tax"],
        "expected_total": money.signed_total(subtotal, tax, txn_type),
    }
    return transactions.withColumns(expected).select(
        "transaction_id",
        *expected,
        (subtotal == F.col("line_subtotal")).alias("subtotal_ok"),
        tax.between(F.col("tax_low"), F.col("tax_high")).alias("tax_ok"),
        (F.col("total") == F.col("expected_total")).alias("total_ok"),
    )


def transaction_versions(transactions: DataFrame) -> DataFrame:
    """Extract the transaction state from each record that has a transaction ID."""
    return with_time(drop_null_rows(transactions, "transaction_id")).select(
        "transaction_id",
        "status",
        "user_id",
        "total",
        F.col("time").alias("event_time"),
        "landed_at",
    )


def current_versions(versions: DataFrame) -> DataFrame:
    """Return the latest version of each transaction by event time.

    Ties prefer non-pending statuses, then the latest arrival. The ordering is total, so
    deduplicating each load and then the combined results matches deduplicating all loads at once.
    """
    order = [
        F.desc_nulls_last("event_time"),
        F.col("status").eqNullSafe("pending").asc(),
        F.desc("landed_at"),
        *map(F.asc_nulls_last, ("status", "user_id", "total")),
    ]
    return top_k_per_group(versions, ["transaction_id"], order, 1).drop("position")


def daily_net_sales(transactions: DataFrame) -> DataFrame:
    """Sum deduplicated, completed sales per UTC day and currency, with 7-day and running totals."""
    txn_type = F.col("transaction_type")
    daily_sales = (
        filter_timed_events(filter_settled(transactions), "currency", "total")
        .groupBy("transaction_id", txn_type, "currency", "total")
        .agg(utc_date(F.min("time")).alias("sales_date"))
        .groupBy("sales_date", "currency")
        .agg(
            F.count("*").alias("transactions"),
            sum_if(txn_type == "purchase", "total").alias("purchases"),
            sum_if(txn_type == "refund", "total").alias("refunds"),
            sum_if(txn_type == "chargeback", "total").alias("chargebacks"),
            F.sum("total").alias("net"),
        )
    )
    date_window = Window.partitionBy("currency").orderBy(F.unix_date("sales_date"))
    return daily_sales.withColumns(
        {
            "net_7_days": F.sum("net").over(date_window.rangeBetween(-6, 0)),
            "net_to_date": F.sum("net").over(date_window),
        }
    )


def product_return_rates(transactions: DataFrame) -> DataFrame:
    """Compute each product's ratio of refunded or charged-back to sold units in completed orders."""
    txn_type = F.col("transaction_type")
    line_items = (
        filter_settled(transactions)
        .select("transaction_id", txn_type, "products")
        .distinct()
        .select(txn_type, F.inline("products"))
        .filter(F.col("product_id").isNotNull() & (F.col("quantity") > 0))
    )
    product_units = line_items.groupBy("product_id").agg(
        sum_if(txn_type == "purchase", "quantity").alias("sold_units"),
        sum_if(txn_type == "refund", "quantity").alias("refunded_units"),
        sum_if(txn_type == "chargeback", "quantity").alias("charged_back_units"),
    )
    returned_units = F.col("refunded_units") + F.col("charged_back_units")
    return product_units.withColumn(
        "return_rate", F.try_divide(returned_units, "sold_units")
    )


def match_reversals(transactions: DataFrame) -> DataFrame:
    """Match refunds and chargebacks to their purchases, flagging orphans and overpayments."""
    join_key = "original_transaction_id"
    reversals = (
        drop_null_rows(transactions, "transaction_id", "total")
        .filter(F.col("transaction_type").isin(*money.REVERSAL_TYPES))
        .select("transaction_id", "transaction_type", join_key, "total")
        .distinct()
    )
    purchase_totals = (
        drop_null_rows(filter_purchases(transactions), "total")
        .groupBy(F.col("transaction_id").alias(join_key))
        .agg(F.max("total").alias("purchase_total"))
    )
    reversed_totals = reversals.groupBy(join_key).agg(
        F.sum(F.abs("total")).alias("reversed_total")
    )
    outcome = (
        F.when(F.col(join_key).isNull(), "no_reference")
        .when(F.col("purchase_total").isNull(), "unknown_purchase")
        .when(F.col("reversed_total") > F.col("purchase_total"), "over_reversed")
        .otherwise("matched")
    )
    return lookup_join(
        reversals, purchase_totals.join(reversed_totals, join_key), [join_key], "left"
    ).select(
        *reversals.columns, "purchase_total", "reversed_total", outcome.alias("outcome")
    )


def disputed_ids(transactions: DataFrame) -> DataFrame:
    """Return one ``(transaction_id, charged_back)`` row per purchase referenced by a chargeback."""
    referenced_ids = transactions.filter(
        F.col("transaction_type") == "chargeback"
    ).select(F.col("original_transaction_id").alias("transaction_id"))
    return (
        drop_null_rows(referenced_ids, "transaction_id")
        .distinct()
        .withColumn("charged_back", F.lit(True))
    )


def payment_method_outcomes(transactions: DataFrame) -> DataFrame:
    """Count distinct purchases by payment method and outcome, with failure and chargeback rates."""
    final_statuses = ("completed", "failed", "cancelled")
    orders = (
        drop_null_rows(
            filter_purchases(transactions), "transaction_id", "payment_method"
        )
        .groupBy("transaction_id", "payment_method")
        .agg(
            *[
                any_row(F.col("status") == status).alias(status)
                for status in (*final_statuses, "pending")
            ]
        )
    )
    still_pending = F.col("pending") & ~F.greatest(*final_statuses)
    return (
        orders.join(disputed_ids(transactions), "transaction_id", "left")
        .groupBy("payment_method")
        .agg(
            F.count("*").alias("purchases"),
            *[F.count_if(status).alias(status) for status in final_statuses],
            F.count_if(still_pending).alias("still_pending"),
            F.count_if("charged_back").alias("charged_back"),
        )
        .withColumns(
            {
                "failure_rate": F.col("failed") / F.col("purchases"),
                "chargeback_rate": F.col("charged_back") / F.col("purchases"),
            }
        )
    )


def reversal_delays(transactions: DataFrame) -> DataFrame:
    """Count refunds and chargebacks by UTC days since purchase, with their cumulative share.

    This shows how long a day's sales remain subject to reversal. Reversals without a matching
    purchase are excluded.
    """
    join_key = "original_transaction_id"
    txn_type = F.col("transaction_type")
    first_date = utc_date(F.min("time"))
    reversals = (
        filter_timed_events(
            transactions.filter(txn_type.isin(*money.REVERSAL_TYPES)),
            "transaction_id",
            join_key,
        )
        .groupBy("transaction_id", txn_type, join_key)
        .agg(first_date.alias("reversed_on"))
    )
    purchases = (
        filter_timed_events(filter_purchases(transactions))
        .groupBy(F.col("transaction_id").alias(join_key))
        .agg(first_date.alias("bought_on"))
    )
    type_window = Window.partitionBy(txn_type)
    count = F.sum("reversals")
    return (
        lookup_join(reversals, purchases, [join_key])
        .groupBy(txn_type, F.datediff("reversed_on", "bought_on").alias("days"))
        .agg(F.count("*").alias("reversals"))
        .withColumn(
            "share_so_far",
            count.over(type_window.orderBy("days")) / count.over(type_window),
        )
    )


def stuck_pending_orders(
    transactions: DataFrame, threshold_hours: int = 24
) -> DataFrame:
    """Return transactions pending for at least ``threshold_hours``.

    The duration runs from the first arrival of the pending status to the latest ``landed_at`` in
    the input. Redeliveries do not reset it.
    """
    as_of = transactions.agg(F.max("landed_at")).scalar()
    is_pending = F.col("status") == "pending"
    hours_pending = F.call_function(
        "div",
        F.unix_micros(as_of) - F.unix_micros("pending_since"),
        F.lit(to_micros(HOUR)),
    )
    pending = transactions.filter(is_pending).groupBy("transaction_id")
    return (
        current_versions(transaction_versions(transactions))
        .filter(is_pending)
        .join(pending.agg(F.min("landed_at").alias("pending_since")), "transaction_id")
        .select("transaction_id", "user_id", "total", "pending_since")
        .withColumn("hours_pending", hours_pending)
        .filter(F.col("hours_pending") >= threshold_hours)
    )


def product_discounts(transactions: DataFrame) -> DataFrame:
    """Compute units sold below list price and their total ``discount`` per product and currency.

    The list price at a given time is the lesser of the maximum price up to that time and the
    maximum from then on. A temporary drop counts as a discount; a permanent price change does not.
    ``list_price`` is the latest list price. Only line items with a positive quantity and price from
    completed purchases with a valid timestamp are included.
    """
    price = F.col("unit_price")
    list_price = F.col("in_force")
    keys = ["product_id", "currency"]
    sales = materialize(
        filter_timed_events(
            filter_purchases(transactions, "completed"), "transaction_id", "currency"
        )
        .groupBy("transaction_id", "currency", "products")
        .agg(F.unix_micros(F.min("time")).alias("at"))
        .select("currency", "at", F.inline("products"))
        .filter(F.col("product_id").isNotNull() & (F.col("quantity") > 0) & (price > 0))
        .groupBy(*keys, "at", price)
        .agg(F.sum("quantity").alias("units"))
    )
    hot_keys = find_hot_keys(sales, *keys)
    for name, sort_time in {"earlier": F.col("at"), "later": -F.col("at")}.items():
        minute_bucket = hot_keys.cut(F.floor(sort_time / to_micros(MINUTE)))
        sales = with_running_aggregates(
            sales,
            keys,
            minute_bucket,
            [sort_time, -price],
            **{name: running_min(-price)},
        )
    max_prices = [F.greatest(price, -F.col(name)) for name in ("earlier", "later")]
    return (
        sales.withColumn("in_force", F.least(*max_prices))
        .groupBy(keys)
        .agg(
            F.max_by(list_price, "at").alias("list_price"),
            F.sum("units").alias("units"),
            sum_if(price < list_price, "units").alias("discounted_units"),
            F.sum(F.col("units") * (list_price - price)).alias("discount"),
        )
    )
