"""Sales metrics over the transaction fact table.

To match the dashboard, all statuses and duplicate deliveries are included, and amounts are summed
without currency conversion. Filter the fact table first to narrow the scope.

An order's ``total`` is repeated on each of its line items, so it can be summed at two grains:
``line`` (used by the dashboard) counts it once per line item; ``transaction`` counts it once.
"""

from collections.abc import Mapping
from decimal import Decimal
from typing import Literal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillstream.functions.aggregates import sum_if, sum_or_zero
from tillstream.functions.money import (
    REVERSAL_TYPES,
    USD_RATES,
    apply_rate,
    net_revenue,
    exchange_rate,
)
from tillstream.operators.ranking import top_k, top_k_per_group
from tillstream.operators.sets import union_batches


def total_sales(lines: DataFrame) -> DataFrame:
    """Sum and count signed order totals at both grains, as ``(grain, total_sales, counted)``."""
    totals = _aggregate_orders(lines).agg(
        F.struct(
            sum_or_zero("line_total").alias("total_sales"),
            sum_or_zero("lines").alias("counted"),
        ).alias("line"),
        F.struct(
            sum_or_zero("total").alias("total_sales"), F.count("*").alias("counted")
        ).alias("transaction"),
    )
    return totals.unpivot([], ["line", "transaction"], "grain", "sums").select(
        "grain", "sums.*"
    )


def spend_by_user(lines: DataFrame) -> DataFrame:
    """Compute net spend per user at both grains: ``line_spend`` and ``transaction_spend``."""
    return (
        _aggregate_orders(lines)
        .groupBy("user_id")
        .agg(
            F.sum("line_total").alias("line_spend"),
            F.sum("total").alias("transaction_spend"),
        )
    )


def top_spender(lines: DataFrame) -> DataFrame:
    """Return the highest-spending user at each grain, as ``(grain, user_id, spend)``."""
    grains = [
        F.col("line_spend").alias("line"),
        F.col("transaction_spend").alias("transaction"),
    ]
    user_spend = spend_by_user(lines).unpivot("user_id", grains, "grain", "spend")
    ranked = top_k_per_group(
        user_spend, ["grain"], [F.desc("spend"), F.asc("user_id")], 1
    )
    return ranked.select("grain", "user_id", "spend")


def spend_by_user_usd(
    lines: DataFrame, rates: Mapping[str, Decimal] = USD_RATES
) -> DataFrame:
    """Compute order count and net USD spend per user, and count orders with no exchange rate."""
    rate = exchange_rate(F.col("currency"), rates)
    return (
        lines.select("transaction_id", "user_id", "currency", "total")
        .distinct()
        .groupBy("user_id")
        .agg(
            F.count("*").alias("orders"),
            F.count_if(rate.isNull()).alias("unconverted_orders"),
            sum_or_zero(apply_rate(F.col("total"), rate)).alias("spend_usd"),
        )
    )


def lines_by_product(lines: DataFrame) -> DataFrame:
    """Count line items (not units) per product name. Reversals count the same as purchases."""
    return lines.groupBy("product_name").agg(F.count("*").alias("lines"))


def most_bought_product(
    lines: DataFrame, order: Literal["count", "name"] = "count"
) -> DataFrame:
    """Return the top product and its line count, by highest ``count`` or ascending ``name``."""
    sort_key = {"count": F.desc("lines"), "name": F.asc("product_name")}[order]
    return lines_by_product(lines).orderBy(sort_key, "product_name").limit(1)


def lines_by_country(lines: DataFrame) -> DataFrame:
    """Count line items per billing country."""
    return lines.groupBy("country").agg(F.count("*").alias("lines"))


def top_country(lines: DataFrame) -> DataFrame:
    """Return the billing country with the most line items."""
    return top_k(lines_by_country(lines), "lines", "country", 1).drop("position")


def revenue_by_product(lines: DataFrame) -> DataFrame:
    """Compute pre-tax revenue per product name, net of refunds, before and after chargebacks."""
    return lines.groupBy("product_name").agg(
        F.sum(net_revenue()).alias("revenue"),
        F.sum(net_revenue(REVERSAL_TYPES)).alias("revenue_after_chargebacks"),
    )


def top_products_by_revenue(lines: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` products by revenue net of refunds."""
    return _rank_products(lines, k, ascending=False)


def bottom_products_by_revenue(lines: DataFrame, k: int = 10) -> DataFrame:
    """Return the bottom ``k`` products by revenue net of refunds, which may be negative."""
    return _rank_products(lines, k, ascending=True)


def top_products_per_country(lines: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` products per billing country by revenue net of refunds."""
    revenue = lines.groupBy("country", "product_name").agg(
        F.sum(net_revenue()).alias("revenue")
    )
    ranked = top_k_per_group(
        revenue, ["country"], [F.desc("revenue"), F.asc("product_name")], k
    )
    return ranked.select("country", "position", "product_name", "revenue")


def sales_cube(lines: DataFrame) -> DataFrame:
    """Build a sales cube over country, currency and payment method.

    The measures are line count, distinct orders, distinct users and revenue. Every subset of the
    three dimensions is aggregated; null marks a dimension that is rolled up.
    """
    dims = ["country", "currency", "payment_method"]
    sales_metrics = (
        lines.groupBy(*dims, "user_id")
        .agg(F.count("*").alias("lines"), F.sum(net_revenue()).alias("revenue"))
        .cube(*dims)
        .agg(
            F.sum("lines").alias("lines"),
            F.count_distinct("user_id").alias("users"),
            F.sum("revenue").alias("revenue"),
        )
    )
    # Nearly all orders belong to a single cube cell, so their counts are additive. Only keep the
    # IDs of multi-cell orders for the distinct count, since the cube expands each row into eight.
    cell_count = F.count("*").over(Window.partitionBy("transaction_id"))
    single_cell_orders = sum_if(F.col("shared_id").isNull(), "count")
    order_counts = (
        lines.select(*dims, "transaction_id")
        .distinct()
        .withColumn("shared_id", F.when(cell_count > 1, F.col("transaction_id")))
        .groupBy(*dims, "shared_id")
        .count()
        .cube(*dims)
        .agg((single_cell_orders + F.count_distinct("shared_id")).alias("transactions"))
    )
    measures = [
        F.max(name).alias(name)
        for name in ("lines", "transactions", "users", "revenue")
    ]
    return union_batches([sales_metrics, order_counts]).groupBy(*dims).agg(*measures)


def _aggregate_orders(lines: DataFrame) -> DataFrame:
    return lines.groupBy("transaction_id", "user_id", "total").agg(
        F.count("*").alias("lines"), (F.col("total") * F.count("*")).alias("line_total")
    )


def _rank_products(lines: DataFrame, k: int, ascending: bool) -> DataFrame:
    revenue = revenue_by_product(lines).select("product_name", "revenue")
    return top_k(revenue, "revenue", "product_name", k, ascending)
