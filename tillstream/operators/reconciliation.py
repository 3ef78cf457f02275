"""Sales reconciliation: dashboard-to-ledger differences and restatements from late data."""

from collections.abc import Mapping
from decimal import Decimal
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.functions.aggregates import any_row, sum_if, sum_or_zero
from tillstream.functions.money import USD_RATES, apply_rate, exchange_rate
from tillstream.functions.times import utc_date
from tillstream.operators.facts import fact_transactions, filter_settled
from tillstream.operators.sequences import filter_timed_events


def sales_bridge(
    transactions: DataFrame, rates: Mapping[str, Decimal] = USD_RATES
) -> DataFrame:
    """Reconcile the dashboard total to completed USD sales as ``(position, step, sales, change)``.

    Each step removes one source of discrepancy: order totals repeated per line item and delivery,
    orders that never completed, currencies without an exchange rate, and unconverted amounts.
    """
    orders = (
        fact_transactions(transactions, "status")
        .groupBy("transaction_id", "user_id", "currency", "total")
        .agg(
            F.count("*").alias("lines"),
            any_row(F.col("status") == "completed").alias("paid"),
        )
    )
    is_paid = F.col("paid")
    total_usd = apply_rate(F.col("total"), exchange_rate(F.col("currency"), rates))
    steps = {
        "dashboard_total": sum_or_zero(F.col("total") * F.col("lines")),
        "each_order_once": sum_or_zero("total"),
        "completed_only": sum_if(is_paid, "total"),
        "known_currencies": sum_if(is_paid & total_usd.isNotNull(), "total"),
        "in_dollars": sum_or_zero(F.when(is_paid, total_usd)),
    }
    stack_args = ", ".join(
        f"{position}, '{step}', {step}, CAST({step} - {prev_step} AS decimal(36, 2))"
        for position, (prev_step, step) in enumerate(
            pairwise(["NULL", *steps]), start=1
        )
    )
    totals = orders.agg(
        *[sales.cast("decimal(36, 2)").alias(step) for step, sales in steps.items()]
    )
    return totals.selectExpr(
        f"stack({len(steps)}, {stack_args}) AS (position, step, sales, change)"
    )


def sales_restatements(transactions: DataFrame) -> DataFrame:
    """Compare completed net sales at day close with the current figure, per UTC day and currency.

    ``days_open`` is the number of days from the sales date until its last transaction landed.
    Together these show how long to wait before reporting a day's sales.
    """
    days_late = F.datediff("landed_date", "sales_date")
    return (
        filter_timed_events(filter_settled(transactions), "currency", "total")
        .groupBy("transaction_id", "transaction_type", "currency", "total")
        .agg(
            utc_date(F.min("time")).alias("sales_date"),
            utc_date(F.min("landed_at")).alias("landed_date"),
        )
        .groupBy("sales_date", "currency")
        .agg(
            sum_if(days_late <= 0, "total").alias("net_at_close"),
            F.sum("total").alias("net_now"),
            F.count_if(days_late > 0).alias("late_transactions"),
            F.greatest(F.max(days_late), F.lit(0)).alias("days_open"),
        )
    )
