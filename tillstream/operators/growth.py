"""Growth metrics: weekly cohort revenue and trending products."""

from collections.abc import Mapping
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillstream.functions.aggregates import any_row, sum_or_zero
from tillstream.functions.money import USD_RATES, apply_rate, exchange_rate
from tillstream.functions.times import utc_date, week_start, weeks_between
from tillstream.operators.facts import filter_purchases, filter_settled
from tillstream.operators.ranking import top_k_per_group
from tillstream.operators.sequences import filter_timed_events
from tillstream.session import materialize


def cohort_revenue(
    transactions: DataFrame, rates: Mapping[str, Decimal] = USD_RATES
) -> DataFrame:
    """Compute weekly net USD revenue per buyer cohort, starting from its first purchase week.

    Completed transactions are deduplicated and reversals keep their sign. Currencies without an
    exchange rate add no revenue. ``usd_per_member`` is cumulative revenue per cohort member, i.e.
    lifetime value to date.
    """
    dedup_keys = ["transaction_id", "transaction_type", "user_id", "currency", "total"]
    week = F.col("week")
    has_purchase = F.col("bought")
    first_week = F.min(F.when(has_purchase, week)).over(Window.partitionBy("user_id"))
    weekly_revenue = (
        filter_timed_events(filter_settled(transactions), *dedup_keys)
        .groupBy(*dedup_keys)
        .agg(week_start(utc_date(F.min("time"))).alias("week"))
        .groupBy("user_id", "week")
        .agg(
            any_row(F.col("transaction_type") == "purchase").alias("bought"),
            F.sum(
                apply_rate(F.col("total"), exchange_rate(F.col("currency"), rates))
            ).alias("usd"),
        )
        .withColumn("cohort_week", first_week)
        .filter(week >= F.col("cohort_week"))
        .groupBy(
            "cohort_week",
            weeks_between(F.col("cohort_week"), week).alias("week_offset"),
        )
        .agg(
            F.count_if(has_purchase).alias("buyers"),
            sum_or_zero("usd").alias("net_usd"),
        )
    )
    cohort_window = Window.partitionBy("cohort_week").orderBy("week_offset")
    size = F.first("buyers").over(cohort_window)
    return weekly_revenue.withColumns(
        {
            "cohort_size": size,
            "usd_per_member": F.sum("net_usd").over(cohort_window).cast("double")
            / size,
        }
    )


def trending_products(transactions: DataFrame, k: int = 10) -> DataFrame:
    """Return each week's top ``k`` products by week-over-week increase in units sold.

    Units come from deduplicated, completed purchases. The first week is excluded.
    """
    weekly_units = materialize(
        filter_timed_events(
            filter_purchases(transactions, "completed"), "transaction_id"
        )
        .groupBy("transaction_id", "products")
        .agg(week_start(utc_date(F.min("time"))).alias("week"))
        .select("week", F.inline("products"))
        .filter(F.col("product_id").isNotNull() & (F.col("quantity") > 0))
        .groupBy("week", "product_id")
        .agg(F.sum("quantity").alias("units"))
    )
    prev_week_window = (
        Window.partitionBy("product_id")
        .orderBy(F.unix_date("week"))
        .rangeBetween(-7, -7)
    )
    increases = (
        weekly_units.withColumn(
            "previous_units",
            F.coalesce(F.sum("units").over(prev_week_window), F.lit(0)),
        )
        .withColumn("rise", F.col("units") - F.col("previous_units"))
        .filter(
            (F.col("rise") > 0)
            & (F.col("week") > weekly_units.agg(F.min("week")).scalar())
        )
    )
    top_products = top_k_per_group(
        increases, ["week"], [F.desc("rise"), F.asc("product_id")], k
    )
    return top_products.select(
        "week", "position", "product_id", "units", "previous_units"
    )
