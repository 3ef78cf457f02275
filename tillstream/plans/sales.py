"""Reports on sales and orders."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.operators import growth, ledger, reconciliation, sales
from tillstream.operators.ranking import with_position
from tillstream.operators.sets import union_batches
from tillstream.plans.catalog import clean_lines, report, transactions


@report
def total_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum total sales both per line item, as the dashboard does, and once per order."""
    return sales.total_sales(clean_lines(spark, data_dir))


@report
def spend_by_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum each user's net spend both per line item and once per order."""
    return sales.spend_by_user(clean_lines(spark, data_dir))


@report
def top_spender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top spender by both line-level and order-level totals."""
    return sales.top_spender(clean_lines(spark, data_dir))


@report
def spend_in_one_currency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's net spend converted to US dollars."""
    return sales.spend_by_user_usd(clean_lines(spark, data_dir))


@report
def lines_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count line items per product."""
    return sales.lines_by_product(clean_lines(spark, data_dir))


@report
def most_bought_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top product under each ordering: by count and by name."""
    lines_df = clean_lines(spark, data_dir)
    return union_batches(
        sales.most_bought_product(lines_df, sort_by).select(
            F.lit(sort_by).alias("ordering"), "*"
        )
        for sort_by in ("count", "name")
    )


@report
def lines_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank billing countries by line item count."""
    return with_position(
        sales.lines_by_country(clean_lines(spark, data_dir)), "lines", "country"
    )


@report
def top_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the billing country with the most line items."""
    return sales.top_country(clean_lines(spark, data_dir))


@report
def revenue_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute revenue per product net of refunds, and net of both refunds and chargebacks."""
    return sales.revenue_by_product(clean_lines(spark, data_dir))


@report
def top_products_by_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products by revenue, net of refunds."""
    return sales.top_products_by_revenue(clean_lines(spark, data_dir))


@report
def bottom_products_by_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bottom ten products by revenue, net of refunds."""
    return sales.bottom_products_by_revenue(clean_lines(spark, data_dir))


@report
def top_products_per_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products by revenue in each billing country."""
    return sales.top_products_per_country(clean_lines(spark, data_dir))


@report
def sales_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue, orders and buyers over a cube of country, currency and payment method."""
    return sales.sales_cube(clean_lines(spark, data_dir))


@report
def order_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one ledger entry per delivered record: cash flow direction, amount and item count."""
    return ledger.order_summary(transactions(spark, data_dir))


@report
def order_amount_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute each order's subtotal, tax range and total, and flag mismatches."""
    return ledger.order_amount_audit(transactions(spark, data_dir))


@report
def daily_net_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum completed sales per day and currency, with weekly and running totals."""
    return ledger.daily_net_sales(transactions(spark, data_dir))


@report
def product_return_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's return rate: units refunded or charged back over units sold."""
    return ledger.product_return_rates(transactions(spark, data_dir))


@report
def match_reversals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match refunds and chargebacks to their purchases to identify orphans and overpayments."""
    return ledger.match_reversals(transactions(spark, data_dir))


@report
def payment_method_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute purchase failure and chargeback rates per payment method."""
    return ledger.payment_method_outcomes(transactions(spark, data_dir))


@report
def reversal_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the delay in days between purchases and their refunds or chargebacks."""
    return ledger.reversal_delays(transactions(spark, data_dir))


@report
def stuck_pending_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transactions that have been pending for a day or more."""
    return ledger.stuck_pending_orders(transactions(spark, data_dir))


@report
def product_discounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's list price and the discounts given against it."""
    return ledger.product_discounts(transactions(spark, data_dir))


@report
def cohort_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly revenue and cumulative value for each weekly cohort of new customers."""
    return growth.cohort_revenue(transactions(spark, data_dir))


@report
def trending_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each week's top ten products by week-over-week growth in units sold."""
    return growth.trending_products(transactions(spark, data_dir))


@report
def sales_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the dashboard's total sales to completed sales in dollars, step by step."""
    return reconciliation.sales_bridge(transactions(spark, data_dir))


@report
def sales_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much late-arriving records changed each day's net sales after the day closed."""
    return reconciliation.sales_restatements(transactions(spark, data_dir))
