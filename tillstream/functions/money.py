"""Order amount calculations, exact to the cent. Ties round away from zero (HALF_UP)."""

from collections.abc import Mapping, Sequence
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillstream.schemas import AMOUNT_SUM

# Transaction types that reverse a payment.
REVERSAL_TYPES = ("refund", "chargeback")

# Default exchange rates, in USD per unit of each currency.
USD_RATES = {
    "USD": Decimal("1"),
    "EUR": Decimal("1.10"),
    "GBP": Decimal("1.25"),
    "CAD": Decimal("0.75"),
    "AUD": Decimal("0.65"),
}


def line_revenue(quantity: Column, unit_price: Column) -> Column:
    """Return the pre-tax revenue of a line item."""
    return quantity * unit_price


def signed_revenue(
    revenue: Column,
    transaction_type: Column,
    negated_types: Sequence[str] = ("refund",),
) -> Column:
    """Return the revenue, negated for the given transaction types.

    The default matches the dashboard, where chargebacks stay positive. Pass
    :data:`REVERSAL_TYPES` to net them out as well.
    """
    return F.when(transaction_type.isin(*negated_types), -revenue).otherwise(revenue)


def net_revenue(negated_types: Sequence[str] = ("refund",)) -> Column:
    """Return the signed revenue of a row in the transaction fact table."""
    revenue = line_revenue(F.col("quantity"), F.col("unit_price"))
    return signed_revenue(revenue, F.col("transaction_type"), negated_types)


def order_subtotal(products: Column) -> Column:
    """Sum an order's line items. Return 0 if empty, or null if a quantity or price is missing."""
    return F.aggregate(
        products,
        F.lit(0).cast(AMOUNT_SUM),
        lambda acc, item: (acc + line_revenue(item.quantity, item.unit_price)).cast(
            AMOUNT_SUM
        ),
    )


def apply_rate(amount: Column, rate: Column) -> Column:
    """Multiply an amount by a tax or exchange rate and round to cents."""
    return F.round(amount * rate, 2)


def exchange_rate(currency: Column, rates: Mapping[str, Decimal]) -> Column:
    """Return a currency's exchange rate, or null if ``rates`` has no exact match."""
    rate = F.lit(None)
    for currency_code, value in rates.items():
        rate = F.when(currency == currency_code, Decimal(str(value))).otherwise(rate)
    return rate


def signed_total(subtotal: Column, tax: Column, transaction_type: Column) -> Column:
    """Return the subtotal plus tax, negated for refunds and chargebacks."""
    return signed_revenue(subtotal + tax, transaction_type, REVERSAL_TYPES)


def order_total(subtotal: Column, tax_rate: Column, transaction_type: Column) -> Column:
    """Compute an order's tax and signed total as ``struct(tax, total)``."""
    tax = apply_rate(subtotal, tax_rate)
    return F.struct(
        tax.alias("tax"), signed_total(subtotal, tax, transaction_type).alias("total")
    )


def order_summary(total: Column, products: Column) -> Column:
    """Build a ledger entry, ``struct(direction, amount, item_count)``, with ``+`` for inflows."""
    return F.struct(
        F.when(total > 0, "+").when(total <= 0, "-").alias("direction"),
        F.abs(total).alias("amount"),
        F.array_size(products).alias("item_count"),
    )
