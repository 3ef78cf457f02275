"""Market basket analysis: the set of products in each order, and frequent product pairs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstream.operators.facts import (
    drop_null_rows,
    explode_product_ids,
    filter_purchases,
)
from tillstream.operators.joins import lookup_join, materialize_lookup
from tillstream.operators.ranking import with_position
from tillstream.session import materialize, measure

# Baskets are hash-partitioned into blocks of roughly this many products or fewer.
BLOCK_SIZE = 32


def basket_items(transactions: DataFrame) -> DataFrame:
    """Return ``(basket, product_id)`` for completed purchases, deduplicated across redeliveries."""
    completed_purchases = drop_null_rows(
        filter_purchases(transactions, "completed"), "transaction_id"
    )
    return explode_product_ids(
        completed_purchases, F.col("transaction_id").alias("basket")
    ).distinct()


def basket_sizes(items: DataFrame) -> DataFrame:
    """Return ``(basket, size)``. Partial aggregation avoids shuffling a basket to a single task."""
    return items.groupBy("basket").agg(F.count("*").alias("size"))


def assign_block(product_col: str, size_col: str) -> Column:
    """Hash a product to a block within its basket. A null basket size means a single block."""
    return F.pmod(
        F.xxhash64(product_col),
        F.greatest(F.ceil(F.col(size_col) / BLOCK_SIZE), F.lit(1)),
    )


def build_product_index(items: DataFrame) -> tuple[DataFrame, int]:
    """Return ``(product_id, baskets, node)``, indexed best seller first, and the product count."""
    basket_counts = items.groupBy("product_id").agg(F.count("*").alias("baskets"))
    ranked_products = with_position(basket_counts, "baskets", "product_id")
    return materialize_lookup(
        ranked_products.selectExpr("product_id", "baskets", "bigint(position) AS node")
    )


def products_bought_together(transactions: DataFrame) -> DataFrame:
    """Return product pairs that co-occur in at least two baskets, with confidence and lift.

    Counts are exact for baskets of any size, with three optimizations. Products found in only one
    basket cannot qualify and are pruned. Identical blocks are expanded once and weighted by count.
    The largest basket is never expanded: any qualifying pair also occurs in another basket, so its
    count is incremented if the largest contains both products. Other large baskets are split into
    block pairs and distributed across tasks.
    """
    items = materialize(basket_items(transactions))
    sizes, metrics = measure(
        basket_sizes(items), baskets=F.count("*"), largest=F.max_by("basket", "size")
    )
    is_largest = F.col("basket") == F.lit(metrics["largest"])
    support, _ = materialize_lookup(
        items.groupBy(F.col("product_id").alias("product"))
        .agg(F.count("*").alias("holding"), F.bool_or(is_largest).alias("in_largest"))
        .filter("holding > 1")
    )
    remaining_items = items.filter(~is_largest).withColumnRenamed(
        "product_id", "product"
    )
    pairs = _pair_counts(
        lookup_join(remaining_items, support, ["product"], "left_semi"), sizes
    )
    for side in "ab":
        side_support = support.toDF(*[f"{name}_{side}" for name in support.columns])
        pairs = lookup_join(pairs, side_support, [f"product_{side}"])

    pair_support = F.col("count") + (
        F.col("in_largest_a") & F.col("in_largest_b")
    ).cast("long")
    lift_denominator = F.col("holding_a").cast("double") * F.col("holding_b")
    return pairs.filter(pair_support >= 2).select(
        "product_a",
        "product_b",
        pair_support.alias("baskets"),
        (pair_support / F.col("holding_a")).alias("confidence_a"),
        (pair_support / F.col("holding_b")).alias("confidence_b"),
        (pair_support * float(metrics["baskets"]) / lift_denominator).alias("lift"),
    )


def _pair_counts(items: DataFrame, sizes: DataFrame) -> DataFrame:
    """Count the baskets containing each ``product`` pair, as ``(product_a, product_b, count)``."""
    large_baskets, _ = materialize_lookup(sizes.filter(F.col("size") > BLOCK_SIZE))
    blocks, metrics = measure(
        lookup_join(items, large_baskets, ["basket"], "left")
        .groupBy("basket", assign_block("product", "size").alias("block"))
        .agg(F.sort_array(F.collect_list("product")).alias("members")),
        several=F.bool_or(F.col("block") > 0),
    )
    # When "others" is null, pairs are generated within the block itself.
    block_pairs = blocks.select(
        "members", F.lit(None).cast("array<string>").alias("others")
    )
    if metrics["several"]:
        earlier_block_id = F.explode(F.sequence(F.lit(0), F.col("block") - 1)).alias(
            "block"
        )
        other_members = F.col("members").alias("others")
        later_blocks = blocks.filter("block > 0").select(
            "basket", earlier_block_id, other_members
        )
        block_pairs = block_pairs.union(
            later_blocks.join(blocks, ["basket", "block"]).select(block_pairs.columns)
        )
    paired_products = F.coalesce(
        "others", F.slice("members", F.col("index") + 2, F.size("members"))
    )
    return (
        block_pairs.groupBy("members", "others")
        .count()
        .select("*", F.posexplode("members").alias("index", "a"))
        .select("count", "a", F.explode(paired_products).alias("b"))
        .groupBy(
            F.least("a", "b").alias("product_a"),
            F.greatest("a", "b").alias("product_b"),
        )
        .agg(F.sum("count").alias("count"))
    )
