"""Weighted PageRank on the product co-purchase graph, without materializing its edges.

The edge weight between two products is the number of baskets containing both. The rank a product
receives from a basket is therefore the basket's total contribution minus its own, so each
iteration processes one row per basket item regardless of basket size.
"""

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.functions.bits import bit_mask, word_index
from tillstream.graphs.baskets import (
    BLOCK_SIZE,
    basket_items,
    basket_sizes,
    assign_block,
    build_product_index,
)
from tillstream.operators.joins import lookup_join, materialize_lookup
from tillstream.session import iterative_conf, materialize, measure


def product_copurchase_rank(
    transactions: DataFrame, damping: float = 0.85, tolerance: float = 5e-4
) -> DataFrame:
    """Return ``(product_id, neighbours, score)`` for each product co-purchased with another.

    Scores sum to 1, and each has a guaranteed relative error of at most ``tolerance``.
    """
    if not (0 <= damping < 1 and tolerance >= 1e-9):
        raise ValueError("damping must be in [0, 1) and tolerance at least 1e-9")
    items = materialize(basket_items(transactions))
    # Use numeric surrogate keys, which are smaller than basket IDs and faster to compare.
    multi_item_baskets = materialize(basket_sizes(items).filter("size > 1"))
    keyed_baskets = multi_item_baskets.withColumn(
        "number", F.monotonically_increasing_id()
    )
    basket_index, basket_count = materialize_lookup(keyed_baskets)
    items = lookup_join(items, basket_index, ["basket"])
    product_index, product_count = build_product_index(items)
    basket_nodes, metrics = measure(
        lookup_join(items, product_index, ["product_id"]).selectExpr(
            "number AS basket", "size", "node", "baskets > 1 AS recurs"
        ),
        rows=F.count("*"),
        strength=F.coalesce(F.sum(F.col("size") - 1), F.lit(1)),
    )
    with iterative_conf(basket_nodes.sparkSession, metrics["rows"]):
        scores = _page_rank(
            basket_nodes,
            product_count or 1,
            basket_count,
            metrics["strength"],
            damping,
            tolerance,
        )
    return (
        product_index.join(_neighbour_counts(basket_nodes, basket_count), "node")
        .join(scores, "node")
        .select("product_id", "neighbours", "score")
    )


def _page_rank(
    basket_nodes: DataFrame,
    node_count: int,
    basket_count: int,
    total_strength: int,
    damping: float,
    tolerance: float,
) -> DataFrame:
    """Iterate until the residuals bound the error of the ``previous`` scores within tolerance.

    A residual that is a fraction of the teleport term causes the same relative error in the scores,
    and one proportional to strength (weighted degree) causes an error proportional to strength.
    The initial score is a sum of two such terms, so residuals are measured relative to it.
    """
    teleport = (1 - damping) / node_count
    strength_coeff = damping / total_strength
    strengths = basket_nodes.groupBy("node").agg(
        F.sum(F.col("size") - 1).alias("strength")
    )
    initial_score = teleport + strength_coeff * F.col("strength")
    state = materialize(
        strengths.withColumns({"score": initial_score, "previous": F.lit(0.0)})
    )

    contribution = F.col("score") / F.col("strength")
    score = F.max("score")
    previous_score = F.max("previous")
    updated_score = teleport + damping * F.sum(F.col("in_basket") - contribution)
    weights = _chebyshev_weights(damping)
    while True:
        scored_nodes = lookup_join(
            basket_nodes, state, ["node"], lookup_rows=node_count
        )
        basket_totals = scored_nodes.groupBy("basket").agg(
            F.sum(contribution).alias("in_basket")
        )
        state, metrics = measure(
            lookup_join(
                scored_nodes, basket_totals, ["basket"], lookup_rows=basket_count
            )
            .groupBy("node", "strength")
            .agg(
                (
                    previous_score + next(weights) * (updated_score - previous_score)
                ).alias("score"),
                score.alias("previous"),
                F.abs(updated_score - score).alias("residual"),
            ),
            share=F.max(F.col("residual") / initial_score),
            leverage=F.max(F.try_divide("strength", F.abs("previous"))),
        )
        error_bound = (metrics["share"] or 0) * (
            1 + (metrics["leverage"] or 0) * strength_coeff / (1 - damping)
        )
        if error_bound <= tolerance:
            return state.select("node", F.col("previous").alias("score"))


def _chebyshev_weights(spectral_radius: float) -> Iterator[float]:
    """Yield Chebyshev acceleration weights for an undirected graph.

    At damping 0.85, the error shrinks by a factor of 0.56 per iteration.
    """
    yield 1.0
    weight = 2.0
    while True:
        weight = 1 / (1 - spectral_radius**2 * weight / 4)
        yield weight


def _neighbour_counts(basket_nodes: DataFrame, basket_count: int) -> DataFrame:
    """Count the distinct other products that share a basket with each product.

    Products found in only one basket are counted directly. Recurring products are deduplicated by
    OR-ing 64-bit masks. A large basket replicates its masks to each of its blocks, so the join
    produces about n**2 / 64 rows for n recurring products.
    """
    is_recurring = F.col("recurs")
    recurring_counts = basket_nodes.groupBy("basket").agg(
        F.count_if(is_recurring).alias("recurring")
    )
    basket_nodes = lookup_join(
        basket_nodes, recurring_counts, ["basket"], lookup_rows=basket_count
    )
    direct_counts = basket_nodes.selectExpr(
        "node", "if(recurs, size - recurring, size) AS seen"
    )

    block_id = F.explode(
        F.sequence(F.lit(0), F.ceil(F.col("recurring") / BLOCK_SIZE) - 1)
    )
    masks = (
        basket_nodes.filter(is_recurring)
        .groupBy("basket", "recurring", word_index(F.col("node")).alias("word"))
        .agg(F.bit_or(bit_mask(F.col("node"))).alias("mask"))
        .select("basket", "word", "mask", block_id.alias("block"))
    )
    bitset_counts = (
        basket_nodes.filter(is_recurring)
        .withColumn("block", assign_block("node", "recurring"))
        .join(masks, ["basket", "block"])
        .groupBy("node", "word")
        .agg(F.bit_count(F.bit_or("mask")).alias("seen"))
    )
    partial_counts = direct_counts.unionByName(bitset_counts.drop("word"))
    return partial_counts.groupBy("node").agg((F.sum("seen") - 1).alias("neighbours"))
