"""Recommend new products to each buyer based on their affinity for co-purchase communities."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.graphs.communities import product_communities
from tillstream.operators.facts import explode_product_ids, filter_purchases
from tillstream.operators.joins import lookup_join, materialize_lookup
from tillstream.operators.ranking import top_k_per_group, with_position
from tillstream.operators.sequences import (
    filter_timed_events,
    total,
    with_running_aggregates,
)
from tillstream.operators.sets import union_batches
from tillstream.operators.skew import find_hot_keys
from tillstream.session import materialize

# Pseudo-count, in products, that smooths a buyer's affinities towards global popularity.
_PRIOR_PRODUCTS = 3

# Maximum number of a community's products sorted by a single task.
_RANK_BUCKET_WIDTH = 100_000


def product_recommendations(
    transactions: DataFrame, cutoff: datetime, k: int = 10
) -> DataFrame:
    """Return ``(user_id, position, product_id, score)`` for ``k`` unpurchased products per buyer.

    Only completed purchases before ``cutoff`` are used. Their products are grouped into
    co-purchase communities (the ``shelf`` column). The score is the probability that the buyer
    chooses the product's community times the product's share of that community.

    The result is the model's exact top ``k`` without scoring every buyer-product pair. The ranking
    within a community is the same for all buyers, so the only candidates are the top unpurchased
    products in each community the buyer has purchased from, and the top unpurchased ones overall.
    """
    past_purchases = filter_timed_events(
        filter_purchases(transactions, "completed"), "user_id"
    ).filter(F.col("time") < F.lit(cutoff))
    history = materialize(explode_product_ids(past_purchases, "user_id").distinct())
    catalog, _ = materialize_lookup(
        _build_product_catalog(history, product_communities(past_purchases))
    )
    affinities = materialize(
        lookup_join(history, catalog, ["product_id"])
        .groupBy("user_id", "shelf")
        .agg(F.count("*").alias("owned_here"))
    )
    buyer_totals = affinities.groupBy("user_id").agg(F.sum("owned_here").alias("owned"))

    def generate_candidates(
        owned_counts: DataFrame, count_col: str, *join_keys: str
    ) -> DataFrame:
        ranks = owned_counts.withColumn(
            join_keys[-1], F.explode(F.sequence(F.lit(1), F.col(count_col) + k))
        )
        return lookup_join(ranks, catalog, join_keys).select(
            "user_id", *catalog.columns, count_col
        )

    sources = [
        generate_candidates(affinities, "owned_here", "shelf", "shelf_rank"),
        generate_candidates(buyer_totals, "owned", "shop_rank").drop("owned"),
        history.withColumn("is_owned", F.lit(True)),
    ]
    candidate_cols = ("owned_here", "shelf_share", "shop_share", "is_owned")
    candidates = (
        find_hot_keys(history, "user_id")
        .gather(union_batches(sources))
        .groupBy("user_id", "product_id")
        .agg(*[F.max(name).alias(name) for name in candidate_cols])
        .filter("is_owned IS NULL")
    )
    affinity_weight = F.coalesce(F.col("owned_here") * F.col("shelf_share"), F.lit(0.0))
    weighted = candidates.withColumn(
        "weight", affinity_weight + _PRIOR_PRODUCTS * F.col("shop_share")
    )
    top_candidates = top_k_per_group(
        weighted, ["user_id"], [F.desc("weight"), F.asc("product_id")], k
    )
    score = F.col("weight") / (F.col("owned") + _PRIOR_PRODUCTS)
    # Both sides are already partitioned by buyer, so a broadcast join would not save a shuffle.
    return top_candidates.join(buyer_totals.hint("merge"), "user_id").select(
        "user_id", "position", "product_id", score.alias("score")
    )


def _build_product_catalog(history: DataFrame, communities: DataFrame) -> DataFrame:
    """Return each product's community, with its community and global rank and share by buyers."""
    buyer_count = F.col("buyers")
    popularity = history.groupBy("product_id").agg(F.count("*").alias("buyers"))
    products = materialize(
        with_position(popularity, "buyers", "product_id")
        .join(communities, "product_id", "left")
        .withColumn("shelf", F.coalesce("community_id", "product_id"))
    )
    rank_bucket = F.floor(F.col("position") / _RANK_BUCKET_WIDTH)
    ranked = with_running_aggregates(
        products, ["shelf"], rank_bucket, ["position"], ahead=total(F.lit(1))
    )
    community_totals = products.groupBy("shelf").agg(
        F.sum(buyer_count).alias("shelf_buyers")
    )
    return lookup_join(ranked, community_totals, ["shelf"]).select(
        "product_id",
        "shelf",
        (F.col("ahead") + 1).alias("shelf_rank"),
        F.col("position").cast("long").alias("shop_rank"),
        (buyer_count / F.col("shelf_buyers")).alias("shelf_share"),
        (buyer_count / products.agg(F.sum(buyer_count)).scalar()).alias("shop_share"),
    )
