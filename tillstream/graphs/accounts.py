"""Detect households and refund rings by linking accounts that share a shipping address."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.operators.facts import all_not_null, drop_null_rows
from tillstream.operators.joins import lookup_join
from tillstream.session import materialize

_ADDRESS_FIELDS = ("street", "city", "zip_code", "country")


def linked_accounts(transactions: DataFrame) -> DataFrame:
    """Return each user's ``group_id`` (the minimum user ID in its component) and ``group_size``.

    Addresses are trimmed and lowercased before matching, and incomplete ones are ignored. Each user
    links to the minimum user ID at an address, so a busy pickup point adds only one edge per user.
    """
    address_cols = [
        F.lower(F.trim(F.col("shipping_address")[name])).alias(name)
        for name in _ADDRESS_FIELDS
    ]
    user_addresses = materialize(
        drop_null_rows(transactions, "user_id")
        .select("user_id", *address_cols)
        .distinct()
    )
    complete_addresses = user_addresses.filter(
        all_not_null(f"nullif({name}, '')" for name in _ADDRESS_FIELDS)
    )
    address_parents = complete_addresses.groupBy(*_ADDRESS_FIELDS).agg(
        F.min("user_id").alias("parent")
    )
    edges = lookup_join(complete_addresses, address_parents, _ADDRESS_FIELDS).select(
        F.col("user_id").alias("node"), "parent"
    )

    roots = connected_components(edges).toDF("user_id", "root")
    non_root_counts = roots.groupBy(F.col("root").alias("group_id")).agg(
        F.count("*").alias("others")
    )
    user_groups = (
        user_addresses.select("user_id")
        .distinct()
        .join(roots, "user_id", "left")
        .select("user_id", F.coalesce("root", "user_id").alias("group_id"))
    )
    return lookup_join(user_groups, non_root_counts, ["group_id"], "left").select(
        "user_id", "group_id", (F.coalesce("others", F.lit(0)) + 1).alias("group_size")
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, parent)`` mapping each non-root node to its component's minimum node.

    Input edges are undirected ``(node, parent)`` pairs. Implements the alternating large-star,
    small-star algorithm of Kiveris et al., "Connected Components in MapReduce and Beyond" (2014).
    The edge count never grows, and even long chains converge in a logarithmic number of iterations.
    """
    edges = materialize(_normalize_edges(edges))
    while not _unconverged_nodes(edges).isEmpty():
        edges = materialize(_small_star(_large_star(edges)))
    return edges


def _normalize_edges(edges: DataFrame) -> DataFrame:
    endpoint_cols = edges.columns
    return (
        edges.filter(F.col(endpoint_cols[0]) != F.col(endpoint_cols[1]))
        .select(
            F.greatest(*endpoint_cols).alias("node"),
            F.least(*endpoint_cols).alias("parent"),
        )
        .distinct()
    )


def _min_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("parent").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Relink each node's children to its minimum parent."""
    min_grandparents = _min_parents(edges).withColumnRenamed("node", "parent")
    joined_edges = lookup_join(edges, min_grandparents, ["parent"], "left")
    return joined_edges.select(
        "node", F.coalesce("lowest", "parent").alias("parent")
    ).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Relink each node and its other parents to its minimum parent."""
    is_min_parent = F.col("parent") == F.col("lowest")
    relinked_edges = lookup_join(edges, _min_parents(edges), ["node"]).select(
        F.when(is_min_parent, F.col("node")).otherwise(F.col("parent")).alias("node"),
        F.col("lowest").alias("parent"),
    )
    return relinked_edges.distinct()


def _unconverged_nodes(edges: DataFrame) -> DataFrame:
    """Return nodes that have a parent and another edge. Empty once every component is a star."""
    is_unconverged = F.bool_or(F.col("end") == "node") & (F.count("*") > 1)
    endpoints = edges.unpivot([], ["node", "parent"], "end", "id")
    return (
        endpoints.groupBy("id")
        .agg(is_unconverged.alias("is_crossing"))
        .filter("is_crossing")
    )
