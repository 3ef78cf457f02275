"""Modularity-based community detection for products that are bought together.

The graph is bipartite, with a node per product, a node per multi-item basket and an edge per basket
item. Its size is therefore linear in the number of items, regardless of basket size.

The search takes dozens of iterations, so data that scales with the baskets is partitioned once and
never reshuffled. An iteration sends messages only along the edges of nodes with a proposed move.

Throughout this module, the ``shelf`` column holds a node's community id.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstream.functions.aggregates import sum_or_zero
from tillstream.graphs.baskets import basket_items, basket_sizes, build_product_index
from tillstream.operators import ranking
from tillstream.operators.joins import lookup_join, materialize_lookup
from tillstream.operators.sequences import total, with_running_aggregates
from tillstream.session import (
    cached,
    iterative_conf,
    copartitioned_join_conf,
    materialize,
    materialize_preserving_partitioning,
    measure,
)

# The ``turn`` sort key packs a gain bucket above a hash of _HASH_BITS bits. The top _CHUNK_BITS
# bits of the hash split each bucket into chunks.
_HASH_BITS = 48
_CHUNK_BITS = 12

# Hash each node's edges into blocks of about this size to avoid skew from high-degree nodes (hubs).
BLOCK_EDGES = 10_000
_BLOCK_KEYS = ["node", "block"]

# The message that a node with a proposed move sends to its neighbours.
_ENDPOINT_EXPR = "struct(node, shelf, target, turn)"

# Maximum community count for broadcasting a per-community table, which happens in every iteration.
BROADCAST_SHELVES = 200_000


class _Graph(NamedTuple):
    """The edges in both directions, partitioned by block, and the sum of all degrees.

    An edge is ``(node, block, neighbour, neighbour_degree)``. The degree is null except for hubs.
    """

    edges: DataFrame
    weight: int

    def leaving(self, node_blocks: DataFrame) -> DataFrame:
        """Join the given node blocks to their outgoing edges without shuffling the edges."""
        return _join_on_block(self.edges, node_blocks)


class _Communities(NamedTuple):
    """The total degree of each community as ``(shelf, volume)``, and the community count."""

    volumes: DataFrame
    number: int

    def join(self, rows: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
        """Join a lookup table that has at most one row per community."""
        size_hint = self.number if self.number <= BROADCAST_SHELVES else None
        return lookup_join(rows, lookup, [key], lookup_rows=size_hint)


class _SearchState(NamedTuple):
    """Search state. ``nodes`` and ``ties`` are materialized and co-partitioned with the edges.

    Attributes:
        nodes: ``(node, block, degree, shelf)``, one row per block of each node.
        ties: ``(node, block, option, count)``, the edge count from a node to community ``option``.
        options: The candidate communities: ``ties`` plus a zero-count row for each node's own
            community, with the node's ``degree`` and ``shelf`` and the candidate's ``volume``.
    """

    nodes: DataFrame
    ties: DataFrame
    options: DataFrame
    shelves: _Communities


def product_communities(transactions: DataFrame) -> DataFrame:
    """Return ``(product_id, community_id, community_size)`` per product in a completed purchase.

    A community's id is that of its best-selling product. Modularity corrects for popularity, so a
    product that is in every third order does not pull the whole catalogue into one community.
    """
    items = materialize(basket_items(transactions))
    product_index, _ = build_product_index(items)
    # Spark estimates size from the compressed files and would broadcast all basket ids if unhinted.
    multi_item_baskets = basket_sizes(items).filter("size > 1").hint("merge")
    linked_items = lookup_join(items, multi_item_baskets, ["basket"], "left_semi")
    basket_node = -1 - F.shiftrightunsigned(F.xxhash64("basket"), 1)
    edge_list = lookup_join(linked_items, product_index, ["product_id"]).select(
        "node", basket_node
    )

    product_nodes = detect_communities(edge_list).filter("node > 0")
    assignments = product_index.join(product_nodes, "node", "left")
    assignments = assignments.withColumn("shelf", F.coalesce("shelf", "node"))
    communities = assignments.groupBy("shelf").agg(
        F.min_by("product_id", "node").alias("community_id"),
        F.count("*").alias("community_size"),
    )
    return lookup_join(assignments, communities, ["shelf"]).select(
        "product_id", "community_id", "community_size"
    )


def detect_communities(edge_list: DataFrame) -> DataFrame:
    """Return ``(node, degree, shelf)`` for a graph given as distinct pairs of integer node ids.

    Alternates between moving single nodes and moving whole communities as contracted nodes, as in
    the Louvain method (Blondel et al., 2008). Every iteration increases modularity, so the search
    converges. It stops only when neither moving a node to a neighbour's community nor merging two
    communities would increase modularity further.
    """
    spark = edge_list.sparkSession
    symmetrize_expr = "stack(2, a, b, b, a) AS (node, neighbour)"
    edges = materialize(edge_list.toDF("a", "b")).selectExpr(symmetrize_expr)
    degrees = edges.groupBy("node").agg(F.count("*").alias("degree"))
    degrees, metrics = measure(degrees, weight=sum_or_zero(F.col("degree")))
    hubs, _ = materialize_lookup(degrees.filter(F.col("degree") > BLOCK_EDGES))
    for endpoint in ("node", "neighbour"):
        edges = lookup_join(
            edges, hubs.toDF(endpoint, f"{endpoint}_degree"), [endpoint], "left"
        )
    edges = edges.filter("node != neighbour").select(
        "node",
        _assign_block("neighbour", "node_degree"),
        "neighbour",
        "neighbour_degree",
    )
    with (
        copartitioned_join_conf(spark, metrics["weight"]),
        iterative_conf(spark, metrics["weight"]),
        cached(
            materialize_preserving_partitioning(edges.repartition(*_BLOCK_KEYS))
        ) as edges,
    ):
        graph = _Graph(edges, metrics["weight"])
        state = _init_singleton_communities(graph, degrees)
        while True:
            previous_state = state
            state = _move_nodes(graph, state)
            if state is not previous_state:
                # Let baskets follow the products that just moved before merging communities.
                state = _move_nodes(graph, state)
            state = _merge_communities(graph, state)
            if state is previous_state:
                return state.nodes.filter("block = 0").select("node", "degree", "shelf")


def _assign_block(hash_col: str, degree_col: str) -> Column:
    """Hash a neighbour or community id to one of a node's blocks. A null degree means one block."""
    num_blocks = F.greatest(F.ceil(F.col(degree_col) / BLOCK_EDGES), F.lit(1))
    return F.pmod(F.xxhash64(hash_col), num_blocks).alias("block")


def _replicate_to_blocks(nodes: DataFrame) -> DataFrame:
    """Replicate each row to all blocks of its node. Requires ``node`` and ``degree`` columns."""
    blocks = F.sequence(F.lit(0), F.ceil(F.col("degree") / BLOCK_EDGES) - 1)
    rows = nodes.select(
        "node", F.explode(blocks).alias("block"), *nodes.drop("node").columns
    )
    return rows.repartition(*_BLOCK_KEYS)


def _join_on_block(
    rows: DataFrame, node_blocks: DataFrame, how: str = "inner"
) -> DataFrame:
    """Hash join a table that has at most one row per block, without sorting either side."""
    return rows.join(node_blocks.hint("shuffle_hash"), _BLOCK_KEYS, how)


def _send_to_neighbours(edges: DataFrame, hash_col: str, *columns: str) -> DataFrame:
    """Send edge columns to the neighbour's block for the node or community in ``hash_col``."""
    destination = F.col("neighbour").alias("node"), _assign_block(
        hash_col, "neighbour_degree"
    )
    return edges.select(*destination, *columns).repartition(*_BLOCK_KEYS)


def _materialize_state(nodes: DataFrame, edge_counts: DataFrame) -> _SearchState:
    """Sum the partial node-to-community edge counts and materialize the search state."""
    edge_counts = (
        edge_counts.groupBy(*_BLOCK_KEYS, "option")
        .agg(F.sum("count").alias("count"))
        .filter("count > 0")
    )
    nodes = materialize_preserving_partitioning(nodes)
    edge_counts = materialize_preserving_partitioning(edge_counts)
    volumes = (
        nodes.filter("block = 0").groupBy("shelf").agg(F.sum("degree").alias("volume"))
    )
    volumes, metrics = measure(volumes, shelves=F.count("*"))
    communities = _Communities(volumes, metrics["shelves"])
    options = _join_on_block(
        edge_counts.union(nodes.selectExpr(*_BLOCK_KEYS, "shelf", "0L")), nodes
    )
    options = communities.join(options, volumes.toDF("option", "volume"), "option")
    return _SearchState(nodes, edge_counts, options, communities)


def _init_singleton_communities(graph: _Graph, degrees: DataFrame) -> _SearchState:
    """Put each node in its own community. Volumes equal degrees and are sent along the edges."""
    nodes = _replicate_to_blocks(degrees.withColumn("shelf", F.col("node")))
    state = _materialize_state(
        nodes,
        graph.edges.selectExpr(*_BLOCK_KEYS, "neighbour AS option", "1L AS count"),
    )
    volumes = state.nodes.selectExpr(
        *_BLOCK_KEYS, "shelf AS option", "degree AS volume"
    )
    messages = _send_to_neighbours(graph.leaving(volumes), "option", "option", "volume")
    options = messages.selectExpr("*", "1L AS count").union(
        volumes.selectExpr("*", "0L")
    )
    return state._replace(options=_join_on_block(options, state.nodes))


def _move_nodes(graph: _Graph, state: _SearchState) -> _SearchState:
    """Move nodes in parallel. Return ``state`` itself if no move improves modularity."""
    proposals, count = _propose_moves(state.options, graph.weight)
    if not count:
        return state
    endpoints = _replicate_to_blocks(
        proposals.selectExpr("node", "degree", f"{_ENDPOINT_EXPR} AS other")
    )
    messages = _send_to_neighbours(graph.leaving(endpoints), "node", "other")
    conflicts = _join_on_block(
        messages, endpoints.withColumnRenamed("other", "own")
    ).withColumn("count", F.lit(1))
    return _apply_moves(
        graph,
        state,
        _select_compatible_moves(proposals, count, conflicts, graph.weight),
    )


def _merge_communities(graph: _Graph, state: _SearchState) -> _SearchState:
    """Merge communities in parallel by moving each as one contracted node.

    Return ``state`` itself if no merge improves modularity.
    """
    communities = state.shelves
    external_count = F.expr("sum(if(option = shelf, 0, count)) AS count")
    contracted = materialize(
        state.options.groupBy("shelf", "option", "volume").agg(external_count)
    )
    options = communities.join(
        contracted, communities.volumes.toDF("shelf", "degree"), "shelf"
    )
    proposals, count = _propose_moves(
        options.selectExpr("*", "shelf AS node", "0 AS block"), graph.weight
    )
    if not count:
        return state
    endpoints = proposals.selectExpr("shelf", f"{_ENDPOINT_EXPR} AS own")
    proposal_edges = communities.join(contracted, endpoints, "shelf")
    conflicts = communities.join(
        proposal_edges, endpoints.toDF("option", "other"), "option"
    )
    merges = _select_compatible_moves(proposals, count, conflicts, graph.weight).select(
        "shelf", "target"
    )
    members = state.nodes.filter("block = 0").drop("block")
    return _apply_moves(graph, state, communities.join(members, merges, "shelf"))


def _propose_moves(options: DataFrame, weight: int) -> tuple[DataFrame, int]:
    """Return the best move for each node that would gain by moving alone, and the move count.

    Each move has a ``target`` community and a ``turn`` sort key. Its gain is the increase in
    modularity times half the squared weight, which is always an integer.
    """
    score_expr = (
        f"count * {weight}BD - degree * 1BD * (volume - if(option = shelf, degree, 0))"
    )
    tiebreaker = f"shiftrightunsigned(xxhash64(node), {64 - _HASH_BITS})"
    sort_key = f"shiftleft(-floor(16 * log2(double(gain) / degree)), {_HASH_BITS}) + {tiebreaker}"
    proposals, metrics = measure(
        options.groupBy(*_BLOCK_KEYS, "degree", "shelf").agg(
            F.expr(
                f"max(struct({score_expr} AS worth, option)) FILTER (WHERE option != shelf) AS best"
            ),
            F.expr(f"max({score_expr}) FILTER (WHERE option = shelf) AS at_home"),
        )
        # Single-block nodes are fully aggregated here, so drop those with no gain before shuffling.
        .filter(f"degree > {BLOCK_EDGES} OR best.worth > at_home")
        .groupBy("node", "degree", "shelf")
        .agg(F.max("best").alias("best"), F.max("at_home").alias("at_home"))
        .withColumn("gain", F.expr("best.worth - at_home"))
        .filter("gain > 0")
        .selectExpr(
            "node",
            "degree",
            "shelf",
            "best.option AS target",
            "gain",
            f"{sort_key} AS turn",
        ),
        nodes=F.count("*"),
    )
    return proposals, metrics["nodes"]


def _select_compatible_moves(
    proposals: DataFrame, count: int, conflicts: DataFrame, weight: int
) -> DataFrame:
    """Return ``(node, degree, shelf, target)`` for the proposals that can be applied together.

    The ``count`` proposals are ordered by gain per degree, highest first. A move is deferred to a
    later iteration unless its gain stays positive under the worst-case penalty from earlier moves:
    neighbours leaving its target or entering its source community, and any nodes entering its
    target or leaving its source. ``conflicts`` has the ``count`` of edges between two moving nodes,
    ``own`` and ``other``.
    """
    conflict_expr = "int(own.target = other.shelf) + int(other.target = own.shelf)"
    penalties = (
        conflicts.filter(
            f"(other.turn, other.node) < (own.turn, own.node) AND {conflict_expr} > 0"
        )
        .groupBy("own.node")
        .agg(F.expr(f"sum(count * ({conflict_expr})) * {weight}BD AS harm"))
    )
    candidates = (
        proposals.join(penalties, "node", "left")
        .withColumn("gain", F.expr("gain - coalesce(harm, 0)"))
        .filter("gain > 0")
        .drop("harm")
    )
    chunk = None
    if count > ranking.ROWS_FOR_ONE_TASK:
        candidates = materialize(candidates)
        chunk = F.shiftright("turn", _HASH_BITS - _CHUNK_BITS)
    for side in ("target", "shelf"):
        aggregates = {f"ahead_at_{side}": total(F.col("degree"))}
        candidates = with_running_aggregates(
            candidates, [side], chunk, ["turn", "node"], **aggregates
        )
    moves = candidates.filter(
        "gain > degree * 1BD * (ahead_at_target + ahead_at_shelf)"
    )
    return moves.select("node", "degree", "shelf", "target")


def _apply_moves(graph: _Graph, state: _SearchState, moves: DataFrame) -> _SearchState:
    """Return the state after moving the given nodes from community ``shelf`` to ``target``."""
    moves = _replicate_to_blocks(materialize(moves))
    moved_nodes = moves.select(*_BLOCK_KEYS, "degree", "target")
    count_deltas = graph.leaving(moves).selectExpr(
        "*", "stack(2, shelf, -1L, target, 1L) AS (option, count)"
    )
    return _materialize_state(
        _join_on_block(state.nodes, moves, "left_anti").union(moved_nodes),
        state.ties.union(
            _send_to_neighbours(count_deltas, "option", "option", "count")
        ),
    )
