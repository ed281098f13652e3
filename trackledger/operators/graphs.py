"""Graph algorithms on DataFrames: connected components, node strengths and PageRank.

A clique is a row whose ``members``, a sorted array of distinct nodes, are all pairwise connected. Large cliques
are not expanded into edges, since the edge count is quadratic in the clique size.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackledger.settings import HOT_KEY_ROWS
from trackledger.sources.scratch import Scratch, materialize

# Up to this size, expanding a clique into edges is cheaper than aggregating it as a group.
_MAX_EXPANDED_CLIQUE_SIZE = 12
_STEPS_PER_CHECKPOINT = 5


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each non-isolated ``node`` in ``edges`` (``a``, ``b``) with its component's ``least`` node and ``size``.

    In each iteration, every node picks as its leader the lowest-hashed of itself and its neighbours, and the graph
    is contracted to those leaders. It shrinks by a constant fraction each time, even if it is one long
    chain (Bögeholz, Brand and Todor, "In-database connected component analysis", 2020).
    """
    with Scratch(edges.sparkSession) as scratch:
        leaders_by_step = []
        remaining_edges = scratch.keep(_normalize_edges(edges))
        while not remaining_edges.isEmpty():
            leaders = scratch.keep(
                _select_leaders(remaining_edges, seed=len(leaders_by_step))
            )
            remaining_edges = scratch.keep(
                _normalize_edges(_contract_edges(remaining_edges, leaders))
            )
            leaders_by_step.append(leaders)

        labels = remaining_edges.selectExpr("a AS node", "b AS label").limit(0)
        for leaders in reversed(leaders_by_step):
            labelled = leaders.join(
                labels.withColumnRenamed("node", "leader"), "leader", "left"
            )
            labels = labelled.selectExpr("node", "coalesce(label, leader) AS label")
        labels = materialize(labels)
    components = labels.groupBy("label").agg(
        F.min("node").alias("least"), F.count("*").alias("size")
    )
    return labels.join(materialize(components), "label").drop("label")


def _select_leaders(edges: DataFrame, seed: int) -> DataFrame:
    endpoints_sql = ", ".join(
        f"struct(xxhash64({seed}, {endpoint}) AS hash, {endpoint} AS node)"
        for endpoint in ("a", "b")
    )
    candidates = edges.selectExpr(
        "explode(array(a, b)) AS node", f"least({endpoints_sql}) AS lower_end"
    )
    return candidates.groupBy("node").agg(F.expr("min(lower_end).node AS leader"))


def _contract_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    for endpoint in ("a", "b"):
        edges = (
            edges.join(leaders.withColumnRenamed("node", endpoint), endpoint)
            .drop(endpoint)
            .withColumnRenamed("leader", endpoint)
        )
    return edges


def _normalize_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.filter("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


class CliqueGraph(NamedTuple):
    """A weighted graph of cliques, in materialized tables that grow linearly, not quadratically, with clique size.

    ``pairs`` (``source``, ``node``, ``weight``) is an edge list with both directions. ``seats`` (``node``, ``group``)
    groups nodes that belong to exactly the same large cliques. ``contacts`` (``group``, ``other``) fully connects
    a group to another group or to itself. The last two are None if there are no large cliques.
    """

    pairs: DataFrame
    seats: DataFrame | None = None
    contacts: DataFrame | None = None


def build_clique_graph(cliques: DataFrame, scratch: Scratch) -> CliqueGraph:
    """Build a graph from materialized, distinct cliques. Edges weigh 1 per ``scope`` where both nodes share a clique."""
    is_small = F.size("members") <= _MAX_EXPANDED_CLIQUE_SIZE
    edges = (
        cliques.filter(is_small)
        .selectExpr("scope", "members", "explode(members) AS source")
        .selectExpr("scope", "source", "explode(array_remove(members, source)) AS node")
        .distinct()
    )
    memberships = group_edges = None
    if not cliques.filter(~is_small).isEmpty():
        memberships, group_edges = _group_by_clique_membership(
            cliques.filter(~is_small), scratch
        )
        with_groups = edges.join(memberships, ["scope", "node"], "left").join(
            memberships.selectExpr("scope", "node AS source", "group AS other"),
            ["scope", "source"],
            "left",
        )
        uncovered_edges = with_groups.dropna().join(
            group_edges, ["group", "other"], "left_anti"
        )
        edges = with_groups.filter("group IS NULL OR other IS NULL").unionByName(
            uncovered_edges
        )
        memberships = memberships.drop("scope")
    return CliqueGraph(
        scratch.keep(edges.groupBy("source", "node").agg(F.count("*").alias("weight"))),
        memberships,
        group_edges,
    )


def _group_by_clique_membership(
    cliques: DataFrame, scratch: Scratch
) -> tuple[DataFrame, DataFrame]:
    """Return group memberships and group edges. A group id sums its cliques' digests to avoid collecting them."""
    hashed = cliques.selectExpr(
        "scope", "members", "sha2(to_json(struct(scope, members)), 256) AS clique"
    )
    members = hashed.selectExpr("scope", "clique", "explode(members) AS node")
    hash_sums = (
        f"sum(CAST(conv(substr(clique, {1 + 15 * chunk}, 15), 16, 10) AS DECIMAL(28)))"
        for chunk in range(3)
    )
    memberships = scratch.keep(
        members.groupBy("scope", "node").agg(
            F.expr(f"concat_ws(' ', {', '.join(hash_sums)}) AS group")
        )
    )
    groups = scratch.keep(
        members.join(memberships, ["scope", "node"])
        .select("clique", "group")
        .distinct()
    )
    group_edges = (
        groups.join(groups.withColumnRenamed("group", "other"), "clique")
        .drop("clique")
        .distinct()
    )
    return memberships, scratch.keep(group_edges)


def compute_node_strengths(graph: CliqueGraph) -> DataFrame:
    """Return each connected ``node`` with its ``strength`` (weighted degree) and ``entries`` (rows in the tables)."""
    weights = graph.pairs.select("node", "weight")
    if graph.seats is not None:
        weights = weights.union(
            _with_group_inflows(
                graph.seats.withColumn("offer", F.lit(1)), graph
            ).select("node", "inflow")
        )
    return weights.groupBy("node").agg(
        F.sum("weight").alias("strength"), F.count("*").alias("entries")
    )


def _with_group_inflows(memberships: DataFrame, graph: CliqueGraph) -> DataFrame:
    """Add ``inflow`` to each membership row: the sum of ``offer`` over adjacent groups, minus the row's own."""
    totals = memberships.groupBy(F.col("group").alias("other")).agg(
        F.sum("offer").alias("pool")
    )
    group_inflows = (
        graph.contacts.join(totals, "other")
        .groupBy("group")
        .agg(F.sum("pool").alias("reaching"))
    )
    return memberships.join(group_inflows, "group").withColumn(
        "inflow", F.col("reaching") - F.col("offer")
    )


def page_rank(graph: CliqueGraph, steps: int, damping: float) -> DataFrame:
    """Return each connected ``node`` with its ``strength`` and PageRank ``score`` after ``steps`` iterations.

    Scores start uniform and always sum to 1. To mitigate skew, the edges of high-degree nodes are salted into
    shards, and the node's score is replicated to each shard.
    """
    spark = graph.pairs.sparkSession
    with Scratch(spark) as scratch:
        num_shards_sql = f"int(ceil(entries / {HOT_KEY_ROWS.of(spark)})) AS shards"
        nodes = scratch.keep(
            compute_node_strengths(graph).selectExpr("node", "strength", num_shards_sql)
        )
        edges = graph.pairs.join(nodes.selectExpr("node AS source", "shards"), "source")
        edges = edges.selectExpr(
            "source", "pmod(hash(node), shards) AS shard", "node", "weight"
        ).join(nodes, "node")
        graph = graph._replace(pairs=scratch.keep(edges))
        if graph.seats is not None:
            memberships = graph.seats.join(nodes, "node").withColumn(
                "shard", F.expr("pmod(hash(group), shards)")
            )
            graph = graph._replace(
                seats=scratch.keep(memberships.withColumn("source", F.col("node")))
            )

        # Scale scores to a mean of 1 until the end, so the iterations do not need the node count.
        scores = nodes.withColumn("score", F.lit(1.0))
        for step in range(steps):
            # With large cliques each iteration reads the scores three times, so truncate the lineage every time.
            if step and (graph.seats is not None or step % _STEPS_PER_CHECKPOINT == 0):
                scores = scratch.keep(scores)
            scores = (
                _compute_inflows(scores, graph)
                .groupBy(*nodes.columns)
                .agg(F.expr(f"{1 - damping}D + {damping}D * sum(inflow) AS score"))
            )
        return materialize(
            scores.selectExpr(
                "node", "strength", f"try_divide(score, {nodes.count()}) AS score"
            )
        )


def _compute_inflows(scores: DataFrame, graph: CliqueGraph) -> DataFrame:
    """Compute one iteration's incoming contributions, over sharded edges that include the destination's columns."""
    contributions = scores.selectExpr(
        "node AS source",
        "score / strength AS offer",
        "explode(sequence(0, shards - 1)) AS shard",
    )
    dst_cols = ["node", "strength", "shards"]
    edge_inflows = graph.pairs.join(contributions, ["source", "shard"]).selectExpr(
        *dst_cols, "weight * offer AS inflow"
    )
    if graph.seats is None:
        return edge_inflows
    member_contributions = graph.seats.join(contributions, ["source", "shard"])
    return edge_inflows.union(
        _with_group_inflows(member_contributions, graph).select(*dst_cols, "inflow")
    )
