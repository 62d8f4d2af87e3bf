"""Directed-graph algorithms implemented as iterative joins.

A graph is a DataFrame of distinct `(source, target)` edges without self-loops, and for some
operators a DataFrame of distinct `node` names. Every algorithm runs to convergence and materializes
its state between passes, so query plans stay short and a lost executor costs at most one pass.
The edges are read in every pass and should also be materialized.
"""

from __future__ import annotations

import itertools
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from flowline.operators.joins import anti_join, lookup
from flowline.operators.unions import union_all
from flowline.workspace import materialize, releases_scratch

# Propagation steps between materializations. More steps mean fewer writes but longer query plans.
_STEPS_PER_PASS = 6
# Maximum number of hops between a node and its merge target during contraction.
_CONTRACTION_RADIUS = 3
# Deeper graphs are traversed by path doubling, provided it needs at most _SQUARING_BUDGET walks
# per edge. Over that budget the step size stops doubling, which is slower but still exact.
_SHALLOW_STEPS = 24
_SQUARING_BUDGET = 16
_WALKS_PER_LANE = 1_000_000


@releases_scratch
def shortest_paths(edges: DataFrame) -> DataFrame:
    """Return the minimum `hops` for every reachable `(source, target)` pair of distinct nodes.

    Each pass extends the frontier (the longest paths so far) by one edge. If the graph is sparse
    enough, it extends the frontier by all known paths instead, doubling the distance covered.
    """
    paths = one_hop_paths = edges.withColumn("hops", lit(1))
    depth = 1
    while not (frontier := paths.where(col("hops") == depth)).isEmpty():
        can_double = (
            depth > 1
            and _count_walks(frontier, paths) <= _SQUARING_BUDGET * paths.count()
        )
        candidates = (
            _extend_paths(frontier, paths if can_double else one_hop_paths)
            .where(col("source") != col("target"))
            .groupBy("source", "target")
            .agg((F.min("hops") + depth).alias("hops"))
        )
        new_paths = materialize(
            candidates.join(paths, ["source", "target"], "left_anti")
        )
        paths = paths.unionByName(new_paths)
        depth = 2 * depth if can_double else depth + 1
    return paths


@releases_scratch
def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return each `node` with its weakly connected `component` (minimum node name) and its `size`.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): every node merges into the
    nearby node with the lowest hash, which removes a roughly constant fraction of the nodes per
    pass regardless of graph topology.
    """
    parent_maps = []
    while not edges.isEmpty():
        active_nodes = _distinct_nodes(edges)
        adjacency = _with_self_loops(
            edges.union(edges.select("target", "source")), active_nodes
        )
        hashes = active_nodes.withColumn(
            "least", _hash_sort_key(col("node"), seed=len(parent_maps))
        )
        min_hashes = _spread(
            adjacency, hashes, F.min("least").alias("least"), _CONTRACTION_RADIUS
        )
        parent_maps.append(min_hashes.select("node", col("least.name").alias("parent")))
        contracted = _relabel(
            _relabel(edges, "source", parent_maps[-1]), "target", parent_maps[-1]
        )
        edges = materialize(
            contracted.where(col("source") != col("target"))
            .select(least("source", "target"), greatest("source", "target"))
            .toDF("source", "target")
            .distinct()
        )
    node_labels = nodes.withColumn("label", col("node"))
    if parent_maps:
        roots = reduce(
            lambda acc, parents: _relabel(parents, "parent", acc), reversed(parent_maps)
        )
        node_labels = materialize(_relabel(node_labels, "label", roots))
    return _label_components(node_labels)


@releases_scratch
def strong_components(edges: DataFrame) -> DataFrame:
    """Return each `node` on a cycle with its strongly connected `component` and its `size`.

    A component is identified by its minimum node name. Its nodes all share the same minimum-hash
    ancestor and descendant. If those two are the same node, the component is resolved; an edge
    whose endpoints differ in either cannot be on a cycle. Each pass uses a new hash seed and
    removes both the resolved components and those edges.
    """
    components = [edges.toDF("node", "label").limit(0)]
    edges = _trim_acyclic_edges(edges)
    while not edges.isEmpty():
        labels = _min_ancestor_and_descendant(edges, seed=len(components))
        is_resolved = col("ancestor") == col("descendant")
        components.append(
            labels.where(is_resolved).select("node", col("ancestor").alias("label"))
        )
        zones = labels.where(~is_resolved).select(
            "node", struct("ancestor", "descendant")
        )
        edges = _filter_intra_zone_edges(edges, zones)
    return _label_components(union_all(components)).where(col("size") > 1)


@releases_scratch
def topological_levels(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return each `node` with its `level`, the length of the longest path ending at that node.

    The level is null for nodes on or downstream of a cycle.
    """
    return _compute_levels(nodes, edges, _SHALLOW_STEPS, budget=None)


def _compute_levels(
    nodes: DataFrame, edges: DataFrame, min_steps: int, budget: int | None
) -> DataFrame:
    """Compute levels one hop at a time for at least `min_steps`, then switch to path doubling.

    After k steps a node's value is min(k, level), so nodes with a value below k are resolved and
    are excluded from later passes.
    """
    level = col("level")
    max_level = F.max(level + col("length")).alias("level")
    pending = nodes.withColumn("level", lit(0))
    resolved = []
    for steps in itertools.count(_STEPS_PER_PASS, _STEPS_PER_PASS):
        state = _spread(
            _with_self_loops(edges, pending), pending, max_level, _STEPS_PER_PASS
        )
        resolved.append(state.where(level < steps))
        pending = state.where(level == steps)
        # Levels are contiguous: if one is empty, all pending nodes are on or downstream of a cycle.
        if state.where(level == steps - 1).isEmpty():
            return union_all([*resolved, pending.drop("level")])
        if steps < min_steps:
            continue
        edges = _filter_intra_zone_edges(edges, pending)
        budget = budget or _SQUARING_BUDGET * edges.count()
        if (shortcuts := _two_hop_edges(edges, budget)) is not None:
            half_levels = materialize(
                _compute_levels(pending.select("node"), shortcuts, 0, budget)
            )
            even_levels = half_levels.withColumn("level", steps + 2 * level)
            finite_levels = even_levels.where(level.isNotNull())
            exact_levels = _spread(
                _with_self_loops(edges, finite_levels), finite_levels, max_level, 1
            )
            null_levels = even_levels.where(level.isNull())
            return union_all(
                [*resolved, anti_join(exact_levels, null_levels, ["node"]), null_levels]
            )


def _count_walks(first: DataFrame, second: DataFrame) -> float:
    """Count the walks formed by extending a path in `first` with a path in `second`."""
    walk_count = F.sum(col("entering").cast("double") * col("leaving"))
    return _join_node_degrees(first, second).agg(walk_count).first()[0] or 0


def _join_node_degrees(first: DataFrame, second: DataFrame) -> DataFrame:
    in_degrees = first.groupBy(col("target").alias("via")).agg(
        count("*").alias("entering")
    )
    out_degrees = second.groupBy(col("source").alias("via")).agg(
        count("*").alias("leaving")
    )
    return in_degrees.join(out_degrees, "via")


def _extend_paths(first: DataFrame, second: DataFrame) -> DataFrame:
    """Join on `first.target == second.source`, returning `second` with `source` taken from `first`.

    High-degree nodes cause join fan-out that adaptive query execution cannot predict. Their keys
    are salted: incoming rows are hashed into buckets, and outgoing rows are replicated to each.
    """
    required_salts = ceil(col("entering") / _WALKS_PER_LANE * col("leaving"))
    hubs = _join_node_degrees(first, second).select(
        "via", least(required_salts, "entering").alias("lanes")
    )
    hubs = materialize(hubs.where("lanes > 1"))
    num_salts = coalesce("lanes", lit(1))
    incoming = first.select("source", col("target").alias("via")).join(
        hubs, "via", "left"
    )
    outgoing = second.withColumnRenamed("source", "via").join(hubs, "via", "left")
    incoming = incoming.withColumn("lane", pmod(xxhash64("source"), num_salts))
    outgoing = outgoing.withColumn("lane", explode(sequence(lit(0), num_salts - 1)))
    return incoming.join(outgoing, ["via", "lane"]).select(*second.columns)


def _two_hop_edges(edges: DataFrame, budget: int) -> DataFrame | None:
    """Return the node pairs joined by a two-hop walk, or None if such walks exceed `budget`."""
    if _count_walks(edges, edges) > budget:
        return None
    return materialize(_extend_paths(edges, edges).distinct())


def _distinct_nodes(edges: DataFrame) -> DataFrame:
    return edges.select(explode(array("source", "target")).alias("node")).distinct()


def _hash_sort_key(name: Column, seed: int) -> Column:
    """Build a `(hash, name)` struct that sorts names in a seeded pseudorandom order."""
    return struct(xxhash64(name, lit(seed)).alias("hash"), name.alias("name"))


def _with_self_loops(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Set edge `length` to 1 and add zero-length self-loops so each node retains its own value."""
    return edges.withColumn("length", lit(1)).union(
        nodes.select("node", "node", lit(0))
    )


def _spread(moves: DataFrame, state: DataFrame, best: Column, steps: int) -> DataFrame:
    """Propagate node values along the edges in `moves` `steps` times, aggregating with `best`."""
    for _ in range(steps):
        messages = lookup(
            moves, state.withColumnRenamed("node", "source"), ["source"], "inner"
        )
        state = messages.groupBy(col("target").alias("node")).agg(best)
    return materialize(state)


def _relabel(df: DataFrame, column: str, parents: DataFrame) -> DataFrame:
    """Replace each node in `column` with its parent, if it has one."""
    joined = lookup(df, parents.toDF(column, "_parent"), [column])
    return joined.withColumn(column, coalesce("_parent", column)).drop("_parent")


def _label_components(node_labels: DataFrame) -> DataFrame:
    components = node_labels.groupBy("label").agg(
        F.min("node").alias("component"), count("*").alias("size")
    )
    return lookup(node_labels, components, ["label"]).select(
        "node", "component", "size"
    )


def _with_reversed_graph(edges: DataFrame) -> DataFrame:
    """Union the graph with a disjoint reversed copy, so one loop can traverse both directions.

    Each node becomes a struct of its `name` and a `mirrored` flag marking the reversed copy.
    """

    def tag_node(endpoint: str, is_reversed: bool) -> Column:
        return struct(col(endpoint).alias("name"), lit(is_reversed).alias("mirrored"))

    forward_edges = edges.select(tag_node("source", False), tag_node("target", False))
    reversed_edges = edges.select(tag_node("target", True), tag_node("source", True))
    return forward_edges.union(reversed_edges).toDF("source", "target")


def _filter_intra_zone_edges(edges: DataFrame, zones: DataFrame) -> DataFrame:
    """Keep edges whose endpoints both map to the same zone in the `(node, zone)` table."""
    joined = lookup(edges, zones.toDF("source", "source_zone"), ["source"], "inner")
    joined = lookup(joined, zones.toDF("target", "target_zone"), ["target"], "inner")
    intra_zone_edges = joined.where(col("source_zone") == col("target_zone"))
    return materialize(intra_zone_edges.select("source", "target"))


def _trim_acyclic_edges(edges: DataFrame) -> DataFrame:
    """Keep edges with a cycle both upstream and downstream; lineage graphs usually have few."""
    combined_edges = _with_reversed_graph(edges)
    null_levels = topological_levels(
        _distinct_nodes(combined_edges), combined_edges
    ).where(col("level").isNull())
    direction_counts = null_levels.groupBy("node.name").count()
    return _filter_intra_zone_edges(edges, direction_counts.where(col("count") == 2))


def _min_ancestor_and_descendant(edges: DataFrame, seed: int) -> DataFrame:
    """Return the minimum-hash `ancestor` and `descendant` of each `node`, counting it as both."""
    combined_edges = _with_reversed_graph(edges)
    label = col("least")
    initial_label = _hash_sort_key(col("node.name"), seed).withField(
        "just_moved", lit(False)
    )
    min_label = F.min(label.withField("just_moved", col("length") > 0)).alias("least")
    state = _distinct_nodes(combined_edges).withColumn("least", initial_label)
    adjacency = shortcuts = combined_edges
    while True:
        state = _spread(
            _with_self_loops(adjacency, state), state, min_label, _STEPS_PER_PASS
        )
        if state.where(label["just_moved"]).isEmpty():
            break
        if (
            squared := _two_hop_edges(
                shortcuts, _SQUARING_BUDGET * combined_edges.count()
            )
        ) is not None:
            shortcuts = squared
            adjacency = combined_edges.union(squared)
    is_reversed = col("node.mirrored")
    return state.groupBy(col("node.name").alias("node")).agg(
        F.max(when(~is_reversed, label["name"])).alias("ancestor"),
        F.max(when(is_reversed, label["name"])).alias("descendant"),
    )
