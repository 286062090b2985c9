"""Graph algorithms implemented as iterative joins.

Edges are rows of ``source`` and ``target``. Each pass is materialized to shared storage, so query
plans stay short and a lost executor costs at most one pass. The edges of high-degree nodes are
salted in joins and reduced by partial aggregation; no adjacency list is ever built.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyward.operators.frames import alias_columns, union_all
from tallyward.operators.joins import lookup_join, salted_join
from tallyward.operators.skew import find_hot_keys, fits_broadcast
from tallyward.scratch import materialize

# Number of hops the nearest-seed search advances between materializations.
HOPS_PER_PASS = 6
# Maximum distance, in hops, over which a contraction merges nodes.
MERGE_RADIUS = 4


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Return each edge in both directions, without duplicates or self-loops."""
    forward = F.struct("source", "target")
    backward = F.struct(*alias_columns(source="target", target="source"))
    non_loop_edges = edges.filter(F.col("source") != F.col("target"))
    return non_loop_edges.select(F.inline(F.array(forward, backward))).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each non-isolated ``node`` with its ``component``, identified by one of its members.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020). In each pass, every node merges
    into the node with the lowest hash in its neighbourhood. The graph is expected to shrink by a
    constant factor, so even a long chain takes a logarithmic number of passes.
    """
    edges = materialize(symmetrize_edges(edges))
    labels = edges.select(*alias_columns(node="source", component="source")).distinct()
    for seed in count():
        if edges.isEmpty():
            return labels
        priority = F.struct(F.xxhash64(F.lit(seed), "node"), "node")
        nodes = (
            edges.select(F.col("source").alias("node"))
            .distinct()
            .withColumn("best", priority)
        )
        minima = _propagate_min(edges, nodes, MERGE_RADIUS)
        merges = materialize(
            minima.select(*alias_columns(name="node", new_name="best.node"))
        )

        source_mapped = _relabel_nodes(
            edges, merges, "source", spread_by="target", profile=edges
        )
        mapped = _relabel_nodes(
            source_mapped, merges, "target", spread_by="source", profile=edges
        )
        edges = materialize(
            mapped.select(*alias_columns(source="new_source", target="new_target"))
            .filter(F.col("source") != F.col("target"))
            .distinct()
        )
        relabelled = _relabel_nodes(
            labels, merges, "component", spread_by="node", profile=labels
        )
        labels = relabelled.select("node", F.col("new_component").alias("component"))
        if not fits_broadcast(merges):
            labels = materialize(labels)


def find_nearest_seeds(edges: DataFrame, seeds: DataFrame) -> DataFrame:
    """Return the nearest ``seed`` and its distance in ``hops`` for each reachable ``node``.

    Runs a multi-source breadth-first search, breaking ties by the lowest seed. Edges into visited
    nodes are pruned after each pass, so later passes along long chains read little data.
    """
    edges = materialize(symmetrize_edges(edges))
    frontier = seeds.select("node", *alias_columns(hops=F.lit(0), seed="node"))
    results = [frontier]
    for depth in count(step=HOPS_PER_PASS):
        initial = frontier.select("node", F.struct("hops", "seed").alias("best"))
        propagated = _propagate_min(edges, initial, HOPS_PER_PASS, _increment_hops)
        visited = materialize(propagated.select("node", "best.*"))
        results.append(visited.filter(F.col("hops") > depth))

        is_frontier = F.col("hops") == depth + HOPS_PER_PASS
        frontier = visited.filter(is_frontier)
        if frontier.isEmpty():
            return union_all(results)
        edges = materialize(_remove_nodes(edges, visited.filter(~is_frontier)))


def find_roots(parents: DataFrame) -> DataFrame:
    """Follow each ``node``'s single ``parent`` to the ``root`` of its chain by pointer jumping.

    The root is a node without a parent, or the lowest node of the cycle that the chain enters.
    Each pass doubles the reach of the ``ahead`` pointer and tracks the ``lowest`` node on the path.
    Iteration stops when the number of distinct pointer targets is unchanged and no ``lowest``
    decreases. By then every node points to its root or into its cycle, and each node on a cycle
    has traversed the whole cycle.
    """
    pointers = materialize(
        parents.select("node", *alias_columns(ahead="parent", lowest="node"))
    )
    previous_target_count = None
    while True:
        next_pointers = pointers.select(
            *alias_columns(ahead="node", next_ahead="ahead", next_lowest="lowest")
        )
        jump_columns = alias_columns(
            ahead=F.coalesce("next_ahead", "ahead"),
            lowest=F.least("lowest", "next_lowest"),
            root=F.coalesce("next_lowest", "ahead"),
            found_lower=F.col("next_lowest") < F.col("lowest"),
        )
        joined = lookup_join(pointers, next_pointers, ["ahead"], spread_by="node")
        pointers = materialize(joined.select("node", *jump_columns))
        progress = pointers.agg(F.count_distinct("ahead"), F.count_if("found_lower"))
        target_count, updated_count = progress.first()
        if target_count == previous_target_count and not updated_count:
            return pointers.select("node", "root")
        previous_target_count = target_count


def _propagate_min(
    edges: DataFrame,
    values: DataFrame,
    hops: int,
    message_fn: Callable[[Column], Column] = lambda value: value,
) -> DataFrame:
    """Set ``best`` on each ``node`` with edges to the minimum over itself and its neighbours.

    Runs ``hops`` iterations in one query plan, which shuffles the edges only once.
    """
    hot_keys = find_hot_keys(edges, ["source"])
    best = F.col("best")
    self_message = F.struct(*alias_columns(node="source", best=best))
    neighbour_message = F.struct(*alias_columns(node="target", best=message_fn(best)))
    for _ in range(hops):
        senders = values.withColumnRenamed("node", "source")
        joined = salted_join(edges, senders, hot_keys, "inner", spread_by="target")
        messages = joined.select(F.inline(F.array(self_message, neighbour_message)))
        values = messages.groupBy("node").agg(F.min(best).alias("best"))
    return values


def _increment_hops(best: Column) -> Column:
    return best.withField("hops", best["hops"] + 1)


def _relabel_nodes(
    df: DataFrame,
    merges: DataFrame,
    node_col: str,
    *,
    spread_by: str,
    profile: DataFrame,
) -> DataFrame:
    """Add ``new_<node_col>`` with each node's merge target, or the node itself if it has none."""
    mapping = merges.withColumnRenamed("name", node_col)
    joined = lookup_join(df, mapping, [node_col], spread_by=spread_by, profile=profile)
    return joined.withColumn(f"new_{node_col}", F.coalesce("new_name", node_col)).drop(
        "new_name"
    )


def _remove_nodes(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    pruned = edges
    for endpoint, other_endpoint in (("source", "target"), ("target", "source")):
        excluded = nodes.select(F.col("node").alias(endpoint))
        pruned = lookup_join(
            pruned,
            excluded,
            [endpoint],
            "left_anti",
            spread_by=other_endpoint,
            profile=edges,
        )
    return pruned
