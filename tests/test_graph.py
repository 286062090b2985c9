import random
from collections import defaultdict
from itertools import pairwise

import pyarrow as pa
import pytest

from tallyward.operators import graph
from tests.helpers import collect_as_dict, collect_sorted_rows


def table(spark, rows, *names):
    return spark.createDataFrame(pa.table(list(zip(*rows)), names=names))


def shortest_path_lengths(start, edges):
    neighbours = defaultdict(set)
    for source, target in edges:
        neighbours[source].add(target)
        neighbours[target].add(source)
    distances, queue = {start: 0}, [start]
    for node in queue:
        for neighbour in neighbours[node] - distances.keys():
            distances[neighbour] = distances[node] + 1
            queue.append(neighbour)
    return distances


def test_connected_components_on_chain_star_and_random_edges(spark):
    rng = random.Random(0)
    edges = [
        *pairwise(range(300)),
        *((400, leaf) for leaf in range(401, 600)),
        (7, 7),
        (1, 0),
    ]
    edges += [tuple(rng.sample(range(700, 900), 2)) for _ in range(90)]
    labels = graph.connected_components(table(spark, edges, "source", "target"))
    members = defaultdict(set)
    for node, component in collect_as_dict(labels, "node", "component").items():
        members[component].add(node)
    expected = {frozenset(shortest_path_lengths(source, edges)) for source, _ in edges}
    assert set(map(frozenset, members.values())) == expected


@pytest.mark.parametrize("length", [graph.HOPS_PER_PASS, 2 * graph.HOPS_PER_PASS + 1])
def test_finds_nearest_seeds_across_passes_and_breaks_ties_by_lowest_id(spark, length):
    edges = [*pairwise(range(2 * length + 1)), (length, 100), (100, 101), (200, 201)]
    seeds = [2 * length, 0, 300]
    expected = {}
    for seed in seeds:
        for node, hops in shortest_path_lengths(seed, edges).items():
            expected[node] = min(expected.get(node, (hops, seed)), (hops, seed))
    result = graph.find_nearest_seeds(
        table(spark, edges, "source", "target"), table(spark, zip(seeds), "node")
    )
    assert collect_sorted_rows(result) == sorted(
        (node, *nearest) for node, nearest in expected.items()
    )


def test_find_roots_returns_top_ancestor_or_lowest_node_in_cycle(spark):
    rng = random.Random(0)
    parents = dict(pairwise(range(70)))
    parents |= dict(pairwise([*range(100, 150), 133]))
    parents |= dict(pairwise([*range(215, 199, -1), 215]))
    parents |= {node: rng.randrange(300, 420) for node in range(300, 400)}

    def find_expected_root(node):
        path = []
        while node in parents and node not in path:
            path.append(node)
            node = parents[node]
        return min(path[path.index(node) :]) if node in path else node

    roots = graph.find_roots(table(spark, parents.items(), "node", "parent"))
    assert collect_as_dict(roots, "node", "root") == {
        node: find_expected_root(node) for node in parents
    }
