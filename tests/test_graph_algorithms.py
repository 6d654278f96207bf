"""Test graph algorithms against pure-Python references on graphs with hubs, long chains, cycles and edge-case keys."""

import random
from collections import Counter, defaultdict
from itertools import combinations, pairwise, permutations

import pytest
from pyspark.sql import functions as F

from claimgraph.graph import (
    communities,
    components,
    hierarchy,
    influence,
    modularity,
    paths,
    queries,
    rings,
)
from claimgraph.graph.cores import compute_core_numbers
from claimgraph.graph.network import (
    ReferralNetwork,
    filter_referral_edges,
    aggregate_provider_pairs,
)
from tests.support import assert_same_rows, make_claim, make_df, read_table_rows


class InMemoryReferralGraph:
    """In-memory referral graph built from claim rows."""

    def __init__(self, rows):
        self.rows = rows
        self.providers = sorted({npi for row in rows for npi in row[:2] if npi})
        self.links = Counter((a, b) for a, b, *_ in rows if a and b and a != b)
        self.outgoing = defaultdict(set)
        self.neighbors = defaultdict(set)
        for a, b in self.links:
            self.outgoing[a].add(b)
            self.neighbors[a].add(b)
            self.neighbors[b].add(a)

    def pairs(self, spark):
        return aggregate_provider_pairs(make_df(spark, self.rows))

    def in_spark(self, spark):
        return ReferralNetwork(self.pairs(spark))

    def modularity(self, labels):
        total_degree = sum(map(len, self.neighbors.values()))
        volumes = Counter()
        for npi in self.providers:
            volumes[labels[npi]] += len(self.neighbors[npi])
        internal_degree = sum(
            labels[a] == labels[b] for a in self.providers for b in self.neighbors[a]
        )
        return internal_degree / total_degree - sum(
            (volume / total_degree) ** 2 for volume in volumes.values()
        )


def bfs_distances(source, adjacency):
    distances, queue = {source: 0}, [source]
    for npi in queue:
        for neighbor in adjacency[npi]:
            if neighbor not in distances:
                distances[neighbor] = distances[npi] + 1
                queue.append(neighbor)
    return distances


def build_graph_from_edges(edges):
    return InMemoryReferralGraph([make_claim(a, b) for a, b in edges])


@pytest.fixture(scope="module")
def mixed():
    rng = random.Random(3)
    edges = [(f"r{rng.randrange(60)}", f"r{rng.randrange(60)}") for _ in range(110)]
    edges += [("hub", f"r{i}") for i in range(0, 90, 2)] + [("r3", "hub")] * 3
    edges += permutations("ABCDE", 2)
    edges += [
        *pairwise(["A", " ", "～", "😀", "z", " "]),
        ("alone", "alone"),
        (None, "served"),
        ("", None),
        ("bills", ""),
    ]
    return build_graph_from_edges(edges)


def groups(graph, get_members):
    return [
        (npi, min(members := get_members(npi)), len(members)) for npi in graph.providers
    ]


def compute_strongly_connected_components(graph):
    reachable = {npi: bfs_distances(npi, graph.outgoing) for npi in graph.providers}
    return groups(
        graph,
        lambda npi: [other for other in reachable[npi] if npi in reachable[other]],
    )


def peeled_cores(graph):
    remaining = {npi: set(graph.neighbors[npi]) for npi in graph.providers}
    core_numbers = {}
    k = 0
    while remaining:
        npi = min(remaining, key=lambda node: len(remaining[node]))
        core_numbers[npi] = k = max(k, len(remaining[npi]))
        for neighbor in remaining.pop(npi):
            remaining[neighbor].discard(npi)
    return [
        (npi, len(graph.neighbors[npi]), core) for npi, core in core_numbers.items()
    ]


def test_connected_components(spark, any_size, mixed):
    actual_df = components.connected_components(mixed.in_spark(spark))
    assert_same_rows(
        actual_df, groups(mixed, lambda npi: bfs_distances(npi, mixed.neighbors))
    )


def test_strongly_connected_components(spark, any_size, mixed):
    assert_same_rows(
        components.strongly_connected_components(mixed.in_spark(spark)),
        compute_strongly_connected_components(mixed),
    )


def test_components_of_long_cycle_with_long_tail(spark):
    nodes = [f"{i:03d}" for i in range(600)]
    graph = build_graph_from_edges([*pairwise(nodes), (nodes[299], nodes[0])])
    components_df = components.connected_components(graph.in_spark(spark))
    assert_same_rows(components_df, [(npi, "000", 600) for npi in nodes])
    assert_same_rows(
        components.strongly_connected_components(graph.in_spark(spark)),
        compute_strongly_connected_components(graph),
    )


def test_core_numbers(spark, any_size, mixed):
    assert_same_rows(compute_core_numbers(mixed.in_spark(spark)), peeled_cores(mixed))


def test_core_numbers_on_long_chains(spark):
    tail, bridge, cycle, path = (
        [f"{prefix}{i}" for i in range(600)] for prefix in "tblx"
    )
    clique_edges = [*combinations("ABCD", 2), *combinations("WXYZ", 2)]
    chains = [
        ["A", *tail],
        ["B", *bridge, "W"],
        [*cycle, "l0"],
        path,
        path[::2],
        path[1::2],
        path[::3],
        path[1::3],
    ]
    graph = build_graph_from_edges(
        [*clique_edges, *(edge for chain in chains for edge in pairwise(chain))]
    )
    assert_same_rows(compute_core_numbers(graph.in_spark(spark)), peeled_cores(graph))


def test_components_and_core_numbers_on_sample_graph(spark, sample_dir):
    graph = InMemoryReferralGraph(read_table_rows(sample_dir))
    expected = groups(graph, lambda npi: bfs_distances(npi, graph.neighbors))
    assert_same_rows(queries.referral_components(spark, sample_dir), expected)
    assert_same_rows(
        queries.circular_referral_groups(spark, sample_dir),
        compute_strongly_connected_components(graph),
    )
    assert_same_rows(
        queries.referral_dense_core(spark, sample_dir), peeled_cores(graph)
    )


def test_page_rank(spark, any_size, mixed):
    num_nodes = len(mixed.providers)
    out_weights = Counter(a for a, _ in mixed.links.elements())
    scores = dict.fromkeys(mixed.providers, 1 / num_nodes)
    for _ in range(20):
        contributions = dict.fromkeys(
            scores,
            sum(score for npi, score in scores.items() if not out_weights[npi])
            / num_nodes,
        )
        for (a, b), weight in mixed.links.items():
            contributions[b] += scores[a] * weight / out_weights[a]
        scores = {
            npi: 0.15 / num_nodes + 0.85 * contribution
            for npi, contribution in contributions.items()
        }
    assert_same_rows(influence.page_rank(mixed.in_spark(spark)), scores.items())


def test_page_rank_without_dangling_nodes(spark):
    assert_same_rows(
        influence.page_rank(
            build_graph_from_edges(["AB", "BA"]).in_spark(spark), iterations=3
        ),
        [("A", 0.5), ("B", 0.5)],
    )


@pytest.mark.parametrize("watched", [["hub", "alone", "A", "unknown"], ["unknown"]])
def test_risk_propagation(spark, any_size, mixed, watched):
    seeds = set(watched) & set(mixed.providers)
    scores = initial_scores = {
        npi: 1 / len(seeds) if npi in seeds else 0.0 for npi in mixed.providers
    }
    for _ in range(10):
        contributions = Counter()
        for npi, score in scores.items():
            for target in (targets := mixed.neighbors[npi] or [npi]):
                contributions[target] += score / len(targets)
        scores = {
            npi: 0.15 * initial_scores[npi] + 0.85 * contributions[npi]
            for npi in scores
        }
    actual_df = influence.propagate_risk(
        mixed.in_spark(spark), make_df(spark, list(zip(watched)), "npi string")
    )
    assert_same_rows(
        actual_df, [(npi, npi in seeds, score) for npi, score in scores.items()]
    )


def test_case_connections(spark, any_size, mixed):
    cases = {
        1: ["r1", "r7", "r33", "r88", "r59", "z", "E"],
        2: ["r1", "r7", "r7", "alone", "unknown", "", None],
        None: ["A", "B"],
    }
    expected = []
    for case_id in (1, 2):
        for a, b in combinations(sorted(set(filter(None, cases[case_id]))), 2):
            distances, path = bfs_distances(b, mixed.neighbors), [a]
            while a in distances and path[-1] != b:
                path.append(
                    min(
                        npi
                        for npi in mixed.neighbors[path[-1]]
                        if distances[npi] < distances[path[-1]]
                    )
                )
            expected.append(
                (
                    case_id,
                    a,
                    b,
                    distances.get(a),
                    ">".join(path) if a in distances else None,
                )
            )
    watchlist_df = make_df(
        spark,
        [(case, npi) for case, npis in cases.items() for npi in npis],
        "case_id bigint, npi string",
    )
    assert_same_rows(
        paths.find_case_connections(mixed.in_spark(spark), watchlist_df), expected
    )


def test_hop_distances_from_every_provider(spark, mixed):
    sources_df = make_df(spark, list(zip(mixed.providers)), "npi string")
    expected = [
        (a, b, hops)
        for a in mixed.providers
        for b, hops in bfs_distances(a, mixed.outgoing).items()
        if 0 < hops <= 20
    ]
    assert_same_rows(
        paths.compute_hop_distances(mixed.in_spark(spark), sources_df), expected
    )


def test_weighted_shortest_path_respects_hop_limit(spark):
    graph = build_graph_from_edges([*pairwise("ABCD")] * 10 + ["AD"])
    network = graph.in_spark(spark)
    sources_df = make_df(spark, [("A",)], "npi string")
    for max_hops, cost_to_d in ((2, 1.0), (3, 0.3)):
        actual_df = paths.compute_weighted_distances(
            network, sources_df, 1 / F.col("edge_rows"), max_hops
        )
        assert_same_rows(
            actual_df, [("A", "B", 0.1), ("A", "C", 0.2), ("A", "D", cost_to_d)]
        )


def test_finds_all_cycles_in_clique(spark):
    cycles_df = rings.format_cycles(
        rings.find_cycles(
            filter_referral_edges(
                build_graph_from_edges(permutations("ABCDEF", 2)).pairs(spark)
            ),
            6,
        )
    )
    expected_cycles = [
        cycle
        for length in range(2, 7)
        for cycle in permutations("ABCDEF", length)
        if cycle[0] == min(cycle)
    ]
    assert_same_rows(
        cycles_df.withColumn("paid", F.col("paid").cast("int")),
        [(">".join(cycle), len(cycle), 100 * len(cycle)) for cycle in expected_cycles],
    )


def test_deep_hierarchy_with_disconnected_cycle(spark):
    chain = [f"n{i}" for i in range(70)]
    parents_df = hierarchy.find_dominant_billers(
        build_graph_from_edges([*pairwise(chain), "AB", "BC", "CA", "CD"]).pairs(spark)
    )
    tree_rows = [
        (
            npi,
            chain[depth - 1] if depth else None,
            True,
            "n0",
            depth,
            ".".join(chain[: depth + 1]),
        )
        for depth, npi in enumerate(chain)
    ]
    rejected_rows = [
        (npi, parent, False, None, None, None)
        for parent, npi in ("AB", "BC", "CA", "CD")
    ]
    assert_same_rows(
        hierarchy.build_hierarchy_paths(parents_df), tree_rows + rejected_rows
    )
    totals = {
        row.npi: (row.descendants, row.subtree_paid)
        for row in hierarchy.aggregate_subtree_spending(parents_df).collect()
    }
    assert totals == {
        npi: (69 - depth, 100 * (69 - depth)) for depth, npi in enumerate(chain)
    }


def check_modularity(spark, graph):
    network = graph.in_spark(spark)
    rows = modularity.maximize_modularity(network).collect()
    labels = {row.npi: row.community for row in rows}
    score = graph.modularity(labels)
    assert sorted(row.npi for row in rows) == graph.providers
    assert all(row.modularity == pytest.approx(score) for row in rows)
    assert score > graph.modularity(
        dict(communities.detect_label_communities(network).collect())
    )

    internal_neighbors = {
        npi: {
            neighbor
            for neighbor in graph.neighbors[npi]
            if labels[neighbor] == labels[npi]
        }
        for npi in labels
    }
    for label in set(labels.values()):
        members = {npi for npi in labels if labels[npi] == label}
        assert label == min(members)
        assert set(bfs_distances(label, internal_neighbors)) == members
    for target_label, source_label in {(labels[a], labels[b]) for a, b in graph.links}:
        merged_labels = {
            npi: target_label if label == source_label else label
            for npi, label in labels.items()
        }
        assert graph.modularity(merged_labels) <= score + 0.001


def test_modularity_on_edge_case_graph(spark, as_if_huge, mixed):
    check_modularity(spark, mixed)


def test_modularity_on_sample_graph(spark, sample_dir):
    check_modularity(spark, InMemoryReferralGraph(read_table_rows(sample_dir)))


def test_approx_referral_reach(spark, sample_dir):
    graph = InMemoryReferralGraph(read_table_rows(sample_dir))
    rows = queries.approx_referral_reach(spark, sample_dir).collect()
    assert {row.npi: row.neighbors for row in rows} == {
        npi: len(graph.neighbors[npi]) for npi in graph.providers
    }
    assert all(row.reach == 0 for row in rows if not row.neighbors)
    for row in rows:
        exact_reach = sum(
            0 < hops <= 3 for hops in bfs_distances(row.npi, graph.neighbors).values()
        )
        assert abs(row.reach - exact_reach) <= max(0.15 * exact_reach, 2)
