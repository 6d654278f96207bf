"""Graph queries over the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimgraph.functions.keys import is_referral, all_non_empty
from claimgraph.graph import (
    communities,
    components,
    cores,
    hierarchy,
    influence,
    model,
    modularity,
    paths,
    rings,
    structure,
)
from claimgraph.graph.network import (
    ReferralNetwork,
    filter_referral_edges,
    aggregate_provider_pairs,
)
from claimgraph.operators.joins import with_group_aggregates
from claimgraph.operators.lookup import Requests
from claimgraph.operators.ranking import top_k
from claimgraph.schema import BILLING, CODE, SERVICING
from claimgraph.scratch import materialize
from claimgraph.sources.tables import read_claims, read_table, read_watchlist_npis


def filter_present_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the claims with a non-empty billing NPI, servicing NPI and procedure code."""
    return read_claims(spark, data_dir).where(all_non_empty(BILLING, SERVICING, CODE))


def filter_different_parties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the claims whose billing and servicing providers differ."""
    return read_claims(spark, data_dir).where(is_referral())


def project_edge_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project all claims to the edge schema, with exact paid amounts."""
    return model.select_edge_columns(read_claims(spark, data_dir))


def graph_providers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the provider nodes: all distinct billing and servicing NPIs."""
    return model.provider_nodes(read_claims(spark, data_dir))


def graph_procedures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the procedure nodes: all distinct procedure codes."""
    return model.procedure_nodes(read_claims(spark, data_dir))


def graph_billed_for(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the billing edges: provider to procedure, one per claims row."""
    return model.billing_edges(read_claims(spark, data_dir))


def graph_referred_to(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the referral edges: billing provider to a different servicing provider, one per claims row."""
    return model.referral_edges(read_claims(spark, data_dir))


def graph_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the graph's nodes and edges without persisting it."""
    return model.count_graph(
        model.PropertyGraph.from_claims(read_claims(spark, data_dir))
    )


def graph_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the one-hop neighbours of each requested provider or procedure."""
    graph = model.PropertyGraph.from_claims(read_claims(spark, data_dir))
    return model.get_one_hop_neighbors(
        graph,
        Requests(read_table(spark, data_dir, "lookup_requests"), within_months=False),
    )


def top_referral_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 referral pairs by total paid."""
    return top_k(
        _load_referral_edges(spark, data_dir),
        [-F.col("paid"), F.col("from_npi"), F.col("to_npi")],
        20,
    )


def provider_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each provider's in-degree, out-degree and referral paid totals in each direction."""
    return structure.degrees(_pairs(spark, data_dir))


def referral_triangles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each provider's triangle count and clustering coefficient."""
    return structure.triangles(_load_network(spark, data_dir))


def referral_dense_core(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute k-core numbers, which identify the most densely connected providers."""
    return cores.compute_core_numbers(_load_network(spark, data_dir))


def approx_referral_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of providers within three undirected hops of each provider."""
    return structure.estimate_reach(_load_network(spark, data_dir))


def referral_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all simple paths of up to three referrals that start at a watchlist provider."""
    return paths.find_simple_paths(
        _load_referral_edges(spark, data_dir), read_watchlist_npis(spark, data_dir)
    )


def shortest_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the minimum hop count from each watchlist provider to every provider it reaches."""
    return paths.compute_hop_distances(
        _load_network(spark, data_dir), read_watchlist_npis(spark, data_dir)
    )


def weighted_shortest_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weighted distances from watchlist providers, where an edge costs the inverse of its claims row count."""
    return paths.compute_weighted_distances(
        _load_network(spark, data_dir),
        read_watchlist_npis(spark, data_dir),
        cost=1 / F.col("edge_rows"),
    )


def case_connections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the distance and a shortest path between each pair of providers in the same case."""
    return paths.find_case_connections(
        _load_network(spark, data_dir), read_table(spark, data_dir, "watchlist")
    )


def billing_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cycles of two or three providers that bill for one another."""
    return rings.format_cycles(
        rings.find_cycles(_load_referral_edges(spark, data_dir), max_length=3)
    )


def same_month_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cycles of up to five providers with the same procedure code and month."""
    return rings.format_cycles(rings.monthly_cycles(read_claims(spark, data_dir)))


def referral_hierarchy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arrange providers in trees under their dominant billers, with dot-separated paths."""
    return hierarchy.build_hierarchy_paths(
        hierarchy.find_dominant_billers(_pairs(spark, data_dir))
    )


def hierarchy_spending(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate spending over each provider's subtree of the hierarchy."""
    return hierarchy.aggregate_subtree_spending(
        hierarchy.find_dominant_billers(_pairs(spark, data_dir))
    )


def referral_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the weakly connected components of the referral network."""
    return components.connected_components(_load_network(spark, data_dir))


def circular_referral_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the strongly connected components, which capture referral cycles of any length."""
    return components.strongly_connected_components(
        _load_network(spark, data_dir)
    ).toDF("npi", "group_npi", "group_size")


def provider_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect referral communities by label propagation and add their sizes."""
    labels = communities.detect_label_communities(_load_network(spark, data_dir))
    return with_group_aggregates(
        labels, ["community"], F.count("*").alias("community_size")
    )


def community_money_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the internal, outbound and inbound referral payments of each community."""
    pairs = materialize(_pairs(spark, data_dir).drop("claims"))
    return communities.summarize_community_flows(
        filter_referral_edges(pairs),
        communities.detect_label_communities(ReferralNetwork(pairs)),
    )


def modularity_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect connected communities by modularity maximisation."""
    return modularity.maximize_modularity(_load_network(spark, data_dir))


def provider_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score providers by direct and indirect incoming referrals, using weighted PageRank."""
    return influence.page_rank(_load_network(spark, data_dir))


def watchlist_risk_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propagate risk scores from the watchlist through the network, to prioritise providers for review."""
    return influence.propagate_risk(
        _load_network(spark, data_dir), read_watchlist_npis(spark, data_dir)
    )


def _pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return aggregate_provider_pairs(read_claims(spark, data_dir))


def _load_referral_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_referral_edges(_pairs(spark, data_dir))


def _load_network(spark: SparkSession, data_dir: str) -> ReferralNetwork:
    return ReferralNetwork(_pairs(spark, data_dir))
