"""Test the graph jobs against brute-force references and graphs with known results."""

import random
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from itertools import combinations

import numpy as np
import pytest

from daybrief.network import circles as propagation
from daybrief.network import queries
from daybrief.operators import components
from daybrief.sources.scratch import new_scratch_path
from daybrief.sources.tables import read_messages
from tests.support import (
    query_duckdb,
    message_row,
    get_physical_plan,
    collect_sorted_rows,
    settings,
    side_by_side,
    write_tables,
)

EDGES_SQL = "SELECT DISTINCT user_id, receiver_id FROM message_actions WHERE user_id <> receiver_id"
EDGE_CASE_ROWS = [
    message_row(5, None, 5),
    message_row(None, None, 6),
    message_row(6, None, None),
]


def write_message_graph(output_dir, edges) -> str:
    rows = [message_row(sender, None, receiver) for sender, receiver in edges]
    return write_tables(output_dir, message_actions=rows + rows[:9] + EDGE_CASE_ROWS)


def make_bidirectional_edges(pairs) -> list[tuple[int, int]]:
    return [edge for a, b in pairs for edge in ((a, b), (b, a))]


def reference_connected_components(input_path: str) -> list[tuple]:
    edges = set(query_duckdb(input_path, EDGES_SQL))
    component_by_user = {user: {user} for edge in edges for user in edge}
    for a, b in edges:
        if (b, a) in edges and component_by_user[a] is not component_by_user[b]:
            merged = component_by_user[a] | component_by_user[b]
            component_by_user.update(dict.fromkeys(merged, merged))
    return sorted(
        (user, min(members), len(members))
        for user, members in component_by_user.items()
    )


@pytest.mark.parametrize("links_in_memory", [7, 10_000])
def test_connected_components_of_chain_star_and_singletons(
    spark, tmp_path, monkeypatch, links_in_memory
):
    monkeypatch.setattr(components, "BATCHES_IN_MEMORY", 1)
    chain = random.Random(2).sample(range(-150, 150), 300)
    star = [(2**63 - 1, leaf) for leaf in range(1000, 1200)]
    one_way_edges = [(chain[0], 1000), (5000, 5001), (-(2**63), 5000)]
    input_path = write_message_graph(
        tmp_path,
        make_bidirectional_edges(zip(chain, chain[1:]))
        + make_bidirectional_edges(star)
        + one_way_edges,
    )
    large_graph_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.execution.arrow.maxRecordsPerBatch": str(links_in_memory),
    }
    with settings(spark, large_graph_conf):
        actual = collect_sorted_rows(queries.messenger_groups(spark, input_path))
    assert actual == reference_connected_components(input_path)
    assert Counter(size for _, _, size in actual) == {300: 300, 201: 201, 1: 3}


def test_connected_components_match_reference_on_realistic_logs(spark, medium_tables):
    actual = collect_sorted_rows(queries.messenger_groups(spark, medium_tables))
    assert actual == reference_connected_components(medium_tables)


def assert_scores_match_exact_solution(spark, input_path: str) -> None:
    edges = query_duckdb(input_path, EDGES_SQL)
    users = sorted({user for edge in edges for user in edge})
    index_by_user = {user: index for index, user in enumerate(users)}
    adjacency = np.zeros((len(users), len(users)))
    for sender, receiver in edges:
        adjacency[index_by_user[receiver], index_by_user[sender]] = 1
    out_degree = adjacency.sum(axis=0)
    transition_matrix = np.where(
        out_degree > 0, adjacency / np.maximum(out_degree, 1), 1 / len(users)
    )
    expected = np.linalg.solve(
        np.eye(len(users)) - 0.85 * transition_matrix, np.full(len(users), 0.15)
    )

    actual = collect_sorted_rows(queries.messenger_influence_rank(spark, input_path))
    assert [row[:3] for row in actual] == list(
        zip(users, adjacency.sum(axis=1), out_degree)
    )
    assert [row[3] for row in actual] == pytest.approx(expected, rel=0.01)


@pytest.fixture(scope="module")
def rankings(request, spark, medium_tables, tmp_path_factory):
    hub = [(sender, 1) for sender in range(100, 160)] + [
        (1, receiver) for receiver in range(150, 190)
    ]
    chain = [(user, user + 1) for user in range(25)]
    base_dir = tmp_path_factory.mktemp("graphs")
    graph_paths = {
        "hub, trap and dead ends": write_message_graph(
            base_dir / "hub", [*hub, (1, 2), *make_bidirectional_edges([(2, 3)])]
        ),
        "chain into a ring of four": write_message_graph(
            base_dir / "chain", [*chain, (25, 22)]
        ),
        "realistic": medium_tables,
    }

    def check_pagerank(graph: str) -> None:
        assert_scores_match_exact_solution(spark.newSession(), graph_paths[graph])

    with side_by_side(
        request, test_influence_solves_its_equation, check_pagerank
    ) as futures:
        yield futures


@pytest.mark.parametrize(
    "graph", ["hub, trap and dead ends", "chain into a ring of four", "realistic"]
)
def test_influence_solves_its_equation(request, rankings, graph):
    rankings[request.node.name].result()


@pytest.mark.parametrize(
    "query",
    [
        queries.messenger_groups,
        queries.messenger_influence_rank,
        queries.messenger_community_members,
        queries.new_user_referral_chains,
    ],
)
def test_iterative_results_use_shared_storage_not_executor_cache(
    spark, tmp_path, query
):
    result_df = query(
        spark, write_message_graph(tmp_path, make_bidirectional_edges([(1, 2)]))
    )
    scratch_dir = (
        new_scratch_path(spark, "any").rpartition("/")[0].removeprefix("file:")
    )
    assert result_df.inputFiles() and all(
        scratch_dir in file for file in result_df.inputFiles()
    )
    assert "InMemoryTableScan" not in get_physical_plan(
        result_df
    ) and "ExistingRDD" not in get_physical_plan(result_df)


def test_resolves_long_referral_chain(spark, tmp_path):
    start = datetime(2023, 1, 1)
    rows = [
        message_row(user, start + timedelta(hours=168 * user), user + 1)
        for user in range(70)
    ]
    chains_df = queries.new_user_referral_chains(
        spark, write_tables(tmp_path, message_actions=rows)
    )
    assert collect_sorted_rows(chains_df) == [
        (user, user - 1 if user else None, 0, user) for user in range(70)
    ]


@pytest.fixture
def planted_circles(tmp_path) -> str:
    """Write 30 communities of eight users, random noise edges and a hub (-1) linked to everyone."""
    rng = random.Random(4)
    rows = list(EDGE_CASE_ROWS)
    for community in range(30):
        for a, b in make_bidirectional_edges(
            combinations(range(8 * community, 8 * community + 8), 2)
        ):
            rows.append(message_row(a, "2024-01-20", b))
            if a % 8 < 2:
                rows.append(message_row(a, "2024-01-30", b))
    noise_edges = [(rng.randrange(240), rng.randrange(240)) for _ in range(150)]
    hub_edges = make_bidirectional_edges((-1, user) for user in range(240)) * 3
    return write_tables(
        tmp_path,
        message_actions=rows
        + [message_row(a, "2023-12-01", b) for a, b in noise_edges + hub_edges],
    )


def test_detects_planted_communities_regardless_of_partitioning(spark, planted_circles):
    members = collect_sorted_rows(
        queries.messenger_community_members(spark, planted_circles)
    )
    communities = defaultdict(set)
    for user, community_id, *_ in members:
        communities[community_id].add(user)
    actual = sorted(
        sorted(users - {-1}) for users in communities.values() if users != {-1}
    )
    assert actual == [list(range(first, first + 8)) for first in range(0, 240, 8)]
    with settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        assert (
            collect_sorted_rows(
                queries.messenger_community_members(spark, planted_circles)
            )
            == members
        )


def test_activity_and_retention_per_community(spark, planted_circles):
    report = queries.messenger_communities(spark, planted_circles).collect()
    assert sum(community.members for community in report) == 241
    communities = [community for community in report if community.members > 1]
    assert len(communities) == 30
    for community in communities:
        assert (
            community.density,
            community.messages_last_week,
            community.retention,
        ) == (1.0, 14, 0.25)
        assert (community.writers_last_week, community.writers_week_before) == (2, 8)


def test_communities_have_high_modularity_on_realistic_logs(spark, medium_tables):
    members_pdf = queries.messenger_community_members(spark, medium_tables).toPandas()
    community_totals = members_pdf.groupby("circle_id")[
        ["messages_inside", "messages"]
    ].sum()
    shares = community_totals / members_pdf.messages.sum()
    modularity = (shares.messages_inside - shares.messages**2).sum()
    assert modularity > 0.7


def test_disconnected_users_do_not_change_community_assignments(spark, medium_tables):
    messages_df = read_messages(spark, medium_tables, "receiver_id").select(
        "user_id", "receiver_id"
    )
    isolated_pairs_df = spark.range(1, 60_001).selectExpr(
        "-2 * id AS user_id", "1 - 2 * id AS receiver_id"
    )
    actual_df = propagation.circle_members(messages_df.union(isolated_pairs_df)).where(
        "user_id > 0"
    )
    assert collect_sorted_rows(actual_df) == collect_sorted_rows(
        propagation.circle_members(messages_df)
    )


def test_raises_when_label_propagation_does_not_converge(
    spark, planted_circles, monkeypatch
):
    monkeypatch.setattr(propagation, "SAFETY_STEPS", 1)
    with pytest.raises(RuntimeError, match="not settled"):
        queries.messenger_communities(spark, planted_circles)


@pytest.mark.parametrize(
    "query",
    [
        queries.messenger_groups,
        queries.messenger_influence_rank,
        queries.messenger_communities,
    ],
)
def test_graph_without_edges_returns_no_rows(spark, tmp_path, query):
    assert query(spark, write_message_graph(tmp_path, [])).collect() == []
