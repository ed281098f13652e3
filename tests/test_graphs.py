"""Tests that compare graph algorithms with brute-force results on long chains, hubs and very long credit lists."""

import random

import pytest

from tests.support import assert_matches_sql, day, record, values, write_export
from trackledger.operators.graphs import (
    build_clique_graph,
    connected_components,
    page_rank,
)
from trackledger.plans import credits, credits_sql
from trackledger.sources.scratch import Scratch


def test_connected_components_on_long_chain_hub_and_random_edges(spark):
    rng = random.Random(0)
    edges = [(n, n + 1) for n in range(400)] + [(1000, n) for n in range(1000, 1200)]
    edges += [
        (rng.randrange(2000, 2300), rng.randrange(2000, 2300)) for _ in range(150)
    ]
    expected = []
    for src, dst in edges:
        if src != dst:
            to_merge = [group for group in expected if src in group or dst in group]
            expected = [group for group in expected if group not in to_merge] + [
                {src, dst}.union(*to_merge)
            ]

    actual = values(
        connected_components(spark.createDataFrame([*edges, (5, None)], "a int, b int"))
    )
    assert sorted(actual) == sorted(
        (node, min(group), len(group)) for group in expected for node in group
    )


@pytest.mark.parametrize(
    "query", [credits.artist_collaboration_groups, credits.artist_collaboration_rank]
)
def test_collaboration_queries_match_sql_on_long_overlapping_credit_lists(
    spark, tmp_path, query
):
    track_credits = [
        ("choir", range(60)),
        ("choir", range(3, 62)),
        ("choir", [0, 61, 200]),
        ("encore", range(60)),
        ("band", range(50, 70)),
        ("duet", [69, 100]),
        ("solo", [300, 300]),
        (None, [300, 0]),
    ]
    rows = [
        {
            "record_no": record_no,
            "run_at": day(1),
            **record(track_id, artists=[{"id": f"r{n}"} for n in artists]),
        }
        for record_no, (track_id, artists) in enumerate(track_credits)
    ]
    export_dir = write_export(tmp_path, track_records=rows)
    assert_matches_sql(
        query(spark, export_dir),
        getattr(credits_sql, query.__name__.upper()),
        export_dir,
    )


@pytest.mark.parametrize("shared", [0, 2500])
def test_page_rank_is_exact_on_large_cliques_without_materializing_pairs(spark, shared):
    clique_a = range(5000)
    clique_b = range(5000 - shared, 10000 - shared)
    pairs = [[node, node + 1] for node in range(0, 2000, 2)]
    cliques_df = spark.createDataFrame(
        [(0, list(c)) for c in (clique_a, clique_b, *pairs)],
        "scope int, members array<int>",
    )
    with Scratch(spark) as scratch:
        graph = build_clique_graph(scratch.keep(cliques_df), scratch)
        assert sum(table.count() for table in graph) <= 10002
        ranks = page_rank(graph, steps=1, damping=0.5).collect()

    exclusive_degree = 4999
    shared_degree = 9999 - shared
    expected = {
        False: (
            exclusive_degree,
            0.5 + 0.5 * ((4999 - shared) / exclusive_degree + shared / shared_degree),
        ),
        True: (
            shared_degree,
            0.5
            + 0.5
            * (2 * (5000 - shared) / exclusive_degree + (shared - 1) / shared_degree),
        ),
    }
    assert len(ranks) == 10000 - shared
    for node, strength, score in ranks:
        assert (strength, score * len(ranks)) == pytest.approx(
            expected[node in clique_a and node in clique_b]
        )
