import random
from collections import defaultdict
from itertools import pairwise
from statistics import fmean

import pytest

from roadrate.operators import components
from roadrate.plans.drivers import household_risk
from roadrate.session import create_local_df
from roadrate.statements import build_statement
from tests.support import data_dir, collect_by_key, rows, run_sql


def reference_connected_components(edges: list[tuple]) -> list[set]:
    adjacency = defaultdict(set)
    for src, dst in edges:
        adjacency[src].add(dst)
        adjacency[dst].add(src)
    groups = []
    while adjacency:
        group, frontier = set(), {next(iter(adjacency))}
        while frontier:
            group |= frontier
            frontier = {
                neighbour for node in frontier for neighbour in adjacency.pop(node)
            } - group
        groups.append(group)
    return groups


@pytest.mark.parametrize("shortcuts", [True, False])
def test_components_resolve_chains_stars_and_cycles_across_partitions(
    spark, spread_out, monkeypatch, shortcuts
):
    if not shortcuts:
        monkeypatch.setattr(components, "_shortcut", lambda edges: edges)
    rng = random.Random(4)
    nodes = [
        f"{rng.choice('aZé😀')}{number}" for number in rng.sample(range(10_000), 900)
    ]
    chain = nodes[:400]
    star = nodes[400:700]
    remaining = nodes[700:]
    edges = [
        *pairwise(chain),
        *[(star[0], node) for node in star],
        *[rng.choices(remaining, k=2) for _ in range(130)],
    ]
    edges_df = create_local_df(
        spark, [(max(edge), min(edge)) for edge in edges], "child string, parent string"
    )
    expected = {
        node: min(group)
        for group in reference_connected_components(edges)
        for node in group - {min(group)}
    }
    assert (
        collect_by_key(components.connected_components(edges_df), "child", "parent")
        == expected
    )


@pytest.mark.parametrize("scale", ["sf0.01", None])
def test_household_risk_matches_bfs_reference(spark, odd_dir, scale):
    input_dir = data_dir(scale) if scale else odd_dir
    sql = """SELECT user_id, 'policy' AS kind, policy_id AS item FROM driver_profile
        UNION SELECT user_id, 'vehicle', vehicle_id FROM vehicle_assignments"""
    edges = [
        (("driver", row["user_id"]), (row["kind"], row["item"]))
        for row in run_sql(input_dir, sql).to_pylist()
    ]
    scores = {
        row["driver_id"]: row["risk_score"]
        for row in run_sql(input_dir, build_statement("current_scores")).to_pylist()
    }

    expected = []
    for group in reference_connected_components(edges):
        driver_ids = [node_id for node_type, node_id in group if node_type == "driver"]
        member_scores = [
            scores[driver_id] for driver_id in driver_ids if driver_id in scores
        ]
        n_vehicles = sum(node_type == "vehicle" for node_type, _ in group)
        metrics = (
            len(driver_ids),
            n_vehicles,
            pytest.approx(fmean(member_scores)) if member_scores else None,
        )
        expected += [(driver_id, min(driver_ids), *metrics) for driver_id in driver_ids]
    assert rows(household_risk(spark, input_dir)) == sorted(expected)
