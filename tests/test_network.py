"""Test the graph queries against brute-force reference implementations on the same datasets."""

from __future__ import annotations

import re
from collections import Counter
from itertools import combinations

import pytest

from railtally.plans.analytics import queries
from tests import brute_force
from tests.support import row_multiset, minutes, table_rows


def read_edge_rows(data_dir):
    return [
        ((row["loc_stanox"], row["next_report_stanox"]), row)
        for row in table_rows(data_dir, "movements")
        if row["loc_stanox"]
        and row["next_report_stanox"] not in (None, "", row["loc_stanox"])
    ]


def test_network_components(spark, data_dir):
    components = brute_force.connected_components(
        edge for edge, _ in read_edge_rows(data_dir)
    )
    expected = {
        (stanox, min(component), len(component)): 1
        for stanox, component in components.items()
    }
    assert row_multiset(queries.network_components(spark, data_dir)) == expected


def test_fastest_routes_from_hub(spark, data_dir):
    weights, report_counts = {}, Counter()
    for edge, row in read_edge_rows(data_dir):
        if re.fullmatch("[0-9]{1,4}", row["next_report_run_time"] or ""):
            weights[edge] = min(
                int(row["next_report_run_time"]), weights.get(edge, 10_000)
            )
            report_counts[edge[0]] += 1
    hub = min(report_counts, key=lambda stanox: (-report_counts[stanox], stanox))

    expected = {
        (hub, node, *route): 1
        for node, route in brute_force.shortest_routes(weights, hub).items()
    }
    assert row_multiset(queries.fastest_routes_from_hub(spark, data_dir)) == expected


def test_location_importance(spark, data_dir):
    edge_train_pairs = {
        (edge, row["train_id"])
        for edge, row in read_edge_rows(data_dir)
        if row["train_id"]
    }
    expected = brute_force.page_rank(Counter(edge for edge, _ in edge_train_pairs))

    scores = dict(row_multiset(queries.location_importance(spark, data_dir)).keys())
    assert scores == pytest.approx(expected, rel=1e-8)


def test_knock_on_delay_groups(spark, data_dir):
    delayed_reports = [
        (row["train_id"], row["loc_stanox"], row["actual_timestamp"])
        for row in table_rows(data_dir, "movements")
        if row["train_id"] not in (None, "", "0000000000")
        and all((row["loc_stanox"], row["actual_timestamp"], row["planned_timestamp"]))
        and row["actual_timestamp"] - row["planned_timestamp"] >= minutes(10)
    ]
    components = brute_force.connected_components(
        (a[0], b[0])
        for a, b in combinations(delayed_reports, 2)
        if a[1] == b[1] and abs(a[2] - b[2]) <= minutes(10)
    )
    expected = {}
    for train in {train for train, _, _ in delayed_reports}:
        component = components.get(train, {train})
        times = [time for member, _, time in delayed_reports if member in component]
        expected[train, min(component), len(component), min(times), max(times)] = 1

    assert components
    assert row_multiset(queries.knock_on_delay_groups(spark, data_dir)) == expected
