"""Test graph algorithms against in-memory reference implementations."""

import heapq
import random
from datetime import timedelta
from itertools import pairwise

import numpy as np
import pytest

from farehouse import schemas
from farehouse.operators import centrality, components, paths
from farehouse.sources.dataset import read_table
from tests.support import parse_utc, offer, make_quote, collect_sorted_rows, table


def make_route_quotes(spark, *route_prices):
    return table(
        spark,
        [make_quote(route, "2024-01-01", price) for route, price in route_prices],
        schemas.QUOTES,
    )


@pytest.fixture(params=["sample", "awkward", "chain into a cycle"])
def quotes(request, spark, data_root, awkward_dir):
    if request.param == "chain into a cycle":
        airports = ["ZQV", *(f"S{n}" for n in range(12)), "S10"]
        extra_edges = [
            ("ZQV-S11", 99),
            ("ZQV-S1", 2),
            ("ZQV-R", 1),
            ("R-S2", 2),
            ("S3-END", 0),
        ]
        return make_route_quotes(
            spark,
            *((f"{src}-{dst}", 1) for src, dst in pairwise(airports)),
            *extra_edges,
        )
    return read_table(
        spark,
        awkward_dir if request.param == "awkward" else str(data_root / "sf0.01"),
        "quote_fact",
    )


def test_cheapest_paths_match_dijkstra(quotes):
    edges = [
        row
        for row in set(collect_sorted_rows(quotes, *schemas.ROUTE_KEYS, "quote_price"))
        if row[2] > 0
    ]
    visited, queue = {}, [(0, 0, "", "ZQV")]
    while queue:
        total_price, hops, predecessor, airport = heapq.heappop(queue)
        if airport not in visited:
            visited[airport] = (airport, total_price, hops, predecessor)
            for origin, destination, price in edges:
                if origin == airport:
                    heapq.heappush(
                        queue, (total_price + price, hops + 1, airport, destination)
                    )
    del visited["ZQV"]
    assert sorted(collect_sorted_rows(paths.cheapest_paths(quotes, "ZQV"))) == sorted(
        visited.values()
    )


def test_pagerank_matches_exact_solution(quotes):
    routes = set(collect_sorted_rows(quotes, *schemas.ROUTE_KEYS))
    codes = sorted({code for route in routes for code in route})
    n = len(codes)
    adjacency = np.array(
        [[src != dst and (src, dst) in routes for src in codes] for dst in codes]
    )
    transition_matrix = np.where(
        adjacency.any(axis=0), adjacency / np.maximum(adjacency.sum(axis=0), 1), 1 / n
    )
    expected = np.linalg.solve(
        np.eye(n) - 0.85 * transition_matrix, np.full(n, 0.15 / n)
    )

    airports, scores, in_degree, out_degree = map(
        list, zip(*sorted(centrality.airport_rank(quotes).collect()))
    )
    assert (airports, in_degree, out_degree) == (
        codes,
        adjacency.sum(axis=1).tolist(),
        adjacency.sum(axis=0).tolist(),
    )
    assert scores == pytest.approx(expected, rel=5e-4)
    assert sum(scores) == pytest.approx(1, abs=1e-12)


def test_long_chain_forms_single_connected_component(spark):
    airports = [f"C{n:03d}" for n in range(300)]
    random.Random(5).shuffle(airports)
    quotes = make_route_quotes(
        spark,
        *((f"{src}-{dst}", 0) for src, dst in pairwise(airports)),
        ("X-X", 1),
        ("b-B", 1),
    )
    expected = [(airport, "C000", 300) for airport in airports] + [
        ("X", "X", 1),
        ("b", "B", 2),
        ("B", "B", 2),
    ]
    assert sorted(collect_sorted_rows(components.connected_networks(quotes))) == sorted(
        expected
    )


def test_connection_requires_at_least_one_hour_layover(spark):
    flights = [
        offer("H-A", "2024-03-01 11:59", "2024-03-01 12:30", 1),
        offer("H-A", "2024-03-01 12:00", "2024-03-01 13:00", 1),
        offer("A-B", "2024-03-01 13:59", "2024-03-01 14:30", 1),
        offer("A-B", "2024-03-01 14:00", "2024-03-01 15:00", 1),
        offer("B-C", "2024-03-09 08:00", "2024-03-09 09:00", 1),
        offer("H-C", "2024-03-09 05:00", "2024-03-09 09:00", 1),
        offer("C-H", "2024-03-10 08:00", "2024-03-10 09:00", 1),
        offer("C-D", "2024-03-10 08:00", "2024-03-10 08:00", 1),
    ]
    start_time = parse_utc("2024-03-01 12:00")
    assert collect_sorted_rows(
        paths.earliest_arrivals(table(spark, flights, schemas.OFFERS), "H", start_time)
    ) == [
        ("A", start_time + timedelta(hours=1), False),
        ("B", start_time + timedelta(hours=3), True),
        ("C", parse_utc("2024-03-09 09:00"), False),
    ]
