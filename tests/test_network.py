"""Graph jobs against a plain breadth-first search and union-find."""

import collections

import duckdb
import pytest

from conftest import ODD, SMALL
from tessera.operators import network


def _edges(folder):
    rows = duckdb.sql(f"""
        SELECT feed, trip_id, stop_id, TRY_CAST(trim(stop_sequence) AS INT) AS sq
        FROM (SELECT DISTINCT * FROM '{folder}/gtfs_stop_times.parquet')
        WHERE regexp_full_match(trim(stop_sequence), '[+-]?[0-9]+')
        ORDER BY feed, trip_id, sq""").fetchall()
    adj, prev = collections.defaultdict(set), None
    for f, tr, st, _ in rows:
        if prev and prev[:2] == (f, tr) and prev[2] != st:
            adj[(f, prev[2])].add((f, st))
        prev = (f, tr, st)
    return adj


@pytest.mark.parametrize("folder", [SMALL, ODD])
def test_hops_match_bfs(spark, folder):
    adj = _edges(folder)
    start = ("nordrive", "0000001")
    dist, queue = {start: 0}, collections.deque([start])
    while queue:
        u = queue.popleft()
        for v in adj[u]:
            if v not in dist:
                dist[v] = dist[u] + 1
                queue.append(v)
    got = {(r.feed, r.stop_id): r.hops
           for r in network.stop_hop_distance_from_hub(spark, folder).collect()}
    assert got == dist


@pytest.mark.parametrize("folder", [SMALL, ODD])
def test_components_match_union_find(spark, folder):
    par = {}

    def find(x):
        while par.setdefault(x, x) != x:
            par[x] = par[par[x]]
            x = par[x]
        return x

    for u, vs in _edges(folder).items():
        for v in vs:
            par[find(u)] = find(v)
    for f, st, ps in duckdb.sql(f"SELECT DISTINCT feed, stop_id, parent_station "
                                f"FROM '{folder}/gtfs_stops.parquet'").fetchall():
        find((f, st))
        if ps is not None and ps.strip() != "":
            par[find((f, st))] = find((f, ps))
    for f, st in duckdb.sql(f"SELECT DISTINCT feed, stop_id "
                            f"FROM '{folder}/gtfs_stop_times.parquet'").fetchall():
        find((f, st))
    groups = collections.defaultdict(list)
    for x in list(par):
        groups[find(x)].append(x)
    exp = {}
    for g in groups.values():
        smallest = min(g, key=lambda n: n[1].encode())
        for n in g:
            exp[n] = (smallest[1], len(g))
    got = {(r.feed, r.stop_id): (r.component, r.size)
           for r in network.transit_stop_components(spark, folder).collect()}
    assert got == exp


def test_component_is_named_after_a_given_node(spark):
    nodes = spark.createDataFrame([("f", "b"), ("f", "c"), ("f", "d")], "feed string, stop_id string")
    edges = spark.createDataFrame([("f", "b", "a"), ("f", "c", "a")], "feed string, src string, dst string")
    got = sorted(tuple(r) for r in network.components(spark, nodes, edges).collect())
    assert got == [("f", "b", "b", 2), ("f", "c", "b", 2), ("f", "d", "d", 1)]
