"""Graph measures on a seven-vertex graph and against brute force on random graphs."""

from __future__ import annotations

import itertools
import random
from collections import deque

import numpy as np
import pytest

from tripflow.operators import graph

# Two cycles, a bridge, a self-loop and a dangling vertex.
SEVEN = [("A", "A"), ("A", "B"), ("B", "C"), ("C", "A"), ("C", "D"), ("D", "E"), ("E", "F"), ("F", "D"), ("F", "G")]


def edges_df(spark, pairs, hour=0):
    return spark.createDataFrame([(hour, a, b, 1.0) for a, b in pairs], "hour int, src string, dst string, count double")


def by_name(df, col):
    return {r.station_name: r[col] for r in df.collect()}


def test_degrees(spark):
    got = {r.station_name: (r.in_degree, r.out_degree) for r in graph.degrees(edges_df(spark, SEVEN)).collect()}
    assert got == {"A": (2, 2), "B": (1, 1), "C": (1, 2), "D": (2, 1), "E": (1, 1), "F": (1, 2), "G": (1, 0)}


def test_pagerank_seven(spark):
    want = {"A": 0.1490, "B": 0.0985, "C": 0.1188, "D": 0.1635, "E": 0.1741, "F": 0.1831, "G": 0.1130}
    got = by_name(graph.pagerank(edges_df(spark, SEVEN)), "pagerank")
    assert got.keys() == want.keys()
    assert all(abs(got[k] - want[k]) < 1e-4 for k in want)
    assert abs(sum(got.values()) - 1) < 1e-9


def test_pagerank_that_does_not_converge_is_an_error(spark):
    with pytest.raises(graph.PageRankDidNotConverge):
        graph.pagerank(edges_df(spark, SEVEN), tol=0.0, max_iter=5)


def test_betweenness_seven(spark):
    got = by_name(graph.betweenness(edges_df(spark, SEVEN)), "betweenness")
    want = {"A": 1, "B": 5, "C": 9, "D": 10, "E": 8, "F": 6, "G": 0}
    assert all(abs(got[k] - want[k] / 30) < 1e-12 for k in want)


def brute_betweenness(pairs):
    nodes = sorted({v for e in pairs for v in e})
    adj = {v: sorted({b for a, b in pairs if a == v and b != v}) for v in nodes}

    def paths(s):
        dist, count = {s: 0}, {s: 1}
        q = deque([s])
        while q:
            u = q.popleft()
            for w in adj[u]:
                if w not in dist:
                    dist[w] = dist[u] + 1
                    count[w] = 0
                    q.append(w)
                if dist[w] == dist[u] + 1:
                    count[w] += count[u]
        return dist, count

    info = {s: paths(s) for s in nodes}
    n = len(nodes)
    out = {}
    for v in nodes:
        total = 0.0
        for s, t in itertools.permutations(nodes, 2):
            if v in (s, t):
                continue
            ds, cs = info[s]
            dv, cv = info[v]
            if t in ds and v in ds and t in dv and ds[v] + dv[t] == ds[t]:
                total += cs[v] * cv[t] / cs[t]
        out[v] = total / ((n - 1) * (n - 2)) if n > 2 else total
    return out


def test_betweenness_matches_brute_force(spark):
    rnd = random.Random(7)
    pairs = sorted({(f"s{rnd.randrange(25)}", f"s{rnd.randrange(25)}") for _ in range(70)})
    got = by_name(graph.betweenness(edges_df(spark, pairs), tasks=7), "betweenness")
    want = brute_betweenness(pairs)
    assert got.keys() == want.keys()
    assert all(abs(got[k] - want[k]) < 1e-12 for k in want)


def test_sums_over_edges_do_not_depend_on_the_slices(monkeypatch):
    rng = np.random.default_rng(5)
    source, target, x = rng.integers(0, 20, 90), np.sort(rng.integers(0, 20, 90)), rng.integers(0, 9, (20, 3)).astype(float)
    want = np.zeros_like(x)
    np.add.at(want, target, x[source])
    for size in (1, 7, 1000):
        monkeypatch.setattr(graph, "EDGE_SLICE", size)
        assert (graph._summed_over_edges(x, source, target) == want).all()


def modularity(pairs, labels):
    m = len(pairs)
    out = {v: 0 for v in labels}
    inn = {v: 0 for v in labels}
    for a, b in pairs:
        out[a] += 1
        inn[b] += 1
    q = sum(1 for a, b in pairs if labels[a] == labels[b]) / m
    for c in set(labels.values()):
        members = [v for v in labels if labels[v] == c]
        q -= sum(out[v] for v in members) * sum(inn[v] for v in members) / m ** 2
    return q


def test_communities_seven(spark):
    got = by_name(graph.communities(edges_df(spark, SEVEN)), "community")
    assert got == {"A": 1, "B": 1, "C": 1, "D": 0, "E": 0, "F": 0, "G": 0}
    assert abs(modularity(SEVEN, got) - 32 / 81) < 1e-12


def test_no_merge_of_two_communities_raises_modularity(spark):
    rnd = random.Random(3)
    pairs = sorted({(f"s{rnd.randrange(30)}", f"s{rnd.randrange(30)}") for _ in range(90)})
    labels = by_name(graph.communities(edges_df(spark, pairs)), "community")
    base = modularity(pairs, labels)
    for c1, c2 in itertools.combinations(sorted(set(labels.values())), 2):
        merged = {v: (c1 if c == c2 else c) for v, c in labels.items()}
        assert modularity(pairs, merged) <= base + 1e-12


@pytest.mark.parametrize("hours", [[0, 1]])
def test_hours_are_independent(spark, hours):
    pairs = [("A", "B"), ("B", "C")]
    df = edges_df(spark, pairs, 0).unionByName(edges_df(spark, SEVEN, 1))
    pr = {(r.hour, r.station_name): r.pagerank for r in graph.pagerank(df).collect()}
    assert abs(sum(v for (h, _), v in pr.items() if h == 0) - 1) < 1e-9
    assert abs(pr[(1, "A")] - 0.1490) < 1e-4
    assert np.isclose(sum(v for (h, _), v in pr.items() if h == 1), 1)


def test_feature_table_matches_separately_built_graph_features(spark, small_dir):
    from pyspark.sql import functions as F

    from tripflow.plans import graph as graph_jobs
    from tripflow.plans import stations as station_jobs

    table = graph_jobs.station_feature_table(spark, small_dir)
    # The same measures built the long way: panel and graph features from separate ingests.
    lags = graph.graph_feature_lags(station_jobs.station_net_flow(spark, small_dir),
                                    graph_jobs.station_graph_features(spark, small_dir))
    keys = ["station_name", "year", "month", "weekday", "hour"]
    measures = [c for c in lags.columns if c not in keys + ["outgoing_bikes", "incoming_bikes", "net_bikes"]]
    assert len(measures) == 5 * 24
    assert table.count() == lags.count()
    a = table.select(*keys, *[F.col(c).alias(f"a_{c}") for c in measures])
    b = lags.select(*keys, *[F.col(c).alias(f"b_{c}") for c in measures])
    joined = a.join(b, keys, "full")
    assert joined.count() == lags.count()
    diff = [F.max(F.abs(F.coalesce(F.col(f"a_{c}"), F.lit(-7.0)) - F.coalesce(F.col(f"b_{c}"), F.lit(-7.0))))
            for c in measures]
    worst = joined.agg(F.greatest(*diff).alias("d")).first()["d"]
    assert worst < 1e-9


def test_dense_and_sparse_sums_over_chosen_edges_agree(monkeypatch):
    rng = np.random.default_rng(3)
    linked, x = rng.random((40, 40)) < 0.3, rng.integers(0, 9, (40, 5)).astype(float)
    of, to = rng.random(40) < 0.7, rng.random(40) < 0.7
    target, source = np.nonzero(linked)
    want = (linked & to[:, None] & of) @ x
    monkeypatch.setattr(graph, "PAIR_SLICE", 100)
    for dense in (0, 10 ** 6):
        monkeypatch.setattr(graph, "DENSE", dense)
        assert (graph._summed_over_edges(x, source, target, of, to) == want).all()
