import random

import vellum.operators.components as components


def reachable(edges):
    """Smallest node of each linked node's component, by plain union-find."""
    up = {}

    def root(x):
        while up.setdefault(x, x) != x:
            x = up[x]
        return x

    for a, b in edges:
        if a is not None and b is not None and a != b:
            a, b = sorted((root(a), root(b)))
            up[b] = a
    return {x: root(x) for x in up}


def test_random_graphs_with_repeats_loops_and_nulls(spark):
    rnd = random.Random(5)
    edges = [(rnd.randrange(300), rnd.randrange(300)) for _ in range(170)]
    edges += edges[:20] + [(7, 7), (None, 3), (4, None)]
    got = components.connected_components(spark.createDataFrame(edges, "x long, y long"))
    rows = [tuple(r) for r in got.collect()]
    assert len(rows) == len(dict(rows)) and dict(rows) == reachable(edges)


def test_a_long_chain_takes_few_rounds(spark, monkeypatch):
    order = random.Random(1).sample(range(1000), 1000)
    rounds, small_star = [], components._small_star
    monkeypatch.setattr(components, "_small_star",
                        lambda e: rounds.append(1) or small_star(e))
    edges = spark.createDataFrame(list(zip(order, order[1:])), "a long, b long")
    got = components.connected_components(edges).collect()
    assert len(got) == 1000 and {r.component for r in got} == {0}
    assert len(rounds) <= 20


def test_no_edges(spark):
    assert components.connected_components(
        spark.createDataFrame([], "a string, b string")).collect() == []
