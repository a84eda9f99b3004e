"""Graph operators against brute-force versions on small hand-made pair tables."""

import numpy as np

from feedlens.operators import graph as gr
from feedlens.plans.storage import cut_lineage

PAIRS = [
    # type_a, name_a, type_b, name_b, posts
    ("Person", "Ada", "Place", "Oslo", 9),
    ("Place", "Oslo", "Place", "Rome", 5),
    ("Person", "Bob", "Person", "Cy", 7),
    ("Person", "Cy", "Place", "Zug", 2),  # below the edge threshold of 5
    ("Organization", "Acme", "Person", "Bob", 5),
    ("Place", "Berkeley", "University", "Berkeley", 6),  # one name under two types
]
SCHEMA = "type_a string, name_a string, type_b string, name_b string, posts long"


def _components_brute(pairs, min_posts):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for ta, na, tb, nb, p in pairs:
        if p >= min_posts:
            a, b = find((ta, na)), find((tb, nb))
            parent[max(a, b)] = min(a, b)
    members = {}
    for node in parent:
        members.setdefault(find(node), []).append(node)
    return {n: (min(m), len(m)) for m in members.values() for n in m}


def test_components_match_union_find(spark):
    df = spark.createDataFrame(PAIRS, SCHEMA)
    got = {
        (r.entity_type, r.entity_name): ((r.component_type, r.component_name), r.component_size)
        for r in gr.connected_components(df, 5, materialize=cut_lineage).collect()
    }
    assert got == _components_brute(PAIRS, 5)
    assert ("Place", "Zug") not in got


def test_pagerank_matches_power_iteration(spark):
    df = spark.createDataFrame(PAIRS, SCHEMA)
    got = {(r.entity_type, r.entity_name): r.score for r in gr.pagerank(df, materialize=cut_lineage).collect()}
    nodes = sorted({(p[0], p[1]) for p in PAIRS} | {(p[2], p[3]) for p in PAIRS})
    index = {n: i for i, n in enumerate(nodes)}
    w = np.zeros((len(nodes), len(nodes)))
    for ta, na, tb, nb, p in PAIRS:
        w[index[(ta, na)], index[(tb, nb)]] += p
        w[index[(tb, nb)], index[(ta, na)]] += p
    transition = w / w.sum(axis=1, keepdims=True)
    score = np.full(len(nodes), 1 / len(nodes))
    for _ in range(10_000):
        score = 0.15 / len(nodes) + 0.85 * transition.T @ score
    assert abs(sum(got.values()) - 1) < 1e-9
    for n, i in index.items():
        assert abs(got[n] - score[i]) / score[i] < 1e-6
