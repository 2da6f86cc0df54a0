"""Connected components, the proximity join and LSH pairs against brute force."""

from __future__ import annotations

import itertools
import math
import random

from spillway.operators.components import connected_components


def union_find(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for g, a, b in edges:
        ra, rb = find((g, a)), find((g, b))
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for v in list(parent):
        groups.setdefault(find(v), []).append(v)
    return {v: min(members)[1] for members in groups.values() for v in members}


def test_components_match_union_find_including_long_chains(spark):
    rnd = random.Random(5)
    edges = [(0, i, i + 1) for i in range(0, 300)]                      # one long chain
    edges += [(0, 1000 + i, 1000 + i) for i in range(5)]                 # isolated vertices
    edges += [(1, rnd.randint(0, 80), rnd.randint(0, 80)) for _ in range(90)]  # random graph
    edges += [(1, 500, 7), (0, 7, 500)]                                  # same ids, other group
    ids = list(range(2000, 2400))
    rnd.shuffle(ids)
    edges += [(2, ids[i], ids[i + 1]) for i in range(len(ids) - 1)]    # chain, ids shuffled
    df = spark.createDataFrame(edges, "g int, src long, dst long")
    got = {(r.g, r.vertex): r.label for r in connected_components(df, ["g"]).collect()}
    assert got == union_find(edges)
