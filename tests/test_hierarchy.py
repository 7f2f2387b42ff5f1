"""Tree walks against a brute-force walk in Python, on small trees with odd links."""

from __future__ import annotations

import pyarrow.parquet as pq

from courtflow.operators import hierarchy

# Units made up for the test: (uuid, parent_uuid, court_uuid).  A chain, a cycle
# with a tail leading into it, a self-loop, unknown and blank parents, repeated courts.
UNITS = [
    ("r1", None, "c1"), ("a", "r1", "c2"), ("b", "a", "c2"), ("c", "b", ""), ("d", "c", None),
    ("r2", "", "c3"), ("e", "r2", "c3"), ("f", "missing", "c4"),
    ("x", "y", "c5"), ("y", "x", "c6"), ("t", "x", "c7"), ("u", "t", None),
    ("s", "s", "c8"),
]


def brute_paths(units):
    parent = {u: p for u, p, _ in units}
    ids = set(parent)
    out = {}
    for u in ids:
        seen, cur, steps = {u}, u, 0
        while True:
            p = parent[cur]
            if p is None or p not in ids:
                out[u] = (cur, steps, False)
                break
            if p in seen:
                out[u] = (None, None, True)
                break
            seen.add(p)
            cur, steps = p, steps + 1
    return out


def brute_subtrees(units):
    parent = {u: p for u, p, _ in units}
    court = {u: c for u, _, c in units}
    ids = set(parent)
    ancestors = {}
    for u in ids:
        acc, cur = [], u
        while True:
            p = parent[cur]
            if p is None or p not in ids or p in acc:
                break
            acc.append(p)
            cur = p
        ancestors[u] = set(acc)
    out = {}
    for x in ids:
        below = {d for d in ids if d != x and x in ancestors[d]}
        courts = {court[m] for m in below | {x} if court[m]}
        out[x] = (len(below), len(courts))
    return out


def _links(spark):
    df = spark.createDataFrame(UNITS, "uuid string, parent_uuid string, court_uuid string")
    return df, hierarchy.parent_links(df)


def test_roots_depths_and_cycles(spark):
    _, links = _links(spark)
    got = {r.uuid: (r.root_uuid, r.depth, r.in_cycle) for r in hierarchy.roots_and_depths(links).collect()}
    assert got == brute_paths(UNITS)


def test_subtree_sizes(spark):
    units, links = _links(spark)
    got = {r.uuid: (r.descendants, r.courts) for r in hierarchy.subtree_sizes(units, links).collect()}
    assert got == brute_subtrees(UNITS)


def _kept_units(data_dir):
    t = pq.read_table(f"{data_dir}/erp_org.parquet").to_pylist()
    return [(r["uuid"], r["parent_uuid"], r["court_uuid"]) for r in t if r["delete_flag"] == 1]
