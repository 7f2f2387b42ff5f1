"""Walks over a parent-link tree held as (uuid, parent_uuid) rows.

Both walks are iterative joins, each round written to the shared work folder
so lineage stays one round deep and a lost executor only repeats a round.

* ``roots_and_depths`` uses pointer doubling: every unresolved unit jumps to
  its current target's target, so a path of length L resolves in about
  log2(L) rounds.  While any unit on a path to a root is unresolved, each
  round resolves at least one unit; so a round that resolves none (or jumps
  longer than the number of units) leaves only units whose walk loops.
* ``ancestor_pairs`` builds the (descendant, ancestor) closure semi-naively:
  each round extends only the pairs found in the round before, and a pair
  seen before is not extended again, so cycles terminate.  Each round's new
  pairs are written once; the closure is the union of those written rounds.
  Its size is the sum of all depths.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from courtflow.sources.workspace import materialise as _materialise


def _written(df: DataFrame, purpose: str, **measures) -> tuple[DataFrame, dict]:
    """Write a round (see ``materialise``) and return the ``measures`` observed while writing it."""
    seen = Observation(f"{purpose}-{uuid.uuid4().hex[:8]}")
    out = _materialise(df.observe(seen, *[m.alias(k) for k, m in measures.items()]), purpose)
    return out, seen.get


def parent_links(units: DataFrame, id_col: str = "uuid", parent_col: str = "parent_uuid") -> DataFrame:
    """(uuid, parent) where parent is the unit whose id equals parent_uuid exactly, else NULL."""
    ids = units.select(F.col(id_col).alias("parent")).distinct()
    return (
        units.select(F.col(id_col).alias("uuid"), F.col(parent_col).alias("parent_ref"))
        .join(ids, F.col("parent_ref") == F.col("parent"), "left")
        .select("uuid", "parent")
    )


def roots_and_depths(links: DataFrame) -> DataFrame:
    """Per unit: root_uuid, depth (parent steps to the root) and in_cycle.

    Units whose walk revisits a unit get NULL root and depth and in_cycle true.
    """
    state = links.select(
        "uuid",
        F.col("parent").alias("jump"),
        F.when(F.col("parent").isNull(), F.lit(0)).otherwise(F.lit(1)).alias("dist"),
        F.when(F.col("parent").isNull(), F.col("uuid")).alias("root"),
        F.when(F.col("parent").isNull(), F.lit(0)).alias("depth"),
    )
    unresolved_now = F.count_if(F.col("root").isNull())
    state, seen = _written(state, "tree-round", units=F.count(F.lit(1)), unresolved=unresolved_now)
    n, unresolved = seen["units"], seen["unresolved"]
    reach = 1
    while reach <= 2 * n and unresolved > 0:
        t = state.select(
            F.col("uuid").alias("t_uuid"), F.col("jump").alias("t_jump"), F.col("dist").alias("t_dist"),
            F.col("root").alias("t_root"), F.col("depth").alias("t_depth"),
        )
        joined = state.join(t, F.col("jump") == F.col("t_uuid"), "left")
        resolved = F.col("root").isNotNull()
        target_resolved = F.col("t_root").isNotNull()
        state = joined.select(
            "uuid",
            F.when(resolved | target_resolved, F.col("jump")).otherwise(F.col("t_jump")).alias("jump"),
            F.when(resolved | target_resolved, F.col("dist"))
            .otherwise(F.col("dist") + F.col("t_dist")).alias("dist"),
            F.when(resolved, F.col("root")).otherwise(F.col("t_root")).alias("root"),
            F.when(resolved, F.col("depth"))
            .when(target_resolved, F.col("dist") + F.col("t_depth")).alias("depth"),
        )
        state, seen = _written(state, "tree-round", unresolved=unresolved_now)
        reach *= 2
        still = seen["unresolved"]
        if still == unresolved:
            break
        unresolved = still
    return state.select(
        "uuid", "root", F.col("depth").cast("int"), F.col("root").isNull().alias("in_cycle")
    ).withColumnRenamed("root", "root_uuid")


def ancestor_pairs(links: DataFrame) -> DataFrame:
    """Every (uuid, ancestor) pair reachable by one or more parent steps (cycle-safe)."""
    edges = links.where(F.col("parent").isNotNull()).select(
        F.col("uuid").alias("e_child"), F.col("parent").alias("e_parent"))
    delta, seen = _written(
        edges.select(F.col("e_child").alias("uuid"), F.col("e_parent").alias("ancestor")).distinct(),
        "closure-round", pairs=F.count(F.lit(1)))
    pairs = delta
    while seen["pairs"] > 0:
        step = (
            delta.join(edges, F.col("ancestor") == F.col("e_child"))
            .select("uuid", F.col("e_parent").alias("ancestor")).distinct()
        )
        delta, seen = _written(step.join(pairs, ["uuid", "ancestor"], "left_anti"), "closure-round",
                               pairs=F.count(F.lit(1)))
        pairs = pairs.unionByName(delta)
    return pairs


def subtree_members(links: DataFrame) -> DataFrame:
    """Every (uuid, member) pair of a unit and itself or a unit below it."""
    return (
        ancestor_pairs(links).where(F.col("uuid") != F.col("ancestor"))
        .select(F.col("ancestor").alias("uuid"), F.col("uuid").alias("member"))
        .unionByName(links.select("uuid", F.col("uuid").alias("member")))
        .distinct()
    )


def subtree_sizes(units: DataFrame, links: DataFrame, court_col: str = "court_uuid") -> DataFrame:
    """Per unit: descendants (other units below it) and courts (distinct non-empty court ids in its subtree)."""
    courts = units.select(F.col("uuid").alias("member"), F.col(court_col).alias("court"))
    with_courts = subtree_members(links).join(courts, "member", "left")
    has_court = F.col("court").isNotNull() & (F.col("court") != F.lit(""))
    return with_courts.groupBy("uuid").agg(
        (F.count_distinct("member") - F.lit(1)).cast("bigint").alias("descendants"),
        F.count_distinct(F.when(has_court, F.col("court"))).cast("bigint").alias("courts"),
    )
