"""Connected components and cycles of a large graph, by repeated contraction."""

from __future__ import annotations

import itertools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trellis.session import join_path
from trellis.sources.sinks import stage_table


def _ranked(node: str) -> Column:
    return F.struct(F.xxhash64(node).alias("rank"), F.col(node).alias("node"))


def connected_components(edges: DataFrame, folder: str) -> DataFrame:
    """``(id, component)`` for every node of ``edges(a, b)``; the component is its smallest id.

    In each round every node joins its neighbour of lowest hash, unless its own is
    lower, and edges are rewritten between what is left. Hashes, not ids, decide,
    so chains in id order also shrink by a constant factor a round. Rounds are
    stored under the new ``folder``. Edges with a null end are ignored.
    """
    ends = edges.where(F.col("a").isNotNull() & F.col("b").isNotNull()).select("a", "b")
    both = ends.union(ends.select("b", "a")).where("a != b").distinct()
    both = stage_table(both, join_path(folder, "edges-0"))
    labels, number = None, 0
    while not both.isEmpty():
        lowest = F.least(_ranked("a"), F.min(_ranked("b")))["node"]
        joined = stage_table(both.groupBy("a").agg(lowest.alias("to")), join_path(folder, f"joined-{number}"))
        if labels is None:
            labels = joined.select(F.col("a").alias("id"), F.col("to").alias("root"))
        else:
            labels = labels.join(joined, F.col("root") == F.col("a"), "left").select(
                "id", F.coalesce("to", "root").alias("root"))
        number += 1
        labels = stage_table(labels, join_path(folder, f"labels-{number}"))
        both = (both.join(joined.withColumnRenamed("to", "x"), "a")
                .join(joined.select(F.col("a").alias("b"), F.col("to").alias("y")), "b")
                .where("x != y").select(F.col("x").alias("a"), F.col("y").alias("b")).distinct())
        both = stage_table(both, join_path(folder, f"edges-{number}"))
    if labels is None:
        return both.select(F.col("a").alias("id"), F.col("b").alias("component"))
    smallest = labels.groupBy("root").agg(F.min("id").alias("component"))
    return labels.join(smallest, "root").select("id", "component")


def cycle_groups(links: DataFrame, folder: str) -> DataFrame:
    """``(id, component)`` for every node of ``links(a, b)`` on a cycle; nodes that reach each other share one.

    Nodes that only lead to cycles or away from them are trimmed first. In each
    round every other node learns the highest-ranked node that leads to it, and
    those it leads back to form that node's component. Ranks are hashes, so that
    long rows of cycles fall apart in few rounds. Nodes between cycles may come out
    as components of their own. Rounds are stored under the new ``folder``.
    """
    steps = itertools.count()
    stage = lambda df: stage_table(df, join_path(folder, f"step-{next(steps)}"))
    rest = stage(links.where("a != b").select("a", "b"))
    found = rest.select(F.col("a").alias("id"), F.col("b").alias("component")).limit(0)
    size = rest.count()
    while size:
        inner = stage(rest.join(rest.select(F.col("b").alias("a")), "a", "left_semi")
                      .join(rest.select(F.col("a").alias("b")), "b", "left_semi").select("a", "b"))
        before, rest, size = size, inner, inner.count()
        if size < before:
            continue
        top = stage(rest.select(F.col("a").alias("id"), _ranked("a").alias("top"), F.lit(True).alias("grew")).distinct())
        while not (passing := top.where("grew")).isEmpty():
            arrived = rest.join(passing, F.col("a") == F.col("id")).groupBy("b").agg(F.max("top").alias("arrived"))
            top = stage(top.join(arrived, F.col("id") == F.col("b"), "left").select(
                "id", F.greatest("top", "arrived").alias("top"), F.coalesce(F.col("arrived") > F.col("top"), F.lit(False)).alias("grew")))
        top = top.select("id", F.col("top.node").alias("component"))
        back = stage(rest.join(top.withColumnRenamed("id", "a"), "a")
                     .join(top.withColumnRenamed("id", "b"), ["b", "component"]).select("a", "b", "component"))
        new = members = top.where("id = component")
        while not new.isEmpty():
            new = stage(back.join(new.select(F.col("id").alias("b")), "b", "left_semi")
                        .select(F.col("a").alias("id"), "component").distinct().join(members, "id", "left_anti"))
            members = members.union(new)
        members = stage(members)
        found = found.union(members)
        rest = stage(rest.join(members.select(F.col("id").alias("a")), "a", "left_anti")
                     .join(members.select(F.col("id").alias("b")), "b", "left_anti").select("a", "b"))
        size = rest.count()
    return found
