"""Mix sources to target weights: entropy balancing, then whole copies.

Every word starts with weight one. Among all reweightings that give each group its
target number of words, entropy balancing takes the one closest to the start in
relative entropy. Groups may overlap: here every document belongs to a source and to
a kind, such as its language, and both sets of targets hold at once. The convex dual
has one multiplier per source and kind, and a document's rate is the exponential of
the sum of its two.

``balance`` minimises the dual by Newton's method. Each step sums its gradient and
curvature over all documents in Spark. Sources do not overlap each other, so their
part of the curvature is diagonal and stays in Spark, however many there are; what
remains is one small system over the kinds, which the driver solves.

``whole_copies`` turns rates into copies. A source is cut into blocks by a hash of
the document, so a source with a third of all rows is spread over many tasks;
inside a block, the documents of each rate are taken from the largest to the smallest
and each one's copies bring the running total as near to the rates as they can. What a
block misses is at most about half of its smallest documents.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trellis.session import join_path
from trellis.sources.sinks import stage_table

NEWTON_STEPS = 30
CLOSE = 1e-6

# No kind is favoured or held back by more than this, as a logarithm.
FURTHEST = 5.0
ROWS_PER_BLOCK = 1_000


def capped_targets(groups: DataFrame, weight: str, size: str, max_repeat: float, name: str = "target") -> DataFrame:
    """Share all ``size`` among the groups by ``weight``, none above ``max_repeat`` times its own.

    What a capped group cannot take is shared again among the others by weight.
    That ends at one level ``t`` with target = min(weight * t, cap): ordering the
    groups by cap / weight, the level is the first one that leaves no group above
    its cap. Groups without any size get a target of zero.
    """
    w, cap = F.col(weight).cast("double"), F.col(size).cast("double") * max_repeat
    ranked = groups.withColumn("_ratio", cap / w).withColumn("_cap", cap)
    # One row per group: running sums over groups, never over documents.
    before = Window.orderBy("_ratio", *groups.columns).rowsBetween(Window.unboundedPreceding, -1)
    every = Window.partitionBy()
    level = (F.sum(size).over(every) - F.coalesce(F.sum("_cap").over(before), F.lit(0.0))) / (
        F.sum(weight).over(every) - F.coalesce(F.sum(weight).over(before), F.lit(0.0)))
    found = ranked.withColumn("_level", level)
    first = F.min(F.when(F.col("_level") <= F.col("_ratio"), F.struct("_ratio", "_level"))).over(every)
    return (found.withColumn("_found", first)
            .withColumn(name, F.least(F.col("_cap"), w * F.coalesce(F.col("_found._level"), F.lit(0.0))))
            .drop("_ratio", "_cap", "_level", "_found"))


def balance(docs: DataFrame, targets: DataFrame, shares: dict, folder: str, most: float, source: str = "source",
            kind: str = "kind", size: str = "size", target: str = "target") -> DataFrame:
    """``(source, kind, rate)`` for every combination that occurs among ``docs``.

    ``targets`` has the number of words that each source gives and ``shares`` the
    share of all words that each kind should have. No rate is above ``most``: sources
    whose target asks for that much of every document give it, and the others are
    balanced around them. Source targets come first: where the kinds can't all have
    their shares beside them, they come as near as the entropy allows.
    Steps are stored under the new ``folder``.
    """
    kinds = sorted(shares, key=lambda k: (k is None, str(k)))
    number = F.coalesce(*[F.when(F.col(kind).eqNullSafe(F.lit(k)), i) for i, k in enumerate(kinds)], F.lit(-1))
    cells = docs.where(F.col(size) > 0).groupBy(source, kind).agg(F.sum(size).cast("double").alias("words"))
    own = targets.select(F.col(source).alias("_source"), F.col(target).cast("double").alias("_target"))
    cells = cells.join(own, F.col(source).eqNullSafe(F.col("_source"))).drop("_source")
    whole = F.sum("words").over(Window.partitionBy(source))
    # Sources start at the plain quotient and kinds at no change.
    cells = stage_table(cells.select(source, kind, number.alias("k"), "words", "_target",
                                     F.least(F.col("_target") / whole, F.lit(float(most))).alias("start")),
                        join_path(folder, "cells"))
    wanted = cells.groupBy(source).agg(F.first("_target").alias("t")).agg(F.sum("t")).first()[0] or 0.0
    goal = np.array([shares[k] for k in kinds]) * wanted
    tilt = np.zeros(len(kinds))
    for _ in range(NEWTON_STEPS):
        gradient, curvature = _small_system(_rates(cells, source, tilt, most), source, goal, most)
        # Moving all kinds alike changes nothing, nor does moving one that no source can give more of.
        step = np.clip(np.linalg.lstsq(curvature, gradient, rcond=1e-9)[0], -1, 1)
        tilt = np.clip(tilt - step, -FURTHEST, FURTHEST)
        if np.abs(step).max(initial=0) <= CLOSE:
            break
    return _rates(cells, source, tilt, most).select(source, kind, "rate")


def _rates(cells: DataFrame, source: str, tilt: np.ndarray, most: float) -> DataFrame:
    """Add each cell's ``rate`` for the kinds' multipliers, with each source's own set to meet its target.

    Given the kinds' multipliers, a source's optimum is a quotient. Where that lifts
    some of its kinds above ``most``, they stay there and the others make up for it.
    """
    table = F.array(*[F.lit(float(math.exp(t))) for t in tilt]).cast("array<double>")
    tilted = cells.withColumn("pull", F.coalesce(F.get(table, F.col("k")), F.lit(1.0)))
    whole = Window.partitionBy(source)
    # Kinds reach the limit in the order of their pull; the first level that lifts no further one is the answer.
    before = whole.orderBy(F.col("pull").desc(), "k").rowsBetween(Window.unboundedPreceding, -1)
    full, pulled = F.col("words") * most, F.col("words") * F.col("pull")
    left = F.col("_target") - F.coalesce(F.sum(full).over(before), F.lit(0.0))
    level = left / (F.sum(pulled).over(whole) - F.coalesce(F.sum(pulled).over(before), F.lit(0.0)))
    tilted = tilted.withColumn("level", level)
    fits = F.min(F.when(F.col("level") * F.col("pull") <= most, F.struct(-F.col("pull"), "k", "level"))).over(whole)["level"]
    return tilted.withColumn("rate", F.least(F.lit(float(most)), F.col("pull") * F.coalesce(fits, F.lit(float("inf")))))


def _small_system(rated: DataFrame, source: str, goal: np.ndarray, most: float) -> tuple[np.ndarray, np.ndarray]:
    """Gradient and curvature of the dual over the kinds, with the sources' multipliers eliminated.

    For kinds i and j the curvature is the words of i, if they are the same, less what
    both have in common through their sources: words of i times words of j over all
    words, for each source. Words at the limit don't move and bend nothing.
    """
    words = F.col("words") * F.col("rate")
    moving = F.when(F.col("rate") < most * (1 - 1e-9), words).otherwise(0.0)
    cells = rated.where("k >= 0").select(source, "k", words.alias("words"), moving.alias("moving"))
    out, curvature = -goal, np.zeros((len(goal), len(goal)))
    by_source = cells.groupBy(source).agg(F.sum("moving").alias("all"), F.collect_list(F.struct("k", "moving")).alias("kinds"))
    pairs = (by_source.where("all > 0").select("all", "kinds", F.inline("kinds")).select(
        "all", F.col("k").alias("i"), F.col("moving").alias("a"), F.inline("kinds"))
        .groupBy("i", F.col("k").alias("j")).agg(F.sum(F.col("a") * F.col("moving") / F.col("all")).alias("v")))
    sums = cells.groupBy(F.col("k").alias("i")).agg(F.sum("words").alias("words"), F.sum("moving").alias("moving"))
    for row in sums.collect():
        out[row["i"]] += row["words"]
        curvature[row["i"], row["i"]] += row["moving"]
    for row in pairs.collect():
        curvature[row["i"], row["j"]] -= row["v"]
    return out, curvature


def _copies(size: np.ndarray, rate: np.ndarray, most: int) -> np.ndarray:
    """Copies of documents in the given order, so that their running sum follows each one's ``rate``."""
    copies = np.zeros(len(size), np.int64)
    low, high = np.floor(rate).astype(int), np.minimum(most, np.ceil(rate)).astype(int)
    owed = 0.0
    for i, s in enumerate(size):
        if s:
            owed += rate[i] * s
            copies[i] = min(high[i], max(low[i], round(owed / s)))
            owed -= copies[i] * s
    # What is still owed in the end goes to the smallest documents that fit it.
    for i in np.argsort(size, kind="stable")[np.count_nonzero(size == 0):]:
        s = size[i]
        if abs(owed) * 2 <= s:
            break
        change = int(np.clip(round(owed / s), -copies[i], most - copies[i]))
        copies[i] += change
        owed -= change * s
    return copies


def whole_copies(docs: DataFrame, key: str, group: str, size: str, rate: str, max_copies: int,
                 name: str = "copies") -> DataFrame:
    """Add how many whole copies of each document the mix takes, 0 to ``max_copies``.

    ``group`` may be null, which is a group of its own. Documents of one rate are
    taken together, so that kinds with a rate of their own keep their shares. Equal
    inputs give equal copies on every run; documents without words get none.
    """
    count = F.count(F.lit(1)).alias("_rows")
    blocks = docs.groupBy(F.col(group).alias("_group")).agg(count)
    joined = docs.join(blocks, F.col(group).eqNullSafe(F.col("_group")))
    block = F.pmod(F.xxhash64(key, size), F.ceil(F.col("_rows") / ROWS_PER_BLOCK))
    blocked = joined.withColumn("_block", block).drop("_group", "_rows")
    schema = docs.select("*", F.lit(0).cast("long").alias(name)).schema

    def take(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values([rate, size, key], ascending=[True, False, True], kind="stable", ignore_index=True)
        rows[name] = _copies(rows[size].to_numpy(), rows[rate].to_numpy(float), max_copies)
        return rows.drop(columns="_block")

    return blocked.groupBy(group, "_block").applyInPandas(take, schema)
