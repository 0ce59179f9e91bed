"""Multi-value lists keyed by text: newest-first collection, positions, merges, slices.

A stored list is kept in long form ``(store, list_key, pos, value, confidence)``
with ``pos`` 0 at the head (the newest entry). Pushing a value onto the head
only when the list does not already hold an equal one is expressed as set
operations: first arrivals by aggregate, "already present" by an anti-join,
positions by a skew-safe numbering.

Scale notes. A hot key (a plate seen in a third of all photos) must not be
sorted by one task. ``index_within_key`` numbers rows in two levels: rows are
bucketed by a range of their leading order column, each (key, bucket) is
numbered on its own, and bucket offsets come from a window over the small
per-bucket counts (at most ``MAX_BUCKETS`` per key). No task holds more than
one bucket of one key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trellis.session import ensure_checkpoint_dir

# The range of the leading order column is cut into at most this many
# buckets, so the per-key offset window never sees more rows than this.
MAX_BUCKETS = 1 << 16


def first_arrivals(rows: DataFrame, keys: list[str], values: list[str], order: list[str]) -> DataFrame:
    """One row per distinct (keys, values): the smallest ``order`` tuple it occurs at.

    Nulls in values group together, so a null confidence equals a null confidence.
    """
    first = F.min(F.struct(*[F.col(c) for c in order])).alias("_first")
    return (rows.groupBy(*keys, *values).agg(first)
            .select(*keys, *values, *[F.col(f"_first.{c}").alias(c) for c in order]))


def collect_newest_first(rows: DataFrame, keys: list[str], value: Column, order: list[str],
                         alias: str = "values") -> DataFrame:
    """Per key: the distinct values, latest first arrival at the head.

    ``rows`` must already hold one row per distinct (key, value) with its first
    arrival in ``order`` (see ``first_arrivals``).
    """
    packed = F.struct(F.struct(*[F.col(c) for c in order]).alias("o"), value.alias("v"))
    collected = rows.groupBy(*keys).agg(F.sort_array(F.collect_list(packed), asc=False).alias("_l"))
    return collected.select(*keys, F.transform("_l", lambda x: x["v"]).alias(alias))


def bucket_width_for(rows: DataFrame, column: str, max_buckets: int = MAX_BUCKETS) -> int:
    """A bucket width that cuts the column's whole range into at most ``max_buckets`` ranges."""
    lo, hi = rows.agg(F.min(column), F.max(column)).first()
    if lo is None:
        return 1
    return max(1, -(-(int(hi) - int(lo) + 1) // max_buckets))


def index_within_key(rows: DataFrame, keys: list[str], order: list[str],
                     bucket_width: int | None = None, tiebreak: list[str] = ()) -> DataFrame:
    """Add ``_idx`` (0-based rank by ascending ``order`` within ``keys``) and ``_n`` (key size).

    ``order[0]`` must be an integral column. Rows that tie on ``order`` are
    ranked by ``tiebreak``, so the numbering is the same on every run (and on
    every recomputation of a lost task).
    Without ``bucket_width`` the width comes from the column's range
    (``bucket_width_for``), whatever the spacing of its values.
    """
    if bucket_width is None:
        bucket_width = bucket_width_for(rows, order[0])
    bucket = F.floor(F.col(order[0]) / F.lit(bucket_width)).cast("bigint")
    rows = rows.withColumn("_bucket", bucket)
    counts = rows.groupBy(*keys, "_bucket").agg(F.count(F.lit(1)).alias("_cnt"))
    before = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*keys)
    offsets = counts.select(*keys, "_bucket",
                            F.coalesce(F.sum("_cnt").over(before), F.lit(0)).alias("_offset"),
                            F.sum("_cnt").over(whole).alias("_n"))
    in_bucket = Window.partitionBy(*keys, "_bucket").orderBy(*order, *tiebreak)
    ranked = rows.withColumn("_rn", F.row_number().over(in_bucket) - 1)
    return (ranked.join(offsets, [*keys, "_bucket"])
            .withColumn("_idx", (F.col("_offset") + F.col("_rn")).cast("bigint"))
            .drop("_bucket", "_rn", "_offset"))


def newest_first_positions(first: DataFrame, keys: list[str], order: list[str],
                           bucket_width: int | None = None, tiebreak: list[str] = ()) -> DataFrame:
    """Long form of ``collect_newest_first``: ``pos`` 0 for the latest first arrival."""
    ranked = index_within_key(first, keys, order, bucket_width, tiebreak)
    return ranked.withColumn("pos", (F.col("_n") - 1 - F.col("_idx")).cast("int")).drop("_idx", "_n")


def push_if_absent(stored: DataFrame, pushes: DataFrame, order: list[str],
                   bucket_width: int | None = None, materialize: bool = True) -> DataFrame:
    """Merge pushes into stored lists, each value pushed to the head only when absent.

    ``stored``: (store, list_key, pos, value, confidence). ``pushes``: (store,
    list_key, value, confidence, *order), in any number and order; they are
    applied in ascending ``order``. A value equals another when the text and
    the confidence are equal, null equal to null, counting values pushed
    earlier in the same merge. Stored repeats stay where they are.

    The first-arrival table feeds several branches of the merge, so with
    ``materialize`` it is checkpointed once (to ``spark.checkpoint.dir``)
    rather than recomputed from the pushes by every branch.
    """
    keys = ["store", "list_key"]
    first = first_arrivals(pushes, keys, ["value", "confidence"], order)
    if materialize:
        ensure_checkpoint_dir(first.sparkSession)
        first = first.checkpoint(eager=True)
    present = stored.select(*keys, "value", "confidence").distinct()
    cond = [first[k] == present[k] for k in (*keys, "value")] + [first["confidence"].eqNullSafe(present["confidence"])]
    new = first.join(present, cond, "left_anti")
    if bucket_width is None:
        # The new entries are a subset of the first arrivals, so buckets cut
        # from the (materialised) first arrivals' range also bound theirs,
        # and the anti-join is not run once more just to find a range.
        bucket_width = bucket_width_for(first, order[0])
    placed = newest_first_positions(new, keys, order, bucket_width, tiebreak=["value", "confidence"])
    added = placed.groupBy(*keys).agg(F.count(F.lit(1)).cast("int").alias("_added"))
    shifted = (stored.join(added, keys, "left")
               .select(*keys, (F.col("pos") + F.coalesce("_added", F.lit(0))).cast("int").alias("pos"),
                       "value", "confidence"))
    return shifted.unionByName(placed.select(*keys, "pos", "value", "confidence"))


def renumber(entries: DataFrame, keys: list[str], order: str = "pos",
             bucket_width: int | None = None) -> DataFrame:
    """Renumber ``order`` to 0, 1, 2, ... within each key, keeping the relative order."""
    ranked = index_within_key(entries, keys, [order], bucket_width)
    return ranked.withColumn(order, F.col("_idx").cast("int")).drop("_idx", "_n")


def as_arrays(entries: DataFrame, keys: list[str]) -> DataFrame:
    """Per key: values and confidences in pos order (head first), and the list size."""
    packed = F.sort_array(F.collect_list(F.struct("pos", "value", "confidence")))
    lists = entries.groupBy(*keys).agg(packed.alias("_l"))
    return lists.select(*keys,
                        F.transform("_l", lambda x: x["value"]).alias("values"),
                        F.transform("_l", lambda x: x["confidence"]).alias("confidences"),
                        F.size("_l").alias("size"))


def range_bounds(n: Column, start: Column, end: Column) -> tuple[Column, Column]:
    """Inclusive [lo, hi] for a zero-based range with negative offsets from the tail.

    ``start``/``end`` default to 0 and -1. Out-of-range offsets clamp.
    """
    s = F.coalesce(start, F.lit(0)).cast("bigint")
    e = F.coalesce(end, F.lit(-1)).cast("bigint")
    lo = F.when(s >= 0, s).otherwise(F.greatest(n + s, F.lit(0)))
    hi = F.when(e >= 0, F.least(e, n - 1)).otherwise(n + e)
    return lo, hi


def list_slice(values: Column, start: Column, end: Column) -> Column:
    """The elements lo..hi (inclusive) of ``values``; empty when lo > hi, null for a null list."""
    n = F.size(values)
    lo, hi = range_bounds(n, start, end)
    length = F.greatest(hi - lo + 1, F.lit(0))
    return F.when(values.isNotNull(), F.slice(values, (F.least(lo, n) + 1).cast("int"), length.cast("int")))
