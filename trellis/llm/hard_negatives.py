"""Hard negatives: rows of another label that score almost as high as a positive.

Rows are kept in blocks, one column per dimension. To search a block for an
anchor, its dimensions are read in falling order of the anchor's own components.
After every few of them, each row's score so far plus the least and the most that
the remaining columns can add bounds its whole score, and rows that can no longer
be among the answers leave the bitmap. What is left at the last dimension has its
exact score.

The anchors are a stated set of queries, also kept in blocks, and each meets every
block of rows. Positives (same label) and negatives (other labels) are searched
one after the other, so each pair of anchor and row is looked at once. A block
answers with a few rows per anchor, whatever its size or the labels' sizes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trellis.llm.vectors import dimensions, matrix, scaled, usable
from trellis.session import join_path
from trellis.sources.sinks import stage_table

BLOCK_ROWS = 8192
BLOCK_ANCHORS = 2048

# Dimensions read between two looks at the bounds.
STEP = 8

_LONG = np.iinfo(np.int64)


class Block:
    """Rows as columns of numbers, with each column's least and greatest value."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, columns: np.ndarray):
        self.ids, self.labels, self.columns = ids, labels, columns
        self.least, self.most = columns.min(axis=1), columns.max(axis=1)

    def search(self, anchor: np.ndarray, rows: np.ndarray,
               possible: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Those of ``rows`` that stay possible to the end, and their exact scores.

        ``possible(low, high)`` says which rows may still be answers, given that
        each row's score lies between its two bounds.
        """
        order = np.argsort(-np.abs(anchor), kind="stable")
        ends = np.stack([anchor * self.least, anchor * self.most])
        left_low = np.append(np.cumsum(ends.min(axis=0)[order][::-1])[::-1], 0)
        left_high = np.append(np.cumsum(ends.max(axis=0)[order][::-1])[::-1], 0)
        score = np.zeros(len(rows), self.columns.dtype)
        for at in range(0, len(order), STEP):
            read = order[at:at + STEP]
            part = self.columns[read] if len(rows) == self.columns.shape[1] else self.columns[read[:, None], rows]
            score += anchor[read] @ part
            at = min(at + STEP, len(order))
            stays = possible(score + left_low[at], score + left_high[at])
            if not stays.all():
                rows, score = rows[stays], score[stays]
            if not len(rows):
                break
        return rows, score.astype(np.int64)


def _best(ids: np.ndarray, scores: np.ndarray, count: int) -> np.ndarray:
    """Places of the ``count`` highest scores, ties by smaller id."""
    if len(ids) > 4 * count:
        bar = np.partition(scores, len(scores) - count)[-count]
        close = np.flatnonzero(scores >= bar)
        return close[np.lexsort((ids[close], -scores[close]))[:count]]
    return np.lexsort((ids, -scores))[:count]


def _kth(values: np.ndarray, count: int) -> float:
    """The ``count``-th highest value; with fewer, none is too low."""
    return np.partition(values, len(values) - count)[-count] if len(values) >= count else -np.inf


def nearest_of_label(block: Block, anchor: np.ndarray, anchor_id: int, label: int, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` best rows of the anchor's label, without the anchor itself: ids and scores."""
    rows = np.flatnonzero((block.labels == label) & (block.ids != anchor_id))
    rows, scores = block.search(anchor, rows, lambda low, high: high >= _kth(low, count))
    best = _best(block.ids[rows], scores, count)
    return block.ids[rows[best]], scores[best]


def window_of(positive_score: int, least_percent: int, most_percent: int) -> tuple[int, int]:
    """The least and greatest score a negative may have beside a positive's score."""
    return -(-least_percent * positive_score // 100), most_percent * positive_score // 100


def best_in_windows(block: Block, anchor: np.ndarray, label: int, windows: list[tuple[int, int]],
                    count: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each score window, the ``count`` best rows of other labels inside it: ids and scores."""
    def possible(low: np.ndarray, high: np.ndarray) -> np.ndarray:
        stays = np.zeros(len(low), bool)
        for least, most in windows:
            # Rows that are in the window for certain set the bar for all others.
            bar = max(least, _kth(low[(low >= least) & (high <= most)], count))
            stays |= (high >= bar) & (low <= most)
        return stays

    rows, scores = block.search(anchor, np.flatnonzero(block.labels != label), possible)
    ids, found = block.ids[rows], []
    for least, most in windows:
        inside = np.flatnonzero((scores >= least) & (scores <= most))
        best = inside[_best(ids[inside], scores[inside], count)]
        found.append((ids[best], scores[best]))
    return found


def _in_blocks(rows: DataFrame, name: str, size: int, count: int) -> DataFrame:
    """``rows(id, label, x, ...)`` as blocks of about ``size`` rows, numbered by ``name``."""
    number = F.pmod(F.xxhash64("id"), F.lit(max(1, -(-count // size))))
    others = [c for c in rows.columns if c not in ("id", "label", "x")]
    packed = F.collect_list(F.struct("id", "label", "x", *others))
    return rows.groupBy(number.alias(name)).agg(packed.alias(f"{name}_rows"))


def _numbers(x: np.ndarray) -> np.ndarray:
    """As floating point where all sums of products are exact in it, which is faster."""
    most = float(np.abs(x).max(initial=0))
    return x.astype(np.float64) if most * most * max(x.shape[-1], 1) < 1 << 52 else x


def _search_all(blocks: DataFrame, anchors: DataFrame, width: int, schema: str,
                search: Callable[[Block, np.ndarray, dict], Iterator[tuple]]) -> DataFrame:
    """Run ``search`` for every anchor against every block of rows.

    Either side's blocks are sent once to each block of the other; one pair of
    blocks is one unit of work.
    """
    n_blocks, n_anchors = blocks.count(), anchors.count()
    numbered = lambda n: F.explode(F.sequence(F.lit(0), F.lit(max(n, 1) - 1)).cast("array<long>"))
    place = lambda name: (F.dense_rank().over(Window.orderBy(name)) - 1).cast("long")
    # One row per block goes through these windows, without the blocks themselves.
    row_places = blocks.select("rows").withColumn("r", place("rows"))
    anchor_places = anchors.select("anchors").withColumn("a", place("anchors"))
    left = blocks.join(row_places, "rows").withColumn("a", numbered(n_anchors))
    right = anchors.join(anchor_places, "anchors").withColumn("r", numbered(n_blocks))
    names = [c.split()[0] for c in schema.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                rows, asked = [batch.column(k)[i].values for k in range(2)]
                values = matrix(rows.field("x"), width)
                values = _numbers(values)
                block = Block(rows.field("id").to_numpy(), rows.field("label").to_numpy(), np.ascontiguousarray(values.T))
                queries = _numbers(matrix(asked.field("x"), width))
                if queries.dtype != values.dtype:
                    queries, block = queries.astype(np.int64), Block(block.ids, block.labels, block.columns.astype(np.int64))
                found = [row for query, facts in zip(queries, asked.to_pylist(), strict=True)
                         for row in search(block, query, facts)]
                if found:
                    yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*found, strict=True)], names)

    pairs = left.join(right, ["a", "r"]).select("rows_rows", "anchors_rows")
    return pairs.mapInArrow(run, schema)


def _first(rows: DataFrame, keys: list[str], score: str, tie: str, name: str, count: int) -> DataFrame:
    order = Window.partitionBy(*keys).orderBy(F.col(score).desc(), tie)
    return rows.withColumn(name, F.row_number().over(order)).where(F.col(name) <= count)


def mine(vectors: DataFrame, is_anchor: Column, folder: str, key: str = "vec_id", vector: str = "embedding",
         label: str | Column = "label", factor: int = 256, positives: int = 5, negatives: int = 5,
         least_percent: int = 80, most_percent: int = 100) -> DataFrame:
    """``(anchor_id, positive_id, rank, negative_id, positive_score, negative_score)``.

    A score is the inner product of two vectors whose components are scaled by
    ``factor`` and rounded down. Each anchor is paired with its ``positives`` best
    rows of the same label, and for each of those come the ``negatives`` best rows of
    another label that score ``least_percent`` to ``most_percent`` of the positive's
    score. Higher scores come first, ties by smaller key. A positive with a score
    below 0 has no such rows.

    Rows without key or label, and vectors that are null or hold null, NaN or
    infinity, take no part; shorter vectors count as filled up with zeros. Steps are
    stored under the new ``folder``.
    """
    group = F.col(label) if isinstance(label, str) else label
    rows = (vectors.where(usable(vector) & F.col(key).isNotNull() & group.isNotNull())
            .select(F.col(key).cast("long").alias("id"), group.cast("long").alias("label"), scaled(vector, factor).alias("x"),
                    F.coalesce(is_anchor, F.lit(False)).alias("asks")))
    rows = stage_table(rows, join_path(folder, "rows"))
    width, count = dimensions(rows, "x"), rows.count()
    blocks = stage_table(_in_blocks(rows.drop("asks"), "rows", BLOCK_ROWS, count), join_path(folder, "blocks"))
    asking = rows.where("asks").drop("asks")
    n_asking = asking.count()
    anchors = stage_table(_in_blocks(asking, "anchors", BLOCK_ANCHORS, n_asking), join_path(folder, "anchors"))

    def same(block: Block, query: np.ndarray, facts: dict) -> Iterator[tuple]:
        ids, scores = nearest_of_label(block, query, facts["id"], facts["label"], positives)
        return ((facts["id"], i, s) for i, s in zip(ids.tolist(), scores.tolist(), strict=True))

    near = _search_all(blocks, anchors, width, "anchor_id long, positive_id long, positive_score long", same)
    near = stage_table(_first(near, ["anchor_id"], "positive_score", "positive_id", "place", positives),
                       join_path(folder, "positives"))

    scores = near.groupBy(F.col("anchor_id").alias("id")).agg(
        F.array_sort(F.collect_set("positive_score")).alias("scores"))  # at most one for each positive
    asking = stage_table(_in_blocks(asking.join(scores, "id"), "anchors", BLOCK_ANCHORS, n_asking), join_path(folder, "asking"))

    def other(block: Block, query: np.ndarray, facts: dict) -> Iterator[tuple]:
        windows = [window_of(s, least_percent, most_percent) for s in facts["scores"]]
        found = best_in_windows(block, query, facts["label"], windows, negatives)
        return ((facts["id"], s, i, n) for s, (ids, scores) in zip(facts["scores"], found, strict=True)
                for i, n in zip(ids.tolist(), scores.tolist(), strict=True))

    far = _search_all(blocks, asking, width,
                      "anchor_id long, positive_score long, negative_id long, negative_score long", other)
    far = _first(far, ["anchor_id", "positive_score"], "negative_score", "negative_id", "rank", negatives)
    return near.join(far, ["anchor_id", "positive_score"]).select(
        "anchor_id", "positive_id", F.col("rank").cast("int").alias("rank"), "negative_id", "positive_score", "negative_score")
