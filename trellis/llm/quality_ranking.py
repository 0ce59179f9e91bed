"""Quality scores learned from preference pairs (Bradley-Terry).

Each pair sets a good example against a bad one. The chance that the good one wins
is the logistic function of the difference between their scores, and a score is a
weighted sum over steps of simple measures of the text: how it is spelled, how often
it repeats itself, how long its words and lines are. Learning maximises the chance
of all pairs. Scores have no zero of their own, so the line between good and bad is
a quantile of the examples' scores: the share of bad ones among them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trellis.llm.textops import Words, mix, with_text_facts
from trellis.session import join_path, run_folder
from trellis.sources.sinks import stage_table

# Where there are fewer examples, each is in up to ten pairs to make about so many.
PAIRS = 40_000
# About how many examples are sorted together to number them.
BUCKET = 50_000
# Into how many parts the sums over all pairs are cut while Spark adds them up.
SUM_PARTS = 8

# Each measure is cut into steps at up to so many quantiles of the examples.
CUTS = 8
PENALTY = 1.0

# Bytes are counted by class: each ASCII mark is its own, letters and digits share one each.
_MARKS = [b for b in range(33, 127) if not chr(b).isalnum()]
_CLASSES = ["space", "line_end", "upper", "lower", "digit", "beyond_ascii", *map(chr, _MARKS)]
MEASURES = [*_CLASSES, "words", "word_length", "different_words", "repeated_pairs", "different_lines", "words_per_line"]


def _class_of_byte() -> np.ndarray:
    out = np.zeros(256, np.int64)
    out[10] = 1
    out[65:91], out[97:123], out[48:58], out[128:] = 2, 3, 4, 5
    out[_MARKS] = np.arange(6, 6 + len(_MARKS))
    return out


_CLASS_OF_BYTE = _class_of_byte()


def _different(hashes: np.ndarray, text: np.ndarray, n: int) -> np.ndarray:
    """How many different hashes each text has."""
    keys = mix(hashes + text.astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93))
    return np.bincount(text[np.unique(keys, return_index=True)[1]], minlength=n)


def measure(texts: pa.Array) -> np.ndarray:
    """One row of ``MEASURES`` per text; all zeros for null and empty texts."""
    n, words = len(texts), Words(texts)
    lines = Words(texts, separators=b"\n")
    sizes = np.diff(words.offsets)
    spelled = np.bincount(_CLASS_OF_BYTE[words.data] + len(_CLASSES) * np.repeat(np.arange(n), sizes),
                          minlength=n * len(_CLASSES)).reshape(n, -1)
    n_words, n_lines = np.diff(words.first), np.diff(lines.first)
    text, hashes = np.repeat(np.arange(n), n_words), words.hashes
    pairs = hashes[:-1] * np.uint64(31) + hashes[1:]
    inside = text[:-1] == text[1:]
    per = lambda a, b: a / np.maximum(b, 1)
    letters = np.bincount(text, words.ends - words.starts, minlength=n)
    return np.column_stack([
        per(spelled, sizes[:, None]), np.log1p(n_words), per(letters, n_words), per(_different(hashes, text, n), n_words),
        per(n_words - 1 - _different(pairs[inside], text[:-1][inside], n), n_words) * (n_words > 0),
        per(_different(lines.hashes, np.repeat(np.arange(n), n_lines), n), n_lines), per(n_words, n_lines)])


def text_measures(docs: DataFrame, keep: list[str], text: str = "text") -> DataFrame:
    """The ``keep`` columns and ``measures``, an array over each whole text."""
    def compute(texts: pa.Array) -> pa.Array:
        values = measure(texts).astype(np.float32)
        return pa.ListArray.from_arrays(np.arange(len(values) + 1, dtype=np.int32) * len(MEASURES), values.ravel())

    return with_text_facts(docs, keep, "measures", T.ArrayType(T.FloatType()), compute, text)


@dataclass(frozen=True)
class Ranking:
    """For each measure its cuts and what passing each of them adds to a score; ``line`` parts good from bad."""

    cuts: list[np.ndarray]
    weights: list[np.ndarray]
    line: float


def _points(model: Ranking) -> Column:
    """A row's score less the line, from its ``measures``."""
    total = F.lit(-model.line)
    for k, (cuts, weights) in enumerate(zip(model.cuts, model.weights, strict=True)):
        passed = [F.when(F.get("measures", F.lit(k)) > c, w).otherwise(0.0)
                  for c, w in zip(cuts.tolist(), weights.tolist(), strict=True)]
        total += sum(passed, F.lit(0.0))
    return total


def _find_cuts(measured: DataFrame, good: str) -> list[np.ndarray]:
    """Quantiles of each measure over all examples of each class."""
    # The classes count alike, so that cuts fall where they differ, however rare one is.
    levels = np.linspace(0, 1, CUTS // 2 + 2)[1:-1].tolist()
    each = [F.percentile_approx(F.get("measures", F.lit(k)), levels).alias(str(k)) for k in range(len(MEASURES))]
    classes = measured.groupBy(good).agg(*each).collect()
    return [np.unique(np.concatenate([np.array(c[str(k)], float) for c in classes])) for k in range(len(MEASURES))]


def _passed(measured: DataFrame, cuts: list[np.ndarray], good: str, key: str) -> DataFrame:
    """``(good, place, passed)``: how many cuts of each measure an example passes, a byte each."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column("measures").flatten().to_numpy().reshape(-1, len(cuts))
            passed = np.column_stack([np.searchsorted(c, v, "left") for c, v in zip(cuts, values.T, strict=True)]).astype(np.uint8)
            yield pa.RecordBatch.from_arrays([batch.column("good"), batch.column("place"), pa.array([r.tobytes() for r in passed], pa.binary())],
                                             ["good", "place", "passed"])

    rows = measured.select(F.col(good).alias("good"), F.xxhash64(key).alias("place"), "measures")
    return rows.mapInArrow(run, "good boolean, place long, passed binary")


def _numbered(examples: DataFrame, count: int) -> DataFrame:
    """``(number, passed)``: the examples in a random but repeatable order, numbered from 0."""
    rows = examples.withColumn("bucket", F.pmod("place", F.lit(count // BUCKET + 1)))
    sizes = rows.groupBy("bucket").count()
    starts = sizes.select("bucket", (F.sum("count").over(Window.orderBy("bucket")) - F.col("count")).alias("start"))
    inside = F.row_number().over(Window.partitionBy("bucket").orderBy("place", "passed")) - 1
    return rows.withColumn("inside", inside).join(starts, "bucket").select((F.col("start") + F.col("inside")).alias("number"), "passed")


def make_pairs(examples: DataFrame, n_good: int, n_bad: int) -> DataFrame:
    """``(won, lost)``: every good and every bad example in at least one pair; few examples meet several others."""
    good, bad = _numbered(examples.where("good"), n_good), _numbered(examples.where("not good"), n_bad)
    many, few, names = (good, bad, ("won", "lost")) if n_good >= n_bad else (bad, good, ("lost", "won"))
    meetings = min(10, -(-PAIRS // max(n_good, n_bad)))
    partners = F.transform(F.sequence(F.lit(0), F.lit(meetings - 1)), lambda m: F.pmod(F.col("number") + m, F.lit(min(n_good, n_bad))))
    many = many.select(F.col("passed").alias(names[0]), F.explode(partners).alias("number"))
    return many.join(few.withColumnRenamed("passed", names[1]), "number").select("won", "lost")


def _slopes(pairs: DataFrame, measure_of: np.ndarray, step_of: np.ndarray, w: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Gradient and curvature of the log chance of all pairs, added up in tasks and then by Spark."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(w) + 1, len(w)))
        for batch in batches:
            won, lost = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint8).reshape(batch.num_rows, -1)[:, measure_of] > step_of
                         for c in ("won", "lost"))
            x = won.astype(float) - lost
            p = 1 / (1 + np.exp(np.clip(x @ w, -30, 30)))
            total[0] += x.T @ p
            total[1:] += (x * (p * (1 - p))[:, None]).T @ x
        parts = np.array_split(total.ravel(), SUM_PARTS)
        yield pa.RecordBatch.from_arrays([pa.array(range(SUM_PARTS), pa.int64()), pa.array([x.tobytes() for x in parts])], ["part", "data"])

    def add(rows: pd.DataFrame) -> pd.DataFrame:
        return rows.iloc[:1].assign(data=[sum(np.frombuffer(x) for x in rows["data"]).tobytes()])

    schema = "part long, data binary"
    sums = pairs.mapInArrow(run, schema).groupBy("part").applyInPandas(add, schema).collect()
    total = np.concatenate([np.frombuffer(r["data"]) for r in sorted(sums, key=lambda r: r["part"])]).reshape(-1, len(w))
    return total[0], total[1:]


def fit(pairs: DataFrame, cuts: list[np.ndarray]) -> list[np.ndarray]:
    """For each measure what passing its cuts adds to a score, by Newton's method with a quadratic penalty."""
    sizes = [len(c) for c in cuts]
    measure_of = np.repeat(np.arange(len(cuts)), sizes)
    step_of = np.concatenate([np.arange(n) for n in sizes])
    w = np.zeros(len(step_of))
    for _ in range(25):
        gradient, curvature = _slopes(pairs, measure_of, step_of, w)
        step = np.linalg.solve(curvature + PENALTY * np.eye(len(w)), gradient - PENALTY * w)
        w += step
        if np.abs(step).max(initial=0) < 1e-3:  # the error left is about the square of that
            break
    return np.split(w, np.cumsum(sizes)[:-1])


def _find_line(measured: DataFrame, free: Ranking, n_bad: int, count: int) -> float:
    """The score that as many examples stay below as there are bad ones."""
    points = measured.select(_points(free).alias("points"))
    below = points.agg(F.percentile_approx("points", (n_bad - 0.5) / count, 100_000)).first()[0]
    at_most, following = points.agg(F.count_if(F.col("points") <= below), F.min(F.when(F.col("points") > below, F.col("points")))).first()
    return below if at_most > n_bad or following is None else (below + following) / 2


def learn(measured: DataFrame, good: str = "good", key: str = "doc_id") -> Ranking:
    """Learn from all rows ``(key, measures, good)``, where ``good`` is true or false.

    Cuts, pairs and the line between good and bad come from every row. Without one
    of the classes all texts are the other kind.
    """
    measured = measured.where(F.col(good).isNotNull())
    counts = {r[good]: r["count"] for r in measured.groupBy(good).count().collect()}
    n_good, n_bad = counts.get(True, 0), counts.get(False, 0)
    if not n_good or not n_bad:
        none = [np.empty(0)] * len(MEASURES)
        return Ranking(none, none, 1.0 if n_bad else -1.0)
    cuts = _find_cuts(measured, good)
    folder = run_folder(measured.sparkSession, "quality-pairs")
    examples = stage_table(_passed(measured, cuts, good, key), join_path(folder, "examples"))
    weights = fit(stage_table(make_pairs(examples, n_good, n_bad), join_path(folder, "pairs")), cuts)
    return Ranking(cuts, weights, _find_line(measured, Ranking(cuts, weights, 0.0), n_bad, n_good + n_bad))


def score(measured: DataFrame, model: Ranking, keep: list[str]) -> DataFrame:
    """The ``keep`` columns and ``score``: the chance that a text beats one on the line between good and bad."""
    return measured.select(*keep, (1 / (1 + F.exp(-_points(model)))).alias("score"))
