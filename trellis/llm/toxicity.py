"""Toxicity scores from two class-conditional Kneser-Ney word models.

All labelled training texts give one table of word counts per class and one
table, shared by both, of the contexts each word appears in. A class's
probability of a word is its discounted count plus a backoff to the share of
contexts that the word has. Both classes back off with the same weight, and a
word that has appeared in few contexts is left to the backoff altogether, so
rare words and words of copied texts speak for neither class.

A text is scored by the mean difference of its log-likelihoods per word, over
the whole text and over its most toxic passage of eight words, since a few
insults in a long text are toxic too. Texts held back from the counts choose how
many contexts a word needs and turn both means into a probability.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trellis.llm.decontaminate import SEPARATORS
from trellis.llm.textops import Words, text_slices, with_text_facts

# Taken off every count of the smaller class; the larger one gives up the same share of its words.
DISCOUNT = 1.0
PASSAGE = 8
CONTEXTS = (4, 10, 20, 40)
PART = 1 << 16
CALIBRATION_TEXTS = 20_000

_U = np.uint64


def table_bits(texts: DataFrame) -> int:
    """Bits of the bucket number: a text's vocabulary grows about as the square root of its length."""
    length = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    return max(20, math.ceil(math.log2(64 * math.sqrt(length + 1))))


def gather_counts(texts: DataFrame, bits: int) -> np.ndarray:
    """Three tables of 2**bits hash buckets over all ``(text, toxic)`` rows.

    The first two count the words of ordinary and toxic texts. The third keeps 64
    bits per word that mark hashes of the words before it, from which the number
    of distinct ones is estimated. Tasks send their tables in parts, and parts
    are merged in parallel.
    """
    size = 1 << bits
    part = min(PART, size)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = np.zeros((3, size), np.uint64)
        for piece in text_slices(batches):
            words = Words(piece.column("text"), SEPARATORS, lower=True)
            hashes, marks = words.hashes, piece.column("toxic").to_numpy(zero_copy_only=False)
            toxic = np.repeat(marks == 1, np.diff(words.first))
            at = (hashes % _U(size)).astype(np.int64)
            for k, mask in enumerate((~toxic, toxic)):
                tables[k] += np.bincount(at[mask], minlength=size).astype(np.uint64)
            follows = np.ones(len(at), bool)
            follows[words.first[:-1][np.diff(words.first) > 0]] = False
            after = np.flatnonzero(follows)
            np.bitwise_or.at(tables[2], at[after], _U(1) << (hashes[after - 1] >> _U(58)))
        for k in range(3):
            for first in range(0, size, part):
                data = tables[k, first:first + part]
                if data.any():
                    yield pa.RecordBatch.from_arrays([pa.array([k]), pa.array([first]),
                                                      pa.array([data.astype("<u8").tobytes()])], ["k", "first", "data"])

    def merge(rows: pd.DataFrame) -> pd.DataFrame:
        join = np.add if rows["k"].iloc[0] < 2 else np.bitwise_or
        total = np.zeros(part, np.uint64)
        for data in rows["data"]:
            join(total, np.frombuffer(data, "<u8"), out=total)
        return rows.iloc[:1].assign(data=[total.tobytes()])

    schema = "k long, first long, data binary"
    parts = texts.select("text", "toxic").mapInArrow(run, schema).groupBy("k", "first").applyInPandas(merge, schema)
    out = np.zeros((3, size), np.uint64)
    for row in parts.toLocalIterator():  # 2**bits numbers per table
        out[row["k"], row["first"]:row["first"] + part] = np.frombuffer(row["data"], "<u8")
    return out


def log_ratios(counts: np.ndarray, least_contexts: int) -> np.ndarray:
    """Log of toxic over ordinary probability for each bucket of words."""
    # Distinct preceding words, estimated from the number of set bits out of 64.
    contexts = -64 * np.log(1 - np.minimum(np.bitwise_count(counts[2]), 63.5) / 64)
    shared = (contexts + 0.1) / (contexts + 0.1).sum()
    totals = np.maximum(counts[:2].sum(axis=1).astype(float), 1)
    discount = DISCOUNT * totals / totals.min()
    single = np.where(contexts >= least_contexts, counts[:2], 0).astype(float)
    both = counts[:2].sum(axis=0).astype(float)
    spare = np.minimum(both, discount.sum()).sum() / max(both.sum(), 1) + 1e-6
    p = np.maximum(single - discount[:, None], 0) / totals[:, None] + spare * shared
    return np.log(p[1] / p[0]).astype(np.float32)


def mean_ratios(texts: pa.Array, ratios: list[np.ndarray]) -> np.ndarray:
    """For each text and table, the mean log ratio of the text and of its highest passage."""
    words = Words(texts, SEPARATORS, lower=True)
    out = np.zeros((len(texts), 2 * len(ratios)))
    a, b = words.first[:-1], words.first[1:]
    hashes = words.hashes
    for k, table in enumerate(ratios):
        sums = np.concatenate([[0], np.cumsum(table[(hashes % _U(len(table))).astype(np.int64)], dtype=float)])
        out[:, 2 * k] = (sums[b] - sums[a]) / np.maximum(b - a, 1)
        out[:, 2 * k + 1] = (sums[b] - sums[a]) / PASSAGE
        passages = (sums[PASSAGE:] - sums[:-PASSAGE]) / PASSAGE
        for i in np.flatnonzero(b - a > PASSAGE):
            out[i, 2 * k + 1] = passages[a[i]:b[i] - PASSAGE + 1].max()
    return out


@dataclass
class Model:
    ratios: np.ndarray
    curve: np.ndarray
    """Weights of both means and the intercept of the logistic curve."""

    def score(self, texts: pa.Array) -> np.ndarray:
        return _logistic(mean_ratios(texts, [self.ratios]) @ self.curve[:2] + self.curve[2])


def _logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -50, 50)))


def fit_curve(means: np.ndarray, toxic: np.ndarray, penalty: float = 1e-3) -> np.ndarray:
    """Logistic regression of the labels on both means, by Newton steps."""
    x, w = np.column_stack([means, np.ones(len(means))]), np.zeros(3)
    for _ in range(50):
        p = _logistic(x @ w)
        hessian = (x * (p * (1 - p))[:, None]).T @ x + penalty * np.eye(3)
        move = np.linalg.solve(hessian, x.T @ (p - toxic) + penalty * w)
        w = w - move * min(1.0, 5 / max(np.abs(move).max(), 1e-9))
        if np.abs(move).max() < 1e-6:
            break
    return w


def learn(texts: DataFrame, bits: int | None = None, most: int = CALIBRATION_TEXTS) -> Model:
    """Learn from ``(id, text, toxic)`` rows, toxic 0 or 1.

    Four fifths of the texts give the counts, in tables that grow with the texts
    unless ``bits`` is given. Of the rest, about ``most`` at most
    set the logistic curve. Without any of those, every score is below one half.
    """
    fifth = F.pmod(F.xxhash64("id", F.lit("curve")), F.lit(5))
    counts = gather_counts(texts.where(fifth != 0), bits or table_bits(texts))
    tables = [log_ratios(counts, n) for n in CONTEXTS]
    held = texts.where(fifth == 0)
    share = min(1.0, most / max(held.count(), 1))
    held = held.where(F.pmod(F.xxhash64("id", F.lit("sample")), F.lit(1 << 30)) <= share * (1 << 30))
    shared = texts.sparkSession.sparkContext.broadcast(tables)
    rows = with_text_facts(held, ["id", "toxic"], "means", T.ArrayType(T.DoubleType()), lambda batch: pa.array(
        mean_ratios(batch, shared.value).tolist(), pa.list_(pa.float64()))).toPandas().sort_values("id")
    if not len(rows):
        return Model(tables[0], np.array([0.0, 1.0, -50.0]))
    means, toxic = np.array(rows["means"].tolist()), rows["toxic"].to_numpy(float)

    def fitted(k: int) -> tuple[float, int, np.ndarray]:
        own = means[:, 2 * k:2 * k + 2]
        curve = fit_curve(own, toxic)
        p = np.clip(_logistic(own @ curve[:2] + curve[2]), 1e-9, 1 - 1e-9)
        return -np.where(toxic == 1, np.log(p), np.log(1 - p)).mean(), k, curve

    _, best, curve = min((fitted(k) for k in range(len(tables))), key=lambda f: f[:2])
    return Model(tables[best], curve)


def score(docs: DataFrame, model: Model, keep: list[str], name: str = "score", text: str = "text") -> DataFrame:
    """The ``keep`` columns and the probability that each whole text is toxic; null counts as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return with_text_facts(docs, keep, name, T.DoubleType(),
                           lambda texts: pa.array(shared.value.score(texts), pa.float64()), text)
