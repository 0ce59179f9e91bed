"""Language identification by sparse logistic regression on character n-grams.

A text becomes the TF-IDF vector of its hashed one- to three-character n-grams.
Document frequencies come from all training texts. The weights come from a
bounded sample of labelled texts, by follow-the-regularised-leader with an
elastic-net penalty, which leaves most of them at zero; a part of the sample
that is not trained on sets the temperature of the probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trellis.llm.textops import text_slices, with_text_facts

BUCKETS = 1 << 15
EXAMPLES_PER_LANGUAGE = 1_500
UNDETERMINED = "und"

_LETTER = regex.compile(r"\p{L}")
_FACTORS = [np.uint32(x) for x in (0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D)]


def ngram_counts(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Hash buckets of the text's n-grams, and how often each occurs."""
    points = np.frombuffer(text.lower().encode("utf-32-le", "replace"), np.uint32)
    keys, h = [], np.zeros(len(points), np.uint32)
    for n, factor in enumerate(_FACTORS, 1):
        if len(points) < n:
            break
        h = (h[:len(points) - n + 1] ^ points[n - 1:]) * factor
        h ^= h >> np.uint32(15)
        keys.append((h * np.uint32(0x27D4EB2F)) >> np.uint32(17))
    counts = np.bincount(np.concatenate(keys), minlength=BUCKETS) if keys else np.zeros(BUCKETS, np.int64)
    at = np.flatnonzero(counts)
    return at, counts[at]


def _vector(at: np.ndarray, counts: np.ndarray, idf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    values = (1 + np.log(counts)) * idf[at]
    return at, values / max(np.sqrt((values ** 2).sum()), 1e-12)


@dataclass
class Model:
    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray
    bias: np.ndarray
    temperature: float = 1.0

    def logits(self, at: np.ndarray, values: np.ndarray) -> np.ndarray:
        return values @ self.weights[at] + self.bias

    def predict(self, text: str | None) -> tuple[str, float]:
        """The likeliest language and its probability; undetermined without a letter."""
        if not text or not self.languages or not _LETTER.search(text):
            return UNDETERMINED, 0.0
        p = _softmax(self.logits(*_vector(*ngram_counts(text), self.idf)) / self.temperature)
        return self.languages[int(p.argmax())], float(p.max())


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max())
    return e / e.sum()


def train(vectors: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, classes: int, epochs: int = 3,
          alpha: float = 1.0, beta: float = 1.0, l1: float = 0.05, l2: float = 0.1) -> tuple[np.ndarray, np.ndarray]:
    """Follow the regularised leader over the examples; returns weights and biases."""
    z, n = np.zeros((BUCKETS + 1, classes)), np.zeros((BUCKETS + 1, classes))

    def weights(rows: np.ndarray) -> np.ndarray:
        held = np.sign(z[rows]) * np.maximum(np.abs(z[rows]) - l1, 0)
        return -held / ((beta + np.sqrt(n[rows])) / alpha + l2)

    order = np.random.default_rng(5)
    for _ in range(epochs):
        for i in order.permutation(len(vectors)):
            at, values = np.append(vectors[i][0], BUCKETS), np.append(vectors[i][1], 1.0)
            w = weights(at)
            error = _softmax(values @ w)
            error[labels[i]] -= 1
            gradient = np.outer(values, error)
            rate = (np.sqrt(n[at] + gradient ** 2) - np.sqrt(n[at])) / alpha
            z[at] += gradient - rate * w
            n[at] += gradient ** 2
    final = weights(np.arange(BUCKETS + 1))
    return final[:-1], final[-1]


def document_frequencies(texts: DataFrame) -> tuple[np.ndarray, int]:
    """In how many of all ``text`` values each n-gram bucket occurs, and how many there are."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(BUCKETS + 1, np.int64)
        for piece in text_slices(batches):
            for text in piece.column("text").to_pylist():
                found[ngram_counts(text)[0]] += 1
                found[BUCKETS] += 1
        at = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(at, pa.int64()), pa.array(found[at], pa.int64())], ["bucket", "n"])

    rows = texts.mapInArrow(run, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toPandas()
    out = np.zeros(BUCKETS + 1, np.int64)
    out[rows["bucket"]] = rows["n"]
    return out[:BUCKETS], int(out[BUCKETS])


def _packed_counts(texts: pa.Array) -> pa.Array:
    """Each text's n-gram buckets and then their counts, as bytes."""
    return pa.array([np.concatenate(ngram_counts(t)).astype("<i4").tobytes() for t in texts.to_pylist()], pa.binary())


def learn(docs: DataFrame, usable: Column, key: str = "doc_id", text: str = "text", label: str = "lang",
          per_language: int = EXAMPLES_PER_LANGUAGE) -> Model:
    """Learn a model from the rows of ``docs`` where ``usable`` holds and text and label are not null.

    Document frequencies cover all of them; weights are fitted to about
    ``per_language`` texts of each language, chosen by a hash of the key. Only
    n-gram counts of those reach the driver, so long texts take no more room than
    others, and rows that repeat one key at most double their number.
    """
    rows = docs.where(usable & F.col(text).isNotNull() & F.col(label).isNotNull()).select(
        F.col(key).alias("id"), F.col(text).alias("text"), F.col(label).alias("label"))
    counts = {r["label"]: r["count"] for r in rows.groupBy("label").count().collect()}
    languages = sorted(counts)
    if not languages:
        return Model([], np.ones(BUCKETS), np.zeros((BUCKETS, 0)), np.zeros(0))
    df, total = document_frequencies(rows.select("text"))
    idf = np.log((1 + total) / (1 + df)) + 1
    share = F.create_map(*[F.lit(x) for k in languages for x in (k, min(1.0, per_language / counts[k]))])
    hashed = F.pmod(F.xxhash64("id", F.lit("sample")), F.lit(1 << 30)) / F.lit(1 << 30)
    chosen = with_text_facts(rows.where(hashed < share[F.col("label")]), ["id", "label"], "ngrams", T.BinaryType(),
                             _packed_counts)
    sample = chosen.orderBy("id", "label", "ngrams").limit(2 * per_language * len(languages)).toPandas()
    vectors = [_vector(*np.frombuffer(x, "<i4").reshape(2, -1), idf) for x in sample["ngrams"]]
    labels = np.array([languages.index(x) for x in sample["label"]], int)
    held = np.arange(len(sample)) % 5 == 4
    fit = np.flatnonzero(~held)
    weights, bias = train([vectors[i] for i in fit], labels[fit], len(languages))
    model = Model(languages, idf, weights, bias)
    logits = [(model.logits(*vectors[i]), labels[i]) for i in np.flatnonzero(held)]

    def loss(t: float) -> float:
        return -sum(np.log(max(_softmax(x / t)[k], 1e-12)) for x, k in logits)

    model.temperature = min(np.geomspace(0.05, 5, 40), key=loss) if logits else 1.0
    return model


def predict(docs: DataFrame, model: Model, keep: list[str], name: str = "language", text: str = "text") -> DataFrame:
    """The ``keep`` columns and a struct ``(lang, score)`` for each whole text."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kind = T.StructType([T.StructField("lang", T.StringType()), T.StructField("score", T.DoubleType())])

    def compute(texts: pa.Array) -> pa.Array:
        found = [shared.value.predict(t) for t in texts.to_pylist()]
        return pa.StructArray.from_arrays([pa.array([f[0] for f in found], pa.string()),
                                           pa.array([f[1] for f in found], pa.float64())], ["lang", "score"])

    return with_text_facts(docs, keep, name, kind, compute, text)
