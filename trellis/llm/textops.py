"""Shared helpers for operators that read whole texts inside tasks.

Texts reach Python as Arrow batches. ``text_slices`` cuts each batch into
pieces of a few megabytes, so the numpy arrays built from a piece stay small
whatever the batch size; one text is never cut. ``Words`` finds the words of a
piece and hashes them with a handful of vector operations per byte.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

SLICE_BYTES = 1 << 20

# ASCII white space: tab, line feed, vertical tab, form feed, return, space.
WHITE_SPACE = bytes([9, 10, 11, 12, 13, 32])

_U = np.uint64
_BASE = _U(0x9E3779B97F4A7C15)
_BASE_INVERSE = _U(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_BYTE_VALUES = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64)
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def text_slices(batches: Iterable[pa.RecordBatch], column: str = "text",
                max_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each piece holds at most ``max_bytes`` of text, or one row."""
    for batch in batches:
        if batch.num_rows == 0:
            continue
        lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(lengths, dtype=np.int64)
        first = 0
        while first < batch.num_rows:
            before = ends[first - 1] if first else 0
            last = max(first + 1, int(np.searchsorted(ends, before + max_bytes, "right")))
            yield batch.slice(first, last - first)
            first = last


def utf8_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts end to end, and the n + 1 offsets between them; null is empty."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    buffers = texts.buffers()
    offsets = np.frombuffer(buffers[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if buffers[2] is None or offsets[-1] == offsets[0]:
        return np.empty(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(buffers[2], np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    h = (h ^ (h >> _U(33))) * _U(0xFF51AFD7ED558CCD)
    h = (h ^ (h >> _U(33))) * _U(0xC4CEB9FE1A85EC53)
    return h ^ (h >> _U(33))


def _power_table(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64, at least ``n`` of each."""
    tables = []
    for name, base in (("up", _BASE), ("down", _BASE_INVERSE)):
        table = _powers[name]
        if len(table) < n:
            steps = np.full(max(n, SLICE_BYTES + 1), base, np.uint64)
            steps[0] = 1
            table = np.cumprod(steps)
            if n <= 4 * SLICE_BYTES:  # the table for one very long text is not kept
                _powers[name] = table
        tables.append(table)
    return tables[0], tables[1]


class Words:
    """Words of several texts: maximal runs of bytes outside ``separators``.

    ``starts`` and ``ends`` are byte offsets into the texts laid end to end,
    ``first`` has the index of each text's first word (n + 1 entries) and
    ``hashes`` a 64-bit hash of each word's bytes. ``lower`` folds A-Z first.
    """

    def __init__(self, texts: pa.Array, separators: bytes = WHITE_SPACE, lower: bool = False):
        data, offsets = utf8_buffer(texts)
        fold = np.arange(256, dtype=np.uint8)
        if lower:
            fold[65:91] += 32
        is_word = np.ones(256, bool)
        is_word[list(separators)] = False
        is_word = is_word[fold]
        inside = is_word[data]
        begins, stops = inside.copy(), inside.copy()
        begins[1:] &= ~inside[:-1]
        stops[:-1] &= ~inside[1:]
        edges = offsets[1:-1]
        edges = edges[(edges > 0) & (edges < len(data))]
        begins[edges] = inside[edges]
        stops[edges - 1] = inside[edges - 1]
        self.data, self.offsets = data, offsets
        self.starts = np.flatnonzero(begins)
        self.ends = np.flatnonzero(stops) + 1
        self.first = np.searchsorted(self.starts, offsets)
        self._values = _BYTE_VALUES[fold]

    @property
    def hashes(self) -> np.ndarray:
        up, down = _power_table(len(self.data) + 1)
        sums = np.zeros(len(self.data) + 1, np.uint64)
        np.cumsum(self._values[self.data] * up[:len(self.data)], out=sums[1:])
        return mix((sums[self.ends] - sums[self.starts]) * down[self.starts])


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` consecutive words; empty when there are fewer."""
    count = len(words) - size + 1
    if count <= 0:
        return np.empty(0, np.uint64)
    h = np.full(count, size, np.uint64)
    for k in range(size):
        h = h * _BASE + words[k:k + count]
    return mix(h)


def per_text(offsets: np.ndarray, flags: np.ndarray) -> np.ndarray:
    """How many of the per-byte (or per-word) ``flags`` are set between consecutive ``offsets``."""
    totals = np.zeros(len(flags) + 1, np.int64)
    np.cumsum(flags, out=totals[1:])
    return totals[offsets[1:]] - totals[offsets[:-1]]


def free_name(df: DataFrame, wanted: str) -> str:
    """``wanted``, with underscores added until ``df`` has no such column."""
    taken = {c.lower() for c in df.columns}
    while wanted.lower() in taken:
        wanted += "_"
    return wanted


def with_text_facts(docs: DataFrame, keep: list[str], name: str, kind: T.DataType,
                    compute: Callable[[pa.Array], pa.Array], text: str = "text") -> DataFrame:
    """The ``keep`` columns of ``docs`` and one more, ``name``, computed from each whole text.

    ``compute`` turns an Arrow array of texts (nulls included) into an equally
    long array of type ``kind``. Only the needed columns reach Python.
    """
    kept = [docs.schema[c] for c in keep]
    schema = T.StructType([*kept, T.StructField(name, kind)])
    arrow = to_arrow_schema(schema)
    source = docs.select(*[F.col(f"`{c}`").alias(f"c{i}") for i, c in enumerate(keep)],
                         F.col(f"`{text}`").alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in text_slices(batches):
            columns = [piece.column(i) for i in range(len(keep))] + [compute(piece.column("text"))]
            yield pa.RecordBatch.from_arrays(
                [c.cast(f.type) for c, f in zip(columns, arrow, strict=True)], schema=arrow)

    return source.mapInArrow(run, schema)


def count_words(docs: DataFrame, keep: list[str], name: str = "n_words", text: str = "text") -> DataFrame:
    """The ``keep`` columns and the number of words of each whole text; null has none."""
    return with_text_facts(docs, keep, name, T.LongType(),
                           lambda texts: pa.array(np.diff(Words(texts).first), pa.int64()), text)
