"""Find benchmark passages in training texts with a positional inverted index.

``build_index`` stores the postings of every word of every text. The index is
cut by document: a segment covers a few megabytes of text and holds, for each
word in it, the sorted list of positions. ``search_index`` looks for every window
of consecutive item words. It starts from the positions of the window's rarest
word in a segment, moves them back by that word's offset, and intersects what is
left with the moved lists of the other words, from rare to frequent.

With ``slop`` above zero a word may also lie up to that many words from its
place, which finds passages with a few inserted or exchanged words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from trellis.llm.textops import Words, text_slices

# Every ASCII byte that is neither a digit nor a letter; letters count in lower case.
SEPARATORS = bytes(b for b in range(128) if not chr(b).isalnum())

WINDOW = 10
SEGMENT_BYTES = 4 << 20
# Items are searched in blocks of at most this much text, so what each task receives is bounded.
ITEM_BLOCK_BYTES = 16 << 20


def build_index(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per segment: its documents with their word counts, and its postings.

    ``terms`` holds sorted 64-bit word hashes, ``counts`` the length of each
    one's list and ``positions`` the lists end to end. Store the result before
    searching it. A null text has no words.
    """
    schema = T.StructType([
        T.StructField("doc_ids", T.ArrayType(docs.schema[key].dataType)),
        T.StructField("n_words", T.ArrayType(T.LongType())),
        *[T.StructField(c, T.BinaryType()) for c in ("terms", "counts", "positions")],
    ])
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in text_slices(batches, max_bytes=SEGMENT_BYTES):
            hashes, n_words = _hashed_words(piece)
            order = np.argsort(hashes, kind="stable")
            terms, counts = np.unique(hashes[order], return_counts=True)
            row = [piece.column("doc_id").to_pylist(), n_words.tolist(), terms.astype("<u8").tobytes(),
                   counts.astype("<u4").tobytes(), order.astype("<u4").tobytes()]
            yield pa.RecordBatch.from_arrays([pa.array([v], f.type) for v, f in zip(row, arrow, strict=True)],
                                             schema=arrow)

    return docs.select(F.col(key).alias("doc_id"), F.col(text).alias("text")).mapInArrow(run, schema)


def _hashed_words(texts: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words and the number of words of each text, a small slice at a time to save memory."""
    hashes, counts = [], []
    for part in text_slices([texts]):
        words = Words(part.column("text"), SEPARATORS, lower=True)
        hashes.append(words.hashes)
        counts.append(np.diff(words.first))
    return np.concatenate(hashes), np.concatenate(counts)


class Segment:
    """Postings of one segment, ready for vectorised look-ups."""

    def __init__(self, row: dict):
        self.terms = np.frombuffer(row["terms"], "<u8")
        self.counts = np.frombuffer(row["counts"], "<u4").astype(np.int64)
        self.positions = np.frombuffer(row["positions"], "<u4").astype(np.int64)
        self.lists = np.cumsum(self.counts) - self.counts
        self.first = np.concatenate([[0], np.cumsum(row["n_words"])]).astype(np.int64)
        # (term, position) as one sorted number.
        self.postings = (np.repeat(np.arange(len(self.terms)), self.counts) << 32) + self.positions

    def find(self, windows: np.ndarray, slop: int) -> tuple[np.ndarray, np.ndarray]:
        """Window numbers and start positions of all matches of equally long ``windows``."""
        none = np.empty(0, np.int64)
        if not len(self.terms) or not len(windows):
            return none, none
        rank = np.minimum(np.searchsorted(self.terms, windows), len(self.terms) - 1)
        alive = np.flatnonzero((self.terms[rank] == windows).all(axis=1))
        rank = rank[alive]
        by_count = np.argsort(self.counts[rank], axis=1, kind="stable")
        if not len(alive):
            return none, none
        anchor = np.take_along_axis(rank, by_count[:, :1], 1)[:, 0]
        sizes = self.counts[anchor]
        which = np.repeat(np.arange(len(alive)), sizes)
        within = np.arange(len(which)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        start = self.positions[self.lists[anchor][which] + within] - by_count[which, 0]
        which, start = which[start >= 0], start[start >= 0]
        for k in range(1, windows.shape[1]):
            offset = by_count[which, k]
            place, list_start = start + offset, rank[which, offset] << 32
            found = np.searchsorted(self.postings, list_start + np.maximum(place - slop, 0))
            found = np.minimum(found, len(self.postings) - 1)
            gap = self.postings[found] - list_start
            near = (gap >= place - slop) & (gap <= place + slop)
            which, start = which[near], start[near]
        document = np.searchsorted(self.first, start, "right") - 1
        inside = start + windows.shape[1] <= self.first[np.minimum(document + 1, len(self.first) - 1)]
        return alive[which[inside]], start[inside]


def _item_blocks(items: DataFrame, window: int) -> Iterator[list[tuple[np.ndarray, np.ndarray]]]:
    """Blocks of (item number, window hashes) tables, one table per window length, and the items' ids."""
    rows, size = [], 0
    for row in items.toLocalIterator(prefetchPartitions=True):
        rows.append(row)
        size += len(row[1] or "")
        if size >= ITEM_BLOCK_BYTES:
            yield _windows(rows, window)
            rows, size = [], 0
    if rows:
        yield _windows(rows, window)


def _windows(rows: list, window: int) -> tuple[list, list[tuple[np.ndarray, np.ndarray]]]:
    words = Words(pa.array([r[1] for r in rows], pa.string()), SEPARATORS, lower=True)
    hashes, by_length = words.hashes, {}
    for i, (a, b) in enumerate(zip(words.first[:-1], words.first[1:], strict=True)):
        if b > a:
            length = min(window, b - a)
            parts = np.lib.stride_tricks.sliding_window_view(hashes[a:b], length)
            by_length.setdefault(length, []).append((np.full(len(parts), i), parts))
    return [r[0] for r in rows], [tuple(map(np.concatenate, zip(*t, strict=True))) for t in by_length.values()]


def search_index(index: DataFrame, items: DataFrame, item_key: str = "item_id", item_text: str = "text",
                 window: int = WINDOW, slop: int = 0) -> DataFrame:
    """Passages of ``items`` in the indexed documents: ``(doc_id, item_id, first, last)``.

    A passage joins overlapping matches of windows of ``window`` item words
    (shorter items are one window); ``first`` and ``last`` number the document's
    words from 0, ``last`` exclusive. Items without words match nothing. The
    items are a query set: each block of them is held against every segment.
    """
    schema = T.StructType([
        T.StructField("doc_id", index.schema["doc_ids"].dataType.elementType),
        T.StructField("item_id", items.schema[item_key].dataType),
        T.StructField("first", T.LongType()), T.StructField("last", T.LongType()),
    ])
    found = None
    for block in _item_blocks(items.select(item_key, item_text), window):
        part = index.mapInArrow(_searcher(index.sparkSession.sparkContext.broadcast(block), schema, slop), schema)
        found = part if found is None else found.unionAll(part)
    return index.sparkSession.createDataFrame([], schema) if found is None else found


def _searcher(block, schema: T.StructType, slop: int):
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        item_ids, tables = block.value
        for batch in batches:
            for at in range(batch.num_rows):
                row = batch.slice(at, 1).to_pylist()[0]
                segment, out = Segment(row), []
                for numbers, windows in tables:
                    which, start = segment.find(windows, slop)
                    out.append((numbers[which], start, np.full(len(which), windows.shape[1])))
                if not out or not sum(len(x[0]) for x in out):
                    continue
                item, start, length = map(np.concatenate, zip(*out, strict=True))
                document = np.searchsorted(segment.first, start, "right") - 1
                order = np.lexsort((start, document, item))
                item, start, length, document = item[order], start[order], length[order], document[order]
                new = np.ones(len(item), bool)
                new[1:] = ((np.diff(item) != 0) | (np.diff(document) != 0) | (start[1:] > (start + length)[:-1]))
                a = np.flatnonzero(new)
                b = np.append(a[1:], len(item)) - 1
                base = segment.first[document[a]]
                columns = [[row["doc_ids"][d] for d in document[a]], [item_ids[i] for i in item[a]],
                           start[a] - base, start[b] + length[b] - base]
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, arrow, strict=True)],
                                                 schema=arrow)

    return run


def summarize(index: DataFrame, passages: DataFrame) -> DataFrame:
    """Per document: ``n_words``, ``n_hit`` words inside any passage and the distinct ``items`` found.

    Every indexed document has a row; null item ids hit words but are not listed.
    """
    earlier = (Window.partitionBy("doc_id").orderBy("first", "last", F.col("item_id").cast("string"))
               .rowsBetween(Window.unboundedPreceding, -1))
    reached = F.greatest(F.col("first"), F.coalesce(F.max("last").over(earlier), F.lit(0)))
    hits = (passages.withColumn("new", F.greatest(F.col("last") - reached, F.lit(0)))
            .groupBy(F.col("doc_id").alias("_doc")).agg(F.sum("new").alias("n_hit"), F.collect_set("item_id").alias("items")))
    counts = index.select(F.explode(F.arrays_zip("doc_ids", "n_words")).alias("d")).select(
        F.col("d.doc_ids").alias("doc_id"), F.col("d.n_words").alias("n_words"))
    empty = F.array().cast(hits.schema["items"].dataType)
    return counts.join(hits, F.col("doc_id").eqNullSafe(F.col("_doc")), "left").select(
        "doc_id", "n_words", F.coalesce("n_hit", F.lit(0).cast("long")).alias("n_hit"),
        F.coalesce("items", empty).alias("items"))
