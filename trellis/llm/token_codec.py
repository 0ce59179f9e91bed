"""Token files coded with a static range asymmetric numeral system.

``write_tokens`` stores token ids in three small tables under one folder:

* ``frequencies``: each id's share of all tokens in units of 2**-20, shared by
  all blocks;
* ``blocks``: whole documents in ascending key order, about 131,072 ids a block.
  A block is coded on its own, by up to 1,024 interleaved coders that advance in
  step, and carries its documents' keys and lengths and a checksum of its ids;
* ``checkpoints``: the number of ids before each run of blocks, so that any
  block can be decoded, placed and checked without its neighbours.

``read_tokens`` decodes all blocks in parallel.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from trellis.session import join_path

PRECISION = 20
LANES = 1024
BLOCK_IDS = 1 << 17

_U = np.uint64
_LOW = _U(1 << 31)


def quantize(counts: np.ndarray) -> np.ndarray:
    """Scale counts to frequencies that sum to 2**20, at least one for each id that occurs."""
    seen = counts > 0
    if seen.sum() > 1 << PRECISION:
        raise ValueError(f"more than {1 << PRECISION} different ids occur")
    out = np.zeros(len(counts), np.uint64)
    if seen.any():
        spare = (1 << PRECISION) - int(seen.sum())
        out[seen] = 1 + (counts[seen] / counts.sum() * spare).astype(np.uint64)
        out[np.argmax(counts)] += _U((1 << PRECISION) - int(out.sum()))
    return out


class Codec:
    """Encode and decode one block with shared frequencies."""

    def __init__(self, frequencies: np.ndarray):
        self.f = frequencies.astype(np.uint64)
        self.start = np.concatenate([np.zeros(1, np.uint64), np.cumsum(self.f)[:-1]]).astype(np.uint64)
        self.symbol = np.repeat(np.arange(len(self.f), dtype=np.uint32), self.f.astype(np.int64))

    def encode(self, ids: np.ndarray) -> bytes:
        lanes = max(1, min(LANES, len(ids) // 64))
        state = np.full(lanes, _LOW)
        words = []
        for at in range((len(ids) - 1) // lanes * lanes, -1, -lanes):
            s = ids[at:at + lanes]
            f, x = self.f[s], state[:len(s)]
            full = x >= f << _U(63 - PRECISION)
            words.append(x[full].astype(np.uint32))
            x = np.where(full, x >> _U(32), x)
            high = x // f
            state[:len(s)] = (high << _U(PRECISION)) + (x - high * f) + self.start[s]
        stream = np.concatenate(words[::-1]) if words else np.empty(0, np.uint32)
        return np.uint32(lanes).tobytes() + state.astype("<u8").tobytes() + stream.astype("<u4").tobytes()

    def decode(self, data: bytes, count: int) -> np.ndarray:
        lanes = int(np.frombuffer(data, "<u4", 1)[0])
        state = np.frombuffer(data, "<u8", lanes, 4).astype(np.uint64)
        stream = np.frombuffer(data, "<u4", offset=4 + 8 * lanes).astype(np.uint64)
        out, read = np.empty(count, np.uint32), 0
        for at in range(0, count, lanes):
            x = state[:min(lanes, count - at)]
            slot = x & _U((1 << PRECISION) - 1)
            s = self.symbol[slot]
            out[at:at + len(s)] = s
            x = self.f[s] * (x >> _U(PRECISION)) + slot - self.start[s]
            low = np.flatnonzero(x < _LOW)
            x[low] = (x[low] << _U(32)) | stream[read:read + len(low)]
            read += len(low)
            state[:len(s)] = x
        return out


def _count_ids(tokens: DataFrame, width: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(0, np.int64)
        for batch in batches:
            for ids in batch.column(0).to_pylist():
                found = np.bincount(np.frombuffer(ids or b"", f"<u{width}"))
                if len(found) > len(totals):
                    totals, found = found.astype(np.int64), totals
                totals[:len(found)] += found
        at = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(at, pa.int64()), pa.array(totals[at], pa.int64())], ["id", "n"])

    parts = tokens.select("ids").mapInArrow(run, "id long, n long")
    return parts.groupBy("id").agg(F.sum("n").alias("n"))


def _blocks_schema(key: T.DataType) -> T.StructType:
    return T.StructType([
        T.StructField("run", T.IntegerType()), T.StructField("block", T.IntegerType()),
        T.StructField("first", T.LongType()), T.StructField("keys", T.ArrayType(key)),
        T.StructField("lengths", T.ArrayType(T.LongType())), T.StructField("checksum", T.LongType()),
        T.StructField("payload", T.BinaryType()),
    ])


def write_tokens(tokens: DataFrame, folder: str, width: int = 4) -> None:
    """Write ``(doc_id, ids)`` rows to new tables under ``folder``, in ascending ``doc_id`` order.

    ``ids`` holds little-endian integers of ``width`` bytes; null counts as no ids.
    Rows with equal keys follow each other, ordered by content; null keys come
    first. ``tokens`` is read twice, so pass a stored table.
    """
    spark = tokens.sparkSession
    counts = _count_ids(tokens, width).toPandas()  # one row per vocabulary entry at most
    table = np.zeros(int(counts["id"].max()) + 1 if len(counts) else 1, np.int64)
    table[counts["id"]] = counts["n"]
    frequencies = quantize(table)
    spark.createDataFrame([(i, int(f)) for i, f in enumerate(frequencies) if f], "id long, frequency long"
                          ).coalesce(1).write.parquet(join_path(folder, "frequencies"))
    shared = spark.sparkContext.broadcast(frequencies)
    schema = _blocks_schema(tokens.schema["doc_id"].dataType)
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec, part = Codec(shared.value), TaskContext.get().partitionId()
        keys, texts, size, first, block = [], [], 0, 0, 0

        def close() -> pa.RecordBatch:
            ids = np.frombuffer(b"".join(texts), f"<u{width}").astype(np.uint32)
            row = [part, block, first, keys, [len(t) // width for t in texts],
                   zlib.crc32(ids.astype("<u4").tobytes()), codec.encode(ids)]
            return pa.RecordBatch.from_arrays([pa.array([v], f.type) for v, f in zip(row, arrow, strict=True)],
                                              schema=arrow)

        for batch in batches:
            for key, ids in zip(*[c.to_pylist() for c in batch.columns], strict=True):
                keys.append(key)
                texts.append(ids or b"")
                size += len(texts[-1]) // width
                if size >= BLOCK_IDS or len(keys) >= BLOCK_IDS:
                    yield close()
                    keys, texts, size, first, block = [], [], 0, first + size, block + 1
        if keys:
            yield close()

    tie = F.xxhash64("ids")
    ordered = (tokens.select("doc_id", "ids").repartitionByRange(F.col("doc_id").asc_nulls_first(), tie)
               .sortWithinPartitions(F.col("doc_id").asc_nulls_first(), tie))
    ordered.mapInArrow(run, schema).write.parquet(join_path(folder, "blocks"))

    # One row per writing task, so the running sum stays small however many ids there are.
    runs = (spark.read.parquet(join_path(folder, "blocks"))
            .groupBy("run").agg(F.sum(F.aggregate("lengths", F.lit(0).cast("long"), lambda a, n: a + n)).alias("n")))
    before = Window.orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    runs.select("run", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("ids_before")
                ).write.parquet(join_path(folder, "checkpoints"))


def read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Decode every block: ``(doc_id, start, n_tokens, ids)``, ids as little-endian 32-bit integers.

    ``start`` is the number of ids stored before the document. A block whose ids
    do not match their checksum fails the job.
    """
    blocks = spark.read.parquet(join_path(folder, "blocks"))
    checkpoints = spark.read.parquet(join_path(folder, "checkpoints"))
    rows = spark.read.parquet(join_path(folder, "frequencies")).toPandas()
    frequencies = np.zeros(int(rows["id"].max()) + 1 if len(rows) else 1, np.uint64)
    frequencies[rows["id"]] = rows["frequency"]
    shared = spark.sparkContext.broadcast(frequencies)
    schema = T.StructType([
        T.StructField("doc_id", blocks.schema["keys"].dataType.elementType), T.StructField("start", T.LongType()),
        T.StructField("n_tokens", T.LongType()), T.StructField("ids", T.BinaryType()),
    ])
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = Codec(shared.value)
        for batch in batches:
            for row in batch.to_pylist():
                lengths = np.array(row["lengths"], np.int64)
                ends = np.cumsum(lengths)
                data = codec.decode(row["payload"], int(ends[-1])).astype("<u4").tobytes()
                if zlib.crc32(data) != row["checksum"]:
                    raise ValueError(f"block {row['block']} of run {row['run']} does not match its checksum")
                starts = ends - lengths
                columns = [row["keys"], starts + row["ids_before"] + row["first"], lengths,
                           [data[4 * a:4 * b] for a, b in zip(starts, ends, strict=True)]]
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, arrow, strict=True)],
                                                 schema=arrow)

    # One checkpoint per writing task: a few numbers each, safe to send everywhere.
    placed = blocks.join(F.broadcast(checkpoints), "run")
    return placed.mapInArrow(run, schema)
