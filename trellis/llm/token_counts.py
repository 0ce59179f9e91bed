"""Document lengths of flat token files that have no index.

A flat file is nothing but token ids of a fixed width, and an end-of-document id
closes each document. The files of a folder, in name order, are one stream that
may be cut anywhere. Blocks of it are searched on their own with vector
comparisons. A prefix scan over one summary per block then gives each block the
number of ids and documents before it and the place of the last end, which
completes the documents that cross from one block into the next.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trellis.llm.tokenizing import tokenize
from trellis.session import join_path, run_folder
from trellis.sources.sinks import stage_table

BLOCK_IDS = 1 << 20

# Larger files are read as records of equal length, so that many tasks share one file.
WHOLE_FILE_BYTES = 1 << 28


def find_ends(data: bytes, separator: int, width: int) -> np.ndarray:
    """Positions of ``separator`` among the ids of ``data``."""
    ids = np.frombuffer(data, f"<u{width}")
    return np.concatenate([np.flatnonzero(ids[at:at + BLOCK_IDS] == separator) + at
                           for at in range(0, max(len(ids), 1), BLOCK_IDS)]).astype(np.int64)


def _blocks(spark: SparkSession, folder: str, width: int, whole_bytes: int) -> DataFrame:
    """``(path, block, data)``: whole small files, and the records that large ones are cut into."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(folder)
    blocks = files.where(F.col("length") <= whole_bytes).select("path", F.lit(0).cast("long").alias("block"), "content")
    for row in files.where(F.col("length") > whole_bytes).select("path", "length").collect():
        count = row["length"] // width
        # Records must fill the file exactly.
        ids = next(n for n in range(min(BLOCK_IDS, count), 0, -1) if count % n == 0)
        records = spark.sparkContext.binaryRecords(row["path"], ids * width).zipWithIndex()
        blocks = blocks.union(spark.createDataFrame(
            records.map(lambda x, path=row["path"]: (path, x[1], x[0])), "path string, block long, data binary"))
    return blocks


def document_lengths(spark: SparkSession, folder: str, separator: int, width: int = 2,
                     whole_bytes: int = WHOLE_FILE_BYTES) -> DataFrame:
    """``(document, start, n_tokens, complete, file, place)`` for every document of the stream.

    Documents are numbered from 0; ``file`` is where one ends, as the ``place``-th
    to do so. ``n_tokens`` counts the closing id. Ids after the last one are a last
    document that is not ``complete`` and has no file. Files must hold whole ids.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, block, data in zip(*batch.columns, strict=True):
                data = data.as_buffer()
                ends = find_ends(data, separator, width)
                rows = pa.StructArray.from_arrays([pa.array(ends + 1), pa.array(np.diff(ends, prepend=-1))], ["stop", "n"])
                last = int(ends[-1]) + 1 if len(ends) else None
                yield pa.RecordBatch.from_arrays(
                    [pa.array([path.as_py()]), pa.array([block.as_py()]), pa.array([len(data) // width]), pa.array([len(ends)]),
                     pa.array([last], pa.int64()), pa.ListArray.from_arrays([0, len(rows)], rows)],
                    ["path", "block", "n", "k", "last", "documents"])

    schema = "path string, block long, n long, k long, last long, documents array<struct<stop: long, n: long>>"
    found = stage_table(_blocks(spark, folder, width, whole_bytes).mapInArrow(run, schema),
                        join_path(run_folder(spark, "token-counts"), "ends"))
    before = Window.orderBy("path", "block").rowsBetween(Window.unboundedPreceding, -1)
    total = lambda c: F.coalesce(F.sum(c).over(before), F.lit(0))
    # One small row per block goes through the scan.
    placed = found.select("path", "block", "n", "k", "last").withColumns({"ids_before": total("n"), "first": total("k")})
    placed = placed.withColumn("stop", F.col("ids_before") + F.col("last"))
    placed = placed.withColumn("open", F.coalesce(F.max("stop").over(before), F.lit(0)))
    placed = placed.withColumn("first_of_file", F.min("first").over(Window.partitionBy("path")))
    rows = (found.select("path", "block", F.posexplode("documents").alias("i", "d"))
            .join(placed.select("path", "block", "ids_before", "first", "open", "first_of_file"), ["path", "block"]))
    stop, number = F.col("ids_before") + F.col("d.stop"), F.col("first") + F.col("i")
    start = F.when(F.col("i") == 0, F.col("open")).otherwise(stop - F.col("d.n"))
    whole = rows.select(number.alias("document"), start.alias("start"), (stop - start).alias("n_tokens"),
                        F.lit(True).alias("complete"), F.col("path").alias("file"),
                        (number - F.col("first_of_file")).alias("place"))
    tail = placed.agg(F.sum("k").alias("document"), F.coalesce(F.max("stop"), F.lit(0)).alias("start"),
                      F.sum("n").alias("ids")).where("ids > start")
    return whole.union(tail.select("document", "start", F.col("ids") - F.col("start"), F.lit(False), F.lit(None), F.lit(None)))


def _separated(separator: int, width: int) -> dict[str, str]:
    """Options under which Spark's text format ends every value with the separator's bytes."""
    return {"encoding": "ISO-8859-1", "lineSep": separator.to_bytes(width, "little").decode("latin-1")}


def write_flat(docs: DataFrame, key: str, tokenizer_path: str, folder: str, separator: int, width: int) -> None:
    """Write the ids of all texts as flat files to ``kind=ids`` under the new ``folder``.

    ``separator`` must be no id of the vocabulary. Beside each flat file,
    ``kind=keys`` has one that names the keys of its documents, with their places.
    """
    place = F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1)
    tokens = tokenize(docs, key, tokenizer_path).withColumn("place", place)
    named = F.concat_ws("\t", "place", F.col("doc_id").cast("string")).cast("binary")
    both = F.array(F.struct(F.lit("ids").alias("kind"), F.col("ids").alias("value")),
                   F.struct(F.lit("keys").alias("kind"), named.alias("value")))
    (tokens.select("place", F.inline(both)).sortWithinPartitions("kind", "place")
     .select("kind", F.col("value").cast("string")).write.partitionBy("kind").options(**_separated(separator, width)).text(folder))


def read_keys(spark: SparkSession, folder: str, separator: int, width: int) -> DataFrame:
    """``(task, place, key)``: which document lies where in the flat file of each writing task."""
    lines = spark.read.options(**_separated(separator, width)).text(join_path(folder, "kind=keys"))
    return lines.select(task_of("_metadata.file_path").alias("task"),
                        F.substring_index("value", "\t", 1).cast("long").alias("place"),
                        F.expr("substring(value, instr(value, '\t') + 1)").alias("key"))


def task_of(path: str) -> Column:
    """The number of the task that wrote a file."""
    return F.regexp_extract(path, r"part-(\d+)[^/]*$", 1)
