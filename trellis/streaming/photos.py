"""The photo jobs as Structured Streaming queries.

Photo messages are read as a stream of parquet files. Each query does its
narrow work first -- the name filter, the digest and the EXIF decoding -- so
photo bytes never reach state or a shuffle, then drops redelivered messages
with a stateful ``dropDuplicates("seq")``. That state has no watermark and so
never expires: a redelivery is recognised however late it comes, as the lists
it protects never forget either.

Progress lives in one checkpoint per query. File sinks commit each batch once;
``foreachBatch`` sinks write a new folder for every attempt at a batch, and readers
take the last attempt of each batch, so a replayed batch adds nothing. A stopped
query restarted on the same checkpoint resumes where it stopped.

The lookup lists are kept current as a table of every value's first arrival, which
takes in the batches written since after every ``BATCHES_PER_MERGE``-th of them. So
readers merge that table with a few recent batches, however long the stream has run.
"""

from __future__ import annotations

import re
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from trellis.functions.photos import (
    content_digest, has_allowed_extension, rejection_reason, signed_coordinates,
)
from trellis.operators.exif import with_gps_fields
from trellis.operators.lists import first_arrivals, push_if_absent
from trellis.plans import photos as P
from trellis.session import ensure_checkpoint_dir, join_path, run_folder
from trellis.sources.photos import message_key
from trellis.sources.tables import SCHEMAS, read_table, stream_table
from trellis.sources.versions import current, note_of, publish

SUBSCRIBERS = ["indexer", "geotagger"]


def photo_stream(spark: SparkSession, source_dir: str, file_glob: str = "*.parquet",
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Photo messages (seq, filename, content, sent_at) from parquet files arriving in a folder."""
    reader = (spark.readStream.schema(SCHEMAS["photo_uploads"])
              .option("pathGlobFilter", file_glob))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source_dir)


def run_writer(writer, available_now: bool) -> StreamingQuery:
    """Start a streaming query; with ``available_now``, wait until it has taken in all that is there."""
    query = (writer.trigger(availableNow=True) if available_now else writer).start()
    if available_now:
        query.awaitTermination()
    return query


def accepted_stream(stream: DataFrame, key: list[str] | None = None) -> DataFrame:
    """Accepted messages, each once: seq, filename, digest (plus any key column)."""
    keys = list(key or message_key(stream))
    extra = [k for k in keys if k not in ("seq", "filename")]
    return (stream.where(has_allowed_extension("filename"))
            .select("seq", "filename", content_digest("content").alias("digest"), *extra)
            .dropDuplicates(keys))


def parsed_plates_once(reads: DataFrame) -> DataFrame:
    """The static recognizer output parsed and de-duplicated once, checkpointed.

    A stream-static join re-runs its static side on every micro-batch; this
    keeps that to reading a small parsed table instead of re-parsing JSON.
    """
    ensure_checkpoint_dir(reads.sparkSession)
    return P.parse_plate_reads(reads).checkpoint(eager=True)


def sightings_stream(stream: DataFrame, reads: DataFrame) -> DataFrame:
    """Plate sightings of each accepted message, joined to the static recognizer output."""
    return P.sightings_of(accepted_stream(stream), parsed_plates_once(reads))


def geotag_stream(stream: DataFrame, key: list[str] | None = None) -> DataFrame:
    """Coordinates of each accepted message, EXIF decoded before de-duplication."""
    keys = list(key or message_key(stream))
    extra = [k for k in keys if k != "seq"]
    decoded = with_gps_fields(stream.where(has_allowed_extension("filename"))
                              .select("seq", *extra, content_digest("content").alias("digest"), "content"))
    lat, lon = signed_coordinates("lat", "lat_ref", "lon", "lon_ref")
    return decoded.dropDuplicates(keys).select("seq", *extra, "digest", lat.alias("lat"), lon.alias("lon"))


def stream_photo_sightings(stream: DataFrame, reads: DataFrame, out_dir: str, checkpoint: str,
                           available_now: bool = True) -> StreamingQuery:
    """Continuously append plate sightings to a parquet table."""
    writer = (sightings_stream(stream, reads).writeStream.format("parquet")
              .option("path", out_dir).option("checkpointLocation", checkpoint).outputMode("append"))
    return run_writer(writer, available_now)


def stream_geotags(stream: DataFrame, out_dir: str, checkpoint: str, available_now: bool = True,
                   key: list[str] | None = None) -> StreamingQuery:
    """Continuously append the coordinates of accepted photos to a parquet table."""
    writer = (geotag_stream(stream, key).writeStream.format("parquet")
              .option("path", out_dir).option("checkpointLocation", checkpoint).outputMode("append"))
    return run_writer(writer, available_now)


def stream_fan_out(make_stream: Callable[[], DataFrame], out_dir: str, checkpoint_dir: str,
                   subscribers: list[str] = SUBSCRIBERS, available_now: bool = True) -> list[StreamingQuery]:
    """Deliver every accepted message to each subscriber exactly once.

    Each subscriber is its own query with its own source, checkpoint and sink,
    so one can stop, lag or restart without affecting the others.
    """
    queries = []
    for name in subscribers:
        delivered = accepted_stream(make_stream()).select(F.lit(name).alias("subscriber"), "seq", "digest")
        writer = (delivered.writeStream.format("parquet").queryName(f"fan_out_{name}")
                  .option("path", join_path(out_dir, name))
                  .option("checkpointLocation", join_path(checkpoint_dir, name)).outputMode("append"))
        queries.append(run_writer(writer, available_now))
    return queries


def read_fan_out(spark: SparkSession, out_dir: str, subscribers: list[str] = SUBSCRIBERS) -> DataFrame:
    parts = [spark.read.parquet(join_path(out_dir, name)) for name in subscribers]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("subscriber", "seq", "digest")


# --------------------------------------------------------------------------
# Index maintenance with foreachBatch
# --------------------------------------------------------------------------


def message_stream(stream: DataFrame) -> DataFrame:
    """Every message once, bytes already reduced to digest and GPS fields."""
    keys = message_key(stream)
    narrow = stream.select(*{"seq": 0, **dict.fromkeys(keys)}, "filename", has_allowed_extension("filename").alias("accepted"),
                           rejection_reason("filename").alias("reason"),
                           content_digest("content").alias("digest"), "content")
    return with_gps_fields(narrow).dropDuplicates(keys)


BATCHES_PER_MERGE = 20

PUSH_SCHEMA = "store string, list_key string, value string, confidence double, seq bigint, pos int"
EMPTY_STORES = "store string, list_key string, pos int, value string, confidence double"


def _append_attempt(rows: DataFrame, folder: str) -> None:
    """Write a batch's rows to a folder of their own, numbered after earlier attempts at the batch."""
    try:
        files = rows.sparkSession.read.schema(rows.schema).parquet(folder).inputFiles()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        files = []
    earlier = [int(n) for f in files for n in re.findall(r"/attempt=(\d+)/", f)]
    rows.write.mode("append").parquet(join_path(folder, f"attempt={max(earlier, default=-1) + 1}"))


def _batch_folder(out_dir: str, name: str, batch_id: int, per_merge: int) -> str:
    """Batches that one merge takes in lie in one folder, which is all that readers open."""
    return join_path(out_dir, name, f"merge={batch_id // per_merge}", f"batch={batch_id}")


def index_batch_writer(reads: DataFrame, out_dir: str, with_side_tables: bool, per_merge: int = BATCHES_PER_MERGE):
    plates = parsed_plates_once(reads)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        accepted = batch.where("accepted")
        sightings = P.sightings_of(accepted.select("seq", "filename", "digest"), plates)
        put = lambda rows, name: _append_attempt(rows, _batch_folder(out_dir, name, batch_id, per_merge))
        put(_first_pushes(P.index_pushes(sightings)), "pushes")
        if with_side_tables:
            lat, lon = signed_coordinates("lat", "lat_ref", "lon", "lon_ref")
            put(accepted.select("seq", "digest", lat.alias("lat"), lon.alias("lon")), "geotags")
            put(batch.where(~F.col("accepted")).select("seq", "filename", "reason"), "rejected")
        batch.unpersist()
        if batch_id % per_merge == per_merge - 1:
            publish(_first_pushes(read_pushes(batch.sparkSession, out_dir)), join_path(out_dir, "arrivals"),
                    ["store", "list_key"], note=batch_id // per_merge)
    return write


def _first_pushes(pushes: DataFrame) -> DataFrame:
    return first_arrivals(pushes, ["store", "list_key"], ["value", "confidence"], P.SIGHTING_ORDER)


def stream_index_updates(stream: DataFrame, reads: DataFrame, out_dir: str, checkpoint: str,
                         with_side_tables: bool = False, available_now: bool = True,
                         per_merge: int = BATCHES_PER_MERGE) -> StreamingQuery:
    """Record, per batch, the first arrival of every (list, value) the batch pushes.

    With ``with_side_tables`` each batch also writes the geotags of its accepted
    photos and its rejected uploads. Keep ``per_merge`` the same across restarts.
    """
    writer = (message_stream(stream).writeStream
              .foreachBatch(index_batch_writer(reads, out_dir, with_side_tables, per_merge))
              .option("checkpointLocation", checkpoint))
    return run_writer(writer, available_now)


def _batch_table(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    try:
        rows = spark.read.option("basePath", folder).schema(f"{schema}, merge int, batch bigint, attempt int").parquet(folder)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)
    # Spark repeats a batch until it succeeds, so the last attempt is the whole one.
    last = rows.groupBy("batch").agg(F.max("attempt").alias("attempt"))
    return rows.join(last, ["batch", "attempt"], "left_semi").select(*[c.split()[0] for c in schema.split(", ")])


def read_pushes(spark: SparkSession, out_dir: str) -> DataFrame:
    """Every value's first arrival up to the last merge, and what the batches since have pushed."""
    arrivals, merged = join_path(out_dir, "arrivals"), -1
    known = current(spark, arrivals)
    if known is not None:
        merged = note_of(spark, arrivals)
    recent = _batch_table(spark, join_path(out_dir, "pushes", f"merge={merged + 1}"), PUSH_SCHEMA)
    return recent if known is None else known.unionByName(recent)


def read_indexes(spark: SparkSession, out_dir: str, stored: DataFrame | None = None) -> DataFrame:
    """The four lists in long form: ``stored`` (or empty) plus every pushed value, newest first.

    First arrivals are merged across batches, so batch boundaries, replays and the
    order batches arrived in do not change the lists.
    """
    if stored is None:
        stored = spark.createDataFrame([], EMPTY_STORES)
    return push_if_absent(stored.select("store", "list_key", "pos", "value", "confidence"), read_pushes(spark, out_dir),
                          P.SIGHTING_ORDER)


def read_geotags(spark: SparkSession, out_dir: str) -> DataFrame:
    return _batch_table(spark, join_path(out_dir, "geotags"), "seq bigint, digest string, lat double, lon double")


def read_rejected(spark: SparkSession, out_dir: str) -> DataFrame:
    return _batch_table(spark, join_path(out_dir, "rejected"), "seq bigint, filename string, reason string")


# --------------------------------------------------------------------------
# Runners over a folder of input tables: (spark, folder) -> DataFrame
# --------------------------------------------------------------------------

def run_stream_photo_sightings(spark: SparkSession, folder: str) -> DataFrame:
    work = run_folder(spark, "stream_photo_sightings")
    stream_photo_sightings(stream_table(spark, folder, "photo_uploads"), read_table(spark, folder, "plate_reads"),
                           join_path(work, "out"), join_path(work, "checkpoint"))
    return spark.read.parquet(join_path(work, "out")).select("seq", "name", "digest", "pos", "plate", "confidence")


def run_stream_geotags(spark: SparkSession, folder: str) -> DataFrame:
    work = run_folder(spark, "stream_geotags")
    stream_geotags(stream_table(spark, folder, "photo_uploads"), join_path(work, "out"), join_path(work, "checkpoint"))
    return spark.read.parquet(join_path(work, "out")).select("seq", "digest", "lat", "lon")


def run_stream_fan_out(spark: SparkSession, folder: str) -> DataFrame:
    work = run_folder(spark, "stream_fan_out")
    stream_fan_out(lambda: stream_table(spark, folder, "photo_uploads"), join_path(work, "out"), join_path(work, "checkpoint"))
    return read_fan_out(spark, join_path(work, "out"))


def run_stream_index_update(spark: SparkSession, folder: str) -> DataFrame:
    work = run_folder(spark, "stream_index_update")
    stream_index_updates(stream_table(spark, folder, "photo_uploads"), read_table(spark, folder, "plate_reads"),
                         join_path(work, "out"), join_path(work, "checkpoint"))
    return read_indexes(spark, join_path(work, "out"))


def run_stream_photo_indexing(spark: SparkSession, folder: str) -> DataFrame:
    work = run_folder(spark, "stream_photo_indexing")
    stream_index_updates(stream_table(spark, folder, "photo_uploads"), read_table(spark, folder, "plate_reads"),
                         join_path(work, "out"), join_path(work, "checkpoint"), with_side_tables=True)
    return read_indexes(spark, join_path(work, "out"), read_table(spark, folder, "stored_lists"))
