"""Plate sightings while photos and recognizer outputs arrive as two streams.

Either side of a message may come first, with any delay. Both streams drop
redelivered rows and then meet in a join on ``seq``. Neither has a watermark, so
whatever still waits for its other half stays in the query's state for good, and
the checkpoint carries that state across restarts. Rows are only ever added to
the output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from trellis.functions.photos import likely_plates
from trellis.plans import photos as P
from trellis.session import join_path, run_folder
from trellis.sources.tables import SCHEMAS, stream_table
from trellis.streaming.photos import accepted_stream, run_writer


def read_stream(spark: SparkSession, source_dir: str, file_glob: str = "*.parquet",
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Recognizer outputs (seq, payload) from parquet files arriving in a folder."""
    reader = spark.readStream.schema(SCHEMAS["plate_reads"]).option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source_dir)


def late_sightings(photos: DataFrame, reads: DataFrame) -> DataFrame:
    """Sightings from a stream of photo messages and a stream of recognizer outputs."""
    plates = reads.select("seq", likely_plates("payload").alias("plates")).dropDuplicates(["seq", "plates"])
    return P.sightings_of(accepted_stream(photos), plates)


def stream_late_plate_reads(photos: DataFrame, reads: DataFrame, out_dir: str, checkpoint: str,
                            available_now: bool = True) -> StreamingQuery:
    """Continuously append sightings to a parquet table, however late either half of a message comes."""
    writer = (late_sightings(photos, reads).writeStream.format("parquet").option("path", out_dir)
              .option("checkpointLocation", checkpoint).outputMode("append"))
    return run_writer(writer, available_now)


def run_stream_late_plate_reads(spark: SparkSession, folder: str) -> DataFrame:
    work = run_folder(spark, "late-plate-reads")
    stream_late_plate_reads(stream_table(spark, folder, "photo_uploads"), stream_table(spark, folder, "plate_reads"),
                            join_path(work, "out"), join_path(work, "checkpoint"))
    return spark.read.parquet(join_path(work, "out"))
