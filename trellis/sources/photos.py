"""Photo messages from folders of image files, batch or streaming.

Each file becomes one message ``(seq, filename, content, sent_at)``: the bytes,
the file's own name and its modification time. The name is the last segment
of ``path``, which Spark gives unencoded (unlike ``_metadata.file_name``, where
``a b.jpg`` reads as ``a%20b.jpg``). Spark's ``binaryFile`` source skips names
starting with ``_`` or ``.``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

BINARY_FILE_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("modificationTime", T.TimestampType()),
    T.StructField("length", T.LongType()),
    T.StructField("content", T.BinaryType()),
])


def _file_name(path: str) -> F.Column:
    return F.substring_index(F.col(path), "/", -1)


# Low bits of seq taken from a hash of the path, ordering files written in
# the same microsecond; 10 bits keep seq within a long until the year 2255.
_PATH_BITS = 1024


def file_seq() -> F.Column:
    """Arrival order of a file: modification time (microseconds), then a path hash.

    Computed per file, so numbering needs no sort and never moves file bytes
    between tasks; it is the same on every run and restart. Files written in
    the same microsecond share a value only if their path hashes also agree.
    """
    return F.unix_micros("sent_at") * F.lit(_PATH_BITS) + F.pmod(F.xxhash64("path"), F.lit(_PATH_BITS))


def message_key(messages: DataFrame) -> list[str]:
    """What tells photo messages apart: the path of files, which may share a ``seq``, else ``seq``."""
    return ["path"] if "path" in messages.columns else ["seq"]


def _as_messages(files: DataFrame) -> DataFrame:
    return files.select(F.col("path"), _file_name("path").alias("filename"), "content",
                        F.col("modificationTime").alias("sent_at"))


def scan_photo_dir(spark: SparkSession, path: str, file_glob: str = "*") -> DataFrame:
    """Every file under ``path`` (recursively) as a photo message."""
    files = (spark.read.format("binaryFile").option("pathGlobFilter", file_glob)
             .option("recursiveFileLookup", "true").load(path))
    return _as_messages(files).select(file_seq().alias("seq"), "path", "filename", "content", "sent_at")


def photo_file_stream(spark: SparkSession, path: str, file_glob: str = "*",
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Image files arriving in ``path`` as a stream of photo messages, with their ``path``.

    The file source delivers each file once (processed files are recorded in
    the query's checkpoint). ``seq`` is ``file_seq()``.
    """
    reader = spark.readStream.format("binaryFile").schema(BINARY_FILE_SCHEMA).option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    files = reader.load(path)
    return _as_messages(files).select(file_seq().alias("seq"), "path", "filename", "content", "sent_at")
