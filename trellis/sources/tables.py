"""Declared schemas of the input tables and typed readers for them.

Types are declared, never inferred. The readers take a folder and read
``<folder>/<name>.parquet``; the jobs themselves take DataFrames, so any source
with the right columns works (see ``sources.text`` for the raw text formats).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# The 23 declared fields of the patent file, in file order.
PATENT_FIELDS = T.StructType([
    T.StructField("ipatent", T.LongType()),
    T.StructField("gyear", T.IntegerType()),
    T.StructField("gdate", T.IntegerType()),
    T.StructField("appyear", T.IntegerType()),
    T.StructField("country", T.StringType()),
    T.StructField("postate", T.StringType()),
    T.StructField("assignee", T.StringType()),
    T.StructField("asscode", T.StringType()),
    T.StructField("claims", T.IntegerType()),
    T.StructField("nclass", T.StringType()),
    T.StructField("cat", T.StringType()),
    T.StructField("subcat", T.StringType()),
    T.StructField("cmade", T.IntegerType()),
    T.StructField("creceive", T.IntegerType()),
    T.StructField("ratiocit", T.FloatType()),
    T.StructField("general", T.StringType()),
    T.StructField("original", T.StringType()),
    T.StructField("fwdaplag", T.StringType()),
    T.StructField("bckgtlag", T.StringType()),
    T.StructField("selfctub", T.StringType()),
    T.StructField("selfctlb", T.StringType()),
    T.StructField("secdupbd", T.StringType()),
    T.StructField("secdlwbd", T.StringType()),
])

CITATION_FIELDS = T.StructType([
    T.StructField("citing", T.LongType()),
    T.StructField("cited", T.LongType()),
])

LINE_NO = T.StructField("line_no", T.LongType())

SCHEMAS: dict[str, T.StructType] = {
    "patent_records": T.StructType([LINE_NO, *PATENT_FIELDS.fields]),
    "citation_edges": CITATION_FIELDS,
    "kv_lines": T.StructType([
        LINE_NO,
        T.StructField("file_name", T.StringType()),
        T.StructField("line", T.StringType()),
    ]),
    "kv_cache": T.StructType([LINE_NO, T.StructField("line", T.StringType())]),
    "photo_uploads": T.StructType([
        T.StructField("seq", T.LongType()),
        T.StructField("filename", T.StringType()),
        T.StructField("content", T.BinaryType()),
        T.StructField("sent_at", T.TimestampType()),
    ]),
    "plate_reads": T.StructType([
        T.StructField("seq", T.LongType()),
        T.StructField("payload", T.StringType()),
    ]),
    "stored_lists": T.StructType([
        T.StructField("entry_id", T.LongType()),
        T.StructField("store", T.StringType()),
        T.StructField("list_key", T.StringType()),
        T.StructField("pos", T.IntegerType()),
        T.StructField("value", T.StringType()),
        T.StructField("confidence", T.DoubleType()),
    ]),
    "lookup_requests": T.StructType([
        T.StructField("request_id", T.LongType()),
        T.StructField("route", T.StringType()),
        T.StructField("arg", T.StringType()),
        T.StructField("range_start", T.IntegerType()),
        T.StructField("range_end", T.IntegerType()),
        T.StructField("requested_at", T.TimestampType()),
    ]),
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))


def stream_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one input table as a stream; like ``read_table``, from one file or a folder of files."""
    # A plain path may only name a folder; a pattern also finds a single file.
    return spark.readStream.schema(SCHEMAS[name]).parquet(f"{folder.rstrip('/')}/{{{name}.parquet}}")


class Tables:
    """Lazy accessors for the input tables of one folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.folder, name)
        raise AttributeError(name)
