"""Readers for the raw text formats: comma-delimited patent and citation files,
``key,value`` data folders and the ``key,addend`` lookup file.

Each reader returns the same columns as the corresponding parquet table in
``sources.tables``, so the jobs run unchanged on either. ``line_no`` is an
ordinal taken right after the scan; it grows with file order inside a file and
between the splits of one file, which is what "the last line wins" needs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trellis.sources.tables import CITATION_FIELDS, PATENT_FIELDS


def _with_line_no(df: DataFrame) -> DataFrame:
    ordinal = F.monotonically_increasing_id()
    return df.select(ordinal.alias("line_no"), "*")


def scan_typed_csv(spark: SparkSession, path: str, schema, quote: str | None = '"') -> DataFrame:
    """Comma-delimited rows with a declared schema; a field that fails its type is null.

    Header lines therefore come back with null typed fields. ``quote=""``
    keeps quote characters as data, as a reader without quote handling would.
    """
    reader = spark.read.schema(schema).option("mode", "PERMISSIVE").option("header", "false")
    if quote is not None:
        reader = reader.option("quote", quote if quote else "\u0000")
    return reader.csv(path)


def scan_patent_file(spark: SparkSession, path: str, quote: str | None = '"') -> DataFrame:
    """The 23-field patent file, with a line ordinal."""
    return _with_line_no(scan_typed_csv(spark, path, PATENT_FIELDS, quote))


def scan_citation_file(spark: SparkSession, path: str) -> DataFrame:
    """The two-field citation file ``citing,cited``."""
    return scan_typed_csv(spark, path, CITATION_FIELDS)


def scan_lines(spark: SparkSession, path: str) -> DataFrame:
    """Every line of every file under ``path``: line_no, file_name, line."""
    lines = spark.read.text(path).select(
        F.element_at(F.split(F.col("_metadata.file_path"), "/"), -1).alias("file_name"),
        F.col("value").alias("line"),
    )
    return _with_line_no(lines)


def first_field(line: Column, sep: str = ",") -> Column:
    """Text before the first separator, or the whole line without one."""
    return F.substring_index(line, sep, 1)
