"""Sinks: headerless delimited text, ``key<TAB>value`` lines and staged tables.

Text sinks use the default save mode, which refuses a folder that already
exists, so every run writes to a new folder. So does ``stage_table``, which stores
the intermediate output of a multi-stage job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def write_delimited(df: DataFrame, path: str, sep: str = ",") -> None:
    """Headerless delimited text; null is an empty field, an empty string is quoted.

    Spark's CSV writer trims values by default; that is switched off so text
    such as a state with a trailing space survives the round trip exactly.
    """
    (df.write.option("header", "false").option("sep", sep)
     .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
     .csv(path))


# What the CSV parser hands back for an unquoted empty field when reading, so
# that it (null) stays apart from a quoted empty field (the empty string).
_UNQUOTED_EMPTY = "\u0000"


def read_delimited(spark: SparkSession, path: str, schema: T.StructType, sep: str = ",") -> DataFrame:
    """Read back what ``write_delimited`` wrote, with the declared schema.

    An empty field reads as null and a quoted empty field as the empty string.
    Values may hold line breaks, so one task reads each file that a task wrote.
    """
    return (spark.read.schema(schema).option("header", "false").option("sep", sep)
            .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
            .option("nullValue", _UNQUOTED_EMPTY).option("multiLine", "true").option("lineSep", "\n")
            .option("mode", "FAILFAST").csv(path))


def write_key_value(df: DataFrame, key: str, value: str, path: str, sort: bool = True) -> None:
    """``key<TAB>value`` lines, in ascending byte order of the key when ``sort``.

    A global sort range-partitions the rows, so the part files are in key order
    one after another, as a total-order partitioner would leave them.
    """
    lines = df.select(key, F.concat_ws("\t", F.col(key), F.col(value).cast("string")).alias("value"))
    if sort:
        lines = lines.orderBy(key)
    lines.select("value").write.text(path)


def read_key_value(spark: SparkSession, path: str, key: str, value: str, value_type: str) -> DataFrame:
    """Read ``key<TAB>value`` lines back; the key is everything before the last tab.

    Keys may hold anything but a line feed.
    """
    tail = F.substring_index("value", "\t", -1)
    head_len = F.length("value") - F.length(tail) - F.lit(1)
    return spark.read.option("lineSep", "\n").text(path).select(
        F.substring(F.col("value"), F.lit(1), head_len).alias(key),
        tail.cast(value_type).alias(value),
    )


def stage_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as parquet to a new folder and read it back.

    This cuts the lineage at a durable table, so a lost executor re-reads the
    staged files rather than recomputing the stages before them. A folder that
    already exists is refused, never replaced.
    """
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)
