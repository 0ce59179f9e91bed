"""Tables that a later run replaces in one step.

A table is a folder of its own. Every publication writes its rows to a new version
folder inside it and then adds one line to the table's log. Readers take the version
of the last line, so they see the old rows or the new ones and never a mixture, and
a reader that has begun on an old version can finish it. Nothing is ever removed or
overwritten here: dropping old versions is up to whoever owns the folder.

Keyed tables are dealt into folders by a hash of their key, so that looking up a key
reads one folder of the version, however large the table is.
"""

from __future__ import annotations

import json
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trellis.session import join_path

LOG = "number long, version string, slots int, note long, columns string"

# Folders that a keyed table is dealt into. More make each lookup read less.
SLOTS = 64


def _slot(key: list[str], slots: int) -> Column:
    return F.pmod(F.xxhash64(*key), F.lit(slots)).cast("int")


def _last(spark: SparkSession, table: str) -> dict | None:
    """The newest line of a table's log; None before the first publication."""
    try:
        lines = spark.read.schema(LOG).json(join_path(table, "log"))
        found = lines.orderBy(F.col("number").desc(), F.col("version").desc()).first()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    return found.asDict() if found else None


def publish(df: DataFrame, table: str, key: list[str] | None = None, slots: int = SLOTS, note: int | None = None) -> DataFrame:
    """Make the rows of ``df`` the current version of ``table`` and read that version back.

    ``df`` may itself read the current version. With ``key``, rows are stored for
    ``lookup`` by those columns. ``note`` is a number to keep with the version, such
    as the last batch it includes. One writer at a time may publish a table.
    """
    spark = df.sparkSession
    last = _last(spark, table)
    version = f"version-{uuid.uuid4().hex}"
    path = join_path(table, version)
    if key:
        # One task writes each folder, unless a key holds so much that adaptive execution deals it to several.
        df.withColumn("_slot", _slot(key, slots)).hint("rebalance", "_slot").write.partitionBy("_slot").parquet(path)
    else:
        df.write.parquet(path)
    line = {"number": last["number"] + 1 if last else 0, "version": version, "slots": slots if key else None,
            "note": note, "columns": df.schema.json()}
    # One line is one file, which the file system shows whole or not at all.
    spark.createDataFrame([line], LOG).coalesce(1).write.mode("append").json(join_path(table, "log"))
    return _open(spark, table, line).drop("_slot")


def current(spark: SparkSession, table: str) -> DataFrame | None:
    """All rows of the current version; None before the first publication."""
    last = _last(spark, table)
    return _open(spark, table, last).drop("_slot") if last else None


def note_of(spark: SparkSession, table: str) -> int | None:
    """The note kept with the current version."""
    last = _last(spark, table)
    return last["note"] if last else None


def _open(spark: SparkSession, table: str, last: dict) -> DataFrame:
    schema = T.StructType.fromJson(json.loads(last["columns"]))
    if last["slots"]:
        schema = schema.add("_slot", T.IntegerType())
    return spark.read.schema(schema).parquet(join_path(table, last["version"]))


def lookup(spark: SparkSession, table: str, **key: str | int) -> DataFrame:
    """The rows under one key of a keyed table, from the one folder that can hold them.

    Name the key's columns in the order in which the table was published.
    """
    last = _last(spark, table)
    if not last:
        raise ValueError(f"nothing has been published to {table}")
    rows = _open(spark, table, last)
    values = [F.lit(v).cast(rows.schema[c].dataType) for c, v in key.items()]
    slot = spark.range(1).select(F.pmod(F.xxhash64(*values), F.lit(last["slots"]))).first()[0]
    for column, value in zip(key, values, strict=True):
        rows = rows.where(F.col(column) == value)
    return rows.where(F.col("_slot") == slot).drop("_slot")
