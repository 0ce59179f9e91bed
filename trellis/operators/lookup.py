"""Lookup tables: last-line-wins construction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def last_wins(df: DataFrame, key: str, order: str, values: list[str]) -> DataFrame:
    """One row per ``key``: the ``values`` of its row with the greatest ``order``.

    A plain aggregate: partial aggregation collapses repeated keys map-side, so
    a hot key costs one row per task before the shuffle.
    """
    packed = F.max_by(F.struct(*[F.col(v) for v in values]), F.col(order)).alias("_last")
    return df.groupBy(key).agg(packed).select(key, *[F.col(f"_last.{v}").alias(v) for v in values])
