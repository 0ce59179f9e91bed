"""Column functions for text: whole-string matching, field counts, strict integers, folding."""

import pytest
from pyspark.sql import functions as F

from trellis.functions.photos import likely_plates
from trellis.operators.lists import list_slice


def _one(spark, rows, schema, expr):
    return [r[0] for r in spark.createDataFrame(rows, schema).select(expr).collect()]


@pytest.mark.parametrize("tail", [" x", "]", "}", ", 1", "] ["])
def test_text_after_the_recognizer_json_voids_it(spark, tail):
    good = '{"results": [{"candidates": [{"plate": "AB1", "confidence": 90}]}]}'  # made up for the test
    single, nan = good.replace('"', "'"), good.replace("90", "NaN")
    rows = spark.createDataFrame([(1, good), (2, good + tail), (3, single), (4, nan), (5, None)], "i int, p string")
    got = {r["i"]: len(r["x"]) for r in rows.select("i", likely_plates("p").alias("x")).collect()}
    assert got == {1: 1, 2: 0, 3: 0, 4: 0, 5: 0}


def test_extreme_range_ends_give_a_slice(spark):
    rows = spark.createDataFrame([(2147483647, -5), (-2147483648, 2147483647)], "a int, b int")
    got = rows.select(list_slice(F.array(F.lit("x")), F.col("a"), F.col("b")).alias("x")).collect()
    assert [r["x"] for r in got] == [[], ["x"]]
