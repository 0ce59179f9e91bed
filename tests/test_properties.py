"""Property checks: Spark expressions against plain-Python statements of the same rules.

Each test draws a batch of examples with hypothesis and evaluates the whole
batch in one Spark job.
"""

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from test_photos_golden import _python_sanitize
from trellis.functions.photos import sanitize_filename
from trellis.operators.lists import list_slice
from trellis.sources.tables import read_table

SETTINGS = settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))


def _inclusive_range(values, start, end):
    n = len(values)
    s = 0 if start is None else start
    e = -1 if end is None else end
    lo = s if s >= 0 else max(n + s, 0)
    hi = min(e, n - 1) if e >= 0 else n + e
    return values[lo:hi + 1] if lo <= hi else []


offsets = st.one_of(st.none(), st.integers(-12, 12))


@SETTINGS
@given(st.lists(st.tuples(st.lists(st.text("abc", max_size=2), max_size=8), offsets, offsets),
                min_size=20, max_size=60))
def test_list_slice_matches_inclusive_range(spark, cases):
    df = spark.createDataFrame([(i, v, s, e) for i, (v, s, e) in enumerate(cases)],
                               "i int, v array<string>, s int, e int")
    got = {r["i"]: r["out"] for r in df.select("i", list_slice(F.col("v"), F.col("s"), F.col("e")).alias("out")).collect()}
    for i, (v, s, e) in enumerate(cases):
        assert got[i] == _inclusive_range(v, s, e), (v, s, e)


def _python_int32(text):
    if not re.fullmatch(r"[+-]?[0-9]+", text, flags=re.ASCII):
        return None
    value = int(text)
    return value if -2 ** 31 <= value < 2 ** 31 else None


int_texts = st.one_of(st.integers(-2 ** 33, 2 ** 33).map(str),
                      st.text("+-0123456789 .,a\t", max_size=12),
                      st.integers(0, 2 ** 31).map(lambda v: "+" + "0" * 3 + str(v)))


name_chars = st.sampled_from(list("aZ09._- /\\\t") + ["é", "ß", "ﬁ", "Ａ", "車", "\x1c", "..", "__"])


@SETTINGS
@given(st.lists(st.lists(name_chars, max_size=10).map("".join), min_size=30, max_size=80))
def test_sanitize_matches_python(spark, names):
    df = spark.createDataFrame([(i, n) for i, n in enumerate(names)], "i int, n string")
    got = {r["i"]: r["s"] for r in df.select("i", sanitize_filename("n").alias("s")).collect()}
    for i, n in enumerate(names):
        assert got[i] == _python_sanitize(n), n
