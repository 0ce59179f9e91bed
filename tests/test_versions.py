"""Tables that are replaced in one step."""

import os

import pytest
from pyspark.sql import functions as F

from trellis.plans.citations import same_state_fraction_job
from trellis.sources.sinks import read_key_value, write_key_value
from trellis.sources.tables import read_table
from trellis.sources.versions import current, lookup, note_of, publish


def test_a_new_version_replaces_the_old_one_and_readers_finish(spark, scratch):
    table = f"{scratch}/t"
    assert current(spark, table) is None and note_of(spark, table) is None
    first = publish(spark.range(5).toDF("id"), table, note=7)
    assert note_of(spark, table) == 7
    more = publish(first.union(spark.range(5, 8)), table)  # reads what it replaces
    assert current(spark, table).count() == more.count() == 8 and note_of(spark, table) is None
    assert first.count() == 5


def test_an_unfinished_version_stays_unseen(spark, scratch):
    table = f"{scratch}/t"
    publish(spark.range(5).toDF("id"), table)
    broken = spark.range(3).select(F.when(F.col("id") < 2, F.col("id")).otherwise(F.raise_error(F.lit("lost"))).cast("long").alias("id"))
    with pytest.raises(Exception, match="lost"):
        publish(broken, table)
    assert current(spark, table).count() == 5


def test_keyed_tables(spark, scratch):
    rows = spark.createDataFrame([("a", i % 50, i) for i in range(500)] + [(None, 1, 1)], "k string, n long, v int")
    publish(rows, f"{scratch}/t", ["k", "n"], slots=16)
    found = lookup(spark, f"{scratch}/t", k="a", n=7)
    assert sorted(r["v"] for r in found.collect()) == list(range(7, 500, 50))
    assert current(spark, f"{scratch}/t").count() == 501 and lookup(spark, f"{scratch}/t", k="b", n=7).count() == 0
    publish(rows.limit(0), f"{scratch}/t", ["k", "n"])
    assert lookup(spark, f"{scratch}/t", k="a", n=7).count() == 0
    with pytest.raises(ValueError):
        lookup(spark, f"{scratch}/none", k="a")


def test_a_rerun_replaces_the_staged_edges_and_nothing_else(spark, sf0001, scratch):
    other = f"{scratch}/edges/notes.txt"
    os.makedirs(f"{scratch}/edges")
    with open(other, "w") as file:
        file.write("not the job's own")
    tables = [read_table(spark, sf0001, t) for t in ("patent_records", "citation_edges")]
    same_state_fraction_job(*tables, f"{scratch}/edges", f"{scratch}/first")
    before = current(spark, f"{scratch}/edges").count()
    same_state_fraction_job(tables[0], tables[1].limit(9), f"{scratch}/edges", f"{scratch}/second")
    assert before > current(spark, f"{scratch}/edges").count() > 0 and os.path.exists(other)


def test_keys_may_hold_carriage_returns_and_tabs(spark, scratch):
    keys = ["a\rb", "a\tb", "\r", "", "é"]
    rows = spark.createDataFrame([(k, i) for i, k in enumerate(keys)], "key string, total long")
    write_key_value(rows, "key", "total", f"{scratch}/kv")
    assert {r["key"]: r["total"] for r in read_key_value(spark, f"{scratch}/kv", "key", "total", "long").collect()} == {
        k: i for i, k in enumerate(keys)}
