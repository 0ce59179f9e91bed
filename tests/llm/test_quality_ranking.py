"""Quality scores learned from pairs, on texts made up for the test."""

import random

import pytest
from pyspark.sql import functions as F

from trellis.llm import quality_ranking as q


@pytest.fixture(scope="module")
def docs(spark):
    r = random.Random(5)
    word = lambda: "".join(r.choice("aeinrst") for _ in range(r.randint(2, 8)))
    good = lambda: " ".join(word() for _ in range(r.randint(60, 200))).capitalize() + "."
    bad = [lambda: good().upper(), lambda: " ".join([word()] * 90), lambda: good().replace(" ", "$$ "), lambda: word()]
    rows = [(i, good() if i % 4 else r.choice(bad)(), i % 4 > 0, "m") for i in range(600)]
    return spark.createDataFrame(rows, "doc_id long, text string, good boolean, score string")


def test_held_out_texts_are_told_apart(docs):
    measured = q.text_measures(docs, ["doc_id", "good"])
    model = q.learn(measured.where("doc_id % 3 != 0"))
    found = q.score(measured.where("doc_id % 3 = 0"), model, ["doc_id", "good"])
    assert found.count() == 200
    assert found.where((F.col("score") >= 0.5) == F.col("good")).count() >= 195


def test_odd_texts_and_missing_classes(spark, docs):
    odd = spark.createDataFrame([(1, None), (2, ""), (3, " \n "), (4, "é漢 " * 50_000), (4, "again")], "doc_id long, text string")
    measured = q.text_measures(docs, ["doc_id", "good"])
    for examples, low, high in ((measured, 0, 1), (measured.where("good"), 0.5, 1), (measured.where("not good"), 0, 0.5),
                                (measured.where("doc_id < 0"), 0.5, 1)):
        scores = [r["score"] for r in q.score(q.text_measures(odd, ["doc_id"]), q.learn(examples), ["doc_id"]).collect()]
        assert len(scores) == 5 and all(low <= s <= high for s in scores)
    assert q.text_measures(odd.where("doc_id < 0"), ["doc_id"]).count() == 0


def test_every_example_is_in_a_pair(spark):
    rows = [(i % 3 > 0, i * 7919, i.to_bytes(4, "big")) for i in range(60_000)]
    examples = spark.createDataFrame(rows, "good boolean, place long, passed binary")
    for kinds in (examples, examples.select((~F.col("good")).alias("good"), "place", "passed")):
        n_good = kinds.where("good").count()
        pairs = q.make_pairs(kinds, n_good, 60_000 - n_good)
        assert pairs.count() == 40_000
        assert pairs.select("won").distinct().count() == n_good
        assert pairs.select("lost").distinct().count() == 60_000 - n_good
