"""Connected components of small graphs."""

from trellis.operators.components import connected_components, cycle_groups
from trellis.session import run_folder


def test_components_of_a_chain_and_a_star(spark):
    edges = [(i, i + 1) for i in range(50)] + [(100, 100 + i) for i in range(1, 50)] + [(7, 7), (None, 3)]
    found = connected_components(spark.createDataFrame(edges, "a long, b long"), run_folder(spark, "t"))
    assert {(r["id"], r["component"]) for r in found.collect()} == {(i, 0) for i in range(51)} | {(i, 100) for i in range(100, 150)}


def test_cycles_one_behind_the_other(spark):
    # Ten cycles of three in a row, joined by paths, with a tail at either end.
    edges = [(-1, 0), (-2, -1), (7, 7), (900, 901)]
    for i in range(0, 100, 10):
        edges += [(i, i + 1), (i + 1, i + 2), (i + 2, i), (i + 2, i + 5), (i + 5, i + 10)]
    found = cycle_groups(spark.createDataFrame(edges, "a long, b long"), run_folder(spark, "t"))
    groups = {}
    for r in found.collect():
        groups.setdefault(r["component"], set()).add(r["id"])
    assert {frozenset(g) for g in groups.values() if len(g) > 1} == {frozenset((i, i + 1, i + 2)) for i in range(0, 100, 10)}
    assert all(c in g for c, g in groups.items())
