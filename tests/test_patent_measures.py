"""The patent file's derived columns, rebuilt from citations, against plain Python."""

from collections import Counter

import pytest

from trellis.plans.citation_studies import patent_measures
from trellis.sources.tables import read_table


def _mean(values):
    values = [v for v in values if v is not None]
    return sum(values) / len(values) if values else None


def _minus(a, b):
    return None if a is None or b is None else a - b


def _spread(classes):
    counts = Counter(c for c in classes if c is not None)
    total = sum(counts.values())
    return 1 - sum((n / total) ** 2 for n in counts.values()) if total else None


def _measures(patents, edges):
    last = {p["ipatent"]: p for p in sorted(patents, key=lambda p: p["line_no"]) if p["ipatent"] is not None}
    nobody = dict.fromkeys(["gyear", "appyear", "nclass", "assignee"])
    made, received = {i: [] for i in last}, {i: [] for i in last}
    for a, b in {(e["citing"], e["cited"]) for e in edges if None not in (e["citing"], e["cited"])}:
        made.get(a, []).append(last.get(b, nobody))
        received.get(b, []).append(last.get(a, nobody))

    def shares(own, others):
        own_kind = sum(o["assignee"] == own["assignee"] for o in others)
        assigned = sum(o["assignee"] is not None for o in others)
        if own["assignee"] is None:
            return None, None
        return own_kind / assigned if assigned else None, own_kind / len(others) if others else None

    return {i: (len(made[i]), len(received[i]), _mean([float(o is not nobody) for o in made[i]]),
                _spread(o["nclass"] for o in received[i]), _spread(o["nclass"] for o in made[i]),
                _minus(_mean(o["appyear"] for o in received[i]), p["appyear"]),
                _minus(p["gyear"], _mean(o["gyear"] for o in made[i])), *shares(p, made[i]), *shares(p, received[i]))
            for i, p in last.items()}


@pytest.mark.parametrize("folder", ["sf0001", "odd_dir"])
def test_same_as_plain_python(spark, folder, request):
    tables = [read_table(spark, request.getfixturevalue(folder), t) for t in ("patent_records", "citation_edges")]
    want = _measures(*[[r.asDict() for r in t.collect()] for t in tables])
    got = {r["ipatent"]: tuple(r)[1:] for r in patent_measures(*tables).collect()}
    assert got.keys() == want.keys() and len(want) > 0
    for i, values in want.items():
        assert got[i] == pytest.approx(values, abs=1e-9), i


def test_hand_worked_patent(spark):
    patents = spark.createDataFrame(
        [(1, 1, 1990, 1988, "a", "X"), (2, 2, 1980, 1979, "a", "X"), (3, 3, 1970, None, "b", None), (4, 4, None, 1999, None, "Y")],
        "line_no long, ipatent long, gyear int, appyear int, nclass string, assignee string")
    edges = spark.createDataFrame([(1, 2), (1, 2), (1, 3), (1, 9), (4, 1), (None, 1)], "citing long, cited long")
    got = {r["ipatent"]: r.asDict() for r in patent_measures(patents, edges).collect()}
    assert got[1] == {"ipatent": 1, "cmade": 3, "creceive": 1, "ratiocit": pytest.approx(2 / 3), "general": None,
                      "original": 0.5, "fwdaplag": 11, "bckgtlag": 15, "selfctub": 1, "selfctlb": pytest.approx(1 / 3),
                      "secdupbd": 0, "secdlwbd": 0}
    assert got[3]["creceive"] == 1 and got[3]["secdlwbd"] is None and got[4]["bckgtlag"] is None
