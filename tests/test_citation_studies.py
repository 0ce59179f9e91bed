"""Citation studies against plain Python over the same rows."""

from collections import Counter, defaultdict
from hashlib import md5

import pytest

from trellis.plans import citation_studies as S
from trellis.plans import citations as C
from trellis.sources.tables import read_table


@pytest.fixture(scope="module")
def tables(spark, sf0001):
    return read_table(spark, sf0001, "patent_records"), read_table(spark, sf0001, "citation_edges")


@pytest.fixture(scope="module")
def rows(tables):
    return [[r.asDict() for r in t.collect()] for t in tables]


def test_ranks_solve_the_equation(tables, rows, scratch):
    ids = {p["ipatent"] for p in rows[0]} - {None}
    links = {(e["citing"], e["cited"]) for e in rows[1] if e["citing"] != e["cited"]}
    links = {(a, b) for a, b in links if a in ids and b in ids}
    made = Counter(a for a, _ in links)
    rank = dict.fromkeys(ids, 1 / len(ids))
    for _ in range(200):
        idle = sum(v for p, v in rank.items() if p not in made)
        new = dict.fromkeys(ids, (0.15 + 0.85 * idle) / len(ids))
        for a, b in links:
            new[b] += 0.85 * rank[a] / made[a]
        rank = new
    found = {r["ipatent"]: r["rank"] for r in S.citation_rank(*tables, f"{scratch}/rank").collect()}
    assert found == pytest.approx(rank, rel=1e-3)
    assert sum(found.values()) == pytest.approx(1)


def test_ranks_of_a_cycle_and_of_no_patents(spark, scratch):
    patents = spark.createDataFrame([(1,), (2,), (2,), (None,)], "ipatent long")
    edges = spark.createDataFrame([(1, 2), (2, 1), (1, 2), (1, 1), (None, 2), (2, 9)], "citing long, cited long")
    found = {r["ipatent"]: r["rank"] for r in S.citation_rank(patents, edges, f"{scratch}/cycle").collect()}
    assert found == pytest.approx({1: 0.5, 2: 0.5})
    assert S.citation_rank(patents.limit(0), edges, f"{scratch}/none").count() == 0


def test_expected_share_by_controls(tables, rows):
    last = {}
    for p in sorted(rows[0], key=lambda p: p["line_no"]):
        last[p["ipatent"]] = p
    us = {i: p for i, p in last.items() if i is not None and "US" in (p["country"] or "") and p["postate"]}
    groups = defaultdict(list)
    for i, p in us.items():
        groups[p["gyear"], p["nclass"]].append(i)
    sums = defaultdict(lambda: [0, 0, 0.0])
    for e in rows[1]:
        a, b = us.get(e["citing"]), us.get(e["cited"])
        if not a or not b or a is b or a["gyear"] is None or a["nclass"] is None:
            continue
        controls = [us[i]["postate"] for i in groups[a["gyear"], a["nclass"]] if i != a["ipatent"]]
        if controls:
            s = sums[b["postate"]]
            s[0] += 1
            s[1] += a["postate"] == b["postate"]
            s[2] += controls.count(b["postate"]) / len(controls)
    found = {r["state"]: tuple(r)[1:] for r in S.same_state_expected(*tables).collect()}
    assert found.keys() == sums.keys() and found
    for state, (n, same, chance) in sums.items():
        assert found[state] == pytest.approx((n, 100 * same / n, 100 * chance / n), abs=1e-9)


def test_sampled_percentages(tables, rows):
    us = defaultdict(list)
    for p in rows[0]:
        if p["ipatent"] is not None and "US" in (p["country"] or ""):
            us[p["ipatent"]].append(p["postate"])
    share = {i: int(md5(str(i).encode()).hexdigest()[:8], 16) / 2**32 for i in us}
    counts = defaultdict(Counter)
    for e in rows[1]:
        for a in us.get(e["citing"], ()):
            for b in us.get(e["cited"], ()):
                for f in S.SAMPLE_FRACTIONS:
                    if b and max(share[e["citing"]], share[e["cited"]]) < f:
                        counts[f, b][a == b] += 1
    full = {r["state"]: r["percent"] for r in C.same_state_percent(*tables).collect()}
    found = {(r["fraction"], r["state"]): r for r in S.sample_fraction_error(*tables).collect()}
    assert found.keys() == {(f, s) for f in S.SAMPLE_FRACTIONS for s in full}
    for (f, state), r in found.items():
        n = counts[f, state].total()
        assert r["pairs"] == n and r["full_percent"] == full[state]
        assert r["percent"] == (pytest.approx(100 * counts[f, state][True] / n) if n else None)
