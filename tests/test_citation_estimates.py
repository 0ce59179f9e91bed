"""Lifetime citations and sampled percentages, against plain Python and the full results."""

import math

import pytest

from trellis.plans.citation_estimates import equal_shares, lifetime_citations, same_state_estimate
from trellis.plans.citations import same_state_percent, same_state_sampled_job, sample_subgraph
from trellis.session import run_folder
from trellis.sources.tables import read_table


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_lifetime_citations(spark, data_root, folder):
    patents, edges = [read_table(spark, f"{data_root}/{folder}", t) for t in ("patent_records", "citation_edges")]
    year = {r["ipatent"]: r["gyear"] for r in patents.where("ipatent is not null").orderBy("line_no").collect()}
    year = {p: y for p, y in year.items() if y is not None}
    ages = [(b, year[a] - year[b]) for a, b in {tuple(e) for e in edges.collect()} if a != b and a in year and b in year and year[a] >= year[b]]
    first, last = min(year.values()), max(year.values())

    def growth(a):
        until = lambda b: sum(year[p] <= last - a and age <= b for p, age in ages)
        return until(a) / until(a - 1) if until(a - 1) else 1

    factors = {a: growth(a) for a in range(1, last - first + 1)}
    got = {r["ipatent"]: r for r in lifetime_citations(patents, edges).collect()}
    assert got.keys() == year.keys()
    received = {p: 0 for p in year}
    for p, _ in ages:
        received[p] += 1
    for p, y in year.items():
        expected = received[p] * math.prod(f for a, f in factors.items() if a > last - y)
        assert (got[p]["gyear"], got[p]["received"]) == (y, received[p]) and got[p]["lifetime"] == pytest.approx(expected)


def test_equal_shares():
    assert equal_shares({"a": 10, "b": 100, "c": 1000}, 110) == {"a": 1.0, "b": 0.5, "c": 0.05}
    assert equal_shares({"a": 10}, 50) == {"a": 1.0} and equal_shares({}, 5) == {}


def test_estimates_from_a_sample(spark, data_root, scratch):
    tables = [read_table(spark, f"{data_root}/sf0.1", t) for t in ("patent_records", "citation_edges")]
    rows = same_state_estimate(*tables, f"{scratch}/sample").collect()
    most = sample_subgraph(*tables).count()
    assert most / 2 <= spark.read.parquet(f"{scratch}/sample").count() <= most
    full = {r["state"]: r["percent"] for r in same_state_percent(*tables).collect()}
    assert all(0 <= r["low"] <= r["percent"] <= r["high"] <= 100 for r in rows)
    assert all(r["high"] - r["low"] <= 250 / math.sqrt(r["sampled"]) for r in rows)
    assert sum(r["low"] <= full[r["state"]] <= r["high"] for r in rows) >= 0.8 * len(rows) > 20
    plain = {r["state"]: r["percent"] for r in same_state_sampled_job(*tables, run_folder(spark, "t")).collect()}
    both = [r for r in rows if r["state"] in plain]
    error = lambda of: sum(abs(of(r) - full[r["state"]]) for r in both) / len(both)
    assert error(lambda r: r["percent"]) < error(lambda r: plain[r["state"]])
