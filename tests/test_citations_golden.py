"""Hand-checked citation cases, laws the counts obey, and plan shape."""

import contextlib
import io

import pytest
from pyspark.sql import functions as F

from trellis.plans import citations as C
from trellis.sources.tables import PATENT_FIELDS, read_table

# A small made-up patent table: foreign patents, a US patent without a state,
# and citations that dangle at either end.
PATENTS = [(1, "US", "CA"), (2, "US", "CA"), (3, "US", "NY"), (4, "US", "TX"), (5, "JP", None), (6, "US", None)]
EDGES = [(2, 1), (3, 1), (5, 1), (99, 1), (6, 1), (1, 2), (1, 3), (4, 3), (3, 4), (1, 5), (1, 6), (1, 98)]


@pytest.fixture()
def small(spark):
    patents = spark.createDataFrame(
        [(i, pid, c, s) for i, (pid, c, s) in enumerate(PATENTS)],
        "line_no long, ipatent long, country string, postate string")
    edges = spark.createDataFrame(EDGES, "citing long, cited long")
    return patents, edges


def _rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_us_only_counts_and_percent(small):
    patents, edges = small
    assert _rows(C.same_state_counts(patents, edges), "state", "total", "same") == [
        ("CA", 4, 2), ("NY", 2, 0), ("TX", 1, 0)]
    assert _rows(C.same_state_percent(patents, edges), "state", "percent") == [
        ("CA", 50.0), ("NY", 0.0), ("TX", 0.0)]


def test_all_edges_fraction_differs(small):
    patents, edges = small
    assert _rows(C.same_state_fraction_counts(patents, edges), "state", "total", "same") == [
        ("CA", 6, 2), ("NY", 2, 0), ("TX", 1, 0)]
    fractions = dict(_rows(C.same_state_fraction(patents, edges), "state", "fraction"))
    assert fractions["CA"] == pytest.approx(0.33333334, rel=1e-7)
    assert fractions["NY"] == 0.0


def test_sampled_subgraph_doubles_inner_edges(spark, small):
    patents, edges = small
    sampled = patents.where("ipatent <= 3")
    bag = C.sample_subgraph(sampled, edges, fraction=1.0)
    assert bag.count() == 16
    assert bag.distinct().count() == 12
    assert _rows(C.same_state_sampled_counts(sampled, bag), "state", "total", "same") == [("CA", 6, 4), ("NY", 2, 0)]
    assert C.sample_subgraph(patents, edges, fraction=0.0).count() == 0


def test_bags_of_edges_and_lines_per_sampled_patent(spark, small):
    patents, edges = small
    twice = patents.union(spark.createDataFrame([(9, 2, "US", "NY")], patents.schema))
    found = {r["patent"]: ([tuple(e) for e in r["edges"]], r["lines"])
             for r in C.cogroup_edges_with_sample(twice.where("ipatent <= 3"), edges, fraction=1.0).collect()}
    assert found == {1: ([(1, 2), (1, 3), (1, 5), (1, 6), (1, 98)], [0]), 2: ([(2, 1)], [1, 9]), 3: ([(3, 1), (3, 4)], [2])}


def test_repeated_ids_multiply_pairs_and_last_line_wins(spark):
    patents = spark.createDataFrame(
        [(0, None, "COUNTRY", "POSTATE"), (1, 1, "US", "CA"), (2, 2, "AUS", "CA "), (3, 1, "US", "CA"),
         (4, 3, "us", "CA"), (5, 2, "AUS", "NY")],
        "line_no long, ipatent long, country string, postate string")
    edges = spark.createDataFrame([(None, None), (2, 1), (3, 1), (1, None)], "citing long, cited long")
    # US filter: AUS counts, 'us' does not; patent 1 has two US rows, patent 2 two AUS rows.
    # States compare exactly, so 'CA ' is not 'CA' and no pair is same-state.
    counts = _rows(C.same_state_counts(patents, edges), "state", "total", "same")
    assert counts == [("CA", 4, 0)]
    # Fraction: patent 2's last line says NY; 3 has state CA, any country.
    fcounts = _rows(C.same_state_fraction_counts(patents, edges), "state", "total", "same")
    assert fcounts == [("CA", 2, 1)]


def test_count_laws_on_sample_tables(spark, sf001):
    patents, edges = read_table(spark, sf001, "patent_records"), read_table(spark, sf001, "citation_edges")
    counts = C.same_state_counts(patents, edges)
    assert counts.where((F.col("same") < 0) | (F.col("same") > F.col("total")) | (F.col("total") < 1)).count() == 0
    pairs = C.state_pairs(patents, edges).where(F.col("cited_state").isNotNull() & (F.col("cited_state") != ""))
    assert counts.agg(F.sum("total")).first()[0] == pairs.count()
    by_year = C.same_state_percent_by_year(patents, edges).groupBy("state").agg(
        F.sum("total").alias("total"), F.sum("same").alias("same"))
    cited_with_year = (patents.where(F.col("gyear").isNull()).count() == 0)
    if cited_with_year:
        assert sorted(map(tuple, by_year.collect())) == sorted(map(tuple, counts.collect()))
    matrix = C.state_citation_matrix(patents, edges).where(F.col("cited_state") == F.col("citing_state"))
    frac = C.same_state_fraction_counts(patents, edges)
    diag = {r["cited_state"]: r["edges"] for r in matrix.collect()}
    for r in frac.collect():
        assert diag.get(r["state"], 0) == r["same"]


def test_sampled_counts_are_twice_the_induced_subgraph(spark, sf001):
    patents, edges = read_table(spark, sf001, "patent_records"), read_table(spark, sf001, "citation_edges")
    sample = C.sample_patents(patents)
    ids = sample.select("ipatent").distinct()
    doubled = C.same_state_sampled_counts(sample, C.sample_subgraph(patents, edges))
    induced = (edges.join(ids.withColumnRenamed("ipatent", "citing"), "citing", "left_semi")
               .join(ids.withColumnRenamed("ipatent", "cited"), "cited", "left_semi"))
    once = C.same_state_counts(sample, induced)
    got = sorted((r["state"], r["total"], r["same"]) for r in doubled.collect())
    want = sorted((r["state"], 2 * r["total"], 2 * r["same"]) for r in once.collect())
    assert got == want and got


def test_hash_sample_is_repeatable_and_near_five_percent(spark, sf001):
    patents = read_table(spark, sf001, "patent_records")
    a = sorted(r[0] for r in C.sample_patents(patents).select("line_no").collect())
    b = sorted(r[0] for r in C.sample_patents(patents.repartition(7)).select("line_no").collect())
    assert a == b
    n = C.scan_patent_records(patents).count()
    assert 0.03 * n < len(a) < 0.07 * n


def test_bernoulli_sample_within_bounds(spark, sf001):
    patents = read_table(spark, sf001, "patent_records")
    n = C.scan_patent_records(patents).count()
    sample = C.bernoulli_sample_patents(patents)
    k = sample.count()
    assert abs(k - 0.05 * n) <= 5 * (0.0475 * n) ** 0.5 + 2
    source = patents.select("line_no", "ipatent", "country", "postate").alias("src")
    cond = [F.col(f"s.{c}").eqNullSafe(F.col(f"src.{c}")) for c in ("line_no", "ipatent", "country", "postate")]
    assert sample.alias("s").join(source, cond, "left_anti").count() == 0
    assert sample.select("line_no").distinct().count() == k


def test_results_do_not_depend_on_partitioning(spark, sf001):
    patents, edges = read_table(spark, sf001, "patent_records"), read_table(spark, sf001, "citation_edges")
    base = sorted(map(tuple, C.same_state_fraction_counts(patents, edges).collect()))
    shuffled = C.same_state_fraction_counts(patents.repartition(3), edges.repartition(11))
    assert sorted(map(tuple, shuffled.collect())) == base


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize("job", [C.same_state_percent, C.same_state_counts, C.same_state_fraction,
                                 C.sample_subgraph, C.state_citation_matrix, C.citations_received])
def test_plans_stay_in_the_jvm_without_cartesian_products(spark, sf001, job):
    patents, edges = read_table(spark, sf001, "patent_records"), read_table(spark, sf001, "citation_edges")
    plan = _plan(job(patents, edges))
    for node in ("PythonUDF", "BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert node not in plan
    assert "PushedFilters" in plan


@pytest.mark.parametrize("job", [C.enrich_citation_edges, C.state_pairs])
def test_hot_cited_patent_is_split(spark, job):
    """One patent is cited by a third of all edges; its join partition is read by several tasks."""
    patents = spark.range(200_000).select(
        F.col("id").alias("line_no"), F.col("id").alias("ipatent"), F.lit("US").alias("country"),
        F.concat(F.lit("S"), F.col("id") % 50).alias("postate"),
        *[F.lit(None).cast(f.dataType).alias(f.name) for f in PATENT_FIELDS.fields
          if f.name not in ("ipatent", "country", "postate", "line_no")])
    edges = spark.range(400_000).select(
        (F.xxhash64("id") % 100_000 + 100_000).alias("citing"), F.when(F.col("id") % 3 == 0, 7).otherwise(F.col("id") % 200_000).alias("cited"))
    small = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
             "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
             "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
             "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5"}
    before = {k: spark.conf.get(k, None) for k in small}
    try:
        for k, v in small.items():
            spark.conf.set(k, v)
        df = job(patents, edges)
        df.collect()
        assert "skew=true" in df._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)
