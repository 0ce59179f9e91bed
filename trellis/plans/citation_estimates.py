"""Estimates over the citations: what patents will receive in the long run, and percentages from a small sample."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trellis.operators.lookup import last_wins
from trellis.plans.citations import sample_subgraph, scan_citation_edges, scan_patent_records, us_patents
from trellis.session import run_folder
from trellis.sources.sinks import stage_table
from trellis.sources.tables import read_table

# --------------------------------------------------------------------------
# Citations in the long run
# --------------------------------------------------------------------------


def growth_by_age(counts: dict[tuple[int, int], int], last: int) -> dict[int, float]:
    """How much each further year of age has added to citations: age -> factor, only where it isn't 1.

    ``counts`` has the citations by (grant year of the cited patent, age). Each factor
    compares the same patents at two ages, all of them old enough for both.
    """
    growth = {}
    for age in sorted({a for _, a in counts if a > 0}):
        seen = [(a, n) for (year, a), n in counts.items() if year <= last - age and a <= age]
        before = sum(n for a, n in seen if a < age)
        if before:
            growth[age] = (before + sum(n for a, n in seen if a == age)) / before
    return growth


def lifetime_citations(patents: DataFrame, edges: DataFrame) -> DataFrame:
    """``(ipatent, gyear, received, lifetime)`` for every patent with a grant year.

    ``lifetime`` scales the citations received so far by what older patents still
    received at the ages that this patent has yet to reach.
    """
    years = last_wins(scan_patent_records(patents), "ipatent", "line_no", ["gyear"]).where("gyear is not null")
    links = scan_citation_edges(edges).where("citing != cited").distinct()
    aged = (links.join(years.select(F.col("ipatent").alias("citing"), F.col("gyear").alias("citing_year")), "citing")
            .groupBy("cited", "citing_year").agg(F.count(F.lit(1)).alias("n"))  # before a hot patent meets its own year
            .join(years.withColumnRenamed("ipatent", "cited"), "cited").where("citing_year >= gyear"))
    # One row per pair of years and one per year reach the driver.
    found = aged.groupBy("gyear", (F.col("citing_year") - F.col("gyear")).alias("age")).agg(F.sum("n").alias("n")).collect()
    granted = [r["gyear"] for r in years.select("gyear").distinct().collect()]
    growth = growth_by_age({(r["gyear"], r["age"]): r["n"] for r in found}, max(granted, default=0))
    factors = []
    for year in granted:
        factor = 1.0
        for age, by in growth.items():
            if age > max(granted) - year:
                factor *= by
        factors.append((year, factor))
    received = aged.groupBy(F.col("cited").alias("ipatent")).agg(F.sum("n").alias("received"))
    return (years.join(patents.sparkSession.createDataFrame(factors, "gyear int, factor double"), "gyear")
            .join(received, "ipatent", "left").withColumn("received", F.coalesce("received", F.lit(0).cast("bigint")))
            .select("ipatent", "gyear", "received", (F.col("received") * F.col("factor")).alias("lifetime")))


# --------------------------------------------------------------------------
# Same-state percentages from a sample
# --------------------------------------------------------------------------

# Of a normal distribution, 95% lie within so many standard deviations.
DEVIATIONS = 1.96


def equal_shares(sizes: dict[str, int], rows: float) -> dict[str, float]:
    """The chance of each group's rows under which all groups give equally many, ``rows`` in total.

    Groups too small for that give all they have, and the others make up for it.
    """
    chances, left = {}, rows
    for i, (group, size) in enumerate(sorted(sizes.items(), key=lambda g: (g[1], g[0]))):
        chances[group] = min(1.0, max(left, 0.0) / (len(sizes) - i) / size)
        left -= chances[group] * size
    return chances


def sample_by_state(patents: DataFrame, edges: DataFrame, rows: float, seed: int = 1) -> DataFrame:
    """About ``rows`` edges to US patents, equally many for each state: citing, cited, weight.

    ``weight`` is one over the edge's chance of being drawn. Store the result before
    using it twice: a new run over other partitions draws other edges.
    """
    states = (us_patents(patents).where("state != ''").groupBy(F.col("ipatent").alias("cited"))
              .agg(F.min("state").alias("state")))
    placed = scan_citation_edges(edges).join(states, "cited")
    sizes = {r["state"]: r["count"] for r in placed.groupBy("state").count().collect()}  # one row per state
    chances = patents.sparkSession.createDataFrame([*equal_shares(sizes, rows).items()], "state string, chance double")
    return (placed.join(chances, "state").where(F.rand(seed) < F.col("chance"))
            .select("citing", "cited", (1 / F.col("chance")).alias("weight")))


def same_state_estimate(patents: DataFrame, edges: DataFrame, folder: str) -> DataFrame:
    """``(state, sampled, percent, low, high)``: same-state percentages and their 95% ranges from few edges.

    The sample is three quarters as large as ``sample_subgraph``. Drawing equally many
    edges for each state serves small states as well as large ones; the edges and
    their weights are stored as a table in the new ``folder``.
    """
    rows = 0.75 * sample_subgraph(patents, edges).count()
    sample = stage_table(sample_by_state(patents, edges, rows), folder)
    us = us_patents(patents)
    pairs = (sample.join(us.select(F.col("ipatent").alias("citing"), F.col("state").alias("citing_state")), "citing")
             .join(us.where("state != ''").select(F.col("ipatent").alias("cited"), "state"), "cited"))
    same = F.when(F.col("citing_state") == F.col("state"), F.col("weight")).otherwise(0.0)
    sums = pairs.groupBy("state").agg(F.count(F.lit(1)).alias("sampled"), F.sum("weight").alias("w"),
                                      F.sum(F.col("weight") * F.col("weight")).alias("w2"), F.sum(same).alias("same"))
    # Wilson's range, with the number of pairs that equal weights would need for the same precision.
    p, n, z2 = F.col("same") / F.col("w"), F.col("w") * F.col("w") / F.col("w2"), DEVIATIONS ** 2
    middle = (p + z2 / (2 * n)) / (1 + z2 / n)
    reach = DEVIATIONS * F.sqrt(p * (1 - p) / n + z2 / (4 * n * n)) / (1 + z2 / n)
    percent = F.least(100 * p, F.lit(100.0))
    return sums.select("state", "sampled", percent.alias("percent"),
                       F.greatest(F.lit(0.0), F.least(percent, 100 * (middle - reach))).alias("low"),
                       F.least(F.lit(100.0), F.greatest(percent, 100 * (middle + reach))).alias("high"))


def _inputs(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, folder, "patent_records"), read_table(spark, folder, "citation_edges")


def run_lifetime_citations(spark: SparkSession, folder: str) -> DataFrame:
    return lifetime_citations(*_inputs(spark, folder))


def run_same_state_estimate(spark: SparkSession, folder: str) -> DataFrame:
    return same_state_estimate(*_inputs(spark, folder), run_folder(spark, "sampled-edges"))
