"""Studies over the citation graph: importance, chance-corrected and sampled same-state shares.

As in ``plans.citations``, edges join the citing end first and are counted before
they meet the cited end, so a patent cited by a third of all edges is a few rows
by then.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trellis.functions.sampling import id_hash32
from trellis.operators.lookup import last_wins
from trellis.plans.citations import same_state_percent, scan_citation_edges, scan_patent_records, us_patents
from trellis.session import join_path, run_folder
from trellis.sources.sinks import stage_table
from trellis.sources.tables import read_table

DAMPING = 0.85
# Bound on the relative error of every rank before they are scaled to sum to one.
RANK_TOLERANCE = 2e-4

SAMPLE_FRACTIONS = [0.01, 0.05, 0.1, 0.25, 0.5]


def citation_rank(patents: DataFrame, edges: DataFrame, folder: str, damping: float = DAMPING,
                  tolerance: float = RANK_TOLERANCE) -> DataFrame:
    """PageRank of every patent over distinct citations between different patents.

    Patents that cite nothing spread their rank evenly, which adds the same amount
    to every patent. Ranks are therefore proportional to ``x = 1 + damping * S(x)``,
    where ``S`` passes each value on in equal parts to the patents cited. ``x`` is the
    sum of what arrives after 0, 1, 2, ... steps. Once no patent receives more than
    ``tolerance`` in a step, all later steps together add less than that share of
    any ``x``. Each step is a table under ``folder``.
    """
    spark = patents.sparkSession
    ids = stage_table(scan_patent_records(patents).select("ipatent").distinct(), join_path(folder, "patents"))
    links = (scan_citation_edges(edges).where("citing != cited").distinct()
             .join(ids.withColumnRenamed("ipatent", "citing"), "citing", "left_semi")
             .join(ids.withColumnRenamed("ipatent", "cited"), "cited", "left_semi"))
    links = stage_table(links, join_path(folder, "links"))
    made = links.groupBy("citing").agg(F.count(F.lit(1)).alias("n"))

    steps = [join_path(folder, "step-0")]
    arrived = stage_table(ids.select("ipatent", F.lit(1.0).alias("part")), steps[0])
    while (arrived.agg(F.max("part")).first()[0] or 0.0) > tolerance:
        passed = made.join(arrived, made["citing"] == arrived["ipatent"]).select(
            "citing", (F.col("part") * damping / F.col("n")).alias("part"))
        steps.append(join_path(folder, f"step-{len(steps)}"))
        arrived = stage_table(links.join(passed, "citing").groupBy(F.col("cited").alias("ipatent"))
                              .agg(F.sum("part").alias("part")), steps[-1])
    sums = stage_table(spark.read.parquet(*steps).groupBy("ipatent").agg(F.sum("part").alias("x")),
                       join_path(folder, "sums"))
    total = sums.agg(F.sum("x")).first()[0]
    return sums.select("ipatent", (F.col("x") / F.lit(total)).alias("rank"))


def same_state_expected(patents: DataFrame, edges: DataFrame) -> DataFrame:
    """Per cited US state: the same-state percentage, and the one expected by chance.

    The controls of an edge are the other US patents of the citing patent's grant
    year and class; the chance is their share in the cited state. Edges without
    controls are left out.
    """
    us = (last_wins(scan_patent_records(patents), "ipatent", "line_no", ["country", "postate", "gyear", "nclass"])
          .where(F.col("country").contains("US") & (F.col("postate") != "")))
    peers = us.where("gyear IS NOT NULL AND nclass IS NOT NULL")
    in_state = peers.groupBy("gyear", "nclass", F.col("postate").alias("state")).agg(F.count(F.lit(1)).alias("in_state"))
    in_all = in_state.groupBy("gyear", "nclass").agg(F.sum("in_state").alias("in_all")).where("in_all > 1")

    citing = peers.select(F.col("ipatent").alias("citing"), "gyear", "nclass", F.col("postate").alias("citing_state"))
    cited = us.select(F.col("ipatent").alias("cited"), F.col("postate").alias("state"))
    group = ["gyear", "nclass", "citing_state"]
    counted = (scan_citation_edges(edges).where("citing != cited").join(citing, "citing")
               .groupBy("cited", *group).agg(F.count(F.lit(1)).alias("n"))
               .join(cited, "cited").groupBy("state", *group).agg(F.sum("n").alias("n")))
    same = (F.col("citing_state") == F.col("state")).cast("int")
    chance = (F.coalesce("in_state", F.lit(0)) - same) / (F.col("in_all") - 1)
    return (counted.join(in_all, ["gyear", "nclass"]).join(in_state, ["gyear", "nclass", "state"], "left")
            .groupBy("state").agg(F.sum("n").alias("edges"), F.sum(F.col("n") * same).alias("same"),
                                  F.sum(F.col("n") * chance).alias("expected"))
            .select("state", "edges", (100 * F.col("same") / F.col("edges")).alias("percent"),
                    (100 * F.col("expected") / F.col("edges")).alias("expected_percent")))


def sample_fraction_error(patents: DataFrame, edges: DataFrame, fractions: list[float] = SAMPLE_FRACTIONS) -> DataFrame:
    """Same-state percentages over hash samples of the patents, beside the full ones.

    A pair is in a sample when both its patents are. Samples are nested, so one
    number per patent, how many of the ``fractions`` are too small for it, decides
    all of them, and the edges are read once.
    """
    fractions = sorted(fractions)
    share = id_hash32("ipatent") / F.lit(1 << 32)
    missed = sum((share >= F.lit(f)).cast("int") for f in fractions)
    us = us_patents(patents).select("ipatent", "state", missed.alias("missed"))
    citing = us.select(F.col("ipatent").alias("citing"), F.col("state").alias("citing_state"),
                       F.col("missed").alias("citing_missed")).where(F.col("citing_missed") < len(fractions))
    cited = us.where("state != ''").withColumnRenamed("ipatent", "cited")
    per_cited = (scan_citation_edges(edges).join(citing, "citing")
                 .groupBy("cited", "citing_state", "citing_missed").agg(F.count(F.lit(1)).alias("n")))
    sampled = per_cited.join(cited, "cited").withColumn("missed", F.greatest("missed", "citing_missed"))
    same = F.coalesce((F.col("citing_state") == F.col("state")).cast("int"), F.lit(0))
    levels = F.explode(F.array(*[F.struct(F.lit(i).alias("i"), F.lit(f).alias("fraction"))
                                 for i, f in enumerate(fractions)])).alias("level")
    counts = (sampled.groupBy("state", "missed").agg(F.sum("n").alias("n"), F.sum(F.col("n") * same).alias("same"))
              .select("*", levels).where("missed <= level.i")
              .groupBy("state", "level.fraction").agg(F.sum("n").alias("pairs"), F.sum("same").alias("same")))
    full = same_state_percent(patents, edges).select("state", F.col("percent").alias("full_percent"), levels)
    return (full.select("state", "full_percent", "level.fraction").join(counts, ["state", "fraction"], "left")
            .select("fraction", "state", F.coalesce("pairs", F.lit(0)).alias("pairs"),
                    (F.col("same") / F.col("pairs") * 100.0).alias("percent"), "full_percent"))


def _side_measures(links: DataFrame, facts: DataFrame, own: str, other: str, year: str) -> DataFrame:
    """Per ``own`` patent, what the patents at the ``other`` end of its citations add up to.

    Links are counted per class and assignee of the other end before they meet their own
    patent, so a patent cited by a third of all links is a few rows by then.
    """
    others = facts.withColumnRenamed("ipatent", other).withColumn("known", F.lit(1))
    groups = (links.join(others, other, "left").groupBy(own, "nclass", "assignee")
              .agg(F.count(F.lit(1)).alias("n"), F.sum("known").alias("known"), F.sum(year).alias("years"),
                   F.count(year).alias("dated")))
    mine = facts.select(F.col("ipatent").alias(own), F.col("assignee").alias("_mine"))
    per_class = groups.join(mine, own).groupBy(own, "nclass").agg(
        F.sum("n").alias("n"), F.sum("known").alias("known"), F.sum("years").alias("years"), F.sum("dated").alias("dated"),
        F.sum(F.when(F.col("_mine") == F.col("assignee"), F.col("n"))).alias("self"),
        F.sum(F.when(F.col("assignee").isNotNull(), F.col("n"))).alias("assigned"))
    classed = F.when(F.col("nclass").isNotNull(), F.col("n").cast("double"))
    return per_class.groupBy(F.col(own).alias("ipatent")).agg(
        F.sum("n").alias("n"), F.coalesce(F.sum("known"), F.lit(0)).alias("known"),
        (F.sum("years") / F.nullif(F.sum("dated"), F.lit(0))).alias("mean_year"),
        F.coalesce(F.sum("self"), F.lit(0)).alias("self"), F.sum("assigned").alias("assigned"),
        (1 - F.sum(classed * classed) / F.pow(F.sum(classed), F.lit(2))).alias("spread"))


def patent_measures(patents: DataFrame, edges: DataFrame) -> DataFrame:
    """The derived columns of the patent file, rebuilt from distinct citations for every patent.

    ``original`` and ``general`` are one minus the concentration of classes among the
    patents cited and citing. The four self-citation shares have all citations (lower
    bound) or those whose other end has an assignee (upper bound) below the line. Shares
    and means of nothing are null, and so are self-citation shares without an assignee.
    """
    facts = last_wins(scan_patent_records(patents), "ipatent", "line_no", ["gyear", "appyear", "nclass", "assignee"])
    links = scan_citation_edges(edges).distinct()
    made = _side_measures(links, facts, "citing", "cited", "gyear").alias("made")
    received = _side_measures(links, facts, "cited", "citing", "appyear").alias("received")

    def self_share(side: str, below: str) -> Column:
        return F.when(F.col("assignee").isNotNull(), F.col(f"{side}.self") / F.col(f"{side}.{below}"))

    return facts.join(made, "ipatent", "left").join(received, "ipatent", "left").select(
        "ipatent", F.coalesce("made.n", F.lit(0)).alias("cmade"), F.coalesce("received.n", F.lit(0)).alias("creceive"),
        (F.col("made.known") / F.col("made.n")).alias("ratiocit"), F.col("received.spread").alias("general"),
        F.col("made.spread").alias("original"), (F.col("received.mean_year") - F.col("appyear")).alias("fwdaplag"),
        (F.col("gyear") - F.col("made.mean_year")).alias("bckgtlag"),
        self_share("made", "assigned").alias("selfctub"), self_share("made", "n").alias("selfctlb"),
        self_share("received", "assigned").alias("secdupbd"), self_share("received", "n").alias("secdlwbd"))


# --------------------------------------------------------------------------
# Runners over a folder of input tables: (spark, folder) -> DataFrame
# --------------------------------------------------------------------------


def _inputs(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, folder, "patent_records"), read_table(spark, folder, "citation_edges")


def run_citation_rank(spark: SparkSession, folder: str) -> DataFrame:
    return citation_rank(*_inputs(spark, folder), run_folder(spark, "citation_rank"))


def run_same_state_expected(spark: SparkSession, folder: str) -> DataFrame:
    return same_state_expected(*_inputs(spark, folder))


def run_sample_fraction_error(spark: SparkSession, folder: str) -> DataFrame:
    return sample_fraction_error(*_inputs(spark, folder))


def run_patent_measures(spark: SparkSession, folder: str) -> DataFrame:
    return patent_measures(*_inputs(spark, folder))
