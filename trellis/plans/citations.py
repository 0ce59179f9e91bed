"""Citation analytics over a patent table and a citation edge list.

Two same-state measures exist and differ on purpose:

* the US-only percentage (``same_state_percent``): pairs of an edge with a US
  patent row at *both* ends, every matching row counting (a repeated id
  multiplies pairs), states compared exactly;
* the all-edges fraction (``same_state_fraction``): every edge, states from a
  last-line-wins lookup, trimmed, unknown ends counting as an empty state.

Scale notes. One cited patent can be the target of a third of all edges. The
count plans therefore join the citing end first and aggregate to
``(cited, citing_state, n)`` before touching the cited end: partial
aggregation collapses the hot key map-side, so the second join and the final
aggregate see at most one row per (cited patent, citing state). Joins that must
keep one row per edge (enrichment, pair listing, dangling-edge checks) are plain
joins: adaptive execution splits the partition of a hot cited patent over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trellis.functions.sampling import SAMPLE_FRACTION, in_hash_sample
from trellis.functions.text import trim_space
from trellis.operators.lookup import last_wins
from trellis.session import join_path, run_folder, table_folder
from trellis.sources.sinks import read_delimited, stage_table, write_delimited, write_key_value
from trellis.sources.tables import PATENT_FIELDS, CITATION_FIELDS, read_table
from trellis.sources.versions import publish

PATENT_COLUMNS = [f.name for f in PATENT_FIELDS.fields]

# --------------------------------------------------------------------------
# Scans and filters
# --------------------------------------------------------------------------


def scan_patent_records(patents: DataFrame) -> DataFrame:
    """Patent lines with an id; header lines (null id) are dropped, nothing else changes."""
    return patents.where(F.col("ipatent").isNotNull())


def scan_citation_edges(edges: DataFrame) -> DataFrame:
    """Edges with both ends present; repeats and self-citations stay."""
    return edges.where(F.col("citing").isNotNull() & F.col("cited").isNotNull()).select("citing", "cited")


def us_patents(patents: DataFrame) -> DataFrame:
    """Rows whose country contains ``US`` (case-sensitive, so ``AUS`` counts)."""
    return (scan_patent_records(patents)
            .where(F.col("country").contains("US"))
            .select("line_no", "ipatent", "country", F.col("postate").alias("state")))


def state_lookup(patents: DataFrame) -> DataFrame:
    """ipatent -> state of its last line, trimmed; a null state becomes empty."""
    last = last_wins(scan_patent_records(patents), "ipatent", "line_no", ["postate"])
    return last.select("ipatent", F.coalesce(trim_space("postate"), F.lit("")).alias("state"))


def country_lookup(patents: DataFrame) -> DataFrame:
    """ipatent -> country of its last line, unchanged."""
    return last_wins(scan_patent_records(patents), "ipatent", "line_no", ["country"])


# --------------------------------------------------------------------------
# US-only same-state counts (pairs with US rows at both ends)
# --------------------------------------------------------------------------


def state_pairs(patents: DataFrame, edges: DataFrame) -> DataFrame:
    """Every (edge, US row for cited, US row for citing) combination, before grouping."""
    us = us_patents(patents)
    citing = us.select(F.col("ipatent").alias("citing"), F.col("state").alias("citing_state"))
    cited = us.select(F.col("ipatent").alias("cited"), F.col("state").alias("cited_state"))
    e = scan_citation_edges(edges)
    with_citing = e.join(citing, "citing")
    return (with_citing.join(cited, "cited")
            .select("cited", "citing", "cited_state", "citing_state"))


def _pairs_per_cited(patents: DataFrame, edges: DataFrame) -> DataFrame:
    """(cited, citing_state, n): pairs counted per cited patent and citing state."""
    us = us_patents(patents)
    citing = us.select(F.col("ipatent").alias("citing"), F.col("state").alias("citing_state"))
    return (scan_citation_edges(edges)
            .join(citing, "citing")
            .groupBy("cited", "citing_state")
            .agg(F.count(F.lit(1)).alias("n")))


def _total_and_same():
    """Aggregates over (cited_state, citing_state, n) rows: all pairs and equal-state pairs."""
    same = F.when(F.col("citing_state") == F.col("cited_state"), F.col("n")).otherwise(F.lit(0))
    return [F.sum("n").cast("bigint").alias("total"), F.sum(same).cast("bigint").alias("same")]


def same_state_counts(patents: DataFrame, edges: DataFrame) -> DataFrame:
    """Per cited state: total pairs and same-state pairs (US rows at both ends)."""
    cited = (us_patents(patents)
             .where(F.col("state").isNotNull() & (F.col("state") != ""))
             .select(F.col("ipatent").alias("cited"), F.col("state").alias("cited_state")))
    return (_pairs_per_cited(patents, edges)
            .join(cited, "cited")
            .groupBy(F.col("cited_state").alias("state"))
            .agg(*_total_and_same()))


def with_percent(counts: DataFrame) -> DataFrame:
    """percent = (same / total) * 100 as a double, unrounded."""
    return counts.withColumn("percent", (F.col("same") / F.col("total")) * F.lit(100.0))


def same_state_percent(patents: DataFrame, edges: DataFrame) -> DataFrame:
    """Flagship: per US state, the percentage of citations from the same state."""
    return with_percent(same_state_counts(patents, edges)).select("state", "percent")


def same_state_percent_by_year(patents: DataFrame, edges: DataFrame) -> DataFrame:
    """The flagship percentage split by the grant year of the cited patent."""
    cited = (scan_patent_records(patents)
             .where(F.col("country").contains("US") & F.col("gyear").isNotNull()
                    & F.col("postate").isNotNull() & (F.col("postate") != ""))
             .select(F.col("ipatent").alias("cited"), F.col("postate").alias("cited_state"), "gyear"))
    counts = (_pairs_per_cited(patents, edges)
              .join(cited, "cited")
              .groupBy("gyear", F.col("cited_state").alias("state"))
              .agg(*_total_and_same()))
    return with_percent(counts).select("gyear", "state", "total", "same", "percent")


# --------------------------------------------------------------------------
# All-edges same-state fraction (last-line lookup, any country)
# --------------------------------------------------------------------------


def enrich_citation_edges(patents: DataFrame, edges: DataFrame) -> DataFrame:
    """Each edge with the state of both ends; an unknown id gives the empty string."""
    lookup = state_lookup(patents)
    citing = lookup.select(F.col("ipatent").alias("citing"), F.col("state").alias("citing_state"))
    cited = lookup.select(F.col("ipatent").alias("cited"), F.col("state").alias("cited_state"))
    e = scan_citation_edges(edges)
    with_citing = e.join(citing, "citing", "left")
    return (with_citing.join(cited, "cited", "left")
            .select("citing", F.coalesce("citing_state", F.lit("")).alias("citing_state"),
                    "cited", F.coalesce("cited_state", F.lit("")).alias("cited_state")))


def _edges_per_cited_state(patents: DataFrame, edges: DataFrame, keep_empty_citing: bool) -> DataFrame:
    """(cited_state, citing_state, n) over all edges, aggregated before the cited join."""
    lookup = state_lookup(patents)
    citing = lookup.select(F.col("ipatent").alias("citing"), F.col("state").alias("citing_state"))
    cited = (lookup.where(F.col("state") != "")
             .select(F.col("ipatent").alias("cited"), F.col("state").alias("cited_state")))
    e = scan_citation_edges(edges)
    if keep_empty_citing:
        e = e.join(citing, "citing", "left").select("cited", F.coalesce("citing_state", F.lit("")).alias("citing_state"))
    else:
        e = e.join(citing.where(F.col("citing_state") != ""), "citing").select("cited", "citing_state")
    per_cited = e.groupBy("cited", "citing_state").agg(F.count(F.lit(1)).alias("n"))
    return per_cited.join(cited, "cited").select("cited_state", "citing_state", "n")


def same_state_fraction_counts(patents: DataFrame, edges: DataFrame) -> DataFrame:
    """Per cited state: all edges to it and how many come from the same state."""
    return (_edges_per_cited_state(patents, edges, keep_empty_citing=True)
            .groupBy(F.col("cited_state").alias("state"))
            .agg(*_total_and_same()))


def fraction_from_counts(counts: DataFrame) -> DataFrame:
    return counts.select("state", (F.col("same") / F.col("total")).cast("float").alias("fraction"))


def same_state_fraction(patents: DataFrame, edges: DataFrame) -> DataFrame:
    """Per cited state, same / total as a 32-bit float over all edges."""
    return fraction_from_counts(same_state_fraction_counts(patents, edges))


def fraction_from_enriched(enriched: DataFrame) -> DataFrame:
    """The second stage of the two-stage job: group staged enriched edges by cited state."""
    counts = (enriched.where(F.col("cited_state") != "")
              .groupBy(F.col("cited_state").alias("state"))
              .agg(F.count(F.lit(1)).alias("total"),
                   F.count_if(F.col("citing_state") == F.col("cited_state")).alias("same")))
    return fraction_from_counts(counts)


def state_citation_matrix(patents: DataFrame, edges: DataFrame) -> DataFrame:
    """Edge counts for every (cited state, citing state) pair of non-empty states."""
    return (_edges_per_cited_state(patents, edges, keep_empty_citing=False)
            .groupBy("cited_state", "citing_state")
            .agg(F.sum("n").cast("bigint").alias("edges")))


def country_citation_matrix(patents: DataFrame, edges: DataFrame) -> DataFrame:
    """Edge counts between the countries of the cited and the citing patent."""
    lookup = country_lookup(patents).where(F.col("country").isNotNull())
    citing = lookup.select(F.col("ipatent").alias("citing"), F.col("country").alias("citing_country"))
    cited = lookup.select(F.col("ipatent").alias("cited"), F.col("country").alias("cited_country"))
    per_cited = (scan_citation_edges(edges).join(citing, "citing")
                 .groupBy("cited", "citing_country").agg(F.count(F.lit(1)).alias("n")))
    return (per_cited.join(cited, "cited")
            .groupBy("cited_country", "citing_country")
            .agg(F.sum("n").cast("bigint").alias("edges")))


def same_state_variants(patents: DataFrame, edges: DataFrame) -> DataFrame:
    """Both measures side by side; a state missing from one side gets null there."""
    us = same_state_percent(patents, edges).withColumnRenamed("percent", "percent_us")
    allv = same_state_fraction(patents, edges).withColumnRenamed("fraction", "fraction_all")
    return us.join(allv, "state", "full_outer").select("state", "percent_us", "fraction_all")


# --------------------------------------------------------------------------
# Audits
# --------------------------------------------------------------------------


def _made_received(edges: DataFrame) -> DataFrame:
    """(id, made, received) in one pass: each edge contributes to both of its ends."""
    ends = edges.select(F.explode(F.array(
        F.struct(F.col("citing").alias("id"), F.lit(1).alias("m"), F.lit(0).alias("r")),
        F.struct(F.col("cited").alias("id"), F.lit(0).alias("m"), F.lit(1).alias("r")),
    )).alias("e")).select("e.*").where(F.col("id").isNotNull())
    return ends.groupBy("id").agg(F.sum("m").cast("bigint").alias("made"), F.sum("r").cast("bigint").alias("received"))


def citations_received(patents: DataFrame, edges: DataFrame) -> DataFrame:
    """For every patent id: citation lines it makes and receives (zero when none)."""
    ids = scan_patent_records(patents).select("ipatent").distinct()
    counts = _made_received(edges).withColumnRenamed("id", "ipatent")
    return (ids.join(counts, "ipatent", "left")
            .select("ipatent", F.coalesce("made", F.lit(0)).cast("bigint").alias("made"),
                    F.coalesce("received", F.lit(0)).cast("bigint").alias("received")))


def citation_count_audit(patents: DataFrame, edges: DataFrame) -> DataFrame:
    """Patents whose recorded cmade / creceive differ from the distinct edges counted."""
    records = last_wins(scan_patent_records(patents), "ipatent", "line_no", ["cmade", "creceive"])
    distinct_edges = scan_citation_edges(edges).distinct()
    counts = _made_received(distinct_edges).withColumnRenamed("id", "ipatent")
    joined = records.join(counts, "ipatent", "left").select(
        "ipatent", "cmade", F.coalesce("made", F.lit(0)).cast("bigint").alias("counted_made"),
        "creceive", F.coalesce("received", F.lit(0)).cast("bigint").alias("counted_received"))
    differs = ((F.col("cmade").isNotNull() & (F.col("cmade") != F.col("counted_made")))
               | (F.col("creceive").isNotNull() & (F.col("creceive") != F.col("counted_received"))))
    return joined.where(differs)


def dangling_citations(patents: DataFrame, edges: DataFrame) -> DataFrame:
    """Citation lines with a missing or unknown end; header lines (both null) excluded."""
    ids = scan_patent_records(patents).select("ipatent").distinct()
    known_citing = ids.select(F.col("ipatent").alias("citing"), F.lit(True).alias("citing_known"))
    known_cited = ids.select(F.col("ipatent").alias("cited"), F.lit(True).alias("cited_known"))
    lines = edges.where(F.col("citing").isNotNull() | F.col("cited").isNotNull()).select("citing", "cited")
    flagged = lines.join(known_citing, "citing", "left").join(known_cited, "cited", "left")
    bad_citing = F.col("citing_known").isNull()
    bad_cited = F.col("cited_known").isNull()
    missing = (F.when(bad_citing & bad_cited, "both").when(bad_citing, "citing").when(bad_cited, "cited"))
    return flagged.where(bad_citing | bad_cited).select("citing", "cited", missing.alias("missing"))


def duplicate_patent_ids(patents: DataFrame) -> DataFrame:
    """Ids on two or more lines: line count, distinct field combinations, last line.

    Repeated ids are found from the id column alone; only their lines (a small
    share) are then grouped on all 23 fields, and a second aggregate over
    those groups gives the line count, the variants and the last line.
    """
    lines = scan_patent_records(patents)
    repeated = (lines.groupBy("ipatent").agg(F.count(F.lit(1)).alias("_n"))
                .where(F.col("_n") >= 2).select("ipatent"))
    per_variant = (lines.join(repeated, "ipatent", "left_semi")
                   .groupBy(*PATENT_COLUMNS)
                   .agg(F.count(F.lit(1)).alias("n"), F.max("line_no").alias("last")))
    return (per_variant.groupBy("ipatent")
            .agg(F.sum("n").cast("bigint").alias("rows"), F.count(F.lit(1)).cast("bigint").alias("variants"),
                 F.max("last").alias("last_line_no")))


def self_citations(edges: DataFrame) -> DataFrame:
    """Patents citing themselves, with the number of such lines."""
    return (edges.where(F.col("citing").isNotNull() & (F.col("citing") == F.col("cited")))
            .groupBy(F.col("citing").alias("patent"))
            .agg(F.count(F.lit(1)).alias("lines")))


def top_cited_patents(patents: DataFrame, edges: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` patents receiving the most citation lines, ties broken by the lower id.

    Counts are per cited id over lines with a cited end; only ids in the patent
    table rank, with the country, state and grant year of their last line.
    Ordering with a limit plans as a per-partition top-k and one small merge.
    """
    received = (edges.where(F.col("cited").isNotNull())
                .groupBy(F.col("cited").alias("ipatent")).agg(F.count(F.lit(1)).alias("received")))
    records = last_wins(scan_patent_records(patents), "ipatent", "line_no", ["country", "postate", "gyear"])
    top = (received.join(records, "ipatent")
           .orderBy(F.col("received").desc(), F.col("ipatent").asc()).limit(k))
    rank = F.row_number().over(Window.orderBy(F.col("received").desc(), F.col("ipatent").asc()))
    return top.select(rank.alias("rank"), "ipatent", "received", "country", F.col("postate").alias("state"), "gyear")


# --------------------------------------------------------------------------
# Sampling and the sampled subgraph
# --------------------------------------------------------------------------


def sample_patents(patents: DataFrame, fraction: float = SAMPLE_FRACTION) -> DataFrame:
    """Patent lines whose id is in the hash sample; every line of a sampled id stays."""
    return scan_patent_records(patents).where(in_hash_sample("ipatent", fraction))


def bernoulli_sample_patents(patents: DataFrame, fraction: float = 0.05, seed: int | None = None) -> DataFrame:
    """Each patent line kept independently with probability ``fraction``; unseeded by default."""
    return (scan_patent_records(patents).sample(withReplacement=False, fraction=fraction, seed=seed)
            .select("line_no", "ipatent", "country", "postate"))


def _sampled_ids(patents: DataFrame, fraction: float) -> DataFrame:
    return sample_patents(patents, fraction).select("ipatent").distinct()


def edges_from_sample(patents: DataFrame, edges: DataFrame, fraction: float = SAMPLE_FRACTION) -> DataFrame:
    """Edges whose citing end is a sampled id; each input line once.

    The hash predicate runs on the edge itself first, so only the sampled
    share of the edges reaches the semi-join.
    """
    ids = _sampled_ids(patents, fraction).withColumnRenamed("ipatent", "citing")
    return (edges.where(in_hash_sample("citing", fraction))
            .join(ids, "citing", "left_semi")
            .select("citing", "cited"))


def edges_to_sample(patents: DataFrame, edges: DataFrame, fraction: float = SAMPLE_FRACTION) -> DataFrame:
    """Edges with a citing end whose cited end is a sampled id; each input line once."""
    ids = _sampled_ids(patents, fraction).withColumnRenamed("ipatent", "cited")
    return (edges.where(F.col("citing").isNotNull() & in_hash_sample("cited", fraction))
            .join(ids, "cited", "left_semi")
            .select("citing", "cited"))


def sample_subgraph(patents: DataFrame, edges: DataFrame, fraction: float = SAMPLE_FRACTION) -> DataFrame:
    """Bag union of both halves: an edge with both ends sampled appears twice.

    One pass over the edges: each edge with a citing end is copied once per
    end whose id hashes into the sample (citing, then cited), and a single
    semi-join keeps the copies whose id is a patent. This is the union of
    ``edges_from_sample`` and ``edges_to_sample`` without scanning twice.
    """
    ids = _sampled_ids(patents, fraction).withColumnRenamed("ipatent", "_id")
    copies = F.array(F.when(in_hash_sample("citing", fraction), F.col("citing")),
                     F.when(in_hash_sample("cited", fraction), F.col("cited")))
    candidates = (edges.where(F.col("citing").isNotNull()
                              & (in_hash_sample("citing", fraction) | in_hash_sample("cited", fraction)))
                  .select("citing", "cited", F.explode(copies).alias("_id"))
                  .where(F.col("_id").isNotNull()))
    return candidates.join(ids, "_id", "left_semi").select("citing", "cited")


def cogroup_edges_with_sample(patents: DataFrame, edges: DataFrame, fraction: float = SAMPLE_FRACTION) -> DataFrame:
    """Per sampled id that cites something: the bag of its edges and of its patent lines."""
    bags = (edges_from_sample(patents, edges, fraction)
            .groupBy(F.col("citing").alias("patent"))
            .agg(F.sort_array(F.collect_list(F.struct("citing", "cited"))).alias("edges")))
    lines = (sample_patents(patents, fraction)
             .groupBy(F.col("ipatent").alias("patent"))
             .agg(F.sort_array(F.collect_list("line_no")).alias("lines")))
    return bags.join(lines, "patent").select("patent", "edges", "lines")


def same_state_sampled_counts(sampled_patents: DataFrame, sampled_edges: DataFrame) -> DataFrame:
    """The flagship counts and percentage over a sampled patent table and edge bag."""
    return with_percent(same_state_counts(sampled_patents, sampled_edges)).select("state", "total", "same", "percent")


# --------------------------------------------------------------------------
# Jobs with their sinks
# --------------------------------------------------------------------------


def same_state_percent_job(patents: DataFrame, edges: DataFrame, out_dir: str) -> DataFrame:
    """Compute the flagship result and write ``state,percent`` lines to a new folder."""
    result = same_state_percent(patents, edges)
    write_delimited(result, out_dir)
    return read_delimited(patents.sparkSession, out_dir, "state string, percent double")


def same_state_fraction_job(patents: DataFrame, edges: DataFrame, stage_dir: str, out_dir: str) -> DataFrame:
    """The two-stage fraction job: store enriched edges, then group them and write ``state<TAB>fraction``.

    The edges become the current version of the table ``stage_dir``, in place of an earlier run's.
    """
    staged = publish(enrich_citation_edges(patents, edges), stage_dir)
    result = fraction_from_enriched(staged)
    write_key_value(result, "state", "fraction", out_dir)
    return result


def write_sample(patents: DataFrame, edges: DataFrame, patents_dir: str, edges_dir: str,
                 fraction: float = SAMPLE_FRACTION) -> None:
    """Store the sampled patent lines (all 23 fields) and the edge bag as comma-delimited text."""
    write_delimited(sample_patents(patents, fraction).select(*PATENT_COLUMNS), patents_dir)
    write_delimited(sample_subgraph(patents, edges, fraction), edges_dir)


def same_state_sampled_job(patents: DataFrame, edges: DataFrame, work_dir: str,
                           fraction: float = SAMPLE_FRACTION) -> DataFrame:
    """The sampled run: write the sample, read it back, count, write ``state,percent``."""
    spark = patents.sparkSession
    patents_dir, edges_dir = join_path(work_dir, "patents"), join_path(work_dir, "edges")
    write_sample(patents, edges, patents_dir, edges_dir, fraction)
    sampled = read_delimited(spark, patents_dir, PATENT_FIELDS).withColumn("line_no", F.lit(None).cast("bigint"))
    sampled_edges = read_delimited(spark, edges_dir, CITATION_FIELDS)
    result = same_state_sampled_counts(sampled, sampled_edges)
    staged = stage_table(result, join_path(work_dir, "counts"))
    write_delimited(staged.select("state", "percent"), join_path(work_dir, "percent"))
    return staged


# --------------------------------------------------------------------------
# Runners over a folder of input tables: (spark, folder) -> DataFrame
# --------------------------------------------------------------------------


def _inputs(spark: SparkSession, folder: str):
    return read_table(spark, folder, "patent_records"), read_table(spark, folder, "citation_edges")


def run_same_state_percent(spark: SparkSession, folder: str) -> DataFrame:
    return same_state_percent_job(*_inputs(spark, folder), run_folder(spark, "same_state_percent"))


def run_same_state_counts(spark: SparkSession, folder: str) -> DataFrame:
    return same_state_counts(*_inputs(spark, folder))


def run_same_state_fraction(spark: SparkSession, folder: str) -> DataFrame:
    work = run_folder(spark, "same_state_fraction")
    return same_state_fraction_job(*_inputs(spark, folder), table_folder(spark, "enriched_citations"), join_path(work, "fraction"))


def run_same_state_fraction_counts(spark: SparkSession, folder: str) -> DataFrame:
    return same_state_fraction_counts(*_inputs(spark, folder))


def run_sample_subgraph(spark: SparkSession, folder: str) -> DataFrame:
    patents, edges = _inputs(spark, folder)
    work = run_folder(spark, "sample_subgraph")
    write_sample(patents, edges, join_path(work, "patents"), join_path(work, "edges"))
    return read_delimited(spark, join_path(work, "edges"), CITATION_FIELDS)


def run_same_state_sampled(spark: SparkSession, folder: str) -> DataFrame:
    return same_state_sampled_job(*_inputs(spark, folder), run_folder(spark, "same_state_sampled"))


def run_scan_patent_records(spark: SparkSession, folder: str) -> DataFrame:
    return scan_patent_records(read_table(spark, folder, "patent_records"))


def run_scan_citation_edges(spark: SparkSession, folder: str) -> DataFrame:
    return scan_citation_edges(read_table(spark, folder, "citation_edges"))


def run_us_patents(spark: SparkSession, folder: str) -> DataFrame:
    return us_patents(read_table(spark, folder, "patent_records"))


def run_enrich_citation_edges(spark: SparkSession, folder: str) -> DataFrame:
    return publish(enrich_citation_edges(*_inputs(spark, folder)), table_folder(spark, "enriched_citations"))


def run_state_pairs(spark: SparkSession, folder: str) -> DataFrame:
    return state_pairs(*_inputs(spark, folder))


def run_sample_patents(spark: SparkSession, folder: str) -> DataFrame:
    sample = sample_patents(read_table(spark, folder, "patent_records"))
    write_delimited(sample.select(*PATENT_COLUMNS), join_path(run_folder(spark, "sample_patents"), "patents"))
    return sample.select("line_no", "ipatent", "country", "postate", "gyear")


def run_bernoulli_sample_patents(spark: SparkSession, folder: str) -> DataFrame:
    return bernoulli_sample_patents(read_table(spark, folder, "patent_records"))


def run_edges_from_sample(spark: SparkSession, folder: str) -> DataFrame:
    return edges_from_sample(*_inputs(spark, folder))


def run_edges_to_sample(spark: SparkSession, folder: str) -> DataFrame:
    return edges_to_sample(*_inputs(spark, folder))


def run_state_citation_matrix(spark: SparkSession, folder: str) -> DataFrame:
    return state_citation_matrix(*_inputs(spark, folder))


def run_citations_received(spark: SparkSession, folder: str) -> DataFrame:
    return citations_received(*_inputs(spark, folder))


def run_citation_count_audit(spark: SparkSession, folder: str) -> DataFrame:
    return citation_count_audit(*_inputs(spark, folder))


def run_dangling_citations(spark: SparkSession, folder: str) -> DataFrame:
    return dangling_citations(*_inputs(spark, folder))


def run_duplicate_patent_ids(spark: SparkSession, folder: str) -> DataFrame:
    return duplicate_patent_ids(read_table(spark, folder, "patent_records"))


def run_self_citations(spark: SparkSession, folder: str) -> DataFrame:
    return self_citations(read_table(spark, folder, "citation_edges"))


def run_same_state_percent_by_year(spark: SparkSession, folder: str) -> DataFrame:
    return same_state_percent_by_year(*_inputs(spark, folder))


def run_country_citation_matrix(spark: SparkSession, folder: str) -> DataFrame:
    return country_citation_matrix(*_inputs(spark, folder))


def run_same_state_variants(spark: SparkSession, folder: str) -> DataFrame:
    return same_state_variants(*_inputs(spark, folder))


def run_cogroup_edges_with_sample(spark: SparkSession, folder: str) -> DataFrame:
    return cogroup_edges_with_sample(*_inputs(spark, folder))


def run_top_cited_patents(spark: SparkSession, folder: str) -> DataFrame:
    return top_cited_patents(*_inputs(spark, folder))
