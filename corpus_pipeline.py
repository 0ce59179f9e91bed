"""Prepare a corpus for training: filter, de-duplicate, decontaminate, mix, encode.

``run`` applies ``STAGES`` to the documents of a folder in order. Each stage
takes the documents the one before it kept, is written as Parquet, and is read
again by the next, so a lost executor costs a stage's tasks and never the run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trellis.llm import jobs, near_dedup, quality_rules
from trellis.llm.textops import free_name
from trellis.session import join_path, run_folder
from trellis.sources.sinks import stage_table
from trellis.sources.tables import table_path


def _without(docs: DataFrame, unwanted: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose id is not in ``unwanted``; null ids stay."""
    return docs.join(unwanted.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality rules, learned from the labels, reject."""
    stats = quality_rules.text_statistics(docs, ["doc_id"])
    stats = stage_table(stats, join_path(run_folder(spark, "pipeline"), "statistics"))
    rules = quality_rules.learn_from_labels(stats, spark.read.parquet(table_path(sf_dir, "labels")))
    return _without(docs, stats.where(~quality_rules.keep_expression(rules, F.col("stats"))))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies."""
    groups = near_dedup.near_duplicates(docs, run_folder(spark, "pipeline"))
    return _without(docs, groups.where("doc_id != component_id"))


def drop_benchmark_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    found = jobs.benchmark_hits(docs, spark.read.parquet(table_path(sf_dir, "benchmark")))
    return _without(docs, found.where("n_hit > 0"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that each source gets its share of words."""
    names = [free_name(docs, n) for n in ("mixed_id", "mixed_copies", "copy")]
    copies = jobs.mix_sources(docs).where("copies > 0").select(
        F.col("doc_id").alias(names[0]), F.sequence(F.lit(1).cast("long"), "copies").alias(names[1]))
    chosen = docs.join(copies, F.col("doc_id").eqNullSafe(F.col(names[0])))
    return chosen.select("*", F.explode(names[1]).alias(names[2])).select(docs.columns)


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode the mix into token files; one row per stored document with its place and checksum."""
    stored = jobs.write_token_files(docs, run_folder(spark, "pipeline"))
    return stored.select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


STAGES = [
    ("quality rules", keep_good_texts),
    ("near-duplicates", drop_near_copies),
    ("decontamination", drop_benchmark_texts),
    ("source mixing", mix_to_weights),
    ("token files", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages over ``<sf_dir>/documents.parquet`` and return the last one's table."""
    folder = run_folder(spark, "corpus")
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for number, (_, stage) in enumerate(STAGES):
        docs = stage_table(stage(spark, docs, sf_dir), join_path(folder, str(number)))
    return docs
