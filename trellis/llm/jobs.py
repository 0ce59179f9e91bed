"""The corpus operators over a folder of input tables.

Each job reads ``<folder>/documents.parquet`` (and what else it names), applies
one operator to every row with production parameters and returns its digest,
one row per document unless it says otherwise.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trellis.llm import (
    decontaminate, language_id, line_dedup, mixing, near_dedup, quality_ranking, quality_rules,
    secret_scan, token_codec, token_counts, tokenizing, toxicity, whitening,
)
from trellis.llm.textops import count_words
from trellis.session import join_path, run_folder
from trellis.sources.sinks import stage_table
from trellis.sources.tables import table_path


def _read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, table))


def _stage(df: DataFrame, job: str, name: str = "table") -> DataFrame:
    return stage_table(df, join_path(run_folder(df.sparkSession, job), name))


def judge_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics of every document and whether the learned quality rules keep it."""
    stats = _stage(quality_rules.text_statistics(_read(spark, folder, "documents"), ["doc_id"]), "quality")
    rules = quality_rules.learn_from_labels(stats, _read(spark, folder, "labels"))
    s = F.col("stats")
    return stats.select(
        "doc_id", s["n_words"].alias("n_words"), s["word_chars"].alias("word_chars"),
        s["n_symbols"].alias("n_symbols"), s["n_dup_lines"].alias("n_dup_lines"),
        s["n_repeat_words"].alias("n_repeat_words"),
        quality_rules.fails_base_rules(s).alias("base_failed"),
        quality_rules.keep_expression(rules, s).alias("kept"),
    )


MOST_COPIES = 3


def mix_sources(docs: DataFrame, job: str = "mixing") -> DataFrame:
    """Copies of each document that bring every source to its share of all words and keep the languages' shares.

    Sources in code-point order, null last, weigh 1, 2, 3 and again. No source
    takes more than three times its own words and no document more than three copies.
    """
    work = run_folder(docs.sparkSession, job)
    sized = stage_table(count_words(docs, ["doc_id", "source", "lang"], "size"), join_path(work, "sizes"))
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    weighed = sources.withColumn("weight", (place - 1) % 3 + 1)
    targets = stage_table(mixing.capped_targets(weighed, "weight", "source_size", MOST_COPIES).drop("weight"), join_path(work, "targets"))
    languages = {r["lang"]: r["n"] for r in sized.groupBy("lang").agg(F.sum("size").alias("n")).collect()}
    shares = {lang: n / max(sum(languages.values()), 1) for lang, n in languages.items()}
    rates = mixing.balance(sized, targets, shares, join_path(work, "balance"), MOST_COPIES, kind="lang")
    rated = (sized.join(targets.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
             .join(rates.select(F.col("source").alias("_source"), F.col("lang").alias("_lang"), "rate"),
                   F.col("source").eqNullSafe(F.col("_source")) & F.col("lang").eqNullSafe(F.col("_lang")), "left")
             .drop("_source", "_lang").fillna(0.0, ["rate"]))
    return mixing.whole_copies(rated, "doc_id", "source", "size", "rate", MOST_COPIES)


def balance_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document the mix of all sources takes."""
    return mix_sources(_read(spark, folder, "documents")).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


END_OF_DOCUMENT = 1


def _tokenizer_path(name: str = "word_bpe_49k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def write_token_files(docs: DataFrame, folder: str, tokenizer_path: str | None = None) -> DataFrame:
    """Tokenize ``docs``, write the token files under ``folder`` and read them back."""
    path = tokenizer_path or _tokenizer_path()
    tokens = stage_table(tokenizing.tokenize(docs, "doc_id", path, END_OF_DOCUMENT), join_path(folder, "tokenized"))
    token_codec.write_tokens(tokens, folder, tokenizing.id_width(path))
    return token_codec.read_tokens(docs.sparkSession, folder)


def pack_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document's ids lie in the token files, and their checksum."""
    stored = write_token_files(_read(spark, folder, "documents"), run_folder(spark, "tokens"))
    return stored.select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def count_document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every document, with the closing id, found by searching flat token files."""
    docs, path = _read(spark, folder, "documents"), _tokenizer_path()
    width = tokenizing.id_width(path)
    separator = (1 << 8 * width) - 1  # beyond the vocabulary
    if docs.isEmpty():
        return docs.select("doc_id", F.lit(0).cast("long").alias("n_tokens"))
    files = join_path(run_folder(spark, "flat-tokens"), "files")
    token_counts.write_flat(docs, "doc_id", path, files, separator, width)
    found = token_counts.document_lengths(spark, join_path(files, "kind=ids"), separator, width)
    keys = token_counts.read_keys(spark, files, separator, width)
    return (found.select(token_counts.task_of("file").alias("task"), "place", "n_tokens").join(keys, ["task", "place"])
            .select(F.col("key").cast(docs.schema["doc_id"].dataType).alias("doc_id"), "n_tokens"))


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, job: str = "decontaminate") -> DataFrame:
    """Per document, how many of its words lie in benchmark passages, and of which items."""
    index = _stage(decontaminate.build_index(docs), job, "index")
    passages = _stage(decontaminate.search_index(index, benchmark), job, "passages")
    return decontaminate.summarize(index, passages)


def find_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents hold passages of ten words of the benchmark, and how much."""
    found = benchmark_hits(_read(spark, folder, "documents"), _read(spark, folder, "benchmark"))
    names = F.array_sort(F.transform("items", lambda i: i.cast("string")))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(names, ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


SIMILAR_PERCENT = 85


def group_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's group of near copies; the group's smallest id is kept."""
    docs = _read(spark, folder, "documents")
    found = near_dedup.near_duplicates(docs, run_folder(spark, "near-dedup"), SIMILAR_PERCENT)
    return found.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def _fold(folds: int) -> Column:
    """A document's fold: the checksum of its id as text."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def identify_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each document, learned from two thirds of them and held out on the rest."""
    docs = _read(spark, folder, "documents")
    held_out = F.coalesce(_fold(3) == 1, F.lit(False))
    model = language_id.learn(docs, ~held_out)
    found = language_id.predict(docs, model, ["doc_id"])
    return found.select("doc_id", held_out.alias("held_out"), F.col("language.lang").alias("lang_pred"),
                        F.col("language.score").alias("score"))


def score_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is toxic, learned from the labels of four fifths of them."""
    docs = _read(spark, folder, "documents")
    held_out = F.coalesce(_fold(5) == 0, F.lit(False))
    marks = (_read(spark, folder, "labels").where(F.col("toxic").isin(0, 1)).where(~held_out)
             .groupBy(F.col("doc_id").alias("id")).agg(F.max("toxic").alias("toxic")))
    labelled = docs.select("doc_id", "text").join(marks.hint("shuffle_hash"), F.col("doc_id") == F.col("id"))
    model = toxicity.learn(_stage(labelled.select("id", "text", "toxic"), "toxicity", "labelled"))
    return toxicity.score(docs, model, ["doc_id"]).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def find_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in each document: how many of each known kind, and where all of them are."""
    found = secret_scan.scan_texts(_read(spark, folder, "documents"), ["doc_id"])

    def place(s: Column) -> Column:
        return F.concat_ws(":", s["kind"], s["start"], s["end"])

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")

    base = F.filter("spans", lambda s: s["kind"] != "novel")
    return found.select(
        "doc_id", count("assign").alias("n_assign"), count("access").alias("n_access"), count("hex").alias("n_hex"),
        F.sha2(F.array_join(F.transform(base, place), ","), 256).alias("base_sha256"),
        F.array_join(F.transform("spans", place), ",").alias("spans"))


def find_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, how many lines repeat an earlier one exactly or within one edit, and each line's class and links."""
    docs = _read(spark, folder, "documents")
    found = line_dedup.line_classes(docs, run_folder(spark, "line-dedup"), min_characters=1)
    counts = found.groupBy(F.col("doc_id").alias("_doc")).agg(
        F.count(F.lit(1)).alias("n_lines"), F.count_if("copy").alias("n_copies"), F.count_if("near_copy").alias("n_near_copies"),
        F.sum("links").alias("n_links"), F.array_sort(F.collect_list(F.struct("line_no", "class_doc", "class_line", "links"))).alias("lines"))
    return docs.select("doc_id").join(counts, F.col("doc_id") == F.col("_doc"), "left").select(
        "doc_id", *[F.coalesce(c, F.lit(0)).alias(c) for c in counts.columns[1:-1]],
        F.coalesce("lines", F.array().cast(counts.schema["lines"].dataType)).alias("lines"))


def whiten_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Each embedding's place along the 32 main directions of all embeddings, brought to variance 1."""
    rows, model, error = whitening.whiten_vectors(_read(spark, folder, "embeddings"), run_folder(spark, "whitening"))
    shares = F.array(*[F.lit(float(x)) for x in model.explained]).cast("array<double>")
    return (rows.select("id", "deviation", F.posexplode("whitened").alias("i", "whitened"))
            .select(F.col("id").alias("vec_id"), (F.col("i") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"),
                    "deviation", "whitened", F.get(shares, F.col("i")).alias("explained"), F.lit(error).alias("identity_error")))


def rank_quality(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is a good one, learned from pairs of the labelled two thirds."""
    held_out = F.coalesce(_fold(3) == 1, F.lit(False))
    measured = _stage(quality_ranking.text_measures(_read(spark, folder, "documents"), ["doc_id"]), "quality-ranking")
    marks = (_read(spark, folder, "labels").where(F.col("quality").isin(0, 1)).where(~held_out)
             .groupBy("doc_id").agg((F.max("quality") == 1).alias("good")))
    model = quality_ranking.learn(_stage(measured.join(marks, "doc_id"), "quality-ranking", "labelled"))
    found = quality_ranking.score(measured, model, ["doc_id"])
    return found.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
