"""By-plate lookups that also find plates within one edit of what was asked for.

Two texts differ by at most one inserted, removed or replaced character only if
they share a variant: the text itself or the text without one of its characters. So
each side sends its few variants, equal variants meet in a join, and the edit
distance of the texts that met decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trellis.operators.lists import as_arrays
from trellis.plans import photos as P
from trellis.plans.stores import LIST, route_store
from trellis.session import join_path, run_folder
from trellis.sources.sinks import stage_table
from trellis.sources.tables import read_table

PLATE_STORES = ["digests_by_plate", "names_by_plate"]


def deletion_variants(text: str) -> Column:
    """The text and every text that lacks one of its characters, each once."""
    whole, n = F.col(text), F.length(text)
    without = F.transform(F.sequence(F.lit(1), F.greatest(n, F.lit(1))),
                          lambda i: F.concat(F.substring(whole, F.lit(1), i - 1), F.substring(whole, i + 1, n)))
    return F.array_distinct(F.concat(F.array(whole), without))


def keys_within_one_edit(asked: DataFrame, lists: DataFrame) -> DataFrame:
    """``(store, arg, list_key, edits)`` for distinct ``asked`` (store, arg) and the keys of ``lists``."""
    keys = lists.select(*LIST).distinct().select(*LIST, F.explode(deletion_variants("list_key")).alias("variant"))
    texts = asked.select("store", "arg").distinct().select("store", "arg", F.explode(deletion_variants("arg")).alias("variant"))
    return (texts.join(keys, ["store", "variant"]).select("store", "arg", "list_key").distinct()
            .withColumn("edits", F.levenshtein("arg", "list_key")).where("edits <= 1"))


def lookup_misread_plates(requests: DataFrame, lists: DataFrame) -> DataFrame:
    """``(request_id, plate, edits, values)``: every stored plate that answers a by-plate request, with its whole list."""
    asked = requests.select("request_id", route_store("route").alias("store"), "arg").where(F.col("store").isin(PLATE_STORES))
    near = keys_within_one_edit(asked, lists.where(F.col("store").isin(PLATE_STORES)))
    values = as_arrays(lists.join(near.select(*LIST).distinct(), LIST, "left_semi"), LIST).select(*LIST, "values")
    return (asked.join(near, ["store", "arg"]).join(values, LIST)
            .select("request_id", F.col("list_key").alias("plate"), "edits", "values"))


def run_lookup_misread_plates(spark: SparkSession, folder: str) -> DataFrame:
    stores = P.photo_indexing(*[read_table(spark, folder, t) for t in ("photo_uploads", "plate_reads", "stored_lists")])
    stores = stage_table(stores, join_path(run_folder(spark, "misread-plates"), "stores"))
    return lookup_misread_plates(read_table(spark, folder, "lookup_requests"), stores)
