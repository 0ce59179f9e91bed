"""The four stored lookup lists and the lookup routes that read them.

A lookup request names a route and an argument. The route picks a store and
the argument is matched exactly (case and spaces count) against the list keys
of that store. Point lookups are answered for a whole table of requests at
once by a join against the lists, one row per key, so a key asked for many
times costs one list build, and skewed requests are split by adaptive
skew-join handling.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trellis.functions.photos import json_object
from trellis.operators.lists import as_arrays, bucket_width_for, index_within_key, list_slice, range_bounds, renumber
from trellis.plans import photos as P
from trellis.sources.tables import read_table

LIST = ["store", "list_key"]

# Route name -> the store it reads.
ROUTE_STORES = {
    "licenses-by-md5": "plates_by_digest",
    "licenses-by-name": "plates_by_name",
    "md5-by-license": "digests_by_plate",
    "name-by-license": "names_by_plate",
}


def route_store(route) -> Column:
    route = F.col(route) if isinstance(route, str) else route
    expr = None
    for name, store in ROUTE_STORES.items():
        expr = (F.when(route == name, F.lit(store)) if expr is None else expr.when(route == name, F.lit(store)))
    return expr


def stored_lists_as_arrays(stored: DataFrame) -> DataFrame:
    """Each stored list as arrays in head-first order, with its size."""
    return as_arrays(stored, ["store", "list_key"])


def dedupe_stored_lists(stored: DataFrame) -> DataFrame:
    """Drop values stored twice in one list, keeping the copy nearest the head; renumber."""
    keys = ["store", "list_key"]
    kept = stored.groupBy(*keys, "value", "confidence").agg(F.min("pos").alias("pos"))
    # Kept positions lie in the stored range, so the buckets come from a scan
    # of the stored column rather than from running the aggregate twice.
    width = bucket_width_for(stored, "pos")
    return renumber(kept, keys, bucket_width=width).select(*keys, "pos", "value", "confidence")


def _lists(stored: DataFrame) -> DataFrame:
    """(store, list_key, entries) with entries = array<struct<value, confidence>> by pos."""
    packed = F.sort_array(F.collect_list(F.struct("pos", "value", "confidence")))
    return (stored.groupBy("store", "list_key").agg(packed.alias("_l"))
            .select("store", "list_key",
                    F.transform("_l", lambda x: F.struct(x["value"].alias("value"),
                                                         x["confidence"].alias("confidence"))).alias("entries")))


def resolve_requests(requests: DataFrame, stored: DataFrame) -> DataFrame:
    """Each request with its store and the list under its argument (null when absent).

    Only lists some request asks for are assembled: the stored entries are
    semi-joined to the distinct requested (store, key) pairs first.
    """
    keyed = requests.withColumn("store", route_store("route"))
    wanted = keyed.select("store", F.col("arg").alias("list_key")).distinct()
    lists = _lists(stored.join(wanted, ["store", "list_key"], "left_semi"))
    return keyed.join(lists, (keyed["store"] == lists["store"]) & (keyed["arg"] == lists["list_key"]), "left") \
        .select(keyed["*"], lists["entries"])


def _route_lookup(requests: DataFrame, stored: DataFrame, route: str) -> DataFrame:
    return resolve_requests(requests.where(F.col("route") == route), stored)


def _plates(entries) -> Column:
    return F.transform(entries, lambda x: F.struct(x["value"].alias("plate"), x["confidence"].alias("confidence")))


def _values(entries) -> Column:
    return F.transform(entries, lambda x: x["value"])


def lookup_plates_by_digest(requests: DataFrame, stored: DataFrame) -> DataFrame:
    r = _route_lookup(requests, stored, "licenses-by-md5")
    return r.select("request_id", "arg", _plates("entries").alias("plates"))


def lookup_plates_by_name(requests: DataFrame, stored: DataFrame) -> DataFrame:
    r = _route_lookup(requests, stored, "licenses-by-name")
    return r.select("request_id", "arg", _plates("entries").alias("plates"))


def lookup_digests_by_plate(requests: DataFrame, stored: DataFrame) -> DataFrame:
    r = _route_lookup(requests, stored, "md5-by-license")
    return r.select("request_id", "arg", _values("entries").alias("digests"))


def lookup_names_by_plate(requests: DataFrame, stored: DataFrame) -> DataFrame:
    r = _route_lookup(requests, stored, "name-by-license")
    return r.select("request_id", "arg", _values("entries").alias("names"))


def key_exists(requests: DataFrame, stored: DataFrame) -> DataFrame:
    """Whether the store of each request's route holds a list under its argument."""
    keys = stored.select("store", F.col("list_key").alias("arg")).distinct().withColumn("found", F.lit(True))
    asked = requests.select("request_id", route_store("route").alias("store"), "arg")
    return asked.join(keys, ["store", "arg"], "left").select("request_id", F.coalesce("found", F.lit(False)).alias("found"))


def list_range(requests: DataFrame, stored: DataFrame) -> DataFrame:
    """The requested inclusive slice of each list (defaults 0 and -1; negative from the tail)."""
    ends = ["range_start", "range_end"]
    keyed = requests.select("request_id", route_store("route").alias("store"), F.col("arg").alias("list_key"), *ends)
    slices = keyed.drop("request_id").distinct()
    entries = index_within_key(stored.join(slices, LIST, "left_semi").select(*LIST, "pos", "value", "confidence"), LIST, ["pos"],
                               tiebreak=["value", "confidence"])
    lo, hi = range_bounds(F.col("_n"), F.col("range_start"), F.col("range_end"))
    # Only entries inside a slice are gathered. The outer join keeps requests for lists that exist but give nothing.
    cut = (entries.join(slices, LIST).where(F.col("_idx").between(lo, hi)).groupBy(*LIST, *ends)
           .agg(F.sort_array(F.collect_list(F.struct("_idx", "value")))["value"].alias("values")))
    keys = stored.select(*LIST).distinct().withColumn("found", F.lit(True))
    same = [F.col(f"asked.{c}").eqNullSafe(F.col(f"cut.{c}")) for c in (*LIST, *ends)]
    return (keyed.alias("asked").join(cut.alias("cut"), same, "left")
            .select("asked.request_id", "asked.store", "asked.list_key", "cut.values").join(keys, LIST, "left")
            .select("request_id", F.when(F.col("found"), F.coalesce("values", F.array().cast("array<string>"))).alias("values")))


def serve_lookup_requests(requests: DataFrame, stored: DataFrame) -> DataFrame:
    """The JSON reply of each route; a missing list is JSON null."""
    r = resolve_requests(requests, stored)
    route = F.col("route")
    plates = _plates("entries")
    values = _values("entries")
    body = (F.when(route == "licenses-by-md5", json_object(md5=F.col("arg"), licenses=plates))
            .when(route == "licenses-by-name", json_object(filename=F.col("arg"), licenses=plates))
            .when(route == "md5-by-license", json_object(license=F.col("arg"), md5s=values))
            .when(route == "name-by-license", json_object(license=F.col("arg"), filenames=values)))
    return r.select("request_id", body.alias("body"))


def lookups_after_indexing(requests: DataFrame, uploads: DataFrame, reads: DataFrame,
                           stored: DataFrame) -> DataFrame:
    """Requests answered against the stores as the photo job leaves them."""
    after = P.photo_indexing(uploads, reads, stored)
    r = resolve_requests(requests, after)
    return r.select("request_id", F.col("entries").isNotNull().alias("found"),
                    list_slice(_values("entries"), F.col("range_start"), F.col("range_end")).alias("values"))


# --------------------------------------------------------------------------
# Runners over a folder of input tables: (spark, folder) -> DataFrame
# --------------------------------------------------------------------------


def _req(spark: SparkSession, folder: str):
    return read_table(spark, folder, "lookup_requests"), read_table(spark, folder, "stored_lists")


def run_stored_lists_as_arrays(spark, folder):
    return stored_lists_as_arrays(read_table(spark, folder, "stored_lists"))


def run_dedupe_stored_lists(spark, folder):
    return dedupe_stored_lists(read_table(spark, folder, "stored_lists"))


def run_lookup_plates_by_digest(spark, folder):
    return lookup_plates_by_digest(*_req(spark, folder))


def run_lookup_plates_by_name(spark, folder):
    return lookup_plates_by_name(*_req(spark, folder))


def run_lookup_digests_by_plate(spark, folder):
    return lookup_digests_by_plate(*_req(spark, folder))


def run_lookup_names_by_plate(spark, folder):
    return lookup_names_by_plate(*_req(spark, folder))


def run_key_exists(spark, folder):
    return key_exists(*_req(spark, folder))


def run_list_range(spark, folder):
    return list_range(*_req(spark, folder))


def run_serve_lookup_requests(spark, folder):
    return serve_lookup_requests(*_req(spark, folder))


def run_lookups_after_indexing(spark, folder):
    requests, stored = _req(spark, folder)
    return lookups_after_indexing(requests, read_table(spark, folder, "photo_uploads"),
                                  read_table(spark, folder, "plate_reads"), stored)
