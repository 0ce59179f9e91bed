"""Lookup requests answered from the lists as they stood when each request came.

A list only grows at its head, so a list of earlier is the tail of the same list of
later. Entries are therefore numbered from the tail (``height``), once and for good,
and a list as it stood at a moment is its lowest ``size`` entries. Replaying traffic
then takes two steps for the whole table of requests: find each list's size at the
request's moment, and fetch the wanted range of heights.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trellis.functions.photos import content_digest, has_allowed_extension
from trellis.operators.lists import bucket_width_for, first_arrivals, index_within_key, range_bounds
from trellis.plans import photos as P
from trellis.plans.stores import LIST, route_store
from trellis.session import join_path, run_folder, table_folder
from trellis.sources.sinks import stage_table
from trellis.sources.tables import read_table
from trellis.sources.versions import publish

# Entries and wanted ranges meet in stretches of so many heights, so a short range of a long list reads little of it.
STRETCH = 256


def growing_lists(uploads: DataFrame, reads: DataFrame, stored: DataFrame, folder: str) -> DataFrame:
    """Every entry the four stores ever get: (store, list_key, height, value, confidence, since).

    ``height`` is 0 for a list's oldest entry. ``since`` is when its photo was sent, in
    microseconds, and null for entries of ``stored``. Photos are indexed in the order
    they were sent; a value that its list already holds adds nothing.
    """
    photos = (uploads.where(has_allowed_extension("filename"))
              .select("seq", "filename", content_digest("content").alias("digest"), F.unix_micros("sent_at").alias("since"))
              .distinct())
    sightings = P.sightings_of(photos, P.parse_plate_reads(reads), ["since"])
    order = ["since", *P.SIGHTING_ORDER]
    first = stage_table(first_arrivals(P.index_pushes(sightings, ["since"]), LIST, ["value", "confidence"], order),
                        join_path(folder, "arrivals"))
    old = index_within_key(stored.select(*LIST, "pos", "value", "confidence"), LIST, ["pos"], tiebreak=["value", "confidence"])
    old = old.select(*LIST, (F.col("_n") - 1 - F.col("_idx")).alias("height"), "value", "confidence",
                     F.lit(None).cast("bigint").alias("since"), "_n")
    present = stored.select(*LIST, "value", "confidence").distinct()
    same = [first[c] == present[c] for c in (*LIST, "value")] + [first["confidence"].eqNullSafe(present["confidence"])]
    new = index_within_key(first.join(present, same, "left_anti"), LIST, order, bucket_width_for(first, "since"),
                           tiebreak=["value", "confidence"])
    sizes = stored.groupBy(*LIST).agg(F.count(F.lit(1)).alias("_stored"))
    new = new.join(sizes, LIST, "left").select(
        *LIST, (F.col("_idx") + F.coalesce("_stored", F.lit(0))).alias("height"), "value", "confidence", "since")
    return old.drop("_n").unionByName(new)


def list_sizes_at(lists: DataFrame, moments: DataFrame) -> DataFrame:
    """``moments`` (store, list_key, at) with ``size``: how many entries the list held by then.

    Both sides are cut into stretches of time, so a list with very many entries or
    requests is never gone through by one task.
    """
    timed = lists.where("since is not null")
    width = bucket_width_for(timed, "since")
    marks = (timed.select(*LIST, F.col("since").alias("at"), "height")
             .unionByName(moments.select(*LIST, "at", F.lit(None).cast("bigint").alias("height")))
             .withColumn("_stretch", F.floor(F.col("at") / width)))
    before = Window.partitionBy(*LIST).orderBy("_stretch").rowsBetween(Window.unboundedPreceding, -1)
    earlier = (marks.groupBy(*LIST, "_stretch").agg(F.max("height").alias("_top"))
               .select(*LIST, "_stretch", F.max("_top").over(before).alias("_before")))
    # By value, not by row, so an entry of the very moment counts.
    until = Window.partitionBy(*LIST, "_stretch").orderBy("at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    asked = (marks.withColumn("_top", F.max("height").over(until)).where("height is null")
             .join(earlier, [*LIST, "_stretch"]).select(*LIST, "at", F.greatest("_top", "_before").alias("_top")))
    old = lists.where("since is null").groupBy(*LIST).agg(F.max("height").alias("_old"))
    return asked.join(old, LIST, "left").select(
        *LIST, "at", (F.coalesce(F.greatest("_top", "_old"), F.lit(-1)) + 1).alias("size"))


def replay_requests(requests: DataFrame, lists: DataFrame) -> DataFrame:
    """``(request_id, found, values)``: each request's range of its list as it stood at ``requested_at``."""
    ends = ["range_start", "range_end"]
    asked = requests.select("request_id", route_store("route").alias("store"), F.col("arg").alias("list_key"),
                            F.unix_micros("requested_at").alias("at"), *ends)
    sizes = list_sizes_at(lists, asked.where("store is not null").select(*LIST, "at").distinct())
    low, high = range_bounds(F.col("size"), *map(F.col, ends))
    # Heights count from the tail, positions from the head.
    wanted = (asked.join(sizes, [*LIST, "at"], "left")
              .withColumns({"low": F.col("size") - 1 - high, "high": F.col("size") - 1 - low}))
    ranges = wanted.where("size > 0 and low <= high").select(*LIST, "low", "high").distinct()
    stretch = F.explode(F.sequence(F.floor(F.col("low") / STRETCH), F.floor(F.col("high") / STRETCH))).alias("stretch")
    entries = lists.select(*LIST, "height", "value", F.floor(F.col("height") / STRETCH).alias("stretch"))
    cut = (ranges.select("*", stretch).join(entries, [*LIST, "stretch"]).where("height between low and high")
           .groupBy(*LIST, "low", "high")
           .agg(F.sort_array(F.collect_list(F.struct("height", "value")), asc=False)["value"].alias("values")))
    found = F.coalesce(F.col("size") > 0, F.lit(False))
    return wanted.join(cut, [*LIST, "low", "high"], "left").select(
        "request_id", found.alias("found"),
        F.when(found, F.coalesce("values", F.array().cast("array<string>"))).alias("values"))


def final_stores(lists: DataFrame) -> DataFrame:
    """The four stores after the last photo, in long form with ``pos`` 0 at the head."""
    sizes = lists.groupBy(*LIST).agg(F.count(F.lit(1)).alias("_n"))
    return lists.join(sizes, LIST).select(*LIST, (F.col("_n") - 1 - F.col("height")).cast("int").alias("pos"), "value", "confidence")


def replay_lookup_traffic(requests: DataFrame, uploads: DataFrame, reads: DataFrame, stored: DataFrame,
                          folder: str, stores: str) -> DataFrame:
    """Replay photos and requests in the order they were sent.

    A request sees the photos sent no later than itself. The stores as they stand
    after the last photo become the current version of the table ``stores``, where
    ``sources.versions.lookup`` finds a list by (store, list_key). Steps are kept
    under ``folder``.
    """
    lists = stage_table(growing_lists(uploads, reads, stored, folder), join_path(folder, "lists"))
    publish(final_stores(lists), stores, LIST)
    return replay_requests(requests, lists)


def run_replay_lookup_traffic(spark: SparkSession, folder: str) -> DataFrame:
    return replay_lookup_traffic(*[read_table(spark, folder, t) for t in
                                   ("lookup_requests", "photo_uploads", "plate_reads", "stored_lists")],
                                 run_folder(spark, "replay"), table_folder(spark, "stores"))
