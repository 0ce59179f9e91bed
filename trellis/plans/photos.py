"""Photo indexing: validate uploads, digest them, read plates, geotag, index.

Uploads arrive as messages ``(seq, filename, content, sent_at)``; a message can
be delivered twice, as an identical row with the same seq, so messages are
de-duplicated with ``distinct()`` over the narrow projected columns: a hash
aggregate with map-side partial aggregation. The upload step accepts a name
only when the text after its last '.' is an allowed extension. Accepted photos
are scanned for licence plates (recognizer output is parsed from JSON) and for
EXIF GPS tags, and every likely plate becomes a *sighting*. Four lookup lists
are built from the sightings: plates by digest, plates by name, digests by
plate and names by plate, each newest first.

Scale notes. Photo bytes are the bulk of the data, so nothing shuffles them:
the name filter, digest, format and EXIF decoding run narrow, before the
per-seq de-duplication, which then moves only small columns. Repeated plate
reads are parsed first and de-duplicated after, for the same reason. Hot
keys (one name on 3% of uploads, plates recurring in many photos) meet only
aggregates with partial aggregation and the bucketed numbering of
``operators.lists``.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trellis.functions.photos import (
    PLATE_CONFIDENCE_THRESHOLD, content_digest, extension, has_allowed_extension, image_format, json_object, likely_plates,
    rejection_reason, sanitize_filename, signed_coordinates,
)
from trellis.operators.components import connected_components
from trellis.operators.exif import with_exif, with_gps_fields
from trellis.operators.lists import collect_newest_first, first_arrivals, push_if_absent
from trellis.session import join_path, run_folder
from trellis.sources.photos import message_key
from trellis.sources.sinks import stage_table
from trellis.sources.tables import read_table

STORES = ["plates_by_digest", "plates_by_name", "digests_by_plate", "names_by_plate"]
SIGHTING_ORDER = ["seq", "pos"]


# --------------------------------------------------------------------------
# Messages and the upload step
# --------------------------------------------------------------------------


def scan_photos(uploads: DataFrame) -> DataFrame:
    """One record per message (distinct seq): filename, digest, size, sent_at."""
    return (uploads.select("seq", "filename", content_digest("content").alias("digest"),
                           F.length("content").cast("bigint").alias("size"), "sent_at")
            .distinct())


def accepted_messages(uploads: DataFrame) -> DataFrame:
    """Messages whose raw name has an allowed extension: seq, filename, digest, format, size."""
    return (uploads.where(has_allowed_extension("filename"))
            .select("seq", "filename", content_digest("content").alias("digest"),
                    image_format("content").alias("format"), F.length("content").cast("bigint").alias("size"))
            .distinct())


def accepted_uploads(uploads: DataFrame) -> DataFrame:
    """What the upload step hands to the scanners: seq, raw filename, safe name, digest."""
    return accepted_messages(uploads).select("seq", "filename", sanitize_filename("filename").alias("name"), "digest")


def rejected_uploads(uploads: DataFrame) -> DataFrame:
    """Quarantine of messages refused for their name: seq, filename, reason."""
    return (uploads.where(~has_allowed_extension("filename"))
            .select("seq", "filename", rejection_reason("filename").alias("reason"))
            .distinct())


def sanitize_filenames(uploads: DataFrame) -> DataFrame:
    """The safe stored name of every distinct raw file name."""
    return uploads.select("filename").distinct().select("filename", sanitize_filename("filename").alias("name"))


def sanitized_name_collisions(uploads: DataFrame) -> DataFrame:
    """Stored names that two or more different raw names of accepted uploads map to.

    Photos under such names share one plates-by-name list. Per stored name:
    the number of raw spellings and messages, and the first and last raw
    spelling in byte order as examples.
    """
    photos = accepted_uploads(uploads)
    return (photos.groupBy("name")
            .agg(F.count_distinct("filename").alias("raw_names"), F.count(F.lit(1)).alias("messages"),
                 F.min("filename").alias("first_raw"), F.max("filename").alias("last_raw"))
            .where(F.col("raw_names") >= 2))


def image_formats(uploads: DataFrame) -> DataFrame:
    """Format of each message's bytes (JPEG, PNG, GIF or null), whatever its name says."""
    return (uploads.select("seq", content_digest("content").alias("digest"), image_format("content").alias("format"))
            .distinct())


def duplicate_photo_content(uploads: DataFrame) -> DataFrame:
    """Contents sent in two or more messages, with the number of distinct raw names."""
    return (scan_photos(uploads).groupBy("digest")
            .agg(F.count(F.lit(1)).alias("uploads"), F.count_distinct("filename").alias("names"),
                 F.min("seq").alias("first_seq"), F.max("seq").alias("last_seq"))
            .where(F.col("uploads") >= 2))


def upload_receipts(uploads: DataFrame) -> DataFrame:
    """The upload reply per message: 200 and {"digest": ...}, or 403 and no body."""
    ok = has_allowed_extension("filename")
    return (uploads.select("seq", F.when(ok, 200).otherwise(403).cast("int").alias("status"),
                           F.when(ok, json_object(digest=content_digest("content"))).alias("body"))
            .distinct())


def unreadable_uploads(uploads: DataFrame) -> DataFrame:
    """Accepted messages whose bytes are no recognised image: kept, never given plates."""
    return (accepted_messages(uploads).where(F.col("format").isNull())
            .select("seq", "filename", extension("filename").alias("extension"), "size"))


# --------------------------------------------------------------------------
# Plates and sightings
# --------------------------------------------------------------------------


def parse_plate_reads(reads: DataFrame, threshold: float = PLATE_CONFIDENCE_THRESHOLD) -> DataFrame:
    """Likely plates per read message: first result's candidates from ``threshold`` up, in order."""
    return reads.select("seq", likely_plates("payload", threshold).alias("plates")).distinct()


def sightings_of(photos: DataFrame, plates: DataFrame, keep: list[str] = ()) -> DataFrame:
    """Sightings of accepted photos (seq, filename, digest) given parsed plates (seq, plates).

    ``keep`` names further photo columns to carry onto every sighting.
    """
    keep = list(keep)
    return (photos.join(plates, "seq")
            .select("seq", sanitize_filename("filename").alias("name"), "digest", *keep,
                    F.posexplode("plates").alias("pos", "p"))
            .select("seq", "name", "digest", F.col("pos").cast("int").alias("pos"),
                    F.col("p.plate").alias("plate"), F.col("p.confidence").alias("confidence"), *keep))


def photo_sightings(uploads: DataFrame, reads: DataFrame, threshold: float = PLATE_CONFIDENCE_THRESHOLD) -> DataFrame:
    """One row per kept plate candidate of each accepted message."""
    return sightings_of(accepted_messages(uploads).select("seq", "filename", "digest"), parse_plate_reads(reads, threshold))


def index_pushes(sightings: DataFrame, keep: list[str] = ()) -> DataFrame:
    """The four list pushes of each sighting: store, list_key, value, confidence, seq, pos and ``keep``."""
    no_conf = F.lit(None).cast("double")
    per_store = F.array(
        F.struct(F.lit("plates_by_digest").alias("store"), F.col("digest").alias("list_key"),
                 F.col("plate").alias("value"), F.col("confidence").alias("confidence")),
        F.struct(F.lit("plates_by_name").alias("store"), F.col("name").alias("list_key"),
                 F.col("plate").alias("value"), F.col("confidence").alias("confidence")),
        F.struct(F.lit("digests_by_plate").alias("store"), F.col("plate").alias("list_key"),
                 F.col("digest").alias("value"), no_conf.alias("confidence")),
        F.struct(F.lit("names_by_plate").alias("store"), F.col("plate").alias("list_key"),
                 F.col("name").alias("value"), no_conf.alias("confidence")),
    )
    return (sightings.select("seq", "pos", *keep, F.explode(per_store).alias("x"))
            .select("x.store", "x.list_key", "x.value", "x.confidence", "seq", "pos", *keep))


def _index(sightings: DataFrame, key: str, value_cols: list[str], alias: str, key_alias: str) -> DataFrame:
    first = first_arrivals(sightings, [key], value_cols, SIGHTING_ORDER)
    value = F.struct(*value_cols) if len(value_cols) > 1 else F.col(value_cols[0])
    return collect_newest_first(first, [key], value, SIGHTING_ORDER, alias).withColumnRenamed(key, key_alias)


def index_plates_by_digest(uploads: DataFrame, reads: DataFrame) -> DataFrame:
    return _index(photo_sightings(uploads, reads), "digest", ["plate", "confidence"], "plates", "digest")


def index_plates_by_name(uploads: DataFrame, reads: DataFrame) -> DataFrame:
    return _index(photo_sightings(uploads, reads), "name", ["plate", "confidence"], "plates", "name")


def index_digests_by_plate(uploads: DataFrame, reads: DataFrame) -> DataFrame:
    return _index(photo_sightings(uploads, reads), "plate", ["digest"], "digests", "plate")


def index_names_by_plate(uploads: DataFrame, reads: DataFrame) -> DataFrame:
    return _index(photo_sightings(uploads, reads), "plate", ["name"], "names", "plate")


def plate_sighting_counts(uploads: DataFrame, reads: DataFrame) -> DataFrame:
    """Per plate: messages, distinct digests and names, first and last seq, best confidence."""
    return (photo_sightings(uploads, reads).groupBy("plate")
            .agg(F.count_distinct("seq").alias("messages"), F.count_distinct("digest").alias("digests"),
                 F.count_distinct("name").alias("names"), F.min("seq").alias("first_seq"),
                 F.max("seq").alias("last_seq"), F.max("confidence").alias("best")))


def build_indexes(sightings: DataFrame, stored: DataFrame | None = None) -> DataFrame:
    """Push every sighting, in ascending (seq, pos), onto the four stores.

    ``stored`` holds the lists before the run (long form); None starts empty.
    """
    pushes = index_pushes(sightings)
    if stored is None:
        stored = pushes.sparkSession.createDataFrame(
            [], "store string, list_key string, pos int, value string, confidence double")
    return push_if_absent(stored.select("store", "list_key", "pos", "value", "confidence"), pushes, SIGHTING_ORDER)


def photo_indexing(uploads: DataFrame, reads: DataFrame, stored: DataFrame,
                   threshold: float = PLATE_CONFIDENCE_THRESHOLD) -> DataFrame:
    """The stores after the photo job: stored lists plus every accepted photo's new plates."""
    return build_indexes(photo_sightings(uploads, reads, threshold), stored)


# --------------------------------------------------------------------------
# EXIF and geotags
# --------------------------------------------------------------------------


def photo_geotags(uploads: DataFrame) -> DataFrame:
    """Signed decimal latitude and longitude of every accepted message (null when unknown)."""
    decoded = (with_gps_fields(uploads.where(has_allowed_extension("filename"))
                               .select("seq", content_digest("content").alias("digest"), "content"))
               .distinct())
    lat, lon = signed_coordinates("lat", "lat_ref", "lon", "lon_ref")
    return decoded.select("seq", "digest", lat.alias("lat"), lon.alias("lon"))


def extract_exif(uploads: DataFrame) -> DataFrame:
    """Per message: format, whether EXIF was readable, and all tags by name: main image, Exif and GPS directory."""
    keys = message_key(uploads)
    decoded = (with_exif(uploads.select(*{"seq": 0, **dict.fromkeys(keys)}, content_digest("content").alias("digest"),
                                        image_format("content").alias("format"), "content"))
               .dropDuplicates(keys))
    return decoded.select("seq", "digest", "format", "has_exif", "tags", "exif", "gps")


def photo_catalogue(uploads: DataFrame, reads: DataFrame) -> DataFrame:
    """One row per distinct content of the accepted photos: what it is, where and when taken, its plates.

    Photo bytes are read once. Camera and time are the EXIF texts as stored, null
    without the tag; ``plates`` is in code point order, empty when none was seen.
    """
    tags = [F.element_at("tags", tag).alias(name) for tag, name in (("Make", "make"), ("Model", "model"), ("DateTime", "taken"))]
    lat, lon = signed_coordinates("lat", "lat_ref", "lon", "lon_ref")
    photos = (with_exif(uploads.where(has_allowed_extension("filename"))
                        .select("seq", content_digest("content").alias("digest"), image_format("content").alias("format"),
                                F.length("content").cast("bigint").alias("bytes"), "content"))
              .select("seq", "digest", "format", "bytes", *tags, lat.alias("lat"), lon.alias("lon")).distinct())
    plates = parse_plate_reads(reads).select("seq", F.col("plates.plate").alias("texts"))
    # Copies of a content agree on all but seq, so any non-null value of a column is the value.
    facts = [F.max(c).alias(c) for c in ("make", "model", "taken", "lat", "lon")]
    texts = F.array_sort(F.array_distinct(F.flatten(F.collect_set("texts"))))
    return (photos.join(plates, "seq", "left").groupBy("digest")
            .agg(F.max("format").alias("format"), F.max("bytes").alias("bytes"), F.count(F.lit(1)).alias("uploads"),
                 F.min("seq").alias("first_seq"), *facts, texts.alias("plates")))


def resolve_plate_readings(uploads: DataFrame, reads: DataFrame, folder: str) -> DataFrame:
    """Each plate text with the likeliest text among the alternative readings of its plate.

    Texts read from one photo are readings of one plate, and groups that share a text
    are one group. The likeliest reading was seen in the most distinct contents, then
    with the highest confidence, then is the lowest text. Steps are kept under ``folder``.
    """
    seen = stage_table(photo_sightings(uploads, reads).select("seq", "digest", "plate", "confidence"),
                       join_path(folder, "sightings"))
    # Every text of a photo is linked to its lowest one, which connects them all.
    lowest = seen.groupBy("seq").agg(F.min("plate").alias("b"))
    links = seen.join(lowest, "seq").select(F.col("plate").alias("a"), "b").distinct()
    groups = connected_components(links, join_path(folder, "groups")).withColumnRenamed("id", "plate")
    texts = (seen.groupBy("plate").agg(F.count_distinct("digest").alias("digests"), F.max("confidence").alias("best"))
             .join(groups, "plate", "left").withColumn("component", F.coalesce("component", "plate")))
    order = F.struct(-F.col("digests"), -F.col("best"), "plate")
    chosen = texts.groupBy("component").agg(F.min_by("plate", order).alias("likeliest"), F.count(F.lit(1)).alias("readings"))
    return texts.join(chosen, "component").select("plate", "likeliest", "readings")


# --------------------------------------------------------------------------
# Plate recognition
# --------------------------------------------------------------------------

Recognizer = Callable[[bytes], "str | None"]


def recognize_photos(photos: DataFrame, recognizer: Recognizer) -> DataFrame:
    """Run ``recognizer`` (bytes -> JSON text) over the photos: one (digest, payload) per content.

    It runs inside the tasks on Arrow batches, where the photos already are:
    photo bytes are never shuffled. Each task recognises a content once (a
    repeat in the same task reuses the answer); only the narrow (digest,
    payload) rows are then de-duplicated, taking the least non-null payload
    when tasks disagree. An exception for one photo gives a null payload (no
    plates) rather than a failed task.
    """
    keyed = photos.select(content_digest("content").alias("digest"), "content")
    out = T.StructType([T.StructField("digest", T.StringType()), T.StructField("payload", T.StringType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        answers: dict = {}
        for batch in batches:
            digests = batch.column(0).to_pylist()
            for digest, content in zip(digests, batch.column(1).to_pylist()):
                if digest not in answers:
                    try:
                        answers[digest] = recognizer(content)
                    except Exception:
                        answers[digest] = None
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([answers[d] for d in digests], pa.string())],
                                             names=["digest", "payload"])
    return keyed.mapInArrow(run, out).groupBy("digest").agg(F.min("payload").alias("payload"))


def recorded_plate_output(uploads: DataFrame, reads: DataFrame) -> DataFrame:
    """Per content of the accepted photos: its earliest recorded output, and whether a run is still due.

    A content is pending when it is a recognised image without any output.
    """
    photos = accepted_messages(uploads).select("seq", "digest", "format")
    recorded = F.col("payload").isNotNull()
    outputs = reads.where(recorded).select("seq", "payload").distinct()
    return (photos.join(outputs, "seq", "left").groupBy("digest")
            .agg(F.max("format").alias("format"), F.min_by("payload", F.when(recorded, F.col("seq"))).alias("payload"))
            .select("digest", "payload", (F.col("format").isNotNull() & F.col("payload").isNull()).alias("pending")))


CONFIDENCE_THRESHOLDS = [70.0, 75.0, 80.0, 85.0, 90.0, 95.0]


def confidence_threshold_effect(uploads: DataFrame, reads: DataFrame,
                                thresholds: list[float] = CONFIDENCE_THRESHOLDS) -> DataFrame:
    """Per confidence threshold: photos with plates, photos with rival readings, sightings and plates."""
    lists = F.array(*[F.struct(F.lit(t).alias("threshold"), likely_plates("payload", t)["plate"].alias("plates"))
                      for t in thresholds])
    parsed = reads.select("seq", F.explode(lists).alias("x")).select("seq", "x.*").distinct()
    photos = accepted_messages(uploads).select("seq")
    rival = F.size(F.array_distinct("plates")) > 1
    seen = parsed.join(photos, "seq").select("threshold", "seq", rival.alias("rival"), F.explode("plates").alias("plate"))
    counts = seen.groupBy("threshold").agg(
        F.count_distinct("seq").alias("photos"), F.count_distinct(F.when(F.col("rival"), F.col("seq"))).alias("rivals"),
        F.count(F.lit(1)).alias("sightings"), F.count_distinct("plate").alias("plates"))
    every = uploads.sparkSession.createDataFrame([(t,) for t in thresholds], "threshold double")
    return every.join(counts, "threshold", "left").fillna(0)


# --------------------------------------------------------------------------
# The whole photo job with its tables
# --------------------------------------------------------------------------


def accepted_photo_facts(uploads: DataFrame) -> DataFrame:
    """One narrow row per accepted message: seq, filename, digest, format, size and raw GPS fields.

    The only step of the photo job that reads photo bytes; everything after it
    works on these small rows.
    """
    narrow = (uploads.where(has_allowed_extension("filename"))
              .select("seq", "filename", content_digest("content").alias("digest"),
                      image_format("content").alias("format"), F.length("content").cast("bigint").alias("size"),
                      "content"))
    return with_gps_fields(narrow).distinct()


def geotags_from_facts(facts: DataFrame) -> DataFrame:
    lat, lon = signed_coordinates("lat", "lat_ref", "lon", "lon_ref")
    return facts.select("seq", "digest", lat.alias("lat"), lon.alias("lon"))


def plate_locations(uploads: DataFrame, reads: DataFrame) -> DataFrame:
    """Where each plate was seen: one row per sighting whose photo has GPS coordinates.

    Built from the accepted messages' facts in one pass, so photo bytes are
    read once for both the photos' plates and their coordinates.
    """
    lat, lon = signed_coordinates("lat", "lat_ref", "lon", "lon_ref")
    located = (accepted_photo_facts(uploads)
               .select("seq", "filename", "digest", lat.alias("lat"), lon.alias("lon"))
               .where(F.col("lat").isNotNull()))
    return (sightings_of(located, parse_plate_reads(reads), keep=["lat", "lon"])
            .select("plate", "seq", "pos", "name", "digest", "confidence", "lat", "lon"))


def photo_indexing_job(uploads: DataFrame, reads: DataFrame, stored: DataFrame, out_dir: str,
                       threshold: float = PLATE_CONFIDENCE_THRESHOLD) -> DataFrame:
    """Filter names, read plates, update the four stores, write stores, geotags and rejects.

    Photo bytes are read once: the accepted messages' facts are staged as a
    table, and the sightings, stores and geotags are all built from it.
    """
    spark = uploads.sparkSession
    rejected_uploads(uploads).write.parquet(join_path(out_dir, "rejected"))
    facts = stage_table(accepted_photo_facts(uploads), join_path(out_dir, "facts"))
    sightings = sightings_of(facts.select("seq", "filename", "digest"), parse_plate_reads(reads, threshold))
    # In key order within files, so that a reader of one key skips most row groups.
    stores = build_indexes(sightings, stored).sortWithinPartitions("store", "list_key")
    stores.write.partitionBy("store").parquet(join_path(out_dir, "stores"))
    geotags_from_facts(facts).write.parquet(join_path(out_dir, "geotags"))
    return (spark.read.parquet(join_path(out_dir, "stores"))
            .select("store", "list_key", "pos", "value", "confidence"))


# --------------------------------------------------------------------------
# Runners over a folder of input tables: (spark, folder) -> DataFrame
# --------------------------------------------------------------------------


def _uploads(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "photo_uploads")


def _reads(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "plate_reads")


def run_scan_photos(spark, folder):
    return scan_photos(_uploads(spark, folder))


def run_accepted_uploads(spark, folder):
    uploads = _uploads(spark, folder)
    rejected_uploads(uploads).write.parquet(join_path(run_folder(spark, "accepted_uploads"), "rejected"))
    return accepted_uploads(uploads)


def run_rejected_uploads(spark, folder):
    return rejected_uploads(_uploads(spark, folder))


def run_sanitize_filenames(spark, folder):
    return sanitize_filenames(_uploads(spark, folder))


def run_image_formats(spark, folder):
    return image_formats(_uploads(spark, folder))


def run_duplicate_photo_content(spark, folder):
    return duplicate_photo_content(_uploads(spark, folder))


def run_upload_receipts(spark, folder):
    return upload_receipts(_uploads(spark, folder))


def run_unreadable_uploads(spark, folder):
    return unreadable_uploads(_uploads(spark, folder))


def run_parse_plate_reads(spark, folder):
    return parse_plate_reads(_reads(spark, folder))


def run_photo_sightings(spark, folder):
    return photo_sightings(_uploads(spark, folder), _reads(spark, folder))


def run_index_plates_by_digest(spark, folder):
    return index_plates_by_digest(_uploads(spark, folder), _reads(spark, folder))


def run_index_plates_by_name(spark, folder):
    return index_plates_by_name(_uploads(spark, folder), _reads(spark, folder))


def run_index_digests_by_plate(spark, folder):
    return index_digests_by_plate(_uploads(spark, folder), _reads(spark, folder))


def run_index_names_by_plate(spark, folder):
    return index_names_by_plate(_uploads(spark, folder), _reads(spark, folder))


def run_plate_sighting_counts(spark, folder):
    return plate_sighting_counts(_uploads(spark, folder), _reads(spark, folder))


def run_photo_indexing(spark, folder):
    return photo_indexing_job(_uploads(spark, folder), _reads(spark, folder),
                              read_table(spark, folder, "stored_lists"), run_folder(spark, "photo_indexing"))


def run_photo_geotags(spark, folder):
    return photo_geotags(_uploads(spark, folder))


def run_extract_exif(spark, folder):
    return extract_exif(_uploads(spark, folder))


def run_sanitized_name_collisions(spark, folder):
    return sanitized_name_collisions(_uploads(spark, folder))


def run_plate_locations(spark, folder):
    return plate_locations(_uploads(spark, folder), _reads(spark, folder))


def run_recorded_plate_output(spark, folder):
    return recorded_plate_output(_uploads(spark, folder), _reads(spark, folder))


def run_confidence_threshold_effect(spark, folder):
    return confidence_threshold_effect(_uploads(spark, folder), _reads(spark, folder))


def run_photo_catalogue(spark, folder):
    return photo_catalogue(_uploads(spark, folder), _reads(spark, folder))


def run_resolve_plate_readings(spark, folder):
    return resolve_plate_readings(_uploads(spark, folder), _reads(spark, folder), run_folder(spark, "resolve_plate_readings"))
