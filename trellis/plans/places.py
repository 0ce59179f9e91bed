"""Where photos were taken: photos near each other, and the journeys of vehicles."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trellis.functions.photos import content_digest, has_allowed_extension, signed_coordinates
from trellis.operators.exif import with_exif
from trellis.operators.lists import index_within_key
from trellis.plans import photos as P
from trellis.session import join_path, run_folder
from trellis.sources.sinks import stage_table
from trellis.sources.tables import read_table

EARTH_KM = 6371.0


def great_circle_km(lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column) -> Column:
    """Distance over the surface of a sphere of the earth's size; accurate for near places too."""
    half = lambda a, b: F.pow(F.sin(F.radians(b - a) / 2), 2)
    inside = half(lat_a, lat_b) + F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b)) * half(lon_a, lon_b)
    return 2 * EARTH_KM * F.asin(F.sqrt(F.when(inside > 1, 1.0).otherwise(inside)))


def on_earth(lat: str = "lat", lon: str = "lon") -> Column:
    """Whether both coordinates are there and in range."""
    return F.coalesce(F.col(lat).between(-90, 90) & F.col(lon).between(-180, 180), F.lit(False))


def located_contents(uploads: DataFrame) -> DataFrame:
    """Distinct contents of the accepted photos with a place on earth: digest, taken, lat, lon."""
    lat, lon = signed_coordinates("lat", "lat_ref", "lon", "lon_ref")
    return (with_exif(uploads.where(has_allowed_extension("filename")).select(content_digest("content").alias("digest"), "content"))
            .select("digest", F.element_at("tags", "DateTime").alias("taken"), lat.alias("lat"), lon.alias("lon"))
            .where(on_earth()).distinct())


def pairs_within(places: DataFrame, key: str, km: float) -> DataFrame:
    """``(<key>_a, <key>_b, km)``: all pairs of places at most ``km`` apart, each once.

    Places become points in space, dealt into cubes as wide as the straight line
    between two places that far apart. Two such places lie in the same cube or in
    neighbouring ones, across the date line and at the poles as anywhere.
    """
    side = 2 * EARTH_KM * math.sin(min(km / EARTH_KM, math.pi) / 2) * (1 + 1e-9) + 1e-6
    lat, lon = F.radians("lat"), F.radians("lon")
    cube = [F.floor(EARTH_KM * x / side) for x in (F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat))]
    points = places.select(key, "lat", "lon", *[c.alias(n) for c, n in zip(cube, "xyz", strict=True)])
    around = F.array(*[F.struct(*[(F.col(n) + d).alias(n) for n, d in zip("xyz", step, strict=True)])
                       for step in ((i, j, k) for i in (-1, 0, 1) for j in (-1, 0, 1) for k in (-1, 0, 1))])
    a = points.select(F.col(key).alias(f"{key}_a"), F.col("lat").alias("lat_a"), F.col("lon").alias("lon_a"), F.inline(around))
    b = points.withColumnRenamed(key, f"{key}_b")
    distance = great_circle_km(F.col("lat_a"), F.col("lon_a"), F.col("lat"), F.col("lon"))
    return (a.join(b, list("xyz")).where(F.col(f"{key}_a") < F.col(f"{key}_b"))
            .select(f"{key}_a", f"{key}_b", distance.alias("km")).where(F.col("km") <= km))


def photos_nearby(uploads: DataFrame, km: float = 100.0) -> DataFrame:
    """Pairs of different photos taken at most ``km`` apart: digest_a, digest_b, km."""
    return pairs_within(located_contents(uploads), "digest", km)


def camera_seconds(taken: str = "taken") -> Column:
    """Seconds since 1970 on the camera's own clock; null unless ``YYYY:MM:DD HH:MM:SS`` is a real time."""
    form = r"^(\d{4}):(\d\d):(\d\d) ([01]\d|2[0-3]):([0-5]\d):([0-5]\d)\z"
    part = [F.regexp_extract(taken, form, i) for i in range(1, 7)]
    day = F.concat_ws("-", *part[:3]).try_cast("date")
    hour, minute, second = [p.try_cast("int") for p in part[3:]]
    return (F.unix_date(day).cast("bigint") * 24 + hour) * 3600 + minute * 60 + second


def plate_movements(uploads: DataFrame, reads: DataFrame, folder: str) -> DataFrame:
    """Each vehicle's photos in order, with distance, time and speed since the one before.

    A vehicle is all plate texts that are readings of one plate, named by the likeliest.
    Only photos with a place and a real time count, each content once; times are the
    cameras' clocks as they are. Steps are kept under ``folder``.
    """
    readings = P.resolve_plate_readings(uploads, reads, join_path(folder, "readings")).select(
        "plate", F.col("likeliest").alias("vehicle"))
    located = located_contents(uploads).withColumn("at", camera_seconds()).where("at is not null")
    seen = P.photo_sightings(uploads, reads).select("digest", "plate").distinct()
    stops = seen.join(readings, "plate").select("vehicle", "digest").distinct().join(located, "digest")
    stops = stage_table(stops, join_path(folder, "stops"))
    # Numbered stops meet the one before by a join, so a vehicle seen very often isn't gone through by one task.
    stops = index_within_key(stops, ["vehicle"], ["at", "digest"]).drop("_n")
    last = stops.select("vehicle", (F.col("_idx") + 1).alias("_idx"), F.col("digest").alias("previous"),
                        F.col("lat").alias("lat_before"), F.col("lon").alias("lon_before"), F.col("at").alias("at_before"))
    km = great_circle_km(F.col("lat_before"), F.col("lon_before"), F.col("lat"), F.col("lon"))
    hours = (F.col("at") - F.col("at_before")) / 3600
    return (stops.join(last, ["vehicle", "_idx"], "left")
            .select("vehicle", "digest", "taken", "lat", "lon", "previous", km.alias("km"), hours.alias("hours"))
            .withColumn("kmh", F.when(F.col("hours") > 0, F.col("km") / F.col("hours"))))


def run_photos_nearby(spark: SparkSession, folder: str) -> DataFrame:
    return photos_nearby(read_table(spark, folder, "photo_uploads"))


def run_plate_movements(spark: SparkSession, folder: str) -> DataFrame:
    return plate_movements(read_table(spark, folder, "photo_uploads"), read_table(spark, folder, "plate_reads"),
                           run_folder(spark, "plate-movements"))
