"""Recorded recognizer output and the effect of the confidence threshold, on hand-worked rows."""

import json
from datetime import datetime

from jpeg_maker import exif_jpeg, gps_block

from trellis.plans import photos as P
from trellis.sources.tables import read_table

PNG = b"\x89PNG\r\n\x1a\n"


def _read(*candidates):
    return json.dumps({"results": [{"candidates": [{"plate": p, "confidence": c} for p, c in candidates]}]})


def test_hand_worked_photos(spark):
    # Made-up uploads: 1 and 2 share their bytes, 3 was never read, 4 is no image, 5 is refused.
    rows = [(1, "a.png", PNG), (2, "b.png", PNG), (2, "b.png", PNG), (3, "c.png", PNG + b"3"), (4, "d.png", b"text"), (5, "e.exe", PNG + b"5")]
    uploads = spark.createDataFrame([(*r, datetime(2014, 10, 1)) for r in rows],
                                    "seq long, filename string, content binary, sent_at timestamp")
    second = _read(("AB1", 96.0), ("A81", 85.0), (None, 72.0))
    reads = spark.createDataFrame([(1, None), (2, second), (2, second), (5, _read(("ZZ9", 99.0)))], "seq long, payload string")
    found = sorted((r["payload"] or "", r["pending"]) for r in P.recorded_plate_output(uploads, reads).collect())
    assert found == [("", False), ("", True), (second, False)]
    effect = {r["threshold"]: tuple(r)[1:] for r in P.confidence_threshold_effect(uploads, reads).collect()}
    assert effect == {70: (0, 0, 0, 0), 75: (1, 1, 2, 2), 80: (1, 1, 2, 2), 85: (1, 1, 2, 2), 90: (1, 0, 1, 1), 95: (1, 0, 1, 1)}


def test_default_threshold_counts_the_sightings(spark, sf0001):
    tables = read_table(spark, sf0001, "photo_uploads"), read_table(spark, sf0001, "plate_reads")
    effect = {r["threshold"]: r["sightings"] for r in P.confidence_threshold_effect(*tables).collect()}
    assert effect[85] == P.photo_sightings(*tables).count() > 0


def _uploads(spark, rows):
    return spark.createDataFrame([(*r, datetime(2014, 10, 1)) for r in rows],
                                 "seq long, filename string, content binary, sent_at timestamp")


def test_catalogue_of_distinct_photos(spark):
    # Made-up photos: 1 and 3 are the same shot, 2 has no EXIF, 4 is refused.
    shot = exif_jpeg(gps_block([(10, 1), (30, 1), (0, 1)], "S", [(20, 1), (0, 1), (0, 1)], "E"), make="Acme ")
    uploads = _uploads(spark, [(3, "c.jpg", shot), (1, "a.jpg", shot), (1, "a.jpg", shot), (2, "b.png", PNG), (4, "d.exe", b"x")])
    reads = spark.createDataFrame([(1, _read(("B", 99.0), ("A", 90.0))), (3, _read(("B", 99.0), ("C", 50.0)))],
                                  "seq long, payload string")
    found = {r["first_seq"]: tuple(r)[1:] for r in P.photo_catalogue(uploads, reads).collect()}
    assert found == {1: ("JPEG", len(shot), 2, 1, "Acme ", None, None, -10.5, 20.0, ["A", "B"]),
                     2: ("PNG", len(PNG), 1, 2, None, None, None, None, None, [])}


def test_readings_of_one_plate(spark, scratch):
    # A and B share a photo, so do B and C: one plate. D stands alone.
    texts = {1: ["A", "B"], 2: ["B", "C"], 3: ["C"], 4: ["D"], 5: ["C"]}
    uploads = _uploads(spark, [(i, "a.png", PNG + bytes([i])) for i in texts])
    reads = spark.createDataFrame([(i, _read(*[(p, 90.0) for p in t])) for i, t in texts.items()], "seq long, payload string")
    found = {tuple(r) for r in P.resolve_plate_readings(uploads, reads, f"{scratch}/plates").collect()}
    assert found == {("A", "C", 3), ("B", "C", 3), ("C", "C", 3), ("D", "D", 1)}


def test_higher_threshold_indexes_fewer_plates(spark):
    uploads = _uploads(spark, [(1, "a.png", PNG)])
    reads = spark.createDataFrame([(1, _read(("A", 96.0), ("B", 86.0)))], "seq long, payload string")
    assert [r["plate"] for r in P.photo_sightings(uploads, reads, 95.0).collect()] == ["A"]
    assert P.photo_sightings(uploads, reads).count() == 2
