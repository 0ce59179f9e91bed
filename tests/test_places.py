"""Photos near each other and journeys of vehicles, against plain Python."""

import math
import random
from collections import defaultdict
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from trellis.plans import photos
from trellis.plans.places import camera_seconds, pairs_within, run_photos_nearby, run_plate_movements
from trellis.session import run_folder
from trellis.sources.tables import read_table


def _km(a, b):
    """By the angle between two directions in space, another way than the library's."""
    x, y = [(math.cos(p) * math.cos(q), math.cos(p) * math.sin(q), math.sin(p)) for p, q in
            ((math.radians(lat), math.radians(lon)) for lat, lon in (a, b))]
    cross = math.hypot(*[x[i] * y[j] - x[j] * y[i] for i, j in ((0, 1), (1, 2), (2, 0))])
    return 6371 * math.atan2(cross, sum(p * q for p, q in zip(x, y)))


def _pairs(places, km):
    items = sorted(places.items())
    return {(a, b): d for i, (a, p) in enumerate(items) for b, q in items[i + 1:] if (d := _km(p, q)) <= km}


@pytest.mark.parametrize("km", [1.0, 100.0, 3000.0, 21_000.0])
def test_pairs_anywhere_on_the_globe(spark, km):
    r = random.Random(2)
    spots = [(0, 180), (0, -180), (90, 5), (-90, 7), (89.9, -170), (52.5, 13.4), (-17, 179.99), (-17, -179.99), (0, 0)]
    places = {f"p{i:03}": (min(90, max(-90, lat + r.uniform(-1, 1) * r.choice((0, .005, 1)))), min(180, max(-180, lon + r.uniform(-1, 1))))
              for i, (lat, lon) in enumerate(spots * 12)}
    places |= {"same1": (10.0, 20.0), "same2": (10.0, 20.0)}
    table = spark.createDataFrame([(k, float(a), float(b)) for k, (a, b) in places.items()], "id string, lat double, lon double")
    rows = pairs_within(table, "id", km).collect()
    got, expected = {(r["id_a"], r["id_b"]): r["km"] for r in rows}, _pairs(places, km)
    assert len(rows) == len(got) and got[("same1", "same2")] == 0
    assert {p for p in got.keys() ^ expected.keys() if abs(_km(places[p[0]], places[p[1]]) - km) > 0.001} == set()
    assert all(abs(got[p] - expected[p]) < 0.001 for p in got.keys() & expected.keys())


def test_camera_times(spark):
    good = ["2014:10:01 00:00:00", "2016:02:29 23:59:59"]
    bad = ["2014:02:30 10:00:00", "2015:02:29 10:00:00", "0000:00:00 00:00:00", "2014-10-01 00:00:00", "2014:10:01 24:00:00",
           "2014:10:01 10:00:60", "2014:10:01 10:00:00 ", "2014:10:01 10:00:00\n", "", None]
    rows = spark.createDataFrame([(t,) for t in good + bad], "taken string").select("taken", camera_seconds().alias("s")).collect()
    epoch = datetime(1970, 1, 1)
    assert {r["taken"]: r["s"] for r in rows if r["s"] is not None} == {
        t: int((datetime.strptime(t, "%Y:%m:%d %H:%M:%S") - epoch).total_seconds()) for t in good}


@pytest.mark.parametrize("folder", ["sf0.1", "odd"])
def test_photos_and_journeys_of_the_tables(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    uploads, reads = read_table(spark, path, "photo_uploads"), read_table(spark, path, "plate_reads")
    facts = {r["digest"]: r for r in photos.photo_catalogue(uploads, reads).collect()
             if r["lat"] is not None and abs(r["lat"]) <= 90 and abs(r["lon"]) <= 180}
    expected = _pairs({d: (r["lat"], r["lon"]) for d, r in facts.items()}, 100)
    near = run_photos_nearby(spark, path).collect()
    assert len(near) == len(expected) and {(r["digest_a"], r["digest_b"]) for r in near} == expected.keys()

    likeliest = {r["plate"]: r["likeliest"] for r in
                 photos.resolve_plate_readings(uploads, reads, run_folder(spark, "t")).collect()}
    stops = defaultdict(set)
    for r in photos.photo_sightings(uploads, reads).select("digest", "plate").collect():
        taken = r["digest"] in facts and facts[r["digest"]]["taken"]
        if taken:
            stops[likeliest[r["plate"]]].add((datetime.strptime(taken, "%Y:%m:%d %H:%M:%S"), r["digest"]))
    rows = {(r["vehicle"], r["digest"]): r for r in run_plate_movements(spark, path).collect()}
    assert len(rows) == sum(map(len, stops.values())) > 0
    for vehicle, seen in stops.items():
        before = None
        for at, digest in sorted(seen):
            row = rows[vehicle, digest]
            assert row["previous"] == (before and before[1])
            if before:
                hours = (at - before[0]).total_seconds() / 3600
                km = _km(*[(facts[d]["lat"], facts[d]["lon"]) for d in (before[1], digest)])
                assert abs(row["km"] - km) < 0.001 and abs(row["hours"] - hours) < 1e-9
                assert row["kmh"] == (row["km"] / row["hours"] if hours else None)
            else:
                assert row["km"] is row["hours"] is row["kmh"] is None
            before = at, digest


def test_no_places(spark):
    assert pairs_within(spark.createDataFrame([], "id string, lat double, lon double"), "id", 5).where(F.lit(True)).count() == 0
