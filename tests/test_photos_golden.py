"""Hand-checked photo cases: names, recognizer output, coordinates, lists and ranges."""

import hashlib
import json
import re
import unicodedata
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from jpeg_maker import exif_jpeg, gps_block
from trellis.functions.photos import has_allowed_extension, likely_plates, sanitize_filename
from trellis.operators.exif import read_exif
from trellis.operators.lists import list_slice, push_if_absent
from trellis.plans import photos as P
from trellis.plans import stores as S
from trellis.sources.tables import read_table

T0 = datetime(2014, 10, 1)


def _uploads(spark, rows):
    return spark.createDataFrame([(seq, name, content, T0) for seq, name, content in rows],
                                 "seq long, filename string, content binary, sent_at timestamp")


def test_name_filter(spark):
    names = ["a.jpg", "a.b.png", "notes.txt", "a.JPG", "jpg", "a.jpg.exe", "a.jpg ", ".jpg", "x.jpeg", "y.gif", "z.pdf"]
    df = spark.createDataFrame([(n,) for n in names], "filename string")
    got = {r[0]: r[1] for r in df.select("filename", has_allowed_extension("filename")).collect()}
    assert got == {"a.jpg": True, "a.b.png": True, "notes.txt": True, "a.JPG": False, "jpg": False,
                   "a.jpg.exe": False, "a.jpg ": False, ".jpg": True, "x.jpeg": True, "y.gif": True, "z.pdf": True}


def _python_sanitize(name: str) -> str:
    s = unicodedata.normalize("NFKD", name).encode("ascii", "ignore").decode("ascii")
    s = s.replace("/", " ")
    s = "_".join(s.split())
    s = re.sub(r"[^A-Za-z0-9_.-]", "", s)
    return s.strip("._")


def test_sanitize_against_python_on_every_name(spark, data_root):
    # Made-up names that exercise folding, separators and stripping.
    crafted = ["../../uploads/7.jpg", "café façade  3.jpg", "back\\slash.jpg", "ﬁle.jpg", "ＡＢ.png",
               " _.hidden._ ", "tab\there.gif", "a\x1cb.jpg", "車両.jpg", "straße.jpg", ""]
    names = set(crafted)
    for sf in ("sf0.01", "sf0.1", "odd"):
        names |= {r[0] for r in read_table(spark, f"{data_root}/{sf}", "photo_uploads").select("filename").distinct().collect()}
    df = spark.createDataFrame([(n,) for n in sorted(names)], "filename string")
    got = {r[0]: r[1] for r in df.select("filename", sanitize_filename("filename")).collect()}
    for n in names:
        assert got[n] == _python_sanitize(n), n
    assert got["../../uploads/7.jpg"] == "uploads_7.jpg"
    assert got["café façade  3.jpg"] == "cafe_facade_3.jpg"
    assert got["ﬁle.jpg"] == "file.jpg"


PAYLOADS = {
    1: json.dumps({"results": [
        {"candidates": [{"plate": "ABC123", "confidence": 91.5}, {"plate": "A8C123", "confidence": 85.0},
                        {"plate": "ABC128", "confidence": 84.99}, {"plate": "NOCONF"}]},
        {"candidates": [{"plate": "ZZZ999", "confidence": 99.0}]}]}),
    2: '{"results":[]}',
    3: '{"results":[{}]}',
    4: "not json",
    5: json.dumps({"results": [{"candidates": [{"plate": "OK1", "confidence": 90}, {"confidence": 95}]}]}),
    6: None,
    7: "null",
    8: '{"results": null}',
    9: json.dumps({"results": [{"candidates": [{"plate": "INT", "confidence": 86}, {"plate": None, "confidence": 10}]}]}),
    10: '{"results":[{"candidates":[{"plate":"TRUNC","confidence":90}',
}


def test_likely_plates(spark):
    df = spark.createDataFrame(list(PAYLOADS.items()), "seq long, payload string")
    got = {r["seq"]: [tuple(p) for p in r["plates"]] for r in df.select("seq", likely_plates("payload").alias("plates")).collect()}
    assert got[1] == [("ABC123", 91.5), ("A8C123", 85.0)]
    for seq in (2, 3, 4, 5, 6, 7, 8, 10):
        assert got[seq] == [], seq
    assert got[9] == [("INT", 86.0)]


COORDS = [
    ([(40, 1), (26, 1), (4614, 100)], "N", [(79, 1), (58, 1), (5580, 100)], "W", (40.446150, -79.982167)),
    ([(33, 1), (52, 1), (0, 1)], "S", [(151, 1), (12, 1), (36, 1)], "E", (-33.866667, 151.210000)),
    ([(33, 1), (52, 1), (0, 1)], "n", [(151, 1), (12, 1), (36, 1)], "e", (-33.866667, -151.210000)),
    ([(40, 1), (26, 1), (4614, 100)], None, [(79, 1), (58, 1), (5580, 100)], "W", (None, None)),
    ([(40, 1), (26, 1), (4614, 0)], "N", [(79, 1), (58, 1), (5580, 100)], "W", (None, None)),
    ([(40, 1), (26, 1), (4614, 100)], "", [(79, 1), (58, 1), (5580, 100)], "W", (None, None)),
    ([(40, 1), (26, 1)], "N", [(79, 1), (58, 1), (5580, 100)], "W", (None, None)),
    (None, "N", [(79, 1), (58, 1), (5580, 100)], "W", (None, None)),
]


@pytest.mark.parametrize("big_endian", [False, True])
def test_geotags_from_generated_jpegs(spark, big_endian):
    rows = [(i + 1, f"p{i}.jpg", exif_jpeg(gps_block(lat, lr, lon, nr), big_endian=big_endian))
            for i, (lat, lr, lon, nr, _) in enumerate(COORDS)]
    n = len(rows)
    rows += [(n + 1, "noexif.jpg", b"\xff\xd8\xff\xdb" + b"\x00" * 20), (n + 2, "pic.png", b"\x89PNG\r\n\x1a\n"),
             (n + 3, "empty.jpg", b""), (n + 4, "nogps.jpg", exif_jpeg(None)), (n + 5, "junk.jpg", b"\xff\xd8\xff\xe1\x00")]
    rows += [(n + 6, "rejected.JPG", rows[0][2]), (1, "p0.jpg", rows[0][2])]  # a rejected name and a redelivery
    got = {r["seq"]: (r["lat"], r["lon"]) for r in P.photo_geotags(_uploads(spark, rows)).collect()}
    assert len(got) == n + 5
    for i, (*_, want) in enumerate(COORDS):
        lat, lon = got[i + 1]
        if want[0] is None:
            assert (lat, lon) == (None, None), i
        else:
            assert round(lat, 6) == pytest.approx(want[0]) and round(lon, 6) == pytest.approx(want[1]), i
    for seq in range(n + 1, n + 6):
        assert got[seq] == (None, None)


def test_texts_keep_inner_zero_bytes_and_directories_stay_apart(spark):
    content = exif_jpeg(None, make="One\x00Two", shot=[(0x0110, 2, "Sub"), (0x9003, 2, "2014:10:01 08:00:00")])
    row = P.extract_exif(_uploads(spark, [(1, "a.jpg", content)])).first()
    assert row["tags"]["Make"] == "One\x00Two" and "Model" not in row["tags"]
    assert row["exif"] == {"Model": "Sub", "DateTimeOriginal": "2014:10:01 08:00:00"}
    reads = spark.createDataFrame([], "seq long, payload string")
    photo = P.photo_catalogue(_uploads(spark, [(1, "a.jpg", content)]), reads).first()
    assert (photo["make"], photo["model"]) == ("One\x00Two", None)


def test_exif_table_names_tags(spark):
    content = exif_jpeg(gps_block([(1, 1), (2, 1), (3, 1)], "N", [(4, 1), (5, 1), (6, 1)], "E"), make="Acme")
    tags, _, gps = read_exif(content)
    assert tags[0x010F] == "Acme" and gps[1] == "N" and gps[2] == [(1, 1), (2, 1), (3, 1)]
    row = P.extract_exif(_uploads(spark, [(1, "a.jpg", content), (2, "b.txt", b"hello")])).orderBy("seq").collect()
    assert row[0]["has_exif"] and row[0]["tags"]["Make"] == "Acme" and row[0]["gps"]["GPSLatitudeRef"] == "N"
    assert row[0]["format"] == "JPEG" and not row[1]["has_exif"] and row[1]["tags"] == {}


def _fixture_photos(spark):
    contents = {1: b"one", 2: b"two", 3: b"one", 4: b"three"}
    uploads = _uploads(spark, [(1, "a.jpg", contents[1]), (2, "b.jpg", contents[2]), (3, "c.jpg", contents[3]),
                               (4, "e.jpg", contents[4])])
    cands = {1: [("AAA", 90), ("BBB", 86)], 2: [("AAA", 88)], 3: [("AAA", 90), ("BBB", 86)], 4: []}
    reads = spark.createDataFrame(
        [(s, json.dumps({"results": [{"candidates": [{"plate": p, "confidence": c} for p, c in cs]}]}))
         for s, cs in cands.items()], "seq long, payload string")
    digest = {s: hashlib.md5(c).hexdigest() for s, c in contents.items()}
    return uploads, reads, digest


def test_four_indexes_newest_first(spark):
    uploads, reads, d = _fixture_photos(spark)
    i1 = {r["digest"]: [tuple(p) for p in r["plates"]] for r in P.index_plates_by_digest(uploads, reads).collect()}
    assert i1 == {d[1]: [("BBB", 86.0), ("AAA", 90.0)], d[2]: [("AAA", 88.0)]}
    i2 = {r["name"]: [tuple(p) for p in r["plates"]] for r in P.index_plates_by_name(uploads, reads).collect()}
    assert i2 == {"a.jpg": [("BBB", 86.0), ("AAA", 90.0)], "c.jpg": [("BBB", 86.0), ("AAA", 90.0)],
                  "b.jpg": [("AAA", 88.0)]}
    i3 = {r["plate"]: list(r["digests"]) for r in P.index_digests_by_plate(uploads, reads).collect()}
    assert i3 == {"AAA": [d[2], d[1]], "BBB": [d[1]]}
    i4 = {r["plate"]: list(r["names"]) for r in P.index_names_by_plate(uploads, reads).collect()}
    assert i4 == {"AAA": ["c.jpg", "b.jpg", "a.jpg"], "BBB": ["c.jpg", "a.jpg"]}
    # The law between I1 and I3: the same (digest, plate) pairs.
    pairs1 = {(k, p[0]) for k, v in i1.items() for p in v}
    pairs3 = {(dg, k) for k, v in i3.items() for dg in v}
    assert pairs1 == pairs3


def test_lookups_miss_as_null(spark):
    uploads, reads, d = _fixture_photos(spark)
    stores = P.build_indexes(P.photo_sightings(uploads, reads))
    requests = spark.createDataFrame(
        [(1, "licenses-by-md5", d[1], None, None), (2, "licenses-by-md5", d[4], None, None),
         (3, "licenses-by-md5", d[1].upper(), None, None), (4, "name-by-license", "AAA", 0, 1),
         (5, "md5-by-license", "aaa", None, None)],
        "request_id long, route string, arg string, range_start int, range_end int")
    got = {r["request_id"]: r["plates"] for r in S.lookup_plates_by_digest(requests, stores).collect()}
    assert [tuple(p) for p in got[1]] == [("BBB", 86.0), ("AAA", 90.0)] and got[2] is None and got[3] is None
    found = {r["request_id"]: r["found"] for r in S.key_exists(requests, stores).collect()}
    assert found == {1: True, 2: False, 3: False, 4: True, 5: False}
    ranges = {r["request_id"]: r["values"] for r in S.list_range(requests, stores).collect()}
    assert ranges[4] == ["c.jpg", "b.jpg"] and ranges[2] is None
    bodies = {r["request_id"]: json.loads(r["body"]) for r in S.serve_lookup_requests(requests, stores).collect()}
    assert bodies[2] == {"md5": d[4], "licenses": None}
    assert bodies[1]["licenses"][0] == {"plate": "BBB", "confidence": 86.0}
    assert bodies[5] == {"license": "aaa", "md5s": None}


def test_list_range_examples(spark):
    cases = [(0, -1, ["c", "b", "a"]), (0, 1, ["c", "b"]), (-9, 1, ["c", "b"]), (-2, -1, ["b", "a"]), (5, 9, []),
             (None, None, ["c", "b", "a"]), (2, 1, []), (-1, -1, ["a"]), (1, 99, ["b", "a"]), (-9, -5, [])]
    df = spark.createDataFrame([(i, s, e) for i, (s, e, _) in enumerate(cases)], "i int, s int, e int")
    got = {r["i"]: r["v"] for r in df.select("i", list_slice(F.array(F.lit("c"), F.lit("b"), F.lit("a")),
                                                                  F.col("s"), F.col("e")).alias("v")).collect()}
    for i, (_, _, want) in enumerate(cases):
        assert got[i] == want, cases[i]


def test_list_ranges_of_stored_lists(spark):
    stored = spark.createDataFrame([("names_by_plate", "K", p, v, None) for p, v in enumerate("cbab")] + [("names_by_plate", "L", 5, "x", None)],
                                   "store string, list_key string, pos int, value string, confidence double")
    asked = [("K", None, None), ("K", 1, -2), ("K", 1, -2), ("K", 7, 9), ("L", 2147483647, -5), ("L", -2147483648, 2147483647), ("M", 0, 1)]
    requests = spark.createDataFrame([(i, "name-by-license", *a) for i, a in enumerate(asked)] + [(7, None, "K", 0, 1)],
                                     "request_id long, route string, arg string, range_start int, range_end int")
    got = {r["request_id"]: r["values"] for r in S.list_range(requests, stored).collect()}
    assert got == {0: ["c", "b", "a", "b"], 1: ["b", "a"], 2: ["b", "a"], 3: [], 4: [], 5: ["x"], 6: None, 7: None}


def test_push_if_absent_keeps_old_positions_and_is_idempotent(spark):
    stored = spark.createDataFrame(
        [("names_by_plate", "AAA", 0, "x.jpg", None), ("names_by_plate", "AAA", 1, "a.jpg", None),
         ("names_by_plate", "AAA", 2, "x.jpg", None)],
        "store string, list_key string, pos int, value string, confidence double")
    pushes = spark.createDataFrame(
        [("names_by_plate", "AAA", "a.jpg", None, 1, 0), ("names_by_plate", "AAA", "b.jpg", None, 2, 0),
         ("names_by_plate", "AAA", "c.jpg", None, 3, 0), ("names_by_plate", "AAA", "b.jpg", None, 4, 0),
         ("names_by_plate", "BBB", "a.jpg", None, 1, 1)],
        "store string, list_key string, value string, confidence double, seq long, pos int")
    once = push_if_absent(stored, pushes, ["seq", "pos"])
    lists = {}
    for r in once.orderBy("list_key", "pos").collect():
        lists.setdefault(r["list_key"], []).append(r["value"])
    assert lists == {"AAA": ["c.jpg", "b.jpg", "x.jpg", "a.jpg", "x.jpg"], "BBB": ["a.jpg"]}
    twice = push_if_absent(once, pushes, ["seq", "pos"])
    assert sorted(map(tuple, twice.collect())) == sorted(map(tuple, once.collect()))


def test_hot_key_positions_are_exact_across_buckets(spark):
    # One key with far more rows than one bucket holds, plus a small key.
    n = 5000
    rows = [("plates_by_name", "hot", f"P{i}", float(i % 7), i, 0) for i in range(n)]
    rows += [("plates_by_name", "cold", "Q", None, 3, 1)]
    pushes = spark.createDataFrame(rows, "store string, list_key string, value string, confidence double, seq long, pos int")
    empty = spark.createDataFrame([], "store string, list_key string, pos int, value string, confidence double")
    out = push_if_absent(empty, pushes, ["seq", "pos"], bucket_width=64)
    hot = sorted((r["pos"], r["value"]) for r in out.where("list_key = 'hot'").collect())
    assert hot == [(n - 1 - i, f"P{i}") for i in range(n)][::-1]


def test_recognizer_gives_one_payload_per_content(spark):
    uploads = _uploads(spark, [(1, "a.jpg", b"same"), (2, "b.jpg", b"same"), (3, "c.jpg", b"boom"), (4, "d.jpg", b"x")])

    def recognizer(content: bytes):
        if content == b"boom":
            raise RuntimeError("made-up failure for the test")
        return json.dumps({"results": [{"candidates": [{"plate": content.decode().upper(), "confidence": 90.0}]}]})
    out = {r["digest"]: r["payload"] for r in P.recognize_photos(uploads, recognizer).collect()}
    assert len(out) == 3
    assert out[hashlib.md5(b"boom").hexdigest()] is None
    assert json.loads(out[hashlib.md5(b"same").hexdigest()])["results"][0]["candidates"][0]["plate"] == "SAME"


def test_recognizer_output_is_one_row_per_content_across_tasks(spark):
    # Identical contents spread over several tasks still give one row each.
    rows = [(i, f"p{i}.jpg", b"abc"[: 1 + i % 3]) for i in range(40)]
    uploads = _uploads(spark, rows).repartition(5)
    out = P.recognize_photos(uploads, lambda content: content.decode()).collect()
    assert sorted((r["digest"], r["payload"]) for r in out) == sorted(
        (hashlib.md5(v).hexdigest(), v.decode()) for v in (b"a", b"ab", b"abc"))


def test_sanitized_name_collisions(spark):
    # Made-up names: three spellings of one stored name, one rejected, one unique.
    uploads = _uploads(spark, [(1, "café.jpg", b"1"), (2, "cafe.jpg", b"2"), (3, "../cafe.jpg", b"3"),
                               (4, "cafe.JPG", b"4"), (5, "other.jpg", b"5"), (3, "../cafe.jpg", b"3")])
    rows = [tuple(r) for r in P.sanitized_name_collisions(uploads).collect()]
    assert rows == [("cafe.jpg", 3, 3, "../cafe.jpg", "café.jpg")]


def test_photo_job_writes_stores_geotags_and_rejects(spark, sf001, scratch):
    import os
    uploads, reads = read_table(spark, sf001, "photo_uploads"), read_table(spark, sf001, "plate_reads")
    stored = read_table(spark, sf001, "stored_lists")
    stores = P.photo_indexing_job(uploads, reads, stored, scratch)
    written = sorted(n for n in os.listdir(os.path.join(scratch, "stores")) if not n.startswith("."))
    assert written == sorted(["_SUCCESS"] + [f"store={s}" for s in P.STORES])
    geotags = spark.read.parquet(os.path.join(scratch, "geotags"))
    rejected = spark.read.parquet(os.path.join(scratch, "rejected"))
    assert geotags.count() == P.accepted_messages(uploads).count()
    assert rejected.count() + geotags.count() == uploads.select("seq").distinct().count()
    # Every stored entry survives and keeps its relative order within its list.
    merged = {(r["store"], r["list_key"], r["value"], r["confidence"]) for r in stores.collect()}
    assert all((r["store"], r["list_key"], r["value"], r["confidence"]) in merged for r in stored.collect())
    positions = stores.groupBy("store", "list_key").agg(F.min("pos").alias("lo"), F.max("pos").alias("hi"),
                                                        F.count(F.lit(1)).alias("n"))
    assert positions.where((F.col("lo") != 0) | (F.col("hi") != F.col("n") - 1)).count() == 0


def test_exif_segment_shortcut_decodes_like_the_whole_file(spark, data_root):
    from trellis.operators.exif import exif_segment_bytes
    # Made-up files: fill bytes, a standalone marker, APP0 before APP1, a truncated segment.
    base = exif_jpeg(gps_block([(1, 1), (2, 1), (3, 1)], "N", [(4, 1), (5, 1), (6, 1)], "E"))
    crafted = [base, base[:2] + b"\xff\xff" + base[2:], base[:2] + b"\xff\x01" + base[2:],
               base[:30], b"\xff\xd8\xff", b"\xff\xd8\xff\xda\x00\x02", b"GIF89a", b"",
               b"\xff\xd8" + b"".join(b"\xff\xe2\x00\x04ab" for _ in range(40)) + base[2:]]
    rows = [(i, c) for i, c in enumerate(crafted)]
    for sf in ("sf0.01", "odd"):
        rows += [(1000 * (sf == "odd") + 100 + r["seq"], bytes(r["content"]))
                 for r in read_table(spark, f"{data_root}/{sf}", "photo_uploads").select("seq", "content").collect()]
    df = spark.createDataFrame(rows, "id long, content binary")
    shipped = {r["id"]: r["b"] for r in df.select("id", exif_segment_bytes("content").alias("b")).collect()}
    full = dict(rows)
    for i, content in full.items():
        b = shipped[i]
        assert read_exif(None if b is None else bytes(b)) == read_exif(content), i
    big = [i for i, c in full.items() if c and len(c) > 200 and shipped[i] is not None]
    assert big and all(len(shipped[i]) <= 65537 + 2 or bytes(shipped[i]) == full[i] for i in big)
    assert bytes(shipped[len(crafted) - 1]) == full[len(crafted) - 1]  # 40 segments before Exif: whole file


def test_plate_locations_equal_sightings_joined_to_geotags(spark, sf001):
    uploads, reads = read_table(spark, sf001, "photo_uploads"), read_table(spark, sf001, "plate_reads")
    got = sorted(map(tuple, P.plate_locations(uploads, reads).collect()))
    s = P.photo_sightings(uploads, reads)
    g = P.photo_geotags(uploads).where(F.col("lat").isNotNull())
    want = sorted(map(tuple, s.join(g, ["seq", "digest"]).select(
        "plate", "seq", "pos", "name", "digest", "confidence", "lat", "lon").collect()))
    assert got == want and got
