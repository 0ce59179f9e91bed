"""Lookups at a moment and by misread plates, against plain Python over the same tables."""

import pytest
from pyspark.sql import functions as F

from trellis.plans import photos, stores
from trellis.plans.misread_plates import lookup_misread_plates, run_lookup_misread_plates
from trellis.plans.replay import replay_lookup_traffic
from trellis.session import run_folder
from trellis.sources.tables import read_table
from trellis.sources.versions import current, lookup


def _slice(values, start, end):
    n, start, end = len(values), start or 0, -1 if end is None else end
    start, end = max(start + n, 0) if start < 0 else start, end + n if end < 0 else end
    return values[start:end + 1] if end >= 0 else []


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_replay_equals_pushing_photo_by_photo(spark, data_root, folder, scratch):
    tables = {t: read_table(spark, f"{data_root}/{folder}", t) for t in
              ("lookup_requests", "photo_uploads", "plate_reads", "stored_lists")}
    got = replay_lookup_traffic(*tables.values(), run_folder(spark, "t"), f"{scratch}/stores")

    lists: dict = {}
    for r in sorted(tables["stored_lists"].collect(), key=lambda r: r["pos"]):
        lists.setdefault((r["store"], r["list_key"]), []).append((r["value"], r["confidence"]))
    sent = {r["seq"]: r["sent_at"] for r in tables["photo_uploads"].select("seq", "sent_at").collect()}
    pushes = photos.index_pushes(photos.photo_sightings(tables["photo_uploads"], tables["plate_reads"])).collect()
    events = [((sent[p["seq"]], 0, p["seq"], p["pos"]), p) for p in pushes]
    events += [((r["requested_at"], 1, r["request_id"], 0), r) for r in tables["lookup_requests"].collect()]
    expected = {}
    for (_, asks, *_), r in sorted(events, key=lambda e: e[0]):
        if not asks:
            entries = lists.setdefault((r["store"], r["list_key"]), [])
            if (r["value"], r["confidence"]) not in entries:
                entries.insert(0, (r["value"], r["confidence"]))
        else:
            entries = lists.get((stores.ROUTE_STORES.get(r["route"]), r["arg"]))
            expected[r["request_id"]] = (entries is not None,
                                         entries and _slice([v for v, _ in entries], r["range_start"], r["range_end"]))
    assert {r["request_id"]: (r["found"], r["values"]) for r in got.collect()} == expected
    assert any(found for found, _ in expected.values()) and not all(found for found, _ in expected.values())

    left: dict = {}
    for r in current(spark, f"{scratch}/stores").orderBy("pos").collect():
        left.setdefault((r["store"], r["list_key"]), []).append((r["value"], r["confidence"]))
    assert left == lists


def test_a_lookup_reads_one_folder_of_the_stores(spark, sf001, scratch):
    tables = [read_table(spark, sf001, t) for t in ("lookup_requests", "photo_uploads", "plate_reads", "stored_lists")]
    replay_lookup_traffic(*tables, run_folder(spark, "t"), f"{scratch}/stores")
    everything = current(spark, f"{scratch}/stores")
    store, key = everything.groupBy("store", "list_key").count().orderBy(F.desc("count")).first()[:2]
    one = lookup(spark, f"{scratch}/stores", store=store, list_key=key)
    assert one.count() == everything.where((F.col("store") == store) & (F.col("list_key") == key)).count()
    read = one.select(F.input_file_name().alias("f")).distinct().count()
    assert read * 10 < len(everything.inputFiles())
    assert "PartitionFilters: [isnotnull(_slot" in one._jdf.queryExecution().toString()


def _within_one_edit(a, b):
    return a == b or any(
        a[:i] + a[i + 1:] == b or b[:i] + b[i + 1:] == a or (len(a) == len(b) and a[:i] + a[i + 1:] == b[:i] + b[i + 1:])
        for i in range(max(len(a), len(b))))


def test_misread_plates(spark):
    lists = spark.createDataFrame(
        [(s, k, i, v, None) for s in ("digests_by_plate", "names_by_plate", "plates_by_name")
         for k in ("ABC123", "ABC12", "A8C123", "BAC123", "ABC1234", "É漢1", "", "X", "abc123") for i, v in enumerate((k + "1", k + "0"))],
        "store string, list_key string, pos int, value string, confidence double")
    asked = ["ABC123", "ABC12", "É1", "", "Y", "BAC123", " ABC123", "none at all"]
    routes = ["md5-by-license", "name-by-license", "licenses-by-name"]
    requests = spark.createDataFrame([(i * 10 + j, r, a) for i, a in enumerate(asked) for j, r in enumerate(routes)],
                                     "request_id long, route string, arg string")
    keys = {r["list_key"] for r in lists.select("list_key").distinct().collect()}
    expected = {(i * 10 + j, k, int(a != k), (k + "1", k + "0")) for i, a in enumerate(asked) for j in range(2)
                for k in keys if _within_one_edit(a, k)}
    got = [(r["request_id"], r["plate"], r["edits"], tuple(r["values"])) for r in lookup_misread_plates(requests, lists).collect()]
    assert len(got) == len(set(got)) and set(got) == expected


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_every_stored_plate_within_one_edit_is_found(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    requests = read_table(spark, path, "lookup_requests").collect()
    tables = [read_table(spark, path, t) for t in ("photo_uploads", "plate_reads", "stored_lists")]
    keys = photos.photo_indexing(*tables).select("store", "list_key").distinct().collect()
    expected = {(r["request_id"], k["list_key"]) for r in requests for k in keys
                if r["route"] in ("md5-by-license", "name-by-license") and stores.ROUTE_STORES[r["route"]] == k["store"]
                and _within_one_edit(r["arg"], k["list_key"])}
    got = run_lookup_misread_plates(spark, path).collect()
    assert {(r["request_id"], r["plate"]) for r in got} == expected and len(got) == len(expected)
