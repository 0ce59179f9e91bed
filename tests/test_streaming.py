"""Streams equal their batch jobs, across batch splits, restarts and replays."""

import glob
import os
import shutil

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from compare import rows_equal
from trellis.plans import photos as P
from trellis.sources.tables import read_table
from trellis.streaming import photos as SP
from trellis.streaming.late_reads import read_stream, run_stream_late_plate_reads, stream_late_plate_reads

PARTS = 5


@pytest.fixture(scope="module")
def parts(sf001, tmp_path_factory):
    """The uploads split in row order into PARTS parquet files with rising modification times."""
    folder = tmp_path_factory.mktemp("upload-parts")
    table = pq.read_table(os.path.join(sf001, "photo_uploads.parquet"))
    step = -(-table.num_rows // PARTS)
    paths = []
    for i in range(PARTS):
        path = folder / f"part-{i:03d}.parquet"
        pq.write_table(table.slice(i * step, step), path)
        os.utime(path, (1_000_000 + i * 10, 1_000_000 + i * 10))
        paths.append(path)
    return paths


def _feed(paths, source):
    os.makedirs(source, exist_ok=True)
    for p in paths:
        target = os.path.join(source, os.path.basename(p))
        shutil.copy2(p, target)


def _stream(spark, source):
    return SP.photo_stream(spark, source, max_files_per_trigger=1)


def test_index_stream_with_restart_equals_batch(spark, sf001, parts, scratch):
    source, out, ckpt = (os.path.join(scratch, x) for x in ("source", "out", "ckpt"))
    reads, stored = read_table(spark, sf001, "plate_reads"), read_table(spark, sf001, "stored_lists")
    _feed(parts[:2], source)
    SP.stream_index_updates(_stream(spark, source), reads, out, ckpt, with_side_tables=True)
    _feed(parts[2:], source)
    SP.stream_index_updates(_stream(spark, source), reads, out, ckpt, with_side_tables=True)
    SP.stream_index_updates(_stream(spark, source), reads, out, ckpt, with_side_tables=True)  # nothing new
    uploads = read_table(spark, sf001, "photo_uploads")
    assert len(glob.glob(os.path.join(out, "pushes", "merge=*", "batch=*"))) >= PARTS
    rows_equal(SP.read_indexes(spark, out, stored).collect(), P.photo_indexing(uploads, reads, stored).collect())
    rows_equal(SP.read_indexes(spark, out).collect(),
               P.build_indexes(P.photo_sightings(uploads, reads)).collect())
    rows_equal(SP.read_geotags(spark, out).collect(), P.photo_geotags(uploads).collect())
    rows_equal(SP.read_rejected(spark, out).collect(), P.rejected_uploads(uploads).collect())


def test_replayed_batch_adds_nothing(spark, sf001, scratch):
    reads = read_table(spark, sf001, "plate_reads")
    uploads = read_table(spark, sf001, "photo_uploads")
    batch = SP.message_stream(uploads)
    write = SP.index_batch_writer(reads, scratch, with_side_tables=True)
    write(batch, 0)
    first = SP.read_indexes(spark, scratch).collect()
    write(batch, 0)
    rows_equal(SP.read_indexes(spark, scratch).collect(), first)
    assert SP.read_geotags(spark, scratch).count() == P.photo_geotags(uploads).count()


def test_merged_lists_equal_the_batch_job_and_leave_few_batches_to_read(spark, sf001, parts, scratch):
    source, out, ckpt = (os.path.join(scratch, x) for x in ("source", "out", "ckpt"))
    reads, uploads = read_table(spark, sf001, "plate_reads"), read_table(spark, sf001, "photo_uploads")
    for some in (parts[3:], parts[:3]):  # later photos first: a value's first arrival can still move back
        _feed(some, source)
        SP.stream_index_updates(_stream(spark, source), reads, out, ckpt, per_merge=2)
    expected = P.build_indexes(P.photo_sightings(uploads, reads)).collect()
    rows_equal(SP.read_indexes(spark, out).collect(), expected)
    pushed = [f for f in SP.read_pushes(spark, out).inputFiles() if "/pushes/" in f]
    assert {f.split("/merge=")[1].split("/attempt")[0] for f in pushed} == {"2/batch=4"}
    write = SP.index_batch_writer(reads, out, False, per_merge=2)
    for batch in (3, 4, 5):  # batch 3 is replayed after its merge, and 5 merges again
        write(SP.message_stream(uploads), batch)
    rows_equal(SP.read_indexes(spark, out).collect(), expected)
    assert not [f for f in SP.read_pushes(spark, out).inputFiles() if "/pushes/" in f]


def test_photos_and_reads_may_both_be_late(spark, sf001, parts, scratch):
    uploads, reads = read_table(spark, sf001, "photo_uploads"), read_table(spark, sf001, "plate_reads")
    photos, outputs, out, ckpt = (os.path.join(scratch, x) for x in ("photos", "outputs", "out", "ckpt"))
    os.makedirs(photos)
    halves = [reads.where("seq % 2 = 0"), reads.where("seq % 2 = 1"), reads.where("seq % 5 = 0")]  # some come twice

    def run():
        stream_late_plate_reads(_stream(spark, photos), read_stream(spark, outputs, max_files_per_trigger=1), out, ckpt)
        return {tuple(r) for r in spark.read.parquet(out).collect()}

    halves[0].coalesce(1).write.mode("append").parquet(outputs)
    so_far = run()
    for step in (lambda: _feed(parts[:3], photos), lambda: halves[1].coalesce(1).write.mode("append").parquet(outputs),
                 lambda: halves[2].coalesce(1).write.mode("append").parquet(outputs), lambda: _feed(parts[3:], photos)):
        step()
        now = run()  # each run restarts the query from its checkpoint
        assert so_far <= now
        so_far = now
    assert len(so_far) > 20
    rows_equal(spark.read.parquet(out).collect(), P.photo_sightings(uploads, reads).collect())


def test_sightings_and_geotag_streams_with_restart(spark, sf001, parts, scratch):
    reads = read_table(spark, sf001, "plate_reads")
    uploads = read_table(spark, sf001, "photo_uploads")
    source = os.path.join(scratch, "source")
    _feed(parts[:3], source)
    SP.stream_photo_sightings(_stream(spark, source), reads, os.path.join(scratch, "s"), os.path.join(scratch, "sc"))
    SP.stream_geotags(_stream(spark, source), os.path.join(scratch, "g"), os.path.join(scratch, "gc"))
    _feed(parts[3:], source)
    SP.stream_photo_sightings(_stream(spark, source), reads, os.path.join(scratch, "s"), os.path.join(scratch, "sc"))
    SP.stream_geotags(_stream(spark, source), os.path.join(scratch, "g"), os.path.join(scratch, "gc"))
    rows_equal(spark.read.parquet(os.path.join(scratch, "s")).select(*P.photo_sightings(uploads, reads).columns).collect(),
               P.photo_sightings(uploads, reads).collect())
    rows_equal(spark.read.parquet(os.path.join(scratch, "g")).select("seq", "digest", "lat", "lon").collect(),
               P.photo_geotags(uploads).collect())


def test_fan_out_subscribers_progress_independently(spark, sf001, parts, scratch):
    uploads = read_table(spark, sf001, "photo_uploads")
    source, out, ckpt = (os.path.join(scratch, x) for x in ("source", "out", "ckpt"))
    _feed(parts[:1], source)
    SP.stream_fan_out(lambda: _stream(spark, source), out, ckpt, subscribers=["indexer"])
    _feed(parts[1:], source)
    SP.stream_fan_out(lambda: _stream(spark, source), out, ckpt)
    got = SP.read_fan_out(spark, out).collect()
    accepted = P.accepted_messages(uploads).select("seq", "digest").collect()
    want = [(s, r["seq"], r["digest"]) for s in SP.SUBSCRIBERS for r in accepted]
    rows_equal(got, want)


def test_photo_folder_batch_and_stream(spark, scratch):
    from jpeg_maker import exif_jpeg, gps_block
    from trellis.sources.photos import photo_file_stream, scan_photo_dir
    folder = os.path.join(scratch, "incoming")
    os.makedirs(folder)
    jpeg = exif_jpeg(gps_block([(1, 1), (30, 1), (0, 1)], "N", [(2, 1), (0, 1), (0, 1)], "W"))
    names = ["a b.jpg", "c+d.jpg", "x%20y.jpg", "notes.txt", "bad.JPG"]
    for i, name in enumerate(names):
        with open(os.path.join(folder, name), "wb") as f:
            f.write(jpeg if name.endswith("jpg") else b"plain text")
        os.utime(os.path.join(folder, name), (2_000_000, 2_000_000))  # all files share one modification time
    batch = scan_photo_dir(spark, folder)
    assert sorted(r["filename"] for r in batch.collect()) == sorted(names)
    # seq orders by modification time; files written in the same instant follow a path hash.
    assert batch.where(F.col("seq") < F.lit(2_000_000 * 1_000_000 * 1024)).count() == 0
    out, ckpt = os.path.join(scratch, "geo"), os.path.join(scratch, "geo-ckpt")
    SP.stream_geotags(photo_file_stream(spark, folder), out, ckpt, key=["path"])
    rows = spark.read.parquet(out).collect()
    assert len(rows) == 4  # the rejected name is left out; same-instant files all stay
    assert all(round(r["lat"], 6) == 1.5 and r["lon"] == -2.0 for r in rows if r["lat"] is not None)
    assert sum(r["lat"] is not None for r in rows) == 3


@pytest.fixture(scope="module")
def split_tables(sf001, parts, tmp_path_factory):
    """A folder of input tables in which photos and recognizer outputs are folders of several files."""
    folder = tmp_path_factory.mktemp("split-tables")
    _feed(parts, folder / "photo_uploads.parquet")
    reads = pq.read_table(os.path.join(sf001, "plate_reads.parquet"))
    os.makedirs(folder / "plate_reads.parquet")
    for i, part in enumerate((reads.slice(0, 50), reads.slice(50))):
        pq.write_table(part, folder / "plate_reads.parquet" / f"part-{i}.parquet")
    return str(folder)


def test_fan_out_reads_tables_of_several_files(spark, sf001, split_tables):
    found = SP.run_stream_fan_out(spark, split_tables).collect()
    accepted = P.accepted_uploads(read_table(spark, sf001, "photo_uploads")).count()
    assert len(found) == len(SP.SUBSCRIBERS) * accepted > 0
    rows_equal(found, SP.run_stream_fan_out(spark, sf001).collect())


def test_geotags_read_tables_of_several_files(spark, sf001, split_tables):
    found = SP.run_stream_geotags(spark, split_tables).collect()
    assert found
    rows_equal(found, P.run_photo_geotags(spark, sf001).collect())


def test_late_plate_reads_read_tables_of_several_files(spark, sf001, split_tables):
    found = run_stream_late_plate_reads(spark, split_tables).collect()
    assert found
    rows_equal(found, P.run_photo_sightings(spark, sf001).collect())


def test_sightings_and_indexes_read_tables_of_several_files(spark, sf001, split_tables):
    found = SP.run_stream_photo_sightings(spark, split_tables).collect()
    assert found
    rows_equal(found, P.run_photo_sightings(spark, sf001).collect())
    sightings = P.photo_sightings(read_table(spark, sf001, "photo_uploads"), read_table(spark, sf001, "plate_reads"))
    rows_equal(SP.run_stream_index_update(spark, split_tables).collect(), P.build_indexes(sightings).collect())
