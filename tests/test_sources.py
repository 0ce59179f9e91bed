"""Text sources and sinks keep headers, nulls, quotes and spaces straight."""

import os

import pytest

from trellis.plans import citations as C
from trellis.sources.sinks import read_delimited, read_key_value, stage_table, write_delimited, write_key_value
from trellis.sources.tables import CITATION_FIELDS
from trellis.sources.text import scan_citation_file, scan_lines, scan_patent_file


def _write(path, text):
    with open(path, "w") as f:
        f.write(text)


HEADER = ('"PATENT","GYEAR","GDATE","APPYEAR","COUNTRY","POSTATE","ASSIGNEE","ASSCODE","CLAIMS","NCLASS",'
          '"CAT","SUBCAT","CMADE","CRECEIVE","RATIOCIT","GENERAL","ORIGINAL","FWDAPLAG","BCKGTLAG",'
          '"SELFCTUB","SELFCTLB","SECDUPBD","SECDLWBD"')


def test_patent_file_header_quotes_and_types(spark, scratch):
    # Made-up patent lines in the comma-delimited layout, with a header and quoted text.
    path = os.path.join(scratch, "pat.txt")
    _write(path, HEADER + "\n"
           '3070801,1963,1096,,"BE","",,1,,269,6,69,,1,,0,,,,,,,\n'
           '3070802,1963,1096,,"US","TX",,1,,2,6,63,,0,,,,,,,,,\n'
           '3070803,1963,1096,,"AUS","NY ",,1,,2,6,63,,9,0.5,,,,,,,,\n')
    patents = scan_patent_file(spark, path)
    assert patents.count() == 4
    rows = C.scan_patent_records(patents).orderBy("ipatent").collect()
    assert [r["ipatent"] for r in rows] == [3070801, 3070802, 3070803]
    assert [r["country"] for r in rows] == ["BE", "US", "AUS"]
    assert rows[2]["postate"] == "NY " and rows[2]["ratiocit"] == 0.5 and rows[1]["appyear"] is None
    header = patents.where("ipatent IS NULL").first()
    assert header["country"] == "COUNTRY" and header["gyear"] is None
    lines = [r["line_no"] for r in patents.orderBy("line_no").collect()]
    assert lines == sorted(set(lines))
    assert [r["ipatent"] for r in C.us_patents(patents).orderBy("ipatent").collect()] == [3070802, 3070803]
    raw = scan_patent_file(spark, path, quote="").where("ipatent = 3070802").first()
    assert raw["country"] == '"US"'


def test_citation_file_drops_header(spark, scratch):
    path = os.path.join(scratch, "cite.txt")
    _write(path, '"CITING","CITED"\n3858241,956203\n3858241,1324234\n3858242,\n')
    edges = scan_citation_file(spark, path)
    assert edges.count() == 4
    assert sorted(map(tuple, C.scan_citation_edges(edges).collect())) == [(3858241, 956203), (3858241, 1324234)]


def test_delimited_round_trip_keeps_line_breaks(spark, scratch):
    rows = [(1, "a\nb"), (2, "a\rb"), (3, "a\r\nb"), (4, "\n"), (5, "\r"), (6, None), (7, "")]
    write_delimited(spark.createDataFrame(rows, "k int, v string"), f"{scratch}/breaks")
    assert sorted(map(tuple, read_delimited(spark, f"{scratch}/breaks", "k int, v string").collect())) == rows


def test_delimited_round_trip_keeps_nulls_empties_quotes_and_spaces(spark, scratch):
    rows = [("a", "x,y"), ("", None), (None, "q\"uote"), (" lead", "trail "), ("tab\there", "")]
    df = spark.createDataFrame(rows, "k string, v string")
    path = os.path.join(scratch, "csv")
    write_delimited(df, path)
    back = read_delimited(spark, path, "k string, v string")
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(rows, key=repr)


def test_edges_round_trip_with_null_ends(spark, scratch):
    df = spark.createDataFrame([(1, 2), (3, None), (4, 4)], CITATION_FIELDS)
    path = os.path.join(scratch, "edges")
    write_delimited(df, path)
    assert sorted(map(tuple, read_delimited(spark, path, CITATION_FIELDS).collect()), key=repr) == \
        sorted([(1, 2), (3, None), (4, 4)], key=repr)


def test_key_value_lines_sorted_by_bytes(spark, scratch):
    df = spark.createDataFrame([("b", 2), ("a\tb", 3), ("B", 1), ("é", 4), ("", 5)], "k string, total long")
    path = os.path.join(scratch, "kv")
    write_key_value(df, "k", "total", path)
    text = []
    for part in sorted(os.listdir(path)):
        if part.startswith("part-"):
            text += open(os.path.join(path, part), encoding="utf-8").read().splitlines()
    keys = [line.rsplit("\t", 1)[0] for line in text]
    assert keys == sorted(keys, key=lambda s: s.encode("utf-8"))
    back = sorted(map(tuple, read_key_value(spark, path, "k", "total", "bigint").collect()))
    assert back == sorted([("b", 2), ("a\tb", 3), ("B", 1), ("é", 4), ("", 5)])


def test_stage_table_never_replaces_an_existing_folder(spark, scratch):
    from pyspark.errors import AnalysisException
    path = os.path.join(scratch, "stage")
    assert stage_table(spark.range(5), path).count() == 5
    with pytest.raises(AnalysisException):
        stage_table(spark.range(3), path)
    assert spark.read.parquet(path).count() == 5


def test_scan_lines_reads_every_file(spark, scratch):
    folder = os.path.join(scratch, "data")
    os.makedirs(folder)
    _write(os.path.join(folder, "f1"), "a,1\nb,2\n")
    _write(os.path.join(folder, "f2"), "c,3\n")
    lines = scan_lines(spark, folder)
    assert sorted((r["file_name"], r["line"]) for r in lines.collect()) == [("f1", "a,1"), ("f1", "b,2"), ("f2", "c,3")]


def test_files_written_at_one_moment_are_all_kept(spark, scratch):
    from trellis.plans.photos import extract_exif
    from trellis.sources.photos import scan_photo_dir
    folder = os.path.join(scratch, "photos")
    os.makedirs(folder)
    for i in range(300):
        path = os.path.join(folder, f"{i}.jpg")
        with open(path, "wb") as file:
            file.write(b"\xff\xd8\xff" + str(i).encode())
        os.utime(path, (1_400_000_000, 1_400_000_000))
    assert extract_exif(scan_photo_dir(spark, folder)).select("digest").distinct().count() == 300
