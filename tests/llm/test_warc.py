import gzip
import io
import os
from collections import Counter

from tablesmith.llm import warc
from tablesmith.llm.staging import staged


def test_round_trip_and_revisits(spark):
    rows = [(3, "http://a.example/ü\r\nx", "<p>é</p>"), (1, "http://b.example", "<p>é</p>"), (2, None, None), (5, "u", ""), (5, "u", "")]
    rows += [(None, "v", "<p>é</p>"), (8, "w", "WARC/1.1\r\n\r\n" * 5000), (9, "x", "\r\n\r\n")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").selectExpr("*", "1 AS file", "2 AS offset")
    same, empty = warc.payload_digest("<p>é</p>".encode()), warc.payload_digest(b"")
    found = Counter(tuple(r) for r in warc.archived(pages).collect())
    assert found == Counter([
        (1, 9, same, "response", None), (3, 9, same, "revisit", 1), (None, 9, same, "revisit", 1),
        (2, 0, empty, "response", None), (5, 0, empty, "revisit", 2), (5, 0, empty, "revisit", 2),
        (8, 60000, warc.payload_digest(b"WARC/1.1\r\n\r\n" * 5000), "response", None),
        (9, 4, warc.payload_digest(b"\r\n\r\n"), "response", None),
    ])
    assert warc.archived(pages.limit(0)).count() == 0


def test_each_record_is_a_member_at_its_offset(spark, scratch):
    pages = spark.createDataFrame([(i, f"http://e.example/{i}", f"page {i}") for i in range(20)], "page_id long, url string, html string")
    records = staged(warc.write_archives(pages.coalesce(1), f"{scratch}/streams"), "test-records")
    files = records.selectExpr("file").distinct().selectExpr("file", "map(cast(3 as long), '<urn:page:0#0>') AS revisits")
    index = warc.normalise_archives(files, f"{scratch}/streams", f"{scratch}/archives").collect()
    with open(os.path.join(scratch, "archives", index[0]["archive"]), "rb") as file:
        whole = file.read()
    types = []
    for place in index:
        member = gzip.decompress(whole[place["offset"] : place["offset"] + place["length"]])
        ((headers, _),) = warc.read_records(io.BytesIO(member))
        types.append(headers["WARC-Type"])
    assert types == ["response"] * 3 + ["revisit"] + ["response"] * 16
    assert len(list(warc.read_records(gzip.GzipFile(fileobj=io.BytesIO(whole))))) == 20
    with open(os.path.join(scratch, "archives", index[0]["archive"] + ".idx")) as file:
        assert [line.split()[:2] for line in file] == [[str(p["offset"]), str(p["length"])] for p in index]


def test_stores_are_found_under_the_names_that_spark_uses():
    assert warc.arrow_uri("s3a://shared/work/x-1") == "s3://shared/work/x-1"
    assert warc.arrow_uri("/work/s3a:x") == "/work/s3a:x"
