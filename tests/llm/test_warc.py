"""WARC archives: round trip, conditions on headers, and foreign files. All pages are made up for the tests."""

import gzip
import hashlib
import base64

import pytest
from pyspark.sql import functions as F

from credence.llm import warc


def test_round_trip(spark, tmp_path):
    pages = [(i, f"http://a.example/{i}", f"<p>é {i % 7}\r\n\r\n</p>" * (i % 5)) for i in range(60)] + [(60, None, None), (61, "http://a.example/ b\n", "")]
    df = spark.createDataFrame(pages, "page_id long, url string, html string").repartition(3)
    warc.archive_pages(df, f"{tmp_path}/a", "page_id", "html", "url")
    rows = {r.record_id: r for r in warc.read_warc(spark, f"{tmp_path}/a").collect()}
    assert len(rows) == len(pages)
    bodies = {i: (h or "").encode() for i, _, h in pages}
    for i, url, _ in pages:
        r, head = rows[f"<urn:record:{i}>"], max(j for j in bodies if bodies[j] == bodies[i])
        assert r.payload_digest == base64.b32encode(hashlib.sha1(bodies[i]).digest()).decode()
        assert r.payload_length == len(bodies[i]) and r.target_uri == (url and url.strip())
        if head == i:
            assert (r.record_type, r.refers_to, bytes(r.payload), r.intact) == ("response", None, bodies[i], True)
        else:
            assert (r.record_type, r.refers_to, r.payload, r.intact) == ("revisit", f"<urn:record:{head}>", None, None)


def test_conditions_reach_the_headers(spark, tmp_path):
    df = spark.createDataFrame([(1, "u1", "x"), (2, "u2", "x"), (3, "v3", "y")], "page_id long, url string, html string")
    warc.archive_pages(df, f"{tmp_path}/b", "page_id", "html", "url", min_revisit_bytes=0)
    records = warc.read_warc(spark, f"{tmp_path}/b")
    assert [r.target_uri for r in records.where("record_type = 'revisit'").collect()] == ["u1"]
    assert sorted(r.target_uri for r in records.where("target_uri LIKE 'u%' AND payload_length > 0").collect()) == ["u1", "u2"]
    reader = warc.WarcReader(f"{tmp_path}/b")
    assert list(reader.pushFilters([warc.EqualTo(("record_type",), "response"), warc.EqualTo(("payload_length",), 1)])) == [
        warc.EqualTo(("payload_length",), 1)]
    warc.archive_pages(df, f"{tmp_path}/c", "page_id", "html", "url", min_revisit_bytes=2)
    assert warc.read_warc(spark, f"{tmp_path}/c").where("record_type = 'response'").count() == 3


def test_other_records_and_damage(spark, tmp_path):
    info = b"WARC/1.0\r\nWARC-Type: warcinfo\r\nWARC-Record-ID: <urn:x:1>\r\nContent-Length: 5\r\n\r\na: b\n\r\n\r\n"
    (tmp_path / "x.warc").write_bytes(info * 2)
    (tmp_path / "y.warc.gz").write_bytes(gzip.compress(info) + gzip.compress(info))
    rows = warc.read_warc(spark, str(tmp_path)).collect()
    assert [(r.record_type, bytes(r.payload), r.payload_length) for r in rows] == [("warcinfo", b"a: b\n", 5)] * 4
    (tmp_path / "z.warc").write_bytes(info[:-7])
    with pytest.raises(Exception, match="breaks off"):
        warc.read_warc(spark, str(tmp_path)).collect()


def test_no_pages_give_no_records(spark, tmp_path):
    nothing = spark.createDataFrame([], "page_id long, url string, html string")
    warc.archive_pages(nothing, f"{tmp_path}/d", "page_id", "html", "url")
    assert warc.read_warc(spark, f"{tmp_path}/d").collect() == []
