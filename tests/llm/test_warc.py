import gzip
import io
import os

import pytest

from tidewater.llm import warc
from tidewater.llm.warc import page_records, read_archives, records, write_archives

PAGES = [(1, "http://a/", "<p>é</p>"), (2, "http://b/ x\r\nWARC-Type: none", "<p>é</p>"), (3, None, None), (4, "http://d", ""),
         (5, "http://e", "WARC/1.1\r\n\r\n" * 50_000), (None, "http://f", "<p>é</p>"), (7, "http://g", "alone"), (7, "http://g", "alone")]


def archive(spark, workdir, **options):
    pages = spark.createDataFrame([(*p, 1) for p in PAGES], "page_id long, url string, html string, payload int").repartition(3)
    write_archives(page_records(pages, **options), f"{workdir}/archive")
    return f"{workdir}/archive"


def test_pages_come_back_from_archives(spark, workdir):
    rows = read_archives(spark, archive(spark, workdir), verify=True).collect()
    assert len(rows) == len(PAGES)
    of = {r.record_id.removeprefix("urn:page:"): r for r in rows}
    for page, _, html in PAGES:
        r = of["" if page is None else str(page)]
        assert r.payload_bytes == len((html or "").encode())
        assert r.payload is None if r.record_type == "revisit" else bytes(r.payload) == (html or "").encode()
    assert {i: r.refers_to for i, r in of.items() if r.record_type == "revisit"} == {"2": "urn:page:1", "": "urn:page:1", "4": "urn:page:3"}
    assert of["2"].payload_digest == of["1"].payload_digest and of["2"].target_uri == "http://b/%20x%0D%0AWARC-Type:%20none"


def test_short_pages_are_not_revisits(spark, workdir):
    found = read_archives(spark, archive(spark, workdir, least_bytes=9), payloads=False)
    assert {(r.record_id, r.refers_to) for r in found.where("record_type = 'revisit'").collect()} == {("urn:page:2", "urn:page:1"), ("urn:page:", "urn:page:1")}


def test_filters_on_headers_spare_the_payloads(spark, workdir, capfd):
    path = archive(spark, workdir)
    found = read_archives(spark, path).where("record_type = 'response' AND target_uri LIKE 'http://g%' AND payload_bytes > 1")
    assert found.count() == 2
    found.explain()
    plan = capfd.readouterr().out
    assert "payload_bytes" in plan.split("Filter")[1].splitlines()[0] and "= response" not in plan
    name = next(n for n in os.listdir(path) if n.endswith(".gz"))
    with open(f"{path}/{name}", "rb") as file:
        whole = file.read()
    assert whole[:2] == b"\x1f\x8b" and gzip.decompress(whole).startswith(b"WARC/1.1\r\n")


def test_unwanted_payloads_are_not_read():
    class Watched(io.BytesIO):
        taken = 0

        def read(self, size=-1):
            self.taken += size
            return super().read(size)
    file = Watched(b"".join(warc._packed(warc._record({"record_id": str(i), "record_type": "response", "target_uri": "u", "payload": os.urandom(10**6)}, "now"))
                            for i in range(5)))
    assert not list(records(file, len(file.getvalue()), lambda row: False, True, False)) and file.taken < 50_000


def test_archives_of_other_programs(spark, workdir):
    """Made up: plain and packed files without lengths in their headers, and records that aren't HTTP."""
    info = b"WARC/1.0\r\nWARC-Type: warcinfo\r\nContent-Length: 5\r\n\r\na: b\n\r\n\r\n"
    page = b"WARC/1.0\r\nwarc-type:response\r\nContent-Type: application/http\r\nContent-Length: 24\r\n\r\nHTTP/1.0 200 OK\r\n\r\nhello\r\n\r\n"
    for name, content in (("a.warc", info + page), ("b.warc.gz", gzip.compress(info) + gzip.compress(page)), ("notes.txt", b"none")):
        with open(f"{workdir}/{name}", "wb") as file:
            file.write(content)
    rows = read_archives(spark, workdir).collect()
    assert sorted((r.record_type, bytes(r.payload)) for r in rows) == [("response", b"hello")] * 2 + [("warcinfo", b"a: b\n")] * 2
    with open(f"{workdir}/c.warc", "wb") as file:
        file.write(page[:-15])
    with pytest.raises(Exception, match="cut off"):
        read_archives(spark, workdir).collect()


def test_an_empty_table_gives_an_empty_archive(spark, workdir):
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    write_archives(page_records(pages), f"{workdir}/none")
    assert read_archives(spark, f"{workdir}/none").count() == 0
