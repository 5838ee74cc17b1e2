import hashlib

from basketry.llm import warc
from basketry.session import run_dir

HTML = ["<p>" + "a" * 120, "<p>" + "a" * 120, "short", "short", None, "", "é" * 60 + "\r\n\r\nWARC/1.1\r\n", "<p>" + "a" * 120, "x" * 300_000]


def test_round_trip(spark):
    pages = spark.createDataFrame([(i + 5, f"http://h/{i}\r\nX: y" if i % 2 else None, h, "d") for i, h in enumerate(HTML)],
                                  "page_id bigint, url string, html string, digest string")
    path = run_dir(spark, "archive-test")
    warc.write_archives(pages.union(pages.where("page_id = 6")), path)
    rows = warc.read_archives(spark, path).collect()
    assert len(rows) == len(HTML) + 1
    first = {}
    for r in sorted(rows, key=lambda r: int(r.record_id[9:])):
        page = int(r.record_id[9:])
        html = (HTML[page - 5] or "").encode()
        assert (r.payload_bytes, r.payload_digest) == (len(html), hashlib.sha256(html).hexdigest())
        origin = first.setdefault(html, page) if len(html) >= 100 else page
        if origin == page:
            assert (r.record_type, r.refers_to, bytes(r.payload)) == ("response", None, html)
        else:
            assert (r.record_type, r.refers_to, r.payload) == ("revisit", f"urn:page:{origin}", None)


def test_archives_of_large_pages_stay_small(spark, monkeypatch):
    monkeypatch.setattr(warc, "PAGES_PER_FILE", {100: 50, 10_000: 3, 1 << 62: 1})
    html = ["s"] * 20 + [f"{i}" * 5000 for i in range(7)] + ["x" * 30_000, "y" * 30_000]
    path = run_dir(spark, "archive-test")
    warc.write_archives(spark.createDataFrame(list(enumerate(html)), "page_id bigint, html string").selectExpr("*", "'u' AS url").coalesce(1), path)
    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path).count()
    assert files == 1 + 3 + 2 and warc.read_archives(spark, path).count() == len(html)


def test_no_pages(spark):
    path = run_dir(spark, "archive-test")
    warc.write_archives(spark.createDataFrame([], "page_id bigint, url string, html string"), path)
    assert warc.read_archives(spark, path, payload=False).count() == 0
