import hashlib

from weightwise.llm import warc
from weightwise.llm.warc import archive_contents, read_record, write_archives


def test_round_trip(spark, monkeypatch):
    long, other = "<p>é</p>" * 200, "<b>x</b>" * 200
    html = {1: long, 2: long, 9: long, 4: "short", 5: "short", 6: None, 7: other, 8: "\r\n\r\n" + other, 10: "z" * 3_000_000}
    pages = spark.createDataFrame([(k, None if k == 4 else f"http://a/{k} \r\nb", t, "x") for k, t in html.items()],
                                  "page_id long, url string, html string, file string")
    records = write_archives(pages)
    found = {r.page_id: r for r in archive_contents(records).collect()}
    assert set(found) == set(html)
    for key, text in html.items():
        payload = (text or "").encode()
        r = found[key]
        assert (r.payload_bytes, r.payload_digest) == (len(payload), hashlib.sha1(payload).hexdigest())
        assert (r.record_type, r.refers_to) == (("revisit", 9) if key in (1, 2) else ("response", None))
    for r in records.collect():
        heads, block = read_record(r.file, r.frame, r.offset)
        assert heads["WARC-Record-ID"] == f"<urn:page:{r.page_id}>"
        assert heads["WARC-Type"] == "revisit" or block.split(b"\r\n\r\n", 1)[1] == (html[r.page_id] or "").encode()
    assert archive_contents(write_archives(pages.limit(0))).collect() == []


def test_ordinary_tools_can_read_the_file(spark):
    import zstandard

    from weightwise.llm.files import open_old
    pages = spark.createDataFrame([(k, "u", str(k) * 2000) for k in range(9)], "page_id long, url string, html string").coalesce(1)
    address = write_archives(pages).first().file
    with open_old(address) as file:
        data = file.read()
    plain = zstandard.ZstdDecompressor().stream_reader(data, read_across_frames=True).read()
    assert len(list(warc.parse_records(plain))) == 9
