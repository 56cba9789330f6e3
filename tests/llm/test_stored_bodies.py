"""Bodies of archived responses as servers send them. All are made up for the
tests, also the damaged one."""

import gzip
import zlib

import pytest

from tidyspark.llm.warc_derivatives import derivatives, derive

PAGE = "<h1>Café</h1><p>Text</p>".encode() * 50
TEXT = "\n".join(["Café", "Text"] * 50)


def chunked(body, size=40):
    parts = [body[a : a + size] for a in range(0, len(body), size)]
    return b"".join(b"%x;x=1\r\n%s\r\n" % (len(p), p) for p in parts) + b"0\r\n\r\n"


def response(body, *headers):
    return "\r\n".join(["HTTP/1.1 200 OK", *headers, "", ""]).encode() + body


HTML, CHUNKED, GZIP = "Content-Type: text/html; charset=utf-8", "Transfer-Encoding: chunked", "Content-Encoding: gzip"


@pytest.mark.parametrize("block", [
    response(chunked(gzip.compress(PAGE)), HTML, CHUNKED, GZIP), response(chunked(PAGE), HTML, CHUNKED), response(PAGE, HTML, CHUNKED, GZIP),
    response(gzip.compress(PAGE[:100]) + gzip.compress(PAGE[100:]), HTML, GZIP), response(zlib.compress(PAGE), HTML, "Content-Encoding: deflate"),
    response(zlib.compress(PAGE)[2:-4], HTML, "Content-Encoding: deflate")])
def test_codings_are_undone(block):
    records = {r["warc_type"]: r["block"] for r in derive("<urn:uuid:1>", "u", "d", block)}
    assert records["conversion"].decode() == TEXT


def test_cut_off_body_keeps_its_start():
    block = response(chunked(PAGE)[:500], HTML, CHUNKED)
    text = derive("<urn:uuid:1>", "u", "d", block)[-1]["block"].decode()
    assert len(text) > 50 and TEXT.startswith(text)


def test_only_text_is_converted_and_stated_digests_stay(spark):
    rows = [("1", "u", "d", response(b"\x89PNG\0", "Content-Type: image/png"), "sha1:P", "sha1:B"), ("2", "u", "d", response(b"a < b", "Content-Type: text/plain"), None, None)]
    frame = spark.createDataFrame(rows, "record_id string, target_uri string, warc_date string, block binary, payload_digest string, block_digest string")
    records = derivatives(frame).orderBy("refers_to", "warc_type").collect()
    assert [(r.refers_to, r.warc_type) for r in records] == [("1", "metadata"), ("2", "conversion"), ("2", "metadata")]
    assert (records[0].source_payload_digest, records[0].source_block_digest, records[0].concurrent_to) == ("sha1:P", "sha1:B", None)
    assert bytes(records[1].block) == b"a < b" and b"sha1:P" in bytes(records[0].block)
