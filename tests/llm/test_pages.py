"""Main text of pages, and records derived from archived responses. The pages
are made up for the tests."""

import pytest

from tidyspark.llm import warc_derivatives as W
from tidyspark.llm.main_text import extract, main_text

STORY = ["A title", "First long paragraph with quite a few words & a <b>bold</b> one, so that it looks like text.", "Short.",
         "Another long paragraph that tells the reader a little more about the subject at hand."]
PLAIN = [s.replace("<b>", "").replace("</b>", "") for s in STORY]
PARTS = "".join(f"<p>{s.replace('&', '&amp;')}</p>\n" for s in STORY[1:])
AROUND = ("<html><head><title>T</title><style>p{}</style></head><body><header>Site name</header><nav><ul><li><a href=/a>Menu one</a></li></ul></nav>"
          "<div class='cookie-notice'>We use cookies on this long and winding page to make everything better for you.</div>{}"
          "<aside>Some other things you may like to read, given at length</aside><div id=comments><p>I read all of this and found it very long indeed.</p></div>"
          "<form><p>Write to us with all of your questions please</p></form><script>var a = '</p>';</script><footer>&copy; us</footer></body></html>")


@pytest.mark.parametrize("around", ["<article><h1>A title</h1>{}</article>", "<main><header><h1>A title</h1></header>{}</main>", "<div class=content><h1>A title</h1>{}</div>",
                                    "<article><h1>A title</h1>{}", "<div><div class='ad'>Buy this fine product now</div><h1>A title</h1>{}</div>",
                                    "<div class='has-sidebar'><article><h1>A title</h1>{}</article><div class=comments><article>I agree with it</article></div></div>",
                                    "<div class='content-sidebar-wrap'><main><h1>A title</h1>{}</main></div>"])
def test_extract(around):
    assert extract(AROUND.replace("{}", around.replace("{}", PARTS))) == "\n\n".join(PLAIN)


def test_odd_pages(spark):
    pages = [None, "", "<p>", "just   text\xa0&nbsp;here", "<nav>menu</nav>", "<p>one<br>two</p>" * 2, "<article>" + "<div>" * 3000 + "deep", "&#x41;&amp;amp; &bogus;<"]
    expected = ["", "", "", "just text here", "", "one two\n\none two", "deep", "A&amp; &bogus;<"]
    frame = spark.createDataFrame(list(enumerate(pages)), "i long, html string")
    assert [r.t for r in frame.select("i", main_text("html").alias("t")).orderBy("i").collect()] == expected


def test_derived_records(spark):
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=latin-1\r\nX-Long: a\r\n b\r\n\r\n<h1>Caf\xe9</h1><p>Text</p>"
    rows = [("<urn:uuid:1>", "http://a.example/", "2025-01-01T00:00:00Z", block)] * 2 + [(None, None, None, None), ("<urn:uuid:2>", "u", "d", b"<p>no headers")]
    frame = spark.createDataFrame(rows, "record_id string, target_uri string, warc_date string, block binary")
    records = W.serialised(W.derivatives(frame)).collect()
    assert len(records) == 8 and len({r.record_id for r in records}) == 6
    for r in records:
        head, _, rest = bytes(r.warc).partition(b"\r\n\r\n")
        assert rest == bytes(r.block) + b"\r\n\r\n" and f"Content-Length: {len(r.block)}".encode() in head
        assert r.block_digest == W.digest(bytes(r.block))
    meta, text = (next(r for r in records if r.refers_to == "<urn:uuid:1>" and r.warc_type == t) for t in ("metadata", "conversion"))
    assert bytes(text.block).decode() == "Café\nText" and meta.concurrent_to == text.record_id
    assert [(h.name, h.value) for h in text.source_headers] == [("Content-Type", "text/html; charset=latin-1"), ("X-Long", "a b")]
    assert text.source_payload_digest == W.digest(block.partition(b"\r\n\r\n")[2]) and text.record_id in bytes(meta.block).decode()
    assert W.derivatives(frame.where("false")).collect() == []
