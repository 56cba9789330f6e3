"""Derived WARC records: metadata and plain text for archived HTTP responses.

Each response gives a ``metadata`` record with its HTTP status, headers and
digests, and, if its body is text, a ``conversion`` record with that text. Both
refer to the response's identifier, and the metadata names the conversion.
Bodies may be stored as received, in chunks and compressed.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidyspark.llm.main_text import page_lines

RECORDS = ("warc_type string, record_id string, refers_to string, concurrent_to string, target_uri string, warc_date string, content_type string, "
           "source_headers array<struct<name:string,value:string>>, source_payload_digest string, source_block_digest string, block_digest string, block binary")
_PAIR = pa.struct([("name", pa.string()), ("value", pa.string())])
_charset = re.compile(r"charset\s*=\s*[\"']?([\w.:-]+)", re.I).search
_chunk = re.compile(rb"(?:\r?\n)?([0-9A-Fa-f]+)[ \t]*(?:;[^\r\n]*)?\r?\n").match
_text_type = re.compile(r"text/|application/(?:.*\+)?(?:xml|json|(?:x-)?javascript|ecmascript)$").match


def digest(data: bytes) -> str:
    """A digest as WARC writes it."""
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def read_response(block: bytes) -> tuple[str, list[tuple[str, str]], bytes]:
    """Status line, headers in order and body of an HTTP response. A block
    without a status line is all body."""
    if not block.startswith(b"HTTP/"):
        return "", [], block
    end = re.search(rb"\r?\n\r?\n", block)
    head, body = (block[: end.start()], block[end.end() :]) if end else (block, b"")
    status, *lines = re.sub(r"\r?\n[ \t]+", " ", head.decode("latin-1")).splitlines()  # folded headers
    return status, [(n.strip(), v.strip()) for n, colon, v in (x.partition(":") for x in lines) if colon], body


def _header(headers: list[tuple[str, str]], name: str) -> str:
    return ", ".join(v for n, v in headers if n.lower() == name)


def _joined_chunks(body: bytes) -> bytes:
    """The body without chunk sizes. One that does not consist of chunks was
    stored without them and stays as it is; one that was cut off keeps its start."""
    parts, at = [], 0
    while at < len(body):
        size = _chunk(body, at)
        if not size:
            return body
        length = int(size[1], 16)
        if not length:
            break
        parts.append(body[size.end() : size.end() + length])
        at = size.end() + length
        if body[at:] in (b"\r\n", b"\n"):
            break
    return b"".join(parts)


def _inflated(body: bytes, bits: int) -> bytes:
    """All members of compressed data, up to where it is cut off or damaged."""
    parts, rest = [], body
    try:
        while rest:
            member = zlib.decompressobj(bits)
            for a in range(0, len(rest), 1 << 14):
                parts.append(member.decompress(rest[a : a + (1 << 14)]))
                if member.eof:
                    rest = member.unused_data + rest[a + (1 << 14) :]
                    break
            else:
                break
    except zlib.error:
        pass
    return b"".join(parts)


def _unpacked(body: bytes, coding: str) -> bytes | None:
    """The body without one content coding; None if it cannot be undone."""
    if coding in ("", "identity"):
        return body
    if coding in ("gzip", "x-gzip"):
        return _inflated(body, 31) if body.startswith(b"\x1f\x8b") else body  # else stored decompressed
    if coding == "deflate":
        return _inflated(body, 15) or _inflated(body, -15) or body  # with and without the zlib header
    if coding in ("br", "zstd"):
        try:
            return pa.CompressedInputStream(pa.BufferReader(body), {"br": "brotli"}.get(coding, coding)).read()
        except (OSError, ValueError):
            return None
    return None


def page_body(headers: list[tuple[str, str]], body: bytes) -> bytes | None:
    """The body as a reader gets it, with transfer and content codings undone
    in reverse order; None if one of them is unknown."""
    for name in ("transfer-encoding", "content-encoding"):
        for coding in reversed(_header(headers, name).lower().split(",")):
            body = _joined_chunks(body) if coding.strip() == "chunked" else _unpacked(body, coding.strip())
            if body is None:
                return None
    return body


def _text(headers: list[tuple[str, str]], body: bytes) -> str | None:
    """The text of a body; None if it is not text."""
    body = page_body(headers, body)
    kind = _header(headers, "content-type").partition(";")[0].strip().lower()
    if body is None or (not _text_type(kind) if kind else b"\0" in body[:1024]):
        return None
    page = _decoded(headers, body)
    return "\n".join(line.text for line in page_lines(page)) if not kind or "html" in kind or "xml" in kind else page


def _decoded(headers: list[tuple[str, str]], body: bytes) -> str:
    named = _header(headers, "content-type")
    found = _charset(named) or _charset(body[:1024].decode("latin-1"))
    try:
        return body.decode(found[1] if found else "utf-8", "replace")
    except LookupError:  # an unknown charset
        return body.decode("utf-8", "replace")


def derive(record_id: str | None, uri: str | None, date: str | None, block: bytes | None,
           payload_digest: str | None = None, block_digest: str | None = None) -> list[dict]:
    """The metadata record of one response, and the conversion record if its
    body is text. Digests that the response's own record states are kept."""
    status, headers, body = read_response(block or b"")
    computed = digest(body)
    name = record_id or f"{uri} {date} {computed}"
    ids = {kind: f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{kind} {name}')}>" for kind in ("metadata", "conversion")}
    source = {"source_payload_digest": payload_digest or computed, "source_block_digest": block_digest or digest(block or b"")}
    fields = [("http-status", status), *((f"http-header-{n}", v) for n, v in headers), *((n.replace("_", "-"), v) for n, v in source.items())]
    content, text = {}, _text(headers, body)
    if text is not None:
        written = text.encode("utf-8", "replace")
        fields += [("conversion-record", ids["conversion"]), ("conversion-digest", digest(written))]
        content["conversion"] = ("text/plain; charset=utf-8", written)
    content["metadata"] = ("application/warc-fields", "".join(f"{n}: {v}\r\n" for n, v in fields).encode())
    other = {"conversion": ids["metadata"], "metadata": ids["conversion"] if text is not None else None}
    return [{"warc_type": kind, "record_id": ids[kind], "refers_to": record_id, "concurrent_to": other[kind],
             "target_uri": uri, "warc_date": date, "content_type": content[kind][0], "source_headers": [{"name": n, "value": v} for n, v in headers],
             **source, "block_digest": digest(content[kind][1]), "block": content[kind][1]} for kind in ids if kind in content]


def derivatives(responses: DataFrame) -> DataFrame:
    """The records of each response, from its columns ``record_id``,
    ``target_uri``, ``warc_date`` and ``block`` (HTTP headers and body), and, if
    there, ``payload_digest`` and ``block_digest`` as the archive states them.

    Identifiers are derived from the response's, so a repeated run or a retried
    task gives the same records, and repeated responses give equal ones. A null
    block is an empty response; a null id leaves ``refers_to`` null. Other
    columns are not read."""
    fields = [("warc_type", pa.string()), ("record_id", pa.string()), ("refers_to", pa.string()), ("concurrent_to", pa.string()), ("target_uri", pa.string()),
              ("warc_date", pa.string()), ("content_type", pa.string()), ("source_headers", pa.list_(_PAIR)), ("source_payload_digest", pa.string()),
              ("source_block_digest", pa.string()), ("block_digest", pa.string()), ("block", pa.binary())]

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a in range(0, batch.num_rows, 500):  # pages; keeps a batch of results small
                some = batch.slice(a, 500)
                yield pa.RecordBatch.from_pylist([r for row in zip(*(c.to_pylist() for c in some.columns)) for r in derive(*row)], pa.schema(fields))

    stated = [(F.col(c) if c in responses.columns else F.lit(None)).cast("string").alias(c) for c in ("payload_digest", "block_digest")]
    return responses.select("record_id", "target_uri", F.col("warc_date").cast("string"), F.col("block").cast("binary"), *stated).mapInArrow(build, RECORDS)


def serialised(records: DataFrame) -> DataFrame:
    """Add ``warc``: each record in the WARC 1.1 format, ready to be appended to a file."""
    def line(name: str, value: Column) -> Column:
        return F.when(value.isNotNull(), F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))).otherwise("")

    names = {"WARC-Type": "warc_type", "WARC-Record-ID": "record_id", "WARC-Refers-To": "refers_to", "WARC-Concurrent-To": "concurrent_to",
             "WARC-Target-URI": "target_uri", "WARC-Date": "warc_date", "Content-Type": "content_type", "WARC-Block-Digest": "block_digest"}
    head = F.concat(F.lit("WARC/1.1\r\n"), *[line(n, F.col(c)) for n, c in names.items()], line("Content-Length", F.octet_length("block").cast("string")), F.lit("\r\n"))
    return records.withColumn("warc", F.concat(F.encode(head, "UTF-8"), F.col("block"), F.encode(F.lit("\r\n\r\n"), "UTF-8")))
