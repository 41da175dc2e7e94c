"""Derive metadata and plain-text records from the response records of a web archive.

Each response gives a metadata record, which tells what the response said about
itself, and, if its content is text, a conversion record with the visible text.
Both name the response they come from and keep its date and address; their
headers and blocks are ready to be written to an archive file in this order,
with two line ends after each block.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from orderlens.llm.html_text import text_blocks
from orderlens.llm.words import in_pieces

CHUNK = re.compile(rb"([0-9a-fA-F]+)[ \t]*(?:;[^\r\n]*)?\r\n")
HTML_TYPES = ("text/html", "application/xhtml+xml")
RECORD = {
    "record_id": "string", "warc_type": "string", "refers_to": "string", "target_uri": "string",
    "warc_date": "string", "content_type": "string", "content_length": "long", "block_digest": "string",
    "source_payload_digest": "string", "source_headers": "map<string, string>",
    "http_headers": "map<string, string>", "header": "string", "block": "binary",
}
STRINGS = pa.map_(pa.string(), pa.string())
RECORD_TYPES = {"content_length": pa.int64(), "source_headers": STRINGS, "http_headers": STRINGS, "block": pa.binary()}


def digest(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def read_response(block: bytes) -> tuple[str, list[tuple[str, str]], bytes]:
    """Status line, headers (names in lower case, repeated ones joined) and payload of an HTTP response.

    A block that is no HTTP response is all payload.
    """
    head, found, payload = block.partition(b"\r\n\r\n")
    if not found or not head.startswith(b"HTTP/"):
        return "", [], block
    status, *lines = head.decode("latin-1").split("\r\n")
    headers: dict[str, str] = {}
    for name, colon, value in (line.partition(":") for line in lines):
        if colon:
            name = name.strip().lower()
            headers[name] = f"{headers[name]}, {value.strip()}" if name in headers else value.strip()
    return status, list(headers.items()), payload


def joined_chunks(payload: bytes) -> bytes:
    """The content of a chunked payload, as far as it was kept; any other payload as it is."""
    pieces, at = [], 0
    while at < len(payload):
        size = CHUNK.match(payload, at)
        if not size:
            return payload
        length = int(size[1], 16)
        if not length:
            break
        pieces.append(payload[size.end():size.end() + length])
        at = size.end() + length + 2
    return b"".join(pieces)


def inflated(payload: bytes) -> bytes:
    """The content of a gzip or deflate payload, as far as it was kept; any other payload as it is."""
    for window in (zlib.MAX_WBITS | 32, -zlib.MAX_WBITS):  # with a gzip or zlib header, or without one
        pieces, rest = [], payload
        try:
            while rest:
                stream = zlib.decompressobj(window)
                piece = stream.decompress(rest) + stream.flush()
                if not stream.eof and (window < 0 or not piece):
                    break  # too little to tell from content that is not compressed
                pieces.append(piece)
                rest = stream.unused_data
        except zlib.error:
            pass  # not compressed, or followed by something else
        if pieces:
            return b"".join(pieces)
    return payload


def decoded(payload: bytes, headers: dict[str, str]) -> bytes:
    """The payload without its chunks and its gzip or deflate compression.

    Archives often keep these headers with content that is already decoded, which stays as it is.
    """
    for name in ("transfer-encoding", "content-encoding"):
        for coding in reversed(headers.get(name, "").lower().split(",")):
            if coding.strip() == "chunked":
                payload = joined_chunks(payload)
            elif coding.strip() in ("gzip", "x-gzip", "deflate"):
                payload = inflated(payload)
    return payload


def visible_text(payload: bytes, content_type: str) -> str | None:
    """All text of an HTML page, one block per line, or a plain text as it is; None for other content."""
    kind, *parameters = (part.strip() for part in content_type.split(";"))
    charset = next((part[8:].strip("\"' ") for part in parameters if part.lower().startswith("charset=")), "utf-8")
    try:
        text = payload.decode(charset, "replace")
    except LookupError:  # an encoding that Python doesn't know
        text = payload.decode("utf-8", "replace")
    if kind.lower() in HTML_TYPES:
        return "\n".join(block.text for block in text_blocks(text))
    return text if kind.lower() == "text/plain" else None


def derived_record(kind: str, content_type: str, block: bytes, source: dict[str, str],
                   http: list[tuple[str, str]]) -> dict:
    """One record of type ``kind`` that refers to the response with the headers ``source``."""
    origin = source.get("WARC-Record-ID", "")
    named_by = origin or f"{source.get('WARC-Target-URI')} {source.get('WARC-Date')}"
    record_id = f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{kind} {named_by} {digest(block)}')}>"
    fields = {"WARC-Type": kind, "WARC-Record-ID": record_id, "WARC-Refers-To": origin,
              "WARC-Target-URI": source.get("WARC-Target-URI"), "WARC-Date": source.get("WARC-Date"),
              "WARC-Block-Digest": digest(block), "Content-Type": content_type, "Content-Length": str(len(block))}
    header = "WARC/1.1\r\n" + "".join(f"{name}: {value}\r\n" for name, value in fields.items() if value) + "\r\n"
    return {"record_id": record_id, "warc_type": kind, "refers_to": origin or None,
            "target_uri": source.get("WARC-Target-URI"), "warc_date": source.get("WARC-Date"),
            "content_type": content_type, "content_length": len(block), "block_digest": digest(block),
            "source_payload_digest": source.get("WARC-Payload-Digest"), "source_headers": list(source.items()),
            "http_headers": http, "header": header, "block": block}


def derived_records(headers: dict[str, str], block: bytes) -> Iterator[dict]:
    """The metadata record of a response and, for text, its conversion record."""
    status, http, payload = read_response(block)
    source = {name: value for name, value in headers.items() if value is not None}
    content_type = dict(http).get("content-type", "")
    facts = {"http-status": status, "payload-length": str(len(payload)), "payload-digest": digest(payload),
             **{f"http-{name}": value for name, value in http}}
    fields = "".join(f"{name}: {value}\r\n" for name, value in facts.items())
    yield derived_record("metadata", "application/warc-fields", fields.encode(), source, http)
    text = visible_text(decoded(payload, dict(http)), content_type)
    if text is not None:
        yield derived_record("conversion", "text/plain; charset=utf-8", text.encode(), source, http)


def _derive(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in in_pieces(batches):
        rows, records = [], []
        for row, (headers, block) in enumerate(zip(batch.column("headers").to_pylist(), batch.column("block").to_pylist())):
            for record in derived_records(dict(headers or ()), block or b""):
                rows.append(row)
                records.append(record)
        columns = [pa.array([record[name] for record in records], RECORD_TYPES.get(name, pa.string()))
                   for name in RECORD]
        yield pa.RecordBatch.from_arrays([batch.column("source").take(pa.array(rows, pa.int64())), *columns],
                                         ["source", *RECORD])


def derive_archive(responses: DataFrame) -> DataFrame:
    """Metadata and conversion records of archived responses.

    Needs ``headers`` (the response record's own WARC headers as a map),
    ``block`` (its HTTP message in bytes) and at least one more column, which
    comes back in the struct ``source``. NULL headers or blocks count as empty,
    so every response has a metadata record.
    """
    others = F.struct(*[F.col(f"`{c}`") for c in responses.columns if c not in ("headers", "block")]).alias("source")
    whole = responses.select(others, "headers", "block")
    record = StructType.fromDDL(", ".join(f"{name} {kind}" for name, kind in RECORD.items()))
    return whole.mapInArrow(_derive, StructType([whole.schema["source"], *record]))
