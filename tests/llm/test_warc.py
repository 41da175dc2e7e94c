import gzip
import zlib

from orderlens.llm.warc import derive_archive, derived_records, digest, read_response

HEADERS = {"WARC-Record-ID": "<urn:uuid:1>", "WARC-Target-URI": "http://a.example/", "WARC-Date": "2024-01-01T00:00:00Z",
           "WARC-Payload-Digest": "sha1:X"}
PAGE = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=latin-1\r\nSet-Cookie: a\r\nSet-Cookie: b\r\n\r\n<p>Caf\xe9</p><p>b".encode("latin-1")


def test_linked_records(spark):
    rows = [(1, HEADERS, PAGE), (2, HEADERS, b"HTTP/1.1 200 OK\r\nContent-Type: image/png\r\n\r\n\x89"), (3, None, None),
            (4, {"WARC-Date": None}, b"HTTP/1.1 404 \r\ncontent-type: text/plain; charset=none\r\n\r\ngone")]
    responses = spark.createDataFrame(rows, "refers_to long, headers map<string, string>, block binary")
    records = {(row["source"]["refers_to"], row["warc_type"]): row for row in derive_archive(responses).collect()}
    assert set(records) == {(1, "metadata"), (1, "conversion"), (2, "metadata"), (3, "metadata"), (4, "metadata"), (4, "conversion")}
    text = records[1, "conversion"]
    assert bytes(text["block"]).decode() == "Café\nb"
    assert text["refers_to"] == "<urn:uuid:1>" and text["source_payload_digest"] == "sha1:X"
    assert text["source_headers"] == HEADERS and text["http_headers"]["set-cookie"] == "a, b"
    assert text["block_digest"] == digest(bytes(text["block"])) and text["content_length"] == 7
    assert f"Content-Length: 7\r\n\r\n" in text["header"] and "WARC-Refers-To: <urn:uuid:1>\r\n" in text["header"]
    assert bytes(records[4, "conversion"]["block"]) == b"gone"
    assert "http-status: HTTP/1.1 200 OK" in bytes(records[1, "metadata"]["block"]).decode()
    assert len({row["record_id"] for row in records.values()}) == 6
    assert derive_archive(responses.limit(0)).count() == 0


def test_block_that_is_no_response():
    assert read_response(b"plain\r\n\r\nbytes") == ("", [], b"plain\r\n\r\nbytes")


def test_encoded_payloads():
    def text(encoding, payload):
        head = f"HTTP/1.1 200 OK\r\nContent-Type: text/plain\r\n{encoding}\r\n\r\n"
        return list(derived_records({}, head.encode() + payload))[1]["block"]

    chunks = b"4;x=1\r\nsome\r\n5\r\n text\r\n0\r\n\r\n"
    packed = gzip.compress(b"some text")
    assert text("Transfer-Encoding: chunked", chunks) == b"some text"
    assert text("Content-Encoding: gzip", packed) == b"some text"
    assert text("Content-Encoding: deflate", zlib.compress(b"some text")) == b"some text"
    assert text("Content-Encoding: deflate", zlib.compress(b"some text", wbits=-15)) == b"some text"
    both = b"%x\r\n%s\r\n0\r\n\r\n" % (len(packed), packed)
    assert text("Transfer-Encoding: chunked\r\nContent-Encoding: gzip", both) == b"some text"
    assert text("Content-Encoding: gzip", gzip.compress(b"some text " * 99)[:-9]).startswith(b"some text")
    for encoding in ("Transfer-Encoding: chunked", "Content-Encoding: gzip"):
        assert [text(encoding, plain) for plain in (b"", b"a", b"<p>some text")] == [b"", b"a", b"<p>some text"]
