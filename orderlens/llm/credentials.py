"""Find secrets in texts, linking the parts of credentials that have several.

Some strings are secrets by their form alone. Others mean little on their own:
a short password, a cloud key, a login name, an address. These parts are joined by
position: each has a scope of so many characters before and after it. A secret is
reported only if an identifier or an endpoint lies in that scope, and these only
if a secret does. A URL that holds a login and a password has all parts itself.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from orderlens.llm.storage import read_table
from orderlens.llm.words import in_pieces

SCOPE = 200  # characters to either side

ASSIGNMENT = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ASSIGNED_WORDS = ("passw", "secret", "token", "api")
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{16,}")  # as long as possible, so the same as whole runs of 16 or more
LOGIN = re.compile(r"""\b(?:user(?:_?name)?|login|client_?id)["']?\x20*[:=]\x20*["']?[\w.@+-]+""", re.I | re.A)
LOGIN_WORDS = ("user", "login", "client")
ENDPOINT = re.compile(r"""\b[a-z][a-z0-9+.-]{1,15}://[^\s"'<>]+""", re.A)

KEY = re.compile(r"""\b\w*(?:secret|access|private|account|signing|encryption)_?\w*key["']?\x20*[:=]\x20*["']?"""
                 r"""[A-Za-z0-9+/_=-]{16,}""", re.I | re.A)
LOGIN_URL = re.compile(r"""\b[a-z][a-z0-9+.-]{1,15}://[^\s"'<>/:@]+:[^\s"'<>/@]+@[^\s"'<>]+""", re.A)

STRONG = ("assign", "access", "hex")  # in the order in which spans with equal start are listed
ROLES = {"assign": "secret", "access": "identifier", "hex": "secret",
         "short": "secret", "key": "secret", "login": "identifier", "endpoint": "endpoint", "login_url": "secret"}
COMPLEMENTS = {"secret": ("identifier", "endpoint"), "identifier": ("secret",), "endpoint": ("secret",)}
ORDER = {kind: place for place, kind in enumerate(ROLES)}


class Span(NamedTuple):
    """Part of a text in code points, without the character at ``end``."""

    kind: str
    start: int
    end: int


def strong_and_weak_parts(text: str) -> tuple[list[Span], list[Span]]:
    """Secrets by form alone, and parts that need another part near them."""
    strong, weak = [], []
    lower = text.lower()
    if any(word in lower for word in ASSIGNED_WORDS):
        for match in ASSIGNMENT.finditer(text):
            size = len(match[2])
            if size >= 12:
                strong.append(Span("assign", *match.span()))
            elif size >= 6:
                weak.append(Span("short", *match.span()))
    if "AKIA" in text:
        strong += [Span("access", *match.span()) for match in ACCESS_KEY.finditer(text) if len(match[0]) >= 18]
    strong += [Span("hex", *match.span()) for match in HEX.finditer(text)]
    if any(word in lower for word in LOGIN_WORDS):
        weak += [Span("login", *match.span()) for match in LOGIN.finditer(text)]
    if "key" in lower:
        weak += [Span("key", *match.span()) for match in KEY.finditer(text)]
    if "://" in text:
        complete = [Span("login_url", *match.span()) for match in LOGIN_URL.finditer(text)] if "@" in text else []
        starts = {part.start for part in complete}
        weak += [Span("endpoint", *match.span()) for match in ENDPOINT.finditer(text) if match.start() not in starts]
        strong += complete
    return strong, weak


def find_secrets(text: str, scope: int = SCOPE) -> list[Span]:
    """All strong parts, and the weak ones with a complementary part in their scope, by start and kind.

    Parts that overlap are no complements: a URL does not vouch for a key in its own path.
    """
    strong, weak = strong_and_weak_parts(text)
    starts, ends = ({role: sorted(part[edge] for part in strong + weak if ROLES[part.kind] == role) for role in COMPLEMENTS}
                    for edge in (1, 2))

    def linked(part: Span) -> bool:
        return any(bisect_left(ends[role], part.start - scope) < bisect_right(ends[role], part.start)
                   or bisect_left(starts[role], part.end) < bisect_right(starts[role], part.end + scope)
                   for role in COMPLEMENTS[ROLES[part.kind]])

    return sorted(strong + [part for part in weak if linked(part)], key=lambda part: (part.start, ORDER[part.kind]))


SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in in_pieces(batches):
        found = [[span._asdict() for span in find_secrets(text or "")] for text in batch.column("text").to_pylist()]
        yield pa.RecordBatch.from_arrays([batch.column("document"), pa.array(found, SPANS)], ["document", "spans"])


def scan_secrets(documents: DataFrame) -> DataFrame:
    """The columns of ``documents`` but text as the struct ``document``, and ``spans``.

    Needs text and at least one more column. ``spans`` is an array of kind,
    start and end in code points; it is empty for NULL texts.
    """
    others = F.struct(*[F.col(f"`{c}`") for c in documents.columns if c != "text"]).alias("document")
    whole = documents.select(others, "text")
    spans = StructType.fromDDL("spans array<struct<kind: string, start: long, end: long>>")
    return whole.mapInArrow(_scan, StructType([whole.schema["document"], *spans]))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Where secrets stand in every document.

    One row per document: doc_id, n_assign, n_access and n_hex (secrets by form
    alone), base_sha256 (of those spans as text), and spans (all of them, as
    kind:start:end in code points, joined by commas).
    """
    found = scan_secrets(read_table(spark, folder, "documents").select("doc_id", "text"))
    strong = F.filter("spans", lambda span: span["kind"].isin(*STRONG))

    def written(spans):
        return F.array_join(F.transform(spans, lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"])), ",")

    def number(kind):
        return F.size(F.filter("spans", lambda span: span["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("document.doc_id", *map(number, STRONG), F.sha2(written(strong), 256).alias("base_sha256"),
                        written("spans").alias("spans"))
