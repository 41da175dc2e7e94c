"""Find texts that are equal apart from white space, by Grace hashing.

Records are spread by the hash of their content over buckets, and each bucket
is read into an open-addressing table that compares complete contents. What no
longer fits a bucket's table goes to a spill table in the shared folder and is
spread again by other bits of the hash, until every record has found its place.

Copies are first linked within each input partition, so that of a text with any
number of copies only one record per partition reaches the text's bucket.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

from orderlens.llm.storage import read_table, stored
from orderlens.llm.words import in_pieces

WHITE_SPACE = b" \t\n\v\f\r"
TABLE_BYTES = 32 << 20
LINK_FIELDS = [StructField("row", LongType()), StructField("local_group", LongType()),
               StructField("digest", BinaryType()), StructField("length", LongType())]
MERGE_SCHEMA = "local_group long, text_group long, digest binary, text string"


class ContentTable:
    """Contents by linear probing; two are equal only if all their bytes are."""

    def __init__(self, max_bytes: int):
        self.room = max_bytes
        self.slots = [-1] * 1024
        self.entries: list[tuple[int, bytes, int]] = []

    def put(self, digest: bytes, content: bytes, owner: int) -> int | None:
        """The owner of an equal content, else ``owner``; None if it is new and there is no room."""
        code = int.from_bytes(digest[8:16], "little")
        at = self._probe(code, content)
        if self.slots[at] >= 0:
            return self.entries[self.slots[at]][2]
        if len(content) > self.room and self.entries:
            return None
        self.room -= len(content) + 100
        self.slots[at] = len(self.entries)
        self.entries.append((code, content, owner))
        if 2 * len(self.entries) > len(self.slots):
            self._grow()
        return owner

    def _probe(self, code: int, content: bytes | None) -> int:
        mask = len(self.slots) - 1
        at = code & mask
        while (entry := self.slots[at]) >= 0:
            if content is not None and self.entries[entry][0] == code and self.entries[entry][1] == content:
                break
            at = (at + 1) & mask
        return at

    def _grow(self) -> None:
        self.slots = [-1] * (2 * len(self.slots))
        for i, (code, _, _) in enumerate(self.entries):
            self.slots[self._probe(code, None)] = i


def contents(texts: pa.Array) -> list[bytes]:
    """The UTF-8 bytes of each text without white space; NULL is empty."""
    binary = pa.large_binary() if pa.types.is_large_string(texts.type) else pa.binary()
    return [(text or b"").translate(None, WHITE_SPACE) for text in texts.cast(binary).to_pylist()]


def _link_in_partition(text_at: int, table_bytes: int):
    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 40
        table = ContentTable(table_bytes)
        for batch in in_pieces(batches):
            texts = batch.column(0).field(text_at)
            owners, digests = [], []
            for i, content in enumerate(contents(texts), row):
                digest = hashlib.sha256(content).digest()
                owner = table.put(digest, content, i)
                if owner is None:  # later copies form a group of their own, joined in the text's bucket
                    table = ContentTable(table_bytes)
                    owner = table.put(digest, content, i)
                owners.append(owner)
                digests.append(digest)
            columns = {"document": batch.column(0), "row": pa.array(range(row, row + len(owners)), pa.int64()),
                       "local_group": pa.array(owners, pa.int64()), "digest": pa.array(digests, pa.binary()),
                       "length": pc.fill_null(pc.utf8_length(texts), 0).cast(pa.int64())}
            row += len(owners)
            yield pa.RecordBatch.from_pydict(columns)
    return link


def _merge_bucket(table_bytes: int):
    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = ContentTable(table_bytes)
        for batch in in_pieces(batches):
            groups, digests, texts = (batch.column(c) for c in ("local_group", "digest", "text"))
            owners = list(map(table.put, digests.to_pylist(), contents(texts), groups.to_pylist()))
            unplaced = texts.take(pa.array([i if owner is None else None for i, owner in enumerate(owners)], pa.int64()))
            yield pa.RecordBatch.from_arrays([groups, pa.array(owners, pa.int64()), digests, unplaced],
                                             ["local_group", "text_group", "digest", "text"])
    return merge


def link_copies(documents: DataFrame, table_bytes: int = TABLE_BYTES) -> DataFrame:
    """Each document with the one that represents its text.

    Needs doc_id and text; NULL texts count as empty, and texts are equal if
    they are identical without ASCII white space. Returns the row itself as the
    struct ``document``, keep_id, group_size, ``kept`` and ``digest`` (SHA-256
    of the text without white space). The longest original text stays, then the
    smallest doc_id (a NULL doc_id last), then exactly one of equal rows.
    """
    columns = documents.columns
    whole = documents.select(F.struct(*[F.col(f"`{c}`") for c in columns]).alias("document"))
    link = _link_in_partition(columns.index("text"), table_bytes)
    linked = stored(whole.mapInArrow(link, StructType([*whole.schema, *LINK_FIELDS])), "linked-copies")
    firsts = linked.where("row = local_group").select("local_group", "digest", "length", "document.text")
    size = firsts.agg(F.sum("length")).first()[0] or 0
    buckets = max(int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions")), 2 * size // table_bytes + 1)
    waiting, placed, level = firsts.drop("length"), None, 0
    while level == 0 or not waiting.isEmpty():
        spread = waiting.repartition(buckets, F.xxhash64(F.lit(level), "digest"))
        merged = stored(spread.mapInArrow(_merge_bucket(table_bytes), MERGE_SCHEMA), "merged-copies")
        found = merged.where("text_group IS NOT NULL").select("local_group", "text_group")
        placed = found if placed is None else placed.unionByName(found)
        waiting = merged.where("text_group IS NULL").select("local_group", "digest", "text")
        level += 1
    best = F.struct("length", F.bitwise_not(F.col("document.doc_id")).alias("id"), (-F.col("row")).alias("row"))
    same_text = Window.partitionBy("text_group")
    groups = (linked.groupBy("local_group").agg(F.count("*").alias("rows"), F.max(best).alias("best"))
              .join(placed, "local_group")
              .select("local_group", F.sum("rows").over(same_text).alias("group_size"),
                      F.max("best").over(same_text).alias("best")))
    return linked.join(groups, "local_group").select(
        "document", F.bitwise_not(F.col("best.id")).alias("keep_id"), "group_size",
        (F.col("row") == -F.col("best.row")).alias("kept"), "digest")


def drop_copies(documents: DataFrame) -> DataFrame:
    """``documents`` with one row for each text, chosen as in ``link_copies``."""
    return link_copies(documents).where("kept").select("document.*")


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, the one that stays of all with the same text.

    One row per document: doc_id, keep_id, group_size (documents with this
    text), kept and text_sha256 (of the text without white space).
    """
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    return link_copies(documents).select("document.doc_id", "keep_id", "group_size", "kept",
                                         F.lower(F.hex("digest")).alias("text_sha256"))
