"""Append-only tables whose batches become visible only once committed.

A ``BatchStore`` keeps several tables under one root folder. Every batch
writes each table's new rows into a fresh attempt folder
``<root>/<table>/<batch>-<attempt>`` and then appends one row (batch, attempt)
to ``<root>/_commits``. Readers see only committed attempts, so a job that
dies half-way through a batch leaves nothing visible, and replaying the batch
writes a new attempt instead of touching the old one. A batch whose number is
already committed is skipped, which makes every apply exactly-once across
restarts.

Writes cost the size of the batch, never the size of the table. The only
values brought to the driver are the commit rows, one per batch.

So that readers need not open the files of every batch, batches are merged: as
soon as ``FOLDERS`` of them have come together, their owner writes their rows as
one folder of the next level, and so on. Readers thus meet fewer than ``FOLDERS``
folders a level, and a row is written once a level. The merge is an attempt like
any other: it replaces its parts once committed, and leaves them alone if it is
stopped before. The replaced folders stay until someone deletes them.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

FOLDERS = 8
_COMMITS = "_commits"
_COMMIT = "batch BIGINT, attempt STRING, level INT, replaces ARRAY<STRING>"


@dataclass(frozen=True)
class Commit:
    """A batch, or a merge of the attempts that it ``replaces``, which has no batch number."""

    batch: int | None
    attempt: str
    level: int = 0
    replaces: tuple[str, ...] = ()

    @property
    def folder(self) -> str:
        return f"{'merged' if self.batch is None else self.batch}-{self.attempt}"


class BatchStore:
    """Committed, append-only batch folders of several tables under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._known: list[Commit] | None = None

    def _commits(self) -> list[Commit]:
        """All commits, read once and then kept up to date.

        A store has one writer at a time; the list is read from storage when
        the store is opened and extended by its own commits.
        """
        if self._known is None:
            self._known = self._read_commits()
        return self._known

    def _read_commits(self) -> list[Commit]:
        try:
            rows = self.spark.read.schema(_COMMIT).parquet(f"{self.root}/{_COMMITS}").collect()
        except AnalysisException as exc:
            if "PATH_NOT_FOUND" in str(exc):
                return []
            raise
        return [Commit(r["batch"], r["attempt"], r["level"] or 0, tuple(r["replaces"] or ())) for r in rows]

    def live(self) -> list[Commit]:
        """The commits whose folders make up the tables, without those replaced by a merge."""
        replaced = self.replaced()
        return [c for c in self._commits() if c.attempt not in replaced]

    def replaced(self) -> set[str]:
        """Attempts that no reader needs any more; folders that end in their names may be deleted."""
        return {attempt for c in self._commits() for attempt in c.replaces}

    def last_batch(self) -> int:
        """Highest committed batch number, -1 when none is committed."""
        return max((c.batch for c in self._commits() if c.batch is not None), default=-1)

    def batches_applied(self) -> int:
        """How many batches are committed; grows with every one, whatever the batches' numbers."""
        return sum(c.batch is not None for c in self._commits())

    def is_committed(self, batch: int) -> bool:
        return any(c.batch == batch for c in self._commits())

    def read(self, table: str, schema: StructType, commits: Sequence[Commit] | None = None) -> DataFrame:
        """The union of the table's rows in all live commits, or in the given ones."""
        paths = [f"{self.root}/{table}/{c.folder}" for c in (self.live() if commits is None else commits)]
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*paths)

    def due_for_merge(self) -> list[Commit]:
        """Commits of one level that have become too many, or none."""
        live = self.live()
        for level in sorted({c.level for c in live}):
            same = [c for c in live if c.level == level]
            if len(same) >= FOLDERS:
                return same
        return []

    def begin_merge(self, parts: Sequence[Commit]) -> "Attempt":
        """An attempt to replace ``parts``; it must write every table that they have."""
        return Attempt(self, None, parts[0].level + 1, tuple(c.attempt for c in parts))

    def begin(self, batch: int) -> "Attempt":
        return Attempt(self, batch)


class Attempt:
    """One try at writing a batch, or a merge of several; invisible until ``commit``."""

    def __init__(self, store: BatchStore, batch: int | None, level: int = 0, replaces: tuple[str, ...] = ()):
        self.store = store
        self.entry = Commit(batch, uuid.uuid4().hex, level, replaces)

    def path(self, table: str) -> str:
        return f"{self.store.root}/{table}/{self.entry.folder}"

    def write(self, table: str, df: DataFrame) -> DataFrame:
        """Write the batch's rows of ``table`` and return them read back from storage.

        Reading back cuts the lineage, so later steps of the batch reuse the
        written rows instead of recomputing them.
        """
        path = self.path(table)
        df.write.mode("errorifexists").parquet(path)
        return self.store.spark.read.schema(df.schema).parquet(path)

    def commit(self) -> None:
        entry = self.entry
        row = (entry.batch, entry.attempt, entry.level, list(entry.replaces))
        (self.store.spark.createDataFrame([row], _COMMIT).coalesce(1)
         .write.mode("append").parquet(f"{self.store.root}/{_COMMITS}"))
        self.store._commits().append(entry)
