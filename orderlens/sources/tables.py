"""Loading the order-management tables as DataFrames with declared types.

``Tables`` resolves each table lazily: reading a table only plans a Parquet
scan, and Catalyst later prunes the columns and pushes the filters of the
query that uses it into that scan.
"""

from __future__ import annotations

import functools
import os
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructType

from orderlens.sources.folders import stored_bytes
from orderlens.sources.schemas import FIXED_SIZE_TABLES, SCHEMAS

# Stored bytes that one task groups at most. Parquet files are several times as large in memory.
TASK_BYTES = 8 << 20


class SchemaMismatch(ValueError):
    """A stored table's columns cannot be read as the declared types."""


def conform(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the declared columns in order, cast to their declared types.

    A declared column missing from the input reads as NULL. Casts that are
    no-ops vanish from the plan, so a conforming file keeps its pushdowns.
    """
    present = set(df.columns)
    cols = []
    for field in schema.fields:
        if field.name in present:
            col = F.col(field.name)
            if df.schema[field.name].dataType != field.dataType:
                col = col.cast(field.dataType)
            cols.append(col.alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return df.select(*cols)


def check_schema(actual: StructType, declared: StructType, name: str) -> None:
    """Raise ``SchemaMismatch`` unless every declared column has its declared type.

    Timestamps with or without a zone, 32-bit integers for 64-bit ones and extra
    columns are accepted.
    """
    have = {f.name: f.dataType for f in actual.fields}
    problems = []
    for field in declared.fields:
        if field.name not in have:
            problems.append(f"{field.name}: missing")
            continue
        got = have[field.name]
        narrower = got == IntegerType() and field.dataType == LongType()
        timestamps = got.typeName().startswith("timestamp") and field.dataType.typeName().startswith("timestamp")
        if got != field.dataType and not narrower and not timestamps:
            problems.append(f"{field.name}: {got.simpleString()} is not {field.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch(f"table {name}: " + "; ".join(problems))


class Tables:
    """The eleven tables of one data set, read from a folder or given as frames.

    ``Tables(spark, folder)`` reads ``folder/<name>.parquet``;
    ``Tables.from_frames(spark, {...})`` wraps DataFrames already built. Each
    table is conformed to its declared schema. With ``strict=True`` a stored
    column whose type differs from the declared one fails the read instead of
    being cast.
    """

    def __init__(self, spark: SparkSession, folder: str | None = None,
                 frames: Mapping[str, DataFrame] | None = None, strict: bool = False):
        self.spark = spark
        self.folder = folder
        self.strict = strict
        self._frames = dict(frames or {})
        self._cache: dict[str, DataFrame] = {}
        self._bytes: dict[str, int] = {}
        self.derived: dict[str, DataFrame] = {}  # facts computed before, by the name of their function

    @classmethod
    def from_frames(cls, spark: SparkSession, frames: Mapping[str, DataFrame]) -> "Tables":
        return cls(spark, None, frames)

    def path(self, name: str) -> str:
        if self.folder is None:
            raise KeyError(f"no folder to read table {name} from")
        return os.path.join(self.folder, f"{name}.parquet")

    def raw(self, name: str) -> DataFrame:
        """The table as stored, before conforming."""
        if name in self._frames:
            return self._frames[name]
        return self.spark.read.parquet(self.path(name))

    def table(self, name: str) -> DataFrame:
        if name not in SCHEMAS:
            raise KeyError(f"unknown table {name}")
        if name not in self._cache:
            raw = self.raw(name)
            if self.strict:
                check_schema(raw.schema, SCHEMAS[name], name)
            df = conform(raw, SCHEMAS[name])
            self._cache[name] = df
        return self._cache[name]

    def lookup(self, name: str) -> DataFrame:
        """A fixed-size lookup table, marked for broadcast.

        Only the tables whose size the data model fixes are hinted; any other
        join side is left to AQE, which broadcasts it only when its measured
        size is under ``spark.sql.autoBroadcastJoinThreshold``.
        """
        df = self.table(name)
        return F.broadcast(df) if name in FIXED_SIZE_TABLES else df

    def grouping_tasks(self, *names: str) -> list[int]:
        """How many tasks should share the rows of the stored tables when they are grouped.

        The number goes before the keys in ``repartition``. It is left out where
        ``spark.sql.shuffle.partitions`` is enough, so that Spark may still put
        small tasks together.
        """
        for name in names:
            if name not in self._bytes:
                self._bytes[name] = 0 if self.folder is None or name in self._frames else stored_bytes(self.spark, self.path(name))
        tasks = -(-sum(self._bytes[name] for name in names) // TASK_BYTES)
        return [tasks] if tasks > int(self.spark.conf.get("spark.sql.shuffle.partitions")) else []

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        return self.table(name)


def derived(fn: Callable[["Tables"], DataFrame]) -> Callable[["Tables"], DataFrame]:
    """Let a fact of ``Tables`` be taken from ``derived`` if it was stored there."""

    @functools.wraps(fn)
    def get(tables: "Tables") -> DataFrame:
        return tables.derived[fn.__name__] if fn.__name__ in tables.derived else fn(tables)

    return get


def report(fn: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Let a query taking ``Tables`` also be called as ``fn(spark, folder, **params)``."""

    @functools.wraps(fn)
    def run(source, folder: str | None = None, /, **params) -> DataFrame:
        tables = source if isinstance(source, Tables) else Tables(source, folder)
        return fn(tables, **params)

    return run
