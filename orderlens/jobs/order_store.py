"""Keeping current orders, distinct lines and sales rollups up to date batch by batch.

Order header versions and order lines arrive in batches, in any split and
order: a line may come before its header, a re-sent line repeats an earlier
row, and a later version of an order may move it to another customer, month
or shipper. ``OrderStore.apply`` folds one batch into stored tables without
recomputing them:

* ``orders``: header rows as they came. Current orders are the latest row per
  orderID of this table, so an old row arriving late never wins. Storing a
  batch thus moves no whole header rows between tasks; superseded versions are
  dropped when batches are merged.
* ``lines``: every distinct line the first time it is seen.
* one table per rollup, holding signed changes of its additive measures.
  For the orders a batch touches (new versions or new lines) the rollup's
  contribution under the old state is subtracted and the one under the new
  state added, so a moved order leaves its old group. Reading a rollup sums
  its changes per group.
* optionally ``alerts`` (orders shipped after their required date, each
  alerted once) and the quarantine of lines that have no order header yet,
  with ``released`` lines re-admitted once their header arrives.

All tables live in a ``BatchStore``: a batch is written in full and then
committed, and a committed batch number is never applied again, so applying
the same batch twice, or replaying it after a crash, changes nothing.

Tables keyed by order carry an ``order_block`` column (``orderID`` divided by
``block_size``) and every file is sorted by it. A batch reads only the blocks
its incoming rows fall in; the filter is pushed into the Parquet scan, whose
row-group statistics skip the rest of the history. Batches are merged as they
become many, with files that hold a range of orders each. In a stream where new
orders carry new IDs and re-versions concern recent orders, the state read per
batch is bounded by the recent blocks, not by the whole state. Writes are
proportional to the batch.
"""

from __future__ import annotations

import functools
import operator
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from orderlens.functions.measures import GROSS_SUM, NET_SUM, gross, net
from orderlens.operators.versions import latest_per_key
from orderlens.sources.batch_store import Attempt, BatchStore, Commit
from orderlens.sources.schemas import ORDER_DETAILS, ORDER_HEADERS
from orderlens.sources.tables import conform

LINE_KEY = ["orderID", "productID"]
BLOCK = "order_block"
# Order IDs per block of the order-keyed state tables.
DEFAULT_BLOCK_SIZE = 1 << 16
NO_BLOCK = -1 << 62  # of rows without an order ID

ALERTS = StructType.fromJson({"type": "struct", "fields": [
    {"name": "orderID", "type": "long", "nullable": True, "metadata": {}},
    {"name": "shipVia", "type": "long", "nullable": True, "metadata": {}},
    {"name": "requiredDate", "type": "date", "nullable": True, "metadata": {}},
    {"name": "shippedDate", "type": "date", "nullable": True, "metadata": {}},
    {"name": "days_late", "type": "integer", "nullable": True, "metadata": {}},
]})


def _weighed(value: Column | str, dtype) -> Column:
    """The value as an addend, taken away where the weight is negative: 0 where it is NULL."""
    known = F.coalesce(value, F.lit(0)).cast(dtype)
    return F.when(F.col("weight") < 0, -known).otherwise(known).cast(dtype)


def _one_if(condition: Column) -> Column:
    return condition.cast("bigint")


def _versions(known: DataFrame, arrived: DataFrame) -> DataFrame:
    """Per order the current version, and the one current before the given rows arrived.

    ``change`` is 1 for a version that has become current, -1 for one that no longer is and 0 for one that stays.
    """
    rows = known.withColumn("is_known", F.lit(True)).unionByName(arrived.withColumn("is_known", F.lit(False)))
    newest = Window.partitionBy("orderID").orderBy(F.col("updatedAt").desc_nulls_last(), F.col("is_known").desc())
    known_so_far = F.count(F.when(F.col("is_known"), 1)).over(newest.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (rows.withColumns({"is_current": F.row_number().over(newest) == 1, "was_current": F.col("is_known") & (known_so_far == 1)})
            .where(F.col("is_current") | F.col("was_current"))
            .withColumn("change", F.col("is_current").cast("int") - F.col("was_current").cast("int"))
            .drop("is_known", "was_current"))


def _marked(seen: DataFrame, fresh: DataFrame) -> DataFrame:
    """Every line once, dealt by its order; ``is_new`` if it is only among the fresh ones."""
    rows = seen.withColumn("is_new", F.lit(False)).unionByName(fresh.withColumn("is_new", F.lit(True)))
    values = [name for name in fresh.columns if name not in LINE_KEY]
    return (rows.repartition("orderID").groupBy(*LINE_KEY)
            .agg(F.min("is_new").alias("is_new"), *[F.first(name).alias(name) for name in values]))


def _sold(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Lines with their orders' versions, where they change a total.

    A new line counts for the current version, a line stored before only where the version changes.
    """
    weight = F.when(F.col("is_new"), F.col("is_current").cast("int")).otherwise(F.col("change"))
    return orders.join(lines, "orderID").withColumn("weight", weight).where(F.col("weight") != 0)


def _monthly(orders: DataFrame, lines: DataFrame) -> DataFrame:
    dated = (orders.where(F.col("orderDate").isNotNull())
             .select("orderID", F.year("orderDate").alias("year"), F.month("orderDate").alias("month"), "is_current", "change"))
    counts = dated.where(F.col("change") != 0).select(
        "year", "month", F.col("change").cast("bigint").alias("order_count"),
        F.lit(0).cast(GROSS_SUM).alias("total_gross"), F.lit(0).cast(NET_SUM).alias("total_sales"))
    return counts.unionByName(_sold(dated, lines).select(
        "year", "month", F.lit(0).cast("bigint").alias("order_count"),
        _weighed(gross(), GROSS_SUM).alias("total_gross"), _weighed(net(), NET_SUM).alias("total_sales")))


def _customer(orders: DataFrame, lines: DataFrame) -> DataFrame:
    return _sold(orders, lines).select("customerID", _weighed(gross(), GROSS_SUM).alias("total_sales"))


def _shipper(orders: DataFrame, lines: DataFrame) -> DataFrame:
    return (orders.where(F.col("shipVia").isNotNull() & (F.col("change") != 0))
            .select(F.col("shipVia").alias("shipperID"), F.col("change").cast("bigint").alias("total_orders")))


def _daily_product(orders: DataFrame, lines: DataFrame) -> DataFrame:
    return (_sold(orders.where(F.col("orderDate").isNotNull()), lines).withColumn("net", net())
            .select("orderDate", "productID", F.col("weight").cast("bigint").alias("line_count"),
                    _weighed("quantity", "bigint").alias("units"),
                    _weighed(_one_if(F.col("quantity").isNotNull()), "bigint").alias("units_known"),
                    _weighed("net", NET_SUM).alias("total_sales"),
                    _weighed(_one_if(F.col("net").isNotNull()), "bigint").alias("sales_known")))


@dataclass(frozen=True)
class Blocks:
    """Distinct order blocks and the range they lie in."""

    frame: DataFrame
    lowest: int | None
    highest: int | None


@dataclass(frozen=True)
class Rollup:
    """An additive summary of current orders and their distinct lines.

    ``contribution(orders, lines)`` maps versions of orders (see ``_versions``)
    and lines (see ``_marked``) to rows of ``keys`` plus signed changes of
    additive measures, to be summed per key.
    """

    name: str
    keys: tuple[str, ...]
    contribution: Callable[[DataFrame, DataFrame], DataFrame]


ROLLUPS = {
    "monthly_sales": Rollup("monthly_sales", ("year", "month"), _monthly),
    "customer_sales": Rollup("customer_sales", ("customerID",), _customer),
    "shipper_orders": Rollup("shipper_orders", ("shipperID",), _shipper),
    "daily_product_sales": Rollup("daily_product_sales", ("orderDate", "productID"), _daily_product),
}


def _latest(df: DataFrame) -> DataFrame:
    return latest_per_key(df, ["orderID"], "updatedAt")


def _unseen(lines: DataFrame, seen: DataFrame) -> DataFrame:
    """Distinct lines that are not stored yet, dealt by their key once for both steps."""
    return lines.repartition(*LINE_KEY).distinct().join(seen.select(*LINE_KEY), LINE_KEY, "left_anti")


def _late(orders: DataFrame) -> DataFrame:
    return (orders.where(F.col("shippedDate") > F.col("requiredDate"))
            .select("orderID", "shipVia", "requiredDate", "shippedDate",
                    F.datediff("shippedDate", "requiredDate").cast("int").alias("days_late")))


class OrderStore:
    """Stored order state under ``root``, updated by ``apply`` one batch at a time.

    ``rollups`` names entries of ``ROLLUPS`` to maintain; ``alerts`` keeps the
    late-shipment alerts and ``quarantine`` the lines waiting for a header.
    """

    def __init__(self, spark: SparkSession, root: str, rollups: Iterable[str] = (),
                 alerts: bool = False, quarantine: bool = False,
                 block_size: int = DEFAULT_BLOCK_SIZE):
        self.spark = spark
        self.store = BatchStore(spark, root)
        self.block_size = block_size
        self.rollups = [ROLLUPS[name] for name in rollups]
        self.alerts = alerts
        self.quarantine = quarantine
        self._schemas: dict[str, StructType] = {}

    def _schema(self, rollup: Rollup) -> StructType:
        if rollup.name not in self._schemas:
            empty_orders = self.spark.createDataFrame([], ORDER_HEADERS)
            empty_lines = self.spark.createDataFrame([], ORDER_DETAILS)
            self._schemas[rollup.name] = rollup.contribution(
                _versions(empty_orders, empty_orders), _marked(empty_lines, empty_lines)).schema
        return self._schemas[rollup.name]

    def _block(self) -> Column:
        return F.floor(F.col("orderID") / F.lit(self.block_size)).cast("long")

    def _blocks_of(self, *frames: DataFrame) -> Blocks:
        """The order blocks of the given rows, which stay in Spark, and the lowest and highest one.

        They are kept until the caller unpersists them, because every table read with them would look through the rows again.
        """
        ids = functools.reduce(DataFrame.unionByName, [f.select("orderID") for f in frames])
        blocks = ids.select(F.coalesce(self._block(), F.lit(NO_BLOCK)).alias(BLOCK)).distinct().persist()
        return Blocks(blocks, *blocks.agg(F.min(BLOCK), F.max(BLOCK)).first())

    def _read(self, table: str, schema: StructType, blocks: Blocks | None = None,
              commits: Sequence[Commit] | None = None) -> DataFrame:
        """An order-keyed table, only the given blocks when ``blocks`` is set.

        The range of blocks is pushed into the scan, a semi join picks the blocks within it.
        """
        df = self.store.read(table, StructType([*schema.fields, StructField(BLOCK, LongType())]), commits)
        if blocks is not None:
            df = df.where(F.col(BLOCK).between(blocks.lowest, blocks.highest)).join(blocks.frame, BLOCK, "left_semi")
        return df.drop(BLOCK)

    def _write(self, attempt, table: str, df: DataFrame) -> DataFrame:
        """Write an order-keyed table sorted by block in each file; return the rows written."""
        blocked = df.withColumn(BLOCK, F.coalesce(self._block(), F.lit(NO_BLOCK))).sortWithinPartitions(BLOCK)
        return attempt.write(table, blocked).drop(BLOCK)

    def apply(self, batch: int, headers: DataFrame | None, lines: DataFrame | None) -> bool:
        """Fold one batch of raw header and line rows into the store.

        Returns False, changing nothing, when ``batch`` is already committed.
        Batches may be applied in any order of their numbers.
        """
        if self.store.is_committed(batch):
            return False
        headers = conform(headers, ORDER_HEADERS) if headers is not None \
            else self.spark.createDataFrame([], ORDER_HEADERS)
        lines = conform(lines, ORDER_DETAILS) if lines is not None \
            else self.spark.createDataFrame([], ORDER_DETAILS)
        attempt = self.store.begin(batch)
        arrived = self._write(attempt, "orders", headers)
        blocks = self._blocks_of(arrived, lines)
        known = self._read("orders", ORDER_HEADERS, blocks)
        seen = self._read("lines", ORDER_DETAILS, blocks)
        fresh = self._write(attempt, "lines", _unseen(lines, seen))

        for rollup in self.rollups:
            attempt.write(rollup.name, self._delta(rollup, known, seen, arrived, fresh))
        if self.alerts:
            alerted = self._read("alerts", ALERTS, blocks).select("orderID")
            self._write(attempt, "alerts", _late(_latest(known.unionByName(arrived))).join(alerted, "orderID", "left_anti"))
        if self.quarantine:
            self._route_lines(attempt, blocks, known, arrived, fresh)
        blocks.frame.unpersist()
        attempt.commit()
        while parts := self.store.due_for_merge():
            self._merge(parts)
        return True

    def _merge(self, parts: Sequence[Commit]) -> None:
        """Write what several commits hold as one: the latest orders, summed changes, and lines still waiting."""
        attempt = self.store.begin_merge(parts)

        def stored(table: str, schema: StructType) -> DataFrame:
            return self._read(table, schema, commits=parts)

        self._write(attempt, "orders", _latest(stored("orders", ORDER_HEADERS).repartitionByRange("orderID")))
        self._write_ordered(attempt, "lines", stored("lines", ORDER_DETAILS))
        for rollup in self.rollups:
            attempt.write(rollup.name, self._summed(rollup, self.store.read(rollup.name, self._schema(rollup), parts)))
        if self.alerts:
            self._write_ordered(attempt, "alerts", stored("alerts", ALERTS))
        if self.quarantine:
            held, released = stored("quarantine", ORDER_DETAILS), stored("released", ORDER_DETAILS)
            self._write_ordered(attempt, "quarantine", held.join(released.select(*LINE_KEY), LINE_KEY, "left_anti"))
            self._write_ordered(attempt, "released", released.join(held.select(*LINE_KEY), LINE_KEY, "left_anti"))
            self._write_ordered(attempt, "curated", stored("curated", ORDER_DETAILS))
        attempt.commit()

    def _write_ordered(self, attempt: Attempt, table: str, df: DataFrame) -> None:
        """Write an order-keyed table so that each file holds a range of orders of its own."""
        self._write(attempt, table, df.repartitionByRange("orderID"))

    def _delta(self, rollup: Rollup, known: DataFrame, seen: DataFrame,
               arrived: DataFrame, fresh: DataFrame) -> DataFrame:
        """How arriving orders and lines change a rollup; what is stored already changes nothing."""
        summed = self._summed(rollup, rollup.contribution(_versions(known, arrived), _marked(seen, fresh)))
        measures = [c for c in summed.columns if c not in rollup.keys]
        return summed.where(functools.reduce(operator.or_, [F.col(m) != 0 for m in measures]))

    def _route_lines(self, attempt, blocks: Blocks, known: DataFrame,
                     arrived: DataFrame, fresh: DataFrame) -> None:
        headers = known.select("orderID").unionByName(arrived.select("orderID")).distinct()
        routed = fresh.join(headers.withColumn("has_header", F.lit(True)), "orderID", "left").persist()  # written in two parts
        held = routed.where(F.col("has_header").isNull()).select(fresh.columns)
        admitted = routed.where(F.col("has_header")).select(fresh.columns)
        released_before = self._read("released", ORDER_DETAILS, blocks)
        waiting = (self._read("quarantine", ORDER_DETAILS, blocks)
                   .join(released_before.select(*LINE_KEY), LINE_KEY, "left_anti"))
        released = self._write(attempt, "released", waiting.join(arrived.select("orderID"),
                                                                 "orderID", "left_semi"))
        self._write(attempt, "quarantine", held)
        self._write(attempt, "curated", admitted.unionByName(released))
        routed.unpersist()

    # Reading the stored results.

    def current_orders(self) -> DataFrame:
        """One row per order: its latest version, every column as stored."""
        return _latest(self._read("orders", ORDER_HEADERS))

    def distinct_lines(self) -> DataFrame:
        """Every distinct line seen, once."""
        return self._read("lines", ORDER_DETAILS)

    def rollup(self, name: str) -> DataFrame:
        """A rollup's groups with their measures summed over all committed changes."""
        rollup = ROLLUPS[name]
        return self._summed(rollup, self.store.read(name, self._schema(rollup)))

    def _summed(self, rollup: Rollup, changes: DataFrame) -> DataFrame:
        schema = self._schema(rollup)
        measures = [f.name for f in schema.fields if f.name not in rollup.keys]
        return changes.groupBy(*rollup.keys).agg(*[F.sum(m).cast(schema[m].dataType).alias(m) for m in measures])

    def late_alerts(self) -> DataFrame:
        """Alerted orders still late in their current version, values from that version."""
        alerted = self._read("alerts", ALERTS).select("orderID")
        return _late(self.current_orders()).join(alerted, "orderID", "left_semi")

    def quarantined_lines(self) -> DataFrame:
        """Lines still waiting for their order header."""
        released = self._read("released", ORDER_DETAILS).select(*LINE_KEY)
        return self._read("quarantine", ORDER_DETAILS).join(released, LINE_KEY, "left_anti")

    def curated_lines(self) -> DataFrame:
        """Lines admitted because their order header had arrived."""
        return self._read("curated", ORDER_DETAILS)
