"""Upserting deliveries into keyed tables, and splitting raw trades into valid rows and a quarantine.

A :class:`VersionedTable` is a folder of Parquet versions plus a one-line
pointer naming the current version and the last batch applied. Each upsert
reads the current version, keeps the latest delivery per key among it and the
new batch, writes the result as the next version, and only then moves the
pointer. A run that stops part-way leaves the previous version current;
re-applying a batch yields the same rows, and a batch already recorded in the
pointer is skipped, so a resumed job neither loses nor double-applies
deliveries. The result never depends on how deliveries are split into batches,
because "latest per key" is associative.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.windows import keep_greatest, keep_least
from .io import read_text, write_text

POINTER = "_CURRENT"


class VersionedTable:
    """A Parquet table under ``path`` replaced version by version through a pointer file."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path.rstrip("/")

    def state(self) -> dict | None:
        text = read_text(self.spark, f"{self.path}/{POINTER}")
        return None if text is None else json.loads(text)

    def last_batch(self) -> int | None:
        s = self.state()
        return None if s is None else s.get("batch")

    def read(self) -> DataFrame | None:
        s = self.state()
        if s is None:
            return None
        return self.spark.read.parquet(f"{self.path}/v{s['version']}")

    def read_all(self) -> DataFrame | None:
        """The rows of all versions together, for tables whose versions only add rows."""
        s = self.state()
        return None if s is None else self.spark.read.parquet(*[f"{self.path}/v{v}" for v in range(s["version"] + 1)])

    def commit(self, df: DataFrame, batch: int | None = None, meta: dict | None = None) -> int:
        """Write ``df`` as the next version and make it current; returns the version number.

        ``meta`` is a small JSON-serialisable record kept with the version
        (for example a running maximum), published atomically with it.
        """
        s = self.state()
        version = 0 if s is None else s["version"] + 1
        df.write.mode("overwrite").parquet(f"{self.path}/v{version}")
        pointer = {"version": version, "batch": batch, "meta": meta or {}}
        write_text(self.spark, f"{self.path}/{POINTER}", json.dumps(pointer))
        return version


def upsert_latest(
    table: VersionedTable,
    updates: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    batch: int | None = None,
    earliest: bool = False,
) -> bool:
    """Merge ``updates`` into ``table``, keeping per key the row greatest (or least) in ``order``.

    Returns False when ``batch`` was already applied. Rows equal in the keys
    and the order columns must be identical, as repeated deliveries are.
    """
    last = table.last_batch()
    if batch is not None and last is not None and batch <= last:
        return False
    current = table.read()
    combined = updates if current is None else current.unionByName(updates.select(*current.columns))
    pick = keep_least if earliest else keep_greatest
    table.commit(pick(combined, list(keys), list(order)), batch)
    return True


def merge_deliveries(
    spark: SparkSession,
    target: str,
    batches: Sequence[DataFrame],
    key: str,
    first_batch: int | None = None,
) -> DataFrame:
    """Apply delivery batches in order to the keyed table at ``target``; returns its current rows.

    Each key ends up holding its delivery with the greatest ``loaded_at``, so
    applying a delivery again changes nothing. Batches are numbered from
    ``first_batch`` only if it is given; numbers applied before are then skipped.
    """
    table = VersionedTable(spark, target)
    for i, batch in enumerate(batches):
        upsert_latest(table, batch, [key], ["loaded_at"], batch=None if first_batch is None else first_batch + i)
    return table.read()


QUARANTINE_REASONS = ("missing_portfolio_id", "missing_instrument_id", "unknown_portfolio", "unknown_instrument")


def quarantine_invalid_trades(trades: DataFrame, portfolios: DataFrame, instruments: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split raw trades into (valid, quarantine).

    Checks run in order and the first failure names the reason: a NULL
    portfolio id, a NULL instrument id, a portfolio id matching no raw
    portfolio, an instrument id matching no raw instrument. Matching is exact.
    Repeated rows are kept; every raw row lands in exactly one of the two.
    """
    known_p = portfolios.select("portfolio_id").filter(F.col("portfolio_id").isNotNull()).distinct().withColumn("_known_p", F.lit(True))
    known_i = instruments.select("instrument_id").filter(F.col("instrument_id").isNotNull()).distinct().withColumn("_known_i", F.lit(True))
    flagged = trades.join(known_p, "portfolio_id", "left").join(known_i, "instrument_id", "left")
    reason = (
        F.when(F.col("portfolio_id").isNull(), F.lit(QUARANTINE_REASONS[0]))
        .when(F.col("instrument_id").isNull(), F.lit(QUARANTINE_REASONS[1]))
        .when(F.col("_known_p").isNull(), F.lit(QUARANTINE_REASONS[2]))
        .when(F.col("_known_i").isNull(), F.lit(QUARANTINE_REASONS[3]))
    )
    checked = flagged.select(*trades.columns, reason.alias("reason"))
    valid = checked.filter(F.col("reason").isNull()).select(*trades.columns)
    quarantine = checked.filter(F.col("reason").isNotNull())
    return valid, quarantine
