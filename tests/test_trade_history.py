"""The trade history does not depend on how deliveries arrive, and gives the trade book of any time."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from fundmarts.operators.windows import keep_greatest
from fundmarts.plans.history import record_deliveries, trade_versions
from fundmarts.sources.merge import VersionedTable
from fundmarts.sources.schemas import raw_schema


def _deliveries(spark, rows):
    """Made-up deliveries of (trade id, quantity, status, day loaded)."""
    small = spark.createDataFrame(rows, "trade_id string, quantity int, status string, day int")
    given = {"trade_id": F.col("trade_id"), "quantity": F.col("quantity"), "status": F.col("status"),
             "loaded_at": F.timestamp_seconds(F.col("day") * 86400)}
    return small.select(*[given.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in raw_schema("raw_trades")])


ROWS = [
    ("A", 5, "pending", 1), ("A", 5, "pending", 1), ("A", 5, "settled", 2), ("A", 5, "settled", 3), ("A", 7, "settled ", 4), ("A", 5, "settled", 5),
    ("B", None, None, 2), ("B", None, None, 4), ("B", 0, None, 6),
    ("C", 1, "settled", 3),
]


def _versions(table):
    day = [F.unix_timestamp(c) / 86400 for c in ("valid_from", "valid_to")]
    rows = trade_versions(table).select("trade_id", "version", "quantity", "status", *day, "changed_columns").collect()
    return sorted((r[0], r[1], r[2] if r[2] is None else int(r[2]), *r[3:]) for r in rows)


EXPECTED = [
    ("A", 1, 5, "pending", 1, 2, None), ("A", 2, 5, "settled", 2, 4, ["status"]),
    ("A", 3, 7, "settled ", 4, 5, ["quantity", "status"]), ("A", 4, 5, "settled", 5, None, ["quantity", "status"]),
    ("B", 1, None, None, 2, 6, None), ("B", 2, 0, None, 6, None, ["quantity"]),
    ("C", 1, 1, "settled", 3, None, None),
]


@pytest.mark.parametrize("batches", [[ROWS], [ROWS[:4], ROWS[4:]], [ROWS[4:], ROWS[:1], ROWS[3:4], ROWS[:4]], [ROWS, ROWS]])
def test_history_is_the_same_however_deliveries_arrive(spark, tmp_path, batches):
    table = VersionedTable(spark, str(tmp_path))
    for batch in batches:
        record_deliveries(table, _deliveries(spark, batch))
    assert _versions(table) == EXPECTED


def test_a_run_writes_only_the_trades_it_brings(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path))
    record_deliveries(table, _deliveries(spark, ROWS))
    record_deliveries(table, _deliveries(spark, [("C", 2, "settled", 9)]))
    assert {r.trade_id for r in table.read().select("trade_id").collect()} == {"C"}


def test_versions_valid_at_a_time_are_the_trade_book_of_that_time(spark, tmp_path):
    table, deliveries = VersionedTable(spark, str(tmp_path)), _deliveries(spark, ROWS)
    record_deliveries(table, deliveries)
    columns = [c for c in deliveries.columns if c != "loaded_at"]
    for day in range(8):
        time = F.timestamp_seconds(F.lit(day * 86400))
        valid = trade_versions(table).filter((F.col("valid_from") <= time) & (F.col("valid_to").isNull() | (F.col("valid_to") > time)))
        book = keep_greatest(deliveries.filter(F.col("loaded_at") <= time), ["trade_id"], ["loaded_at"])
        assert sorted(map(str, valid.select(*columns).collect())) == sorted(map(str, book.select(*columns).collect()))
