"""Upserts do not depend on batch boundaries or replays; quarantine and valid trades partition the raw rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from fundmarts.plans import queries
from fundmarts.sources.io import read_model, read_raw_tables
from fundmarts.sources.merge import VersionedTable, merge_deliveries, quarantine_invalid_trades, upsert_latest

from .conftest import data_dir


def _rows(df):
    return sorted(map(str, df.collect()))


def test_merge_result_is_independent_of_batching(spark, tmp_path):
    trades = read_raw_tables(spark, data_dir("odd"), ("raw_trades",))["raw_trades"]
    cut = trades.agg(F.expr("percentile_approx(loaded_at, 0.5)")).collect()[0][0]
    one = merge_deliveries(spark, str(tmp_path / "one"), [trades], "trade_id")
    two = merge_deliveries(
        spark, str(tmp_path / "two"), [trades.filter(F.col("loaded_at") <= cut), trades.filter(F.col("loaded_at") > cut)], "trade_id"
    )
    assert one.count() == trades.select("trade_id").distinct().count()
    assert _rows(one) == _rows(two)


def test_reapplying_a_batch_changes_nothing(spark, tmp_path):
    cashflows = read_raw_tables(spark, data_dir("odd"), ("raw_cashflows",))["raw_cashflows"]
    table = VersionedTable(spark, str(tmp_path / "cf"))
    assert upsert_latest(table, cashflows, ["cashflow_id"], ["loaded_at"], batch=0)
    before = _rows(table.read())
    assert not upsert_latest(table, cashflows, ["cashflow_id"], ["loaded_at"], batch=0)
    assert upsert_latest(table, cashflows, ["cashflow_id"], ["loaded_at"], batch=1)
    assert _rows(table.read()) == before
    assert table.state()["version"] == 1


def test_quarantine_and_valid_rows_cover_every_raw_row_once(spark):
    raw = read_raw_tables(spark, data_dir("odd"), ("raw_trades", "raw_portfolios", "raw_instruments"))
    valid, quarantine = quarantine_invalid_trades(raw["raw_trades"], raw["raw_portfolios"], raw["raw_instruments"])
    together = valid.unionByName(quarantine.drop("reason"))
    assert _rows(together) == _rows(raw["raw_trades"])
    reasons = {r.reason for r in quarantine.select("reason").distinct().collect()}
    assert reasons <= {"missing_portfolio_id", "missing_instrument_id", "unknown_portfolio", "unknown_instrument"}
    assert quarantine.filter(F.col("portfolio_id").isNull() & (F.col("reason") != "missing_portfolio_id")).count() == 0


@pytest.mark.parametrize("query, table, key", [("merge_trade_updates", "raw_trades", "trade_id"), ("merge_cashflow_updates", "raw_cashflows", "cashflow_id")])
def test_later_deliveries_on_one_target_are_applied(spark, tmp_path, query, table, key):
    rows = read_raw_tables(spark, data_dir("odd"), (table,))[table].where(f"{key} IS NOT NULL")
    cut = rows.agg(F.expr("percentile_approx(loaded_at, 0.5)")).collect()[0][0]
    rows.filter(F.col("loaded_at") <= cut).write.parquet(str(tmp_path / "first" / f"{table}.parquet"))
    rows.filter(F.col("loaded_at") > cut).write.parquet(str(tmp_path / "second" / f"{table}.parquet"))
    merge, target = getattr(queries, query), str(tmp_path / "target")
    merge(spark, str(tmp_path / "first"), target)
    merged = _rows(merge(spark, str(tmp_path / "second"), target))
    assert merged == _rows(merge_deliveries(spark, str(tmp_path / "at-once"), [rows], key))
    assert _rows(merge(spark, str(tmp_path / "first"), target)) == merged


def test_valid_and_quarantined_trades_are_published_together(spark, odd, tmp_path):
    target = str(tmp_path / "split")
    queries.quarantine_invalid_trades(spark, odd, target)
    again = queries.quarantine_invalid_trades(spark, odd, target)
    total = read_raw_tables(spark, odd, ("raw_trades",))["raw_trades"].count()
    assert again.count() + read_model(spark, target, "valid_trades").count() == total
