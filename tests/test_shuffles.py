"""What the large tables carry through shuffles."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from fundmarts.operators import staging
from fundmarts.operators.joins import numbered
from fundmarts.plans.models import models_from
from fundmarts.sources.io import read_source, stored_bytes

from .conftest import data_dir
from .test_plans import plan_text


def _repartitioned(df) -> list[set[str]]:
    """The columns of each table that is dealt out anew."""
    found, nodes = [], [df._jdf.queryExecution().optimizedPlan()]
    while nodes:
        node = nodes.pop()
        if node.nodeName() == "RepartitionByExpression":
            output = node.output()
            found.append({output.apply(i).name() for i in range(output.size())})
        children = node.children()
        nodes += [children.apply(i) for i in range(children.size())]
    return found


def test_trades_are_shuffled_without_the_attributes_of_their_owners(spark):
    models = models_from(spark, data_dir("sf0.001"), as_of="2024-12-31")
    for name in ("int_trade_enriched", "fact_trade_activity"):
        trades = [columns for columns in _repartitioned(models[name]) if "trade_id" in columns]
        assert trades
        assert not any(columns & {"instrument_name", "counterparty_name", "portfolio_name"} for columns in trades)


def test_equal_rows_meet_before_repeats_are_dropped(spark):
    models = models_from(spark, data_dir("sf0.001"))
    for name, key in (("stg_trades", "trade_id"), ("stg_positions", "position_id"), ("stg_cashflows", "cashflow_id"), ("stg_valuations", "valuation_id")):
        assert any(key in columns for columns in _repartitioned(models[name]))


def test_a_large_table_is_dealt_to_more_tasks_than_a_small_one(spark, monkeypatch):
    trades = read_source(spark, data_dir("sf0.001"), "raw_trades")
    monkeypatch.setattr(staging, "TASK_BYTES", stored_bytes(trades) // 20)
    assert staging.stg_trades(trades).rdd.getNumPartitions() == staging.task_count(trades) >= 20


def test_staged_rows_are_dealt_once_for_the_models_built_on_them(spark):
    models = models_from(spark, data_dir("sf0.001"), as_of="2024-12-31")
    raw = {key: set(models.raw[table].columns) - {"loaded_at"} for key, table in (("trade_id", "raw_trades"), ("position_id", "raw_positions"))}
    for name, key in (("int_trade_enriched", "trade_id"), ("fact_trade_activity", "trade_id"), ("int_daily_positions", "position_id")):
        assert all(columns == raw[key] for columns in _repartitioned(models[name]) if key in columns)


def _dealt_by(df, column: str) -> list[str]:
    """The keys of every shuffle that deals rows by ``column`` and perhaps others."""
    keys = re.findall(r"hashpartitioning\((.*?), \d+\)", re.sub(r"#\d+", "", plan_text(df)))
    return [k for k in keys if column in k.split(", ")]


def test_positions_are_dealt_by_day_once_for_their_totals(spark, tmp_path):
    models = models_from(spark, data_dir("sf0.001"))
    for name in ("stg_positions", "int_daily_positions"):
        models[name].write.parquet(f"{tmp_path}/{name}")
    for name in ("stg_positions", "int_daily_positions"):
        models.replace(name, spark.read.parquet(f"{tmp_path}/{name}"))
    for name in ("int_portfolio_attribution", "fact_portfolio_pnl"):
        assert _dealt_by(models[name], "position_date") == ["portfolio_id, position_date"]


def test_instruments_of_a_day_are_counted_once_for_each_owner(spark):
    models = models_from(spark, data_dir("sf0.001"))
    held = models["int_daily_positions"].where("portfolio_id IS NOT NULL").limit(20).cache()
    twice = held.unionByName(held).unionByName(held.withColumn("fund_id", F.lit("other")))
    models.replace("int_daily_positions", twice)
    expected = twice.groupBy("portfolio_id", "fund_id", "position_date").agg(F.countDistinct("instrument_id")).collect()
    found = models["fact_portfolio_pnl"].select("portfolio_id", "fund_id", "pnl_date", "num_positions").collect()
    assert sorted(map(tuple, found), key=str) == sorted(map(tuple, expected), key=str)


def test_numbered_rows_join_back_one_to_one(spark):
    owners = numbered(spark.createDataFrame([("a", "x"), ("a", "y"), ("a", "y"), ("b", None)], "id string, name string"), "id")
    rows = spark.createDataFrame([("a",), ("b",), ("c",)], "id string").join(owners.select("id", "_id_copy"), "id")
    assert sorted((r.id, r.name or "") for r in rows.join(owners, ["id", "_id_copy"]).collect()) == [("a", "x"), ("a", "y"), ("a", "y"), ("b", "")]
