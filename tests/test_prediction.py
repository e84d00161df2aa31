"""Forecast and risk-score checks: held-out accuracy, a brute-force model, and a planted signal."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from decimal import Decimal as D

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from fundmarts.operators.intermediate import int_valuation_enriched
from fundmarts.operators.prediction import nav_forecast, trade_failure_risk
from fundmarts.plans.models import models_from
from fundmarts.sources.io import read_raw_tables
from fundmarts.sources.schemas import raw_schema

from .conftest import data_dir


def test_nav_forecast_is_no_worse_than_flat_on_held_out_quarters(spark):
    m = models_from(spark, data_dir("sf0.01"))
    vals = m["stg_valuations"]
    last = vals.filter(F.col("valuation_date").isNotNull()).groupBy("portfolio_id").agg(F.max("valuation_date").alias("_last"))
    history = vals.join(last, "portfolio_id").filter(F.col("valuation_date") < F.col("_last")).drop("_last")
    actual = vals.join(last, "portfolio_id").filter(F.col("valuation_date") == F.col("_last")).groupBy("portfolio_id").agg(
        F.max("net_asset_value").alias("actual")
    )
    forecast = nav_forecast(int_valuation_enriched(history, m["stg_portfolios"]), m["stg_benchmarks"], m["int_benchmark_returns"])
    rows = forecast.join(actual, "portfolio_id").filter(F.col("actual") != 0).collect()
    assert rows
    model = sum(abs(float(r.forecast_nav) / float(r.actual) - 1) for r in rows) / len(rows)
    flat = sum(abs(float(r.last_nav) / float(r.actual) - 1) for r in rows) / len(rows)
    assert model <= 1.1 * flat
    assert all(r.forecast_date > r.last_valuation_date for r in rows)


def _brute_force_scores(source: str) -> dict[str, float]:
    trades = pq.read_table(f"{source}/raw_trades.parquet").to_pylist()
    cps = {r["counterparty_id"]: r["credit_rating"] for r in pq.read_table(f"{source}/raw_counterparties.parquet").to_pylist()}
    ins = {r["instrument_id"]: r["instrument_type"] for r in pq.read_table(f"{source}/raw_instruments.parquet").to_pylist()}
    current = {}
    for t in trades:
        key = t["trade_id"]
        if key not in current or t["loaded_at"] > current[key]["loaded_at"]:
            current[key] = t

    def features(t):
        lag = None if t["settlement_date"] is None or t["trade_date"] is None else (t["settlement_date"] - t["trade_date"]).days
        window = "undated" if lag is None else "before_trade" if lag < 0 else "standard" if lag <= 2 else "extended" if lag <= 5 else "long"
        weekday = "unknown" if t["trade_date"] is None else str(t["trade_date"].isoweekday() % 7 + 1)
        return {
            "counterparty": t["counterparty_id"] or "unknown",
            "credit_rating": cps.get(t["counterparty_id"]) or "unknown",
            "instrument_type": ins.get(t["instrument_id"]) or "unknown",
            "trade_type": t["trade_type"] or "unknown",
            "settlement_window": window,
            "weekday": weekday,
        }

    labelled = [(features(t), t["status"] == "failed") for t in current.values() if t["status"] in ("failed", "settled")]
    n_fail = sum(f for _, f in labelled)
    n_ok = len(labelled) - n_fail
    counts = Counter()
    for feats, failed in labelled:
        for k, v in feats.items():
            counts[(k, v, failed)] += 1
    levels = Counter(k for (k, v, failed) in {(k, v, None) for (k, v, _) in counts})
    scores = {}
    for t in current.values():
        if t["status"] != "pending":
            continue
        evidence = math.log((n_fail + 1) / (n_ok + 1))
        for k, v in features(t).items():
            evidence += math.log((counts[(k, v, True)] + 1) / (n_fail + levels[k])) - math.log((counts[(k, v, False)] + 1) / (n_ok + levels[k]))
        scores[t["trade_id"]] = 1 / (1 + math.exp(-evidence))
    return scores


def test_failure_scores_match_a_brute_force_naive_bayes(spark):
    source = data_dir("odd")
    raw = read_raw_tables(spark, source, ("raw_trades", "raw_counterparties", "raw_instruments"))
    got = {r.trade_id: r.failure_probability for r in trade_failure_risk(raw["raw_trades"], raw["raw_counterparties"], raw["raw_instruments"]).collect()}
    want = _brute_force_scores(source)
    assert got.keys() == want.keys()
    assert all(math.isclose(got[k], want[k], rel_tol=1e-9) for k in want)


def test_a_counterparty_that_keeps_failing_scores_higher(spark):
    # Made-up trades: CP000001 fails four times in five, CP000002 almost never.
    day = dt.date(2024, 3, 4)
    loaded = dt.datetime(2024, 3, 5, 9)

    def t(i, cp, status):
        return (f"TR{i:06d}", "PF00000001", "IN00000001", cp, day, day + dt.timedelta(days=2), "buy", D("1"), D("1"),
                D("100.00"), D("1.00"), "USD", status, loaded)

    rows = [t(i, "CP000001", "failed" if i % 5 else "settled") for i in range(50)]
    rows += [t(100 + i, "CP000002", "failed" if i == 0 else "settled") for i in range(50)]
    rows += [t(900, "CP000001", "pending"), t(901, "CP000002", "pending")]
    trades = spark.createDataFrame(rows, raw_schema("raw_trades"))
    cps = spark.createDataFrame([("CP000001", "a", "bank", "US", "BB", True), ("CP000002", "b", "bank", "US", "BB", True)], raw_schema("raw_counterparties"))
    ins = spark.createDataFrame([("IN00000001", "x", "equity", "Tech", "USD", "X", "i", None)], raw_schema("raw_instruments"))
    scores = {r.counterparty_id: r for r in trade_failure_risk(trades, cps, ins).collect()}
    assert scores["CP000001"].failure_probability > 0.5 > scores["CP000002"].failure_probability
    assert scores["CP000001"].risk_band == "high"


def test_an_old_benchmark_value_still_counts(spark):
    m = models_from(spark, data_dir("sf0.01"))
    valued, returns = m["int_valuation_enriched"], m["int_benchmark_returns"]
    old = returns.where("benchmark_date < DATE'2022-01-01'")
    forecast = lambda r: nav_forecast(valued, m["stg_benchmarks"], r, min_r_squared=0.0, min_fit_points=3).where("method = 'benchmark_beta'").count()
    assert forecast(old) == forecast(returns) > 0
