"""Hand-built rows for the semantics that are easy to get wrong.

All ids, names and amounts below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from fundmarts.functions.columns import fiscal_quarter, fiscal_year
from fundmarts.operators import intermediate as I
from fundmarts.operators import marts as M
from fundmarts.operators import quality as QC
from fundmarts.operators import staging as S
from fundmarts.sources.schemas import raw_schema

T0 = dt.datetime(2024, 1, 2, 3, 4, 5)


def raw(spark, table, rows):
    return spark.createDataFrame(rows, raw_schema(table))


def portfolios(spark, *rows):
    return S.stg_portfolios(raw(spark, "raw_portfolios", list(rows)))


def pf(pid, fund="FD000001", active=True):
    return (pid, f"name {pid}", "growth", dt.date(2015, 1, 1), fund, "manager", active)


def test_fiscal_labels(spark):
    df = spark.createDataFrame([(dt.date(2023, m, 15),) for m in range(1, 13)] + [(None,)], "d date")
    got = df.select(fiscal_quarter("d").alias("q"), fiscal_year("d").alias("y")).collect()
    assert [r.q for r in got] == ["Q3"] * 3 + ["Q4"] * 3 + ["Q1"] * 3 + ["Q2"] * 3 + [None]
    assert [r.y for r in got] == [2023] * 6 + [2024] * 6 + [None]


def test_staging_collapses_exact_repeats_and_keeps_variants(spark):
    rows = [pf("PF00000001"), pf("PF00000001"), pf("PF00000002"), pf("PF00000003", active=None), pf("PF00000004", active=False)]
    varied = pf("PF00000002")[:1] + ("other name",) + pf("PF00000002")[2:]
    got = portfolios(spark, *rows, varied).collect()
    assert sorted(r.portfolio_id for r in got) == ["PF00000001", "PF00000002", "PF00000002"]


def trade(tid, pid="PF00000001", iid="IN00000001", cp="CP000001", day=dt.date(2024, 1, 2), status="settled", notional="100.00", loaded=T0):
    return (tid, pid, iid, cp, day, day + dt.timedelta(days=2), "buy", D("1.0000"), D("100.000000"), D(notional), D("1.00"), "USD", status, loaded)


def test_settled_means_exactly_settled(spark):
    rows = [trade("TR1"), trade("TR2", status="Settled"), trade("TR3", status=" settled"), trade("TR4", status=None), trade("TR1")]
    got = S.stg_trades(raw(spark, "raw_trades", rows)).collect()
    assert [r.trade_id for r in got] == ["TR1"]
    assert got[0].settlement_days == 2


def _dims(spark):
    instruments = S.stg_instruments(
        raw(spark, "raw_instruments", [("IN00000001", "bond", "corporate_bond", "Tech", "USD", None, "issuer", dt.date(2030, 1, 1))]),
        as_of="2024-01-01",
    )
    counterparties = S.stg_counterparties(
        raw(spark, "raw_counterparties", [("CP000001", "bank", "bank", "US", "AA", True), ("CP000002", "gone", "bank", "US", "B", False)])
    )
    return instruments, counterparties


def test_trade_enrichment_keeps_greatest_id_and_runs_notional(spark):
    instruments, counterparties = _dims(spark)
    trades = S.stg_trades(raw(spark, "raw_trades", [
        trade("TR0001", notional="10.00"),
        trade("TR0002", notional="20.00"),
        trade("TR0003", day=dt.date(2024, 1, 3), notional="30.00"),
        trade("TR0004", day=dt.date(2024, 1, 3), cp="CP000002", notional="40.00"),
    ]))
    got = I.int_trade_enriched(trades, instruments, counterparties, portfolios(spark, pf("PF00000001"))).orderBy("trade_date").collect()
    assert [r.trade_id for r in got] == ["TR0002", "TR0003"]
    assert [r.cumulative_notional for r in got] == [D("20.00"), D("50.00")]
    assert got[0].liquidity_class == "semi_liquid"


def test_running_totals_split_by_day_match_a_plain_window(spark):
    from pyspark.sql import Window

    from fundmarts.operators.windows import running_totals

    rows = [("P1" if i % 3 else None, dt.date(2024, 1, 1 + i % 5) if i % 7 else None, f"T{i:03d}", D(i) if i % 4 else None) for i in range(60)]
    df = spark.createDataFrame(rows, "p string, d date, t string, v decimal(18,2)")
    got = running_totals(df, ["p"], "d", [F.col("t").asc()], {"run": F.col("v")}, "decimal(28,2)")
    w = Window.partitionBy("p").orderBy(F.col("d").asc_nulls_last(), "t").rowsBetween(Window.unboundedPreceding, 0)
    want = df.withColumn("run", F.sum("v").over(w).cast("decimal(28,2)"))
    assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, want.collect()), key=str)


def test_carry_above_a_flat_hurdle(spark):
    df = spark.createDataFrame(
        [("CF1", "FD1", "fund", "pe", "PF1", "p", dt.date(2024, 1, 1), "distribution", D("1.00"), "INV1",
          D("1000.00"), D("0.0200"), D("0.1775"), D("0.0825"), D("100.01"), D("200.01"), D("300.02"), 0.1)],
        "cashflow_id string, fund_id string, fund_name string, fund_type string, portfolio_id string, portfolio_name string, "
        "cashflow_date date, cashflow_type string, amount decimal(18,2), investor_id string, committed_capital decimal(18,2), "
        "management_fee_rate decimal(8,4), carry_rate decimal(8,4), hurdle_rate decimal(8,4), cumulative_called decimal(28,2), "
        "cumulative_distributed decimal(28,2), cumulative_net_cashflow decimal(28,2), pct_called double",
    )
    vals = S.stg_valuations(raw(spark, "raw_valuations", []))
    row = M.fact_cashflow_waterfall(df, vals).collect()[0]
    # (200.01 - 100.01 x 1.0825) x 0.1775 = 16.2854785625, kept to six places.
    assert row.estimated_carry == D("16.285479")
    assert row.annual_mgmt_fee == D("2.000200")
    assert row.dpi == pytest.approx(200.01 / 100.01)
    assert row.tvpi is None


def test_rolling_benchmark_compounding(spark):
    bench = S.stg_benchmarks(raw(spark, "raw_benchmarks", [
        ("BM_X", "x", dt.date(2024, m, 28), None, D(r), None, D("100.0000"))
        for m, r in ((1, "0.0621"), (2, "-0.0261"), (3, "0.0351"), (4, "-1.0000"))
    ]))
    dates = S.stg_dates(raw(spark, "raw_dates", [(dt.date(2024, m, 28), True, False, False, False, "Q3 FY2024", "FY2024") for m in (1, 2, 3, 4)]))
    got = I.int_benchmark_returns(bench, dates).orderBy("benchmark_date").collect()
    assert got[2].rolling_3m_return == pytest.approx(1.0621 * 0.9739 * 1.0351 - 1, rel=1e-12)
    assert round(got[2].rolling_3m_return, 6) == 0.070686
    assert got[3].rolling_3m_return is None
    assert got[0].rolling_12m_volatility is None


def test_daily_loss_limit_is_strict(spark):
    pnl = spark.createDataFrame(
        [(dt.date(2024, 1, 1), D("-60000000.00")), (dt.date(2024, 1, 1), D("-40000000.00")),
         (dt.date(2024, 1, 2), D("-100000000.01")), (dt.date(2024, 1, 3), None)],
        "pnl_date date, position_daily_pnl decimal(29,2)",
    )
    got = QC.daily_loss_check(pnl).collect()
    assert [(r.pnl_date, r.total_daily_pnl) for r in got] == [(dt.date(2024, 1, 2), D("-100000000.01"))]


def test_zero_cost_and_cancelling_positions(spark):
    pos = S.stg_positions(raw(spark, "raw_positions", [
        ("PS1", "PF00000001", "IN00000001", dt.date(2024, 1, 31), D("1"), D("50.00"), D("0.00"), "USD", T0),
        ("PS2", "PF00000001", "IN00000002", dt.date(2024, 1, 31), D("-1"), D("-50.00"), D("0.00"), "USD", T0),
    ]))
    assert {r.unrealized_return_pct for r in pos.collect()} == {0.0}
    summary = M.fact_portfolio_summary(portfolios(spark, pf("PF00000001")), pos).collect()[0]
    assert summary.total_market_value == D("0.00")
    assert summary.portfolio_return_pct == 0.0


def test_irr_multiple_is_null_for_a_single_day(spark):
    cfs = S.stg_cashflows(raw(spark, "raw_cashflows", [
        ("CF1", "FD1", "PF00000001", dt.date(2024, 1, 1), "capital_call", D("100.00"), "USD", None, "INV1", T0),
        ("CF2", "FD1", "PF00000001", dt.date(2024, 1, 1), "distribution", D("150.00"), "USD", None, "INV1", T0),
        ("CF3", "FD1", "PF00000002", dt.date(2024, 1, 1), "distribution", D("50.00"), "USD", None, "INV1", T0),
    ]))
    vals = S.stg_valuations(raw(spark, "raw_valuations", []))
    got = {r.portfolio_id: r for r in I.int_irr_calculations(cfs, vals, portfolios(spark, pf("PF00000001"))).collect()}
    assert got["PF00000001"].tvpi == 1.5 and got["PF00000001"].approx_irr is None
    assert got["PF00000002"].dpi is None and got["PF00000002"].total_invested == D("0.00")
    assert math.isclose(got["PF00000001"].investment_years, 0.0)
