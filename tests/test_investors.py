"""Worked examples of investor figures, and the stored PnL under late and repeated deliveries.

All amounts and dates are made up for these tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from fundmarts.operators import currency as C
from fundmarts.operators import investors as INV
from fundmarts.plans import queries as Q
from fundmarts.sources.io import table_path
from fundmarts.sources.merge import VersionedTable
from fundmarts.sources.schemas import raw_schema

from .conftest import data_dir

D = dt.date


def cashflows(spark, rows):
    """Cashflows from (id, fund, portfolio, date, type, amount)."""
    full = [(i, f, p, d, t, None if a is None else Decimal(a), "USD", None, None, dt.datetime(2024, 1, 1)) for i, f, p, d, t, a in rows]
    return spark.createDataFrame(full, raw_schema("raw_cashflows"))


def test_return_ignores_a_call_halfway_through_the_period(spark):
    valuations = spark.createDataFrame(
        [
            ("P", D(2024, 1, 1), Decimal(100), None, None),
            ("P", D(2024, 1, 11), Decimal(230), Decimal(100), 10),
            ("P", D(2024, 1, 21), Decimal(115), Decimal(230), 10),
        ],
        "portfolio_id string, valuation_date date, net_asset_value decimal(18,2), prev_nav decimal(18,2), days_between_valuations int",
    )
    flows = cashflows(spark, [
        ("a", "F", "P", D(2024, 1, 1), "capital_call", 999),  # on the start date: belongs to the period before
        ("b", "F", "P", D(2024, 1, 6), "capital_call", -100),
        ("c", "F", "P", D(2024, 1, 21), "distribution", 115),
        ("d", "F", "P", D(2024, 1, 8), "management_fee", 50),
        ("e", "F", "P", D(2024, 2, 1), "capital_call", 70),  # after the last valuation
    ])
    rows = INV.portfolio_time_weighted_return(valuations, flows).orderBy("valuation_date").collect()
    assert [r.start_date for r in rows] == [D(2024, 1, 1), D(2024, 1, 11)]
    assert [r.net_flow for r in rows] == [100, -115]
    assert [r.period_return for r in rows] == pytest.approx([30 / 150, 0.0])
    assert [r.linked_return for r in rows] == pytest.approx([0.2, 0.2])


def test_forecast_of_equal_quarters_is_that_amount(spark):
    starts = [D(y, m, 15) for y in (2023, 2024) for m in (1, 4, 7, 10)]
    flows = cashflows(spark, [(str(d), "F", "P", d, "capital_call", -40) for d in starts])
    rows = INV.fund_cashflow_forecast(flows, as_of="2024-12-31").orderBy("quarter_start").collect()
    assert [r.quarter_start for r in rows] == [D(2025, m, 1) for m in (1, 4, 7, 10)]
    for r in rows:
        assert r.expected_calls == pytest.approx(40) and r.call_pace == 40
        assert r.expected_distributions == r.distribution_pace == 0


def test_a_quarter_without_a_fee_is_a_difference(spark):
    funds = spark.createDataFrame(
        [("F", Decimal("1000.02"), Decimal("0.0200")), ("G", None, Decimal("0.0200"))],
        "fund_id string, committed_capital decimal(18,2), management_fee_rate decimal(8,4)",
    )
    flows = cashflows(spark, [
        ("a", "F", "P", D(2024, 1, 5), "management_fee", -5),
        ("b", "F", "P", D(2024, 9, 5), "capital_call", 7),
        ("c", "G", "P", D(2024, 9, 5), "management_fee", 7),
    ])
    rows = {(r.fund_id, r.quarter_start): (r.accrued_fee, r.charged_fee, r.difference) for r in INV.fund_fee_accrual(funds, flows).collect()}
    assert rows == {
        ("F", D(2024, 1, 1)): (5, 5, 0),
        ("F", D(2024, 4, 1)): (5, 0, -5),
        ("F", D(2024, 7, 1)): (5, 0, -5),
        ("G", D(2024, 7, 1)): (None, 7, None),
    }


def test_rate_is_the_latest_known_one(spark):
    rates = spark.createDataFrame(
        [(D(2024, 1, 1), "EUR", "USD", Decimal("1.1")), (D(2024, 1, 3), "EUR", "USD", None), (D(2024, 1, 5), "EUR", "USD", Decimal("1.3")),
         (D(2024, 1, 2), "EUR", "GBP", Decimal("9"))],
        raw_schema("raw_fx_rates"),
    )
    days = spark.createDataFrame(
        [("EUR", D(2023, 12, 31)), ("EUR", D(2024, 1, 4)), ("EUR", D(2024, 1, 5)), ("eur", D(2024, 1, 5)), ("USD", D(2024, 1, 5)), (None, None)],
        "currency string, day date",
    )
    found = {(r.currency, r.day): r.rate for r in C.rates_on(days, rates, "USD").collect()}
    assert found == {("EUR", D(2024, 1, 4)): Decimal("1.1"), ("EUR", D(2024, 1, 5)): Decimal("1.3")}


def _same_rows(a, b) -> bool:
    return sorted(map(str, a.collect())) == sorted(map(str, b.collect()))


def test_stored_pnl_does_not_depend_on_the_batches(spark, odd, tmp_path):
    """Deliveries split in three, one applied twice, give the table built from all rows at once."""
    tables = ("raw_trades", "raw_positions", "raw_instruments", "raw_portfolios", "raw_dates")
    raw = {t: spark.read.schema(raw_schema(t)).parquet(table_path(odd, t)) for t in tables}
    target = str(tmp_path / "pnl")
    for n, upto in enumerate(("2023-06-01", "2024-03-01", "2024-03-01", "2100-01-01")):
        batch = str(tmp_path / f"batch{n}")
        for t, df in raw.items():
            (df.filter(F.col("loaded_at") < upto) if "loaded_at" in df.columns and t in tables[:2] else df).write.parquet(table_path(batch, t))
        stored = Q.incremental_pnl_refresh(spark, batch, target, since="2022-01-01T00:00:00+00:00")
    assert _same_rows(stored, Q.fact_portfolio_pnl(spark, odd))
    assert VersionedTable(spark, target).state()["version"] >= 3


def test_failed_refresh_leaves_the_stored_pnl(spark, odd, tmp_path, monkeypatch):
    target = str(tmp_path / "pnl")
    commit = VersionedTable.commit
    monkeypatch.setattr(VersionedTable, "commit", lambda self, df, **kw: commit(self, df, **kw) if self.state() is None else 1 / 0)
    with pytest.raises(ZeroDivisionError):
        Q.incremental_pnl_refresh(spark, odd, target)
    assert VersionedTable(spark, target).read().count() > 0
    monkeypatch.undo()
    assert _same_rows(Q.incremental_pnl_refresh(spark, odd, target), Q.fact_portfolio_pnl(spark, odd))


def _carry(nav, terms, flows, end):
    """Balance, excess and carry of one fund, day by day of its flows."""
    if terms.hurdle_rate is None:
        return None, None, 0.0
    balance = excess = 0.0
    before, by_day = None, {}
    for r in flows:
        by_day.setdefault(r.cashflow_date, []).append(r)
    for day in [*sorted(d for d in by_day if d <= end), end]:
        balance *= (1 + float(terms.hurdle_rate)) ** ((day - (before or day)).days / 365)
        rows = by_day.pop(day, [])
        balance += sum(abs(float(r.amount or 0)) for r in rows if r.cashflow_type == "capital_call")
        paid = sum(abs(float(r.amount or 0)) for r in rows if r.cashflow_type == "distribution")
        excess += max(0.0, paid - balance)
        balance, before = max(0.0, balance - paid), day
    if terms.carry_rate is None or nav is None:
        return balance, excess, None
    return balance, excess, float(terms.carry_rate) * (excess + max(0.0, float(nav) - balance))


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_carry_equals_a_day_by_day_account(spark, tables):
    source = data_dir(tables)
    funds = {r.fund_id: r for r in Q.stg_fund_structures(spark, source).collect()}
    flows = [r for r in INV.current_cashflows(spark.read.parquet(f"{source}/raw_cashflows.parquet")).collect() if r.cashflow_date]
    expected = {
        (r.fund_id, r.as_of_date): _carry(r.fund_nav, funds[r.fund_id], [f for f in flows if f.fund_id == r.fund_id], r.as_of_date)
        for r in Q.asof_fund_nav(spark, source).collect() if r.fund_id in funds
    }
    rows = Q.fund_carry_accrual(spark, source).collect()
    assert len(rows) == len(expected) > 0
    for r in rows:
        for got, want in zip((r.hurdle_balance, r.excess_distributed, r.accrued_carry), expected[r.fund_id, r.as_of_date]):
            assert got == want if want is None else got == pytest.approx(want, rel=1e-9, abs=1e-4)


def test_excess_begins_where_the_hurdle_is_met(spark):
    """A call of 100 grows by 10 % in a year; 150 paid back is 40 too much, and the next call starts anew."""
    flows = cashflows(spark, [
        ("a", "F", "P", D(2021, 1, 1), "capital_call", -100), ("b", "F", "P", D(2022, 1, 1), "distribution", 150),
        ("c", "F", "P", D(2022, 1, 1), "Distribution", 999), ("d", "F", "P", D(2022, 6, 1), "capital_call", 10),
    ])
    navs = spark.createDataFrame([("F", D(2022, 3, 31), Decimal(20)), ("F", D(2022, 6, 1), Decimal(25))], "fund_id string, as_of_date date, fund_nav decimal(28,2)")
    funds = spark.createDataFrame([("F", Decimal("0.1"), Decimal("0.2"))], "fund_id string, hurdle_rate decimal(8,4), carry_rate decimal(8,4)")
    first, second = INV.fund_carry_accrual(navs, funds, flows).orderBy("as_of_date").collect()
    assert tuple(first)[3:] == pytest.approx((0, 40, 0.2 * 60)) and tuple(second)[3:] == pytest.approx((10, 40, 0.2 * 55))


def test_ownership_and_closing_values_add_up(spark):
    rows = Q.investor_statements(spark, data_dir("sf0.01"))
    sums = rows.filter("ownership IS NOT NULL").groupBy("fund_id", "as_of_date").agg(F.sum("ownership").alias("owned"), F.sum("closing_nav").alias("value"))
    for r in sums.join(Q.asof_fund_nav(spark, data_dir("sf0.01")), ["fund_id", "as_of_date"]).collect():
        assert r.owned == pytest.approx(1) and (r.fund_nav is None or r.value == pytest.approx(float(r.fund_nav)))


def test_the_day_a_report_was_sent_is_that_in_utc(spark):
    days = ("2024-08-15T00:00:00+00:00", "2024-08-14T20:00:00-04:00", "2024-08-15T09:00:00+09:00")
    first, *others = (sorted(map(str, Q.lp_report_restatements(spark, data_dir("sf0.01"), sent_at=t).collect())) for t in days)
    assert first and others == [first, first]
