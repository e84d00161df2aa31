"""One small fund followed through the models, with every expected figure worked out by hand.

All ids, names and amounts are made up. The rows include what each model has to
leave out or keep: a date off the calendar, an unknown instrument and
counterparty, a restated valuation, an inactive portfolio, another benchmark.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from fundmarts.plans.models import ModelSet
from fundmarts.sources.schemas import RAW_TABLES, raw_schema

JAN, FEB, MAR = dt.date(2024, 1, 31), dt.date(2024, 2, 29), dt.date(2024, 3, 31)
LOADED = dt.datetime(2024, 4, 1)


def _rows(table: str, columns: str, *rows: tuple) -> list[tuple]:
    """Full raw rows from a few columns; numbers become decimals where the table has them."""
    fields = {f.name: f.dataType.typeName() for f in raw_schema(table)}
    full = []
    for row in rows:
        given = dict(zip(columns.split(), row)) | ({"loaded_at": LOADED} if "loaded_at" in fields else {})
        full.append(tuple(Decimal(str(v)) if v is not None and fields[c] == "decimal" else v for c in fields for v in [given.get(c)]))
    return full


#: The columns given of each table, and its rows.
TABLES = {
    "raw_fund_structures": ("fund_id fund_name committed_capital carry_rate hurdle_rate", ("F", "Fund", 1000, 0.2, 0.08)),
    "raw_portfolios": (
        "portfolio_id portfolio_name fund_id is_active", ("P1", "One", "F", True), ("P2", "Two", "F", True), ("P3", "Gone", "F", False)
    ),
    "raw_instruments": ("instrument_id instrument_type sector", ("A", "equity", "tech"), ("B", "corporate_bond", "finance")),
    "raw_counterparties": ("counterparty_id is_active", ("C", True)),
    "raw_dates": (
        "date_day is_business_day is_month_end is_quarter_end is_year_end fiscal_quarter fiscal_year",
        *((d, True, True, d == MAR, False, "Q3 FY2024", "FY2024") for d in (JAN, FEB, MAR)),
    ),
    "raw_benchmarks": (
        "benchmark_id benchmark_name benchmark_date return_mtd return_ytd", ("BM_SP500", "Index", FEB, 0.1, 0.2), ("BM_HY", "Other", FEB, 0.5, 0.6)
    ),
    "raw_positions": (
        "position_id portfolio_id instrument_id position_date market_value cost_basis",
        ("X1", "P1", "A", JAN, 100, 80), ("X2", "P1", "B", JAN, 100, 120), ("X3", "P1", "A", FEB, 150, 80),
        ("X4", "P1", "B", dt.date(2024, 2, 10), 500, 500), ("X5", "P1", "unknown", FEB, 50, 50), ("X6", "P2", "A", FEB, -40, -50), ("X7", "P3", "A", FEB, 900, 900),
    ),
    "raw_trades": (
        "trade_id portfolio_id instrument_id counterparty_id trade_date settlement_date trade_type notional_amount commission status",
        ("T1", "P1", "A", "C", FEB, MAR, "buy", 50, 1, "settled"), ("T2", "P1", "A", "C", FEB, MAR, "sell_short", -20, 2, "settled"),
        ("T3", "P1", "A", "unknown", FEB, MAR, "buy", 5, 1, "settled"), ("T4", "P1", "A", "C", FEB, MAR, "buy", 70, 1, "pending"),
    ),
    "raw_valuations": (
        "valuation_id portfolio_id valuation_date net_asset_value gross_asset_value",
        ("V1", "P1", JAN, 100, 110), ("V2", "P1", JAN, 120, 130), ("V3", "P1", MAR, 150, 155), ("V4", "P2", MAR, 30, 30), ("V5", "P3", MAR, 999, 999),
    ),
    "raw_cashflows": (
        "cashflow_id fund_id portfolio_id cashflow_date cashflow_type amount",
        ("C1", "F", "P1", JAN, "capital_call", 200), ("C2", "F", "P1", dt.date(2024, 2, 15), "management_fee", -4), ("C3", "F", "P1", MAR, "distribution", 50),
    ),
}


@pytest.fixture(scope="module")
def models(spark):
    return ModelSet({t: spark.createDataFrame(_rows(t, *TABLES[t]), raw_schema(t)) for t in RAW_TABLES}, as_of="2024-04-01", last_n=1)


def _values(df, columns: str) -> list[tuple]:
    return [tuple(float(v) if isinstance(v, Decimal) else v for v in r) for r in df.select(*columns.split()).collect()]


EXPECTED = {
    "int_daily_positions": (
        "position_id prev_market_value daily_pnl portfolio_total_mv weight_in_portfolio fiscal_quarter",
        [("X1", None, 20, 200, 0.5, "Q3 FY2024"), ("X2", None, -20, 200, 0.5, "Q3 FY2024"), ("X3", 100, 50, 150, 1, "Q3 FY2024"), ("X6", None, 10, -40, 1, "Q3 FY2024")],
    ),
    "int_valuation_enriched": (
        "valuation_id prev_nav nav_return_pct days_between_valuations rn", [("V2", None, None, None, 1), ("V3", 120, 0.25, 60, 1), ("V4", None, None, None, 1)],
    ),
    "int_fund_nav": (
        "valuation_date fund_nav fund_gav num_portfolios prev_fund_nav fund_nav_return tvpi_gross",
        [(JAN, 220, 240, 1, None, None, 0.22), (MAR, 180, 185, 2, 220, -40 / 220, 0.18)],
    ),
    "fact_portfolio_pnl": (
        "portfolio_id pnl_date position_daily_pnl total_market_value num_positions total_traded_notional total_commissions num_trades cumulative_pnl",
        [("P1", JAN, 0, 200, 2, 0, 0, 0, 0), ("P1", FEB, 50, 150, 1, 35, 4, 3, 50), ("P2", FEB, 10, -40, 1, 0, 0, 0, 10)],
    ),
    "fact_fund_performance": (
        "valuation_date fund_nav period_calls period_distributions period_fees period_net_cashflow", [(JAN, 220, 200, 0, 0, 200), (MAR, 180, 0, 50, 0, 50)],
    ),
    "fact_portfolio_attribution": (
        "portfolio_id position_date sector sector_mv benchmark_return sector_active_return portfolio_return",
        [
            ("P1", JAN, "finance", 100, None, -0.1, 0), ("P1", JAN, "tech", 100, None, 0.1, 0), ("P1", dt.date(2024, 2, 10), "finance", 500, None, 0, 0),
            ("P1", FEB, "tech", 150, 0.1, 70 / 150 - 0.1, 70 / 150), ("P2", FEB, "tech", -40, 0.1, -0.25 - 0.1, -0.25),
        ],
    ),
}
ORDERED = {
    "report_portfolio_overview": (
        "portfolio_id reporting_date num_positions total_market_value total_unrealized_pnl portfolio_return_pct fiscal_quarter fiscal_year",
        [("P1", FEB, 2, 200, 70, 70 / 130, "Q3", 2024), ("P2", FEB, 1, -40, 10, 0.2, "Q3", 2024)],
    ),
    "report_daily_pnl": (
        "portfolio_id pnl_date cumulative_pnl benchmark_name benchmark_return_mtd benchmark_return_ytd daily_return_pct",
        [("P1", FEB, 50, "Index", 0.1, 0.2, 50 / 150), ("P2", FEB, 10, "Index", 0.1, 0.2, -0.25)],
    ),
    "report_ic_dashboard": (
        "portfolio_id latest_valuation_date fund_nav latest_nav_return carry_rate portfolio_mv portfolio_num_positions reporting_fiscal_quarter",
        [("P1", MAR, 180, -40 / 220, 0.2, 200, 2, "Q3"), ("P2", MAR, 180, -40 / 220, 0.2, -40, 1, "Q3")],
    ),
    "report_lp_quarterly": (
        "portfolio_id quarter_start fiscal_quarter quarter_calls quarter_distributions quarter_fees quarter_net quarter_end_nav quarterly_drawdown_rate nav_to_commitment_ratio",
        [("P1", dt.date(2024, 1, 1), "Q3", 200, 50, -4, 246, 150, 0.2, 0.15)],
    ),
}


@pytest.mark.parametrize("name", [*EXPECTED, *ORDERED])
def test_figures_worked_out_by_hand(models, name):
    columns, expected = (EXPECTED | ORDERED)[name]
    rows = _values(models[name], columns)
    rows = rows if name in ORDERED else sorted(rows, key=lambda r: [str(v) for v in r[:3]])
    assert len(rows) == len(expected)
    for row, want in zip(rows, expected):
        assert row == tuple(pytest.approx(w) if isinstance(w, float) else w for w in want)


def test_lifetime_figures_repeat_on_every_date_of_a_fund(models):
    first, last = models["fact_fund_performance"].select("fund_total_invested", "fund_total_distributed", "fund_tvpi", "fund_dpi").collect()
    assert first == last and first.fund_total_invested > 0
