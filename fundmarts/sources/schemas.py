"""Declared schemas of the ten raw warehouse tables.

Types are declared, never inferred: money is decimal(18,2), quantities and index
levels decimal(18,4), prices decimal(18,6), benchmark returns decimal(18,8) and
rates decimal(8,4). Every column is nullable; keys are enforced only by the data
checks in :mod:`fundmarts.operators.quality`.
"""

from __future__ import annotations

from pyspark.sql.types import StructType

# Column lists of the raw tables, in file order, as Spark DDL.
RAW_DDL: dict[str, str] = {
    "raw_portfolios": (
        "portfolio_id string, portfolio_name string, strategy string, inception_date date, "
        "fund_id string, manager_name string, is_active boolean"
    ),
    "raw_positions": (
        "position_id string, portfolio_id string, instrument_id string, position_date date, "
        "quantity decimal(18,4), market_value decimal(18,2), cost_basis decimal(18,2), "
        "currency string, loaded_at timestamp"
    ),
    "raw_trades": (
        "trade_id string, portfolio_id string, instrument_id string, counterparty_id string, "
        "trade_date date, settlement_date date, trade_type string, quantity decimal(18,4), "
        "price decimal(18,6), notional_amount decimal(18,2), commission decimal(18,2), "
        "currency string, status string, loaded_at timestamp"
    ),
    "raw_instruments": (
        "instrument_id string, instrument_name string, instrument_type string, sector string, "
        "currency string, exchange string, issuer string, maturity_date date"
    ),
    "raw_counterparties": (
        "counterparty_id string, counterparty_name string, counterparty_type string, "
        "country string, credit_rating string, is_active boolean"
    ),
    "raw_cashflows": (
        "cashflow_id string, fund_id string, portfolio_id string, cashflow_date date, "
        "cashflow_type string, amount decimal(18,2), currency string, description string, "
        "investor_id string, loaded_at timestamp"
    ),
    "raw_valuations": (
        "valuation_id string, portfolio_id string, valuation_date date, "
        "gross_asset_value decimal(18,2), net_asset_value decimal(18,2), "
        "total_liabilities decimal(18,2), unrealized_pnl decimal(18,2), "
        "realized_pnl decimal(18,2), valuation_method string, loaded_at timestamp"
    ),
    "raw_benchmarks": (
        "benchmark_id string, benchmark_name string, benchmark_date date, "
        "return_daily decimal(18,8), return_mtd decimal(18,8), return_ytd decimal(18,8), "
        "benchmark_level decimal(18,4)"
    ),
    "raw_fund_structures": (
        "fund_id string, fund_name string, fund_type string, vintage_year int, "
        "committed_capital decimal(18,2), management_fee_rate decimal(8,4), "
        "carry_rate decimal(8,4), hurdle_rate decimal(8,4), gp_commitment_pct decimal(8,4), "
        "fund_currency string, fund_status string"
    ),
    "raw_dates": (
        "date_day date, is_business_day boolean, is_month_end boolean, is_quarter_end boolean, "
        "is_year_end boolean, fiscal_quarter string, fiscal_year string"
    ),
}

RAW_TABLES: tuple[str, ...] = tuple(RAW_DDL)

# Market data read beside the raw tables; one unit of base_currency is worth ``rate`` units of quote_currency.
MARKET_DDL: dict[str, str] = {
    "raw_fx_rates": "rate_date date, base_currency string, quote_currency string, rate decimal(18,8)",
}

# Tables whose rows carry the time they reached the warehouse.
TIMESTAMPED_TABLES: tuple[str, ...] = ("raw_trades", "raw_positions", "raw_cashflows", "raw_valuations")

# Declared key column of each raw table, in the order the source checks list them.
RAW_KEYS: dict[str, str] = {
    "raw_portfolios": "portfolio_id",
    "raw_positions": "position_id",
    "raw_trades": "trade_id",
    "raw_instruments": "instrument_id",
    "raw_counterparties": "counterparty_id",
    "raw_cashflows": "cashflow_id",
    "raw_valuations": "valuation_id",
    "raw_benchmarks": "benchmark_id",
    "raw_fund_structures": "fund_id",
    "raw_dates": "date_day",
}

# The benchmark series has no unique key; every other raw key is declared unique.
RAW_KEYS_NOT_UNIQUE: frozenset[str] = frozenset({"raw_benchmarks"})


def raw_schema(table: str) -> StructType:
    """The declared StructType of one raw or market data table."""
    return StructType.fromDDL((RAW_DDL | MARKET_DDL)[table])
