"""Every model returns its declared columns, in order, with their declared types."""

from __future__ import annotations

import pytest
from pyspark.sql.types import StructType

from fundmarts.plans import queries as Q

from .conftest import data_dir

# Declared output schema of each model, as Spark DDL.
DECLARED = {
    "stg_portfolios": "portfolio_id string, portfolio_name string, strategy string, inception_date date, fund_id string, manager_name string, is_active boolean, inception_fiscal_quarter string",
    "stg_positions": "position_id string, portfolio_id string, instrument_id string, position_date date, quantity decimal(18,4), market_value decimal(18,2), cost_basis decimal(18,2), currency string, unrealized_gain_loss decimal(19,2), unrealized_return_pct double",
    "stg_trades": "trade_id string, portfolio_id string, instrument_id string, counterparty_id string, trade_date date, settlement_date date, trade_type string, quantity decimal(18,4), price decimal(18,6), notional_amount decimal(18,2), commission decimal(18,2), currency string, status string, trade_fiscal_quarter string, settlement_days int",
    "stg_instruments": "instrument_id string, instrument_name string, instrument_type string, sector string, currency string, exchange string, issuer string, maturity_date date, days_to_maturity int, liquidity_class string",
    "stg_counterparties": "counterparty_id string, counterparty_name string, counterparty_type string, country string, credit_rating string, is_active boolean",
    "stg_cashflows": "cashflow_id string, fund_id string, portfolio_id string, cashflow_date date, cashflow_type string, amount decimal(18,2), currency string, description string, investor_id string, cashflow_fiscal_quarter string, cashflow_year int",
    "stg_valuations": "valuation_id string, portfolio_id string, valuation_date date, gross_asset_value decimal(18,2), net_asset_value decimal(18,2), total_liabilities decimal(18,2), unrealized_pnl decimal(18,2), realized_pnl decimal(18,2), valuation_method string, valuation_fiscal_quarter string",
    "stg_benchmarks": "benchmark_id string, benchmark_name string, benchmark_date date, return_daily decimal(18,8), return_mtd decimal(18,8), return_ytd decimal(18,8), benchmark_level decimal(18,4), benchmark_fiscal_quarter string",
    "stg_fund_structures": "fund_id string, fund_name string, fund_type string, vintage_year int, committed_capital decimal(18,2), management_fee_rate decimal(8,4), carry_rate decimal(8,4), hurdle_rate decimal(8,4), gp_commitment_pct decimal(8,4), fund_currency string, fund_status string",
    "stg_dates": "date_day date, is_business_day boolean, is_month_end boolean, is_quarter_end boolean, is_year_end boolean, fiscal_quarter string, fiscal_year string, month_start date, quarter_start date, calendar_month int, calendar_year int",
    "int_trade_enriched": "trade_id string, portfolio_id string, portfolio_name string, strategy string, manager_name string, instrument_id string, instrument_name string, instrument_type string, sector string, liquidity_class string, counterparty_id string, counterparty_name string, counterparty_type string, credit_rating string, trade_date date, settlement_date date, trade_type string, quantity decimal(18,4), price decimal(18,6), notional_amount decimal(18,2), commission decimal(18,2), currency string, fiscal_quarter string, settlement_days int, cumulative_notional decimal(28,2)",
    "int_daily_positions": "position_id string, portfolio_id string, instrument_id string, position_date date, quantity decimal(18,4), market_value decimal(18,2), cost_basis decimal(18,2), unrealized_gain_loss decimal(19,2), unrealized_return_pct double, currency string, instrument_name string, instrument_type string, sector string, liquidity_class string, portfolio_name string, strategy string, fund_id string, is_business_day boolean, is_month_end boolean, is_quarter_end boolean, fiscal_quarter string, fiscal_year string, prev_market_value decimal(18,2), daily_pnl decimal(19,2), portfolio_total_mv decimal(28,2), weight_in_portfolio double",
    "int_cashflow_enriched": "cashflow_id string, fund_id string, fund_name string, fund_type string, portfolio_id string, portfolio_name string, strategy string, manager_name string, cashflow_date date, cashflow_type string, amount decimal(18,2), currency string, description string, investor_id string, cashflow_fiscal_quarter string, cashflow_year int, committed_capital decimal(18,2), management_fee_rate decimal(8,4), carry_rate decimal(8,4), hurdle_rate decimal(8,4), cumulative_called decimal(28,2), cumulative_distributed decimal(28,2), cumulative_net_cashflow decimal(28,2), pct_called double",
    "int_valuation_enriched": "valuation_id string, portfolio_id string, valuation_date date, gross_asset_value decimal(18,2), net_asset_value decimal(18,2), total_liabilities decimal(18,2), unrealized_pnl decimal(18,2), realized_pnl decimal(18,2), valuation_method string, valuation_fiscal_quarter string, portfolio_name string, strategy string, fund_id string, manager_name string, rn int, prev_nav decimal(18,2), nav_return_pct double, days_between_valuations int",
    "int_benchmark_returns": "benchmark_id string, benchmark_name string, benchmark_date date, return_daily decimal(18,8), return_mtd decimal(18,8), return_ytd decimal(18,8), benchmark_level decimal(18,4), benchmark_fiscal_quarter string, fiscal_year string, is_quarter_end boolean, is_year_end boolean, rolling_3m_return double, rolling_6m_return double, rolling_12m_return double, rolling_12m_volatility double, rolling_12m_avg_return double, prev_benchmark_level decimal(18,4)",
    "int_fund_nav": "fund_id string, fund_name string, fund_type string, committed_capital decimal(18,2), management_fee_rate decimal(8,4), valuation_date date, fund_nav decimal(28,2), fund_gav decimal(28,2), fund_total_liabilities decimal(28,2), fund_unrealized_pnl decimal(28,2), fund_realized_pnl decimal(28,2), num_portfolios bigint, prev_fund_nav decimal(28,2), fund_nav_return double, tvpi_gross double",
    "int_portfolio_attribution": "portfolio_id string, portfolio_name string, strategy string, fund_id string, position_date date, sector string, sector_mv decimal(28,2), sector_ugl decimal(29,2), num_instruments bigint, total_portfolio_mv decimal(28,2), total_portfolio_ugl decimal(29,2), sector_weight double, sector_contribution double",
    "int_irr_calculations": "fund_id string, portfolio_id string, first_cashflow_date date, last_cashflow_date date, investment_days int, investment_years double, total_invested decimal(28,2), total_distributed decimal(28,2), terminal_value decimal(28,2), net_cashflow decimal(28,2), tvpi double, dpi double, rvpi double, approx_irr double",
    "fact_portfolio_summary": "portfolio_id string, portfolio_name string, strategy string, fund_id string, manager_name string, position_date date, num_positions bigint, total_market_value decimal(28,2), total_cost_basis decimal(28,2), total_unrealized_pnl decimal(29,2), portfolio_return_pct double, largest_position_mv decimal(18,2), smallest_position_mv decimal(18,2)",
    "fact_portfolio_pnl": "portfolio_id string, portfolio_name string, strategy string, fund_id string, pnl_date date, fiscal_quarter string, fiscal_year string, position_daily_pnl decimal(29,2), total_market_value decimal(28,2), num_positions bigint, total_traded_notional decimal(28,2), total_commissions decimal(28,2), num_trades bigint, cumulative_pnl decimal(38,2)",
    "fact_trade_activity": "trade_id string, portfolio_id string, instrument_id string, counterparty_id string, trade_date date, settlement_date date, trade_type string, quantity decimal(18,4), price decimal(18,6), notional_amount decimal(18,2), commission decimal(18,2), currency string, settlement_days int, instrument_name string, instrument_type string, sector string, liquidity_class string, counterparty_name string, counterparty_type string, credit_rating string, portfolio_name string, strategy string, fund_id string, manager_name string, fiscal_quarter string, fiscal_year string, is_month_end boolean, computed_fiscal_quarter string, running_notional decimal(28,2), monthly_trade_count bigint, monthly_commissions decimal(28,2)",
    "fact_fund_performance": "fund_id string, fund_name string, fund_type string, committed_capital decimal(18,2), valuation_date date, fund_nav decimal(28,2), fund_gav decimal(28,2), fund_total_liabilities decimal(28,2), fund_unrealized_pnl decimal(28,2), fund_realized_pnl decimal(28,2), fund_nav_return double, tvpi_gross double, num_portfolios bigint, period_calls decimal(28,2), period_distributions decimal(28,2), period_fees decimal(28,2), period_net_cashflow decimal(28,2), fund_total_invested decimal(38,2), fund_total_distributed decimal(38,2), fund_approx_irr double, fund_tvpi double, fund_dpi double",
    "fact_cashflow_waterfall": "cashflow_id string, fund_id string, fund_name string, fund_type string, portfolio_id string, portfolio_name string, cashflow_date date, cashflow_type string, amount decimal(18,2), investor_id string, committed_capital decimal(18,2), management_fee_rate decimal(8,4), carry_rate decimal(8,4), hurdle_rate decimal(8,4), cumulative_called decimal(28,2), cumulative_distributed decimal(28,2), cumulative_net_cashflow decimal(28,2), pct_called double, fiscal_quarter string, calendar_year int, net_asset_value decimal(18,2), gross_asset_value decimal(18,2), nav_unrealized_pnl decimal(18,2), nav_realized_pnl decimal(18,2), estimated_carry decimal(38,6), annual_mgmt_fee decimal(38,6), dpi double, tvpi double",
    "fact_portfolio_attribution": "portfolio_id string, portfolio_name string, strategy string, fund_id string, position_date date, sector string, sector_mv decimal(28,2), sector_ugl decimal(29,2), num_instruments bigint, total_portfolio_mv decimal(28,2), total_portfolio_ugl decimal(29,2), sector_weight double, sector_contribution double, benchmark_name string, benchmark_return decimal(18,8), benchmark_3m_return double, benchmark_12m_return double, sector_active_return double, portfolio_return double",
    "report_portfolio_overview": "portfolio_id string, portfolio_name string, strategy string, manager_name string, reporting_date date, num_positions bigint, total_market_value decimal(28,2), total_cost_basis decimal(28,2), total_unrealized_pnl decimal(29,2), portfolio_return_pct double, largest_position_mv decimal(18,2), smallest_position_mv decimal(18,2), fiscal_quarter string, fiscal_year int",
    "report_daily_pnl": "portfolio_id string, portfolio_name string, strategy string, pnl_date date, fiscal_quarter string, position_daily_pnl decimal(29,2), cumulative_pnl decimal(38,2), total_market_value decimal(28,2), num_positions bigint, total_traded_notional decimal(28,2), total_commissions decimal(28,2), num_trades bigint, benchmark_name string, benchmark_return_mtd decimal(18,8), benchmark_return_ytd decimal(18,8), daily_return_pct double",
    "report_ic_dashboard": "fund_id string, fund_name string, fund_type string, vintage_year int, committed_capital decimal(18,2), latest_valuation_date date, fund_nav decimal(28,2), fund_gav decimal(28,2), latest_nav_return double, tvpi_gross double, fund_approx_irr double, fund_tvpi double, fund_dpi double, num_portfolios bigint, fund_total_invested decimal(38,2), fund_total_distributed decimal(38,2), management_fee_rate decimal(8,4), carry_rate decimal(8,4), hurdle_rate decimal(8,4), portfolio_id string, portfolio_name string, strategy string, portfolio_mv decimal(28,2), portfolio_unrealized_pnl decimal(29,2), portfolio_return_pct double, portfolio_num_positions bigint, reporting_fiscal_quarter string",
    "report_lp_quarterly": "fund_id string, fund_name string, fund_type string, vintage_year int, committed_capital decimal(18,2), management_fee_rate decimal(8,4), carry_rate decimal(8,4), hurdle_rate decimal(8,4), gp_commitment_pct decimal(8,4), portfolio_id string, portfolio_name string, strategy string, quarter_start date, fiscal_quarter string, cashflow_year int, quarter_calls decimal(28,2), quarter_distributions decimal(28,2), quarter_fees decimal(28,2), quarter_net decimal(28,2), quarter_end_nav decimal(18,2), quarter_end_gav decimal(18,2), unrealized_pnl decimal(18,2), realized_pnl decimal(18,2), valuation_method string, approx_irr double, tvpi double, dpi double, rvpi double, quarterly_drawdown_rate double, nav_to_commitment_ratio double",
}


@pytest.mark.parametrize("name", sorted(DECLARED))
def test_model_schema(spark, name):
    got = getattr(Q, name)(spark, data_dir("sf0.001")).schema
    want = StructType.fromDDL(DECLARED[name])
    assert [(f.name, f.dataType.simpleString()) for f in got.fields] == [(f.name, f.dataType.simpleString()) for f in want.fields]
