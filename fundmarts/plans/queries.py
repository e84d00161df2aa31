"""Runnable queries: each takes a SparkSession and the folder of raw tables.

Every function reads the raw Parquet tables under ``source_dir`` and returns
the query's DataFrame without running it. These are the entry points a
scheduler or notebook calls; the logic lives in :mod:`fundmarts.operators`.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from ..operators import analytics as A
from ..operators import currency as C
from ..operators import gains as G
from ..operators import investors as INV
from ..operators import marts as M
from ..operators import prediction as P
from ..operators import quality as QC
from ..session import work_dir
from ..streaming import jobs as ST
from ..sources.io import read_model, read_raw_tables, read_source, write_models
from ..sources.merge import merge_deliveries
from ..sources.merge import quarantine_invalid_trades as quarantine_invalid_trades_split
from ..sources.schemas import TIMESTAMPED_TABLES
from .closing import close_quarter
from .history import trade_version_history
from .incremental import incremental_pnl_refresh
from .models import ModelSet, models_from


def _model(name: str):
    def run(spark: SparkSession, source_dir: str, **options) -> DataFrame:
        return models_from(spark, source_dir, **options)[name]

    run.__name__ = name
    run.__doc__ = f"The ``{name}`` model built from the raw tables in ``source_dir``."
    return run


stg_portfolios = _model("stg_portfolios")
stg_positions = _model("stg_positions")
stg_trades = _model("stg_trades")
stg_instruments = _model("stg_instruments")
stg_counterparties = _model("stg_counterparties")
stg_cashflows = _model("stg_cashflows")
stg_valuations = _model("stg_valuations")
stg_benchmarks = _model("stg_benchmarks")
stg_fund_structures = _model("stg_fund_structures")
stg_dates = _model("stg_dates")
int_trade_enriched = _model("int_trade_enriched")
int_daily_positions = _model("int_daily_positions")
int_cashflow_enriched = _model("int_cashflow_enriched")
int_valuation_enriched = _model("int_valuation_enriched")
int_benchmark_returns = _model("int_benchmark_returns")
int_fund_nav = _model("int_fund_nav")
int_portfolio_attribution = _model("int_portfolio_attribution")
int_irr_calculations = _model("int_irr_calculations")
fact_portfolio_summary = _model("fact_portfolio_summary")
fact_portfolio_pnl = _model("fact_portfolio_pnl")
fact_trade_activity = _model("fact_trade_activity")
fact_fund_performance = _model("fact_fund_performance")
fact_cashflow_waterfall = _model("fact_cashflow_waterfall")
fact_portfolio_attribution = _model("fact_portfolio_attribution")
report_portfolio_overview = _model("report_portfolio_overview")
report_daily_pnl = _model("report_daily_pnl")
report_ic_dashboard = _model("report_ic_dashboard")
report_lp_quarterly = _model("report_lp_quarterly")


# ---------------------------------------------------------------- data checks


def duplicate_key_values(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Key values occurring more than once in the staged models declared unique."""
    return QC.duplicate_key_values(models_from(spark, source_dir, **options))


def null_required_columns(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """NULL counts of the staged columns declared never NULL."""
    return QC.null_required_columns(models_from(spark, source_dir, **options))


def orphan_positions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged positions whose portfolio is not an active staged portfolio."""
    m = models_from(spark, source_dir)
    return QC.orphan_positions(m["stg_positions"], m["stg_portfolios"])


def daily_loss_check(spark: SparkSession, source_dir: str, limit: float = QC.DAILY_LOSS_LIMIT) -> DataFrame:
    """Dates whose PnL over all portfolios is strictly below minus the loss limit."""
    return QC.daily_loss_check(models_from(spark, source_dir)["fact_portfolio_pnl"], limit)


def fiscal_label_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Calendar rows whose stored fiscal labels disagree with the fiscal rules."""
    return QC.fiscal_label_check(read_source(spark, source_dir, "raw_dates"))


def source_key_checks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Violation counts of the raw tables' declared key checks."""
    return QC.source_key_checks(read_raw_tables(spark, source_dir))


def source_freshness(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    """Age of the newest loaded row of each time-stamped raw table, graded pass, warn or error."""
    return QC.source_freshness(read_raw_tables(spark, source_dir, TIMESTAMPED_TABLES), as_of)


def profile_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    """Row count and declared columns of each raw table."""
    return QC.profile_tables(read_raw_tables(spark, source_dir))


# ---------------------------------------------------------------- analytics


def counterparty_exposure(spark: SparkSession, source_dir: str) -> DataFrame:
    """Settled volume per counterparty with rating, activity, share and rank."""
    m = models_from(spark, source_dir)
    return A.counterparty_exposure(m["stg_trades"], m.raw["raw_counterparties"])


def settlement_lag_by_counterparty(spark: SparkSession, source_dir: str, standard_days: int = 2) -> DataFrame:
    """Settlement timing per counterparty."""
    return A.settlement_lag_by_counterparty(models_from(spark, source_dir)["stg_trades"], standard_days)


def approx_distinct_instruments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate distinct instruments traded per portfolio and month."""
    return A.approx_distinct_instruments(models_from(spark, source_dir)["stg_trades"])


def approx_notional_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile trade size per portfolio."""
    return A.approx_notional_quantiles(models_from(spark, source_dir)["stg_trades"])


def trade_activity_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly settled trading totals by portfolio, fund, month and overall."""
    m = models_from(spark, source_dir)
    return A.trade_activity_rollup(m["stg_trades"], m["stg_portfolios"])


def position_trade_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Snapshot quantity changes against net settled trades since the previous snapshot."""
    m = models_from(spark, source_dir)
    return A.position_trade_reconciliation(m["stg_positions"], m["stg_trades"])


def portfolio_concentration_topk(spark: SparkSession, source_dir: str, k: int = 10) -> DataFrame:
    """Largest positions per portfolio and snapshot date with cumulative weight."""
    return A.portfolio_concentration_topk(models_from(spark, source_dir)["int_daily_positions"], k)


def exposure_breakdown(spark: SparkSession, source_dir: str) -> DataFrame:
    """Market value split by currency, liquidity class and instrument type."""
    return A.exposure_breakdown(models_from(spark, source_dir)["int_daily_positions"])


def maturity_ladder(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Debt holdings bucketed by remaining years to maturity."""
    m = models_from(spark, source_dir, **options)
    return A.maturity_ladder(m["int_daily_positions"], m["stg_instruments"])


def historical_var(spark: SparkSession, source_dir: str, level: float = 0.95) -> DataFrame:
    """Historical value at risk and expected shortfall of daily portfolio PnL."""
    return A.historical_var(models_from(spark, source_dir)["fact_portfolio_pnl"], level)


def rolling_portfolio_volatility(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rolling four-valuation compounded NAV return and volatility."""
    return A.rolling_portfolio_volatility(models_from(spark, source_dir)["int_valuation_enriched"])


def portfolio_nav_drawdown(spark: SparkSession, source_dir: str) -> DataFrame:
    """Maximum peak-to-trough NAV decline per portfolio."""
    return A.portfolio_nav_drawdown(models_from(spark, source_dir)["int_valuation_enriched"])


def nav_return_outliers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Valuation periods with NAV returns more than three standard deviations from the mean."""
    return A.nav_return_outliers(models_from(spark, source_dir)["int_valuation_enriched"])


def benchmark_excess_return(spark: SparkSession, source_dir: str, benchmark_id: str = "BM_SP500") -> DataFrame:
    """Valuation-period NAV returns against one benchmark's compounded return."""
    m = models_from(spark, source_dir)
    return A.benchmark_excess_return(m["int_valuation_enriched"], m["stg_benchmarks"], benchmark_id)


def portfolio_benchmark_beta(spark: SparkSession, source_dir: str, benchmark_id: str = "BM_SP500") -> DataFrame:
    """Least-squares alpha, beta and R-squared of portfolio returns on one benchmark."""
    return A.portfolio_benchmark_beta(benchmark_excess_return(spark, source_dir, benchmark_id))


def stale_valuations(spark: SparkSession, source_dir: str, as_of=None, max_age_days: int = 120) -> DataFrame:
    """Active portfolios whose latest valuation is older than the limit, or missing."""
    m = models_from(spark, source_dir)
    return A.stale_valuations(m["stg_valuations"], m["stg_portfolios"], as_of, max_age_days)


def asof_fund_nav(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fund NAV on every calendar quarter-end with valuations carried forward."""
    m = models_from(spark, source_dir)
    return A.asof_fund_nav(m["stg_valuations"], m["stg_portfolios"], m["stg_dates"])


def investor_capital_accounts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Capital account per investor and fund."""
    return A.investor_capital_accounts(models_from(spark, source_dir)["stg_cashflows"])


def fund_commitment_utilization(spark: SparkSession, source_dir: str) -> DataFrame:
    """Called and distributed capital per fund against its commitment."""
    m = models_from(spark, source_dir)
    return A.fund_commitment_utilization(m["stg_fund_structures"], m["stg_cashflows"])


def solved_irr(spark: SparkSession, source_dir: str) -> DataFrame:
    """Money-weighted IRR per fund and portfolio."""
    m = models_from(spark, source_dir)
    return A.solved_irr(m["stg_cashflows"], m["stg_valuations"], m["stg_portfolios"])


def fund_pooled_irr(spark: SparkSession, source_dir: str) -> DataFrame:
    """Money-weighted IRR per fund over the pooled flows of its portfolios."""
    m = models_from(spark, source_dir)
    return A.fund_pooled_irr(m["stg_cashflows"], m["stg_valuations"], m["stg_portfolios"])


# ---------------------------------------------------------------- loading, upserts and refreshes


def merge_trade_updates(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Upsert the trade deliveries in ``source_dir`` into a current trades table (one row per trade id)."""
    deliveries = read_source(spark, source_dir, "raw_trades")
    target = target or work_dir(spark, "merge_trade_updates")
    return merge_deliveries(spark, target, [deliveries], "trade_id").select(*deliveries.columns)


def realized_gains(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gain or loss of every trade that closes a holding or a short position, first in, first out."""
    return G.realized_gains(merge_trade_updates(spark, source_dir))


def merge_cashflow_updates(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Upsert the cashflow deliveries in ``source_dir`` into a current cashflows table (one row per cashflow id)."""
    deliveries = read_source(spark, source_dir, "raw_cashflows")
    target = target or work_dir(spark, "merge_cashflow_updates")
    return merge_deliveries(spark, target, [deliveries], "cashflow_id").select(*deliveries.columns)


def quarantine_invalid_trades(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Write the valid trades and the quarantined trades with their reason; returns the quarantine.

    Both tables become current in one step, so a run that stops half-way leaves the previous pair.
    """
    target = target or work_dir(spark, "quarantine_invalid_trades")
    raw = read_raw_tables(spark, source_dir, ("raw_trades", "raw_portfolios", "raw_instruments"))
    valid, quarantine = quarantine_invalid_trades_split(raw["raw_trades"], raw["raw_portfolios"], raw["raw_instruments"])
    write_models(spark, {"valid_trades": valid, "quarantined_trades": quarantine}, target, uuid.uuid4().hex)
    return read_model(spark, target, "quarantined_trades")


# ---------------------------------------------------------------- streams

stream_trade_totals = ST.stream_trade_totals
stream_daily_trade_windows = ST.stream_daily_trade_windows
stream_trade_dedup = ST.stream_trade_dedup
stream_cashflow_totals = ST.stream_cashflow_totals
stream_current_holdings = ST.stream_current_holdings


# ---------------------------------------------------------------- forecasts and risk scores


def nav_forecast(spark: SparkSession, source_dir: str, benchmark_id: str = "BM_SP500") -> DataFrame:
    """Next quarter-end NAV per portfolio from its history and one benchmark."""
    m = models_from(spark, source_dir, benchmark_id=benchmark_id)
    return P.nav_forecast(m["int_valuation_enriched"], m["stg_benchmarks"], m["int_benchmark_returns"], benchmark_id)


def trade_failure_risk(spark: SparkSession, source_dir: str) -> DataFrame:
    """Failure probability of each pending trade, learned from settled and failed trades."""
    raw = read_raw_tables(spark, source_dir, ("raw_trades", "raw_counterparties", "raw_instruments"))
    return P.trade_failure_risk(raw["raw_trades"], raw["raw_counterparties"], raw["raw_instruments"])


def fund_nav_bridge(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quarterly NAV roll-forward per fund."""
    m = models_from(spark, source_dir)
    return A.fund_nav_bridge(A.asof_fund_nav(m["stg_valuations"], m["stg_portfolios"], m["stg_dates"]), m["stg_cashflows"])


def portfolio_turnover(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly settled gross notional per portfolio against month-end market value."""
    m = models_from(spark, source_dir)
    return A.portfolio_turnover(m["stg_trades"], m["fact_portfolio_summary"])


# ---------------------------------------------------------------- reporting currency


def pnl_in_reporting_currency(spark: SparkSession, source_dir: str, reporting_currency: str = "USD") -> DataFrame:
    """Portfolio market value and PnL per snapshot date in one currency."""
    m = models_from(spark, source_dir)
    rates = read_source(spark, source_dir, "raw_fx_rates")
    return C.pnl_in_reporting_currency(m["int_daily_positions"], m.raw["raw_positions"], rates, reporting_currency)


def fund_nav_in_reporting_currency(spark: SparkSession, source_dir: str, reporting_currency: str = "USD") -> DataFrame:
    """Quarter-end NAV of every fund in one currency, with its share of all funds."""
    rates = read_source(spark, source_dir, "raw_fx_rates")
    funds = models_from(spark, source_dir)["stg_fund_structures"]
    return C.fund_nav_in_reporting_currency(asof_fund_nav(spark, source_dir), funds, rates, reporting_currency)


# ---------------------------------------------------------------- investors


def _current_cashflows(spark: SparkSession, source_dir: str) -> DataFrame:
    return INV.current_cashflows(read_source(spark, source_dir, "raw_cashflows"))


def portfolio_time_weighted_return(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return per portfolio and valuation period without calls and distributions, linked over time."""
    valuations = models_from(spark, source_dir)["int_valuation_enriched"]
    return INV.portfolio_time_weighted_return(valuations, _current_cashflows(spark, source_dir))


def portfolio_liquidity_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of each portfolio's market value by liquidity class over time."""
    return INV.portfolio_liquidity_profile(models_from(spark, source_dir)["int_daily_positions"])


def fund_fee_accrual(spark: SparkSession, source_dir: str) -> DataFrame:
    """Management fee accrued per fund and quarter against the fees charged."""
    return INV.fund_fee_accrual(models_from(spark, source_dir)["stg_fund_structures"], _current_cashflows(spark, source_dir))


def fund_cashflow_forecast(spark: SparkSession, source_dir: str, as_of: str = "2024-12-31") -> DataFrame:
    """Expected capital calls and distributions per fund for the next four quarters."""
    return INV.fund_cashflow_forecast(_current_cashflows(spark, source_dir), as_of)


def investor_statements(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quarterly capital account statement of every investor in every fund."""
    return INV.investor_statements(asof_fund_nav(spark, source_dir), _current_cashflows(spark, source_dir))


def fund_carry_accrual(spark: SparkSession, source_dir: str) -> DataFrame:
    """Carried interest accrued per fund and quarter-end above a compounding hurdle."""
    funds = models_from(spark, source_dir)["stg_fund_structures"]
    return INV.fund_carry_accrual(asof_fund_nav(spark, source_dir), funds, _current_cashflows(spark, source_dir))


def lp_report_restatements(spark: SparkSession, source_dir: str, sent_at: str = "2024-08-15T00:00:00+00:00") -> DataFrame:
    """Figures of the quarterly investor report that have changed since it was sent at ``sent_at``."""
    raw = read_raw_tables(spark, source_dir)
    known = F.col("loaded_at") <= F.lit(sent_at).cast("timestamp")
    as_sent = {**raw, **{t: raw[t].filter(known) for t in ("raw_cashflows", "raw_valuations")}}
    sent, current = (
        M.lp_quarters(m["stg_cashflows"], m["stg_valuations"], m["stg_fund_structures"], m["stg_portfolios"])
        for m in (ModelSet(as_sent), ModelSet(raw))
    )
    sent_day = dt.datetime.fromisoformat(sent_at).astimezone(dt.timezone.utc).date()
    return INV.lp_report_restatements(sent, current, F.lit(sent_day))
