"""The 28 models as one lazily built, memoized set of DataFrames.

DataFrame lineage is the dependency graph: asking for a mart builds the plan of
everything beneath it, and Catalyst inlines, prunes and pushes down across the
whole chain. Nothing runs until an action.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession

from ..operators import intermediate as I
from ..operators import marts as M
from ..operators import staging as S
from ..sources.io import read_raw_tables

STAGING_MODELS = (
    "stg_portfolios", "stg_positions", "stg_trades", "stg_instruments", "stg_counterparties",
    "stg_cashflows", "stg_valuations", "stg_benchmarks", "stg_fund_structures", "stg_dates",
)
INTERMEDIATE_MODELS = (
    "int_trade_enriched", "int_daily_positions", "int_cashflow_enriched", "int_valuation_enriched",
    "int_benchmark_returns", "int_fund_nav", "int_portfolio_attribution", "int_irr_calculations",
)
MART_MODELS = (
    "fact_portfolio_summary", "fact_portfolio_pnl", "fact_trade_activity", "fact_fund_performance",
    "fact_cashflow_waterfall", "fact_portfolio_attribution", "report_portfolio_overview", "report_daily_pnl",
    "report_ic_dashboard", "report_lp_quarterly",
)
ALL_MODELS = STAGING_MODELS + INTERMEDIATE_MODELS + MART_MODELS

# Model slices rebuilt together: portfolio valuation, trading, and funds.
PORTFOLIO_SLICE = ("stg_portfolios", "stg_positions", "fact_portfolio_summary", "report_portfolio_overview")
TRADING_SLICE = (
    "stg_portfolios", "stg_positions", "stg_trades", "stg_instruments", "stg_counterparties", "stg_benchmarks",
    "stg_dates", "int_trade_enriched", "int_daily_positions", "fact_portfolio_pnl", "fact_trade_activity",
    "report_daily_pnl",
)
FUND_SLICE = (
    "stg_portfolios", "stg_positions", "stg_instruments", "stg_cashflows", "stg_valuations", "stg_benchmarks",
    "stg_fund_structures", "stg_dates", "int_cashflow_enriched", "int_valuation_enriched", "int_benchmark_returns",
    "int_fund_nav", "int_portfolio_attribution", "int_irr_calculations", "fact_portfolio_summary",
    "fact_fund_performance", "fact_cashflow_waterfall", "fact_portfolio_attribution", "report_ic_dashboard",
    "report_lp_quarterly",
)


class ModelSet:
    """Builds each model from the raw tables on first use and remembers it.

    ``as_of`` fixes the date for days to maturity (default: today);
    ``benchmark_id`` picks the benchmark of the attribution and PnL reports and
    ``last_n`` the number of recent days in the PnL report.
    """

    def __init__(
        self,
        raw: Mapping[str, DataFrame],
        as_of: dt.date | str | None = None,
        benchmark_id: str = "BM_SP500",
        last_n: int = 5,
    ) -> None:
        self.raw = raw
        self.as_of = as_of
        self.benchmark_id = benchmark_id
        self.last_n = last_n
        self._built: dict[str, DataFrame] = {}
        m = self
        self._builders: dict[str, Callable[[], DataFrame]] = {
            "stg_portfolios": lambda: S.stg_portfolios(m.raw["raw_portfolios"]),
            "stg_positions": lambda: S.stg_positions(m.raw["raw_positions"]),
            "stg_trades": lambda: S.stg_trades(m.raw["raw_trades"]),
            "stg_instruments": lambda: S.stg_instruments(m.raw["raw_instruments"], m.as_of),
            "stg_counterparties": lambda: S.stg_counterparties(m.raw["raw_counterparties"]),
            "stg_cashflows": lambda: S.stg_cashflows(m.raw["raw_cashflows"]),
            "stg_valuations": lambda: S.stg_valuations(m.raw["raw_valuations"]),
            "stg_benchmarks": lambda: S.stg_benchmarks(m.raw["raw_benchmarks"]),
            "stg_fund_structures": lambda: S.stg_fund_structures(m.raw["raw_fund_structures"]),
            "stg_dates": lambda: S.stg_dates(m.raw["raw_dates"]),
            "int_trade_enriched": lambda: I.int_trade_enriched(
                m["stg_trades"], m["stg_instruments"], m["stg_counterparties"], m["stg_portfolios"]
            ),
            "int_daily_positions": lambda: I.int_daily_positions(
                m["stg_positions"], m["stg_instruments"], m["stg_portfolios"], m["stg_dates"]
            ),
            "int_cashflow_enriched": lambda: I.int_cashflow_enriched(
                m["stg_cashflows"], m["stg_portfolios"], m["stg_fund_structures"]
            ),
            "int_valuation_enriched": lambda: I.int_valuation_enriched(m["stg_valuations"], m["stg_portfolios"]),
            "int_benchmark_returns": lambda: I.int_benchmark_returns(m["stg_benchmarks"], m["stg_dates"]),
            "int_fund_nav": lambda: I.int_fund_nav(m["stg_valuations"], m["stg_portfolios"], m["stg_fund_structures"]),
            "int_portfolio_attribution": lambda: I.int_portfolio_attribution(
                m["stg_positions"], m["stg_instruments"], m["stg_portfolios"]
            ),
            "int_irr_calculations": lambda: I.int_irr_calculations(
                m["stg_cashflows"], m["stg_valuations"], m["stg_portfolios"]
            ),
            "fact_portfolio_summary": lambda: M.fact_portfolio_summary(m["stg_portfolios"], m["stg_positions"]),
            "fact_portfolio_pnl": lambda: M.fact_portfolio_pnl(
                m["int_daily_positions"], m["stg_trades"], m["stg_instruments"], m["stg_portfolios"], m["stg_dates"]
            ),
            "fact_trade_activity": lambda: M.fact_trade_activity(
                m["stg_trades"], m["stg_instruments"], m["stg_counterparties"], m["stg_portfolios"], m["stg_dates"]
            ),
            "fact_fund_performance": lambda: M.fact_fund_performance(
                m["int_fund_nav"], m["stg_cashflows"], m["int_irr_calculations"]
            ),
            "fact_cashflow_waterfall": lambda: M.fact_cashflow_waterfall(m["int_cashflow_enriched"], m["stg_valuations"]),
            "fact_portfolio_attribution": lambda: M.fact_portfolio_attribution(
                m["int_portfolio_attribution"], m["int_benchmark_returns"], m.benchmark_id
            ),
            "report_portfolio_overview": lambda: M.report_portfolio_overview(m["fact_portfolio_summary"]),
            "report_daily_pnl": lambda: M.report_daily_pnl(
                m["fact_portfolio_pnl"], m["stg_benchmarks"], m.last_n, m.benchmark_id
            ),
            "report_ic_dashboard": lambda: M.report_ic_dashboard(
                m["fact_fund_performance"], m["fact_portfolio_summary"], m["stg_fund_structures"]
            ),
            "report_lp_quarterly": lambda: M.report_lp_quarterly(
                m["stg_cashflows"], m["stg_valuations"], m["stg_fund_structures"], m["stg_portfolios"],
                m["int_irr_calculations"],
            ),
        }

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._built:
            self._built[name] = self._builders[name]()
        return self._built[name]

    def replace(self, name: str, df: DataFrame) -> None:
        """Use ``df`` (for example the model read back after writing) wherever ``name`` is needed later."""
        self._built[name] = df

    def __contains__(self, name: str) -> bool:
        return name in self._builders

    def names(self) -> tuple[str, ...]:
        return ALL_MODELS


def models_from(spark: SparkSession, source_dir: str, **options) -> ModelSet:
    """A :class:`ModelSet` over the raw Parquet tables in ``source_dir``."""
    return ModelSet(read_raw_tables(spark, source_dir), **options)
