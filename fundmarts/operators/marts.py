"""Marts: fact tables and reports built from staged and intermediate models.

Facts keep one row per business grain (portfolio and date, trade, fund and
valuation date, cashflow). Reports pick the latest rows per entity and sort for
presentation. Lifetime multiples and IRR repeat on every historical row of a
fund and fund-level values are unweighted means, as the reports present them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import as_double, div0, fiscal_quarter, fiscal_year, pos0, posn
from .joins import numbered, times_copies, with_copies


def fact_portfolio_summary(portfolios: DataFrame, positions: DataFrame) -> DataFrame:
    """Holdings totals per active portfolio and snapshot date.

    No instrument or calendar join, so off-calendar and unknown-instrument
    snapshots count. A NULL date is its own row. The return divides by the
    absolute cost and is 0 when the cost total is 0 or NULL.
    """
    # Summed before the join, so that a large portfolio's positions never meet in one task.
    held = positions.groupBy("portfolio_id", "position_date").agg(
        F.countDistinct("instrument_id").alias("num_positions"),
        F.sum("market_value").alias("total_market_value"),
        F.sum("cost_basis").alias("total_cost_basis"),
        F.sum("unrealized_gain_loss").alias("total_unrealized_pnl"),
        F.max("market_value").alias("largest_position_mv"),
        F.min("market_value").alias("smallest_position_mv"),
    )
    owners = with_copies(portfolios, "portfolio_id", "portfolio_name", "strategy", "fund_id", "manager_name")
    agg = times_copies(owners.join(held, "portfolio_id"), "total_market_value", "total_cost_basis", "total_unrealized_pnl")
    return agg.select(
        "portfolio_id", "portfolio_name", "strategy", "fund_id", "manager_name", "position_date", "num_positions",
        "total_market_value", "total_cost_basis", "total_unrealized_pnl",
        div0("total_unrealized_pnl", F.abs(F.col("total_cost_basis"))).alias("portfolio_return_pct"),
        "largest_position_mv", "smallest_position_mv",
    )


def fact_portfolio_pnl(
    daily_positions: DataFrame, trades: DataFrame, instruments: DataFrame, portfolios: DataFrame, dates: DataFrame
) -> DataFrame:
    """Daily portfolio PnL from position changes beside same-day trading.

    The trade leg is settled trades on calendar dates with a known instrument
    and an active portfolio; counterparties are not required. Notional is summed
    as stored (short sales negative). Days with trades but no positions do not
    appear; days with positions but no trades get zero trade measures.
    """
    # Instruments, never NULL here, are counted by their ranks in a day, so that one shuffle serves the counts, the sums and the join with trades.
    labels = ["portfolio_name", "strategy", "fund_id", "fiscal_quarter", "fiscal_year"]
    by_day = Window.partitionBy("portfolio_id", "position_date").orderBy(*labels, "instrument_id")
    positions = daily_positions.withColumn("_holding", F.dense_rank().over(by_day)).groupBy(
        "portfolio_id", "portfolio_name", "strategy", "fund_id", F.col("position_date").alias("pnl_date"), "fiscal_quarter", "fiscal_year"
    ).agg(
        F.sum("daily_pnl").alias("position_daily_pnl"),
        F.sum("market_value").alias("total_market_value"),
        (F.max("_holding") - F.min("_holding") + 1).cast("bigint").alias("num_positions"),
    )
    trade_leg = (
        trades.join(F.broadcast(instruments.select("instrument_id")), "instrument_id")
        .join(F.broadcast(dates.select(F.col("date_day").alias("trade_date"))), "trade_date")
        .groupBy("portfolio_id", F.col("trade_date").alias("pnl_date"))
        .agg(F.sum("notional_amount").alias("_notional"), F.sum("commission").alias("_commissions"), F.count(F.lit(1)).alias("_trades"))
        # Joined after summing, so a portfolio with very many trades brings one row per day.
        .join(portfolios.select("portfolio_id"), "portfolio_id")
        .groupBy("portfolio_id", "pnl_date")
        .agg(
            F.sum("_notional").cast("decimal(28,2)").alias("total_traded_notional"),
            F.sum("_commissions").cast("decimal(28,2)").alias("total_commissions"),
            F.sum("_trades").alias("num_trades"),
        )
    )
    joined = positions.join(trade_leg, ["portfolio_id", "pnl_date"], "left")
    w = Window.partitionBy("portfolio_id").orderBy(
        *[F.col(c).asc_nulls_last() for c in ("pnl_date", "fund_id", "portfolio_name", "strategy")]
    ).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return joined.select(
        "portfolio_id", "portfolio_name", "strategy", "fund_id", "pnl_date", "fiscal_quarter", "fiscal_year",
        "position_daily_pnl", "total_market_value", "num_positions",
        F.coalesce("total_traded_notional", F.lit(0).cast("decimal(28,2)")).alias("total_traded_notional"),
        F.coalesce("total_commissions", F.lit(0).cast("decimal(28,2)")).alias("total_commissions"),
        F.coalesce("num_trades", F.lit(0).cast("bigint")).alias("num_trades"),
        F.sum("position_daily_pnl").over(w).cast("decimal(38,2)").alias("cumulative_pnl"),
    )


def fact_trade_activity(
    trades: DataFrame, instruments: DataFrame, counterparties: DataFrame, portfolios: DataFrame, dates: DataFrame
) -> DataFrame:
    """Every settled trade on a calendar date with attributes, running notional and whole-month totals.

    Unlike the trade enrichment there is no de-duplication by portfolio,
    instrument and day. Monthly count and commissions cover the portfolio's
    whole calendar month, later trades included. Both the running notional and
    the month totals come from one aggregate per (portfolio, day): windows over
    that small table give the earlier days' notional and the month totals, and
    one join on (portfolio, day) brings them to the rows, so a busy portfolio
    is split by day and the joined trades are read twice, not three times.
    """
    # Staged trades are dealt by portfolio and day. They stay so, since keys are broadcast and attributes join last.
    calendar = dates.select(F.col("date_day").alias("trade_date"), "fiscal_quarter", "fiscal_year", "is_month_end")
    attributes = {
        key: numbered(rows, key)
        for key, rows in {
            "instrument_id": instruments.select("instrument_id", "instrument_name", "instrument_type", "sector", "liquidity_class"),
            "counterparty_id": counterparties.select("counterparty_id", "counterparty_name", "counterparty_type", "credit_rating"),
            "portfolio_id": portfolios.select("portfolio_id", "portfolio_name", "strategy", "fund_id", "manager_name"),
            "trade_date": calendar,
        }.items()
    }
    joined = trades.select(
        "trade_id", "portfolio_id", "instrument_id", "counterparty_id", "trade_date", "settlement_date", "trade_type",
        "quantity", "price", "notional_amount", "commission", "currency", "settlement_days",
    )
    for key, rows in attributes.items():
        joined = joined.join(F.broadcast(rows.select(key, f"_{key}_copy")), key)
    # Portfolio and trade date are never NULL here (inner joins), so plain keys serve.
    tiebreak = [F.col(c).asc_nulls_last() for c in (
        "trade_id", "instrument_id", "counterparty_id", "quantity", "notional_amount", "commission",
        "settlement_date", "trade_type", "price", "currency",
    )]
    within_day = Window.partitionBy("portfolio_id", "trade_date").orderBy(*tiebreak).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    rows = joined.withColumn("_within", F.sum("notional_amount").over(within_day))
    days = joined.groupBy("portfolio_id", "trade_date").agg(
        F.sum("notional_amount").alias("_day_notional"),
        F.count(F.lit(1)).alias("_day_trades"),
        F.sum("commission").alias("_day_commissions"),
    )
    earlier_days = Window.partitionBy("portfolio_id").orderBy("trade_date").rowsBetween(Window.unboundedPreceding, -1)
    same_month = Window.partitionBy("portfolio_id", F.trunc("trade_date", "month"))
    days = days.select(
        "portfolio_id", "trade_date",
        F.sum("_day_notional").over(earlier_days).alias("_before"),
        F.sum("_day_trades").over(same_month).alias("monthly_trade_count"),
        F.sum("_day_commissions").over(same_month).cast("decimal(28,2)").alias("monthly_commissions"),
    )
    before, within = F.col("_before"), F.col("_within")
    running = F.when(before.isNull() & within.isNull(), F.lit(None)).otherwise(F.coalesce(before, F.lit(0)) + F.coalesce(within, F.lit(0)))
    out = rows.join(days, ["portfolio_id", "trade_date"])
    for key, owners in attributes.items():
        out = out.join(F.broadcast(owners) if key == "trade_date" else owners, [key, f"_{key}_copy"])
    return out.select(
        "trade_id", "portfolio_id", "instrument_id", "counterparty_id", "trade_date", "settlement_date", "trade_type",
        "quantity", "price", "notional_amount", "commission", "currency", "settlement_days", "instrument_name",
        "instrument_type", "sector", "liquidity_class", "counterparty_name", "counterparty_type", "credit_rating",
        "portfolio_name", "strategy", "fund_id", "manager_name", "fiscal_quarter", "fiscal_year", "is_month_end",
        fiscal_quarter("trade_date").alias("computed_fiscal_quarter"),
        running.cast("decimal(28,2)").alias("running_notional"), "monthly_trade_count", "monthly_commissions",
    )


def _period_sums(amount_type: str, amount: str = "amount") -> list:
    kind, value = F.col(amount_type), F.col(amount)
    return [
        F.sum(F.when(kind == "capital_call", value).otherwise(F.lit(0))),
        F.sum(F.when(kind == "distribution", value).otherwise(F.lit(0))),
        F.sum(F.when(kind == "management_fee", value).otherwise(F.lit(0))),
        F.sum(value),
    ]


def fact_fund_performance(fund_nav: DataFrame, cashflows: DataFrame, irr: DataFrame) -> DataFrame:
    """Fund NAV per valuation date with same-day cashflow totals and lifetime averaged multiples.

    Cashflows meet a valuation only on the exact same date (no as-of
    matching); missing totals are 0. Lifetime values are per fund and repeat on
    every date: sums of invested and distributed, unweighted means of IRR,
    TVPI and DPI skipping NULLs.
    """
    calls, dists, fees, net = _period_sums("cashflow_type")
    period = cashflows.groupBy("fund_id", F.col("cashflow_date").alias("valuation_date")).agg(
        calls.alias("period_calls"), dists.alias("period_distributions"), fees.alias("period_fees"), net.alias("period_net_cashflow")
    )
    lifetime = irr.groupBy("fund_id").agg(
        F.sum("total_invested").alias("fund_total_invested"),
        F.sum("total_distributed").alias("fund_total_distributed"),
        F.avg("approx_irr").alias("fund_approx_irr"),
        F.avg("tvpi").alias("fund_tvpi"),
        F.avg("dpi").alias("fund_dpi"),
    )
    zero = F.lit(0).cast("decimal(28,2)")
    joined = fund_nav.join(period, ["fund_id", "valuation_date"], "left").join(lifetime, "fund_id", "left")
    return joined.select(
        "fund_id", "fund_name", "fund_type", "committed_capital", "valuation_date", "fund_nav", "fund_gav",
        "fund_total_liabilities", "fund_unrealized_pnl", "fund_realized_pnl", "fund_nav_return", "tvpi_gross",
        "num_portfolios",
        *[F.coalesce(c, zero).alias(c) for c in ("period_calls", "period_distributions", "period_fees", "period_net_cashflow")],
        "fund_total_invested", "fund_total_distributed", "fund_approx_irr", "fund_tvpi", "fund_dpi",
    )


def fact_cashflow_waterfall(cashflows_enriched: DataFrame, valuations: DataFrame) -> DataFrame:
    """Each enriched cashflow with a same-day valuation and an estimated carry above a flat hurdle.

    With C called and D distributed so far and hurdle H = C x (1 + hurdle rate),
    carry is (D - H) x carry rate when D exceeds H, else 0; the hurdle does not
    accrue and there is no catch-up tier. Every same-day valuation, restatements
    included, gives its own row. ``dpi`` falls back to 0 here, while ``tvpi`` is
    NULL without a same-day NAV.
    """
    vals = valuations.select(
        "portfolio_id", F.col("valuation_date").alias("cashflow_date"), "net_asset_value", "gross_asset_value",
        F.col("unrealized_pnl").alias("nav_unrealized_pnl"), F.col("realized_pnl").alias("nav_realized_pnl"),
    )
    joined = cashflows_enriched.join(vals, ["portfolio_id", "cashflow_date"], "left")
    called, distributed = F.col("cumulative_called"), F.col("cumulative_distributed")
    hurdle_excess = distributed - called - called * F.col("hurdle_rate")
    carry = F.when(hurdle_excess > 0, hurdle_excess * F.col("carry_rate")).otherwise(F.lit(0))
    return joined.select(
        "cashflow_id", "fund_id", "fund_name", "fund_type", "portfolio_id", "portfolio_name", "cashflow_date",
        "cashflow_type", "amount", "investor_id", "committed_capital", "management_fee_rate", "carry_rate",
        "hurdle_rate", "cumulative_called", "cumulative_distributed", "cumulative_net_cashflow", "pct_called",
        fiscal_quarter("cashflow_date").alias("fiscal_quarter"),
        F.year("cashflow_date").alias("calendar_year"),
        "net_asset_value", "gross_asset_value", "nav_unrealized_pnl", "nav_realized_pnl",
        carry.cast("decimal(38,6)").alias("estimated_carry"),
        (called * F.col("management_fee_rate")).cast("decimal(38,6)").alias("annual_mgmt_fee"),
        pos0(distributed, called).alias("dpi"),
        posn(distributed + F.col("net_asset_value"), called).alias("tvpi"),
    )


def fact_portfolio_attribution(attribution: DataFrame, benchmark_returns: DataFrame, benchmark_id: str = "BM_SP500") -> DataFrame:
    """Sector attribution beside one benchmark's same-date return and rolling returns.

    The benchmark series, one row per date, is filtered before the left join,
    so dates without an observation keep their rows with NULL benchmark values.
    """
    bench = F.broadcast(
        benchmark_returns.filter(F.col("benchmark_id") == benchmark_id).select(
            F.col("benchmark_date").alias("position_date"), "benchmark_name",
            F.col("return_mtd").alias("benchmark_return"),
            F.col("rolling_3m_return").alias("benchmark_3m_return"),
            F.col("rolling_12m_return").alias("benchmark_12m_return"),
        )
    )
    joined = attribution.join(bench, "position_date", "left")
    total_mv = F.col("total_portfolio_mv")
    active = F.when(
        total_mv.isNull() | (total_mv == 0), F.lit(0.0)
    ).otherwise(
        as_double("sector_ugl") / as_double(total_mv)
        - F.coalesce(as_double("benchmark_return"), F.lit(0.0)) * F.col("sector_weight")
    )
    return joined.select(
        *attribution.columns, "benchmark_name", "benchmark_return", "benchmark_3m_return", "benchmark_12m_return",
        active.alias("sector_active_return"),
        div0("total_portfolio_ugl", total_mv).alias("portfolio_return"),
    ).select(
        "portfolio_id", "portfolio_name", "strategy", "fund_id", "position_date", "sector", "sector_mv", "sector_ugl",
        "num_instruments", "total_portfolio_mv", "total_portfolio_ugl", "sector_weight", "sector_contribution",
        "benchmark_name", "benchmark_return", "benchmark_3m_return", "benchmark_12m_return", "sector_active_return",
        "portfolio_return",
    )


def report_portfolio_overview(summary: DataFrame) -> DataFrame:
    """Each portfolio's summary on its own latest snapshot date, largest market value first.

    NULL-dated rows never qualify; ties on the latest date all stay.
    """
    latest = Window.partitionBy("portfolio_id")
    picked = summary.withColumn("_latest", F.max("position_date").over(latest)).filter(F.col("position_date") == F.col("_latest"))
    return picked.select(
        "portfolio_id", "portfolio_name", "strategy", "manager_name", F.col("position_date").alias("reporting_date"),
        "num_positions", "total_market_value", "total_cost_basis", "total_unrealized_pnl", "portfolio_return_pct",
        "largest_position_mv", "smallest_position_mv",
        fiscal_quarter("position_date").alias("fiscal_quarter"),
        fiscal_year("position_date").alias("fiscal_year"),
    ).orderBy(F.col("total_market_value").desc_nulls_first())


def report_daily_pnl(pnl: DataFrame, benchmarks: DataFrame, last_n: int = 5, benchmark_id: str = "BM_SP500") -> DataFrame:
    """Each portfolio's ``last_n`` most recent PnL days with one benchmark's returns.

    ``cumulative_pnl`` still covers all history. The daily return is over the
    closing market value. Ordered by portfolio, then date descending.
    """
    recent_first = Window.partitionBy("portfolio_id").orderBy(F.col("pnl_date").desc_nulls_first())
    recent = pnl.withColumn("_rank", F.row_number().over(recent_first)).filter(F.col("_rank") <= last_n)
    bench = F.broadcast(
        benchmarks.filter(F.col("benchmark_id") == benchmark_id).select(
            F.col("benchmark_date").alias("pnl_date"), "benchmark_name",
            F.col("return_mtd").alias("benchmark_return_mtd"), F.col("return_ytd").alias("benchmark_return_ytd"),
        )
    )
    return (
        recent.join(bench, "pnl_date", "left")
        .select(
            "portfolio_id", "portfolio_name", "strategy", "pnl_date", "fiscal_quarter", "position_daily_pnl",
            "cumulative_pnl", "total_market_value", "num_positions", "total_traded_notional", "total_commissions",
            "num_trades", "benchmark_name", "benchmark_return_mtd", "benchmark_return_ytd",
            div0("position_daily_pnl", "total_market_value").alias("daily_return_pct"),
        )
        .orderBy(F.col("portfolio_id").asc_nulls_last(), F.col("pnl_date").desc_nulls_first())
    )


def report_ic_dashboard(fund_performance: DataFrame, summary: DataFrame, funds: DataFrame) -> DataFrame:
    """Each fund's latest performance row beside each of its portfolios' latest holdings summary.

    A NULL date counts as the latest on both sides, and the two dates may
    differ. Ordered by fund NAV, then portfolio market value, both descending
    with NULLs first.
    """
    fund_latest = Window.partitionBy("fund_id").orderBy(
        F.col("valuation_date").desc_nulls_first(), F.col("fund_nav").desc_nulls_first(), F.col("fund_name").desc_nulls_first()
    )
    fund_side = (
        fund_performance.withColumn("_rank", F.row_number().over(fund_latest))
        .filter(F.col("_rank") == 1)
        .join(funds.select("fund_id", "vintage_year", "carry_rate", "hurdle_rate", "management_fee_rate"), "fund_id")
    )
    port_latest = Window.partitionBy("portfolio_id").orderBy(
        F.col("position_date").desc_nulls_first(), F.col("total_market_value").desc_nulls_first(),
        F.col("portfolio_name").desc_nulls_first(), F.col("fund_id").desc_nulls_first(),
    )
    port_side = (
        summary.withColumn("_rank", F.row_number().over(port_latest))
        .filter(F.col("_rank") == 1)
        .select(
            "fund_id", "portfolio_id", "portfolio_name", "strategy", "position_date",
            F.col("total_market_value").alias("portfolio_mv"),
            F.col("total_unrealized_pnl").alias("portfolio_unrealized_pnl"),
            "portfolio_return_pct",
            F.col("num_positions").alias("portfolio_num_positions"),
        )
    )
    return (
        fund_side.join(port_side, "fund_id")
        .select(
            "fund_id", "fund_name", "fund_type", "vintage_year", "committed_capital",
            F.col("valuation_date").alias("latest_valuation_date"), "fund_nav", "fund_gav",
            F.col("fund_nav_return").alias("latest_nav_return"), "tvpi_gross", "fund_approx_irr", "fund_tvpi",
            "fund_dpi", "num_portfolios", "fund_total_invested", "fund_total_distributed", "management_fee_rate",
            "carry_rate", "hurdle_rate", "portfolio_id", "portfolio_name", "strategy", "portfolio_mv",
            "portfolio_unrealized_pnl", "portfolio_return_pct", "portfolio_num_positions",
            fiscal_quarter("position_date").alias("reporting_fiscal_quarter"),
        )
        .orderBy(F.col("fund_nav").desc_nulls_first(), F.col("portfolio_mv").desc_nulls_first())
    )


def lp_quarters(cashflows: DataFrame, valuations: DataFrame, funds: DataFrame, portfolios: DataFrame) -> DataFrame:
    """Quarterly cashflow sums and quarter-end valuation per fund and active portfolio.

    Cashflows are summed per calendar quarter (stored amounts, no split by
    investor); quarters without cashflows have no row. The quarter-end values
    are those of the portfolio's latest valuation inside the quarter, ties to
    the greatest valuation id.
    """
    quarter = F.trunc("cashflow_date", "quarter")
    calls, dists, fees, net = _period_sums("cashflow_type")
    quarters = cashflows.groupBy("fund_id", "portfolio_id", quarter.alias("quarter_start")).agg(
        calls.alias("quarter_calls"), dists.alias("quarter_distributions"), fees.alias("quarter_fees"), net.alias("quarter_net")
    )
    in_quarter = Window.partitionBy("portfolio_id", "quarter_start").orderBy(
        F.col("valuation_date").desc_nulls_last(), F.col("valuation_id").desc_nulls_last()
    )
    quarter_end = (
        valuations.filter(F.col("valuation_date").isNotNull())
        .withColumn("quarter_start", F.trunc("valuation_date", "quarter"))
        .withColumn("_rank", F.row_number().over(in_quarter))
        .filter(F.col("_rank") == 1)
        .select(
            "portfolio_id", "quarter_start",
            F.col("net_asset_value").alias("quarter_end_nav"), F.col("gross_asset_value").alias("quarter_end_gav"),
            "unrealized_pnl", "realized_pnl", "valuation_method",
        )
    )
    return (
        quarters.join(
            funds.select(
                "fund_id", "fund_name", "fund_type", "vintage_year", "committed_capital", "management_fee_rate",
                "carry_rate", "hurdle_rate", "gp_commitment_pct",
            ),
            "fund_id",
        )
        .join(portfolios.select("portfolio_id", "portfolio_name", "strategy"), "portfolio_id")
        .join(quarter_end, ["portfolio_id", "quarter_start"], "left")
    )


def report_lp_quarterly(
    cashflows: DataFrame, valuations: DataFrame, funds: DataFrame, portfolios: DataFrame, irr: DataFrame
) -> DataFrame:
    """Quarterly investor report: the figures of :func:`lp_quarters` with lifetime multiples from the IRR model."""
    joined = lp_quarters(cashflows, valuations, funds, portfolios).join(
        irr.select("fund_id", "portfolio_id", "approx_irr", "tvpi", "dpi", "rvpi"), ["fund_id", "portfolio_id"], "left"
    )
    return joined.select(
        "fund_id", "fund_name", "fund_type", "vintage_year", "committed_capital", "management_fee_rate", "carry_rate",
        "hurdle_rate", "gp_commitment_pct", "portfolio_id", "portfolio_name", "strategy", "quarter_start",
        fiscal_quarter("quarter_start").alias("fiscal_quarter"),
        F.year("quarter_start").alias("cashflow_year"),
        "quarter_calls", "quarter_distributions", "quarter_fees", "quarter_net", "quarter_end_nav", "quarter_end_gav",
        "unrealized_pnl", "realized_pnl", "valuation_method", "approx_irr", "tvpi", "dpi", "rvpi",
        pos0("quarter_calls", "committed_capital").alias("quarterly_drawdown_rate"),
        posn("quarter_end_nav", "committed_capital").alias("nav_to_commitment_ratio"),
    ).orderBy(
        F.col("fund_id").asc_nulls_last(), F.col("portfolio_id").asc_nulls_last(), F.col("quarter_start").asc_nulls_last()
    )
