"""Intermediate models: enrichment, running totals, fund NAV, attribution and multiples.

Inputs are staged DataFrames (see :mod:`fundmarts.operators.staging`). Joins to
the small dimension tables (instruments, counterparties, portfolios, funds) are
plain equi-joins that Spark broadcasts when the side is under the broadcast
threshold; the calendar, bounded by the number of days it spans, is always
broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import (
    as_double,
    calculate_dpi,
    calculate_return,
    calculate_tvpi,
    compounded,
    div0,
    finite_or_null,
    fiscal_quarter,
    pos0,
    posn,
)
from .joins import numbered, times_copies, with_copies
from .windows import keep_greatest, running_totals


def _calendar(dates: DataFrame, date_col: str, *cols: str) -> DataFrame:
    return F.broadcast(dates.select(F.col("date_day").alias(date_col), *cols))


def int_trade_enriched(trades: DataFrame, instruments: DataFrame, counterparties: DataFrame, portfolios: DataFrame) -> DataFrame:
    """Settled trades with attributes, one per portfolio, instrument and day, with running notional.

    Trades are inner-joined to instruments, active counterparties and active
    portfolios first; then the greatest ``trade_id`` per portfolio, instrument
    and trade date survives (remaining ties to the row greatest in the other
    columns). ``cumulative_notional`` runs per portfolio by trade date, then
    trade id.
    """
    # Staged trades are dealt by portfolio and day. They stay so, since the known ids are broadcast and attributes join last. If an id has several rows of
    # attributes, the greatest one is taken, as the greatest joined row would have it.
    attributes = {
        "portfolio_id": portfolios.select("portfolio_id", "portfolio_name", "strategy", "manager_name"),
        "instrument_id": instruments.select("instrument_id", "instrument_name", "instrument_type", "sector", "liquidity_class"),
        "counterparty_id": counterparties.select("counterparty_id", "counterparty_name", "counterparty_type", "credit_rating"),
    }
    known = trades.select(
        "trade_id", "portfolio_id", "instrument_id", "counterparty_id", "trade_date", "settlement_date", "trade_type",
        "quantity", "price", "notional_amount", "commission", "currency", "settlement_days",
    )
    for key, rows in attributes.items():
        known = known.join(F.broadcast(rows.select(key)), key, "left_semi")
    survivors = keep_greatest(known, ["portfolio_id", "trade_date", "instrument_id"], ["trade_id", "counterparty_id"], dealt=True)
    enriched = running_totals(
        survivors,
        by=["portfolio_id"],
        day="trade_date",
        tiebreak=[F.col("trade_id").asc_nulls_last(), F.col("instrument_id").asc_nulls_last()],
        values={"cumulative_notional": F.col("notional_amount")},
        result_type="decimal(28,2)",
        dealt=True,
    )
    for key, rows in attributes.items():
        enriched = enriched.join(keep_greatest(rows, [key], []), key)
    return enriched.select(
        "trade_id", "portfolio_id", "portfolio_name", "strategy", "manager_name",
        "instrument_id", "instrument_name", "instrument_type", "sector", "liquidity_class",
        "counterparty_id", "counterparty_name", "counterparty_type", "credit_rating",
        "trade_date", "settlement_date", "trade_type", "quantity", "price", "notional_amount",
        "commission", "currency",
        fiscal_quarter("trade_date").alias("fiscal_quarter"),
        "settlement_days", "cumulative_notional",
    )


def int_daily_positions(positions: DataFrame, instruments: DataFrame, portfolios: DataFrame, dates: DataFrame) -> DataFrame:
    """Calendar-day positions with the change in market value since the previous snapshot and portfolio weight.

    Off-calendar, NULL-dated and unknown-instrument snapshots drop out before
    the previous value is looked up. ``daily_pnl`` is the raw change in market
    value (the cost basis on the first snapshot), with no adjustment for trades.
    """
    # Staged positions are dealt by portfolio and instrument. They stay so, since keys are broadcast and attributes join last.
    attributes = {
        "instrument_id": instruments.select("instrument_id", "instrument_name", "instrument_type", "sector", "liquidity_class"),
        "portfolio_id": portfolios.select("portfolio_id", "portfolio_name", "strategy", "fund_id"),
        "position_date": dates.select(
            F.col("date_day").alias("position_date"), "is_business_day", "is_month_end", "is_quarter_end", "fiscal_quarter", "fiscal_year"
        ),
    }
    attributes = {key: numbered(rows, key) for key, rows in attributes.items()}
    joined = positions
    for key, rows in attributes.items():
        joined = joined.join(F.broadcast(rows.select(key, f"_{key}_copy")), key)
    by_holding = Window.partitionBy("portfolio_id", "instrument_id").orderBy(
        *[F.col(c).asc_nulls_last() for c in ("position_date", "position_id", "market_value", "quantity", "cost_basis", "currency")]
    )
    by_day = Window.partitionBy("portfolio_id", "position_date")
    prev_mv = F.lag("market_value").over(by_holding)
    total_mv = F.sum("market_value").over(by_day)
    valued = joined.withColumn("prev_market_value", prev_mv).withColumn("portfolio_total_mv", total_mv)
    for key, rows in attributes.items():
        valued = valued.join(F.broadcast(rows) if key == "position_date" else rows, [key, f"_{key}_copy"])
    return valued.select(
        "position_id", "portfolio_id", "instrument_id", "position_date", "quantity", "market_value",
        "cost_basis", "unrealized_gain_loss", "unrealized_return_pct", "currency", "instrument_name",
        "instrument_type", "sector", "liquidity_class", "portfolio_name", "strategy", "fund_id",
        "is_business_day", "is_month_end", "is_quarter_end", "fiscal_quarter", "fiscal_year",
        "prev_market_value",
        (F.col("market_value") - F.coalesce("prev_market_value", F.col("cost_basis"))).alias("daily_pnl"),
        "portfolio_total_mv",
        div0("market_value", "portfolio_total_mv").alias("weight_in_portfolio"),
    )


def int_cashflow_enriched(cashflows: DataFrame, portfolios: DataFrame, funds: DataFrame) -> DataFrame:
    """Cashflows with fund terms and running called, distributed and net amounts.

    The fund is the cashflow's own ``fund_id``. One row per ``cashflow_id``:
    the latest-dated version (NULL dates last). Running sums per fund and
    portfolio by date then id add stored amounts: calls and distributions both
    add to the net total.
    """
    joined = (
        cashflows.join(portfolios.select("portfolio_id", "portfolio_name", "strategy", "manager_name"), "portfolio_id")
        .join(
            funds.select("fund_id", "fund_name", "fund_type", "committed_capital", "management_fee_rate", "carry_rate", "hurdle_rate"),
            "fund_id",
        )
        .select(
            "cashflow_id", "fund_id", "fund_name", "fund_type", "portfolio_id", "portfolio_name", "strategy",
            "manager_name", "cashflow_date", "cashflow_type", "amount", "currency", "description", "investor_id",
            "cashflow_fiscal_quarter", "cashflow_year", "committed_capital", "management_fee_rate", "carry_rate",
            "hurdle_rate",
        )
    )
    latest = keep_greatest(joined, ["cashflow_id"], ["cashflow_date"])
    kind, amount = F.col("cashflow_type"), F.col("amount")
    with_totals = running_totals(
        latest,
        by=["fund_id", "portfolio_id"],
        day="cashflow_date",
        tiebreak=[F.col("cashflow_id").asc_nulls_last()],
        values={
            "cumulative_called": F.when(kind == "capital_call", amount).otherwise(F.lit(0)),
            "cumulative_distributed": F.when(kind == "distribution", amount).otherwise(F.lit(0)),
            "cumulative_net_cashflow": amount,
        },
        result_type="decimal(28,2)",
    )
    return with_totals.withColumn("pct_called", pos0("cumulative_called", "committed_capital"))


def int_valuation_enriched(valuations: DataFrame, portfolios: DataFrame) -> DataFrame:
    """One valuation per portfolio and date (greatest valuation id) with change since the previous one."""
    joined = valuations.join(portfolios.select("portfolio_id", "portfolio_name", "strategy", "fund_id", "manager_name"), "portfolio_id").select(
        "valuation_id", "portfolio_id", "valuation_date", "gross_asset_value", "net_asset_value", "total_liabilities",
        "unrealized_pnl", "realized_pnl", "valuation_method", "valuation_fiscal_quarter", "portfolio_name",
        "strategy", "fund_id", "manager_name",
    )
    latest = keep_greatest(joined, ["portfolio_id", "valuation_date"], ["valuation_id"])
    w = Window.partitionBy("portfolio_id").orderBy(F.col("valuation_date").asc_nulls_last())
    prev_nav = F.lag("net_asset_value").over(w)
    return latest.select(
        *latest.columns,
        F.lit(1).alias("rn"),
        prev_nav.alias("prev_nav"),
        calculate_return(F.col("net_asset_value"), prev_nav).alias("nav_return_pct"),
        F.datediff(F.col("valuation_date"), F.lag("valuation_date").over(w)).alias("days_between_valuations"),
    )


def int_benchmark_returns(benchmarks: DataFrame, dates: DataFrame) -> DataFrame:
    """Benchmark observations on calendar dates with rolling compounded returns and volatility.

    Frames count rows, not months, current row included; short frames at the
    start of a series still give values.
    """
    joined = benchmarks.join(_calendar(dates, "benchmark_date", "fiscal_year", "is_quarter_end", "is_year_end"), "benchmark_date")
    order = Window.partitionBy("benchmark_id").orderBy("benchmark_date")

    def last(n: int):
        return order.rowsBetween(-(n - 1), Window.currentRow)

    r = as_double("return_mtd")
    return joined.select(
        "benchmark_id", "benchmark_name", "benchmark_date", "return_daily", "return_mtd", "return_ytd",
        "benchmark_level", "benchmark_fiscal_quarter", "fiscal_year", "is_quarter_end", "is_year_end",
        compounded("return_mtd", last(3)).alias("rolling_3m_return"),
        compounded("return_mtd", last(6)).alias("rolling_6m_return"),
        compounded("return_mtd", last(12)).alias("rolling_12m_return"),
        F.stddev_samp(r).over(last(12)).alias("rolling_12m_volatility"),
        F.avg(r).over(last(12)).alias("rolling_12m_avg_return"),
        F.lag("benchmark_level").over(order).alias("prev_benchmark_level"),
    )


def int_fund_nav(valuations: DataFrame, portfolios: DataFrame, funds: DataFrame) -> DataFrame:
    """Fund NAV per valuation date summed over the portfolios valued that day.

    Restatements are all summed; nothing is carried forward. ``tvpi_gross`` is
    NAV over commitment and ignores distributions.
    """
    joined = valuations.join(portfolios.select("portfolio_id", F.col("fund_id")), "portfolio_id").join(
        funds.select("fund_id", "fund_name", "fund_type", "committed_capital", "management_fee_rate"), "fund_id"
    )
    nav = joined.groupBy("fund_id", "fund_name", "fund_type", "committed_capital", "management_fee_rate", "valuation_date").agg(
        F.sum("net_asset_value").alias("fund_nav"),
        F.sum("gross_asset_value").alias("fund_gav"),
        F.sum("total_liabilities").alias("fund_total_liabilities"),
        F.sum("unrealized_pnl").alias("fund_unrealized_pnl"),
        F.sum("realized_pnl").alias("fund_realized_pnl"),
        F.countDistinct("portfolio_id").alias("num_portfolios"),
    )
    w = Window.partitionBy("fund_id").orderBy(F.col("valuation_date").asc_nulls_last())
    prev = F.lag("fund_nav").over(w)
    commitment = F.col("committed_capital")
    return nav.select(
        *nav.columns,
        prev.alias("prev_fund_nav"),
        calculate_return(F.col("fund_nav"), prev).alias("fund_nav_return"),
        F.when(commitment != 0, as_double("fund_nav") / as_double(commitment)).alias("tvpi_gross"),
    )


def int_portfolio_attribution(positions: DataFrame, instruments: DataFrame, portfolios: DataFrame) -> DataFrame:
    """Market value and unrealized gain per portfolio, date and sector, with weight and contribution.

    No calendar join; NULL-dated positions are dropped and a NULL sector is its
    own group. Totals are the sums over all sectors of the portfolio and date.
    """
    dated = positions.filter(F.col("position_date").isNotNull()).join(instruments.select("instrument_id", "sector"), "instrument_id")
    # Summed before portfolios are joined, so that a large portfolio's positions never meet in one task. Dealt by day, which the totals need too.
    by_day = dated.select("portfolio_id", "position_date", "sector", "instrument_id", "market_value", "unrealized_gain_loss").repartition(
        "portfolio_id", "position_date"
    )
    held = by_day.groupBy("portfolio_id", "position_date", "sector").agg(
        F.sum("market_value").alias("sector_mv"),
        F.sum("unrealized_gain_loss").alias("sector_ugl"),
        F.countDistinct("instrument_id").alias("num_instruments"),
    )
    owners = with_copies(portfolios, "portfolio_id", "portfolio_name", "strategy", "fund_id")
    sectors = times_copies(owners.join(held, "portfolio_id"), "sector_mv", "sector_ugl")
    day = Window.partitionBy("portfolio_id", "position_date")
    total_mv = F.sum("sector_mv").over(day).cast("decimal(28,2)")
    total_ugl = F.sum("sector_ugl").over(day).cast("decimal(29,2)")
    out = sectors.select(*sectors.columns, total_mv.alias("total_portfolio_mv"), total_ugl.alias("total_portfolio_ugl"))
    return out.select(
        *out.columns,
        div0("sector_mv", "total_portfolio_mv").alias("sector_weight"),
        div0("sector_ugl", "total_portfolio_ugl").alias("sector_contribution"),
    )


def irr_flows(cashflows: DataFrame, valuations: DataFrame, portfolios: DataFrame) -> DataFrame:
    """Signed dated flows per fund and portfolio: staged cashflows plus terminal values.

    Calls and management fees become ``-abs(amount)``, distributions
    ``abs(amount)``, other types keep their sign. For every active portfolio
    row, each valuation on the portfolio's latest valuation date (restatements
    all) adds a 'terminal_value' flow worth its NAV under the portfolio's fund.
    Columns: fund_id, portfolio_id, flow_date, flow_type, amount.
    """
    kind, amount = F.col("cashflow_type"), F.col("amount")
    signed = (
        F.when(kind.isin("capital_call", "management_fee"), -F.abs(amount))
        .when(kind == "distribution", F.abs(amount))
        .otherwise(amount)
    )
    flows = cashflows.select(
        "fund_id", "portfolio_id", F.col("cashflow_date").alias("flow_date"), kind.alias("flow_type"), signed.alias("amount")
    )
    latest_dates = valuations.groupBy("portfolio_id").agg(F.max("valuation_date").alias("valuation_date"))
    terminal = (
        valuations.join(latest_dates, ["portfolio_id", "valuation_date"])
        .join(portfolios.select("portfolio_id", "fund_id"), "portfolio_id")
        .select(
            "fund_id", "portfolio_id", F.col("valuation_date").alias("flow_date"),
            F.lit("terminal_value").alias("flow_type"), F.col("net_asset_value").alias("amount"),
        )
    )
    return flows.unionByName(terminal)


def int_irr_calculations(cashflows: DataFrame, valuations: DataFrame, portfolios: DataFrame) -> DataFrame:
    """Lifetime invested, distributed and terminal value per fund and portfolio, with multiples.

    ``approx_irr`` is the multiple annualised over the span of all flows,
    ``tvpi ^ (1 / years) - 1``: a closed form, not a solved rate. Fees count in
    the date span but not in the multiple.
    """
    flows = irr_flows(cashflows, valuations, portfolios)
    kind, amount = F.col("flow_type"), F.col("amount")
    agg = flows.groupBy("fund_id", "portfolio_id").agg(
        F.min("flow_date").alias("first_cashflow_date"),
        F.max("flow_date").alias("last_cashflow_date"),
        F.sum(F.when(kind == "capital_call", F.abs(amount)).otherwise(F.lit(0))).alias("total_invested"),
        F.sum(F.when(kind == "distribution", amount).otherwise(F.lit(0))).alias("total_distributed"),
        F.sum(F.when(kind == "terminal_value", amount).otherwise(F.lit(0))).alias("terminal_value"),
        F.sum(amount).alias("net_cashflow"),
    )
    days = F.datediff("last_cashflow_date", "first_cashflow_date")
    years = days / F.lit(365.25)
    invested = F.col("total_invested")
    tvpi = calculate_tvpi("total_distributed", "terminal_value", invested)
    irr = F.when(
        (invested > 0) & (F.col("investment_years") > 0) & (F.col("tvpi") >= 0),
        finite_or_null(F.pow(F.col("tvpi"), F.lit(1.0) / F.col("investment_years")) - F.lit(1.0)),
    )
    return (
        agg.select(
            "fund_id", "portfolio_id", "first_cashflow_date", "last_cashflow_date",
            days.alias("investment_days"), years.alias("investment_years"),
            "total_invested", "total_distributed", "terminal_value", "net_cashflow",
            tvpi.alias("tvpi"),
            calculate_dpi("total_distributed", invested).alias("dpi"),
            posn("terminal_value", invested).alias("rvpi"),
        )
        .withColumn("approx_irr", irr)
    )
