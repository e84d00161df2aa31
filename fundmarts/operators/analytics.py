"""Portfolio, trading and fund analytics over the staged and intermediate models.

Everything here is composed of Spark built-ins except the IRR solver, which
runs numpy on per-group arrays of *date-netted* flows: flows are first summed
per group and date on the executors (with map-side partial aggregation), so a
group handed to Python holds at most one row per distinct date however many
cashflows it has.

Range conditions (a trade or benchmark observation falling between two
snapshot dates) are turned into equi-joins on a month bucket followed by an
exact filter, or into a window over a union, never into all pairs.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import as_double, compounded, div0, posn
from .intermediate import irr_flows
from .windows import keep_greatest


def _zero_if_null(c):
    return F.coalesce(c, F.lit(0).cast("decimal(28,2)"))


# ---------------------------------------------------------------- trading


def counterparty_exposure(trades: DataFrame, raw_counterparties: DataFrame) -> DataFrame:
    """Settled volume per counterparty with rating, activity, share of the total and rank.

    Trades are aggregated per counterparty first; the share and rank then run
    over one row per counterparty, a set bounded by the counterparty master.
    Unknown and NULL counterparty ids keep NULL attributes.
    """
    per_cp = trades.groupBy("counterparty_id").agg(
        F.count(F.lit(1)).alias("num_trades"),
        F.sum(F.abs("notional_amount")).alias("gross_notional"),
        F.sum("notional_amount").alias("net_notional"),
    )
    attrs = raw_counterparties.select("counterparty_id", "counterparty_name", "credit_rating", "is_active").distinct()
    joined = per_cp.join(attrs, "counterparty_id", "left")
    everyone = Window.partitionBy()
    total = F.sum("gross_notional").over(everyone)
    ranked = Window.orderBy(F.col("gross_notional").desc_nulls_last())
    return joined.select(
        "counterparty_id", "counterparty_name", "credit_rating", "is_active", "num_trades", "gross_notional",
        "net_notional", div0("gross_notional", total).alias("share"), F.rank().over(ranked).alias("exposure_rank"),
    )


def settlement_lag_by_counterparty(trades: DataFrame, standard_days: int = 2) -> DataFrame:
    """Settlement timing per counterparty: mean and max days, late, early and undated counts."""
    days = F.col("settlement_days")
    return trades.groupBy("counterparty_id").agg(
        F.count(F.lit(1)).alias("num_trades"),
        F.avg(days.cast("double")).alias("avg_settlement_days"),
        F.max(days).alias("max_settlement_days"),
        F.count_if(days > standard_days).alias("late_trades"),
        F.count_if(days < 0).alias("negative_trades"),
        F.count_if(days.isNull()).alias("undated_trades"),
    )


def approx_distinct_instruments(trades: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Approximate distinct instruments traded per portfolio and month, with the exact trade count.

    Uses mergeable HyperLogLog sketches, exact for small counts, so monthly
    sketches could be unioned into longer periods without rescanning trades.
    """
    return trades.groupBy("portfolio_id", F.trunc("trade_date", "month").alias("month")).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("instrument_id", lg_config_k)).alias("approx_instruments"),
        F.count(F.lit(1)).alias("num_trades"),
    )


def approx_notional_quantiles(trades: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile absolute notional per portfolio.

    Each quantile is a stored value whose rank is within ``1 / accuracy`` of
    the target rank; groups smaller than the summary are answered exactly.
    """
    size = F.abs("notional_amount")
    q = F.percentile_approx(size, [0.5, 0.9, 0.99], accuracy)
    return (
        trades.filter(F.col("notional_amount").isNotNull())
        .groupBy("portfolio_id")
        .agg(F.count(F.lit(1)).alias("num_trades"), q.alias("_q"))
        .select(
            "portfolio_id", "num_trades",
            F.col("_q")[0].cast("decimal(18,2)").alias("q50"),
            F.col("_q")[1].cast("decimal(18,2)").alias("q90"),
            F.col("_q")[2].cast("decimal(18,2)").alias("q99"),
        )
    )


def trade_activity_rollup(trades: DataFrame, portfolios: DataFrame) -> DataFrame:
    """Monthly settled trading totals by portfolio, by fund, by month and overall, in one result."""
    joined = trades.join(portfolios.select("portfolio_id", "fund_id"), "portfolio_id").withColumn(
        "month", F.trunc("trade_date", "month")
    )
    rolled = joined.rollup("month", "fund_id", "portfolio_id").agg(
        F.grouping_id().alias("_gid"),
        F.count(F.lit(1)).alias("num_trades"),
        F.sum("notional_amount").alias("notional"),
        F.sum("commission").alias("commissions"),
    )
    level = (
        F.when(F.col("_gid") == 0, F.lit("portfolio"))
        .when(F.col("_gid") == 1, F.lit("fund"))
        .when(F.col("_gid") == 3, F.lit("month"))
        .otherwise(F.lit("total"))
    )
    return rolled.select(level.alias("level"), "fund_id", "portfolio_id", "month", "num_trades", "notional", "commissions")


def position_trade_reconciliation(positions: DataFrame, trades: DataFrame) -> DataFrame:
    """Each snapshot's quantity change against the net settled trades since the previous snapshot.

    Snapshots and signed trades of one portfolio and instrument are merged in
    date order; each trade is assigned to the first snapshot on or after its
    date, so trades are summed per snapshot without pairing every trade with
    every snapshot. Buys add, sells and short sales subtract, other types are
    ignored.
    """
    keys = ["portfolio_id", "instrument_id"]
    snaps = (
        positions.filter(F.col("portfolio_id").isNotNull() & F.col("instrument_id").isNotNull() & F.col("position_date").isNotNull())
        .groupBy(*keys, "position_date")
        .agg(F.sum("quantity").alias("quantity"))
    )
    kind = F.col("trade_type")
    signed = F.when(kind == "buy", F.col("quantity")).when(kind.isin("sell", "sell_short"), -F.col("quantity"))
    moves = (
        trades.filter(F.col("portfolio_id").isNotNull() & F.col("instrument_id").isNotNull() & F.col("trade_date").isNotNull())
        .select(*keys, F.col("trade_date").alias("event_date"), signed.alias("traded"))
        .filter(F.col("traded").isNotNull())
        .groupBy(*keys, "event_date")
        .agg(F.sum("traded").alias("traded"))
        .select(*keys, "event_date", F.lit(0).alias("_kind"), "traded", F.lit(None).cast("date").alias("snapshot_date"))
    )
    marks = snaps.select(*keys, F.col("position_date").alias("event_date"), F.lit(1).alias("_kind"),
                         F.lit(None).cast("decimal(28,4)").alias("traded"), F.col("position_date").alias("snapshot_date"))
    onward = Window.partitionBy(*keys).orderBy("event_date", "_kind").rowsBetween(Window.currentRow, Window.unboundedFollowing)
    assigned = (
        moves.unionByName(marks)
        .withColumn("next_snapshot", F.min("snapshot_date").over(onward))
        .filter((F.col("_kind") == 0) & F.col("next_snapshot").isNotNull())
        .groupBy(*keys, F.col("next_snapshot").alias("position_date"))
        .agg(F.sum("traded").alias("traded_quantity"))
    )
    history = Window.partitionBy(*keys).orderBy("position_date")
    with_prev = snaps.select(
        *keys, "position_date", F.lag("position_date").over(history).alias("prev_date"),
        (F.col("quantity") - F.lag("quantity").over(history)).alias("quantity_change"),
    ).filter(F.col("prev_date").isNotNull())
    traded = F.coalesce(F.col("traded_quantity"), F.lit(0)).cast("decimal(29,4)")
    return with_prev.join(assigned, [*keys, "position_date"], "left").select(
        *keys, "position_date", "prev_date", F.col("quantity_change").cast("decimal(29,4)").alias("quantity_change"),
        traded.alias("traded_quantity"),
        (F.col("quantity_change") - traded).cast("decimal(30,4)").alias("break_quantity"),
    )


# ---------------------------------------------------------------- holdings


def portfolio_concentration_topk(daily_positions: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` largest positions by absolute market value per portfolio and date, with cumulative weight."""
    order = Window.partitionBy("portfolio_id", "position_date").orderBy(
        F.abs("market_value").desc_nulls_last(), F.col("instrument_id").asc_nulls_last(), F.col("position_id").asc_nulls_last()
    )
    ranked = daily_positions.withColumn("position_rank", F.row_number().over(order)).filter(F.col("position_rank") <= k)
    upto = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return ranked.select(
        "portfolio_id", "position_date", "position_rank", "instrument_id", "market_value", "weight_in_portfolio",
        F.sum("weight_in_portfolio").over(upto).alias("cumulative_weight"),
    )


def exposure_breakdown(daily_positions: DataFrame) -> DataFrame:
    """Market value per portfolio and date split by currency, liquidity class and instrument type."""
    dims = F.array(
        F.struct(F.lit("currency").alias("dimension"), F.col("currency").alias("dimension_value")),
        F.struct(F.lit("liquidity_class").alias("dimension"), F.col("liquidity_class").alias("dimension_value")),
        F.struct(F.lit("instrument_type").alias("dimension"), F.col("instrument_type").alias("dimension_value")),
    )
    long = daily_positions.select("portfolio_id", "position_date", "market_value", F.inline(dims))
    grouped = long.groupBy("portfolio_id", "position_date", "dimension", "dimension_value").agg(
        F.sum("market_value").alias("market_value"), F.count(F.lit(1)).alias("num_positions")
    )
    total = F.sum("market_value").over(Window.partitionBy("portfolio_id", "position_date", "dimension"))
    return grouped.select(
        "portfolio_id", "position_date", "dimension", "dimension_value", "market_value", "num_positions",
        div0("market_value", total).alias("share"),
    )


def maturity_ladder(daily_positions: DataFrame, instruments: DataFrame) -> DataFrame:
    """Debt holdings per portfolio and date bucketed by remaining years to maturity."""
    debt = daily_positions.filter(
        (F.col("liquidity_class") == "semi_liquid") | (F.col("instrument_type") == "real_estate_debt")
    ).join(instruments.select("instrument_id", "maturity_date"), "instrument_id")
    years = F.datediff("maturity_date", "position_date") / F.lit(365.25)
    bucket = (
        F.when(F.col("maturity_date").isNull(), F.lit("no_maturity"))
        .when(years <= 0, F.lit("matured"))
        .when(years <= 1, F.lit("0-1y"))
        .when(years <= 3, F.lit("1-3y"))
        .when(years <= 5, F.lit("3-5y"))
        .when(years <= 10, F.lit("5-10y"))
        .otherwise(F.lit("10y+"))
    )
    return debt.groupBy("portfolio_id", "position_date", bucket.alias("bucket")).agg(
        F.sum("market_value").alias("market_value"), F.count(F.lit(1)).alias("num_positions")
    )


def historical_var(pnl: DataFrame, level: float = 0.95) -> DataFrame:
    """Historical value at risk and expected shortfall of each portfolio's daily PnL series.

    With n observations and m = ceil((1 - level) x n), VaR is minus the m-th
    smallest PnL and expected shortfall minus the mean of the m smallest. The
    tail size is computed in exact decimal arithmetic.
    """
    tail = Decimal(1) - Decimal(str(level))
    values = pnl.filter(F.col("position_daily_pnl").isNotNull())
    order = Window.partitionBy("portfolio_id").orderBy("position_daily_pnl")
    whole = Window.partitionBy("portfolio_id")
    ranked = values.select(
        "portfolio_id", "position_daily_pnl",
        F.row_number().over(order).alias("_k"),
        F.count(F.lit(1)).over(whole).alias("_n"),
    ).withColumn("_m", F.ceil(F.lit(tail) * F.col("_n")))
    return (
        ranked.filter(F.col("_k") <= F.col("_m"))
        .groupBy("portfolio_id")
        .agg(
            F.first("_n").alias("observations"),
            (-F.max("position_daily_pnl")).alias("var_95"),
            (-F.avg(as_double("position_daily_pnl"))).alias("expected_shortfall_95"),
        )
    )


# ---------------------------------------------------------------- valuations


def rolling_portfolio_volatility(valuations_enriched: DataFrame, periods: int = 4) -> DataFrame:
    """Rolling compounded NAV return and sample volatility over the last ``periods`` valuations."""
    frame = Window.partitionBy("portfolio_id").orderBy(F.col("valuation_date").asc_nulls_last()).rowsBetween(
        -(periods - 1), Window.currentRow
    )
    return valuations_enriched.select(
        "portfolio_id", "valuation_date", "nav_return_pct",
        compounded("nav_return_pct", frame).alias("rolling_4_return"),
        F.stddev_samp("nav_return_pct").over(frame).alias("rolling_4_volatility"),
    )


def portfolio_nav_drawdown(valuations_enriched: DataFrame) -> DataFrame:
    """Largest peak-to-trough NAV decline of each portfolio.

    The drawdown at a valuation is NAV over the running peak minus 1, defined
    where the peak is positive. The trough is the earliest date of the smallest
    drawdown, the peak the earliest date on or before it with the peak NAV.
    """
    series = valuations_enriched.filter(F.col("valuation_date").isNotNull() & F.col("net_asset_value").isNotNull()).select(
        "portfolio_id", "valuation_date", "net_asset_value"
    )
    so_far = Window.partitionBy("portfolio_id").orderBy("valuation_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    marked = series.withColumn("_peak", F.max("net_asset_value").over(so_far)).withColumn(
        "_dd", F.when(F.col("_peak") > 0, as_double("net_asset_value") / as_double("_peak") - F.lit(1.0))
    )
    trough = (
        marked.filter(F.col("_dd").isNotNull())
        .groupBy("portfolio_id")
        .agg(F.min(F.struct("_dd", "valuation_date", "net_asset_value", "_peak")).alias("_t"))
        .select(
            "portfolio_id", F.col("_t._dd").alias("max_drawdown"), F.col("_t.valuation_date").alias("trough_date"),
            F.col("_t.net_asset_value").alias("trough_nav"), F.col("_t._peak").alias("peak_nav"),
        )
    )
    peaks = series.join(trough, "portfolio_id").filter(
        (F.col("valuation_date") <= F.col("trough_date")) & (F.col("net_asset_value") == F.col("peak_nav"))
    )
    peak_dates = peaks.groupBy("portfolio_id").agg(F.min("valuation_date").alias("peak_date"))
    return trough.join(peak_dates, "portfolio_id").select(
        "portfolio_id", "peak_date", "peak_nav", "trough_date", "trough_nav", "max_drawdown"
    )


def nav_return_outliers(valuations_enriched: DataFrame, threshold: float = 3.0, min_points: int = 4) -> DataFrame:
    """Valuation periods whose NAV return is more than ``threshold`` standard deviations from the portfolio mean."""
    r = F.col("nav_return_pct")
    whole = Window.partitionBy("portfolio_id")
    stats = valuations_enriched.filter(r.isNotNull()).select(
        "portfolio_id", "valuation_date", "valuation_id", "nav_return_pct",
        F.count(F.lit(1)).over(whole).alias("_n"), F.avg(r).over(whole).alias("_mean"), F.stddev_samp(r).over(whole).alias("_sd"),
    )
    z = (r - F.col("_mean")) / F.col("_sd")
    return (
        stats.filter((F.col("_n") >= min_points) & (F.col("_sd") > 0))
        .withColumn("z_score", z)
        .filter(F.abs("z_score") > threshold)
        .select("portfolio_id", "valuation_date", "valuation_id", "nav_return_pct", "z_score")
    )


def _months_between_inclusive(start, end):
    return F.sequence(F.trunc(start, "month"), F.trunc(end, "month"), F.expr("interval 1 month"))


def benchmark_excess_return(valuations_enriched: DataFrame, benchmarks: DataFrame, benchmark_id: str = "BM_SP500") -> DataFrame:
    """Each valuation period's NAV return against one benchmark compounded over the same dates.

    The period is (previous valuation date, valuation date]. Each period is
    expanded to the months it touches and joined to the benchmark series on
    the month, then filtered to the exact dates.
    """
    order = Window.partitionBy("portfolio_id").orderBy(F.col("valuation_date").asc_nulls_last())
    periods = valuations_enriched.select(
        "portfolio_id", "valuation_date", F.lag("valuation_date").over(order).alias("prev_valuation_date"), "nav_return_pct"
    ).filter(F.col("nav_return_pct").isNotNull())
    spans = periods.filter(
        F.col("prev_valuation_date").isNotNull() & F.col("valuation_date").isNotNull() & (F.col("prev_valuation_date") < F.col("valuation_date"))
    ).select(
        "portfolio_id", "valuation_date", "prev_valuation_date",
        F.explode(_months_between_inclusive(F.date_add("prev_valuation_date", 1), F.col("valuation_date"))).alias("_month"),
    )
    series = F.broadcast(
        benchmarks.filter((F.col("benchmark_id") == benchmark_id) & F.col("return_mtd").isNotNull()).select(
            F.trunc("benchmark_date", "month").alias("_month"), "benchmark_date", as_double("return_mtd").alias("_r")
        )
    )
    hits = (
        spans.join(series, "_month")
        .filter((F.col("benchmark_date") > F.col("prev_valuation_date")) & (F.col("benchmark_date") <= F.col("valuation_date")))
        .groupBy("portfolio_id", "valuation_date")
        .agg((F.product(F.lit(1.0) + F.col("_r")) - F.lit(1.0)).alias("benchmark_return"), F.count(F.lit(1)).alias("benchmark_points"))
    )
    joined = periods.join(hits, ["portfolio_id", "valuation_date"], "left")
    return joined.select(
        "portfolio_id", "valuation_date", "prev_valuation_date", "nav_return_pct", "benchmark_return",
        F.coalesce("benchmark_points", F.lit(0).cast("bigint")).alias("benchmark_points"),
        (F.col("nav_return_pct") - F.col("benchmark_return")).alias("excess_return"),
    )


def portfolio_benchmark_beta(excess: DataFrame, min_points: int = 4) -> DataFrame:
    """Least-squares alpha, beta and R-squared of valuation-period returns on benchmark returns."""
    x, y = F.col("benchmark_return"), F.col("nav_return_pct")
    stats = excess.filter(x.isNotNull() & y.isNotNull()).groupBy("portfolio_id").agg(
        F.count(F.lit(1)).alias("n"), F.avg(x).alias("_mx"), F.avg(y).alias("_my"),
        F.var_samp(x).alias("_vx"), F.var_samp(y).alias("_vy"), F.covar_samp(x, y).alias("_cxy"), F.corr(x, y).alias("_r"),
    )
    beta = F.col("_cxy") / F.col("_vx")
    return stats.filter((F.col("n") >= min_points) & (F.col("_vx") > 0)).select(
        "portfolio_id", "n", (F.col("_my") - beta * F.col("_mx")).alias("alpha"), beta.alias("beta"),
        F.when(F.col("_vy") > 0, F.col("_r") * F.col("_r")).alias("r_squared"),
    )


def stale_valuations(valuations: DataFrame, portfolios: DataFrame, as_of: dt.date | str | None = None, max_age_days: int = 120) -> DataFrame:
    """Active portfolios whose latest valuation is older than ``max_age_days`` at ``as_of``, or missing."""
    today = F.current_date() if as_of is None else F.lit(str(as_of)).cast("date")
    latest = valuations.groupBy("portfolio_id").agg(F.max("valuation_date").alias("latest_valuation_date"))
    active = portfolios.select("portfolio_id", "fund_id").groupBy("portfolio_id").agg(F.max("fund_id").alias("fund_id"))
    aged = active.join(latest, "portfolio_id", "left").withColumn("age_days", F.datediff(today, F.col("latest_valuation_date")))
    return aged.filter(F.col("latest_valuation_date").isNull() | (F.col("age_days") > max_age_days)).select(
        "portfolio_id", "fund_id", "latest_valuation_date", "age_days"
    )


def asof_fund_nav(
    valuations: DataFrame,
    portfolios: DataFrame,
    dates: DataFrame,
    start: str = "2019-03-31",
    end: str = "2024-12-31",
) -> DataFrame:
    """Fund NAV on every calendar quarter-end, carrying each portfolio's latest earlier valuation forward.

    Each valuation serves the as-of dates from its own date up to the
    portfolio's next valuation date. Its validity interval is expanded to the
    months it covers and equi-joined with the as-of dates on the month, then
    filtered to the exact interval, so each (portfolio, as-of date) pair is
    produced once without pairing every valuation with every date.
    """
    asof = F.broadcast(
        dates.filter(F.col("is_quarter_end") & (F.col("date_day") >= F.lit(start).cast("date")) & (F.col("date_day") <= F.lit(end).cast("date")))
        .select(F.col("date_day").alias("as_of_date"))
        .distinct()
        .withColumn("_month", F.trunc("as_of_date", "month"))
    )
    owners = portfolios.filter(F.col("fund_id").isNotNull()).select("portfolio_id", "fund_id").distinct()
    per_day = keep_greatest(
        valuations.filter(F.col("valuation_date").isNotNull()).select("portfolio_id", "valuation_date", "valuation_id", "net_asset_value"),
        ["portfolio_id", "valuation_date"], ["valuation_id"],
    )
    nxt = Window.partitionBy("portfolio_id").orderBy("valuation_date")
    intervals = per_day.withColumn("_until", F.lead("valuation_date").over(nxt))
    last_month = F.least(
        F.coalesce(F.date_sub("_until", 1), F.lit(end).cast("date")), F.lit(end).cast("date")
    )
    spans = intervals.filter(F.col("valuation_date") <= F.lit(end).cast("date")).select(
        "portfolio_id", "valuation_date", "net_asset_value", "_until",
        F.explode(_months_between_inclusive(F.col("valuation_date"), last_month)).alias("_month"),
    )
    served = spans.join(asof, "_month").filter(
        (F.col("as_of_date") >= F.col("valuation_date")) & (F.col("_until").isNull() | (F.col("as_of_date") < F.col("_until")))
    )
    return (
        served.join(owners, "portfolio_id")
        .groupBy("fund_id", "as_of_date")
        .agg(
            F.sum("net_asset_value").alias("fund_nav"),
            F.countDistinct("portfolio_id").alias("num_portfolios"),
            F.min("valuation_date").alias("oldest_valuation_date"),
        )
    )


# ---------------------------------------------------------------- funds


def investor_capital_accounts(cashflows: DataFrame) -> DataFrame:
    """Capital called, distributed, fees and net stored amount per investor and fund."""
    kind, amount = F.col("cashflow_type"), F.col("amount")
    called = _zero_if_null(F.sum(F.when(kind == "capital_call", amount)))
    distributed = _zero_if_null(F.sum(F.when(kind == "distribution", amount)))
    return cashflows.groupBy("investor_id", "fund_id").agg(
        called.alias("called"),
        distributed.alias("distributed"),
        _zero_if_null(F.sum(F.when(kind == "management_fee", amount))).alias("fees"),
        _zero_if_null(F.sum(amount)).alias("net_amount"),
        F.count(F.lit(1)).alias("num_cashflows"),
        F.min("cashflow_date").alias("first_date"),
        F.max("cashflow_date").alias("last_date"),
    ).withColumn("dpi", posn("distributed", "called"))


def fund_commitment_utilization(funds: DataFrame, cashflows: DataFrame) -> DataFrame:
    """Capital called and distributed per fund, across its portfolios, against the commitment."""
    kind, amount = F.col("cashflow_type"), F.col("amount")
    per_fund = cashflows.groupBy("fund_id").agg(
        F.sum(F.when(kind == "capital_call", amount)).alias("called"),
        F.sum(F.when(kind == "distribution", amount)).alias("distributed"),
        F.sum(F.when(kind == "management_fee", amount)).alias("fees"),
    )
    joined = funds.select("fund_id", "fund_status", "committed_capital").join(per_fund, "fund_id", "left")
    called = _zero_if_null(F.col("called"))
    return joined.select(
        "fund_id", "fund_status", "committed_capital", called.alias("called"),
        _zero_if_null(F.col("distributed")).alias("distributed"), _zero_if_null(F.col("fees")).alias("fees"),
    ).select(
        "*",
        posn("called", "committed_capital").alias("utilization"),
        posn("distributed", "called").alias("dpi"),
        (F.col("committed_capital") - F.col("called")).alias("uncalled"),
    )


IRR_LOW, IRR_HIGH = -0.99, 100.0


def _npv(rate: float, amounts: np.ndarray, years: np.ndarray) -> float:
    return float(np.sum(amounts * np.power(1.0 + rate, -years)))


def _bisected(lo: float, hi: float, amounts: np.ndarray, years: np.ndarray) -> float:
    """The root between two rates whose NPVs have opposite signs."""
    f_lo = _npv(lo, amounts, years)
    for _ in range(200):
        mid = 0.5 * (lo + hi)
        f_mid = _npv(mid, amounts, years)
        if f_mid == 0.0 or hi - lo <= 1e-15 * max(1.0, abs(mid)):
            return mid
        if (f_mid < 0) == (f_lo < 0):
            lo, f_lo = mid, f_mid
        else:
            hi = mid
    return 0.5 * (lo + hi)


def _turning_point_root(lo: float, hi: float, amounts: np.ndarray, years: np.ndarray, close: float) -> float | None:
    """A root where the NPV, of one sign at both rates, dips to zero between them; None if it stays away."""
    outer, sign = lo, np.sign(_npv(lo, amounts, years))
    for _ in range(16):
        rates = np.linspace(lo, hi, 17)
        distance = sign * np.array([_npv(r, amounts, years) for r in rates])
        k = int(np.argmin(distance))
        if abs(distance[k]) <= close:
            return float(rates[k])
        if distance[k] < 0:
            return _bisected(outer, float(rates[k]), amounts, years)
        lo, hi = float(rates[max(k - 1, 0)]), float(rates[min(k + 1, 16)])
    return None


def solve_irr(amounts: np.ndarray, years: np.ndarray, tolerance: float = 1e-6) -> float | None:
    """An annual rate in (-0.99, 100) where the NPV of the dated flows is within tolerance of zero.

    The NPV is scanned on a grid of growth factors spaced evenly in log space,
    a block of grid points at a time so memory stays bounded for long flow
    histories; the sign change nearest a zero rate is refined by bisection.
    Without a sign change, two roots may still lie between neighbouring points,
    so the turning points nearest to zero are searched. None if there is no root.
    """
    scale = float(np.sum(np.abs(amounts)))
    if scale == 0.0:
        return None
    grid = np.expm1(np.linspace(np.log1p(IRR_LOW + 1e-9), np.log1p(IRR_HIGH - 1e-9), 1201))
    log_growth = np.log1p(grid)
    values = np.empty_like(grid)
    step = max(1, 2_000_000 // max(1, len(years)))
    with np.errstate(over="ignore", invalid="ignore"):
        for start in range(0, len(grid), step):
            chunk = log_growth[start:start + step]
            values[start:start + step] = (amounts[None, :] * np.exp(-chunk[:, None] * years[None, :])).sum(axis=1)
    finite = np.isfinite(values)
    exact = np.where(finite & (np.abs(values) <= tolerance * scale))[0]
    signs = np.sign(values)
    change = np.where(finite[:-1] & finite[1:] & (signs[:-1] * signs[1:] < 0))[0]
    candidates = [(abs(grid[i]), "exact", i) for i in exact] + [(min(abs(grid[i]), abs(grid[i + 1])), "bracket", i) for i in change]
    if candidates:
        _, kind, i = min(candidates)
        return float(grid[i]) if kind == "exact" else _bisected(float(grid[i]), float(grid[i + 1]), amounts, years)
    size = np.where(finite, np.abs(values), np.inf)
    dips = np.where(finite[:-2] & finite[2:] & (size[1:-1] <= size[:-2]) & (size[1:-1] <= size[2:]))[0] + 1
    for i in sorted(dips, key=lambda i: abs(grid[i])):
        root = _turning_point_root(float(grid[i - 1]), float(grid[i + 1]), amounts, years, tolerance * scale)
        if root is not None:
            return root
    return None


def _irr_groups(netted: DataFrame, keys: list[str]) -> DataFrame:
    """Solve each group's IRR from its date-netted flows with numpy, one small array per group."""
    key_schema = ", ".join(f"{k} string" for k in keys)
    schema = f"{key_schema}, num_flows bigint, irr double, npv_at_irr double"

    def solve(pdf: pd.DataFrame) -> pd.DataFrame:
        first = pdf.iloc[0]
        out = {k: [first[k]] for k in keys}
        n = int(pdf["n"].sum())
        has_both = bool(pdf["pos"].any()) and bool(pdf["neg"].any())
        days = pd.to_datetime(pdf["flow_date"])
        years = ((days - days.min()).dt.days.to_numpy(dtype=float)) / 365.0
        amounts = pdf["amount"].astype(float).to_numpy()
        irr = None
        if has_both and pdf["flow_date"].nunique() > 1:
            irr = solve_irr(amounts, years)
        out["num_flows"] = [n]
        out["irr"] = [irr]
        out["npv_at_irr"] = [None if irr is None else _npv(irr, amounts, years)]
        return pd.DataFrame(out)

    return netted.groupBy(*keys).applyInPandas(solve, schema)


def _netted_flows(flows: DataFrame, keys: list[str]) -> DataFrame:
    valid = flows.filter(F.col("flow_date").isNotNull() & F.col("amount").isNotNull())
    return valid.groupBy(*keys, "flow_date").agg(
        F.sum("amount").cast("double").alias("amount"),
        F.count(F.lit(1)).alias("n"),
        F.max(F.col("amount") > 0).alias("pos"),
        F.max(F.col("amount") < 0).alias("neg"),
    )


def solved_irr(cashflows: DataFrame, valuations: DataFrame, portfolios: DataFrame) -> DataFrame:
    """Money-weighted IRR per fund and portfolio, solved from dated signed flows (days / 365 years)."""
    keys = ["fund_id", "portfolio_id"]
    return _irr_groups(_netted_flows(irr_flows(cashflows, valuations, portfolios), keys), keys)


def fund_pooled_irr(cashflows: DataFrame, valuations: DataFrame, portfolios: DataFrame) -> DataFrame:
    """Money-weighted IRR per fund, pooling the flows of all its portfolios."""
    keys = ["fund_id"]
    return _irr_groups(_netted_flows(irr_flows(cashflows, valuations, portfolios), keys), keys)


# ---------------------------------------------------------------- roll-forwards and turnover


def fund_nav_bridge(fund_nav_asof: DataFrame, cashflows: DataFrame) -> DataFrame:
    """Quarterly NAV roll-forward per fund: opening NAV, flows, value change and closing NAV.

    Closing NAV is the fund's quarter-end NAV with valuations carried forward
    (see :func:`asof_fund_nav`); opening NAV is the previous quarter-end's.
    Calls, distributions and fees are the stored amounts of the fund's
    cashflows dated in the quarter (fees are stored negative). The value change
    is what the flows do not explain: closing - opening - calls +
    distributions - fees. The first quarter of a fund has no opening NAV and no
    value change.
    """
    kind, amount = F.col("cashflow_type"), F.col("amount")
    flows = (
        cashflows.filter(F.col("cashflow_date").isNotNull())
        .groupBy("fund_id", F.last_day(F.add_months(F.trunc("cashflow_date", "quarter"), 2)).alias("as_of_date"))
        .agg(
            F.sum(F.when(kind == "capital_call", amount)).alias("calls"),
            F.sum(F.when(kind == "distribution", amount)).alias("distributions"),
            F.sum(F.when(kind == "management_fee", amount)).alias("fees"),
        )
    )
    order = Window.partitionBy("fund_id").orderBy("as_of_date")
    nav = fund_nav_asof.select(
        "fund_id", "as_of_date", F.lag("fund_nav").over(order).alias("opening_nav"), F.col("fund_nav").alias("closing_nav")
    )
    joined = nav.join(flows, ["fund_id", "as_of_date"], "left")
    calls, dists, fees = (_zero_if_null(F.col(c)) for c in ("calls", "distributions", "fees"))
    change = F.col("closing_nav") - F.col("opening_nav") - calls + dists - fees
    return joined.select(
        "fund_id", F.col("as_of_date").alias("quarter_end"), "opening_nav",
        calls.alias("calls"), dists.alias("distributions"), fees.alias("fees"),
        change.cast("decimal(32,2)").alias("value_change"), "closing_nav",
    )


def portfolio_turnover(trades: DataFrame, summary: DataFrame) -> DataFrame:
    """Monthly settled gross notional per portfolio against its month-end market value.

    ``turnover`` is the month's gross traded notional over the market value of
    the portfolio's snapshot on the last day of that month, NULL unless that
    value is positive. Months with trades but no month-end snapshot keep NULL
    snapshot values.
    """
    traded = (
        trades.filter(F.col("portfolio_id").isNotNull() & F.col("trade_date").isNotNull())
        .groupBy("portfolio_id", F.trunc("trade_date", "month").alias("month"))
        .agg(F.count(F.lit(1)).alias("num_trades"), F.sum(F.abs("notional_amount")).alias("gross_notional"))
    )
    month_end = summary.filter(F.col("position_date") == F.last_day("position_date")).groupBy(
        "portfolio_id", F.trunc("position_date", "month").alias("month")
    ).agg(F.sum("total_market_value").alias("month_end_market_value"))
    joined = traded.join(month_end, ["portfolio_id", "month"], "left")
    return joined.select(
        "portfolio_id", "month", "num_trades", "gross_notional", "month_end_market_value",
        posn("gross_notional", "month_end_market_value").alias("turnover"),
    )
