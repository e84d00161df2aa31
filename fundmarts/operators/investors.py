"""Returns, fees, forecasts and restatements that fund investors ask about.

Cashflows here are the current ones: one row per cashflow id, its latest
delivery (see :func:`current_cashflows`), so a corrected cashflow counts once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import as_double, div0
from .windows import keep_greatest

LIQUIDITY_CLASSES = ("liquid", "semi_liquid", "illiquid", "other")
RESTATED_FIGURES = ("quarter_calls", "quarter_distributions", "quarter_fees", "quarter_net", "quarter_end_nav")


def current_cashflows(deliveries: DataFrame) -> DataFrame:
    """The latest delivery of each cashflow id."""
    return keep_greatest(deliveries, ["cashflow_id"], ["loaded_at"])


def _size_of(cashflow_type: str) -> Column:
    """Absolute amount of cashflows of one type, NULL for the others."""
    return F.when(F.col("cashflow_type") == cashflow_type, F.abs("amount"))


def _quarters_between(first: Column, last: Column) -> Column:
    return F.sequence(first, last, F.expr("interval 3 months"))


def portfolio_time_weighted_return(valuations_enriched: DataFrame, cashflows: DataFrame) -> DataFrame:
    """Return per valuation period without the effect of capital calls and distributions, linked over time.

    A flow counts for the part of the period that it was invested (modified
    Dietz). Flows are summed per portfolio and day, then each day is assigned to
    the first valuation on or after it. A period whose average capital is not
    positive, or that lacks a NAV, has no return and is skipped when linking.
    """
    flow = F.coalesce(_size_of("capital_call"), -_size_of("distribution"))
    flows = (
        cashflows.filter(F.col("portfolio_id").isNotNull() & F.col("cashflow_date").isNotNull() & flow.isNotNull())
        .groupBy("portfolio_id", F.col("cashflow_date").alias("day"))
        .agg(F.sum(flow).alias("flow"))
        .withColumn("valuation_date", F.lit(None).cast("date"))
    )
    valued = valuations_enriched.filter(F.col("valuation_date").isNotNull())
    marks = valued.select("portfolio_id", F.col("valuation_date").alias("day"), F.lit(None).cast("decimal(28,2)").alias("flow"), "valuation_date")
    onward = Window.partitionBy("portfolio_id").orderBy("day").rangeBetween(Window.currentRow, Window.unboundedFollowing)
    per_period = (
        flows.unionByName(marks)
        .withColumn("valuation_date", F.min("valuation_date").over(onward))
        .filter(F.col("flow").isNotNull() & F.col("valuation_date").isNotNull())
        .groupBy("portfolio_id", "valuation_date")
        .agg(
            F.sum("flow").alias("net_flow"),
            F.sum(as_double("flow") * F.datediff("valuation_date", "day")).alias("flow_days"),
        )
    )
    capital = as_double("prev_nav") + F.coalesce("flow_days", F.lit(0.0)) / F.col("days_between_valuations")
    periods = (
        valued.filter(F.col("days_between_valuations").isNotNull())
        .join(per_period, ["portfolio_id", "valuation_date"], "left")
        .withColumn("net_flow", F.coalesce("net_flow", F.lit(0)).cast("decimal(28,2)"))
        .withColumn("capital", capital)
        .withColumn(
            "period_return",
            F.when(F.col("capital") > 0, as_double(F.col("net_asset_value") - F.col("prev_nav") - F.col("net_flow")) / F.col("capital")),
        )
    )
    so_far = Window.partitionBy("portfolio_id").orderBy("valuation_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return periods.select(
        "portfolio_id",
        F.date_sub("valuation_date", F.col("days_between_valuations")).alias("start_date"),
        "valuation_date", "net_flow", "period_return",
        (F.product(F.col("period_return") + 1).over(so_far) - 1).alias("linked_return"),
    )


def portfolio_liquidity_profile(daily_positions: DataFrame) -> DataFrame:
    """Share of each portfolio's market value by liquidity class, with the change since its previous snapshot.

    Every snapshot date lists all classes, held or not, so a class that was sold
    off shows a share of 0. Shares are 0 when the portfolio's total is 0.
    """
    def held(name: str) -> Column:
        return F.coalesce(F.sum(F.when(F.col("liquidity_class") == name, F.col("market_value"))), F.lit(0)).cast("decimal(28,2)")

    days = daily_positions.groupBy("portfolio_id", "position_date").agg(*[held(c).alias(c) for c in LIQUIDITY_CLASSES])
    total = sum((F.col(c) for c in LIQUIDITY_CLASSES[1:]), F.col(LIQUIDITY_CLASSES[0]))
    history = Window.partitionBy("portfolio_id").orderBy("position_date")
    shares = days.select("*", *[div0(c, total).alias(f"share_{c}") for c in LIQUIDITY_CLASSES])
    changes = shares.select("*", *[(F.col(f"share_{c}") - F.lag(f"share_{c}").over(history)).alias(f"change_{c}") for c in LIQUIDITY_CLASSES])
    rows = [
        F.struct(
            F.lit(c).alias("liquidity_class"), F.col(c).alias("market_value"),
            F.col(f"share_{c}").alias("share"), F.col(f"change_{c}").alias("share_change"),
        )
        for c in LIQUIDITY_CLASSES
    ]
    return changes.select("portfolio_id", "position_date", F.inline(F.array(*rows)))


def fund_fee_accrual(funds: DataFrame, cashflows: DataFrame) -> DataFrame:
    """Management fee due per fund and quarter from its terms, against the fees charged in the cashflows.

    Quarters run from the fund's first to its last dated cashflow without gaps,
    so a quarter in which no fee was charged shows up as a difference.
    """
    quarters = (
        cashflows.filter(F.col("fund_id").isNotNull() & F.col("cashflow_date").isNotNull())
        .groupBy("fund_id", F.trunc("cashflow_date", "quarter").alias("quarter_start"))
        .agg(F.coalesce(F.sum(_size_of("management_fee")), F.lit(0)).cast("decimal(28,2)").alias("charged_fee"))
        .groupBy("fund_id")  # a fund has few quarters
        .agg(
            F.map_from_entries(F.collect_list(F.struct("quarter_start", "charged_fee"))).alias("charged"),
            F.explode(_quarters_between(F.min("quarter_start"), F.max("quarter_start"))).alias("quarter_start"),
        )
    )
    accrued = (F.col("committed_capital") * F.col("management_fee_rate") / 4).cast("decimal(28,2)")
    charged = F.coalesce(F.try_element_at("charged", F.col("quarter_start")), F.lit(0)).cast("decimal(28,2)")
    return (
        funds.join(quarters, "fund_id")
        .select("fund_id", "quarter_start", accrued.alias("accrued_fee"), charged.alias("charged_fee"))
        .withColumn("difference", (F.col("charged_fee") - F.col("accrued_fee")).cast("decimal(29,2)"))
    )


def fund_cashflow_forecast(cashflows: DataFrame, as_of: str = "2024-12-31", half_life: float = 8.0) -> DataFrame:
    """Expected capital calls and distributions per fund for each of the four quarters after ``as_of``.

    ``call_pace`` and ``distribution_pace`` are plain means per quarter of the
    fund's history. The forecast is the same mean with recent quarters weighing
    more: a quarter's weight halves every ``half_life`` quarters.
    """
    today = F.lit(as_of).cast("date")
    this_quarter = F.trunc(today, "quarter")

    def quarters_since(day: Column) -> Column:
        return (F.year(today) - F.year(day)) * 4 + F.quarter(today) - F.quarter(day)

    decay = F.lit(0.5 ** (1.0 / half_life))
    weight = F.pow(decay, quarters_since(F.col("cashflow_date")))
    sums = {}
    for name, kind in (("call", "capital_call"), ("distribution", "distribution")):
        sums[name] = F.coalesce(as_double(F.sum(_size_of(kind))), F.lit(0.0))
        sums[f"recent_{name}"] = F.coalesce(F.sum(as_double(_size_of(kind)) * weight), F.lit(0.0))
    history = (
        cashflows.filter(F.col("fund_id").isNotNull() & (F.col("cashflow_date") <= today))
        .groupBy("fund_id")
        .agg((quarters_since(F.min("cashflow_date")) + 1).alias("quarters"), *[v.alias(k) for k, v in sums.items()])
    )
    weights = (1 - F.pow(decay, F.col("quarters"))) / (1 - decay)  # sum over the quarters of the history
    return history.select(
        "fund_id",
        F.explode(_quarters_between(F.add_months(this_quarter, 3), F.add_months(this_quarter, 12))).alias("quarter_start"),
        (F.col("call") / F.col("quarters")).alias("call_pace"),
        (F.col("distribution") / F.col("quarters")).alias("distribution_pace"),
        (F.col("recent_call") / weights).alias("expected_calls"),
        (F.col("recent_distribution") / weights).alias("expected_distributions"),
    )


def lp_report_restatements(sent: DataFrame, current: DataFrame, sent_on: Column) -> DataFrame:
    """Figures of the quarterly investor report that differ between the sent report and today's.

    Covers the quarters that had ended before ``sent_on``. A quarter missing
    from one of the reports has NULL figures there; NULL differs from 0.
    """
    keys = ["fund_id", "portfolio_id", "quarter_start"]
    ended = F.add_months("quarter_start", 3) <= sent_on

    def figures(report: DataFrame, side: str) -> DataFrame:
        values = F.struct(*[F.col(c).cast("decimal(28,2)").alias(c) for c in RESTATED_FIGURES])
        return report.filter(ended).select(*keys, values.alias(side))

    pairs = [
        F.struct(F.lit(c).alias("figure"), F.col(f"sent.{c}").alias("sent_value"), F.col(f"current.{c}").alias("current_value"))
        for c in RESTATED_FIGURES
    ]
    return (
        figures(sent, "sent").join(figures(current, "current"), keys, "full")
        .select(*keys, F.inline(F.array(*pairs)))
        .filter(~F.col("sent_value").eqNullSafe(F.col("current_value")))
        .withColumn("change", (F.col("current_value") - F.col("sent_value")).cast("decimal(29,2)"))
    )


def investor_statements(fund_navs: DataFrame, cashflows: DataFrame) -> DataFrame:
    """Capital account of every investor per fund and quarter-end: opening value, flows, change in value and closing value.

    ``fund_navs`` has a fund's NAV on each of its quarter-ends. An investor owns
    the share of it that their calls so far are of all calls. Their statements begin
    with the quarter of their first cashflow of any type; a NULL investor is one
    of their own.
    """
    kinds = {"called": "capital_call", "distributed": "distribution", "fees": "management_fee"}
    quarter_ends = fund_navs.groupBy("fund_id").agg(F.array_sort(F.collect_set("as_of_date")).alias("ends"))  # one date a quarter
    dated = cashflows.filter(F.col("cashflow_date").isNotNull()).join(quarter_ends, "fund_id")
    quarter = F.get(F.filter("ends", lambda end: end >= F.col("cashflow_date")), F.lit(0))
    account = ["fund_id", "investor_id"]
    flows = (
        dated.groupBy(*account, quarter.alias("as_of_date"))
        .agg(*[F.coalesce(F.sum(_size_of(kind)), F.lit(0)).cast("decimal(28,2)").alias(name) for name, kind in kinds.items()])
        .filter(F.col("as_of_date").isNotNull())
    )
    since = flows.groupBy(*account).agg(F.min("as_of_date").alias("first_end")).join(quarter_ends, "fund_id")
    nothing = [F.lit(0).cast("decimal(28,2)").alias(name) for name in kinds]
    quiet = since.select(*account, F.explode(F.filter("ends", lambda end: end >= F.col("first_end"))).alias("as_of_date"), *nothing)
    quarters = flows.unionByName(quiet).groupBy(*account, "as_of_date").agg(*[F.sum(name).cast("decimal(28,2)").alias(name) for name in kinds])

    history = Window.partitionBy(*account).orderBy("as_of_date")
    invested = quarters.withColumn("invested", F.sum("called").over(history))
    funds = invested.groupBy("fund_id", "as_of_date").agg(F.sum("invested").alias("fund_invested")).join(fund_navs, ["fund_id", "as_of_date"])
    owned = invested.join(funds.select("fund_id", "as_of_date", "fund_invested", "fund_nav"), ["fund_id", "as_of_date"])
    share = F.when(F.col("fund_invested") != 0, as_double("invested") / as_double("fund_invested"))
    valued = owned.withColumn("ownership", share).withColumn("closing_nav", as_double("fund_nav") * F.col("ownership"))
    opening = F.when(F.row_number().over(history) == 1, F.lit(0.0)).otherwise(F.lag("closing_nav").over(history))
    return valued.withColumn("opening_nav", opening).select(
        "investor_id", "fund_id", "as_of_date", "opening_nav", *kinds,
        (F.col("closing_nav") - F.col("opening_nav") - as_double("called") + as_double("distributed")).alias("value_change"),
        "closing_nav", "ownership",
    )


def fund_carry_accrual(fund_navs: DataFrame, funds: DataFrame, cashflows: DataFrame) -> DataFrame:
    """Carried interest accrued per fund and quarter-end above a hurdle that compounds daily on what investors have paid in.

    Investors are owed their calls with the hurdle return, less distributions;
    what is distributed beyond that is excess, and the debt never falls below
    zero. In amounts discounted by the hurdle the debt is a running sum that
    restarts at its lowest point, so it needs no step-by-step loop. There is no catch-up.
    """
    amounts = {"calls": "capital_call", "distributions": "distribution"}
    flows = cashflows.filter(F.col("cashflow_date").isNotNull()).groupBy("fund_id", F.col("cashflow_date").alias("day")).agg(
        *[F.coalesce(as_double(F.sum(_size_of(kind))), F.lit(0.0)).alias(name) for name, kind in amounts.items()]
    )
    ends = fund_navs.select("fund_id", F.col("as_of_date").alias("day"), *[F.lit(0.0).alias(name) for name in amounts])
    days = flows.unionByName(ends).groupBy("fund_id", "day").agg(*[F.sum(name).alias(name) for name in amounts])

    terms = funds.select("fund_id", as_double("hurdle_rate").alias("hurdle"), as_double("carry_rate").alias("carry"))
    growth = F.pow(F.col("hurdle") + 1, F.datediff("day", F.lit("2020-01-01").cast("date")) / 365)
    so_far = Window.partitionBy("fund_id").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    by_day = Window.partitionBy("fund_id").orderBy("day")
    owed = (
        days.join(terms, "fund_id")
        .withColumn("growth", growth)
        .withColumn("net", F.sum((F.col("calls") - F.col("distributions")) / F.col("growth")).over(so_far))
        .withColumn("lowest", F.least(F.lit(0.0), F.min("net").over(so_far)))
        .withColumn("excess", (F.lag("lowest", 1, 0.0).over(by_day) - F.col("lowest")) * F.col("growth"))
        .withColumn("hurdle_balance", (F.col("net") - F.col("lowest")) * F.col("growth"))
        .withColumn("excess_distributed", F.sum("excess").over(so_far))
    )
    above = F.greatest(F.lit(0.0), as_double("fund_nav") - F.col("hurdle_balance"))
    due = F.when(F.col("fund_nav").isNotNull(), F.col("carry") * (F.col("excess_distributed") + above))
    return fund_navs.join(owed.withColumnRenamed("day", "as_of_date"), ["fund_id", "as_of_date"]).select(
        "fund_id", "as_of_date", "fund_nav", "hurdle_balance", "excess_distributed",
        F.when(F.col("hurdle").isNull(), F.lit(0.0)).otherwise(due).alias("accrued_carry"),
    )
