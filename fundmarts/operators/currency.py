"""Holdings and fund values converted to one reporting currency.

A value is converted at the exchange rate of its own date: the latest rate on or
before it. Amounts already in the reporting currency have a rate of 1. Values
without any rate are counted or left NULL, never added unconverted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import as_double

_RATE = "decimal(18,8)"


def rates_on(days: DataFrame, fx_rates: DataFrame, reporting_currency: str) -> DataFrame:
    """The rate to ``reporting_currency`` for each distinct (currency, day) in ``days``.

    Days and rates are merged in date order per currency, so a day takes the
    last rate before it without pairing it with every rate. Both sides hold at
    most one row per currency and day. Pairs without a rate are left out.
    """
    rates = (
        fx_rates.filter((F.col("quote_currency") == reporting_currency) & F.col("rate").isNotNull())
        .groupBy(F.col("base_currency").alias("currency"), F.col("rate_date").alias("day"))
        .agg(F.max("rate").alias("rate"))
        .withColumn("wanted", F.lit(False))
    )
    wanted = (
        days.select("currency", "day")
        .filter(F.col("day").isNotNull() & (F.col("currency") != reporting_currency))
        .distinct()
        .select("currency", "day", F.lit(None).cast(_RATE).alias("rate"), F.lit(True).alias("wanted"))
    )
    so_far = Window.partitionBy("currency").orderBy("day", "wanted").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        rates.unionByName(wanted)
        .withColumn("rate", F.last("rate", ignorenulls=True).over(so_far))
        .filter(F.col("wanted") & F.col("rate").isNotNull())
        .select("currency", "day", "rate")
    )


def _with_rate(df: DataFrame, rates: DataFrame, currency: str, day: str, reporting_currency: str) -> DataFrame:
    """Append ``rate``: 1 for the reporting currency, else that of the row's currency and day, else NULL."""
    found = rates.select(F.col("currency").alias(currency), F.col("day").alias(day), F.col("rate").alias("_found"))
    one = F.when(F.col(currency) == reporting_currency, F.lit(1).cast(_RATE))
    return df.join(found, [currency, day], "left").withColumn("rate", F.coalesce(one, F.col("_found"))).drop("_found")


def pnl_in_reporting_currency(
    daily_positions: DataFrame, positions: DataFrame, fx_rates: DataFrame, reporting_currency: str = "USD"
) -> DataFrame:
    """Market value and PnL per portfolio and snapshot date, each position converted at its own date's rate.

    PnL is the converted value less the previous snapshot's value at that
    snapshot's rate, so it includes currency moves; a holding's first snapshot is
    compared with its cost at the current rate. Positions that lack a rate they
    need are left out of both sums and counted in ``unconverted_positions``.
    """
    rates = rates_on(positions.select("currency", F.col("position_date").alias("day")), fx_rates, reporting_currency)
    rated = _with_rate(daily_positions, rates, "currency", "position_date", reporting_currency)
    # The order in which the position model looks up a holding's previous market value.
    history = Window.partitionBy("portfolio_id", "instrument_id").orderBy(
        *[F.col(c).asc_nulls_last() for c in ("position_date", "position_id", "market_value", "quantity", "cost_basis", "currency")]
    )
    rated = rated.repartition("portfolio_id", "instrument_id").withColumn("prev_rate", F.lag("rate").over(history))
    has_previous = F.col("prev_market_value").isNotNull()
    converted = F.col("rate").isNotNull() & (~has_previous | F.col("prev_rate").isNotNull())
    value = F.col("market_value") * F.col("rate")
    previous = F.when(has_previous, F.col("prev_market_value") * F.col("prev_rate")).otherwise(F.col("cost_basis") * F.col("rate"))

    def total(amount: Column) -> Column:  # summed as decimals, so the result does not depend on row order
        return as_double(F.sum(F.when(converted, amount)))

    return rated.groupBy("portfolio_id", "position_date").agg(
        total(value).alias("market_value"),
        total(value - previous).alias("pnl"),
        F.count_if(~converted).alias("unconverted_positions"),
    )


def fund_nav_in_reporting_currency(
    fund_nav_asof: DataFrame, funds: DataFrame, fx_rates: DataFrame, reporting_currency: str = "USD"
) -> DataFrame:
    """Quarter-end NAV per fund in one currency, with the total of all funds and the fund's share of it.

    A fund's NAV is taken to be in the fund's own currency. Funds of unknown
    currency, or without a rate, keep their row with NULL converted values.
    """
    navs = fund_nav_asof.select("fund_id", "as_of_date", "fund_nav").join(funds.select("fund_id", "fund_currency"), "fund_id", "left")
    rates = rates_on(navs.select(F.col("fund_currency").alias("currency"), F.col("as_of_date").alias("day")), fx_rates, reporting_currency)
    total = F.sum("reporting_nav").over(Window.partitionBy("as_of_date"))
    return (
        _with_rate(navs, rates, "fund_currency", "as_of_date", reporting_currency)
        .withColumn("reporting_nav", as_double("fund_nav") * as_double("rate"))
        .withColumn("total_nav", total)
        .select(
            "fund_id", "as_of_date", "fund_currency", "fund_nav", "rate", "reporting_nav", "total_nav",
            F.when(F.col("total_nav") != 0, F.col("reporting_nav") / F.col("total_nav")).alias("share"),
        )
    )
