"""Staging models: typed, filtered, de-duplicated copies of the raw tables.

Each function takes the raw DataFrame and returns the staged one. All raw
columns except ``loaded_at`` are kept in order, derived columns are appended,
and every model except the calendar ends with a whole-row DISTINCT (NULLs
compare equal), so a row delivered twice appears once while rows that differ
anywhere all stay. Filters are on raw columns and reach the Parquet scan.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import date_diff_days, fiscal_quarter, liquidity_class
from ..sources.io import stored_bytes

#: Stored bytes of a large table that one task sorts. Sorting them takes about six times as much memory.
TASK_BYTES = 32 << 20

#: Columns by which the rows of the large models are dealt to tasks. The models built on them need their rows together
#: by these, and no owner is so large that all of its rows would meet in one task.
DEALT_BY = {"stg_trades": ("portfolio_id", "trade_date"), "stg_positions": ("portfolio_id", "instrument_id")}


def _raw_columns(df: DataFrame) -> list[str]:
    return [c for c in df.columns if c != "loaded_at"]


def task_count(df: DataFrame) -> int:
    """Tasks to deal the rows of ``df`` to: as many as the session has for a shuffle, or more if its files are large."""
    return max(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), stored_bytes(df) // TASK_BYTES)


def _distinct_rows(df: DataFrame, *deal_by: str) -> DataFrame:
    """The distinct rows of a large table, NULLs comparing equal, dealt to tasks by ``deal_by`` (default: all columns).

    Nearly all rows differ. A plain DISTINCT would first hold the rows of a
    whole input split in a hash map, for nothing. Here equal rows are brought
    together first and then found by sorting, which can go to disk.
    """
    equal_rows = Window.partitionBy(*df.columns).orderBy(df.columns[0])
    keys, tasks = deal_by or df.columns, task_count(df)
    dealt = df.repartition(tasks, *keys) if stored_bytes(df) > TASK_BYTES else df.repartition(*keys)
    return dealt.withColumn("_copy", F.row_number().over(equal_rows)).filter(F.col("_copy") == 1).drop("_copy")


def stg_portfolios(raw: DataFrame) -> DataFrame:
    """Active portfolios with text cut to its declared widths and the fiscal quarter of inception.

    Ids are cut to 10 characters, strategy to 50 and names to 100; text is never
    padded or trimmed. Rows with ``is_active`` false or NULL are dropped.
    """
    return (
        raw.filter(F.col("is_active"))
        .select(
            F.substring("portfolio_id", 1, 10).alias("portfolio_id"),
            F.substring("portfolio_name", 1, 100).alias("portfolio_name"),
            F.substring("strategy", 1, 50).alias("strategy"),
            "inception_date",
            F.substring("fund_id", 1, 10).alias("fund_id"),
            F.substring("manager_name", 1, 100).alias("manager_name"),
            "is_active",
            fiscal_quarter("inception_date").alias("inception_fiscal_quarter"),
        )
        .distinct()
    )


def stg_positions(raw: DataFrame) -> DataFrame:
    """Position snapshots with unrealized gain and return.

    ``unrealized_return_pct`` is the gain over the absolute cost as a fraction,
    0 when the cost is 0 or NULL. Shorts keep their negative signs.
    """
    ugl = F.col("market_value") - F.col("cost_basis")
    cost = F.col("cost_basis")
    return (
        _distinct_rows(raw.select(*_raw_columns(raw)), *DEALT_BY["stg_positions"])
        .withColumn("unrealized_gain_loss", ugl)
        .withColumn(
            "unrealized_return_pct",
            F.when(cost.isNull() | (cost == 0), F.lit(0.0)).otherwise(
                F.col("unrealized_gain_loss").cast("double") / F.abs(cost).cast("double")
            ),
        )
    )


def stg_trades(raw: DataFrame) -> DataFrame:
    """Settled trades with fiscal quarter and settlement days.

    Only status exactly 'settled' passes; 'Settled', ' settled' and NULL do not.
    ``settlement_days`` is settlement minus trade date and may be negative.
    """
    return (
        _distinct_rows(raw.filter(F.col("status") == "settled").select(*_raw_columns(raw)), *DEALT_BY["stg_trades"])
        .withColumn("trade_fiscal_quarter", fiscal_quarter("trade_date"))
        .withColumn("settlement_days", date_diff_days("trade_date", "settlement_date"))
    )


def stg_instruments(raw: DataFrame, as_of: dt.date | str | None = None) -> DataFrame:
    """Instrument master with days to maturity as of ``as_of`` (default today) and a liquidity class."""
    as_of_col = F.current_date() if as_of is None else F.lit(str(as_of)).cast("date")
    return (
        raw.select(*_raw_columns(raw))
        .withColumn("days_to_maturity", F.datediff(F.col("maturity_date"), as_of_col))
        .withColumn("liquidity_class", liquidity_class("instrument_type"))
        .distinct()
    )


def stg_counterparties(raw: DataFrame) -> DataFrame:
    """Active counterparties; false and NULL activity flags are dropped."""
    return raw.filter(F.col("is_active")).select(*_raw_columns(raw)).distinct()


def stg_cashflows(raw: DataFrame) -> DataFrame:
    """Fund cashflows with fiscal quarter and calendar year; types and text kept as stored."""
    return (
        _distinct_rows(raw.select(*_raw_columns(raw)))
        .withColumn("cashflow_fiscal_quarter", fiscal_quarter("cashflow_date"))
        .withColumn("cashflow_year", F.year("cashflow_date"))
    )


def stg_valuations(raw: DataFrame) -> DataFrame:
    """Portfolio valuations with fiscal quarter; restatements all stay."""
    return _distinct_rows(raw.select(*_raw_columns(raw))).withColumn("valuation_fiscal_quarter", fiscal_quarter("valuation_date"))


def stg_benchmarks(raw: DataFrame) -> DataFrame:
    """Benchmark index observations with fiscal quarter."""
    return (
        raw.select(*_raw_columns(raw))
        .withColumn("benchmark_fiscal_quarter", fiscal_quarter("benchmark_date"))
        .distinct()
    )


def stg_fund_structures(raw: DataFrame) -> DataFrame:
    """Fund terms; every fund status, liquidated included, is kept."""
    return raw.select(*_raw_columns(raw)).distinct()


def stg_dates(raw: DataFrame) -> DataFrame:
    """Business calendar with month and quarter starts and calendar month and year.

    One output row per raw row: no filter and no de-duplication.
    """
    return raw.select(
        *raw.columns,
        F.trunc("date_day", "month").alias("month_start"),
        F.trunc("date_day", "quarter").alias("quarter_start"),
        F.month("date_day").alias("calendar_month"),
        F.year("date_day").alias("calendar_year"),
    )
