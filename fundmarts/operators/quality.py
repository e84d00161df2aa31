"""Data checks over the raw tables and the models.

A check returns the offending rows, so an empty result passes; the report
functions count violations instead. All checks are aggregations and anti
joins that run on the executors; only counts reach a caller that asks.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..sources.schemas import RAW_KEYS, RAW_KEYS_NOT_UNIQUE, RAW_TABLES, TIMESTAMPED_TABLES

# Declared unique keys of the staged models.
STAGING_UNIQUE: tuple[tuple[str, str], ...] = (
    ("stg_portfolios", "portfolio_id"),
    ("stg_positions", "position_id"),
    ("stg_trades", "trade_id"),
    ("stg_instruments", "instrument_id"),
    ("stg_counterparties", "counterparty_id"),
    ("stg_cashflows", "cashflow_id"),
    ("stg_valuations", "valuation_id"),
    ("stg_fund_structures", "fund_id"),
    ("stg_dates", "date_day"),
)

# Declared never-NULL columns of the staged models.
STAGING_NOT_NULL: tuple[tuple[str, str], ...] = (
    ("stg_portfolios", "portfolio_id"),
    ("stg_portfolios", "fund_id"),
    ("stg_positions", "position_id"),
    ("stg_positions", "portfolio_id"),
    ("stg_trades", "trade_id"),
    ("stg_trades", "portfolio_id"),
    ("stg_trades", "instrument_id"),
    ("stg_instruments", "instrument_id"),
    ("stg_counterparties", "counterparty_id"),
    ("stg_cashflows", "cashflow_id"),
    ("stg_cashflows", "fund_id"),
    ("stg_cashflows", "portfolio_id"),
    ("stg_valuations", "valuation_id"),
    ("stg_valuations", "portfolio_id"),
    ("stg_benchmarks", "benchmark_id"),
    ("stg_benchmarks", "benchmark_date"),
    ("stg_fund_structures", "fund_id"),
    ("stg_dates", "date_day"),
)

# Declared checks of the intermediate models and marts: (model, check_type, column).
MODEL_CHECKS: tuple[tuple[str, str, str], ...] = (
    ("int_trade_enriched", "unique", "trade_id"),
    ("int_trade_enriched", "not_null", "trade_id"),
    ("int_daily_positions", "not_null", "position_id"),
    ("int_cashflow_enriched", "unique", "cashflow_id"),
    ("int_cashflow_enriched", "not_null", "cashflow_id"),
    ("int_valuation_enriched", "not_null", "valuation_id"),
    ("int_benchmark_returns", "not_null", "benchmark_id"),
    ("int_fund_nav", "not_null", "fund_id"),
    ("int_portfolio_attribution", "not_null", "portfolio_id"),
    ("int_irr_calculations", "not_null", "portfolio_id"),
    ("int_irr_calculations", "not_null", "fund_id"),
    ("fact_portfolio_summary", "not_null", "portfolio_id"),
    ("fact_portfolio_summary", "not_null", "position_date"),
    ("report_portfolio_overview", "not_null", "portfolio_id"),
    ("fact_portfolio_pnl", "not_null", "portfolio_id"),
    ("fact_portfolio_pnl", "not_null", "pnl_date"),
    ("fact_trade_activity", "unique", "trade_id"),
    ("fact_trade_activity", "not_null", "trade_id"),
    ("report_daily_pnl", "not_null", "portfolio_id"),
    ("fact_fund_performance", "not_null", "fund_id"),
    ("fact_cashflow_waterfall", "not_null", "cashflow_id"),
    ("fact_portfolio_attribution", "not_null", "portfolio_id"),
    ("report_ic_dashboard", "not_null", "fund_id"),
    ("report_lp_quarterly", "not_null", "fund_id"),
)

DAILY_LOSS_LIMIT = 100_000_000

#: Names the number of rows among the counts observed while a model is written.
ROW_COUNT = "row_count"


def _union(frames: Sequence[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def _as_text(c: Column) -> Column:
    return c.cast("string")


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """Non-NULL values of ``column`` that occur more than once, with their counts."""
    return (
        df.filter(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .filter(F.col("occurrences") > 1)
    )


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    """Rows whose ``column`` is NULL."""
    return df.filter(F.col(column).isNull())


def check_relationship(child: DataFrame, column: str, parent: DataFrame, key: str) -> DataFrame:
    """Child rows with a non-NULL ``column`` that matches no parent ``key``."""
    keys = parent.select(F.col(key).alias(column)).filter(F.col(column).isNotNull()).distinct()
    return child.filter(F.col(column).isNotNull()).join(keys, column, "left_anti").select(*child.columns)


def null_counts(df: DataFrame, model: str, columns: Sequence[str]) -> DataFrame:
    """(model, column_name, null_rows) for each column, from one pass over ``df``."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("null_rows")) for c in columns])
    return counts.select(F.lit(model).alias("model"), F.inline(pairs))


def duplicate_key_values(models: Mapping[str, DataFrame]) -> DataFrame:
    """Key values occurring more than once in each staged model declared unique."""
    return _union([
        check_unique(models[m], c).select(
            F.lit(m).alias("model"), F.lit(c).alias("key_column"), _as_text(F.col(c)).alias("key_value"), "occurrences"
        )
        for m, c in STAGING_UNIQUE
    ])


def null_required_columns(models: Mapping[str, DataFrame]) -> DataFrame:
    """NULL counts of the eighteen staged columns declared never NULL; always eighteen rows."""
    by_model: dict[str, list[str]] = {}
    for m, c in STAGING_NOT_NULL:
        by_model.setdefault(m, []).append(c)
    return _union([null_counts(models[m], m, cols) for m, cols in by_model.items()])


def orphan_positions(positions: DataFrame, portfolios: DataFrame) -> DataFrame:
    """Staged positions whose portfolio is not an active staged portfolio."""
    return check_relationship(positions, "portfolio_id", portfolios, "portfolio_id")


def daily_loss_check(pnl: DataFrame, limit: int | float = DAILY_LOSS_LIMIT) -> DataFrame:
    """Dates whose PnL summed over all portfolios is strictly below ``-limit``."""
    return (
        pnl.groupBy("pnl_date")
        .agg(F.sum("position_daily_pnl").alias("total_daily_pnl"))
        .filter(F.col("total_daily_pnl") < -F.lit(limit))
    )


def fiscal_label_check(dates: DataFrame) -> DataFrame:
    """Calendar rows whose stored fiscal quarter or year label disagrees with the fiscal rules.

    The fiscal year starts on 1 July and is named for the year it ends in.
    """
    d = F.col("date_day")
    q = ((F.quarter(d) + 1) % 4 + 1).cast("string")
    y = F.year(F.add_months(d, 6)).cast("string")
    expected_quarter = F.concat(F.lit("Q"), q, F.lit(" FY"), y)
    expected_year = F.concat(F.lit("FY"), y)
    return dates.select(
        "date_day", "fiscal_quarter", expected_quarter.alias("expected_quarter"), "fiscal_year",
        expected_year.alias("expected_year"),
    ).filter(
        ~F.col("fiscal_quarter").eqNullSafe(F.col("expected_quarter")) | ~F.col("fiscal_year").eqNullSafe(F.col("expected_year"))
    )


def key_check_counts(df: DataFrame, table: str, column: str, unique: bool) -> DataFrame:
    """(table_name, column_name, check_type, failures) for the not-NULL and, if asked, unique checks.

    Unique failures count distinct non-NULL values that occur more than once.
    """
    per_value = df.groupBy(column).agg(F.count(F.lit(1)).alias("_n"))
    agg = per_value.agg(
        F.coalesce(F.sum(F.when(F.col(column).isNull(), F.col("_n"))), F.lit(0)).cast("bigint").alias("not_null"),
        F.count_if(F.col(column).isNotNull() & (F.col("_n") > 1)).alias("unique"),
    )
    checks = ["not_null", "unique"] if unique else ["not_null"]
    pairs = F.array(*[F.struct(F.lit(c).alias("check_type"), F.col(c).alias("failures")) for c in checks])
    return agg.select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), F.inline(pairs))


def source_key_checks(raw: Mapping[str, DataFrame]) -> DataFrame:
    """Violation counts of the raw tables' declared key checks (19 rows)."""
    return _union([
        key_check_counts(raw[t], t, RAW_KEYS[t], t not in RAW_KEYS_NOT_UNIQUE) for t in RAW_TABLES
    ])


def source_freshness(
    raw: Mapping[str, DataFrame],
    as_of: dt.datetime | str | None = None,
    warn_after_hours: float = 24,
    error_after_hours: float = 48,
) -> DataFrame:
    """Age in hours of the newest loaded row of each time-stamped raw table, graded pass, warn or error.

    A table without any load time is graded 'error'.
    """
    now = F.current_timestamp() if as_of is None else F.lit(str(as_of)).cast("timestamp")
    frames = []
    for t in TIMESTAMPED_TABLES:
        newest = raw[t].agg(F.max("loaded_at").alias("max_loaded_at"))
        age = (F.unix_micros(now) - F.unix_micros(F.col("max_loaded_at"))) / F.lit(3_600_000_000.0)
        frames.append(
            newest.select(F.lit(t).alias("table_name"), "max_loaded_at", age.alias("age_hours")).withColumn(
                "status",
                F.when(F.col("age_hours").isNull() | (F.col("age_hours") > error_after_hours), F.lit("error"))
                .when(F.col("age_hours") > warn_after_hours, F.lit("warn"))
                .otherwise(F.lit("pass")),
            )
        )
    return _union(frames)


def profile_tables(raw: Mapping[str, DataFrame]) -> DataFrame:
    """Row count and declared columns (position, name, type, nullability) of each raw table."""
    frames = []
    for t in RAW_TABLES:
        df = raw[t]
        cols = F.array(*[
            F.struct(
                F.lit(i).alias("column_position"), F.lit(f.name).alias("column_name"),
                F.lit(f.dataType.simpleString()).alias("data_type"), F.lit(True).alias("is_nullable"),
            )
            for i, f in enumerate(df.schema.fields, start=1)
        ])
        frames.append(df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(t).alias("table_name"), "row_count", F.inline(cols)))
    return _union(frames)


def _declared_checks() -> dict[str, tuple[str, list[str], list[str]]]:
    """Per model: its layer, unique columns and not-NULL columns, in declaration order."""
    plan: dict[str, tuple[str, list[str], list[str]]] = {}

    def add(layer: str, model: str, check: str, column: str) -> None:
        entry = plan.setdefault(model, (layer, [], []))
        (entry[1] if check == "unique" else entry[2]).append(column)

    for m, c in STAGING_UNIQUE:
        add("staging", m, "unique", c)
    for m, c in STAGING_NOT_NULL:
        add("staging", m, "not_null", c)
    for m, check, c in MODEL_CHECKS:
        add("intermediate" if m.startswith("int_") else "mart", m, check, c)
    return plan


def observed_counts(model: str) -> list[Column]:
    """Rows of a model and NULLs of each column declared never NULL, to be observed while it is written."""
    _, _, not_null = _declared_checks().get(model, ("", [], []))
    return [F.count(F.lit(1)).alias(ROW_COUNT), *(F.count_if(F.col(c).isNull()).alias(c) for c in not_null)]


def quality_report(
    raw: Mapping[str, DataFrame],
    models: Mapping[str, DataFrame],
    observed: Mapping[str, Mapping[str, int]],
    limit: int | float = DAILY_LOSS_LIMIT,
) -> DataFrame:
    """Violation count of every declared check over sources, staging, intermediate models and marts.

    ``models`` are stored tables and ``observed`` holds what
    :func:`observed_counts` gave while each was written, so NULLs are not counted
    again; the other checks read only the key columns of the stored tables.

    Columns: layer, model, check_type, column_name, failures. Unique checks
    count duplicated values, not-NULL checks NULL rows, the relationship check
    orphan rows and the loss check failing dates; 0 passes.
    """

    def counted(layer: str, model: str, check: str, column: str, offending: DataFrame) -> DataFrame:
        return offending.agg(F.count(F.lit(1)).alias("failures")).select(
            F.lit(layer).alias("layer"), F.lit(model).alias("model"), F.lit(check).alias("check_type"),
            F.lit(column).alias("column_name"), "failures",
        )

    sources = source_key_checks(raw)
    frames = [sources.select(F.lit("source").alias("layer"), F.col("table_name").alias("model"), "check_type", "column_name", "failures")]
    nulls = []
    for model, (layer, unique, not_null) in _declared_checks().items():
        frames += [counted(layer, model, "unique", c, check_unique(models[model], c)) for c in unique]
        nulls += [(layer, model, "not_null", c, int(observed[model][c])) for c in not_null]
    orphans = orphan_positions(models["stg_positions"], models["stg_portfolios"])
    losses = daily_loss_check(models["fact_portfolio_pnl"], limit)
    frames += [
        sources.sparkSession.createDataFrame(nulls, frames[0].schema),
        counted("staging", "stg_positions", "relationships", "portfolio_id", orphans),
        counted("mart", "fact_portfolio_pnl", "daily_loss", "position_daily_pnl", losses),
    ]
    return _union(frames)
