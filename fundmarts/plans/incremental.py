"""Daily portfolio PnL kept as a stored table and brought up to date with new deliveries.

A delivery of trades or positions can change a portfolio's PnL on any date and,
through the running total, every later date, but never another portfolio's. So
the portfolios named in new deliveries are recomputed from their raw rows, and
all others keep their stored rows.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import work_dir
from ..sources.io import read_raw_tables
from ..sources.merge import VersionedTable
from .models import ModelSet

_DELIVERED = ("raw_trades", "raw_positions")
_TABLES = (*_DELIVERED, "raw_instruments", "raw_portfolios", "raw_dates")


def _pnl_of(raw: Mapping[str, DataFrame], keep) -> DataFrame:
    """Portfolio PnL from the trades and positions that ``keep`` lets through."""
    return ModelSet({**raw, **{t: keep(raw[t]) for t in _DELIVERED}})["fact_portfolio_pnl"]


def _at(micros: int) -> Column:
    return F.timestamp_micros(F.lit(micros))


def incremental_pnl_refresh(
    spark: SparkSession, source_dir: str, target: str | None = None, since: str = "2024-07-01T00:00:00+00:00"
) -> DataFrame:
    """Bring the PnL table at ``target`` up to all deliveries in ``source_dir`` and return it.

    The first run builds the table from the deliveries loaded before ``since``.
    The table records the load time it is complete up to. Deliveries with
    exactly that load time are looked at again, since more of them may have
    arrived. Recomputing a portfolio replaces its rows, so applying a delivery
    twice changes nothing. Each version is published in one step: a run that
    stops leaves the previous version readable, and the next run resumes from it.
    """
    raw = read_raw_tables(spark, source_dir, _TABLES)
    table = VersionedTable(spark, target or work_dir(spark, "incremental_pnl_refresh"))
    state = table.state()
    if state is None:
        start = spark.range(1).select(F.unix_micros(F.lit(since).cast("timestamp"))).first()[0]
        table.commit(_pnl_of(raw, lambda df: df.filter(F.col("loaded_at") < _at(start))), meta={"complete_until": start})
    else:
        start = state["meta"]["complete_until"]

    new = reduce(
        DataFrame.unionByName,
        [raw[t].filter(F.col("loaded_at") >= _at(start)).select("portfolio_id", "loaded_at") for t in _DELIVERED],
    )
    newest = new.agg(F.unix_micros(F.max("loaded_at"))).first()[0]
    if newest is None:
        return table.read()
    touched = F.broadcast(new.select("portfolio_id").distinct())  # ids alone; deliveries are not shuffled to meet them
    # Only what was loaded up to the recorded time, so that rows arriving during the run are left for the next one.
    redone = _pnl_of(raw, lambda df: df.filter(F.col("loaded_at") <= _at(newest)).join(touched, "portfolio_id", "left_semi"))
    kept = table.read().join(touched, "portfolio_id", "left_anti")
    table.commit(kept.unionByName(redone), meta={"complete_until": newest})
    return table.read()
