"""Closing a quarter: freezing the investor report of each fund once its valuations have arrived."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import work_dir
from ..sources.io import read_raw_tables
from ..sources.merge import VersionedTable
from .models import ModelSet

RUNS = ("2024-10-15T00:00:00+00:00", "2024-11-15T00:00:00+00:00", "2025-01-15T00:00:00+00:00")


def _report_as_of(raw: Mapping[str, DataFrame], quarter_start: str, time: str) -> DataFrame:
    """The quarter's investor report from the cashflows and valuations loaded up to ``time``."""
    arrived = {t: raw[t].filter(F.col("loaded_at") <= F.lit(time).cast("timestamp")) for t in ("raw_cashflows", "raw_valuations")}
    return ModelSet({**raw, **arrived})["report_lp_quarterly"].filter(F.col("quarter_start") == F.lit(quarter_start).cast("date"))


def _by_fund(report: DataFrame) -> DataFrame:
    return report.groupBy("fund_id", "closed_at").agg(
        F.count(F.lit(1)).alias("report_rows"),
        F.count_if(F.col("quarter_end_nav").isNull()).alias("missing_navs"),
        *[F.sum(c).alias(c) for c in ("quarter_calls", "quarter_distributions", "quarter_end_nav")],
    )


def close_funds(reports: VersionedTable, closed: VersionedTable, report: DataFrame, time: str) -> None:
    """Add to ``closed`` the report rows of each fund that lacks no quarter-end NAV and isn't closed yet.

    The report is first written to ``reports``. All funds that close in a run do so in one step.
    """
    reports.commit(report)
    report = reports.read().withColumn("closed_at", F.lit(time).cast("timestamp"))
    ready = _by_fund(report).filter("missing_navs = 0")
    before = closed.read_all()
    if before is not None:
        report = report.join(before.select("fund_id", "quarter_start").distinct(), ["fund_id", "quarter_start"], "left_anti")
    closed.commit(report.join(ready, "fund_id", "left_semi"))


def close_quarter(
    spark: SparkSession, source_dir: str, target: str | None = None, quarter_start: str = "2024-07-01", runs: Sequence[str] = RUNS
) -> DataFrame:
    """Close the funds whose valuations for a quarter have arrived by one of the ``runs``, in time order.

    ``<target>/closed`` holds the full report rows of closed funds with
    ``closed_at``. They never change or repeat, whatever arrives later and
    however often a run is repeated. Returns one row per fund in the last run's
    report: its figures when it closed, or the last ones if it is still open.
    """
    target = target or work_dir(spark, "close_quarter")
    reports, closed = VersionedTable(spark, f"{target}/reports"), VersionedTable(spark, f"{target}/closed")
    raw = read_raw_tables(spark, source_dir)
    for time in sorted(runs, key=dt.datetime.fromisoformat):
        close_funds(reports, closed, _report_as_of(raw, quarter_start, time), time)
    last, frozen = reports.read(), closed.read_all().filter(F.col("quarter_start") == F.lit(quarter_start).cast("date"))
    still_open = last.join(frozen, "fund_id", "left_anti").withColumn("closed_at", F.lit(None).cast("timestamp"))
    return _by_fund(frozen.join(last, "fund_id", "left_semi").unionByName(still_open))
