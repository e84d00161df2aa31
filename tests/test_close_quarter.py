"""Closed funds stay as they were reported; open ones wait for their valuations."""

from __future__ import annotations

from pyspark.sql import functions as F

from fundmarts.plans.closing import close_funds, close_quarter
from fundmarts.sources.merge import VersionedTable


def _report(spark, *rows):
    """A made-up report of (fund, portfolio, NAV)."""
    report = spark.createDataFrame(rows, "fund_id string, portfolio_id string, quarter_end_nav int")
    columns = {c: F.lit(1).cast("decimal(28,2)") for c in ("quarter_calls", "quarter_distributions")}
    return report.withColumns({**columns, "quarter_start": F.lit("2024-07-01").cast("date")})


def _closed(table):
    return sorted((r.fund_id, r.portfolio_id, r.quarter_end_nav, r.closed_at.month) for r in table.read_all().collect())


def test_funds_close_once_and_only_with_all_valuations(spark, tmp_path):
    reports, closed = VersionedTable(spark, str(tmp_path / "reports")), VersionedTable(spark, str(tmp_path / "closed"))
    first = _report(spark, ("F1", "P1", 10), ("F1", "P2", 20), ("F2", "P3", 30), ("F2", "P4", None))
    close_funds(reports, closed, first, "2024-10-15T12:00:00+00:00")
    assert _closed(closed) == [("F1", "P1", 10, 10), ("F1", "P2", 20, 10)]
    restated = _report(spark, ("F1", "P1", 99), ("F1", "P2", None), ("F1", "P9", 1), ("F2", "P3", 30), ("F2", "P4", 40))
    for _ in range(2):
        close_funds(reports, closed, restated, "2024-11-15T12:00:00+00:00")
        assert _closed(closed) == [("F1", "P1", 10, 10), ("F1", "P2", 20, 10), ("F2", "P3", 30, 11), ("F2", "P4", 40, 11)]


def test_repeating_a_close_changes_nothing(spark, odd, tmp_path):
    runs = ["2024-11-15T00:00:00+00:00", "2024-10-15T00:00:00+00:00"]
    first = sorted(map(str, close_quarter(spark, odd, str(tmp_path), runs=runs).collect()))
    rows = sorted(map(str, VersionedTable(spark, f"{tmp_path}/closed").read_all().collect()))
    assert first == sorted(map(str, close_quarter(spark, odd, str(tmp_path), runs=runs).collect()))
    assert rows == sorted(map(str, VersionedTable(spark, f"{tmp_path}/closed").read_all().collect()))
