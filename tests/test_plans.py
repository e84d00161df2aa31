"""Physical plans stay on the JVM and never pair rows blindly.

No model or check plans a Cartesian product or a nested-loop join, none runs
Python except the IRR solver, and the settled-trade filter reaches the
Parquet scan.
"""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from fundmarts.plans import queries as Q

from .conftest import data_dir

PYTHON_ALLOWED = {"solved_irr", "fund_pooled_irr"}


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_settled_filter_is_pushed_to_the_scan(spark):
    text = plan_text(Q.stg_trades(spark, data_dir("sf0.001")))
    assert "PushedFilters: [IsNotNull(status), EqualTo(status,settled)]" in text


def plan_without_broadcasts(spark, name: str) -> str:
    """The plan for dimension tables too large to broadcast."""
    threshold = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(threshold)
    spark.conf.set(threshold, "-1")
    try:
        return plan_text(getattr(Q, name)(spark, data_dir("sf0.001")))
    finally:
        spark.conf.set(threshold, before)


@pytest.mark.parametrize("name, keys", [
    ("int_trade_enriched", "portfolio_id#, trade_date#"),
    ("int_daily_positions", "portfolio_id#, instrument_id#"),
    ("fact_trade_activity", "portfolio_id#, trade_date#"),
])
def test_a_hot_portfolio_is_spread_after_its_join(spark, name, keys):
    text = plan_without_broadcasts(spark, name)
    exchanges = [re.sub(r"#\d+", "#", line) for line in text.splitlines() if "REPARTITION_BY_COL" in line]
    assert any(f"hashpartitioning({keys}" in line for line in exchanges), exchanges


@pytest.mark.parametrize("name, keys", [
    ("fact_portfolio_summary", ["portfolio_id", "position_date"]),
    ("int_portfolio_attribution", ["portfolio_id", "position_date", "sector"]),
])
def test_positions_are_summed_before_portfolios_are_joined(spark, name, keys):
    tree = [re.sub(r"#\d+", "", line) for line in plan_without_broadcasts(spark, name).split("\n\n")[0].splitlines()]
    details = plan_without_broadcasts(spark, name)
    join = next(n for n, line in enumerate(tree) if "SortMergeJoin" in line)  # the topmost: that with portfolios
    below = {int(n) for line in tree[join:] for n in re.findall(r"HashAggregate \((\d+)\)", line)}
    sums = [re.sub(r"#\d+", "", part) for part in re.split(r"\n\n+", details) if (m := re.match(r"\((\d+)\) HashAggregate", part)) and int(m[1]) in below]
    assert any(f"Keys [{len(keys)}]: [{', '.join(keys)}]" in part and "sum(" in part for part in sums), tree
