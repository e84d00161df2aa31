"""Every model with independent SQL returns the same rows as that SQL.

Runs on the sf0.01 tables and on the small tables with NULLs, repeated rows
and repeated keys.
"""

from __future__ import annotations

import pytest

from fundmarts.operators.sql import oracle_queries
from fundmarts.plans import queries as Q

from .compare import assert_same_rows

ORDERED = {"report_portfolio_overview", "report_daily_pnl", "report_ic_dashboard", "report_lp_quarterly"}
NAMES = sorted(oracle_queries())


@pytest.mark.parametrize("name", NAMES)
@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_query_matches_sql(spark, name, tables):
    from .conftest import data_dir

    source = data_dir(tables)
    df = getattr(Q, name)(spark, source)
    assert_same_rows(df, source, oracle_queries()[name], ordered=name in ORDERED)
