"""Approximate and solved queries checked against brute force over the same tables."""

from __future__ import annotations

import math
from collections import defaultdict

import numpy as np

from fundmarts.operators.analytics import solve_irr
from fundmarts.plans import queries as Q

from .compare import duckdb_rows
from .conftest import data_dir

STG_TRADES = "SELECT DISTINCT * EXCLUDE (loaded_at) FROM raw_trades WHERE status = 'settled'"


def test_approx_distinct_instruments_within_error_bounds(spark):
    source = data_dir("sf0.01")
    got = {(r.portfolio_id, r.month): (r.approx_instruments, r.num_trades) for r in Q.approx_distinct_instruments(spark, source).collect()}
    _, exact = duckdb_rows(
        source,
        f"SELECT portfolio_id, date_trunc('month', trade_date)::DATE, count(DISTINCT instrument_id), count(*) "
        f"FROM ({STG_TRADES}) GROUP BY 1, 2",
    )
    assert len(got) == len(exact)
    errors = []
    for pid, month, distinct, n in exact:
        approx, trades = got[(pid, month)]
        assert trades == n
        if distinct <= 100:
            assert approx == distinct
        rel = 0.0 if distinct == 0 else abs(approx - distinct) / distinct
        assert rel <= 0.15
        errors.append(rel)
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)


def test_approx_quantiles_land_near_target_ranks(spark):
    source = data_dir("sf0.01")
    _, rows = duckdb_rows(source, f"SELECT portfolio_id, abs(notional_amount) FROM ({STG_TRADES}) WHERE notional_amount IS NOT NULL")
    values = defaultdict(list)
    for pid, x in rows:
        values[pid].append(x)
    for r in Q.approx_notional_quantiles(spark, source).collect():
        xs = sorted(values[r.portfolio_id])
        n = len(xs)
        assert r.num_trades == n
        for p, q in ((0.5, r.q50), (0.9, r.q90), (0.99, r.q99)):
            target = math.ceil(p * n)
            ranks = [i + 1 for i, x in enumerate(xs) if x == q]
            assert ranks, f"{q} is not a stored value"
            assert min(abs(k - target) for k in ranks) <= 0.01 * n


def _flows(source: str, keys: str):
    sql = f"""
    WITH stg_cashflows AS (SELECT DISTINCT * EXCLUDE (loaded_at) FROM raw_cashflows),
         stg_valuations AS (SELECT DISTINCT * EXCLUDE (loaded_at) FROM raw_valuations),
         stg_portfolios AS (SELECT DISTINCT substring(portfolio_id, 1, 10) AS portfolio_id, portfolio_name,
                                   substring(fund_id, 1, 10) AS fund_id, manager_name, strategy, inception_date
                            FROM raw_portfolios WHERE is_active),
         flows AS (
            SELECT fund_id, portfolio_id, cashflow_date AS d,
                   CASE WHEN cashflow_type IN ('capital_call', 'management_fee') THEN -abs(amount)
                        WHEN cashflow_type = 'distribution' THEN abs(amount) ELSE amount END AS a
            FROM stg_cashflows
            UNION ALL
            SELECT p.fund_id, v.portfolio_id, v.valuation_date, v.net_asset_value
            FROM stg_portfolios p JOIN stg_valuations v ON v.portfolio_id = p.portfolio_id
            WHERE v.valuation_date = (SELECT max(valuation_date) FROM stg_valuations x WHERE x.portfolio_id = v.portfolio_id))
    SELECT {keys}, d, CAST(a AS DOUBLE) FROM flows WHERE d IS NOT NULL AND a IS NOT NULL
    """
    _, rows = duckdb_rows(source, sql)
    groups = defaultdict(list)
    width = len(keys.split(","))
    for row in rows:
        groups[tuple(row[:width])].append((row[width], row[width + 1]))
    return groups


def _npv(rate, flows):
    first = min(d for d, _ in flows)
    return sum(a * (1 + rate) ** (-((d - first).days / 365)) for d, a in flows)


def _check_irr_rows(rows, groups, key_of):
    assert len(rows) == len(groups)
    for r in rows:
        flows = groups[key_of(r)]
        assert r.num_flows == len(flows)
        scale = sum(abs(a) for _, a in flows)
        both = any(a > 0 for _, a in flows) and any(a < 0 for _, a in flows)
        dated = len({d for d, _ in flows}) > 1
        if r.irr is None:
            if both and dated:
                grid = np.expm1(np.linspace(np.log(0.01), np.log(101.0), 20001))
                values = [_npv(g, flows) for g in grid]
                assert not any(v1 * v2 < 0 for v1, v2 in zip(values, values[1:])), f"missed a root for {key_of(r)}"
        else:
            assert both and dated
            assert -0.99 < r.irr < 100
            assert abs(_npv(r.irr, flows)) <= 1e-6 * scale
            assert math.isclose(r.npv_at_irr, _npv(r.irr, flows), rel_tol=1e-6, abs_tol=1e-6 * scale)


def test_solved_irr_is_a_root_of_the_npv(spark):
    source = data_dir("sf0.01")
    groups = _flows(source, "fund_id, portfolio_id")
    _check_irr_rows(Q.solved_irr(spark, source).collect(), groups, lambda r: (r.fund_id, r.portfolio_id))


def test_fund_pooled_irr_is_a_root_of_the_npv(spark):
    source = data_dir("odd")
    groups = _flows(source, "fund_id")
    _check_irr_rows(Q.fund_pooled_irr(spark, source).collect(), groups, lambda r: (r.fund_id,))


def test_solver_recovers_a_known_rate():
    years = np.array([0.0, 1.0, 2.0])
    amounts = np.array([-1000.0, 100.0, 1100.0])
    assert math.isclose(solve_irr(amounts, years), 0.10, rel_tol=1e-9)
    assert solve_irr(np.array([-100.0, -5.0]), np.array([0.0, 1.0])) is None


def test_two_close_roots_are_found():
    """Flows whose NPV is (v - 1/(1+a))(v - 1/(1+b)) with v the yearly discount factor, so the roots are a and b."""
    years = np.array([0.0, 1.0, 2.0])
    for centre in np.linspace(-0.5, 3.0, 40):
        for gap in (0.0006, 0.002, 0.004):
            u, w = 1 / (1 + centre - gap / 2), 1 / (1 + centre + gap / 2)
            amounts = 1000 * np.array([u * w, -(u + w), 1.0])
            rate = solve_irr(amounts, years)
            assert rate is not None, (centre, gap)
            assert abs(np.sum(amounts * (1 + rate) ** -years)) <= 1e-6 * np.abs(amounts).sum()
