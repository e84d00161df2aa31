"""Invariants that hold whatever the data: shares sum to one, multiples add up, running sums end at the total,
and results do not depend on the number of shuffle partitions."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from fundmarts.plans import queries as Q

from .conftest import data_dir


def test_sector_weights_sum_to_one(spark):
    df = Q.int_portfolio_attribution(spark, data_dir("sf0.01"))
    sums = df.filter(F.col("total_portfolio_mv") != 0).groupBy("portfolio_id", "position_date").agg(F.sum("sector_weight").alias("w"))
    assert all(math.isclose(r.w, 1.0, rel_tol=1e-9) for r in sums.collect())


def test_tvpi_is_dpi_plus_rvpi(spark):
    rows = Q.int_irr_calculations(spark, data_dir("odd")).filter(F.col("tvpi").isNotNull()).collect()
    assert rows
    assert all(math.isclose(r.tvpi, r.dpi + r.rvpi, rel_tol=1e-9, abs_tol=1e-12) for r in rows)


def test_last_running_sum_equals_the_group_total(spark):
    df = Q.int_cashflow_enriched(spark, data_dir("odd"))
    last = df.groupBy("fund_id", "portfolio_id").agg(
        F.max(F.struct(F.coalesce("cashflow_date", F.lit("9999-12-31").cast("date")), "cashflow_id", "cumulative_net_cashflow")).alias("s"),
        F.sum("amount").alias("total"),
    )
    assert all(r.s.cumulative_net_cashflow == r.total for r in last.collect())


def test_results_do_not_depend_on_partition_count(spark):
    source = data_dir("odd")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        results = []
        for n in ("3", "11"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            results.append(sorted(map(str, Q.fact_trade_activity(spark, source).collect())))
        assert results[0] == results[1]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_nav_bridge_closes(spark):
    rows = Q.fund_nav_bridge(spark, data_dir("odd")).filter(F.col("opening_nav").isNotNull()).collect()
    assert rows
    for r in rows:
        assert r.opening_nav + r.calls - r.distributions + r.fees + r.value_change == r.closing_nav


def test_exposure_shares_sum_to_one_per_dimension(spark):
    df = Q.exposure_breakdown(spark, data_dir("odd"))
    totals = df.groupBy("portfolio_id", "position_date", "dimension").agg(
        F.sum("share").alias("s"), F.sum("market_value").alias("mv")
    ).filter(F.col("mv") != 0)
    rows = totals.collect()
    assert rows
    assert all(math.isclose(r.s, 1.0, rel_tol=1e-9) for r in rows)
