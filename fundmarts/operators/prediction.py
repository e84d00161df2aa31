"""Forecasts and risk scores learned from the warehouse's own history.

Both are fitted with grouped aggregations, so fitting and scoring scale with
the data; only the two class counts of the risk model reach the driver:

* :func:`nav_forecast` projects each portfolio's next quarter-end NAV from its
  last NAV, its least-squares alpha and beta on a benchmark, and the
  benchmark's latest three-period return, when the fit explains the history;
  otherwise from a significant mean NAV return; otherwise it is held flat.
* :func:`trade_failure_risk` scores pending trades with a naive Bayes model
  over categorical trade attributes, learned from the current versions of
  settled and failed trades with add-one smoothing.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .analytics import benchmark_excess_return, portfolio_benchmark_beta
from .windows import keep_greatest


def nav_forecast(
    valuations_enriched: DataFrame,
    benchmarks: DataFrame,
    benchmark_returns: DataFrame,
    benchmark_id: str = "BM_SP500",
    min_r_squared: float = 0.25,
    min_fit_points: int = 8,
    min_t_stat: float = 2.0,
) -> DataFrame:
    """Next quarter-end NAV per portfolio.

    ``expected_return`` is alpha + beta x (the benchmark's rolling three-period
    return on its latest date on or before the portfolio's last valuation) when
    the portfolio's fit explains enough (R-squared and point count at least the
    given minimums); else the mean of its NAV returns when that mean is
    significant (|t| at least ``min_t_stat``); else 0, a flat forecast.
    ``method`` names which applied. Columns: portfolio_id,
    last_valuation_date, last_nav, forecast_date, expected_return,
    forecast_nav, method.
    """
    valued = valuations_enriched.filter(F.col("valuation_date").isNotNull() & F.col("net_asset_value").isNotNull())
    last = keep_greatest(valued.select("portfolio_id", "valuation_date", "net_asset_value"), ["portfolio_id"], ["valuation_date"])
    r = F.col("nav_return_pct")
    mean = valuations_enriched.groupBy("portfolio_id").agg(
        F.avg(r).alias("_mean"), F.stddev_samp(r).alias("_sd"), F.count(r).alias("_n")
    )
    fit = portfolio_benchmark_beta(benchmark_excess_return(valuations_enriched, benchmarks, benchmark_id))
    # One row: the benchmark's whole history, of which each portfolio takes the latest date that had come.
    history = F.broadcast(
        benchmark_returns.filter((F.col("benchmark_id") == benchmark_id) & F.col("rolling_3m_return").isNotNull())
        .groupBy("benchmark_id").agg(F.collect_list(F.struct("benchmark_date", "rolling_3m_return")).alias("_history"))
    )
    known = F.filter("_history", lambda b: b["benchmark_date"] <= F.col("valuation_date"))
    recent = (
        last.select("portfolio_id", "valuation_date", F.lit(benchmark_id).alias("benchmark_id"))
        .join(history, "benchmark_id")
        .select("portfolio_id", F.array_max(known)["rolling_3m_return"].alias("_bench"))
    )
    joined = last.join(mean, "portfolio_id", "left").join(fit, "portfolio_id", "left").join(recent, "portfolio_id", "left")
    with_fit = (
        F.col("beta").isNotNull() & F.col("_bench").isNotNull()
        & (F.col("r_squared") >= min_r_squared) & (F.col("n") >= min_fit_points)
    )
    significant = (F.col("_n") >= 2) & (F.col("_sd") > 0) & (F.abs(F.col("_mean")) / (F.col("_sd") / F.sqrt("_n")) >= min_t_stat)
    expected = (
        F.when(with_fit, F.col("alpha") + F.col("beta") * F.col("_bench"))
        .when(significant, F.col("_mean"))
        .otherwise(F.lit(0.0))
    )
    method = F.when(with_fit, F.lit("benchmark_beta")).when(significant, F.lit("mean_return")).otherwise(F.lit("flat"))
    next_quarter_end = F.last_day(F.add_months(F.trunc("valuation_date", "quarter"), 5))
    return joined.select(
        "portfolio_id",
        F.col("valuation_date").alias("last_valuation_date"),
        F.col("net_asset_value").alias("last_nav"),
        next_quarter_end.alias("forecast_date"),
        expected.alias("expected_return"),
        (F.col("net_asset_value").cast("double") * (F.lit(1.0) + expected)).cast("decimal(18,2)").alias("forecast_nav"),
        method.alias("method"),
    )


FAILURE_FEATURES = ("counterparty", "credit_rating", "instrument_type", "trade_type", "settlement_window", "weekday")


def trade_features(trades: DataFrame, counterparties: DataFrame, instruments: DataFrame) -> DataFrame:
    """Current version of each trade with the categorical attributes the risk model uses.

    The current version is the delivery with the greatest load time. Missing
    attributes become the value 'unknown'. Feature columns are prefixed ``f_``.
    """
    current = keep_greatest(trades, ["trade_id"], ["loaded_at"])
    cp = counterparties.select("counterparty_id", "credit_rating").dropDuplicates(["counterparty_id"])
    ins = instruments.select("instrument_id", "instrument_type").dropDuplicates(["instrument_id"])
    lag = F.datediff("settlement_date", "trade_date")
    window = (
        F.when(lag.isNull(), F.lit("undated")).when(lag < 0, F.lit("before_trade")).when(lag <= 2, F.lit("standard"))
        .when(lag <= 5, F.lit("extended")).otherwise(F.lit("long"))
    )
    joined = current.join(cp, "counterparty_id", "left").join(ins, "instrument_id", "left")
    return joined.select(
        "trade_id", "portfolio_id", "instrument_id", "trade_date", "notional_amount", "status",
        "counterparty_id",
        F.coalesce(F.col("counterparty_id"), F.lit("unknown")).alias("f_counterparty"),
        *[F.coalesce(F.col(c), F.lit("unknown")).alias(f"f_{c}") for c in ("credit_rating", "instrument_type", "trade_type")],
        window.alias("f_settlement_window"),
        F.coalesce(F.dayofweek("trade_date").cast("string"), F.lit("unknown")).alias("f_weekday"),
    )


def _long(features: DataFrame, keep: list[str]) -> DataFrame:
    pairs = F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f"f_{f}").alias("value")) for f in FAILURE_FEATURES])
    return features.select(*keep, F.inline(pairs))


def fit_failure_model(features: DataFrame) -> tuple[DataFrame, float]:
    """Naive Bayes log-likelihood ratios per (feature, value) and the prior log odds of failing.

    Learned from trades whose current status is exactly 'failed' or
    'settled', with add-one smoothing over the values seen for each feature.
    The two class counts are the only values brought to the driver.
    """
    labelled = features.filter(F.col("status").isin("failed", "settled")).withColumn("_fail", F.col("status") == "failed")
    n_fail, n_ok = labelled.agg(F.count_if("_fail"), F.count_if(~F.col("_fail"))).first()
    counts = _long(labelled, ["_fail"]).groupBy("feature", "value").agg(
        F.count_if("_fail").alias("fail"), F.count_if(~F.col("_fail")).alias("ok")
    )
    levels = counts.groupBy("feature").agg(F.count(F.lit(1)).alias("levels"))
    fail_denominator = F.lit(n_fail) + F.col("levels")
    ok_denominator = F.lit(n_ok) + F.col("levels")
    ratios = counts.join(levels, "feature").select(
        "feature", "value",
        (F.log((F.col("fail") + 1) / fail_denominator) - F.log((F.col("ok") + 1) / ok_denominator)).alias("llr"),
        (F.log(F.lit(1.0) / fail_denominator) - F.log(F.lit(1.0) / ok_denominator)).alias("unseen_llr"),
    )
    prior = float(np.log((n_fail + 1) / (n_ok + 1)))
    return ratios, prior


def trade_failure_risk(trades: DataFrame, counterparties: DataFrame, instruments: DataFrame) -> DataFrame:
    """Probability that each pending trade fails to settle, with a risk band.

    A value never seen in training contributes the smoothed ratio of an unseen
    value. Bands: 'high' from 0.5, 'elevated' from 0.2, else 'normal'.
    Columns: trade_id, portfolio_id, counterparty_id, instrument_id,
    trade_date, notional_amount, failure_probability, risk_band.
    """
    features = trade_features(trades, counterparties, instruments)
    ratios, prior = fit_failure_model(features)
    pending = features.filter(F.col("status") == "pending")
    unseen = ratios.groupBy("feature").agg(F.first("unseen_llr").alias("_unseen"))
    scored = (
        _long(pending, ["trade_id"])
        .join(ratios.select("feature", "value", "llr"), ["feature", "value"], "left")
        .join(unseen, "feature", "left")
        .groupBy("trade_id")
        .agg(F.sum(F.coalesce("llr", "_unseen", F.lit(0.0))).alias("_evidence"))
    )
    probability = F.lit(1.0) / (F.lit(1.0) + F.exp(-(F.col("_evidence") + F.lit(prior))))
    out = pending.join(scored, "trade_id").withColumn("failure_probability", probability)
    band = F.when(F.col("failure_probability") >= 0.5, F.lit("high")).when(F.col("failure_probability") >= 0.2, F.lit("elevated")).otherwise(F.lit("normal"))
    return out.select(
        "trade_id", "portfolio_id", "counterparty_id", "instrument_id", "trade_date", "notional_amount",
        "failure_probability", band.alias("risk_band"),
    )
