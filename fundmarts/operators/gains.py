"""Gains realized by closing holdings and short positions, first in, first out.

First in, first out means that the n-th unit bought of an instrument always
meets the n-th unit sold, whichever came first. So purchases and sales are laid
side by side, each from the quantity traded before it on its own side to that
after it. Where a purchase and a sale overlap, the later of the two closes the
earlier one. No trade has to be replayed and no pairs have to be tried: there
are at most as many overlaps as trades.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .windows import running_totals

HOLDING = ["portfolio_id", "instrument_id"]
SALES = ("sell", "sell_short")


def _tradable(trades: DataFrame) -> DataFrame:
    known = [F.col(c).isNotNull() for c in (*HOLDING, "trade_date", "price")]
    kept = trades.filter((F.col("status") == "settled") & F.col("trade_type").isin("buy", *SALES) & (F.col("quantity") > 0))
    for condition in known:
        kept = kept.filter(condition)
    return kept.select(*HOLDING, "trade_date", "trade_id", "quantity", "price", (F.col("trade_type") == "buy").alias("bought"))


def _placed(legs: DataFrame, whole: bool) -> DataFrame:
    """Each trade as a ``purchase`` or a ``sale``, with the quantity traded before it on its own side as its ``start``."""
    placed = running_totals(legs, [*HOLDING, "bought"], "trade_date", [F.col("trade_id")], {"end": F.col("quantity")}, "decimal(28,4)", whole=whole)
    start = (F.col("end") - F.col("quantity")).cast("decimal(28,4)")
    trade = F.struct("end", "trade_date", "trade_id", "price")
    sides = [F.when(F.col("bought"), trade).alias("purchase"), F.when(~F.col("bought"), trade).alias("sale")]
    return placed.select(*[c for c in legs.columns if c in (*HOLDING, "width")], start.alias("start"), *sides)


def _cut(placed: DataFrame) -> DataFrame:
    """Holdings with very many trades, cut into stretches of quantity as wide as their ``width``.

    What covers the start of a stretch began in an earlier one and is handed on
    to it.
    """
    cut = placed.select(*HOLDING, F.floor(F.col("start").cast("double") / F.col("width")).alias("stretch"), "start", "purchase", "sale")
    before = Window.partitionBy(*HOLDING).orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    handed_on = (
        cut.groupBy(*HOLDING, "stretch").agg(F.max("purchase").alias("purchase"), F.max("sale").alias("sale"))
        .select(*HOLDING, "stretch", F.lit(None).cast("decimal(28,4)").alias("start"),
                *[F.last(side, ignorenulls=True).over(before).alias(side) for side in ("purchase", "sale")])
    )
    return cut.unionByName(handed_on).repartition(*HOLDING, "stretch")


def _closed(placed: DataFrame, *within: str) -> DataFrame:
    """What each trade closes, from the purchase and the sale that cover each stretch of quantity ``within`` a holding."""
    so_far = Window.partitionBy(*HOLDING, *within).orderBy(F.col("start").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, 0)
    covering = [F.last(side, ignorenulls=True).over(so_far).alias(side) for side in ("purchase", "sale")]
    covered = placed.select(*HOLDING, "start", *covering).filter("purchase IS NOT NULL AND sale IS NOT NULL")
    quantity = (F.least("purchase.end", "sale.end") - F.col("start")).cast("decimal(18,4)")
    closing = F.greatest(*[F.struct(f"{side}.trade_date", f"{side}.trade_id") for side in ("purchase", "sale")])

    def value(side: str):
        return F.round(F.sum(F.col("quantity") * F.col(f"{side}.price")), 2).cast("decimal(28,2)")

    return (
        covered.withColumn("quantity", quantity).filter("quantity > 0")
        .groupBy(closing.alias("closing"), *HOLDING)
        .agg(F.sum("quantity").alias("closed_quantity"), value("sale").alias("proceeds"), value("purchase").alias("cost"))
        .select("closing.trade_id", *HOLDING, "closing.trade_date", "closed_quantity", "proceeds", "cost",
                (F.col("proceeds") - F.col("cost")).alias("realized_gain"))
    )


def _large_holdings(legs: DataFrame, trades_per_task: int) -> DataFrame:
    """Holdings with more than ``trades_per_task`` trades, and how wide a stretch of quantity one task gets."""
    # Only these portfolios can have such a holding, so most trades need not be counted by holding.
    busy = legs.groupBy("portfolio_id").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > trades_per_task).select("portfolio_id")
    return (
        legs.join(F.broadcast(busy), "portfolio_id", "left_semi")
        .groupBy(*HOLDING).agg(F.count(F.lit(1)).alias("n"), F.sum("quantity").cast("double").alias("total"))
        .filter(F.col("n") > trades_per_task)
        .select(*HOLDING, (F.col("total") / F.ceil(F.col("n") / trades_per_task)).alias("width"))
    )


def realized_gains(trades: DataFrame, trades_per_task: int = 1_000_000) -> DataFrame:
    """Gain or loss of every trade that closes open quantity, in the order of trade date and trade id.

    ``trades`` has one row per trade id. Only settled purchases, sales and short
    sales with a positive quantity, a date, a price, a portfolio and an
    instrument count. A sale beyond the holding opens a short position, which
    later purchases close. Prices are taken as stored, without commission. The
    trades of one holding meet in one task, in a single shuffle; beyond
    ``trades_per_task`` they are shared out among tasks.
    """
    legs = _tradable(trades)
    large = _large_holdings(legs, trades_per_task)
    sized = legs.join(F.broadcast(large), HOLDING, "left")  # at most one large holding for every trades_per_task trades
    whole = sized.filter("width IS NULL").drop("width").repartition(*HOLDING)
    shared = sized.filter("width IS NOT NULL")
    return _closed(_placed(whole, True)).unionByName(_closed(_cut(_placed(shared, False)), "stretch"))
