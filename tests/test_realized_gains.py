"""Realized gains against a trade-by-trade replay with queues of open lots."""

from __future__ import annotations

import datetime as dt
import random
import re
from collections import defaultdict, deque
from decimal import ROUND_HALF_UP, Decimal

import pytest

from fundmarts.operators.gains import realized_gains

SCHEMA = "trade_id string, portfolio_id string, instrument_id string, trade_date date, trade_type string, quantity decimal(18,4), price decimal(18,6), status string"


def _trades(n: int) -> list[tuple]:
    """Made-up trades, some of which must not count."""
    draw = random.Random(7)
    rows = []
    for i in range(n):
        day = dt.date(2024, 1, 1) + dt.timedelta(days=draw.randrange(20))
        rows.append((
            f"T{i:04d}", draw.choice(["P1", "P1", "P1", "P2", None]), draw.choice(["I1", "I1", "I2"]), draw.choice([day] * 30 + [None]),
            draw.choice(["buy", "buy", "sell", "sell_short", "BUY"]), Decimal(draw.choice([0, -5, 1, 10, 10, 25, 12.5])),
            draw.choice([Decimal(draw.randrange(1, 10**9)).scaleb(-6), None]) if i % 10 == 0 else Decimal(draw.randrange(1, 10**9)).scaleb(-6),
            draw.choice(["settled"] * 9 + ["Settled"]),
        ))
    return rows


def _replayed(rows: list[tuple]) -> set[tuple]:
    open_lots = defaultdict(deque)  # per holding: [quantity, price] of one side at a time
    open_side, out = {}, set()
    counted = [r for r in rows if r[7] == "settled" and r[4] != "BUY" and r[5] > 0 and None not in r]
    for trade, portfolio, instrument, day, kind, quantity, price, _ in sorted(counted, key=lambda r: (r[3], r[0])):
        lots, side = open_lots[portfolio, instrument], kind == "buy"
        closed = own = other = Decimal(0)
        while quantity and lots and open_side[portfolio, instrument] != side:
            part = min(quantity, lots[0][0])
            closed, own, other = closed + part, own + part * price, other + part * lots[0][1]
            quantity -= part
            lots[0][0] -= part
            if not lots[0][0]:
                lots.popleft()
        if quantity:
            lots.append([quantity, price])
            open_side[portfolio, instrument] = side
        if closed:
            cost, proceeds = (v.quantize(Decimal("0.01"), ROUND_HALF_UP) for v in ((own, other) if side else (other, own)))
            out.add((trade, portfolio, instrument, day, closed, proceeds, cost, proceeds - cost))
    return out


@pytest.mark.parametrize("trades_per_task", [1_000_000, 100, 7])
def test_gains_equal_a_replay_of_the_trades(spark, trades_per_task):
    rows = _trades(600)
    gains = realized_gains(spark.createDataFrame(rows, SCHEMA), trades_per_task)
    assert [f"{c} {t}" for c, t in gains.dtypes[4:]] == [
        "closed_quantity decimal(28,4)", "proceeds decimal(28,2)", "cost decimal(28,2)", "realized_gain decimal(29,2)"]
    found = [tuple(r) for r in gains.collect()]
    assert len(found) > 100
    assert len(found) == len(set(found)) and set(found) == _replayed(rows)


def test_no_trades_give_no_gains(spark):
    assert realized_gains(spark.createDataFrame([], SCHEMA)).count() == 0


def test_trades_are_dealt_out_once_if_every_holding_fits_a_task(spark):
    gains = realized_gains(spark.createDataFrame(_trades(600), SCHEMA))
    gains.collect()
    run = gains._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    dealt = re.findall(r"Exchange hashpartitioning\((.*?), \d+\)", re.sub(r"#\d+", "", run))
    assert dealt.count("portfolio_id, instrument_id") == 1
    assert set(dealt) <= {"portfolio_id, instrument_id", "portfolio_id"}  # the latter only counts trades
