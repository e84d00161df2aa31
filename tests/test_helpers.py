"""Window helpers against brute force on built rows with NULLs and ties."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from fundmarts.operators.windows import keep_greatest, keep_least, running_totals
from fundmarts.streaming.jobs import max_before


def _key(v):
    return (v is not None, v)


def test_latest_and_earliest_row_picks_treat_null_as_smallest(spark):
    rng = random.Random(7)
    rows = [
        (f"K{rng.randrange(6)}", rng.choice([None, 1, 2, 3]), rng.choice([None, "a", "b"]), rng.randrange(3))
        for _ in range(300)
    ]
    df = spark.createDataFrame(rows, "k string, v int, w string, x int")
    groups = {}
    for r in rows:
        groups.setdefault(r[0], []).append(r)
    greatest = {r.k: (r.v, r.w, r.x) for r in keep_greatest(df, ["k"], ["v"]).collect()}
    least = {r.k: (r.v, r.w, r.x) for r in keep_least(df, ["k"], ["v"]).collect()}
    for k, members in groups.items():
        ordered = sorted(members, key=lambda r: (_key(r[1]), _key(r[2]), _key(r[3])))
        assert greatest[k] == ordered[-1][1:]
        assert least[k] == ordered[0][1:]


def test_max_before_uses_only_strictly_earlier_rows(spark):
    rng = random.Random(11)
    start = dt.datetime(2024, 1, 1, 22, 0, 0)
    stamps = [start + dt.timedelta(minutes=rng.randrange(0, 300)) for _ in range(200)]
    rows = [(i, ts, dt.date(2024, 1, 1) + dt.timedelta(days=rng.randrange(60))) for i, ts in enumerate(stamps)]
    df = spark.createDataFrame(rows, "i int, loaded_at timestamp, trade_date date")
    got = {r.i: r._max_before for r in max_before(df, "loaded_at", "trade_date", F.lit("2024-01-10").cast("date")).collect()}
    for i, ts, _ in rows:
        earlier = [d for _, t, d in rows if t < ts] + [dt.date(2024, 1, 10)]
        assert got[i] == max(earlier)


def test_running_totals_are_the_same_over_whole_groups_and_over_days(spark):
    rng = random.Random(5)
    days = [None, *(dt.date(2024, 1, d) for d in range(1, 6))]
    rows = [(i, rng.choice([None, "a", "b"]), rng.choice(days), rng.choice([None, 1, 2, 3])) for i in range(200)]
    df = spark.createDataFrame(rows, "i int, k string, d date, v int")
    by_day, whole = (
        {r.i: r for r in running_totals(df, ["k"], "d", [F.col("i")], {"total": F.col("v")}, "bigint", whole=w).collect()}
        for w in (False, True)
    )
    assert len(whole) == 200 and whole == by_day
