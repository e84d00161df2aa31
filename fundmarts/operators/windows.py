"""Window building blocks that stay balanced when one key holds many rows.

One portfolio may hold a large share of all trades, so a window partitioned by
portfolio alone would put that share into a single task. The helpers here keep
every shuffle keyed finely enough to spread such a key:

* :func:`running_totals` splits a running sum by day: a window within each
  (key, day) plus the running total of earlier day totals, which is computed on
  the small per-day aggregate and joined back on (key, day).
* :func:`keep_greatest` keeps one row per fine-grained key (trade, cashflow,
  portfolio-instrument-day) with ``row_number`` over that key.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_FAR_DATE = "9999-12-31"


def filled_date(day: str) -> Column:
    """``day`` with a far date instead of NULL, which then sorts last and can be joined on."""
    return F.coalesce(F.col(day), F.lit(_FAR_DATE).cast("date"))


def _keep_first(df: DataFrame, keys: Sequence[str], ordering: Sequence[Column], dealt: bool = False) -> DataFrame:
    # Rows may arrive partitioned by a part of the keys, which Spark would accept for this window.
    w = Window.partitionBy(*keys).orderBy(*ordering)
    return (df if dealt else df.repartition(*keys)).withColumn("_pick", F.row_number().over(w)).filter(F.col("_pick") == 1).drop("_pick")


def keep_greatest(df: DataFrame, keys: Sequence[str], order: Sequence[str], dealt: bool = False) -> DataFrame:
    """One row per ``keys``: the row greatest in ``order``, then in the remaining columns.

    Columns are compared in the given order, each descending with NULL as the
    smallest value. Rows equal in every column are interchangeable. The keys
    this is used with are nearly unique, so a window over the key shuffle is
    cheaper than a grouped aggregate whose map-side partial step would remove
    almost nothing; the keys are fine-grained, so no partition is hot.
    ``dealt`` says that the rows are partitioned by fine-grained keys among
    these already; they are not shuffled again then.
    """
    rest = [c for c in df.columns if c not in keys and c not in order]
    return _keep_first(df, keys, [F.col(c).desc_nulls_last() for c in [*order, *rest]], dealt)


def keep_least(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per ``keys``: the row least in ``order``, then in the remaining columns (NULL smallest)."""
    rest = [c for c in df.columns if c not in keys and c not in order]
    return _keep_first(df, keys, [F.col(c).asc_nulls_first() for c in [*order, *rest]])


def running_totals(
    df: DataFrame,
    by: Sequence[str],
    day: str,
    tiebreak: Sequence[Column],
    values: Mapping[str, Column],
    result_type: str | None = None,
    dealt: bool = False,
    whole: bool = False,
) -> DataFrame:
    """Append running sums of ``values`` per ``by``, ordered by ``day`` then ``tiebreak``.

    Frames are rows from the first through the current one. NULL days sort
    last; NULL values add nothing and a sum of only NULLs is NULL, as with a
    plain ``sum`` over a window. ``by`` columns may be NULL (NULL is a group).
    ``dealt`` says that the rows are partitioned by ``by`` and ``day`` already,
    and that no ``by`` column is NULL; they are not shuffled again then.
    ``whole`` says that the rows of each group fit one task; one window then
    adds them up, without totals per day.
    """
    if whole:
        so_far = Window.partitionBy(*by).orderBy(F.col(day).asc_nulls_last(), *tiebreak).rowsBetween(Window.unboundedPreceding, Window.currentRow)
        sums = {name: F.sum(value).over(so_far) for name, value in values.items()}
        return df.select("*", *[(total.cast(result_type) if result_type else total).alias(name) for name, total in sums.items()])

    by_keys: list[Column] = []
    for i, c in enumerate(by):
        by_keys += [F.coalesce(F.col(c).cast("string"), F.lit("")).alias(f"_b{i}"), F.col(c).isNull().alias(f"_n{i}")]
    key_names = [k for i in range(len(by)) for k in (f"_b{i}", f"_n{i}")]
    day_key = "_d"
    if dealt:
        tmp, key_names, day_key = df, list(by), day
    else:
        tmp = df.select("*", *by_keys, filled_date(day).alias(day_key))
    for name, value in values.items():
        tmp = tmp.withColumn(f"_v_{name}", value)
    if not dealt:
        tmp = tmp.repartition(*key_names, day_key)  # spreads a hot key over its days, however the rows arrive

    within = Window.partitionBy(*key_names, day_key).orderBy(*tiebreak).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    for name in values:
        tmp = tmp.withColumn(f"_w_{name}", F.sum(f"_v_{name}").over(within))

    days = tmp.groupBy(*key_names, day_key).agg(*[F.sum(f"_v_{name}").alias(f"_t_{name}") for name in values])
    earlier = Window.partitionBy(*key_names).orderBy(F.col(day_key).asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    days = days.select(*key_names, day_key, *[F.sum(f"_t_{name}").over(earlier).alias(f"_p_{name}") for name in values])

    if dealt:
        # NULL days meet no row in a join on the day. Their totals, one row per group, follow in a join of their own.
        undated = days.filter(F.col(day_key).isNull()).select(*key_names, *[F.col(f"_p_{name}").alias(f"_u_{name}") for name in values])
        out = tmp.join(days, on=[*key_names, day_key], how="left").join(F.broadcast(undated), on=key_names, how="left")
        out = out.withColumns({f"_p_{name}": F.when(F.col(day_key).isNull(), F.col(f"_u_{name}")).otherwise(F.col(f"_p_{name}")) for name in values})
    else:
        out = tmp.join(days, on=[*key_names, day_key], how="inner")
    for name in values:
        w, p = F.col(f"_w_{name}"), F.col(f"_p_{name}")
        total = F.when(w.isNull() & p.isNull(), F.lit(None)).otherwise(F.coalesce(p, F.lit(0)) + F.coalesce(w, F.lit(0)))
        out = out.withColumn(name, total.cast(result_type) if result_type else total)
    return out.select(*df.columns, *values.keys())
