"""Every version of every trade, with the time in which it was valid.

The history is a stored table to which each run adds the trades in its
deliveries and nothing else: all their deliveries so far, with version numbers.
A reader takes the newest rows of each trade. Deliveries that change nothing
are stored too, since an older one that arrives later may give them a meaning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.windows import keep_greatest
from ..session import work_dir
from ..sources.io import read_source
from ..sources.merge import VersionedTable

#: Columns of the stored history beside those of a delivery.
ADDED = ("changed_columns", "starts", "version", "valid_to", "run")


def _values(df: DataFrame) -> list[str]:
    return [c for c in df.columns if c not in ("trade_id", "loaded_at", *ADDED)]


def number_versions(deliveries: DataFrame) -> DataFrame:
    """All deliveries of some trades, each with its version and whether it ``starts`` that.

    ``changed_columns`` names what differs from the delivery before; ``valid_to``
    is when the next version starts. Copies of a delivery count once.
    """
    in_order = Window.partitionBy("trade_id").orderBy("loaded_at")
    later = in_order.rowsBetween(1, Window.unboundedFollowing)
    first = F.row_number().over(in_order) == 1
    changed = F.array_compact(F.array(*[F.when(~F.col(c).eqNullSafe(F.lag(c).over(in_order)), F.lit(c)) for c in _values(deliveries)]))
    return (
        deliveries.dropDuplicates(["trade_id", "loaded_at"])
        .withColumn("changed_columns", F.when(~first, changed))
        .withColumn("starts", F.col("changed_columns").isNull() | (F.size("changed_columns") > 0))
        .withColumn("version", F.count_if("starts").over(in_order).cast("int"))
        .withColumn("valid_to", F.min(F.when(F.col("starts"), F.col("loaded_at"))).over(later))
    )


def _newest(rows: DataFrame) -> DataFrame:
    return keep_greatest(rows, ["trade_id", "loaded_at"], ["run"])


def record_deliveries(table: VersionedTable, deliveries: DataFrame) -> None:
    """Add deliveries to the history in ``table``, in whatever order and however often they arrive."""
    stored, state = table.read_all(), table.state()
    if stored is not None:
        touched = deliveries.select("trade_id").distinct()
        earlier = _newest(stored.join(touched, "trade_id", "left_semi")).drop(*ADDED)
        deliveries = deliveries.unionByName(earlier)
    run = 0 if state is None else state["version"] + 1
    table.commit(number_versions(deliveries).withColumn("run", F.lit(run)))


def trade_versions(table: VersionedTable) -> DataFrame:
    """One row per trade and version, with that version's values as delivered."""
    rows = table.read_all()
    return _newest(rows).filter("starts").select(
        "trade_id", "version", *_values(rows), F.col("loaded_at").alias("valid_from"), "valid_to", "changed_columns"
    )


def trade_version_history(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Add the trade deliveries in ``source_dir`` to the history at ``target`` and return all versions.

    The trade book as it stood at a time t has the versions with ``valid_from``
    up to t and ``valid_to`` after it or NULL. A run that stops leaves the
    history as it was; repeating a run changes nothing.
    """
    table = VersionedTable(spark, target or work_dir(spark, "trade_version_history"))
    record_deliveries(table, read_source(spark, source_dir, "raw_trades"))
    return trade_versions(table)
