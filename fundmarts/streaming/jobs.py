"""Structured Streaming jobs over the delivery streams of trades, cashflows and positions.

Each job reads a raw table as a file stream: every Parquet file named
``<table>*.parquet`` in the source folder is a delivery, picked up in arrival
order and handles every micro-batch in ``foreachBatch``. Progress is
kept in the stream's checkpoint folder; per-key state and results are
:class:`~fundmarts.sources.merge.VersionedTable` tables that record the last
batch applied, so a batch replayed after a restart is skipped and nothing is
lost or counted twice. Every batch publishes an updated result as rows arrive.

What a job remembers per id is a stored table too. The trade and cashflow totals
keep every id's versions and fold only signed changes into their totals, and the
first-delivery stream looks up which ids it forwarded. Each batch meets these
tables in joins, so neither the number of ids nor the size of a batch is bounded
by memory. The latest holding per portfolio and instrument is a streaming
aggregation in Spark's state store.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.windows import keep_greatest, keep_least
from ..session import work_dir
from ..sources.merge import VersionedTable, upsert_latest
from ..sources.schemas import raw_schema


@dataclass(frozen=True)
class StreamPaths:
    """Folders of one streaming job: checkpoint, state tables and result table."""

    root: str

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/checkpoint"

    def table(self, name: str) -> str:
        return f"{self.root}/{name}"


def delivery_stream(spark: SparkSession, path: str, table: str, files_per_batch: int | None = None) -> DataFrame:
    """A streaming DataFrame over the Parquet delivery files of a raw table at ``path``."""
    reader = spark.readStream.schema(raw_schema(table))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def _run(stream: DataFrame, paths: StreamPaths, handle: Callable[[DataFrame, int], None], output_mode: str = "append") -> None:
    query = (
        stream.writeStream.foreachBatch(handle)
        .outputMode(output_mode)
        .option("checkpointLocation", paths.checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


# ---------------------------------------------------------------- corrections-aware totals


def newer_versions(known: DataFrame | None, deliveries: DataFrame, key: str) -> DataFrame:
    """The ids whose latest delivery is newer than the one known: it as ``new``, the version it replaces as ``old``.

    ``known`` holds earlier results of this function, or is None. Of its rows
    only those of delivered ids are compared, so a small batch costs no more
    than a scan of them.
    """
    version = F.struct("loaded_at", *[c for c in deliveries.columns if c not in (key, "loaded_at")])
    latest = keep_greatest(deliveries, [key], ["loaded_at"]).select(key, version.alias("new"))
    if known is None:
        return latest.withColumn("old", F.lit(None).cast(latest.schema["new"].dataType))
    delivered = deliveries.select(F.col(key).alias("_delivered"))
    known = known.select(F.col(key).alias("_id"), F.col("new").alias("old"))
    known = known.join(delivered, F.col("_id").eqNullSafe(F.col("_delivered")), "left_semi")
    current = keep_greatest(known, ["_id"], ["old"])  # greatest by load time, the first field
    joined = latest.join(current, F.col(key).eqNullSafe(F.col("_id")), "left")
    return joined.filter(F.col("old").isNull() | (F.col("new.loaded_at") > F.col("old.loaded_at"))).select(key, "new", "old")


def _signed(changes: DataFrame) -> DataFrame:
    """Each new version with ``sign`` 1 and each replaced one with -1."""
    versions = F.array(*[F.struct(F.lit(n).alias("sign"), F.col(c).alias("version")) for c, n in (("new", 1), ("old", -1))])
    return changes.select(F.inline(versions)).filter(F.col("version").isNotNull()).select("sign", "version.*")


def _trade_contributions(changes: DataFrame) -> DataFrame:
    notional, sign = F.col("notional_amount"), F.col("sign")
    return _signed(changes).filter(F.col("status") == "settled").select(
        "portfolio_id",
        sign.cast("bigint").alias("d_trades"),
        F.when(notional.isNotNull(), sign).otherwise(0).cast("bigint").alias("d_priced"),
        (sign * F.abs(notional)).cast("decimal(28,2)").alias("d_gross"),
        (sign * notional).cast("decimal(28,2)").alias("d_net"),
    )


def _cashflow_contributions(changes: DataFrame) -> DataFrame:
    kind, amount = F.col("cashflow_type"), (F.col("sign") * F.col("amount")).cast("decimal(28,2)")
    return _signed(changes).select(
        "fund_id", "portfolio_id", "cashflow_date",
        F.col("sign").cast("bigint").alias("d_cashflows"),
        F.when(kind == "capital_call", amount).alias("d_called"),
        F.when(kind == "distribution", amount).alias("d_distributed"),
        amount.alias("d_net"),
    )


def _fold(result: VersionedTable, deltas: DataFrame, keys: list[str], measures: list[str], batch_id: int) -> None:
    """Add a batch of signed contributions into the totals table, once per batch."""
    last = result.last_batch()
    if last is not None and batch_id <= last:
        return
    summed = deltas.groupBy(*keys).agg(*[F.sum(m).alias(m) for m in measures])
    previous = result.read()
    if previous is not None:
        summed = previous.unionByName(summed).groupBy(*keys).agg(*[F.sum(m).alias(m) for m in measures])
    typed = summed.select(*keys, *[F.col(m).cast(deltas.schema[m].dataType) for m in measures])
    result.commit(typed, batch_id)


def _run_totals(
    deliveries: DataFrame, paths: StreamPaths, key: str, contributions: Callable[[DataFrame], DataFrame], by: list[str], measures: list[str]
) -> DataFrame:
    """Keep the versions of every ``key`` and the totals of their contributions; returns the totals."""
    versions = VersionedTable(deliveries.sparkSession, paths.table("versions"))
    totals = VersionedTable(deliveries.sparkSession, paths.table("totals"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        last = versions.last_batch()
        if last is None or batch_id > last:
            versions.commit(newer_versions(versions.read_all(), batch, key), batch_id)
        if batch_id == versions.last_batch():  # also if an earlier run stopped between the two tables
            _fold(totals, contributions(versions.read()), by, measures, batch_id)

    _run(deliveries, paths, handle)
    return totals.read()


def stream_trade_totals(spark: SparkSession, source_dir: str, root: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """Settled trade count and notional per portfolio, maintained from the trade delivery stream.

    A trade's current version is its delivery with the greatest load time. A
    newer version retracts the old contribution and adds its own, so a
    correction that cancels a trade removes it from the totals; a late older
    delivery changes nothing. Each batch folds only these signed contributions
    into the per-portfolio totals.
    """
    paths = StreamPaths(root or work_dir(spark, "stream_trade_totals"))
    deliveries = delivery_stream(spark, _source(source_dir, "raw_trades"), "raw_trades", files_per_batch).select(
        "trade_id", "portfolio_id", "status", "notional_amount", "loaded_at"
    )
    measures = ["d_trades", "d_priced", "d_gross", "d_net"]
    totals = _run_totals(deliveries, paths, "trade_id", _trade_contributions, ["portfolio_id"], measures)
    return totals.filter(F.col("d_trades") > 0).select(
        "portfolio_id",
        F.col("d_trades").alias("num_trades"),
        F.when(F.col("d_priced") > 0, F.col("d_gross")).alias("gross_notional"),
        F.when(F.col("d_priced") > 0, F.col("d_net")).alias("net_notional"),
    )


def stream_cashflow_totals(spark: SparkSession, source_dir: str, root: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """Called, distributed and net amounts per fund and portfolio from the cashflow delivery stream.

    A cashflow's current version is its delivery with the greatest load time; a
    re-dated correction retracts the original. Totals are folded per fund, portfolio
    and date, so the latest cashflow date stays exact when a date is retracted.
    """
    paths = StreamPaths(root or work_dir(spark, "stream_cashflow_totals"))
    deliveries = delivery_stream(spark, _source(source_dir, "raw_cashflows"), "raw_cashflows", files_per_batch).select(
        "cashflow_id", "fund_id", "portfolio_id", "cashflow_date", "cashflow_type", "amount", "loaded_at"
    )
    keys = ["fund_id", "portfolio_id", "cashflow_date"]
    measures = ["d_cashflows", "d_called", "d_distributed", "d_net"]
    live = _run_totals(deliveries, paths, "cashflow_id", _cashflow_contributions, keys, measures).filter(F.col("d_cashflows") > 0)
    return live.groupBy("fund_id", "portfolio_id").agg(
        _zero_sum("d_called").alias("called"),
        _zero_sum("d_distributed").alias("distributed"),
        _zero_sum("d_net").alias("net_amount"),
        F.sum("d_cashflows").alias("num_cashflows"),
        F.max("cashflow_date").alias("last_cashflow_date"),
    )


def _zero_sum(c: str):
    return F.coalesce(F.sum(c), F.lit(0)).cast("decimal(28,2)")


def _source(source_dir: str, table: str) -> str:
    """Delivery files of ``table`` in ``source_dir``: ``<table>.parquet`` and any ``<table>-<part>.parquet``."""
    return f"{source_dir.rstrip('/')}/{table}*.parquet"


# ---------------------------------------------------------------- first delivery per trade


def stream_trade_dedup(spark: SparkSession, source_dir: str, root: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """Forward each trade id once, as its earliest delivery; later deliveries are dropped.

    Each batch is reduced to the earliest delivery of every id in it, and adds
    those whose id is not in the ``forwarded`` table yet. A batch that is
    replayed after a restart is skipped, or written anew if it was not finished.
    """
    paths = StreamPaths(root or work_dir(spark, "stream_trade_dedup"))
    forwarded = VersionedTable(spark, paths.table("forwarded"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        last = forwarded.last_batch()
        if last is not None and batch_id <= last:
            return
        firsts, known = keep_least(batch, ["trade_id"], ["loaded_at"]), forwarded.read_all()
        if known is not None:
            known = known.select(F.col("trade_id").alias("_forwarded"))
            firsts = firsts.join(known, F.col("trade_id").eqNullSafe(F.col("_forwarded")), "left_anti")
        forwarded.commit(firsts, batch_id)

    _run(delivery_stream(spark, _source(source_dir, "raw_trades"), "raw_trades", files_per_batch), paths, handle)
    return forwarded.read_all()


# ---------------------------------------------------------------- latest holding


def stream_current_holdings(spark: SparkSession, source_dir: str, root: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """Latest known snapshot per portfolio and instrument from the position snapshot stream.

    Spark's streaming aggregation keeps, per portfolio and instrument, the
    snapshot greatest by (position_date, position_id) in its state store; a
    late older snapshot never wins. Each batch merges only the changed keys
    into the result table.
    """
    paths = StreamPaths(root or work_dir(spark, "stream_current_holdings"))
    result = VersionedTable(spark, paths.table("result"))
    cols = ["position_id", "position_date", "quantity", "market_value", "cost_basis", "currency", "loaded_at"]
    stream = delivery_stream(spark, _source(source_dir, "raw_positions"), "raw_positions", files_per_batch)
    latest = (
        stream.filter(F.col("portfolio_id").isNotNull() & F.col("instrument_id").isNotNull() & F.col("position_date").isNotNull())
        .groupBy("portfolio_id", "instrument_id")
        .agg(F.max(F.struct("position_date", "position_id", *[c for c in cols if c not in ("position_date", "position_id")])).alias("_s"))
        .select(
            "portfolio_id", "instrument_id", "_s.position_id", "_s.position_date", "_s.quantity", "_s.market_value",
            "_s.cost_basis", "_s.currency", "_s.loaded_at",
        )
    )

    def handle(changed: DataFrame, batch_id: int) -> None:
        upsert_latest(result, changed, ["portfolio_id", "instrument_id"], ["position_date", "position_id"], batch=batch_id)

    _run(latest, paths, handle, output_mode="update")
    return result.read()


# ---------------------------------------------------------------- event-time windows with late data


def max_before(df: DataFrame, ts: str, value: str, prior: Column | None = None) -> DataFrame:
    """Append ``_max_before``: the greatest ``value`` over rows whose ``ts`` is strictly smaller.

    Rows are first reduced to one greatest value per distinct time. Running
    maxima over those times inside each second, over the seconds of each hour
    and over the hours then combine, so neither a bulk load with one time nor a
    busy hour ends up in one task. ``prior`` is a value known from before
    ``df`` (earlier batches), or NULL.
    """
    times = df.groupBy(ts).agg(F.max(value).alias("_value"))
    times = times.withColumn("_hour", F.date_trunc("hour", ts)).withColumn("_second", F.date_trunc("second", ts))

    def earlier(order: str, *within: str) -> Column:
        frame = Window.partitionBy(*within).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
        return F.max("_value").over(frame)

    hours = times.groupBy("_hour").agg(F.max("_value").alias("_value")).select("_hour", earlier("_hour").alias("_hours"))
    seconds = times.groupBy("_hour", "_second").agg(F.max("_value").alias("_value"))
    seconds = seconds.select("_hour", "_second", earlier("_second", "_hour").alias("_seconds"))
    known = (
        times.repartition("_second")
        .withColumn("_times", earlier(ts, "_second"))
        .join(seconds, ["_hour", "_second"])
        .join(hours, "_hour")
        .select(F.col(ts), F.greatest("_hours", "_seconds", "_times").alias("_max_before"))
    )
    out = df.join(known, ts, "left")
    return out if prior is None else out.withColumn("_max_before", F.greatest("_max_before", prior))


def classify_lateness(deliveries: DataFrame, delay_days: int = 7, prior_max: Column | None = None) -> DataFrame:
    """Append ``late``: trade_date more than ``delay_days`` before the greatest earlier-loaded trade_date."""
    marked = max_before(deliveries, "loaded_at", "trade_date", prior_max)
    late = F.coalesce(F.datediff(F.col("_max_before"), F.col("trade_date")) > delay_days, F.lit(False))
    return marked.withColumn("late", late)


def daily_windows(classified: DataFrame) -> DataFrame:
    """Per trade date: on-time settled count and notional, and the count of late settled deliveries."""
    settled = classified.filter(F.col("status") == "settled")
    return settled.groupBy("trade_date").agg(
        F.count_if(~F.col("late")).alias("num_trades"),
        F.sum(F.when(~F.col("late"), F.col("notional_amount"))).alias("notional"),
        F.count_if(F.col("late")).alias("late_dropped"),
    )


def _seen_after(classified: DataFrame, seen: dict) -> dict:
    """The newest load time so far, and the greatest trade dates loaded before it and in all."""
    newest, greatest = classified.agg(
        F.max(F.struct(F.unix_micros("loaded_at").alias("load"), F.col("_max_before").cast("string").alias("before"))),
        F.max("trade_date").cast("string"),
    ).first()
    if newest is None:
        return seen
    dates = [d for d in (seen.get("max_trade_date"), greatest) if d is not None]
    if seen and seen["newest_load"] > newest.load:
        return seen | {"max_trade_date": max(dates, default=None)}
    return {"newest_load": newest.load, "max_before_newest": newest.before, "max_trade_date": max(dates, default=None)}


def stream_daily_trade_windows(
    spark: SparkSession, source_dir: str, root: str | None = None, files_per_batch: int | None = None, delay_days: int = 7
) -> DataFrame:
    """Daily event-time windows of settled notional, dropping deliveries more than ``delay_days`` late.

    A delivery is late when its trade date is more than the delay before the
    greatest trade date among deliveries loaded strictly earlier, so lateness
    does not depend on batch boundaries. Exact repeats are dropped by Spark's
    streaming de-duplication on (trade_id, loaded_at). Kept with each committed
    result are the newest load time and the greatest trade dates seen before it
    and in all, as the next batch may go on with rows of that same load time.
    Late deliveries go to the ``late`` side table and are counted per date.
    """
    paths = StreamPaths(root or work_dir(spark, "stream_daily_trade_windows"))
    result = VersionedTable(spark, paths.table("result"))
    late_side = paths.table("late")
    columns = raw_schema("raw_trades").fieldNames()
    fresh = delivery_stream(spark, _source(source_dir, "raw_trades"), "raw_trades", files_per_batch).dropDuplicates(
        ["trade_id", "loaded_at"]
    )

    def handle(batch: DataFrame, batch_id: int) -> None:
        state = result.state()
        if state is not None and state["batch"] is not None and batch_id <= state["batch"]:
            return
        seen = {} if state is None else state["meta"]
        prior = None
        if seen:
            before, in_all = (F.lit(seen[k]).cast("date") for k in ("max_before_newest", "max_trade_date"))
            prior = F.when(F.unix_micros("loaded_at") > seen["newest_load"], in_all).otherwise(before)
        batch = batch.persist()
        classified = classify_lateness(batch, delay_days, prior).persist()
        try:
            classified.filter(F.col("late")).select(*columns).write.mode("overwrite").parquet(f"{late_side}/batch={batch_id}")
            seen = _seen_after(classified, seen)
            update = daily_windows(classified)
            previous = result.read()
            if previous is not None:
                update = (
                    previous.unionByName(update)
                    .groupBy("trade_date")
                    .agg(F.sum("num_trades").alias("num_trades"), F.sum("notional").alias("notional"), F.sum("late_dropped").alias("late_dropped"))
                )
            result.commit(
                update.select(
                    "trade_date", F.col("num_trades").cast("bigint").alias("num_trades"),
                    F.col("notional").cast("decimal(28,2)").alias("notional"), F.col("late_dropped").cast("bigint").alias("late_dropped"),
                ),
                batch_id,
                seen,
            )
        finally:
            classified.unpersist()
            batch.unpersist()

    _run(fresh, paths, handle)
    return result.read()
