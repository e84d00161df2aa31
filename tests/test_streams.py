"""Streaming jobs give the whole-table answer whatever the batch boundaries, and survive a restart.

Each raw delivery table is split, in load order, into several files. A job
first sees only the earlier files, one per micro-batch; it is then restarted
from the same checkpoint after the remaining files arrive. Its final result
must equal the independent SQL over the whole table.
"""

from __future__ import annotations

import datetime as dt
import os

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from fundmarts.operators.sql import oracle_queries
from fundmarts.sources.schemas import raw_schema
from fundmarts.streaming import jobs as ST

from .compare import assert_same_rows
from .conftest import data_dir

JOBS = {
    "stream_trade_totals": "raw_trades",
    "stream_daily_trade_windows": "raw_trades",
    "stream_trade_dedup": "raw_trades",
    "stream_cashflow_totals": "raw_cashflows",
    "stream_current_holdings": "raw_positions",
}


def split_deliveries(source: str, table: str, folder: str, parts: int) -> list[str]:
    """Write ``table`` as ``parts`` files in load order, with increasing modification times."""
    data = pq.read_table(f"{source}/{table}.parquet")
    data = data.take(pc.sort_indices(data, sort_keys=[("loaded_at", "ascending")]))
    size = -(-data.num_rows // parts)
    paths = []
    for i in range(parts):
        path = os.path.join(folder, f"{table}-{i:03d}.parquet")
        pq.write_table(data.slice(i * size, size), path)
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))
        paths.append(path)
    return paths


@pytest.mark.parametrize("name", sorted(JOBS))
@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_stream_matches_whole_table_after_restart(spark, tmp_path, name, tables):
    source = data_dir(tables)
    table = JOBS[name]
    incoming = tmp_path / "incoming"
    incoming.mkdir()
    staged = tmp_path / "staged"
    staged.mkdir()
    paths = split_deliveries(source, table, str(staged), 5)
    root = str(tmp_path / "job")
    job = getattr(ST, name)

    for p in paths[:2]:
        os.rename(p, incoming / os.path.basename(p))
    job(spark, str(incoming), root=root, files_per_batch=1)
    for p in paths[2:]:
        os.rename(p, incoming / os.path.basename(p))
    result = job(spark, str(incoming), root=root, files_per_batch=1)

    assert_same_rows(result, source, oracle_queries()[name])


def test_equal_load_times_in_two_files(spark, tmp_path):
    """Rows with one load time do not make each other late, in whichever files they arrive (made-up trades)."""
    rows = [("a", dt.date(2024, 1, 1), 0), ("b", dt.date(2024, 3, 1), 1), ("c", dt.date(2024, 1, 2), 1), ("d", dt.date(2024, 1, 3), 2)]
    schema = raw_schema("raw_trades")
    results = []
    for name, files in (("one", [rows]), ("two", [rows[:2], rows[2:]])):
        for n, part in enumerate(files):
            full = [
                {"trade_id": i, "trade_date": d, "status": "settled", "loaded_at": dt.datetime(2024, 3, 2, 0, 0, s)} for i, d, s in part
            ]
            data = spark.createDataFrame([tuple(r.get(c) for c in schema.names) for r in full], schema)
            path = tmp_path / name / f"raw_trades-{n}.parquet"
            path.parent.mkdir(exist_ok=True)
            pq.write_table(data.toArrow(), path)
            os.utime(path, (1_700_000_000 + n, 1_700_000_000 + n))
        result = ST.stream_daily_trade_windows(spark, str(tmp_path / name), root=str(tmp_path / f"{name}-job"), files_per_batch=1)
        results.append({r.trade_date: (r.num_trades, r.late_dropped) for r in result.collect()})
    assert results[0] == results[1]
    assert results[0][dt.date(2024, 1, 2)] == (1, 0) and results[0][dt.date(2024, 1, 3)] == (0, 1)


def test_replayed_batch_is_not_counted_twice(spark, tmp_path):
    source = data_dir("sf0.01")
    incoming = tmp_path / "incoming"
    incoming.mkdir()
    split_deliveries(source, "raw_trades", str(incoming), 3)
    root = str(tmp_path / "job")
    first = ST.stream_trade_totals(spark, str(incoming), root=root, files_per_batch=1).collect()
    again = ST.stream_trade_totals(spark, str(incoming), root=root, files_per_batch=1).collect()
    assert sorted(map(str, first)) == sorted(map(str, again))
    assert len(first) > 0


@pytest.mark.parametrize("name", ["stream_trade_totals", "stream_cashflow_totals", "stream_trade_dedup"])
def test_ids_are_remembered_in_tables_not_in_memory(spark, tmp_path, name):
    """Known ids are a stored table that batches are joined with; a state store would hold them all in the executors."""
    getattr(ST, name)(spark, data_dir("sf0.01"), root=str(tmp_path))
    assert (tmp_path / "checkpoint" / "offsets").exists()
    assert not (tmp_path / "checkpoint" / "state").exists()


def test_a_run_stopped_between_versions_and_totals_counts_the_batch_once(spark, tmp_path, monkeypatch):
    """The second file moves trade a to another portfolio and cancels b (made-up trades)."""
    schema = raw_schema("raw_trades")
    incoming = tmp_path / "incoming"
    incoming.mkdir()
    files = ([("a", "P1", "settled", 1), ("b", "P1", "settled", 1), ("c", "P1", "settled", 5)], [("a", "P2", "settled", 2), ("b", "P1", "failed", 2), ("c", "P9", "settled", 2)])

    def deliver(n):
        full = [{"trade_id": i, "portfolio_id": p, "status": s, "loaded_at": dt.datetime(2024, 3, t)} for i, p, s, t in files[n]]
        pq.write_table(spark.createDataFrame([tuple(r.get(c) for c in schema.names) for r in full], schema).toArrow(), incoming / f"raw_trades-{n}.parquet")

    def totals():
        return {r.portfolio_id: r.num_trades for r in ST.stream_trade_totals(spark, str(incoming), root=str(tmp_path / "job")).collect()}

    deliver(0)
    assert totals() == {"P1": 3}
    deliver(1)
    with monkeypatch.context() as patched:
        patched.setattr(ST, "_fold", lambda *_: 1 / 0)
        with pytest.raises(Exception, match="ZeroDivisionError"):
            totals()
    assert totals() == totals() == {"P1": 1, "P2": 1}
