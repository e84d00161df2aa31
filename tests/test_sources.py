"""Loading, publishing and freshness: CSV round trips, failed parses, atomic publication and grading."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from fundmarts.operators.quality import source_freshness
from fundmarts.plans import queries as Q
from fundmarts.sources.io import load_csv, read_model, read_source, write_models
from fundmarts.sources.schemas import RAW_TABLES, raw_schema

from .conftest import data_dir


def _rows(df):
    return sorted(map(str, df.collect()))


@pytest.mark.parametrize("table", RAW_TABLES)
def test_csv_round_trip_keeps_every_row_and_type(spark, tmp_path, table):
    source = read_source(spark, data_dir("odd"), table)
    path = str(tmp_path / f"{table}.csv")
    (
        source.write.option("header", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
        .csv(path)
    )
    loaded = load_csv(spark, path, table)
    assert loaded.schema == raw_schema(table)
    assert _rows(loaded) == _rows(source)


def test_an_unparseable_value_fails_the_load(spark, tmp_path):
    # A made-up file whose amount is not a number.
    path = tmp_path / "raw_cashflows.csv"
    path.write_text(
        "cashflow_id,fund_id,portfolio_id,cashflow_date,cashflow_type,amount,currency,description,investor_id,loaded_at\n"
        "CF1,FD1,PF1,2024-01-01,capital_call,not-a-number,USD,,INV1,2024-01-02T00:00:00.000000Z\n"
    )
    with pytest.raises(Exception):
        load_csv(spark, str(path), "raw_cashflows").collect()


def test_a_failed_run_leaves_the_previous_tables_published(spark, tmp_path):
    target = str(tmp_path / "models")
    good = spark.range(3).withColumnRenamed("id", "x")
    write_models(spark, {"m": good}, target, "run1")
    broken = spark.range(3).select(F.raise_error(F.lit("stopped")).alias("x"))
    with pytest.raises(Exception):
        write_models(spark, {"m": broken}, target, "run2")
    assert sorted(r.x for r in read_model(spark, target, "m").collect()) == [0, 1, 2]
    write_models(spark, {"m": spark.range(5).withColumnRenamed("id", "x")}, target, "run2")
    assert read_model(spark, target, "m").count() == 5


def test_written_rows_are_counted_without_reading_them_back(spark, tmp_path, monkeypatch):
    models = {"some": spark.range(7), "none": spark.range(7).where("id > 9"), "empty": spark.createDataFrame([], "x int")}
    with monkeypatch.context() as patched:
        patched.setattr(type(spark), "read", property(lambda _: pytest.fail("a table was read")))
        counts = write_models(spark, models, str(tmp_path), "run1")
    assert counts == {"some": 7, "none": 0, "empty": 0}
    assert read_model(spark, str(tmp_path), "some").count() == 7


def test_freshness_grades_pass_warn_and_error(spark):
    raw = {t: read_source(spark, data_dir("sf0.01"), t) for t in ("raw_trades", "raw_positions", "raw_cashflows", "raw_valuations")}
    newest = raw["raw_trades"].agg(F.max("loaded_at")).first()[0]
    for hours, status in ((1, "pass"), (30, "warn"), (49, "error")):
        as_of = newest + dt.timedelta(hours=hours)
        row = [r for r in source_freshness(raw, as_of.isoformat(sep=" ")).collect() if r.table_name == "raw_trades"][0]
        assert row.status == status
        assert row.age_hours == pytest.approx(hours)
    empty = {t: df.limit(0) for t, df in raw.items()}
    assert {r.status for r in source_freshness(empty, "2025-01-01 00:00:00").collect()} == {"error"}


def test_a_missing_column_is_an_error_in_every_query_that_reads_the_table(spark, tmp_path):
    source = data_dir("sf0.001")
    read_source(spark, source, "raw_positions").drop("cost_basis").write.parquet(str(tmp_path / "raw_positions.parquet"))
    for table in set(RAW_TABLES) - {"raw_positions"}:
        read_source(spark, source, table).limit(5).write.parquet(str(tmp_path / f"{table}.parquet"))
    for query in (Q.stg_positions, Q.fact_portfolio_summary, Q.profile_tables, Q.merge_trade_updates):
        if query is Q.merge_trade_updates:  # reads other tables only
            assert query(spark, str(tmp_path)).count() > 0
        else:
            with pytest.raises(ValueError, match="cost_basis"):
                query(spark, str(tmp_path))
