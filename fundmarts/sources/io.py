"""Reading the raw tables and writing models.

* :func:`load_csv` reads one raw CSV file with its declared schema and fails the
  job on any value that does not parse.
* :func:`read_source` scans one raw table stored as Parquet with its declared
  schema; Catalyst prunes columns and pushes filters into the scan. A table that
  lacks a declared column is an error.
* :func:`publish_view` exposes a model to SQL readers by name.
* :func:`write_table` replaces a table's contents.
* :func:`write_models` writes a set of models so that readers never see a
  half-written set: every run writes into a fresh folder and only a finished
  run is published, by rewriting a one-line pointer file.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable, Iterator, Mapping

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from .schemas import RAW_TABLES, raw_schema

POINTER_FILE = "_CURRENT"


def table_path(location: str, table: str) -> str:
    return f"{location.rstrip('/')}/{table}.parquet"


def read_source(spark: SparkSession, location: str, table: str) -> DataFrame:
    """Scan one raw table, stored as ``<location>/<table>.parquet``, with its declared schema.

    Spark would read a column that the file lacks as all NULL, which no check
    on the data could tell from missing values, so it is refused here.
    """
    path = table_path(location, table)
    missing = set(raw_schema(table).fieldNames()) - set(spark.read.parquet(path).columns)
    if missing:
        raise ValueError(f"{path} lacks the declared columns {sorted(missing)}")
    return spark.read.schema(raw_schema(table)).parquet(path)


class RawTables(Mapping[str, DataFrame]):
    """The raw tables in a folder. Each is opened when it is first asked for, so a query touches only those it reads."""

    def __init__(self, spark: SparkSession, location: str, tables: Iterable[str] = RAW_TABLES) -> None:
        self._spark, self._location, self._tables = spark, location, tuple(tables)
        self._opened: dict[str, DataFrame] = {}

    def __getitem__(self, table: str) -> DataFrame:
        if table not in self._tables:
            raise KeyError(table)
        if table not in self._opened:
            self._opened[table] = read_source(self._spark, self._location, table)
        return self._opened[table]

    def __iter__(self) -> Iterator[str]:
        return iter(self._tables)

    def __len__(self) -> int:
        return len(self._tables)


def read_raw_tables(spark: SparkSession, location: str, tables: Iterable[str] = RAW_TABLES) -> RawTables:
    """The named raw tables (all ten by default)."""
    return RawTables(spark, location, tables)


def load_csv(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read a raw CSV file with a header under the table's declared schema.

    An empty field is NULL and text is never trimmed. Any value that cannot be
    read as its declared type fails the job (``FAILFAST``) instead of turning
    into NULL.
    """
    return (
        spark.read.schema(raw_schema(table))
        .option("header", True)
        .option("mode", "FAILFAST")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS][XXX]")
        .csv(path)
    )


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Register ``df`` as a temporary view so SQL readers can select it by name."""
    df.createOrReplaceTempView(name)
    return df


def write_table(df: DataFrame, target: str, partition_by: Iterable[str] = ()) -> None:
    """Full refresh: replace the contents of the Parquet table at ``target``."""
    writer = df.write.mode("overwrite").option("compression", "zstd")
    cols = list(partition_by)
    if cols:
        writer = writer.partitionBy(*cols)
    writer.parquet(target)


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def stored_bytes(df: DataFrame) -> int:
    """Size of the files that ``df`` is read from; 0 if it is read from none."""
    sc = df.sparkSession.sparkContext
    paths = [sc._jvm.org.apache.hadoop.fs.Path(sc._jvm.java.net.URI(file)) for file in df.inputFiles()]
    return sum(path.getFileSystem(sc._jsc.hadoopConfiguration()).getFileStatus(path).getLen() for path in paths)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file through the Hadoop file system of ``path``.

    The file is written under a temporary name and renamed over the old one in
    a single step, so a reader always finds either the old or the new content.
    """
    fs, target = _hadoop_fs(spark, path)
    sc = spark.sparkContext
    jvm = sc._jvm
    tmp = jvm.org.apache.hadoop.fs.Path(f"{path}.{uuid.uuid4().hex}.tmp")
    out = fs.create(tmp, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    files = jvm.org.apache.hadoop.fs.FileContext.getFileContext(target.toUri(), sc._jsc.hadoopConfiguration())
    rename = jvm.org.apache.hadoop.fs.Options.Rename
    options = sc._gateway.new_array(rename, 1)
    options[0] = rename.OVERWRITE
    files.rename(files.makeQualified(tmp), files.makeQualified(target), options)


def read_text(spark: SparkSession, path: str) -> str | None:
    fs, target = _hadoop_fs(spark, path)
    if not fs.exists(target):
        return None
    stream = fs.open(target)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def write_models(spark: SparkSession, models: Mapping[str, DataFrame], target: str, run_id: str) -> dict[str, int]:
    """Write each model as a Parquet table, then publish the whole set at once.

    Models go to ``<target>/runs/<run_id>/<model>``. After every model is
    written, ``<target>/_CURRENT`` is rewritten to name the run, so a run that
    fails part-way leaves the previous tables published. The same ``run_id``
    rewrites the same folders, so a rerun after a stop yields the same tables.
    Returns the number of rows written per model, counted while they are
    written.
    """
    base = f"{target.rstrip('/')}/runs/{run_id}"
    counts: dict[str, int] = {}
    for name, df in models.items():
        written = Observation()
        write_table(df.observe(written, F.count(F.lit(1)).alias("rows")), f"{base}/{name}")
        counts[name] = written.get["rows"]
    write_text(spark, f"{target.rstrip('/')}/{POINTER_FILE}", json.dumps({"run_id": run_id, "models": sorted(counts)}))
    return counts


def read_model(spark: SparkSession, target: str, name: str) -> DataFrame:
    """Read a model from the last published run under ``target``."""
    pointer = read_text(spark, f"{target.rstrip('/')}/{POINTER_FILE}")
    if pointer is None:
        raise FileNotFoundError(f"no published run under {target}")
    run_id = json.loads(pointer)["run_id"]
    return spark.read.parquet(f"{target.rstrip('/')}/runs/{run_id}/{name}")
