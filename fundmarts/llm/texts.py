"""Small helpers that the text operators share."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import _parse_datatype_string

from fundmarts.session import scratch_dir, work_dir

#: A word is a run of characters other than space, tab, line breaks, vertical tab and form feed.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
#: Latin letters, for use inside a character class.
LETTERS = "A-Za-zÀ-ÖØ-öø-ɏ"

#: Characters of the longest word that a Python worker remembers. A text without spaces is one word, however long.
LONGEST_REMEMBERED = 64

#: Texts handed to Python at once. A batch of table rows may hold very long texts.
SLICE_ROWS = 256


def read_table(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{table}.parquet")


def is_held_out(doc_id: Column, parts: int = 3, part: int = 1) -> Column:
    """True for the documents that no model may learn from, one of ``parts`` equal shares; a NULL id counts as held out."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % parts == part, F.lit(True))


Rows = dict[str, Iterable]


def map_tasks(df: DataFrame, schema: str, start: Callable[[], Callable[[Rows], Rows]]) -> DataFrame:
    """Apply a Python function to slices of ``df`` and return its columns under ``schema``.

    Each task calls ``start`` once and hands column lists of at most SLICE_ROWS
    rows to the function it returns, which may return any number of rows.
    """
    fields = df.sparkSession.createDataFrame([], schema).schema
    arrow = [(f.name, to_arrow_type(f.dataType)) for f in fields]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows_of = start()
        for batch in batches:
            for first in range(0, batch.num_rows, SLICE_ROWS):
                out = rows_of(batch.slice(first, SLICE_ROWS).to_pydict())
                yield pa.RecordBatch.from_arrays([pa.array(out[n], t) for n, t in arrow], names=[n for n, _ in arrow])

    return df.mapInArrow(run, fields)


def map_rows(df: DataFrame, schema: str, rows_of: Callable[[Rows], Rows]) -> DataFrame:
    """:func:`map_tasks` for a function that keeps nothing from one slice to the next."""
    return map_tasks(df, schema, lambda: rows_of)


def python_column(schema: str, values_of: Callable[..., Iterable]) -> Callable[..., Column]:
    """A column function that maps lists of at most SLICE_ROWS argument values to as many results of type ``schema``."""
    kind = _parse_datatype_string(schema)
    arrow = to_arrow_type(kind)

    def run(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for batch in batches:
            columns = batch if isinstance(batch, tuple) else (batch,)  # a lone argument comes without a tuple
            results = [
                pa.array(values_of(*(c.slice(first, SLICE_ROWS).to_pylist() for c in columns)), arrow)
                for first in range(0, len(columns[0]), SLICE_ROWS)
            ]
            yield pa.concat_arrays(results) if results else pa.array([], arrow)

    # Spark would repeat a deterministic function in filters on its result.
    return F.arrow_udf(run, kind).asNondeterministic()


_FOLDER: ContextVar[str | None] = ContextVar("folder of inner tables", default=None)


def written(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` to a new folder that all executors share and read it back.

    Later steps then read finished files: a lost executor repeats only its own
    tasks, and nothing upstream is computed twice.
    """
    folder = _FOLDER.get()
    return stored(df, f"{folder}/{job}-{uuid.uuid4().hex}" if folder else work_dir(df.sparkSession, job))


def stored(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def inner_tables(spark: SparkSession, job: str) -> Iterator[None]:
    """Tables that :func:`written` makes inside the block are removed when it ends; what is built on them must be stored by then."""
    with scratch_dir(spark, job) as folder:
        token = _FOLDER.set(folder)
        try:
            yield
        finally:
            _FOLDER.reset(token)


def with_places(docs: DataFrame) -> DataFrame:
    """``docs`` with the ``file`` and ``place`` of each row, by which rows with the same values are told apart.

    Rows that don't come straight from stored files are stored first.
    """
    for rows in (docs, None):
        rows = written(docs, "documents") if rows is None else rows
        try:
            at = rows.metadataColumn("_metadata")
            return rows.select(F.struct("*").alias("doc"), at["file_path"].alias("file"), at["row_index"].alias("place"))
        except AnalysisException:
            continue
    raise ValueError("stored rows have no places")


def labelled_sample(rows: DataFrame, label: str, per_label: int) -> DataFrame:
    """About ``per_label`` rows of each value of ``label``, or all where there are fewer; NULL labels are left out.

    A row is in the sample if the hash of its ``doc_id`` is small enough, so
    the same table always gives the same sample. One row per label value
    reaches the driver.
    """
    rows = rows.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull())
    counts = rows.groupBy(label).count().collect()
    if not counts:
        return rows
    share = F.create_map(*[F.lit(x) for r in counts for x in (r[0], min(1.0, per_label / r[1]))])
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 40)) / float(1 << 40)
    return rows.where(place < F.element_at(share, F.col(label)))
