"""Joins of totals with the attributes of their owners.

Summing before a join keeps the rows of one owner spread over many tasks. An
owner listed several times then has to count as often as it would have in a
join of the single rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def with_copies(owners: DataFrame, *columns: str) -> DataFrame:
    """The distinct ``columns`` of ``owners``, with the number of rows that have them as ``copies``."""
    return owners.groupBy(*columns).agg(F.count(F.lit(1)).alias("copies"))


def times_copies(joined: DataFrame, *sums: str) -> DataFrame:
    """``joined`` with its ``sums`` multiplied by ``copies``, in their own types, and without that column."""
    totals = {c: (F.col(c) * F.col("copies")).cast(joined.schema[c].dataType) for c in sums}
    return joined.withColumns(totals).drop("copies")


def numbered(owners: DataFrame, key: str) -> DataFrame:
    """``owners`` with ``_<key>_copy``, which tells apart the rows that share a ``key``.

    A join with only these two columns finds the right rows, and as often as a
    join with all of them. The attributes can then follow after the last
    shuffle of a large table, in a second join.
    """
    by_attributes = Window.partitionBy(key).orderBy(*[c for c in owners.columns if c != key])
    return owners.withColumn(f"_{key}_copy", F.row_number().over(by_attributes))
