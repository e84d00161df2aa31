"""Ranked search for the documents that share the rarest terms with given items.

The index is divided by term and the queries travel. Terms have a few owners,
from those of the rarest terms to those of the most frequent ones. A bundle of
items visits one owner after the other and carries, for each block of documents,
the scores gathered so far. An owner adds what its own terms are worth, as whole
numbers, so the sums don't depend on the order. Since rare terms come first, few
documents have a score while bundles travel; the last owner picks the best.

A bundle meets an owner in tasks that each hold one block of documents, so a term
that nearly all documents hold is spread over all blocks.
"""

from __future__ import annotations

import math
import zlib
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .texts import SLICE_ROWS, map_rows, written

#: Maps A-Z to lower case and all other ASCII but letters and digits to spaces.
TERM_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()
BLOCK_DOCS = 4096  # documents scored in one piece of work
BUNDLE_ITEMS = 256  # about as many items are scored in one piece of work
OWNERS = 3
SLOTS = 1 << 20  # terms whose slot no item's term has are left out of the index early
NO_ID = np.iinfo(np.int64).max


def terms_of(text: str | None) -> list[bytes]:
    """Runs of letters, digits and non-ASCII characters, A-Z in lower case."""
    return (text or "").encode().translate(TERM_BYTES).split()


def index_blocks(docs: DataFrame, slots: bytes) -> DataFrame:
    """Postings of ``docs`` (doc_id, text) by block: ``block, term, places, counts``.

    ``places`` are the documents of a block that hold the term, numbered from 0,
    and ``counts`` how often they do. A row without a term lists all documents of
    a block: their ids as ``places``, their numbers of terms as ``counts``.
    """
    schema = "block long, term string, places array<long>, counts array<long>"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 32
        held: dict[bytes | None, tuple[list, list]] = defaultdict(lambda: ([], []))

        def finished() -> pa.RecordBatch:
            terms = [None if t is None else t.decode() for t in held]
            lists = [pa.array([v[n] for v in held.values()], pa.list_(pa.int64())) for n in (0, 1)]
            columns = [pa.array([block] * len(held), pa.int64()), pa.array(terms, pa.string()), *lists]
            held.clear()
            return pa.RecordBatch.from_arrays(columns, names=["block", "term", "places", "counts"])

        for batch in batches:
            for first in range(0, batch.num_rows, SLICE_ROWS):
                rows = batch.slice(first, SLICE_ROWS).to_pydict()
                for doc_id, text in zip(rows["doc_id"], rows["text"]):
                    terms = terms_of(text)
                    ids, sizes = held[None]
                    for term, count in Counter(terms).items():
                        if slots[zlib.crc32(term) % SLOTS]:
                            places, counts = held[term]
                            places.append(len(ids))
                            counts.append(count)
                    ids.append(doc_id)
                    sizes.append(len(terms))
                    if len(ids) == BLOCK_DOCS:
                        yield finished()
                        block += 1
        if held:
            yield finished()

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, schema)


CARRIED = "bundle long, block long, ids array<long>, norms array<long>, items array<long>, places array<int>, scores array<long>"


def _values(column: pa.ChunkedArray) -> np.ndarray:
    """All numbers of a column of lists, as one array."""
    return pc.list_flatten(column).to_numpy()


def _visit(carried: pa.Table, postings: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """The items of a bundle and their scores by document, after adding what ``postings`` are worth."""
    norms, before = _values(carried["norms"]), _values(carried["items"])
    items = np.unique(np.concatenate([before, _values(postings["items"])]))
    scores = np.zeros((len(items), len(norms)), np.int64)
    scores[np.searchsorted(items, before), _values(carried["places"])] = _values(carried["scores"])
    for weight, own, places, counts in zip(*(postings[n] for n in ("weight", "items", "places", "counts"))):
        places, counts = places.values.to_numpy(), counts.values.to_numpy()
        worth = weight.as_py() * (1_000_000_000 * counts // (1000 * counts + 20 * norms[places]))
        scores[np.searchsorted(items, own.values.to_numpy())[:, None], places] += worth
    return items, scores


def _carry_on(carried: pa.Table, postings: pa.Table) -> pa.Table:
    """A bundle as it leaves an owner."""
    items, scores = _visit(carried, postings)
    item, place = np.nonzero(scores)
    found = {"items": items[item], "places": place.astype(np.int32), "scores": scores[item, place]}
    return pa.table(
        [*(carried[n] for n in ("bundle", "block", "ids", "norms")), *(pa.array([v]) for v in found.values())],
        names=["bundle", "block", "ids", "norms", *found],
    )


def _pick(carried: pa.Table, postings: pa.Table, k: int) -> pa.Table:
    """The best ``k`` documents of a block for each item of a bundle, after its last owner."""
    items, scores = _visit(carried, postings)
    ids = pc.list_flatten(carried["ids"])
    order = pc.fill_null(ids, NO_ID).to_numpy()
    rows = []
    for n, own in enumerate(scores):
        places = np.flatnonzero(own)
        if len(places) > k:  # what is below the k-th score can't be chosen
            places = places[own[places] >= np.partition(own[places], -k)[-k]]
        rows.append((n, places[np.lexsort((order[places], -own[places]))][:k]))
    item = np.repeat([n for n, _ in rows], [len(p) for _, p in rows]).astype(np.int64)
    place = np.concatenate([np.zeros(0, np.int64), *(p for _, p in rows)])
    return pa.table([pa.array(items[item]), ids.take(pa.array(place)), pa.array(scores[item, place])], names=["item_id", "doc_id", "score"])


def search(docs: DataFrame, items: DataFrame, k: int = 50) -> DataFrame:
    """``item_id, rank, doc_id, score``: the ``k`` best of ``docs`` (doc_id, text) for each of ``items`` (item_id, text).

    A shared term counts for more if fewer documents hold it, if this one holds
    it often and if this one is short. Documents that share no term with an item
    are not returned, so an item may have fewer than ``k``. Equal scores go by
    ascending ``doc_id``. NULL and empty texts have no terms. Repeated documents
    are ranked each for itself, one without an id after its equals; several items
    of one id are one item with the terms of all, and an item without an id is
    left out. Other columns are not read.
    """
    spark = docs.sparkSession

    def rows_of(columns):
        return {"item_id": columns["item_id"], "terms": [sorted({t.decode() for t in terms_of(text)}) for text in columns["text"]]}

    own = items.select(F.col("item_id").cast("long").alias("item_id"), "text").where("item_id IS NOT NULL")
    asked = map_rows(own, "item_id long, terms array<string>", rows_of)
    asked = written(asked.select("item_id", F.explode("terms").alias("term")).distinct(), "item-terms")
    slots = bytearray(SLOTS)
    for row in asked.select((F.crc32("term") % SLOTS).alias("slot")).distinct().toLocalIterator():  # SLOTS rows at most
        slots[row["slot"]] = 1
    index = written(index_blocks(docs, bytes(slots)), "postings")

    blocks, postings = index.where("term IS NULL"), index.where("term IS NOT NULL")
    n_docs, n_terms = blocks.agg(
        F.sum(F.size(F.filter("counts", lambda n: n > 0))), F.sum(F.aggregate("counts", F.lit(0).cast("long"), lambda a, n: a + n))
    ).first()
    if not n_terms:
        return spark.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    rarest = 1000 * math.log((2 * n_docs + 2) / 3)
    weight = F.floor(1000 * F.log((2.0 * n_docs + 2) / (2 * F.col("holding") + 1)))
    owner = F.floor(OWNERS * (1 - F.col("weight") / rarest)).cast("int")
    weights = postings.groupBy("term").agg(F.sum(F.size("places")).alias("holding")).withColumn("weight", weight)

    bundles = asked.select("item_id").distinct().count() // BUNDLE_ITEMS + 1
    bundle = F.pmod(F.xxhash64("item_id"), F.lit(bundles)).alias("bundle")
    wanted = asked.groupBy(bundle, "term").agg(F.array_sort(F.collect_list("item_id")).alias("items"))  # a bundle's items at most
    wanted = wanted.join(weights, "term").withColumn("owner", F.greatest(F.lit(0), F.least(F.lit(OWNERS - 1), owner)))
    wanted = written(wanted, "term-owners")

    carried = blocks.select(
        F.expr(f"explode(sequence(0L, {bundles - 1}L)) AS bundle"),
        F.col("block").alias("block"),  # a column of its own, as blocks and postings are read from one table
        F.col("places").alias("ids"),
        F.expr(f"transform(counts, n -> 50 + (50 * n * {n_docs}) div {n_terms})").alias("norms"),
        *(F.expr(f"CAST(array() AS array<{kind}>)").alias(name) for name, kind in (("items", "long"), ("places", "int"), ("scores", "long"))),
    )
    for n in range(OWNERS):
        held = postings.join(wanted.where(F.col("owner") == n), "term").select("bundle", "block", "weight", "items", "places", "counts")
        visit = carried.groupBy("bundle", "block").cogroup(held.groupBy("bundle", "block"))
        if n < OWNERS - 1:
            carried = visit.applyInArrow(_carry_on, CARRIED)
    best = visit.applyInArrow(lambda carried, postings: _pick(carried, postings, k), "item_id long, doc_id long, score long")
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")
