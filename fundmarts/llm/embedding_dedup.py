"""Near-duplicate embeddings by an epsilon grid order join.

Vectors of length one whose cosine is at least c are at most eps = sqrt(2 - 2c)
apart, along every direction. A grid of that width on the leading principal
dimensions puts the vectors in order, and runs of the order form blocks of
similar size. Only blocks whose bounding boxes come within eps are joined, by
halving both and dropping the halves that are too far apart. What remains is
compared exactly, in double precision.

Equal vectors are one member with a weight, so copies cost nothing. Vectors of
different lengths have no cosine, so each length is joined by itself.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .components import connected_components
from .texts import map_rows, written

GRID_DIMS = 3  # dimensions that order the vectors; the grid has at most about (2 / eps + 2) ** GRID_DIMS cells
BOX_DIMS = 16  # dimensions of the bounding boxes
BLOCK_BYTES = 1 << 23  # of the vectors in a block; larger blocks are sent to fewer others
LEAF_SIZE = 512


def _unit(values: list | None) -> np.ndarray | None:
    """The vector scaled to length one, or None if it can't be compared."""
    if values is None or None in values:
        return None
    x = np.array(values, np.float64)
    top = np.abs(x).max(initial=0.0)
    if not np.isfinite(top) or top == 0:
        return None
    x = x / top
    return x / np.sqrt(x @ x)


def principal_axes(members: DataFrame, dims: int) -> np.ndarray:
    """The leading principal axes of all vectors, from sums of products made in each task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((dims, dims))
        for batch in batches:
            x = _matrix(batch.column("unit"), dims)
            total += x.T @ x
        yield pa.RecordBatch.from_arrays([pa.array([total.ravel()], pa.list_(pa.float64()))], ["products"])

    sums = members.select("unit").mapInArrow(run, "products array<double>")
    sums = sums.select(F.posexplode("products").alias("place", "value")).groupBy("place").agg(F.sum("value").alias("value"))
    products = np.zeros(dims * dims)
    for row in sums.collect():  # one row for each pair of dimensions
        products[row["place"]] = row["value"]
    return np.linalg.eigh(products.reshape(dims, dims))[1][:, ::-1][:, :BOX_DIMS]


def _matrix(column: pa.Array, dims: int) -> np.ndarray:
    return np.asarray(column.flatten(), np.float64).reshape(-1, dims)


def _apart(p: np.ndarray, q: np.ndarray, eps: float) -> bool:
    """True if the bounding boxes of two sets of points are more than ``eps`` apart."""
    gap = np.maximum(0, np.maximum(p.min(axis=0) - q.max(axis=0), q.min(axis=0) - p.max(axis=0)))
    return float(gap @ gap) > eps * eps


class IntervalJoin:
    """Joins two intervals of the grid order; keeps weighted link counts and links that connect what is linked."""

    def __init__(self, x: np.ndarray, boxes: np.ndarray, ids: np.ndarray, weights: np.ndarray, cosine: float):
        self.x, self.boxes, self.ids, self.weights, self.cosine = x, boxes, ids, weights, cosine
        self.eps = np.sqrt(2 - 2 * cosine) + 1e-9
        self.counts = np.zeros(len(ids), np.int64)
        self.links: list[tuple[np.ndarray, np.ndarray]] = []

    def join(self, a: int, b: int, c: int, d: int) -> None:
        """Join places a..b with c..d, which are either the same or come later."""
        if a >= b or c >= d or _apart(self.boxes[a:b], self.boxes[c:d], self.eps):
            return
        if max(b - a, d - c) <= LEAF_SIZE:
            return self._compare(a, b, c, d)
        m, n = (a + b + 1) // 2, (c + d + 1) // 2
        self.join(a, m, c, n)
        self.join(a, m, n, d)
        self.join(m, b, n, d)
        if a != c:
            self.join(m, b, c, n)

    def _compare(self, a: int, b: int, c: int, d: int) -> None:
        near = self.x[a:b] @ self.x[c:d].T >= self.cosine
        if a == c:
            np.fill_diagonal(near, False)
        rows, columns = near.any(axis=1), near.any(axis=0)
        if not rows.any():
            return
        near = near[rows][:, columns]
        left, right = np.flatnonzero(rows) + a, np.flatnonzero(columns) + c
        self.counts[left] += near @ self.weights[right]
        if a != c:
            self.counts[right] += near.T @ self.weights[left]
        p, q, far = self.ids[left], self.ids[right], np.iinfo(np.int64).max
        while True:  # the smallest id spreads to all that are linked with it
            q = np.minimum(q, np.where(near, p[:, None], far).min(axis=0))
            after = np.minimum(p, np.where(near, q[None, :], far).min(axis=1))
            if (after == p).all():
                break
            p = after
        self.links += [(self.ids[left], p), (self.ids[right], q)]


def _blocks(members: DataFrame, eps: float, size: int) -> DataFrame:
    """``members`` with the number of their block: runs of cells in grid order of up to ``size`` vectors, large cells cut by hash."""
    cells = [F.floor(F.col("place")[i] / eps).cast("int") for i in range(GRID_DIMS)]
    members = members.withColumn("cell", F.array(*cells))
    runs, first, filled = [], 0, 0
    for row in members.groupBy("cell").count().orderBy("cell").collect():  # one row per grid cell
        if filled and filled + row["count"] > size:
            first, filled = first + 1, 0
        parts = -(-row["count"] // size)
        runs.append((row["cell"], first, parts))
        first, filled = (first, filled + row["count"]) if parts == 1 else (first + parts, 0)
    runs = members.sparkSession.createDataFrame(runs, "cell array<int>, first int, parts int")
    return members.join(F.broadcast(runs), "cell").withColumn("block", F.col("first") + F.pmod(F.xxhash64("id"), "parts").cast("int"))


def _block_pairs(members: DataFrame, eps: float, dims: int) -> DataFrame:
    """``a, b, block``: pairs of blocks whose boxes in ``dims`` dimensions come within ``eps``, once for each block of the pair."""
    edges = [f(F.col("place")[i]).alias(f"{n}{i}") for i in range(dims) for n, f in (("lo", F.min), ("hi", F.max))]
    boxes = written(members.groupBy("block").agg(*edges), "boxes")
    cell = lambda x: F.floor(x / eps).cast("int")
    left = boxes.select(F.struct("*").alias("p"), F.explode(F.sequence(cell(F.col("lo0")) - 1, cell(F.col("hi0")) + 1)).alias("cell"))
    right = boxes.select(F.struct("*").alias("q"), F.explode(F.sequence(cell(F.col("lo0")), cell(F.col("hi0")))).alias("cell"))
    gap = F.lit(0.0)
    for i in range(dims):
        side = F.greatest(F.lit(0.0), F.col(f"p.lo{i}") - F.col(f"q.hi{i}"), F.col(f"q.lo{i}") - F.col(f"p.hi{i}"))
        gap = gap + side * side
    pairs = left.join(right, "cell").where((F.col("p.block") <= F.col("q.block")) & (gap <= eps * eps))
    pairs = pairs.select(F.col("p.block").alias("a"), F.col("q.block").alias("b")).distinct()
    return pairs.withColumn("block", F.explode(F.array_distinct(F.array("a", "b"))))


def link_embeddings(vectors: DataFrame, cosine: float = 0.95) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for each row of ``vectors`` (vec_id, embedding).

    ``n_links`` counts the other rows with a cosine of at least ``cosine``;
    ``component_id`` is the smallest ``vec_id`` reachable over such links, and
    the row that has it is kept. Only vectors with equally many components
    link. Vectors that are NULL or zero, or hold NULL or non-finite components,
    link with nothing. A row without an id counts as a link of others and names
    no component; rows with the same id are separate rows. Other columns are
    not read.
    """
    vectors = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding")

    def prepared(columns):
        units = [_unit(v) for v in columns["embedding"]]
        digests = [None if u is None else hashlib.blake2b(np.round(u, 15).tobytes(), digest_size=16).hexdigest() for u in units]
        return {"vec_id": columns["vec_id"], "digest": digests, "unit": units}

    rows = written(map_rows(vectors, "vec_id long, digest string, unit array<double>", prepared), "vectors")
    named = rows.where("digest IS NOT NULL").groupBy("digest").agg(F.min("vec_id").alias("id"), F.count("*").alias("weight"), F.first("unit").alias("unit"))
    # A vector that only rows without an id have gets a negative number of its own for the join.
    members = written(named.withColumn("id", F.coalesce("id", -F.abs(F.xxhash64("digest")) - 1)), "members")
    sizes = members.groupBy(F.size("unit").alias("dims")).count().collect()  # one row for each length
    # A length with a single member has no pairs to compare.
    compared = [row["dims"] for row in sizes if row["count"] > 1]
    alone = members.where(~F.size("unit").isin(compared))
    by_digest = alone.select("digest", (F.col("weight") - 1).alias("n_links"), F.when(F.col("id") >= 0, F.col("id")).alias("component_id"))
    for dims in compared:
        by_digest = by_digest.unionByName(_linked_members(members.where(F.size("unit") == dims), dims, cosine))
    own = rows.select("vec_id", "digest").join(by_digest, "digest", "left")
    component = F.when(F.col("digest").isNull(), F.col("vec_id")).otherwise(F.col("component_id"))
    return own.select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
        F.coalesce(F.col("vec_id") == component, F.lit(True)).alias("kept"),
    )


def _linked_members(members: DataFrame, dims: int, cosine: float) -> DataFrame:
    """``digest, n_links, component_id`` for different vectors of ``dims`` components."""
    axes = principal_axes(members, dims)
    eps = float(np.sqrt(2 - 2 * cosine)) + 1e-9
    place = lambda c: {k: c[k] for k in ("id", "weight", "unit")} | {"place": list(np.array(c["unit"]) @ axes)}
    placed = _blocks(map_rows(members.select("id", "weight", "unit"), "id long, weight long, unit array<double>, place array<double>", place), eps, max(LEAF_SIZE, BLOCK_BYTES // (8 * dims)))
    placed = written(placed.select("id", "weight", "unit", "place", "block"), "blocks")

    def join_blocks(table: pa.Table) -> pa.Table:
        a, b = table["a"][0].as_py(), table["b"][0].as_py()
        block, places = np.asarray(table["block"]), _matrix(table["place"].combine_chunks(), axes.shape[1])
        order = np.lexsort([*np.floor(places / eps).T[::-1], block])
        x = _matrix(table["unit"].combine_chunks(), dims)[order]
        work = IntervalJoin(x, places[order], np.asarray(table["id"])[order], np.asarray(table["weight"])[order], cosine)
        n, half = len(order), int((block == a).sum())
        work.join(0, half, *((0, half) if a == b else (half, n)))
        linked = np.flatnonzero(work.counts)
        none = np.zeros(0, np.int64)
        nodes, roots = (np.concatenate([link[i] for link in work.links] or [none]) for i in (0, 1))
        return pa.table({
            "a": pa.array(np.concatenate([work.ids[linked], nodes]), pa.int64()),
            "b": pa.array(np.concatenate([work.ids[linked], roots]), pa.int64()),
            "n": pa.array(np.concatenate([work.counts[linked], np.zeros(len(nodes), np.int64)]), pa.int64()),
        })

    pairs = written(_block_pairs(placed, eps, axes.shape[1]), "block-pairs")
    found = placed.join(pairs, "block").groupBy("a", "b").applyInArrow(join_blocks, "a long, b long, n long")
    found = written(found, "links")
    counts = found.groupBy(F.col("a").alias("id")).agg(F.sum("n").alias("others"))
    components = connected_components(found.where("a != b").select("a", "b"))
    # Names of components are ids again: the smallest of a row that has one.
    joined = members.select("id", "digest", "weight").join(counts, "id", "left").join(components.withColumnRenamed("node", "id"), "id", "left")
    joined = written(joined.select("digest", "id", (F.col("weight") - 1 + F.coalesce("others", F.lit(0))).alias("n_links"), F.coalesce("component", "id").alias("component")), "members")
    names = joined.where("id >= 0").groupBy("component").agg(F.min("id").alias("component_id"))
    return written(joined.join(names, "component", "left").select("digest", "n_links", "component_id"), "members")
