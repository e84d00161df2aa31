"""Near-duplicate texts by SimHash fingerprints.

A fingerprint has 64 bits, each the majority vote of the hashes of a text's word
shingles, so similar texts differ in few bits. Fingerprints that differ in at
most d bits must agree on all but d of any blocks they are cut into. Those
agreeing blocks are the join keys; only fingerprints that share a key are
compared bit by bit.

Equal fingerprints are one member from the start, however many texts have them.
Members of a key are compared inside tasks, which return a link from each to
one other at most, so dense groups make no more links than they have members.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .components import connected_components
from .texts import map_rows, with_places, written

HASHED_AT_ONCE = 1 << 16
GROUP_SIZE = 1024  # members of one key that are compared in one piece of work, against as many others


def fingerprint(text: str | None, shingle: int = 3, seed: int = 42) -> int:
    """Fingerprint of a text, A-Z in lower case, from XXH64 hashes of its word shingles.

    Fewer words than a shingle count as one shingle; without words it is 0.
    """
    words = (text or "").encode().lower().split()  # bytes: only A-Z change, only ASCII space separates
    if not words:
        return 0
    n = max(1, len(words) - shingle + 1)
    joined = b" ".join(words)
    starts = np.cumsum([0] + [len(w) + 1 for w in words]).tolist()
    last = min(shingle, len(words))
    ones = np.zeros(64, np.int64)
    for first in range(0, n, HASHED_AT_ONCE):
        hashes = np.array(
            [xxhash.xxh64_intdigest(joined[starts[i] : starts[i + last] - 1], seed) for i in range(first, min(n, first + HASHED_AT_ONCE))],
            np.uint64,
        )
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > n, bitorder="little").view(np.uint64)[0])


def block_masks(max_bits: int, blocks: int) -> list[int]:
    """Bit masks of all choices of ``blocks - max_bits`` blocks."""
    edges = [round(64 * i / blocks) for i in range(blocks + 1)]
    masks = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]
    return [sum(chosen) for chosen in combinations(masks, blocks - max_bits)]


def _signed(x: int) -> int:
    return x - (1 << 64) if x >> 63 else x


def _forest(fingerprints: np.ndarray, ids: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect whatever is connected by close pairs: each member with the smallest id it reaches."""
    near = np.bitwise_count(fingerprints[:, None] ^ fingerprints[None, :]) <= max_bits
    root, before = ids, None
    while before is None or (root != before).any():
        before = root
        root = np.where(near, root[None, :], np.iinfo(np.int64).max).min(axis=1)
    linked = root != ids
    return ids[linked], root[linked]


def close_fingerprints(members: DataFrame, max_bits: int = 3, blocks: int = 6) -> DataFrame:
    """Links ``a, b`` between ids that connect all fingerprints at most ``max_bits`` apart.

    ``members`` has one row per different ``fp`` (long) with its ``id`` (long).
    More blocks make longer keys, which suit larger tables: with the default,
    keys have about 32 bits.
    """
    keys = [F.struct(F.lit(n).alias("choice"), F.col("fp").bitwiseAND(F.lit(_signed(m)).cast("long")).alias("bits")) for n, m in enumerate(block_masks(max_bits, blocks))]
    keyed = members.select(F.explode(F.array(*keys)).alias("key"), "fp", "id").select("key.*", "fp", "id")
    shared = keyed.groupBy("choice", "bits").count().where("count > 1")
    # Large keys are cut into parts, and each pair of parts is one piece of work.
    parts = F.ceil(F.col("count") / GROUP_SIZE).cast("int")
    own = F.pmod(F.xxhash64("fp"), F.col("parts")).cast("int")
    work = (
        keyed.join(written(shared, "shared-blocks"), ["choice", "bits"])
        .withColumn("parts", parts).withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        .groupBy("choice", "bits", F.least("own", "other").alias("p"), F.greatest("own", "other").alias("q"))
        .agg(F.collect_list("fp").alias("fps"), F.collect_list("id").alias("ids"))
    )

    def rows_of(columns):
        found = [_forest(np.array(f, np.int64).view(np.uint64), np.array(i, np.int64), max_bits) for f, i in zip(columns["fps"], columns["ids"])]
        return {"a": np.concatenate([a for a, _ in found]), "b": np.concatenate([b for _, b in found])}

    return map_rows(work.select("fps", "ids"), "a long, b long", rows_of)


def simhash_components(docs: DataFrame, shingle: int = 3, max_bits: int = 3) -> DataFrame:
    """``doc_id, fp, component_id`` for each row of ``docs`` (doc_id, text).

    ``component_id`` is the smallest ``doc_id`` that a row reaches over links
    between fingerprints at most ``max_bits`` apart, its own included. NULL and
    wordless texts have fingerprint 0 and link like others. A NULL ``doc_id``
    names nothing: its row still gets the component of its fingerprint, which
    is NULL if no row with an id is in it. Other columns are not read.
    """

    def rows_of(columns):
        fps = np.array([fingerprint(t, shingle) for t in columns["text"]], np.uint64)
        return {"doc_id": columns["doc_id"], "fp": fps.view(np.int64)}

    own = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    fps = written(map_rows(own, "doc_id long, fp long", rows_of), "fingerprints")
    members = written(fps.groupBy("fp").agg(F.min("doc_id").alias("id")), "members")
    components = connected_components(close_fingerprints(members.where("id IS NOT NULL"), max_bits))
    named = members.join(components, members["id"] == components["node"], "left")
    # Written, so that Spark can split the rows of a fingerprint that very many texts share.
    named = written(named.select("fp", F.coalesce("component", "id").alias("component_id")), "components")
    return fps.join(named, "fp").select("doc_id", "fp", "component_id")


def first_copies(docs: DataFrame, shingle: int = 3, max_bits: int = 3) -> DataFrame:
    """One row of each group of near copies in ``docs`` (doc_id, text, ...): that with the smallest id, or any if none has one.

    Rows are grouped as by :func:`simhash_components` and judged one by one, so
    ids may be missing or repeated. Which rows stay is a bit for each row of a
    file. These few bytes meet the documents, whose texts then need no shuffle
    unless even the bits are too many to broadcast.
    """
    rows = with_places(docs)

    def rows_of(columns):
        fps = np.array([fingerprint(t, shingle) for t in columns["text"]], np.uint64)
        return {n: columns[n] for n in ("file", "place", "doc_id")} | {"fp": fps.view(np.int64)}

    own = rows.select("file", "place", F.col("doc.doc_id").cast("long").alias("doc_id"), "doc.text")
    fps = written(map_rows(own, "file string, place long, doc_id long, fp long", rows_of), "fingerprints")
    links = close_fingerprints(fps.select("fp").distinct().withColumn("id", F.col("fp")), max_bits)
    named = fps.join(connected_components(links), F.col("fp") == F.col("node"), "left").withColumn("component", F.coalesce("component", "fp"))
    first = named.groupBy("component").agg(F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "file", "place")).alias("first"))
    bits = first.select("first.file", (F.col("first.place") + 1).alias("n")).groupBy("file", F.bitmap_bucket_number("n").alias("part"))
    bits = written(bits.agg(F.bitmap_construct_agg(F.bitmap_bit_position("n")).alias("bits")), "first-copies")

    part, bit = F.bitmap_bucket_number(F.col("place") + 1), F.bitmap_bit_position(F.col("place") + 1)
    kept = rows.withColumns({"part": part, "bit": bit}).join(bits, ["file", "part"])
    stays = "shiftright(CAST(conv(hex(substring(bits, CAST(bit div 8 + 1 AS int), 1)), 16, 10) AS int), CAST(bit % 8 AS int)) % 2 = 1"
    return kept.where(stays).select("doc.*")


def fingerprint_text(fp: str = "fp"):
    """The fingerprint as 16 hexadecimal digits."""
    return F.lower(F.lpad(F.hex(fp), 16, "0"))
