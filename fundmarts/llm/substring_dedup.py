"""Removal of long word sequences that an earlier document already has.

Sequences are searched level by level, each level twice as long as the one
before. Only sequences that repeat at one length are extended to the next, so
the work shrinks to the repeated passages quickly. At the first level not even
all sequences are needed: from each window of the second length, the part with
the smallest hash stands for it. Equal windows pick equal parts, so none is lost.

Copies of whole texts are settled before, by their digests. Sequences are
compared as 64-bit hashes of whole windows.
"""

from __future__ import annotations

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .texts import map_rows, python_column, written

SHORTEST = 25  # words; shorter sequences repeat too often by chance to narrow the search
_STEP = 0x9E3779B97F4A7C15  # multiplier of the rolling hash, odd
_WORD = 1 << 64


def word_hashes(text: str | None) -> np.ndarray:
    """A 64-bit hash for each word; only ASCII space separates words."""
    return np.array([xxhash.xxh3_64_intdigest(w) for w in (text or "").encode().split()], np.uint64)


def window_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """Hashes of all windows of ``length`` words, by doubling: two neighbours make one of twice the length."""
    n = len(words) - length + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    done, hashes = 1, words
    while done < length:
        more = min(done, length - done)  # the second part may overlap the first
        factor = np.uint64(pow(_STEP, done + more, _WORD) | 1)
        hashes = hashes[: len(hashes) - more] * factor + (hashes[more:] ^ (hashes[more:] >> np.uint64(29)))
        done += more
    hashes = (hashes ^ (hashes >> np.uint64(31))) * np.uint64(_STEP)
    return hashes ^ (hashes >> np.uint64(32))


def window_lengths(window: int) -> list[int]:
    """The lengths searched: ``window`` and its halves, shortest first."""
    lengths = [window]
    while lengths[0] >= 2 * SHORTEST:
        lengths.insert(0, (lengths[0] + 1) // 2)
    return lengths


def _smallest_parts(parts: np.ndarray, per_window: int) -> np.ndarray:
    """For each window, the place of its part with the smallest hash; the first of equal ones."""
    view = np.lib.stride_tricks.sliding_window_view(parts, per_window)
    return view.argmin(axis=1) + np.arange(len(view))


def candidates(text: str | None, lengths: list[int], level: int, repeated: np.ndarray | None) -> np.ndarray:
    """Different hashes of the windows at ``level`` that may repeat, given what repeated a level below."""
    words = word_hashes(text)
    if len(words) < lengths[-1]:
        return np.zeros(0, np.uint64)
    hashes = window_hashes(words, lengths[level])
    if level == 0:
        if len(lengths) > 1:
            hashes = hashes[_smallest_parts(hashes, lengths[1] - lengths[0] + 1)]
        return np.unique(hashes)
    parts = window_hashes(words, lengths[level - 1])
    known = np.isin(parts, repeated)
    shift = lengths[level] - lengths[level - 1]
    if level == 1:
        return np.unique(hashes[known[_smallest_parts(parts, shift + 1)]])
    return np.unique(hashes[known[: len(hashes)] & known[shift:]])


def repeated_windows(docs: DataFrame, window: int = 50) -> DataFrame:
    """What to remove from ``docs`` (doc_id, text): ``doc_id, digest, repeated, copy``.

    There is a row for each different pair of id and text that repeats
    something: either ``copy`` is true, since an earlier document has the whole
    text, or ``repeated`` lists the hashes of its windows that earlier ones have.
    """
    lengths = window_lengths(window)
    found = "doc_id long, digest string, hashes array<long>"

    def rows_at(level: int):
        def rows_of(columns):
            known = columns.get("repeated") or [None] * len(columns["text"])
            hashes = [
                candidates(t, lengths, level, None if k is None else np.array(k, np.int64).view(np.uint64))
                for t, k in zip(columns["text"], known)
            ]
            return {"doc_id": columns["doc_id"], "digest": columns["digest"], "hashes": [h.view(np.int64) for h in hashes]}

        return rows_of

    texts = docs.select(_id(), _digest(), "text").where("doc_id IS NOT NULL AND text IS NOT NULL")
    known = written(map_rows(texts, found, rows_at(0)), "windows")
    # The first document of each text speaks for its copies, which go as a whole.
    firsts = written(known.groupBy("digest").agg(F.min("doc_id").alias("first_id")), "first-copies")
    known = written(known.join(firsts, "digest"), "windows")
    copies = known.where("doc_id > first_id").select("doc_id", "digest").distinct()
    level = known.where("doc_id = first_id").select("doc_id", "digest", "hashes").dropDuplicates(["doc_id", "digest"])

    for n in range(1, len(lengths)):
        level = written(map_rows(texts.join(_repeated(level, "true"), ["doc_id", "digest"]), found, rows_at(n)), "windows")
    repeated = _repeated(level, "doc_id > first_id").withColumn("copy", F.lit(False))
    return repeated.unionByName(copies.withColumn("copy", F.lit(True)), allowMissingColumns=True)


def _id() -> Column:
    return F.col("doc_id").cast("long").alias("doc_id")


def _digest() -> Column:
    return F.md5(F.col("text").cast("binary")).alias("digest")


def _repeated(level: DataFrame, condition: str) -> DataFrame:
    """For each document, those of its hashes that several documents have and that meet ``condition``."""
    pairs = level.select("doc_id", "digest", F.explode("hashes").alias("hash"))
    shared = pairs.groupBy("hash").agg(F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id")).where("first_id < last_id")
    # Written, so that Spark can split the rows of a hash that very many documents have.
    pairs = pairs.join(written(shared, "shared-windows"), "hash").where(condition)
    return written(pairs.groupBy("doc_id", "digest").agg(F.collect_list("hash").alias("repeated")), "repeated-windows")


def without_repeats(text: str | None, window: int, repeated: list[int] | None, copy: bool | None) -> dict:
    """The words that no repeated window covers, and how many there were and go."""
    words = (text or "").encode().split()
    covered = np.zeros(len(words), bool)
    if len(words) >= window and copy:
        covered[:] = True
    elif len(words) >= window and repeated:
        hashes = window_hashes(word_hashes(text), window)
        starts = np.isin(hashes, np.array(repeated, np.int64).view(np.uint64))
        edges = np.zeros(len(words) + 1, np.int64)
        edges[:-window] += starts
        edges[window:] -= starts
        covered = np.cumsum(edges)[:-1] > 0
    kept = [w for w, gone in zip(words, covered.tolist()) if not gone] if covered.any() else words
    return {"n_words": len(words), "n_removed": len(words) - len(kept), "kept_text": b" ".join(kept).decode()}


def remove_repeats(docs: DataFrame, window: int = 50) -> DataFrame:
    """Each row of ``docs`` (doc_id, text, ...) as ``doc``, with ``n_words, n_removed, kept_text``.

    A word goes if a window of ``window`` words around it also starts in a
    document with a smaller id. All windows are judged on the texts as given.
    ``kept_text`` has the other words, joined by one space; a NULL text has
    none. Rows without an id lose nothing and take nothing from others; rows
    with the same id don't either from each other.
    """
    gone = repeated_windows(docs, window).select(F.struct("doc_id", "digest").alias("key"), "repeated", "copy")
    cut = python_column(
        "n_words long, n_removed long, kept_text string",
        lambda texts, repeated, copy: [without_repeats(t, window, r, c) for t, r, c in zip(texts, repeated, copy)],
    )
    rows = docs.select(F.struct("*").alias("doc"), F.struct(_id(), _digest()).alias("own"))
    rows = rows.join(gone, (F.col("own.doc_id") == F.col("key.doc_id")) & (F.col("own.digest") == F.col("key.digest")), "left")
    return rows.select("doc", cut("doc.text", "repeated", "copy").alias("cut")).select("doc", "cut.*")
