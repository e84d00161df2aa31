"""Packing tokenized documents into training sequences of a fixed length.

Only the number of pieces of each length matters for packing, and there are no
more lengths than tokens in a sequence. So the plan is made from the histogram
of lengths alone: patterns of two or three lengths that fill a sequence exactly
are given repeat counts by non-negative least squares, the counts are rounded
down with a reserve, and what is left is packed best fit first. The plan is as small for a
billion documents as for a thousand; each piece then finds its place from its
rank among the pieces of its length.
"""

from __future__ import annotations

import base64
import zlib
from bisect import bisect_right
from collections import Counter
from functools import lru_cache

import numpy as np
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .texts import map_tasks, written

#: How a text is split before its parts are encoded.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = "<|endoftext|>"
RESERVE = 0.1  # share of the fitted patterns whose pieces are packed with the rest


@lru_cache(maxsize=2)
def byte_encoding(ranks_file: str):
    """The byte-level encoding of a rank file, one per Python worker. The name of the end mark stands for its id."""
    import tiktoken

    with open(ranks_file, "rb") as f:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}
    return tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={END_OF_TEXT: len(ranks)})


def token_pieces(docs: DataFrame, ranks_file: str, length: int, closing_id: int, keep_ids: bool = False) -> DataFrame:
    """The token ids of each document, closed by ``closing_id`` and cut where they exceed ``length``.

    Cuts are made from the end, so only a first piece is shorter. ``task`` and
    ``nth`` number the pieces of each length within a task.
    """

    def start():
        encoding, task, seen = byte_encoding(ranks_file), TaskContext.get().partitionId(), Counter()

        def rows_of(columns):
            out = {name: [] for name in ("doc_id", "piece", "start", "length", "ids_crc32", "task", "nth", "ids")}
            for doc_id, text in zip(columns["doc_id"], columns["text"]):
                ids = np.append(encoding.encode_to_numpy(text or "", allowed_special="all"), closing_id).astype("<u4")
                cuts = [0, *range(len(ids) % length or length, len(ids) + 1, length)]
                for piece, (a, b) in enumerate(zip(cuts, cuts[1:])):
                    data = ids[a:b].tobytes()
                    row = (doc_id, piece, a, b - a, zlib.crc32(data), task, seen[b - a], data if keep_ids else None)
                    for name, value in zip(out, row):
                        out[name].append(value)
                    seen[b - a] += 1
            return out

        return rows_of

    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, piece int, start long, length long, ids_crc32 long, task int, nth long, ids binary"
    return map_tasks(docs.select("doc_id", "text"), schema, start)


Pattern = tuple[tuple[int, ...], int]  # lengths side by side, and how many sequences hold them


def fitted_patterns(counts: np.ndarray, rounds: int = 400) -> list[Pattern]:
    """Exactly filling patterns of two or three lengths, with repeats fitted to ``counts`` (by length).

    A share of the fitted repeats is left out. The lengths that no pattern
    could use fill sequences better in company of those pieces.
    """
    full = len(counts) - 1
    shapes = {(a, full - a) for a in range(full // 2, full)}
    # Where pieces over half a sequence need as many sequences as all pieces fill, each short piece has to go with one of them.
    in_threes = counts[full // 2 + 1 :].sum() < 0.98 * (counts @ np.arange(full + 1)) / full
    for a in range(1, full - 1) if in_threes else ():
        for share in (0.5, 0.6, 0.75):
            b = min(full - a - 1, round((full - a) * share))
            shapes.add(tuple(sorted((a, b, full - a - b), reverse=True)))
    shapes = sorted(s for s in shapes if all(counts[n] > 0 for n in s))
    if not shapes:
        return []
    rows = np.array([i for i, s in enumerate(shapes) for _ in s])
    lengths = np.array([n for s in shapes for n in s])
    target = np.bincount(rows, counts[lengths], len(shapes))
    repeats = target / 3
    for _ in range(rounds):  # multiplicative steps keep the repeats positive and lower the squared error
        made = np.bincount(lengths, repeats[rows], full + 1)
        repeats *= target / np.maximum(np.bincount(rows, made[lengths], len(shapes)), 1e-12)
    left, plan = counts.copy(), []
    for i in np.argsort(-repeats, kind="stable"):
        times = int(min([repeats[i] * (1 - RESERVE), *(left[n] // k for n, k in Counter(shapes[i]).items())]))
        if times:
            np.subtract.at(left, list(shapes[i]), times)
            plan.append((shapes[i], times))
    return plan


def best_fit(counts: np.ndarray) -> list[Pattern]:
    """Pack ``counts`` pieces of each length: the longest first, then whatever fits the gap best."""
    full, left, plan = len(counts) - 1, counts.copy(), []
    lengths = np.flatnonzero(left).tolist()
    while lengths:
        shape, gap, used = [], full, Counter()
        end = len(lengths)
        while gap and (end := bisect_right(lengths, gap, 0, end)):
            n = lengths[end - 1]
            if used[n] < left[n]:
                shape.append(n)
                used[n] += 1
                gap -= n
            else:
                end -= 1
        times = int(min(left[n] // k for n, k in used.items()))
        for n, k in used.items():
            left[n] -= times * k
        plan.append((tuple(shape), times))
        lengths = [n for n in lengths if left[n]]
    return plan


def packing_plan(counts: np.ndarray) -> list[Pattern]:
    """Patterns that hold exactly ``counts`` pieces of each length (place 0 is unused)."""
    plan, left = fitted_patterns(counts), counts.copy()
    for shape, times in plan:
        np.subtract.at(left, list(shape), times)
    return plan + best_fit(left)


def pack_documents(docs: DataFrame, ranks_file: str, length: int = 1024, closing_id: int = 2, keep_ids: bool = False) -> DataFrame:
    """Places for all pieces of ``docs`` (doc_id, text) in as few sequences as the plan can fill.

    Returns ``doc_id, piece, start, length, ids_crc32, sequence_id, offset``,
    and with ``keep_ids`` the ids as little-endian 32-bit numbers. NULL and
    empty texts are a closing id alone. Rows with a repeated or NULL ``doc_id``
    are packed each for itself. Other columns are not read. The rank file must
    have the same path on every machine.
    """
    pieces = written(token_pieces(docs, ranks_file, length, closing_id, keep_ids), "token-pieces")
    by_task = written(pieces.groupBy("task", "length").agg(F.count("*").alias("n")), "piece-lengths")
    counts = np.zeros(length + 1, np.int64)
    for row in by_task.groupBy("length").agg(F.sum("n").alias("n")).collect():  # one row per length
        counts[row["length"]] = row["n"]

    # For each length, the ranks that each place in a pattern takes, in order.
    places, sequence, taken = [], 0, Counter()
    for shape, times in packing_plan(counts):
        offset = 0
        for n in shape:
            places.append((n, taken[n], sequence, offset))
            taken[n] += times
            offset += n
        sequence += times
    places = np.array(sorted(places), np.int64).reshape(-1, 4)
    first_places = (places[:, 0] << 48) + places[:, 1]

    def start():
        def rows_of(columns):
            n, rank = np.array(columns["length"], np.int64), np.array(columns["rank"], np.int64)
            at = places[np.searchsorted(first_places, (n << 48) + rank, side="right") - 1]
            return columns | {"sequence_id": at[:, 2] + rank - at[:, 1], "offset": at[:, 3]}

        return rows_of

    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    before = by_task.select("task", "length", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    columns = ["doc_id", "piece", "start", "length", "ids_crc32", *["ids"] * keep_ids]
    ranked = pieces.join(written(before, "piece-ranks"), ["task", "length"]).select(*columns, (F.col("before") + F.col("nth")).alias("rank"))
    kinds = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in ranked.schema if f.name != "rank")
    return map_tasks(ranked, f"{kinds}, sequence_id long, offset long", start)
