"""Passages that repeat one sequence of words over and over.

A run is a stretch of words in which words one period apart are the same, and
that can't be made longer. Runs are read off the last places where the endings of
a text have occurred. All of them are states of the text's suffix automaton, and
the endings of one prefix are a path in its link tree. Words are appended one by
one; each time the path is recoloured with the new place, as the access step of a
link-cut tree does. The segments of one colour that it replaces tell where, how long ago
and how much of the ending was there before: if more than the distance between both
places, the text repeats itself with that distance as its period.

Only stretches in which every word is frequent enough to be in a run are searched.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .texts import python_column

Run = tuple[int, int, int]  # first word, number of words, period


def frequent_stretches(words: np.ndarray, times: int, shortest: int) -> Iterator[tuple[int, np.ndarray]]:
    """Stretches of at least ``shortest`` words that each occur ``times`` times in it, with their first place.

    A run of so many periods holds each of its words as often, so none crosses a rarer word.
    """
    open_ = [(0, words)]
    while open_:
        start, part = open_.pop()
        _, number, count = np.unique(part, return_inverse=True, return_counts=True)
        rare = np.flatnonzero(count[number] < times)
        if not len(rare):
            yield start, number
            continue
        edges = np.concatenate([[-1], rare, [len(part)]])
        for n in np.flatnonzero(np.diff(edges) > shortest).tolist():
            open_.append((start + int(edges[n]) + 1, part[edges[n] + 1 : edges[n + 1]]))


def suffix_automaton(words: list[int]) -> tuple[list[int], list[int], list[int]]:
    """The longest ending and the link of each state, and the state of each prefix; state 0 is the empty one."""
    longest, link, following = [0], [-1], [{}]
    prefixes, last = [], 0
    for word in words:
        new, at = len(longest), last
        longest.append(longest[last] + 1)
        link.append(0)
        following.append({})
        while at >= 0 and word not in following[at]:
            following[at][word] = new
            at = link[at]
        if at >= 0:
            known = following[at][word]
            if longest[known] > longest[at] + 1:  # only some of its endings also end here: they get a state of their own
                own = len(longest)
                longest.append(longest[at] + 1)
                link.append(link[known])
                following.append(following[known].copy())
                link[known] = own
                while at >= 0 and following[at].get(word) == known:
                    following[at][word] = own
                    at = link[at]
                known = own
            link[new] = known
        prefixes.append(new)
        last = new
    return longest, link, prefixes


def _path_heads(longest: list[int], link: list[int]) -> list[int]:
    """The first state of each state's path, when every state is joined with its largest child."""
    weight, heavy = [1] * len(link), [0] * len(link)
    order = np.argsort(longest, kind="stable")[1:].tolist()
    for state in reversed(order):
        parent = link[state]
        weight[parent] += weight[state]
        if weight[state] > weight[heavy[parent]] or not heavy[parent]:
            heavy[parent] = state
    heads = list(range(len(link)))
    for state in order:
        parent = link[state]
        if parent and heavy[parent] == state:
            heads[state] = heads[parent]
    return heads


def runs_of(words: list[int], times: int = 4, shortest: int = 6) -> list[Run]:
    """All runs of at least ``times`` periods and ``shortest`` words, by start and period."""
    longest, link, prefixes = suffix_automaton(words)
    heads = _path_heads(longest, link)
    # The colours of each path from its head down: the last state of a segment, by its length, and its place.
    colours: list[list[tuple[int, int]]] = [[] for _ in link]
    found, size = [], len(words)
    for end, state in enumerate(prefixes):
        seen = -1  # places grow on the way up; only the deepest segment of a place has the whole common ending
        while state:
            head, depth = heads[state], longest[state]
            path, reached, segments = colours[head], 0, []
            while path and path[-1][0] <= depth:
                segments.append(path.pop())
                reached = segments[-1][0]
            if path and reached < depth:
                segments.append((depth, path[-1][1]))
            path.append((depth, end))
            for common, place in reversed(segments):
                if place != seen:
                    period = end - place
                    length = common + period
                    if length >= times * period and length >= shortest and (end + 1 == size or words[end + 1] != words[place + 1]):
                        found.append((end + 1 - length, length, period))
                    seen = place
            state = link[head]
    return sorted(found, key=lambda r: (r[0], r[2]))


def text_runs(words: list[bytes], times: int = 4, shortest: int = 6) -> list[Run]:
    """:func:`runs_of` for the words of a text."""
    if len(words) < shortest:
        return []
    numbers: dict[bytes, int] = {}
    places = np.array([numbers.setdefault(w, len(numbers)) for w in words], np.int64)
    found = []
    for start, part in frequent_stretches(places, times, shortest):
        found += [(start + first, length, period) for first, length, period in runs_of(part.tolist(), times, shortest)]
    return sorted(found, key=lambda r: (r[0], r[2]))


def collapsed(words: list[bytes], runs: list[Run]) -> list[bytes]:
    """``words`` without those that any run contains after its first period."""
    gone = np.zeros(len(words) + 1, np.int64)
    for start, length, period in runs:
        gone[start + period] += 1
        gone[start + length] -= 1
    return [w for w, n in zip(words, np.cumsum(gone).tolist()) if not n] if runs else words


def mark_runs(docs: DataFrame, times: int = 4, shortest: int = 6) -> DataFrame:
    """Each row of ``docs`` (doc_id, text, ...) as ``doc``, with ``runs`` and ``collapsed_text``.

    ``runs`` are the runs of at least ``times`` periods and ``shortest`` words:
    first word, number of words and smallest period, by the first and the last
    of these. ``collapsed_text`` keeps one period of each run, and has one space
    between words. Only ASCII space separates words. NULL and empty texts have no runs
    and an empty ``collapsed_text``. Every row is judged for itself, so repeated and missing ids don't matter.
    """

    def values_of(texts):
        for text in texts:
            words = (text or "").encode().split()
            runs = text_runs(words, times, shortest)
            named = [{"start": a, "length": n, "period": p} for a, n, p in runs]
            yield {"runs": named, "collapsed_text": b" ".join(collapsed(words, runs)).decode()}

    found = python_column(
        "runs array<struct<start: long, length: long, period: long>>, collapsed_text string", lambda texts: list(values_of(texts))
    )
    return docs.select(F.struct("*").alias("doc"), found("text").alias("found")).select("doc", "found.*")


def run_summary(docs: DataFrame) -> DataFrame:
    """``doc_id``, the number of runs, the one with the most periods, and digests of all runs and of the text without them.

    Of runs with equally many periods the first counts, then the one with the
    smallest period. Without a run, its four columns are NULL.
    """
    marked = mark_runs(docs)
    # The greatest of these has the most periods, then the smallest start and period.
    ranked = F.transform("runs", lambda r: F.struct((r["length"] / r["period"]).alias("n"), (-r["start"]).alias("a"), (-r["period"]).alias("b"), r.alias("run")))
    most = F.array_max(ranked)["run"]
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return marked.withColumn("most", most).select(
        "doc.doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "most.start",
        "most.length",
        "most.period",
        F.expr("1000 * most.length div most.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed_text").cast("binary"), 256).alias("collapsed_sha256"),
    )
