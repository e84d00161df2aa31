"""Quality rules kept as a ledger of bits.

Every rule is evaluated once per document. The ledger keeps the measurements
and one failure bit per rule, so a policy is only a mask: changing which rules
count, comparing policies or asking what a rule costs reads the small ledger
and never the texts again. Everything is built from Spark's own functions.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .texts import WORD_PATTERN

GAPS = r"[\x20\x09-\x0D]+"


def _share_over(part: str, percent: int, whole: str) -> Column:
    return F.col(part) * 100 > F.col(whole) * percent


#: Name and failure condition of each rule. A rule's bit is its place in this list, so new rules go last.
RULES: list[tuple[str, Callable[[], Column]]] = [
    ("few_words", lambda: F.col("n_words") < 50),
    ("repeated_phrases", lambda: _share_over("n_repeat_words", 50, "n_words")),
    ("symbols", lambda: _share_over("n_symbols", 10, "n_words")),
    ("exclamations", lambda: _share_over("n_exclamations", 10, "n_words")),
    ("capitals", lambda: _share_over("n_capitals", 30, "word_chars")),
    ("repeated_lines", lambda: _share_over("n_dup_lines", 50, "n_lines")),
    ("word_length", lambda: (F.col("word_chars") < F.col("n_words") * 2) | (F.col("word_chars") > F.col("n_words") * 15)),
]
BITS = {name: 1 << n for n, (name, _) in enumerate(RULES)}


@dataclass(frozen=True)
class Policy:
    """A versioned choice of rules: a document is kept if it fails none of them."""

    version: str
    rules: tuple[str, ...]

    @property
    def mask(self) -> int:
        return sum(BITS[r] for r in self.rules)


BASE = Policy("base-1", ("few_words", "repeated_phrases"))
STRICT = Policy("web-1", tuple(BITS))


def measure(docs: DataFrame, key: str) -> DataFrame:
    """``key`` and the measurements of each text; a NULL text has no words."""
    text = F.coalesce(F.col("text"), F.lit(""))
    left_after = lambda pattern: F.char_length(F.regexp_replace("body", pattern, "")).cast("long")
    split = docs.select(key, text.alias("body")).select(
        key, "body",
        F.array_remove(F.split("body", GAPS), "").alias("words"),
        F.filter(F.split("body", "\n"), lambda line: line.rlike(WORD_PATTERN)).alias("lines"),
    )
    # The window that starts at word i is at place i, as a hash of its three words.
    windows = F.slice(
        F.transform("words", lambda w, i: F.xxhash64(w, F.get("words", i + 1), F.get("words", i + 2))),
        1, F.greatest(F.size("words") - 2, F.lit(0)),
    )
    measured = split.select(
        key,
        F.size("words").cast("long").alias("n_words"),
        F.char_length(F.array_join("words", "")).cast("long").alias("word_chars"),
        left_after(r"[^#*$%&|<>]+").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.size("lines").cast("long").alias("n_lines"),
        left_after(r"[^!]+").alias("n_exclamations"),
        left_after(r"[^\p{Lu}]+").alias("n_capitals"),
        windows.alias("windows"),
    )
    # Each step below is a column of its own, so that it is computed once. Most texts repeat no window and skip them.
    placed = F.sort_array(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    repeats = F.size(F.array_distinct("windows")) < F.size("windows")
    measured = measured.withColumn("placed", F.when(repeats, placed)).drop("windows")
    same = lambda w, i: w["h"].eqNullSafe(F.get("placed", i)["h"])
    repeated = F.filter("placed", lambda w, i: same(w, i - 1) | same(w, i + 1))
    measured = measured.withColumn("places", F.sort_array(F.transform(repeated, lambda w: w["i"]))).drop("placed")
    # A repeated window adds its three words, less those that the next one covers as well.
    added = F.transform("places", lambda p, i: F.least(F.lit(3), F.get("places", i + 1) - p))
    covered = F.aggregate(added, F.lit(0), lambda total, n: total + n)
    return measured.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0)).cast("long")).drop("places")


def rule_ledger(docs: DataFrame, key: str = "doc_id") -> DataFrame:
    """The measurements of each row of ``docs`` (key, text) and ``failed``, its rules' failure bits.

    NULL and empty texts have no words and fail the word count. Rows with a
    repeated or NULL key keep a row each. Other columns are not read.
    """
    bits = [F.when(fails(), F.lit(BITS[name]).cast("long")).otherwise(F.lit(0).cast("long")) for name, fails in RULES]
    failed = bits[0]
    for bit in bits[1:]:
        failed = failed.bitwiseOR(bit)
    measured = measure(docs, key)
    # A row generator keeps filters on the ledger from repeating the measurements below it.
    once = F.explode(F.array(F.struct(*[c for c in measured.columns if c != key]))).alias("measured")
    return measured.select(key, once).select(key, "measured.*").withColumn("failed", failed)


def keeps(policy: Policy, failed: str = "failed") -> Column:
    return F.col(failed).bitwiseAND(F.lit(policy.mask).cast("long")) == 0


def ablations(ledger: DataFrame, policy: Policy) -> DataFrame:
    """For each rule of ``policy``: how many documents fail it, and how many only it rejects.

    The second figure is what dropping the rule would let through. One row per
    rule, from one pass over the ledger; an empty ledger gives zeros.
    """
    within = F.col("failed").bitwiseAND(F.lit(policy.mask).cast("long"))
    sums = ledger.select(within.alias("bits")).groupBy("bits").count()
    rules = [F.struct(F.lit(r).alias("rule"), F.lit(BITS[r]).cast("long").alias("bit")) for r in policy.rules]
    totals = sums.agg(
        *[F.sum(F.when(F.col("bits").bitwiseAND(F.lit(BITS[r]).cast("long")) != 0, F.col("count"))).alias(f"all_{r}") for r in policy.rules],
        *[F.sum(F.when(F.col("bits") == BITS[r], F.col("count"))).alias(f"only_{r}") for r in policy.rules],
    )
    return totals.select(
        F.explode(
            F.array(*[
                F.struct(
                    F.lit(policy.version).alias("policy"),
                    rule["rule"].alias("rule"),
                    F.coalesce(F.col(f"all_{r}"), F.lit(0)).alias("n_failed"),
                    F.coalesce(F.col(f"only_{r}"), F.lit(0)).alias("n_failed_alone"),
                )
                for r, rule in zip(policy.rules, rules)
            ])
        ).alias("row")
    ).select("row.*")
