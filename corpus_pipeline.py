"""From raw documents to packed training sequences.

Each stage takes the documents that the one before it kept, and its result is
written before the next one starts, so a lost executor repeats one stage's tasks
at most. All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundmarts.llm import packing, quality_rules, simhash, substring_dedup, toxicity
from fundmarts.llm.queries import tokenizer_file
from fundmarts.llm.texts import inner_tables, read_table, stored
from fundmarts.session import scratch_dir, work_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents that the toxicity model scores below 0.7; it learns from those of them that are labelled.

    NULL and empty texts score 0 and stay. Every row is judged by its text alone.
    """
    model = toxicity.fit_toxicity(docs, read_table(spark, source_dir, "labels"))
    return docs.where(toxicity.toxicity_of(model)("text")["score"] < 0.7)


def drop_low_quality(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents that fail no rule of the strict policy.

    NULL and empty texts have no words and go. Every row is judged by its text alone.
    """
    ledger = quality_rules.rule_ledger(docs.select(F.struct("*").alias("doc"), "text"), key="doc")
    return ledger.where(quality_rules.keeps(quality_rules.STRICT)).select("doc.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """One row of each group of near copies: that with the smallest id, or any if none has one.

    NULL and wordless texts are copies of each other.
    """
    return simhash.first_copies(docs, shingle=3, max_bits=3)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents without the 50-word passages that earlier ones have; those with no word left go.

    NULL and empty texts stay as they are, and so do rows without an id. Rows of one id take nothing from each other.
    """
    cut = substring_dedup.remove_repeats(docs, window=50)
    cut = cut.where("n_removed = 0 OR n_removed < n_words")
    text = F.when(F.col("n_removed") > 0, F.col("kept_text")).otherwise(F.col("doc.text"))
    new = {"text": text, "n_chars": F.char_length(text).cast("long")}
    return cut.select(*[new.get(c, F.col("doc")[c]).alias(c) for c in docs.columns])


def pack_sequences(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """The token ids of each piece of each document, and where they go in the training sequences.

    NULL and empty texts are one token, which closes a document. Every row is packed for itself.
    """
    return packing.pack_documents(docs, tokenizer_file("byte_bpe_50k.tiktoken"), length=1024, keep_ids=True)


STAGES = [
    ("toxicity", drop_toxic),
    ("quality_rules", drop_low_quality),
    ("near_copies", drop_near_copies),
    ("repeated_passages", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``source_dir``.

    What a stage writes on its way goes once its result is stored, and that
    goes once the next one's is; only the last result stays.
    """
    docs, before = read_table(spark, source_dir, "documents"), ExitStack()
    for name, stage in STAGES:
        after = ExitStack()
        folder = work_dir(spark, "packed") if stage is STAGES[-1][1] else after.enter_context(scratch_dir(spark, name))
        with before, inner_tables(spark, name):
            docs = stored(stage(spark, docs, source_dir), f"{folder}/documents")
        before = after
    return docs
