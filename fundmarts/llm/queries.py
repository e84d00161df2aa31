"""Runnable corpus queries: functions of (spark, source_dir) over the tables in ``source_dir``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from . import embedding_dedup, language_id, lexical_search, packing, quality_classifier, quality_rules
from . import sentencepiece_scan, simhash, substring_dedup, token_counts, toxicity, url_filter
from .texts import read_table


def tokenizer_file(name: str) -> str:
    """Path of a vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_token_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Tokens of every document, and whether it exceeds a context of 4,096 tokens."""
    docs = read_table(spark, source_dir, "documents")
    return token_counts.count_tokens(docs, tokenizer_file("piece_bpe_32k.model"), limit=4096)


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's quality measurements, failed rules and verdict."""
    ledger = quality_rules.rule_ledger(read_table(spark, source_dir, "documents"))
    return ledger.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        (~quality_rules.keeps(quality_rules.BASE)).alias("base_failed"),
        quality_rules.keeps(quality_rules.STRICT).alias("kept"),
        "failed",
    )


def document_toxicity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's toxicity and the sentences that make it toxic."""
    docs = read_table(spark, source_dir, "documents")
    model = toxicity.fit_toxicity(docs, read_table(spark, source_dir, "labels"))
    return toxicity.score_toxicity(docs, model, threshold=0.7)


URL_RULES = [
    ("com/", "allow"),
    ("example.com/en/", "block"),
    ("www.example.com/en/", "allow"),
    ("net/es/", "block"),
    ("net/fr/", "block"),
]


def page_url_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Allow or block every page by its url.

    A page's url ends in the number of the document it shows. Where that
    document is labelled, low quality or toxicity is a bad outcome of the page.
    """
    labels = read_table(spark, source_dir, "labels").where(F.col("doc_id").isNotNull())
    outcomes = labels.groupBy("doc_id").agg(
        F.max(((F.col("quality") == 0) | (F.col("toxic") == 1)).cast("int")).alias("bad")
    )
    number = F.regexp_extract(url_filter.url_path(F.col("url")), r"/(\d{1,18})(?:\.html)?/?$", 1)
    pages = read_table(spark, source_dir, "pages").select(
        "page_id", "url", number.try_cast("bigint").alias("doc_id")
    )
    return url_filter.judge_urls(pages.join(outcomes, "doc_id", "left"), URL_RULES)


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """The language of every document."""
    docs = read_table(spark, source_dir, "documents")
    return language_id.predict_languages(docs, language_id.fit_languages(docs))


def near_duplicate_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's fingerprint and the group of near copies it belongs to."""
    found = simhash.simhash_components(read_table(spark, source_dir, "documents"), shingle=3, max_bits=3)
    return found.select("doc_id", simhash.fingerprint_text().alias("fingerprint"), "component_id")


def packed_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Places of all tokenized documents in training sequences of 1,024 tokens."""
    return packing.pack_documents(read_table(spark, source_dir, "documents"), tokenizer_file("byte_bpe_50k.tiktoken"))


def documents_without_repeats(spark: SparkSession, source_dir: str) -> DataFrame:
    """What is left of every document without passages of 50 words that earlier documents have."""
    cut = substring_dedup.remove_repeats(read_table(spark, source_dir, "documents"), window=50)
    return cut.select("doc.doc_id", "n_words", "n_removed", F.sha2(F.col("kept_text").cast("binary"), 256).alias("kept_sha256"))


def near_duplicate_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every embedding's links at a cosine of 0.95 or more, and the group they make."""
    return embedding_dedup.link_embeddings(read_table(spark, source_dir, "embeddings"), cosine=0.95)


def encoded_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """The pieces of every document, chunk by chunk, and whether they give its text back."""
    return sentencepiece_scan.encode_texts(read_table(spark, source_dir, "documents"), tokenizer_file("piece_bpe_32k.model"))


def benchmark_search(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 50 documents closest to each benchmark item, to see where a benchmark has leaked into the corpus."""
    docs, items = (read_table(spark, source_dir, t) for t in ("documents", "benchmark"))
    return lexical_search.search(docs, items, k=50)


def document_quality_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """How likely every document is good text, learned from documents labelled good and unlabelled ones."""
    docs = read_table(spark, source_dir, "documents")
    model = quality_classifier.fit_quality(docs, read_table(spark, source_dir, "labels"))
    return quality_classifier.score_quality(docs, model, threshold=0.3)
