"""Counts, encodings, measurements and packing of texts against libraries and plain Python."""

from __future__ import annotations

import os
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from fundmarts.llm import packing, quality_rules, sentencepiece_scan, token_counts, toxicity
from fundmarts.llm.texts import LONGEST_REMEMBERED

from ..conftest import data_dir

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
ODD = [None, "", " ", "  two  spaces ", "tab\tand\r\n\nlines", "日本語 ▁ ½² x²y", "<s> </s> <|endoftext|>", "a" * 3000, "the end. the end. the end. the end.", "#|#  $ <b>\n#|#  $ <b>"]


@pytest.fixture(scope="module")
def texts(spark):
    """Odd texts, a very long one, a repeated row, a NULL id, and columns named like results."""
    long = " ".join(r["text"] or "" for r in spark.read.parquet(data_dir("sf0.001") + "/documents.parquet").limit(40).collect())
    rows = [(n, t, 1, "x") for n, t in enumerate([*ODD, long])] + [(3, ODD[3], 1, "x"), (None, "no id", 1, "x")]
    return spark.createDataFrame(rows, "doc_id long, text string, n_tokens int, failed string")


def _by_row(df, *names):
    return sorted(([r[n] for n in names] for r in df.collect()), key=str)


def test_token_counts_equal_the_library(texts):
    import sentencepiece

    library = sentencepiece.SentencePieceProcessor(model_file=MODEL)
    expected = [[r.doc_id, len((r.text or "").encode()), len(library.encode(r.text or ""))] for r in texts.collect()]
    assert _by_row(token_counts.count_tokens(texts, MODEL), "doc_id", "n_bytes", "n_tokens") == sorted(expected, key=str)


def _measured(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = list(zip(words, words[1:], words[2:]))
    often = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return [len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(covered)]


def test_quality_measurements_equal_plain_python(texts):
    got = _by_row(quality_rules.rule_ledger(texts), "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    assert got == sorted(([r.doc_id, *_measured(r.text)] for r in texts.collect()), key=str)


def test_ablations_count_what_each_rule_rejects_alone(texts):
    ledger = quality_rules.rule_ledger(texts).cache()
    failed = [r.failed & quality_rules.STRICT.mask for r in ledger.collect()]
    for row in quality_rules.ablations(ledger, quality_rules.STRICT).collect():
        bit = quality_rules.BITS[row.rule]
        assert (row.n_failed, row.n_failed_alone) == (sum(f & bit > 0 for f in failed), failed.count(bit))
    assert ledger.where(quality_rules.keeps(quality_rules.STRICT)).count() == failed.count(0)


@pytest.mark.parametrize("chunk_chars", [7, 40, 1 << 15])
def test_chunked_encoding_scores_like_the_whole_text(texts, chunk_chars):
    model = sentencepiece_scan.piece_model(MODEL)
    score = {n: model.scores[p] for p, n in model.ids.items()}
    rows = sentencepiece_scan.encode_texts(texts.where("doc_id < 10").dropDuplicates(["doc_id"]), MODEL, chunk_chars).collect()
    assert all(r.restored for r in rows)
    for doc_id, text in enumerate(ODD):
        ids = [n for r in sorted((r for r in rows if r.doc_id == doc_id), key=lambda r: r.chunk) for n in r.ids]
        marked = sentencepiece_scan.marked(text)
        assert model.decode(ids) == marked
        if all(n in score for n in ids):
            assert sum(score[n] for n in ids) == model.path(marked)[0][-1]


def test_combined_chunks_score_like_the_whole_text():
    model, text = sentencepiece_scan.piece_model(MODEL), sentencepiece_scan.marked("the end of unbelievable things " * 4)
    parts = [model.transfer(text[i : i + 9 + model.longest - 1], min(9, len(text) - i)) for i in range(0, len(text), 9)]
    left, right = sentencepiece_scan.combined(parts[:5]), sentencepiece_scan.combined(parts[5:])
    assert sentencepiece_scan.combined([left, right])[0, 0] == sentencepiece_scan.combined(parts)[0, 0] == model.path(text)[0][-1]


@pytest.mark.parametrize("chunk_chars", [7, 1 << 15])
def test_decoding_gives_every_text_back(spark, texts, chunk_chars):
    marks = [(n, t) for n, t in enumerate(["▁", "a▁b c", " ▁ ▁▁", "▁▁word ▁word" * 5], 20)]
    docs = texts.select("doc_id", "text").union(spark.createDataFrame(marks, "doc_id long, text string"))
    encoded = sentencepiece_scan.encode_texts(docs, MODEL, chunk_chars)
    assert encoded.where("NOT restored").isEmpty()
    assert _by_row(sentencepiece_scan.decode_texts(encoded, MODEL), "doc_id", "text") == _by_row(docs.fillna("", "text"), "doc_id", "text")


def test_packed_pieces_are_the_librarys_tokens_without_gaps(texts):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    once = texts.where("doc_id <> 3")
    rows = packing.pack_documents(once, RANKS, length=64).collect()
    for r in once.collect():
        ids = np.array([*library.encode(r.text or "", add_special_tokens=False).ids, 2], "<u4")
        own = sorted((p for p in rows if p.doc_id == r.doc_id), key=lambda p: p.piece)
        assert [p.ids_crc32 for p in own] == [zlib.crc32(ids[p.start : p.start + p.length].tobytes()) for p in own]
        assert sum(p.length for p in own) == len(ids) and all(p.length == 64 for p in own[1:])
    places = sorted((p.sequence_id, p.offset, p.length) for p in rows)
    ends = Counter()
    for sequence, offset, length in places:
        assert offset == ends[sequence]
        ends[sequence] += length
    assert max(ends.values()) <= 64


def test_a_plan_holds_every_piece_and_wastes_little():
    counts = np.random.default_rng(1).integers(0, 400, 1025)
    counts[0] = 0
    held = Counter()
    plan = packing.packing_plan(counts)
    for shape, times in plan:
        assert sum(shape) <= 1024
        for n in shape:
            held[n] += times
    assert all(held[n] == counts[n] for n in range(1025))
    assert sum(t for _, t in plan) <= 1.01 * (counts @ np.arange(1025)) / 1024 + 1


def test_empty_tables_give_empty_results(texts):
    none = texts.where("doc_id = -1")
    results = [
        token_counts.count_tokens(none, MODEL), quality_rules.rule_ledger(none),
        sentencepiece_scan.encode_texts(none, MODEL), packing.pack_documents(none, RANKS),
    ]
    assert [r.count() for r in results] == [0] * 4


def test_long_words_are_not_remembered():
    """A text without spaces is a single word, and a worker meets many of them."""
    text, short = "日本語" * 2000, "the end"
    merger = token_counts.piece_merger(MODEL)
    pieces = sentencepiece_scan.piece_model(MODEL)
    evidence = toxicity.SentenceModel({"<end>": 1.0}, 0.0)
    for model, use in ((merger, merger.count), (pieces, lambda t: pieces.encode(sentencepiece_scan.marked(t))), (evidence, evidence.score)):
        use(text), use(short)
        assert model and max(map(len, model)) <= LONGEST_REMEMBERED


def test_prose_is_cut_as_the_byte_pair_library_cuts_it():
    from sentencepiece import SentencePieceProcessor

    text = "International organizations understand unbelievable responsibilities. The quick brown fox jumps over the lazy dog."
    model = sentencepiece_scan.piece_model(MODEL)
    assert np.frombuffer(model.encode(sentencepiece_scan.marked(text)), "<i4").tolist() == SentencePieceProcessor(model_file=MODEL).encode(text)


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_fitted_patterns_need_no_more_sequences_than_best_fit(spark, tables):
    packed = packing.pack_documents(spark.read.parquet(f"{data_dir(tables)}/documents.parquet"), RANKS)
    counts = np.zeros(1025, np.int64)
    for r in packed.groupBy("length").count().collect():
        counts[r["length"]] = r["count"]
    assert packing.fitted_patterns(counts)
    assert packed.select("sequence_id").distinct().count() <= sum(times for _, times in packing.best_fit(counts))
