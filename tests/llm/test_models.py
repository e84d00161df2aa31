"""Trained scores on held-out rows, URL verdicts by hand, and the pipeline on dirty tables."""

from __future__ import annotations

from collections import Counter, defaultdict

import numpy as np

import corpus_pipeline
from fundmarts import session
from fundmarts.llm import language_id, packing, queries, toxicity, url_filter
from fundmarts.llm.texts import written

from ..conftest import data_dir


def test_toxicity_finds_held_out_toxic_documents(spark):
    source = data_dir("sf0.1")
    labels = spark.read.parquet(source + "/labels.parquet").where("toxic IS NOT NULL")
    rows = queries.document_toxicity(spark, source).where("held_out").join(labels, "doc_id").select("toxic", "predicted").collect()
    toxic = [r.predicted for r in rows if r.toxic == 1]
    clean = [r.predicted for r in rows if r.toxic == 0]
    assert sum(toxic) > 0.8 * len(toxic) and sum(clean) < 0.03 * len(clean)


def test_offending_sentences_are_located(spark):
    """The insults are made up for the test."""
    clean = [f"A plain line number {n}. Another calm one follows." for n in range(60)]
    texts = [*clean, *(f"{t} You grubface {n}." for n, t in enumerate(clean)), None, ""]
    docs = spark.createDataFrame([(*r, 7) for r in enumerate(texts)], "doc_id long, text string, toxic int")
    labels = spark.createDataFrame([(n, int(n >= 60)) for n in range(len(texts))] + [(None, 1), (3, None)], "doc_id long, toxic int")
    model = toxicity.fit_toxicity(docs, labels)
    text = "All is calm. What a grubface! All is calm."
    score, found = model.score(text)
    assert score > 0.7 and [text[a : a + n].strip() for a, n, p in found if p >= 0.5] == ["What a grubface"]
    assert model.score(None) == model.score("") == (0.0, [])


def test_languages_of_held_out_documents(spark):
    rows = queries.document_languages(spark, data_dir("sf0.01")).where("held_out")
    docs = spark.read.parquet(data_dir("sf0.01") + "/documents.parquet").where("lang IS NOT NULL")
    right = [r.lang == r.lang_pred for r in rows.join(docs.select("doc_id", "lang"), "doc_id").collect()]
    assert sum(right) > 0.97 * len(right)


def test_texts_without_letters_and_empty_models_are_undetermined(spark):
    docs = spark.createDataFrame([(1, None, "en"), (2, "12 !?", "en"), (3, "words", None), (4, "½ ²", "en"), (5, "Ⅷ", "en")], "doc_id long, text string, lang string")
    got = language_id.predict_languages(docs, language_id.fit_languages(docs.where("lang IS NULL")))
    assert {r.lang_pred for r in got.collect()} == {"und"}
    known = [(n, f"{word} {n}", lang) for n in range(60) for word, lang in (("hello there", "en"), ("guten Morgen", "de"))]
    model = language_id.fit_languages(spark.createDataFrame([(*r[:2], r[2]) for r in known], docs.schema))
    found = {r.doc_id: r.lang_pred for r in language_id.predict_languages(docs.withColumn("score", docs.doc_id), model).collect()}
    assert found.pop(3) in ("en", "de") and set(found.values()) == {"und"}


def test_models_of_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([], "doc_id long, toxic int, quality int")
    assert toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, labels)).isEmpty()
    assert language_id.predict_languages(docs, language_id.fit_languages(docs)).isEmpty()
    pages = spark.createDataFrame([], "page_id long, url string, bad int")
    assert url_filter.judge_urls(pages, queries.URL_RULES).isEmpty()
    for name, stage in corpus_pipeline.STAGES:
        source = data_dir("sf0.001")
        assert stage(spark, spark.read.parquet(source + "/documents.parquet").limit(0), source).isEmpty(), name


def test_rules_and_reputation_decide(spark):
    pages = [
        ("HTTPS://WWW.Example.com/en/a?b", None), ("x://a.example.com/en/", None), ("http://shop.com", None), ("http://a.net/es/1#x", None),
        (None, None), ("no url", None), *[("http://bad.org/p", 1)] * 60, *[("http://good.org/p", 0)] * 60, ("http://new.io/", None),
    ]
    rows = spark.createDataFrame([(n, u, b, "x") for n, (u, b) in enumerate(pages)], "page_id long, url string, bad int, host string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_filter.judge_urls(rows, queries.URL_RULES).collect()}
    assert got[0] == ("www.example.com", "/en/a", "www.example.com/en/", "allow")
    assert got[1][2:] == ("example.com/en/", "block") and got[2] == ("shop.com", "", None, "allow")
    assert got[3] == ("a.net", "/es/1", "net/es/", "block") and got[4] == got[5] == ("", "", None, "allow")
    assert (got[6][3], got[70][3], got[126][3]) == ("block", "allow", "allow") and len(got) == len(pages)


def test_listed_suffixes_part_unrelated_sites(spark):
    suffixes = ["com", "ar", "com.ar", "*.ck", "!www.ck", "city.kobe.jp"]
    hosts = ["a.b.com.ar", "com.ar", "x.shop.co.ck", "a.www.ck", "x.y.city.kobe.jp", "b.new", "", "b.com"]
    assert [url_filter.split_host(h, suffixes) for h in hosts] == [
        ("b.com.ar", "com.ar"), ("com.ar", "com.ar"), ("shop.co.ck", "co.ck"), ("www.ck", "ck"),
        ("y.city.kobe.jp", "city.kobe.jp"), ("b.new", "new"), ("", ""), ("b.com", "com"),
    ]
    pages = [("http://bad.com.ar/", 1)] * 60 + [(f"http://good{n}.com.ar/", 0) for n in range(60)] + [("http://www.bad.com.ar/", None), ("http://new.com.ar/", None)]
    rows = spark.createDataFrame([(n, *p) for n, p in enumerate(pages)], "page_id long, url string, bad int")
    shares = {r.host: r.bad_share for r in url_filter.judge_urls(rows, [], suffixes=suffixes).collect()}
    assert shares["www.bad.com.ar"] > shares["new.com.ar"]


def test_pipeline_runs_on_dirty_tables(spark):
    docs = spark.read.parquet(data_dir("odd") + "/documents.parquet")
    ids = {r.doc_id for r in docs.select("doc_id").collect()}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = written(stage(spark, docs, data_dir("odd")), name)
        assert kept.columns == docs.columns and 0 < kept.count() <= docs.count()
        docs = kept
    packed = corpus_pipeline.pack_sequences(spark, docs, data_dir("odd"))
    assert {r.doc_id for r in packed.select("doc_id").collect()} <= ids


def test_packed_sequences_hold_the_tokens_of_all_texts(spark):
    docs = spark.read.parquet(data_dir("odd") + "/documents.parquet")
    sequences, places = defaultdict(bytes), defaultdict(list)
    for r in corpus_pipeline.pack_sequences(spark, docs, data_dir("odd")).orderBy("sequence_id", "offset").collect():
        assert len(sequences[r.sequence_id]) == 4 * r.offset
        sequences[r.sequence_id] += r.ids
        places[r.doc_id].append((r.piece, r.sequence_id, r.offset, r.length))
    encoding = packing.byte_encoding(queries.tokenizer_file("byte_bpe_50k.tiktoken"))
    texts = Counter(r.doc_id for r in docs.collect())
    for r in docs.collect():
        if texts[r.doc_id] == 1:
            ids = b"".join(sequences[s][4 * a : 4 * (a + n)] for _, s, a, n in sorted(places[r.doc_id]))
            assert np.frombuffer(ids, "<u4").tolist() == [*encoding.encode(r.text or "", allowed_special="all"), 2]
    assert places.keys() == texts.keys()


def test_near_copies_are_judged_by_row(spark):
    """Made-up texts: an id that names a copy and another text, an id with two texts, and copies without an id."""
    a, b, c, d, e = (" ".join(f"{name}{n}" for n in range(60)) for name in "abcde")
    rows = [(7, a), (1, a), (7, b), (8, c), (8, d), (None, e), (None, e), (None, a), (9, None), (None, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = [(r.doc_id, r.text) for r in corpus_pipeline.drop_near_copies(spark, docs, "").collect()]
    assert sorted(kept, key=str) == sorted([(1, a), (7, b), (8, c), (8, d), (None, e), (9, None)], key=str)


def test_the_pipeline_leaves_only_its_result(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(session, "checkpoint_dir", lambda spark: str(tmp_path))
    packed = corpus_pipeline.run(spark, data_dir("odd"))
    left = {str(p.parent) for p in tmp_path.rglob("*.parquet")}
    assert packed.count() > 0 and len(left) == 1 and left == {f.removeprefix("file:").removeprefix("//").rpartition("/")[0] for f in packed.inputFiles()}


def test_stored_and_made_up_rows_lose_the_same_near_copies(spark):
    docs = spark.read.parquet(data_dir("sf0.01") + "/documents.parquet")
    groups = {r.component_id for r in queries.near_duplicate_documents(spark, data_dir("sf0.01")).collect()}
    for rows in (docs, docs.repartition(7, "lang")):
        kept = corpus_pipeline.drop_near_copies(spark, rows, "")
        assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == sorted(groups)
