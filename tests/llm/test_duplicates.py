"""Near copies and repeated passages against brute force, on rows with NULLs, repeats and clashing columns."""

from __future__ import annotations

import random

import numpy as np
import pytest

from fundmarts.llm import embedding_dedup, simhash, substring_dedup
from fundmarts.llm.components import connected_components

from ..conftest import data_dir


def _smallest_reachable(ids, near):
    """Component of each row, by spreading the smallest id."""
    names = list(ids)
    while True:
        after = [min([names[i], *(names[j] for j in range(len(ids)) if near[i][j])]) for i in range(len(ids))]
        if after == names:
            return names
        names = after


def test_components_of_chains_stars_and_repeated_links(spark):
    chain = [(n, n + 1) for n in range(100, 140)]
    random.Random(2).shuffle(chain)
    star = [(500, n) for n in range(501, 560)]
    links = spark.createDataFrame([*chain, *star, (7, 7), (9, 8), (9, 8), (None, 1)], "a long, b long")
    names = {r.node: r.component for r in connected_components(links).collect()}
    assert {names[n] for n in range(100, 141)} == {100} and {names[n] for n in range(500, 560)} == {500}
    assert (names[7], names[8], names[9]) == (7, 8, 8) and 1 not in names


@pytest.fixture(scope="module")
def texts(spark):
    """Made-up passages: copies, a changed word, a shared part, short, empty and NULL texts, and clashing columns."""
    words = [f"w{n}" for n in range(400)]
    a, b = " ".join(words[:200]), " ".join(words[200:400])
    rows = [a, a, a.replace("w77", "changed"), b, f"{b} {' '.join(words[20:90])} end", "short text", "short text", "", None, " ".join(["again"] * 130), " ".join(["again"] * 60)]
    data = [(n + 10, t, "x", 1) for n, t in enumerate(rows)] + [(None, a, "x", 1)]
    return spark.createDataFrame(data, "doc_id long, text string, digest string, hashes int")


def test_fingerprint_components_equal_brute_force(spark, texts):
    docs = texts.unionByName(spark.read.parquet(data_dir("sf0.001") + "/documents.parquet").selectExpr("doc_id + 1000 AS doc_id", "text", "'x' AS digest", "1 AS hashes"))
    rows = [r for r in docs.collect() if r.doc_id is not None]
    fps = np.array([simhash.fingerprint(r.text) for r in rows], np.uint64)
    near = np.bitwise_count(fps[:, None] ^ fps[None, :]) <= 3
    expected = dict(zip([r.doc_id for r in rows], _smallest_reachable([r.doc_id for r in rows], near)))
    got = simhash.simhash_components(docs).collect()
    assert {r.doc_id: r.component_id for r in got if r.doc_id is not None} == expected
    assert [r.component_id for r in got if r.doc_id is None] == [10]


def test_fingerprints_of_one_large_key_are_all_linked(spark):
    ids = [(1 << i | 1 << j, 100 * i + j) for i in range(60) for j in range(i)]  # any two differ in at most 4 bits
    links = simhash.close_fingerprints(spark.createDataFrame([*ids, (0, -1)], "fp long, id long"))
    assert {r.component for r in connected_components(links).collect()} == {-1}


def test_removed_words_equal_brute_force(texts):
    rows = sorted((r for r in texts.collect() if r.doc_id is not None), key=lambda r: r.doc_id)
    first, expected = {}, {None: (200, 0, rows[0].text)}
    for r in rows:
        words = (r.text or "").split()
        windows = [tuple(words[i : i + 50]) for i in range(len(words) - 49)]
        gone = {i + k for i, w in enumerate(windows) if first.get(w, r.doc_id) < r.doc_id for k in range(50)}
        for w in windows:
            first.setdefault(w, r.doc_id)
        expected[r.doc_id] = (len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone))
    got = substring_dedup.remove_repeats(texts).collect()
    assert {r.doc.doc_id: (r.n_words, r.n_removed, r.kept_text) for r in got} == expected


@pytest.mark.parametrize("window", [8, 50, 101, 200])
def test_window_hashes_tell_windows_apart(window):
    words = np.array(random.Random(3).choices(range(1, 4), k=600), np.uint64) * np.uint64(0x123456789ABCDEF1)
    hashes = substring_dedup.window_hashes(words, window)
    windows = [tuple(words[i : i + window]) for i in range(len(words) - window + 1)]
    assert len(hashes) == len(windows) and len(set(hashes.tolist())) == len(set(windows))


def test_embedding_links_equal_brute_force(spark):
    rng = np.random.default_rng(4)
    base = rng.normal(size=(40, 8))
    x = np.vstack([base, base + rng.normal(scale=0.12, size=base.shape), base[:5], base[:5] * 3]).tolist()
    bad = [None, [0.0] * 8, [1.0] * 7 + [None], [float("nan")] * 8, [1.0] * 3]
    rows = [(n, v, "x") for n, v in enumerate([*x, *bad])]
    got = {r.vec_id: r for r in embedding_dedup.link_embeddings(spark.createDataFrame(rows, "vec_id long, embedding array<double>, unit string"), 0.95).collect()}
    unit = np.array(x) / np.linalg.norm(x, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.95
    np.fill_diagonal(near, False)
    assert [got[n].n_links for n in range(len(rows))] == [*near.sum(axis=1).tolist(), *[0] * len(bad)]
    assert [got[n].component_id for n in range(len(rows))] == [*_smallest_reachable(range(len(x)), near), *range(len(x), len(rows))]
    assert all(r.kept == (r.vec_id == r.component_id) for r in got.values())


def test_embeddings_of_every_length_are_linked(spark):
    x, y = [1.0, 2.0, 3.0, 4.0], [1.0, -1.0, 0.5]
    vectors = [x, x, [4.0, -3.0, 2.0, -1.0], [1.0, 2.0, 3.0, 4.1], y, [1.0, -1.0, 0.51], [0.0, 0.0, 1.0], y, [1.0, 2.0], [2.0, 4.0]]
    rows = embedding_dedup.link_embeddings(spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<double>")).collect()
    got = [(r.n_links, r.component_id, r.kept) for r in sorted(rows, key=lambda r: r.vec_id)]
    assert got == [
        (2, 0, True), (2, 0, False), (0, 2, True), (2, 0, False), (2, 4, True),
        (2, 4, False), (0, 6, True), (2, 4, False), (1, 8, True), (1, 8, False),
    ]


def test_empty_tables_give_empty_results(spark, texts):
    none = texts.where("doc_id = -1")
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert [simhash.simhash_components(none).count(), substring_dedup.remove_repeats(none).count(), embedding_dedup.link_embeddings(vectors).count()] == [0, 0, 0]
