"""Toxicity of documents from scores of their sentences.

Only whole documents are labelled, so the model is trained as multiple-instance
learning: each sentence gets a probability from its different words, the document's is
that of at least one toxic sentence (noisy-or), and the document labels train
the sentence scores through it. The trained model then says which sentences
made a document toxic.
"""

from __future__ import annotations

import re
from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .texts import LONGEST_REMEMBERED, is_held_out, labelled_sample, map_rows, python_column, written

SENTENCES = re.compile(r"[^.!?\n]+").finditer
WORDS = re.compile(r"\w+").findall
PARTS = range(4, 9)  # lengths of the word starts and ends that are features, with their mark
REMEMBERED_WORDS = 200_000  # per Python worker, about 40 MB


def word_features(word: str) -> set[str]:
    """The word itself, its starts and its ends, so that inflected and compound forms share evidence."""
    marked = f"<{word}>"
    return {marked, *(marked[:n] for n in PARTS), *(marked[-n:] for n in PARTS)}


class SentenceModel(dict):
    """Evidence by word: the sum of the weights of its features. Filled on first use."""

    def __init__(self, weights: dict[str, float], bias: float):
        super().__init__()
        self.weights, self.bias = weights, bias

    def __reduce__(self):
        return SentenceModel, (self.weights, self.bias)

    def __missing__(self, word: str) -> float:
        evidence = sum(self.weights.get(f, 0.0) for f in word_features(word))
        if len(word) <= LONGEST_REMEMBERED:
            if len(self) >= REMEMBERED_WORDS:
                self.clear()
            self[word] = evidence
        return evidence

    def sentences(self, text: str) -> list[tuple[int, int, float]]:
        """Start, length and toxicity of each sentence that has any evidence."""
        text = _lower(text)
        found = []
        for s in SENTENCES(text):
            evidence = [e for e in map(self.__getitem__, set(WORDS(s[0]))) if e]
            if evidence:
                found.append((s.start(), len(s[0]), float(_sigmoid(self.bias + sum(evidence)))))
        return found

    def score(self, text: str | None) -> tuple[float, list[tuple[int, int, float]]]:
        """The document's toxicity (noisy-or) and its sentences with evidence; 0 for an empty text."""
        if not text or not any(map(self.__getitem__, WORDS(_lower(text)))):
            return 0.0, []
        found = self.sentences(text)
        return float(1 - np.prod([1 - p for _, _, p in found])), found


def _lower(text: str) -> str:
    """Lower case without changing any character's place."""
    low = text.lower()
    return low if len(low) == len(text) else "".join(c.lower() if len(c.lower()) == 1 else c for c in text)


def _sigmoid(x):
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def sentence_features(text: str, column: dict[str, int]) -> list[list[int]]:
    """The numbers in ``column`` of each sentence's features, once for each word that has them; sentences without any are left out."""
    found = ([column[f] for w in set(WORDS(s[0])) for f in word_features(w) if f in column] for s in SENTENCES(_lower(text)))
    return [held for held in found if held]


def fit_weights(features: list[str], documents: list[list[list[int]]], toxic: list[int], steps: int = 300) -> SentenceModel:
    """Fit sentence weights to the labels of documents, each given by its :func:`sentence_features`."""
    sentences = [(d, held) for d, document in enumerate(documents) for held in document]
    if not sentences:
        return SentenceModel({}, 0.0)
    rows = np.repeat(np.arange(len(sentences)), [len(held) for _, held in sentences])
    columns = np.concatenate([held for _, held in sentences])
    document = np.array([d for d, _ in sentences])
    y = np.array(toxic, float)[document]
    weights, bias = np.zeros(len(features)), -2.0
    squares, bias_square = np.full(len(features), 1e-6), 1e-6
    for _ in range(steps):
        p = _sigmoid(bias + np.bincount(rows, weights[columns], len(document)))
        none = np.exp(np.bincount(document, np.log1p(-np.minimum(p, 1 - 1e-12)), len(documents)))[document]
        # Slope of the documents' log-likelihood along each sentence's logit.
        slope = np.where(y > 0, p * none / np.maximum(1 - none, 1e-12), -p)
        g = np.bincount(columns, slope[rows], len(features)) - 1e-2 * weights
        squares += g * g
        weights += 0.3 * g / np.sqrt(squares)
        bias_square += slope.sum() ** 2
        bias += 0.3 * slope.sum() / np.sqrt(bias_square)
    return SentenceModel({f: float(w) for f, w in zip(features, weights) if abs(w) > 1e-3}, float(bias))


def fit_toxicity(docs: DataFrame, labels: DataFrame, per_label: int = 2000, max_features: int = 5000) -> SentenceModel:
    """Train on a bounded sample: about ``per_label`` documents of each label, none of them held out.

    Features are words, word starts and word ends that toxic documents hold at
    least five times as often as others do, one for every 150 toxic documents and
    three in all; of more than ``max_features``, those that toxic documents hold most often.
    They are counted and looked up in tasks, so no text reaches the driver.

    Rows without an id, a text or a toxic label teach nothing. Of several
    labels for one id the largest counts.
    """
    known = labels.where(~is_held_out(F.col("doc_id"))).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    chosen = F.broadcast(labelled_sample(known, "toxic", per_label))  # bounded by per_label
    rows = docs.select("doc_id", "text").join(chosen, "doc_id").where("text IS NOT NULL")
    sample = written(rows.select("doc_id", "text", (F.col("toxic") > 0).cast("int").alias("toxic")), "labelled-sample")
    sizes = {r["toxic"]: r["count"] for r in sample.groupBy("toxic").count().collect()}

    def words_of(columns):
        return {"toxic": columns["toxic"], "words": [list(set(WORDS(_lower(t)))) for t in columns["text"]]}

    words = map_rows(sample.select("text", "toxic"), "toxic int, words array<string>", words_of).select("toxic", F.explode("words").alias("word"))
    both = [F.count_if(F.col("toxic") == y).alias(name) for y, name in ((1, "toxic"), (0, "clean"))]
    word = F.concat(F.lit("<"), "word", F.lit(">"))
    parts = F.array_distinct(F.array(word, *(f(word, F.lit(n)) for n in PARTS for f in (F.left, F.right))))  # as word_features
    counts = words.groupBy("word").agg(*both).select(F.explode(parts).alias("feature"), "toxic", "clean").groupBy("feature")
    counts = counts.agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")).where("toxic >= 3")
    n_toxic, n_clean = sizes.get(1, 0), sizes.get(0, 0)
    telling = counts.where((F.col("toxic") >= n_toxic / 150) & (F.col("toxic") / max(1, n_toxic) >= 5 * (F.col("clean") + 1) / max(1, n_clean)))
    features = [r["feature"] for r in telling.orderBy(F.desc("toxic"), "feature").limit(max_features).collect()]
    column = {f: n for n, f in enumerate(features)}

    def looked_up(columns):
        return {n: columns[n] for n in ("doc_id", "toxic")} | {"held": [sentence_features(t, column) for t in columns["text"]]}

    kind = sample.schema["doc_id"].dataType.simpleString()
    documents = sorted(map(tuple, map_rows(sample, f"doc_id {kind}, toxic int, held array<array<int>>", looked_up).collect()))
    return fit_weights(features, [held for _, _, held in documents], [toxic for _, toxic, _ in documents])


def toxicity_of(model: SentenceModel) -> Callable[[str], Column]:
    """A column function: a text's ``score`` and its ``sentences`` scored 0.5 or more, with start and length in characters.

    NULL and empty texts score 0.
    """

    def values_of(texts: list[str | None]) -> list[dict]:
        return [
            {"score": score, "sentences": [{"start": a, "length": n, "score": p} for a, n, p in found if p >= 0.5]}
            for score, found in map(model.score, texts)
        ]

    return python_column("score double, sentences array<struct<start: int, length: int, score: double>>", values_of)


def score_toxicity(docs: DataFrame, model: SentenceModel, threshold: float = 0.7) -> DataFrame:
    """``doc_id, held_out, score, predicted, sentences`` for each row of ``docs`` (doc_id, text).

    Rows with a repeated or NULL ``doc_id`` keep a row each. Other columns are not read.
    """
    scored = docs.select("doc_id", toxicity_of(model)("text").alias("toxicity"))
    return scored.select(
        "doc_id",
        is_held_out(F.col("doc_id")).alias("held_out"),
        "toxicity.score",
        (F.col("toxicity.score") >= threshold).cast("int").alias("predicted"),
        "toxicity.sentences",
    )
