"""Language identification by the nearest centroid.

A text becomes a vector of letter trigrams, weighted by how rare they are and
scaled to length one. Each language is described by several centroids, found by
clustering its own texts, since one language may be written in several ways. A
text gets the language of the closest centroid; if even that one is farther
away than nearly all of its own texts were, the match is marked as rejected.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .texts import is_held_out, labelled_sample, map_rows

BINS = 4096  # trigrams are hashed into so many places
_NO_LETTERS = regex.compile(r"\P{L}+")  # numerals such as ½ or Ⅷ are no letters
HAS_LETTER = regex.compile(r"\p{L}").search
UNKNOWN = "und"


def trigram_counts(text: str) -> np.ndarray:
    """Hashed counts of letter trigrams; anything between letters counts as one space."""
    points = np.frombuffer(f" {_NO_LETTERS.sub(' ', text.lower())} ".encode("utf-32-le"), np.uint32).astype(np.uint64)
    if len(points) < 3:
        return np.zeros(BINS, np.float32)
    mixed = (points[:-2] * 0x9E3779B1 + points[1:-1] * 0x85EBCA77 + points[2:] * 0xC2B2AE3D) * np.uint64(0x9E3779B97F4A7C15)
    return np.bincount((mixed >> np.uint64(52)).astype(np.int64), minlength=BINS).astype(np.float32)


@dataclass
class LanguageModel:
    languages: list[str]  # of each centroid
    centroids: np.ndarray
    least: np.ndarray  # cosine below which a match is rejected
    rarity: np.ndarray

    def vectors(self, texts: list[str]) -> np.ndarray:
        return _scaled(np.log1p(np.stack([trigram_counts(t) for t in texts])) * self.rarity)


def _scaled(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-12)


def _clusters(x: np.ndarray, k: int, rounds: int = 10) -> tuple[np.ndarray, np.ndarray]:
    """Centroids by cosine, and the one each row belongs to. Starts from rows far from each other."""
    centroids = _scaled(x.mean(axis=0, keepdims=True))
    while len(centroids) < min(k, len(x)):
        centroids = np.vstack([centroids, x[(x @ centroids.T).max(axis=1).argmin()]])
    for _ in range(rounds):
        own = (x @ centroids.T).argmax(axis=1)
        centroids = _scaled(np.stack([x[own == c].mean(axis=0) if (own == c).any() else centroids[c] for c in range(len(centroids))]))
    return centroids, (x @ centroids.T).argmax(axis=1)


def train(counts: np.ndarray, langs: list[str], clusters: int = 3) -> LanguageModel | None:
    """A model of the languages in ``langs`` from the trigram counts of a text in each, or None without any text."""
    if not langs:
        return None
    rarity = (np.log((1 + len(langs)) / (1 + (counts > 0).sum(axis=0))) + 1).astype(np.float32)
    x = _scaled(np.log1p(counts) * rarity)
    names, parts, least = [], [], []
    for lang in sorted(set(langs)):
        own = x[np.array([y == lang for y in langs])]
        centroids, member = _clusters(own, clusters)
        near = (own * centroids[member]).sum(axis=1)
        names += [lang] * len(centroids)
        parts.append(centroids)
        least += [float(np.quantile(near[member == c], 0.01)) if (member == c).any() else 1.0 for c in range(len(centroids))]
    return LanguageModel(names, np.vstack(parts), np.array(least), rarity)


def fit_languages(docs: DataFrame, per_language: int = 1000, clusters: int = 3) -> LanguageModel | None:
    """Train on a bounded sample: about ``per_language`` documents of each language, none of them held out.

    Rows without an id, a language or a letter in their text teach nothing. The
    driver gets the trigram counts of the sample, not its texts.
    """
    rows = docs.select("doc_id", "text", "lang").where(~is_held_out(F.col("doc_id")) & F.col("text").isNotNull())

    def rows_of(columns):
        out = {"lang": [], "bins": [], "counts": []}
        for text, lang in zip(columns["text"], columns["lang"]):
            if HAS_LETTER(text):
                counts = trigram_counts(text)
                for name, value in zip(out, (lang, bins := np.flatnonzero(counts), counts[bins])):
                    out[name].append(value)
        return out

    sample = map_rows(labelled_sample(rows, "lang", per_language).select("text", "lang"), "lang string, bins array<int>, counts array<float>", rows_of)
    sample = sorted(map(tuple, sample.collect()))
    counts = np.zeros((len(sample), BINS), np.float32)
    for own, (_, bins, found) in zip(counts, sample):
        own[bins] = found
    return train(counts, [lang for lang, _, _ in sample], clusters)


def predict_languages(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """``doc_id, held_out, lang_pred, score, rejected`` for each row of ``docs`` (doc_id, text).

    The score is the cosine to the nearest centroid. NULL texts, texts without
    a letter and all texts under an empty model are ``und`` with score 0, and
    rejected. Ties go to the language first in the alphabet. Rows with a
    repeated or NULL ``doc_id`` keep a row each. Other columns are not read.
    """

    def rows_of(columns: dict[str, list]) -> dict[str, list]:
        n = len(columns["text"])
        out = {"doc_id": columns["doc_id"], "lang_pred": [UNKNOWN] * n, "score": [0.0] * n, "rejected": [True] * n}
        known = [i for i, t in enumerate(columns["text"]) if model and t and HAS_LETTER(t)]
        if known:
            cosines = model.vectors([columns["text"][i] for i in known]) @ model.centroids.T
            for i, best, row in zip(known, cosines.argmax(axis=1), cosines):
                out["lang_pred"][i] = model.languages[best]
                out["score"][i] = min(1.0, max(0.0, float(row[best])))
                out["rejected"][i] = bool(row[best] < model.least[best])
        return out

    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, lang_pred string, score double, rejected boolean"
    return map_rows(docs.select("doc_id", "text"), schema, rows_of).select(
        "doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score", "rejected"
    )
