"""Text quality learned from good examples and plain web text.

Good documents are easy to name, bad ones come in more kinds than anyone lists.
So the model sees trusted good documents and unlabelled ones, of which most are
good too. What the unlabelled ones would cost if all of them were bad, less what
their good share accounts for, estimates the cost of the bad ones; it is never
allowed to fall below zero, where it would only reward overfitting. The good share is
estimated from the scores themselves: among the best-scored documents all are good.

The model sees how characters follow each other by kind and how words and lines
repeat, not which words there are, so it holds for any language.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .texts import is_held_out, labelled_sample, map_rows

#: The kinds of characters; all other ASCII is a kind, and so is what is not ASCII.
KINDS = [b" ", b"\n\r\t\v\f", b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b".,;:?'\"()-", b"!"]
_KIND = np.full(256, len(KINDS), np.uint8)
_KIND[128:] = len(KINDS) + 1
for _n, _bytes in enumerate(KINDS):
    _KIND[list(_bytes)] = _n
N_KINDS = len(KINDS) + 2
HELD_OUT = (5, 0)


def text_features(text: str | None) -> np.ndarray:
    """How often each kind of character follows each other kind, and how much repeats."""
    data = (text or "").encode()
    kinds = _KIND[np.frombuffer(data, np.uint8)].astype(np.int64)
    pairs = np.bincount(kinds[:-1] * N_KINDS + kinds[1:], minlength=N_KINDS**2) if len(kinds) > 1 else np.zeros(N_KINDS**2)
    words, lines = data.split(), data.split(b"\n")
    n = max(1, len(words))
    again = sum(map(bytes.__eq__, words, words[1:])) / n
    shape = [np.log1p(len(words)), len(data) / n / 10, len(set(words)) / n**0.8, again, 1 - len(set(lines)) / len(lines)]
    return np.concatenate([np.log1p(1000 * pairs / max(1, len(kinds))), shape]).astype(np.float32)


@dataclass
class QualityModel:
    mean: np.ndarray
    scale: np.ndarray
    hidden: np.ndarray
    out: np.ndarray
    prior: float

    def scores(self, features: np.ndarray) -> np.ndarray:
        """The probability that each text is good."""
        return _sigmoid(_forward((features - self.mean) / self.scale, self.hidden, self.out)[1])


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _forward(x: np.ndarray, hidden: np.ndarray, out: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    inner = np.tanh(x @ hidden[1:] + hidden[0])
    return inner, inner @ out[1:] + out[0]


def _minimise(good: np.ndarray, web: np.ndarray, prior: float, units: int = 16, steps: int = 600, decay: float = 1e-3) -> tuple[np.ndarray, np.ndarray]:
    """Weights with the least non-negative risk, by gradient steps over all examples."""
    rng = np.random.default_rng(0)
    x = np.vstack([good, web])
    weights = [rng.normal(0, x.shape[1] ** -0.5, (x.shape[1] + 1, units)), rng.normal(0, units**-0.5, units + 1)]
    moments = [(np.zeros_like(w), np.zeros_like(w)) for w in weights]
    n = len(good)
    for step in range(1, steps + 1):
        inner, logit = _forward(x, *weights)
        p = _sigmoid(logit)
        as_bad = np.logaddexp(0, logit)  # what each text costs if it is bad
        slope = np.empty(len(x))
        if as_bad[n:].mean() - prior * as_bad[:n].mean() >= 0:
            slope[:n] = prior * (p[:n] - 1 - p[:n]) / n
            slope[n:] = p[n:] / len(web)
        else:  # climb back until the cost of the bad ones is possible again
            slope[:n] = prior * p[:n] / n
            slope[n:] = -p[n:] / len(web)
        back = slope[:, None] * weights[1][1:] * (1 - inner**2)
        slopes = [np.vstack([back.sum(axis=0), x.T @ back]), np.concatenate([[slope.sum()], inner.T @ slope])]
        for w, g, (m, v) in zip(weights, slopes, moments):
            g += decay * w
            m += 0.1 * (g - m)
            v += 0.01 * (g * g - v)
            w -= 0.01 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
    return weights[0], weights[1]


def good_share(good: np.ndarray, web: np.ndarray) -> float:
    """The share of good documents among ``web``, from the scores of both.

    Above any score, web text holds at least the share of all good documents
    that the good examples have there. The bound is closest where no bad document scores as
    high; a margin keeps small numbers from deciding.
    """
    cuts = np.quantile(good, np.linspace(0.05, 0.9, 50))
    of_good, of_web = ((x[:, None] >= cuts).mean(axis=0) for x in (good, web))
    margin = np.sqrt(np.log(100) / 2) * (len(good) ** -0.5 + len(web) ** -0.5)
    best = np.argmin((of_web + margin) / of_good)
    return float(np.clip(of_web[best] / of_good[best], 0.05, 0.99))


def train(good: np.ndarray, web: np.ndarray, rounds: int = 3) -> QualityModel | None:
    """A model from the features of good documents and of web text, or None without either.

    The good share is estimated on examples that the model it is estimated with has not seen.
    """
    if not len(good) or not len(web):
        return None
    mean, scale = web.mean(axis=0), web.std(axis=0) + 1e-2
    good, web = (good - mean) / scale, (web - mean) / scale
    prior = 0.5
    for _ in range(rounds if min(len(good), len(web)) >= 20 else 0):
        model = _minimise(good[::2], web[::2], prior)
        prior = good_share(_forward(good[1::2], *model)[1], _forward(web[1::2], *model)[1])
    return QualityModel(mean, scale, *_minimise(good, web, prior), prior)


def _with_features(docs: DataFrame) -> DataFrame:
    def rows_of(columns):
        return {"features": [text_features(t) for t in columns["text"]]}

    return map_rows(docs.select("text"), "features array<float>", rows_of)


def fit_quality(docs: DataFrame, labels: DataFrame, per_kind: int = 4000) -> QualityModel | None:
    """Train on about ``per_kind`` documents labelled good and as many of all documents, none of them held out.

    Only the features of the sample reach the driver. Of several labels for one
    id the smallest counts. Rows without an id teach nothing.
    """
    learnable = ~is_held_out(F.col("doc_id"), *HELD_OUT)
    good = labels.where(learnable).groupBy("doc_id").agg(F.min("quality").alias("quality")).where("quality = 1")
    good = F.broadcast(labelled_sample(good, "quality", per_kind))  # bounded by per_kind
    web = labelled_sample(docs.select("doc_id", "text", F.lit(0).alias("quality")).where(learnable), "quality", per_kind)
    samples = []
    for rows in (docs.select("doc_id", "text").join(good.select("doc_id"), "doc_id"), web):
        samples.append(np.array(sorted(r["features"] for r in _with_features(rows).collect())))
    return train(*samples)


def score_quality(docs: DataFrame, model: QualityModel | None, threshold: float = 0.3) -> DataFrame:
    """``doc_id, held_out, score, predicted`` for each row of ``docs`` (doc_id, text).

    NULL texts score like empty ones. Without a model every text scores 0.5.
    Rows with a repeated or NULL ``doc_id`` keep a row each. Other columns are not read.
    """

    def rows_of(columns):
        texts = columns["text"]
        scores = model.scores(np.stack([text_features(t) for t in texts])) if model else np.full(len(texts), 0.5)
        return {"doc_id": columns["doc_id"], "score": scores}

    kind = docs.schema["doc_id"].dataType.simpleString()
    return map_rows(docs.select("doc_id", "text"), f"doc_id {kind}, score double", rows_of).select(
        "doc_id", is_held_out(F.col("doc_id"), *HELD_OUT).alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted")
    )
