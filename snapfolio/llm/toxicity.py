"""Toxicity categories by a chain of linear classifiers.

The categories are predicted one after another. Each model sees which telling words and word
beginnings a text holds, and the probabilities of the categories before it. In training these
come from models that did not see the text, as they will in use.
"""

from __future__ import annotations

import sys
import zlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapfolio.session import materialize

cloudpickle.register_pickle_by_value(sys.modules[__name__])

_MARKS = ".,;:!?\"'()[]"
_REMEMBERED = 400_000


def word_features(word: str) -> set[int]:
    """Hashes of a word without its punctuation, and of its beginnings, which inflected forms share."""
    word = word.strip(_MARKS)
    parts = {word, *(word[:n] + "*" for n in (4, 5, 6) if len(word) >= n)} if word else ()
    return {zlib.crc32(p.encode()) for p in parts}


def text_features(text: str | None) -> np.ndarray:
    """The different features of a text, in order."""
    found: set[int] = set()
    for word in set((text or "").lower().split()):
        found |= word_features(word)
    return np.array(sorted(found), np.uint32)


@dataclass
class Link:
    """One model of the chain: its features, their weights, those of earlier categories, and a bias."""

    features: np.ndarray
    weights: np.ndarray
    earlier: np.ndarray
    bias: float


def _telling(texts: DataFrame, categories: int, most: int) -> list[list[int]]:
    """For each category, the features whose presence goes most with it, by how far the number
    of its texts that hold them deviates from its share."""
    labels = [f"y{i}" for i in range(categories)]
    total = texts.agg(F.count("*").alias("n"), *[F.avg(y).alias(y) for y in labels]).first()
    found = texts.select(*labels, F.explode("features").alias("feature")).groupBy("feature")
    counts = materialize(found.agg(F.count("*").alias("n"), *[F.sum(y).alias(y) for y in labels]))
    chosen = []
    for y in labels:
        share = total[y] or 0.0
        deviation = F.abs(F.col(y) - F.col("n") * share) / F.sqrt(F.col("n") * share * (1 - share) + 1)
        chosen.append(sorted(r["feature"] for r in counts.orderBy(deviation.desc(), "feature").limit(most).collect()))
    return chosen


def _logistic(x: np.ndarray, y: np.ndarray, ridge: float = 0.1, steps: int = 12) -> np.ndarray:
    """Weights of a ridge-penalised logistic regression by Newton's method; the last is free."""
    w, penalty = np.zeros(x.shape[1]), np.r_[np.full(x.shape[1] - 1, ridge), 1e-6]
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x.T * (p * (1 - p))) @ x + np.diag(penalty), x.T @ (p - y) + penalty * w)
        w -= step
        if np.abs(step).max() < 1e-4:
            break
    return w


def _probability(x: np.ndarray, w: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))


def labelled_sample(docs: DataFrame, labels: DataFrame, most_rows: int = 20_000) -> DataFrame:
    """The texts of about ``most_rows`` labelled documents, with the columns of ``labels``.

    ``labels`` has one row for each ``doc_id``. The sample is drawn from it by a hash of the id before it
    meets the documents, so it is small enough to be sent to all of them and no text is
    shuffled that it does not hold.
    """
    labels = labels.dropna().dropDuplicates(["doc_id"])
    share = min(1.0, most_rows / max(labels.count(), 1))
    chosen = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))
    return materialize(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id"))


def fit_chain(
    labelled: DataFrame, categories: Sequence[str], most_rows: int = 20_000, most_features: int = 250, folds: int = 3
) -> list[Link]:
    """Learn the chain from rows of ``text`` and one 0/1 column for each category, in that order.

    Rows with a missing text or label are ignored, and equal rows count once. About ``most_rows``
    different rows, spread by a hash of the text, are fitted on the driver as hashed features, so
    neither memory nor time there grows with the table. Each category's model sees the
    ``most_features`` features that go most with it and knows no others; with more of them it
    knows rarer words, and fitting takes longer.
    """
    usable = labelled.select("text", *[F.col(c).cast("int").alias(f"y{i}") for i, c in enumerate(categories)])
    for column in usable.columns:
        usable = usable.where(F.col(column).isNotNull())
    share = min(1.0, most_rows / max(usable.agg(F.approx_count_distinct(F.xxhash64("*"))).first()[0], 1))
    sample = usable.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < int(share * 1_000_000)).distinct()

    def featured(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch.drop(columns="text").assign(features=[text_features(t).astype(np.int64) for t in batch["text"]])

    ys = ", ".join(f"y{i} int" for i in range(len(categories)))
    texts = materialize(sample.mapInPandas(featured, f"{ys}, features array<long>"))
    telling = _telling(texts, len(categories), most_features)
    every = sorted(set().union(*telling))

    def present(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch.assign(features=[np.isin(every, f).tobytes() for f in batch["features"]])

    # The driver gets one byte for each row and telling feature, whatever the texts hold.
    data = texts.mapInPandas(present, f"{ys}, features binary").toPandas()
    held = np.frombuffer(b"".join(data["features"]), bool).reshape(len(data), len(every))
    fold = np.arange(len(data)) % folds
    earlier = np.zeros((len(data), 0))
    chain = []
    for i in range(len(categories)):
        y = data[f"y{i}"].to_numpy(float)
        chosen = telling[i]
        x = np.hstack([held[:, np.searchsorted(every, chosen)].astype(float), earlier, np.ones((len(data), 1))])
        w = _logistic(x, y) if len(data) else np.zeros(x.shape[1])
        chain.append(Link(np.array(chosen, np.int64), w[: len(chosen)], w[len(chosen) : -1], float(w[-1])))
        unseen = np.zeros(len(data))
        for f in range(folds):
            if (fold == f).any() and (fold != f).any():
                unseen[fold == f] = _probability(x[fold == f], _logistic(x[fold != f], y[fold != f]))
        earlier = np.hstack([earlier, unseen[:, None]])
    return chain


def predict_chain(chain: list[Link], text: Column) -> Column:
    """An array with the probability of each category in turn; missing texts count as empty."""

    @F.pandas_udf("array<double>")
    def probabilities(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        weight: dict[int, np.ndarray] = {}
        for i, link in enumerate(chain):
            for f, w in zip(link.features.tolist(), link.weights):
                weight.setdefault(f, np.zeros(len(chain)))[i] = w
        telling: dict[str, list[int]] = {}

        def score(text: str | None) -> list[float]:
            found: set[int] = set()
            for word in set((text or "").lower().split()):
                hits = telling.get(word)
                if hits is None:
                    if len(telling) >= _REMEMBERED:
                        telling.clear()
                    hits = telling[word] = [f for f in word_features(word) if f in weight]
                found.update(hits)
            sums = sum((weight[f] for f in sorted(found)), np.zeros(len(chain)))
            p: list[float] = []
            for link, s in zip(chain, sums):
                z = s + link.bias + float(np.dot(link.earlier, p))
                p.append(float(1 / (1 + np.exp(-np.clip(z, -30, 30)))))
            return p

        for texts in batches:
            yield pd.Series([score(t) for t in texts])

    return probabilities(text)
