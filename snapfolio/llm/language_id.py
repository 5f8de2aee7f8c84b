"""Language identification by the nearest of several centroids per language.

A text becomes a vector of hashed letter trigrams, weighted by inverse document frequency
and scaled to length one. Each language is a few clusters of such vectors, since one language
may be written in several ways. A text takes the language of the centroid with the largest
cosine; one further from it than nearly all texts of that cluster is marked as rejected.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Texts that cannot be identified: missing, or without any letter.
UNKNOWN = "und"
DIMENSIONS = 4096
_CHUNK = 1 << 20
#: Bytes as they count: ASCII letters, and all parts of other characters; the rest is blank.
_FOLD = bytes(b if b >= 128 or chr(b).isalpha() else 32 for b in range(256))


def trigram_counts(text: str | None) -> np.ndarray:
    """Counts of the hashed byte trigrams of the lower-cased words of a text."""
    counts = np.zeros(DIMENSIONS, np.int64)
    folded = b" " + b" ".join((text or "").lower().encode().translate(_FOLD).split()) + b" "
    for i in range(0, len(folded) - 2, _CHUNK):
        b = np.frombuffer(folded[i : i + _CHUNK + 2], np.uint8).astype(np.uint32)
        code = (b[:-2] << 16 | b[1:-1] << 8 | b[2:]) * np.uint32(2654435761)
        counts += np.bincount(code >> 20, minlength=DIMENSIONS)
    return counts


def _vectors(texts: pd.Series, idf: np.ndarray) -> np.ndarray:
    rows = np.empty((len(texts), DIMENSIONS), np.float32)
    for i, text in enumerate(texts):
        rows[i] = np.log1p(trigram_counts(text)) * idf
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-9)


def _document_frequencies(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    found = np.zeros(DIMENSIONS, np.int64)
    for batch in batches:
        for text in batch["text"]:
            found += trigram_counts(text) > 0
    yield pd.DataFrame({"feature": np.arange(DIMENSIONS), "texts": found})


def _clusters(vectors: np.ndarray, k: int, rounds: int = 10) -> tuple[np.ndarray, np.ndarray]:
    """Centroids by spherical k-means from far-apart starts, and each vector's cluster."""
    centers = vectors.mean(axis=0, keepdims=True)
    while len(centers) < min(k, len(vectors)):
        farthest = (vectors @ centers.T).max(axis=1).argmin()
        centers = np.vstack([centers, vectors[farthest]])
    for _ in range(rounds):
        centers /= np.maximum(np.linalg.norm(centers, axis=1, keepdims=True), 1e-9)
        nearest = (vectors @ centers.T).argmax(axis=1)
        for c in np.unique(nearest):
            centers[c] = vectors[nearest == c].mean(axis=0)
    centers /= np.maximum(np.linalg.norm(centers, axis=1, keepdims=True), 1e-9)
    return centers, (vectors @ centers.T).argmax(axis=1)


@dataclass
class LanguageModel:
    """Centroids with their languages, and the least cosine that each accepts."""

    idf: np.ndarray
    centroids: np.ndarray
    languages: list[str]
    least: np.ndarray


def fit_languages(labelled: DataFrame, per_language: int = 400, clusters: int = 4) -> LanguageModel:
    """Learn centroids from rows of ``text`` and ``lang``; rows that lack either are ignored.

    Document frequencies come from all rows. Clusters come from ``per_language`` different texts of each
    language, those with the smallest hash, one task for each language.
    """
    labelled = labelled.select("text", "lang").where("text is not null and lang is not null")
    counted = labelled.select("text").mapInPandas(_document_frequencies, "feature int, texts long")
    found = np.ones(DIMENSIONS)
    for row in counted.groupBy("feature").agg(F.sum("texts").alias("texts")).collect():
        found[row["feature"]] += row["texts"]
    idf = (np.log((labelled.count() + 2) / found) + 0.05).astype(np.float32)

    def cluster(texts: pd.DataFrame) -> pd.DataFrame:
        vectors = _vectors(texts["text"], idf)
        centers, own = _clusters(vectors, clusters)
        cosine = (vectors * centers[own]).sum(axis=1)
        used = np.unique(own)
        least = [float(np.quantile(cosine[own == c], 0.01)) * 0.9 for c in used]
        return pd.DataFrame({"lang": texts["lang"].iloc[0], "centroid": list(centers[used]), "least": least})

    hashed = labelled.withColumn("hash", F.xxhash64("text"))
    place = F.row_number().over(Window.partitionBy("lang").orderBy("hash"))
    chosen = hashed.select("lang", "hash").distinct().withColumn("place", place).where(F.col("place") <= per_language)
    sample = hashed.join(F.broadcast(chosen), ["lang", "hash"]).select("lang", "text").distinct()
    learned = (
        sample.select("lang", "text")
        .groupBy("lang")
        .applyInPandas(cluster, "lang string, centroid array<float>, least double")
        .toPandas()
        .sort_values("lang", kind="stable")
    )
    centroids = np.array(learned["centroid"].tolist(), np.float32).reshape(-1, DIMENSIONS)
    return LanguageModel(idf, centroids, learned["lang"].tolist(), learned["least"].to_numpy())


def identify(model: LanguageModel, text: Column) -> Column:
    """A struct of ``lang``, ``score`` (the cosine, 0 to 1) and ``rejected`` for a text column.

    ``lang`` is the nearest language even where the distance rejects it, so callers choose
    whether to trust it. Missing texts, texts without a letter, and all texts under a model
    that learned nothing, are ``und`` with score 0 and rejected.
    """

    @F.pandas_udf("lang string, score double, rejected boolean")
    def nearest(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            lang, score, rejected = [], [], []
            for i in range(0, len(texts), 256):
                cosine = _vectors(texts.iloc[i : i + 256], model.idf) @ model.centroids.T
                best = cosine.argmax(axis=1)
                top = np.clip(cosine[np.arange(len(best)), best], 0, 1)
                lang += [model.languages[b] for b in best]
                score += top.tolist()
                rejected += (top < model.least[best]).tolist()
            yield pd.DataFrame({"lang": lang, "score": score, "rejected": rejected})

    unknown = F.struct(F.lit(UNKNOWN).alias("lang"), F.lit(0.0).alias("score"), F.lit(True).alias("rejected"))
    if not model.languages:
        return unknown
    return F.when(F.coalesce(text.rlike(r"\p{L}"), F.lit(False)), nearest(text)).otherwise(unknown)
