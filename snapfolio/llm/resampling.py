"""Importance resampling: drawing the documents that look most like a target collection.

Words and runs of words are hashed into a fixed number of buckets. A bucket that is fuller in the
target than in the documents gains, and a document's weight is the sum of its buckets' gains. Noise
from a hash of each document's id turns the highest sums into a draw without replacement, in which
a document's chance grows with its weight.
"""

from __future__ import annotations

import sys
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Regex, pre_tokenizers

from snapfolio.operators.ranking import global_row_number
from snapfolio.session import materialize

cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Letters, digits and everything outside ASCII; texts have their ASCII capitals lowered before.
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_REMEMBERED = 400_000


class _Buckets(dict):
    """The bucket of each feature met so far."""

    def __init__(self, buckets: int):
        super().__init__()
        self.buckets = buckets

    def __missing__(self, feature: str) -> int:
        if len(self) >= _REMEMBERED:
            self.clear()
        bucket = self[feature] = zlib.crc32(feature.encode()) % self.buckets
        return bucket


def hashed_features(text: Column, max_words: int, buckets: int) -> Column:
    """``words``, the number of words of a text, and ``features``, the buckets of all its runs of one
    to ``max_words`` words as packed 32-bit numbers."""

    @F.pandas_udf("words long, features binary")
    def hashed(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        split = pre_tokenizers.Split(Regex(WORD), "removed", invert=True)
        bucket_of = _Buckets(buckets)
        for texts in batches:
            counts, packed = [], []
            for text in texts:
                lowered = (text or "").encode().lower().decode()  # bytes know ASCII capitals only
                spans = [span for _, span in split.pre_tokenize_str(lowered)]
                words = [lowered[a:b] for a, b in spans]
                found = [bucket_of[w] for w in words]
                for n in range(2, max_words + 1):
                    # A window over the spans is a run of words, whatever stands between them.
                    found += [bucket_of[" ".join(words[i : i + n])] for i in range(len(words) - n + 1)]
                counts.append(len(words))
                packed.append(np.array(found, np.uint32).tobytes())
            yield pd.DataFrame({"words": counts, "features": packed})

    return hashed(text)


def _histogram(hashed: DataFrame, buckets: int) -> np.ndarray:
    """How many features lie in each bucket. Each task adds up its own, so the driver gets one
    number for each bucket."""

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for packed in batch["features"]:
                total += np.bincount(np.frombuffer(packed, np.uint32), minlength=buckets)
        held = np.flatnonzero(total)
        yield pd.DataFrame({"bucket": held, "n": total[held]})

    sums = hashed.select("features").mapInPandas(counted, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    full = np.zeros(buckets, np.int64)
    for row in sums.collect():
        full[row["bucket"]] = row["n"]
    return full


def bucket_gains(documents: np.ndarray, target: np.ndarray) -> np.ndarray:
    """What a feature in each bucket adds to a weight: a thousand times the log of how much more often
    the target fills the bucket, each bucket counting one feature more than it has."""
    buckets = len(documents)
    in_target = (target + 1.0) * (documents.sum() + buckets)
    return np.floor(1000 * np.log(in_target / ((documents + 1.0) * (target.sum() + buckets)))).astype(np.int64)


def _noise(seed: int) -> Column:
    """A thousand times a standard Gumbel variable, drawn by a hash of seed and id."""
    key = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("row.doc_id").cast("string"), F.lit("")))
    h = F.conv(F.substring(F.sha2(key.cast("binary"), 256), 1, 8), 16, 10).cast("double")
    return F.floor(-1000 * F.log(-F.log((h + 0.5) / 4294967296.0)))


def resample(
    docs: DataFrame,
    target: DataFrame,
    percent: int = 10,
    max_words: int = 1,
    buckets: int = 10_000,
    min_words: int = 20,
    seed: int = 2024,
) -> DataFrame:
    """The draw of ``percent`` of the documents towards the texts of ``target``.

    Every row of ``docs`` is in ``row``, without its text, with ``n_features``, ``weight``,
    ``score`` and ``rank``. Only documents of ``min_words`` words or more take part. ``rank`` counts
    the drawn ones by falling score, equal scores by ``doc_id`` (missing ids last), and is null
    for all others. Missing texts have no words and weigh 0. Rows that repeat an id take part one by
    one, with the same noise. Texts are read and split once, however long they are; only their packed buckets are
    read again.
    """
    others = [F.col(c) for c in docs.columns if c != "text"]
    hashed = docs.select(F.struct(*others).alias("row"), hashed_features(F.col("text"), max_words, buckets).alias("h"))
    hashed = materialize(hashed.select("row", "h.words", "h.features"))
    wanted = target.select(hashed_features(F.col("text"), max_words, buckets).alias("h")).select("h.features")
    gains = bucket_gains(_histogram(hashed, buckets), _histogram(wanted, buckets))

    @F.pandas_udf("long")
    def weighed(features: pd.Series) -> pd.Series:
        return pd.Series([int(gains[np.frombuffer(f, np.uint32)].sum()) for f in features], dtype="int64")

    drawn = hashed.where(F.col("words") >= min_words).count() * percent // 100
    scored = hashed.select(
        "row",
        (F.col("words") >= min_words).alias("eligible"),
        (F.octet_length("features") / 4).cast("long").alias("n_features"),
        weighed("features").alias("weight"),
    ).withColumn("score", F.col("weight") + _noise(seed))
    order = [F.col("eligible").desc(), F.col("score").desc(), F.col("row.doc_id").asc_nulls_last()]
    placed = global_row_number(scored, order, "place")
    return placed.select("row", "n_features", "weight", "score", F.when(F.col("place") <= drawn, F.col("place")).alias("rank"))


def drawn_documents(docs: DataFrame, target: DataFrame, **options: int) -> DataFrame:
    """The rows of ``docs`` that :func:`resample` draws, with all columns. Rows that share an id
    stay together; those without one are left out."""
    drawn = resample(docs.select("doc_id", "text"), target, **options).where("rank is not null")
    return docs.join(drawn.select("row.doc_id"), "doc_id", "left_semi").select(docs.columns)
