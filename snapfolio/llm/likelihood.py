"""Likelihood of texts under a subword lattice.

A word can be cut into the pieces of an existing vocabulary in many ways. The model adds up the
probabilities of them all, by a forward recursion in log space, instead of taking one. Pieces begin words or
continue them, so the ways of cutting a text are those of its words, and the log-probability of the text
is the sum over its words. Each different word therefore runs through the lattice once.

What the training texts teach enters in two places: the pieces' probabilities, and the words
themselves, which are one more way through their lattice, as probable as they are frequent.
"""

from __future__ import annotations

import math
import sys
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from snapfolio.session import materialize

cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Words with at least this share of all tokens go to every task: a million at most, whatever the
#: size of the corpus. They make up most of any text; the others are joined.
_COMMON = 1e-6
_START = "▁"  # how the vocabulary writes the beginning of a word
_END = b""  # the token after the last word of a text


def tokens(text: str | None) -> list[bytes]:
    """Words between ASCII blanks, ASCII letters in lower case, and the end of the text."""
    return [*(text or "").encode().lower().split(), _END]


class Lattice:
    """Pieces with their log-probabilities, and the probability of a word over all ways to cut it."""

    def __init__(self, vocabulary: bytes, uses: Sequence[int]):
        """``uses`` counts each piece; all count one more, so every word has a way through."""
        processor = SentencePieceProcessor(model_proto=vocabulary)
        logs = (np.log(np.asarray(uses) + 1.0) - math.log(sum(uses) + len(uses))).tolist()
        self.pieces: dict[str, float] = {}
        self.bytes = [-math.inf] * 256
        for i, log in enumerate(logs):
            piece = processor.id_to_piece(i)
            if processor.is_byte(i):
                self.bytes[int(piece[1:-1], 16)] = log
            elif not processor.is_control(i) and not processor.is_unknown(i):
                self.pieces[piece] = log
        self.end = logs[processor.eos_id()]
        for piece in list(self.pieces):
            for n in range(1, len(piece)):
                self.pieces.setdefault(piece[:n], -math.inf)  # no piece, but longer ones begin so

    def log_probability(self, word: str) -> float:
        """Log of the summed probabilities of all ways to cut ``word``; for an empty one, of the end."""
        if not word:
            return self.end
        text, pieces = _START + word, self.pieces
        reached = [-math.inf] * (len(text) + 1)
        reached[0] = 0.0
        for i, letter in enumerate(text):
            ways = [(i + 1, sum(self.bytes[b] for b in letter.encode()))]  # spelled, which any letter can be
            for j in range(i + 1, len(text) + 1):
                log = pieces.get(text[i:j])
                if log is None:
                    break
                if log > -math.inf:
                    ways.append((j, log))
            for j, log in ways:
                way, other = reached[i] + log, reached[j]
                high, low = (way, other) if way > other else (other, way)
                reached[j] = high + math.log1p(math.exp(low - high))
        return reached[-1]


@dataclass
class WordModel:
    """``words`` holds each ``word`` of the corpus with its ``uses`` in training and everywhere (``all_uses``),
    and the log10 probabilities that smoothed counts (``base``) and the lattice (``score``) give it."""

    words: DataFrame
    train_tokens: int
    all_tokens: int


def _counted_words(docs: DataFrame) -> DataFrame:
    """Every different word with its number of uses in all documents and in those that train."""

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sides = {True: Counter(), False: Counter()}
            for text, trains in zip(batch["text"], batch["trains"]):
                sides[bool(trains)].update(tokens(text))
            for trains, words in sides.items():
                n = np.array(list(words.values()), np.int64)
                yield pd.DataFrame({"word": list(words), "uses": n * trains, "all_uses": n})

    parts = docs.select("text", "trains").mapInPandas(counted, "word binary, uses long, all_uses long")
    return parts.groupBy("word").agg(F.sum("uses").alias("uses"), F.sum("all_uses").alias("all_uses"))


def _piece_uses(words: DataFrame, vocabulary: bytes) -> list[int]:
    """How often the vocabulary's own way of cutting uses each piece, each different word counting
    once, since the pieces are there for words that are new."""
    size = SentencePieceProcessor(model_proto=vocabulary).get_piece_size()

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        processor, total = SentencePieceProcessor(model_proto=vocabulary), np.zeros(size, np.int64)
        for batch in batches:
            cut = processor.encode([w.decode() for w in batch["word"]], num_threads=1)
            total += np.bincount([i for word in cut for i in (word or [processor.eos_id()])], minlength=size)
        used = np.flatnonzero(total)
        yield pd.DataFrame({"piece": used, "n": total[used]})

    uses = [0] * size
    for row in words.select("word").mapInPandas(counted, "piece long, n long").groupBy("piece").agg(F.sum("n").alias("n")).collect():
        uses[row["piece"]] = row["n"]
    return uses


def fit_words(docs: DataFrame, vocabulary_file: str) -> WordModel:
    """Learn from the rows of ``docs`` (``text``, ``trains``) whose ``trains`` is true.

    ``vocabulary_file`` is a SentencePiece model; the driver reads it and sends it along.
    Words of the other rows are in the model too, without uses.
    """
    with open(vocabulary_file, "rb") as f:
        vocabulary = f.read()
    counts = materialize(_counted_words(docs))
    once, twice = F.count_if(F.col("uses") == 1), F.count_if(F.col("uses") == 2)
    known = F.count_if(F.col("uses") > 0)
    n, everywhere, size, n1, n2 = (x or 0 for x in counts.agg(F.sum("uses"), F.sum("all_uses"), known, once, twice).first())
    lattice = Lattice(vocabulary, _piece_uses(counts.where("uses > 0"), vocabulary))
    # Each known word gives up a part of its count, which goes to the pieces.
    discount = n1 / (n1 + 2 * n2) if n1 and n2 else 0.5
    left = discount * size / n if n else 1.0

    @F.pandas_udf("double")
    def scored(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for words, uses in batches:
            pieces = np.array([lattice.log_probability(w.decode()) for w in words])
            whole = np.maximum(uses.to_numpy() - discount, 0) / max(n, 1)
            with np.errstate(divide="ignore"):
                yield pd.Series(np.logaddexp(np.log(whole), math.log(left) + pieces) / math.log(10))

    base = F.log10((F.col("uses") + 1.0) / (n + 1.0 * (size + 1)))
    return WordModel(materialize(counts.select("*", base.alias("base"), scored("word", "uses").alias("score"))), n, everywhere)


def text_likelihoods(docs: DataFrame, model: WordModel) -> DataFrame:
    """Every row of ``docs``, without its text, in ``row``, with ``n_tokens``, ``n_known`` of them seen
    in training, and the log10 probabilities ``base_score`` and ``score`` of the whole text.

    The texts must be among those that :func:`fit_words` read. Missing and empty texts are one
    token, the end. Rows are scored one by one, also where they repeat an id.
    """
    common = F.col("all_uses") >= model.all_tokens * _COMMON
    near = {bytes(r["word"]): (r["uses"] > 0, r["base"], r["score"]) for r in model.words.where(common).collect()}

    @F.pandas_udf("n_tokens long, n_known long, base_score double, score double, rare array<binary>")
    def looked_up(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            rows = []
            for text in texts:
                found = tokens(text)
                rare, seen, base, score = [], 0, 0.0, 0.0
                for word, n in Counter(found).items():
                    if known := near.get(word):
                        seen += n * known[0]
                        base += n * known[1]
                        score += n * known[2]
                    else:
                        rare += [word] * n
                rows.append((len(found), seen, base, score, rare))
            yield pd.DataFrame(rows, columns=["n_tokens", "n_known", "base_score", "score", "rare"])

    others = F.struct(*[F.col(c) for c in docs.columns if c != "text"]).alias("row")
    parts = materialize(docs.select(F.monotonically_increasing_id().alias("key"), others, looked_up("text").alias("near")))
    far = model.words.where(~common).select("word", (F.col("uses") > 0).cast("long").alias("n_known"), "base", "score")
    rare = parts.select("key", F.explode("near.rare").alias("word")).join(far, "word")
    rare = rare.groupBy("key").agg(*[F.sum(c).alias(c) for c in ("n_known", "base", "score")])

    def both(near: str, far: str) -> Column:
        return F.col(f"near.{near}") + F.coalesce(F.col(far), F.lit(0))

    return parts.join(rare, "key", "left").select(
        "row",
        "near.n_tokens",
        both("n_known", "n_known").alias("n_known"),
        both("base_score", "base").alias("base_score"),
        both("score", "score").alias("score"),
    )
