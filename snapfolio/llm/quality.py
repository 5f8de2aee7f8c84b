"""Text quality as perplexity under an interpolated modified Kneser-Ney bigram model.

The model is trained on trusted texts and knows every word and bigram in them, however many
there are. It is a table that is joined with the documents and never gathered. For that, the
log-probability of a text is written as a sum over its words and bigrams: each word weighs what
backing off to it and from it costs, each seen bigram what it saves against backing off.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapfolio.llm.membership import bit_table, rows_among, with_possible
from snapfolio.session import materialize

_BLANKS = r"[\s\x1C-\x1F\x85\p{Z}]++"
#: The looks of words with at least this share of all places are told apart.
_COMMON = 1e-6
#: A text is judged as if so many words of usual perplexity came with it: a few rare words
#: alone don't condemn a short one.
USUAL_WORDS = 30


@dataclass
class KneserNey:
    """A bigram model: ``weights`` holds the ``weight`` and count ``n`` of each ``feature``, a
    hashed word or bigram, and ``looks`` those of words never seen, by :func:`_look`; the rarest
    looks weigh ``odd_look``. ``log_size`` is what a word never seen costs besides. ``counts`` has the
    features and counts alone, which take no join."""

    weights: DataFrame
    counts: DataFrame
    looks: DataFrame
    odd_look: float
    log_size: float
    places: int


def _often(places: int) -> float:
    """Words and bigrams that occur so often are broadcast: in a large model all with a five-millionth
    of its places, and never those that occur less than four times."""
    return max(places * _COMMON / 5, 4)


def _look(word: Column) -> Column:
    """A word with its letters as one a and its numbers as one 0, so that only its signs tell."""
    letters = F.regexp_replace(word, r"[\p{L}\p{M}]++(?:['’-][\p{L}\p{M}]++)*+", "a")
    return F.regexp_replace(letters, "0++(?:[.,:/-]0++)*+", "0")


def _places(texts: DataFrame) -> DataFrame:
    """Each row of ``texts`` once for every ``word`` and once for the end of its text, with the hashes
    ``first`` and ``second`` of the bigram that ends there.

    Words are lower-cased, with all digits as 0. The end of a text is also what its first word
    follows, so everything is the first of one bigram and the second of another. A word that
    repeats the one before it counts as another word, which trusted prose hardly ever has.
    """
    plain = F.translate(F.lower("text"), "123456789", "0" * 9)
    words = F.concat(F.array_remove(F.split(plain, _BLANKS), ""), F.array(F.lit("")))
    others = [c for c in texts.columns if c != "text"]
    # The outer form of the explode has no filter put before it, which would split all texts twice.
    rows = texts.select(*others, words.alias("words")).select("*", F.posexplode_outer("words").alias("at", "word"))

    def hashed(back: int) -> Column:
        word, before = (F.coalesce(F.get("words", F.col("at") - k), F.lit("")) for k in (back, back + 1))
        return F.when((word == before) & (word != ""), F.xxhash64(word, F.lit("again"))).otherwise(F.xxhash64(word))

    return rows.where("at > 0 or word != ''").select(*others, "word", hashed(1).alias("first"), hashed(0).alias("second"))


def _discounts(of_count: dict[int, int]) -> list[float]:
    """The three discounts, from how many bigrams occur once to four times."""
    n = [max(of_count.get(k, 0), 1) for k in range(1, 5)]
    y = n[0] / (n[0] + 2 * n[1])
    return [min(max(k - (k + 1) * y * n[k] / n[k - 1], 0.05), k - 0.05) for k in (1, 2, 3)]


def _with_word(pairs: DataFrame, words: DataFrame, of: str, value: str, common: Column) -> DataFrame:
    """``pairs`` with the ``value`` of the word in column ``of``. Common words are few enough to go to
    every task, so only the pairs of others are shuffled."""
    known = words.select(F.col("word").alias(of), value, common.alias("common"))
    near = pairs.join(F.broadcast(known.where("common").drop("common")), of, "left")
    far = near.where(F.col(value).isNull()).drop(value).join(known.where("not common").drop("common"), of)
    return near.where(F.col(value).isNotNull()).unionByName(far)


def fit_kneser_ney(docs: DataFrame, trusted: DataFrame) -> KneserNey:
    """Train on the documents whose ``doc_id`` is in ``trusted``."""
    number = F.xxhash64(F.col("doc_id").cast("string")).alias("number")
    texts = rows_among(docs.select("text", number), "number", trusted.where("doc_id is not null").select(number)).select("text")
    table = materialize(_places(texts).groupBy("first", "second").agg(F.count("*").alias("n")))
    of_count = {r["k"]: r["m"] for r in table.groupBy(F.least("n", F.lit(5)).alias("k")).agg(F.count("*").alias("m")).collect()}
    d1, d2, d3 = _discounts(of_count)
    discount = F.when(F.col("n") == 1, d1).when(F.col("n") == 2, d2).otherwise(d3)

    as_first = F.struct(F.col("first").alias("word"), "n", discount.alias("left"), F.lit(0).alias("follows"))
    as_second = F.struct(F.col("second").alias("word"), F.lit(0).cast("long").alias("n"), F.lit(0.0).alias("left"), F.lit(1).alias("follows"))
    sides = table.select(F.inline(F.array(as_first, as_second)))
    words = materialize(sides.groupBy("word").agg(F.sum("n").alias("n"), F.sum("left").alias("left"), (F.sum("follows") + 1).alias("follows")))
    totals = words.agg(F.sum("follows").alias("follows"), F.sum("n").alias("n")).first()
    size = (totals["follows"] or 0) + 1  # one for a word never seen

    saved = F.log1p((F.col("n") - discount) / (F.col("left") * F.col("follows") / size))
    places = totals["n"] or 0
    common = F.greatest("n", "follows") >= _often(places)
    pairs = _with_word(_with_word(table, words, "first", "left", common), words, "second", "follows", common)
    pairs = pairs.select(F.xxhash64("first", "second").alias("feature"), saved.alias("weight"), "n")
    single = words.select(F.col("word").alias("feature"), F.log(F.col("follows") * F.col("left") / F.col("n")).alias("weight"), "n")

    looks = _places(texts).where("word != ''").groupBy(_look(F.col("word")).alias("look")).agg(F.count("*").alias("n"))
    looks = materialize(looks.where(F.col("n") >= places * _COMMON).select("look", F.log(F.col("n") / places).alias("look_weight")))
    counts = words.select(F.col("word").alias("feature"), "n").union(table.select(F.xxhash64("first", "second"), "n"))
    return KneserNey(single.union(pairs), counts, looks, math.log(max(1 / (places + 1), _COMMON)), math.log(size), places)


def perplexities(docs: DataFrame, model: KneserNey, columns: Sequence[str] | None = None) -> DataFrame:
    """Every row of ``docs``, or the named columns of it, in ``row`` with its ``key``, its
    ``perplexity`` and number of ``words``, the end of the text among them; both are null for
    texts without words."""
    keyed = docs.select(F.struct(*(columns or ["*"])).alias("row"), "text", document_key(docs).alias("key"))
    features = _places(keyed.select("key", "text")).select(
        "key", "word", F.posexplode(F.array("second", F.xxhash64("first", "second"))).alias("pair", "feature")
    )
    common = F.col("n") >= _often(model.places)
    near = F.broadcast(model.weights.where(common).select("feature", F.col("weight").alias("near")))
    far = model.weights.where(~common).select("feature", "weight")
    look = F.when(F.col("near").isNull() & (F.col("pair") == 0) & (F.col("word") != ""), _look(F.col("word")))
    unseen = F.when(F.col("look").isNull(), 0.0).otherwise(F.coalesce("look_weight", F.lit(model.odd_look)))
    known = (
        with_possible(features.join(near, "feature", "left"), "feature", bit_table(model.counts.where(~common), "feature"))
        .withColumn("look", look)
        .join(F.broadcast(model.looks), "look", "left")
        .withColumn("unseen", unseen)
        .withColumn("far", F.col("near").isNull() & F.col("possible"))
    )
    copies = F.count_if((F.col("pair") == 0) & (F.col("word") == ""))  # rows that share a key; each ends once
    # Most of a text is common or surely new and adds up where the text is; only the rest is shuffled.
    here = F.when(~F.col("far"), F.coalesce("near", "unseen"))
    sums = known.groupBy("key").agg(F.sum(here).alias("weight"), F.sum(1 - F.col("pair")).alias("words"), copies.alias("copies"))
    rest = (
        known.where("far")
        .select("key", "feature", "unseen")
        .join(far, "feature", "left")
        .groupBy("key")
        .agg(F.sum(F.coalesce("weight", "unseen")).alias("weight"), F.lit(0).cast("long").alias("words"), F.lit(0).cast("long").alias("copies"))
    )
    weight = F.coalesce(F.sum("weight"), F.lit(0.0))
    scores = sums.union(rest).groupBy("key").agg(F.exp(model.log_size - weight / F.sum("words")).alias("perplexity"), F.expr("sum(words) div sum(copies)").alias("words"))
    return keyed.drop("text").join(scores, "key", "left").select("row", "key", "perplexity", "words")


def document_key(docs: DataFrame) -> Column:
    """Tells documents apart by id, text and, if there is one, language. Rows that repeat them
    all share a key and are scored as one."""
    return F.xxhash64(*[c for c in ("lang", "doc_id", "text") if c in docs.columns])


def judge_quality(
    docs: DataFrame, trusted: DataFrame, quantile: float = 0.995, columns: Sequence[str] | None = None
) -> DataFrame:
    """Every row of ``docs`` in ``row``, with its ``key``, ``perplexity``, ``surprise``, ``threshold`` and ``accepted``.

    ``columns`` are those wanted in ``row``, ``doc_id`` and ``lang`` among them; all by default.
    ``trusted`` lists the ``doc_id`` of trusted documents. Four fifths of them train the model;
    the others, which it has not seen, set each language's threshold: the ``quantile`` of
    their surprise, which is the perplexity with ``USUAL_WORDS`` usual words added. Languages without any take the threshold of all. Texts without words
    have no perplexity and are not accepted; without trusted texts all others are.
    """
    ids = trusted.select(F.col("doc_id").alias("trusted_id")).where("trusted_id is not null").distinct()
    trains = F.pmod(F.xxhash64("trusted_id"), F.lit(5)) > 0
    model = fit_kneser_ney(docs, ids.where(trains).select(F.col("trusted_id").alias("doc_id")))
    scored = materialize(perplexities(docs, model, columns))
    unseen = scored.join(ids.where(~trains), F.col("row.doc_id") == F.col("trusted_id"), "left_semi")
    usual = unseen.agg(F.sum(F.log("perplexity") * F.col("words")) / F.sum("words")).first()[0] or 0.0
    surprise = F.exp((F.log("perplexity") * F.col("words") + usual * USUAL_WORDS) / (F.col("words") + USUAL_WORDS))
    unseen = unseen.select(F.col("row.lang").alias("of"), surprise.alias("surprise")).where("surprise is not null")
    limit = F.percentile_approx("surprise", F.lit(quantile), F.lit(10_000))
    overall = unseen.agg(limit.alias("p")).first()["p"]
    limits = unseen.groupBy("of").agg(limit.alias("own"))
    threshold = F.coalesce("own", F.lit(float("inf") if overall is None else overall))
    return (
        scored.join(limits, F.col("row.lang").eqNullSafe(F.col("of")), "left")
        .select("row", "key", "perplexity", surprise.alias("surprise"), threshold.alias("threshold"))
        .withColumn("accepted", F.coalesce(F.col("surprise") <= F.col("threshold"), F.lit(False)))
    )


def accepted_documents(docs: DataFrame, trusted: DataFrame, quantile: float = 0.995) -> DataFrame:
    """The rows of ``docs`` that :func:`judge_quality` accepts. Texts stay where they are."""
    judged = judge_quality(docs, trusted, quantile, ["doc_id", "lang"])
    rejected = judged.where("not accepted").select("key").distinct()
    rows = docs.select(F.struct("*").alias("row"), document_key(docs).alias("key"))
    return rows_among(rows, "key", rejected, among=False).select("row.*")
