"""Documents that hold benchmark passages, found by spaced seeds.

Fixed masks look at some words of a short span and ignore the others, so a passage is found
although words in it were replaced. Masked hashes of documents and passages are joined; around
each hit the two are laid side by side and compared word by word.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapfolio.llm.text import present
from snapfolio.session import materialize

#: 1: the word counts, 0: it may be any. Of 15 neighbouring words, three may be replaced
#: wherever they are, and one of the masks still fits between them somewhere.
MASKS = ("1100111", "111101")
WINDOW = 15
#: For passages shorter than that. A fifth of their words may be replaced, and one of these masks
#: still fits; passages of fewer than five words must be whole.
SHORT_MASKS = ("111", "11011")
SHORTEST = 3
#: Masked hashes of the benchmark that are broadcast at a time; a larger benchmark takes more
#: passes over the documents.
SEEDS_A_PASS = 2_000_000


def _word_hashes(text: Column) -> Column:
    """Hashes of the lower-cased words, without punctuation."""
    plain = F.btrim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]++", " "))
    return F.transform(F.split(plain, " "), lambda w: F.xxhash64(w))


def _seeds(texts: DataFrame, masks: Sequence[str]) -> DataFrame:
    """Each row of ``texts`` once for every placing of every one of ``masks`` on its ``words``, with the
    position ``at`` and the hash ``seed``.

    One row for each position keeps the hashing in generated code. The outer form of the explode
    has no filter on ``words`` put before it, which would hash all words twice.
    """

    def seed(mask: str) -> Column:
        used = [F.get("words", F.col("at") + k) for k, m in enumerate(mask) if m == "1"]
        return F.when(F.col("at") + len(mask) <= F.size("words"), F.xxhash64(F.lit(mask), *used))

    places = texts.select("*", F.posexplode_outer("words").alias("at", "word")).drop("word")
    return places.select("*", F.explode(F.array(*[seed(mask) for mask in masks])).alias("seed")).where("seed is not null")


def _leaks(docs: DataFrame, benchmark: DataFrame, min_share: float) -> DataFrame:
    """The rows of :func:`find_leaks`, with the hash of the document's text in ``version``."""
    items = benchmark.select("item_id", _word_hashes(present()).alias("passage")).distinct()
    items = materialize(items.withColumn("passage_id", F.xxhash64("passage")))
    passages = items.select("passage_id", "passage").distinct()  # a passage that many items repeat is sought once
    words = passages.select("passage_id", F.col("passage").alias("words"))
    long, short = words.where(F.size("words") >= WINDOW), words.where(F.size("words").between(SHORTEST, WINDOW - 1))
    sought = _seeds(long, MASKS).union(_seeds(short, SHORT_MASKS))
    sought = materialize(sought.select("passage_id", F.size("words").alias("length"), F.col("at").alias("passage_at"), "seed"))
    masks = MASKS if short.isEmpty() else MASKS + SHORT_MASKS  # those that no passage needs cost time only
    passes = sought.count() // SEEDS_A_PASS + 1

    seeds = _seeds(
        docs.select("doc_id", present().alias("text")).select("doc_id", F.xxhash64("text").alias("version"), _word_hashes(F.col("text")).alias("words")),
        masks,
    )
    # Only the part of the passage that lies within the document can agree. A hit takes along
    # the document's words there, so texts are neither shuffled nor read again.
    begin, end = F.greatest(-F.col("start"), F.lit(0)), F.least(F.col("length"), F.size("words") - F.col("start"))
    hits = reduce(
        DataFrame.union,
        [
            seeds.join(F.broadcast(sought.where(F.pmod("seed", F.lit(passes)) == n)), "seed")
            .withColumn("start", F.col("at") - F.col("passage_at"))
            .where(end - begin >= F.least(F.lit(WINDOW), F.col("length")))
            .select("doc_id", "version", "passage_id", "start", begin.alias("begin"), F.slice("words", F.col("start") + begin + 1, end - begin).alias("beside"))
            for n in range(passes)
        ],
    ).distinct()

    agree = F.zip_with("beside", F.slice("passage", F.col("begin") + 1, F.size("beside")), lambda a, b: (a == b).cast("int"))
    total = lambda xs: F.aggregate(xs, F.lit(0), lambda n, x: n + x)
    span = F.least(F.lit(WINDOW), F.size("passage"))
    best = F.array_max(F.transform(F.sequence(F.lit(1), F.size("agree") - span + 1), lambda i: total(F.slice("agree", i, span))))
    found = (
        hits.join(passages, "passage_id")
        .select("doc_id", "version", "passage_id", "passage", "start", agree.alias("agree"))
        .select(
            "doc_id", "version", "passage_id", "start", F.size("agree").alias("words"), total(F.col("agree")).alias("same"), (best / span).alias("share")
        )
        .where(F.col("share") >= min_share)
    )
    return (
        found.join(items.select("passage_id", "item_id"), "passage_id")
        .groupBy("doc_id", "version", "item_id")
        .agg(F.max(F.struct("same", "share", "words", "start")).alias("best"))
        .select("doc_id", "version", "item_id", "best.start", "best.words", "best.same", "best.share")
    )


def find_leaks(docs: DataFrame, benchmark: DataFrame, min_share: float = 0.8) -> DataFrame:
    """The benchmark passages that documents hold, from ``doc_id, text`` and ``item_id, text``.

    A document holds a passage if ``WINDOW`` neighbouring words of both (all words of a shorter
    passage) agree in ``min_share`` of their places. Passages of fewer than ``SHORTEST`` words are
    too common to show a leak and aren't sought. Rows that repeat an id and text count once. Returns ``doc_id``,
    ``item_id``, ``start`` (word of the document where the passage would begin), ``words`` laid
    side by side, ``same`` among them and the best window's ``share``; one row for each
    document and passage. Missing texts and passages hold nothing.
    """
    return _leaks(docs, benchmark, min_share).drop("version")


def without_leaks(docs: DataFrame, benchmark: DataFrame, min_share: float = 0.8) -> DataFrame:
    """``docs`` without the documents in which :func:`find_leaks` finds a passage."""
    leaks = _leaks(docs, benchmark, min_share).select(F.col("doc_id").alias("of"), "version").distinct()
    rows = docs.select(F.struct("*").alias("row"))
    same = F.col("row.doc_id").eqNullSafe(F.col("of")) & (F.xxhash64(present("row.text")) == F.col("version"))
    return rows.join(leaks, same, "left_anti").select("row.*")
