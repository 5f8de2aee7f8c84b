"""Mixing sources to target weights by systematic sampling.

Every source gets a target number of words. Its documents stand in a row, each as long as the
copies expected of it; marks one unit apart, moved by one offset, fall on the row, and a
document is emitted once for each mark that it holds.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapfolio.operators.ranking import global_row_number, rank_within_groups
from snapfolio.session import materialize

#: A source's words are repeated at most so many times.
MOST_REPEATS = 3
#: Offsets compared for each source, evenly spaced; the one whose words come nearest counts.
OFFSETS = 32


def source_targets(sizes: DataFrame, weights: Sequence[int], most: int = MOST_REPEATS) -> DataFrame:
    """The words that the mix takes from each source, from a table of ``source`` and ``size``.

    Sources in code point order, a missing one last, weigh ``weights`` in turn and share the
    words of all. No source gives more than ``most`` times its own; what it can't give is
    shared again by weight. Returns ``source``, ``source_size`` and ``target``.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    ranked = global_row_number(sources, [F.col("source").asc_nulls_last()], "place")
    weight = F.get(F.array(*[F.lit(w) for w in weights]), ((F.col("place") - 1) % len(weights)).cast("int"))
    ranked = materialize(ranked.select("source", "source_size", weight.alias("weight")))

    # The level is the number of words for each unit of weight. It rises as sources reach
    # their limit, until no further one does; only its two sums leave the executors.
    limit = F.col("source_size") * most
    total, free = ranked.agg(F.sum("source_size"), F.sum("weight")).first()
    total, level, before = total or 0, 0.0, None
    while free and before != free:
        before = free
        level_now = max(level, (total - given) / free) if level else total / free
        full = limit <= F.lit(level_now) * F.col("weight")
        given, free = ranked.agg(
            F.coalesce(F.sum(F.when(full, limit)), F.lit(0)), F.coalesce(F.sum(F.when(~full, F.col("weight"))), F.lit(0))
        ).first()
        level = level_now
    target = F.least(limit.cast("double"), F.lit(level) * F.col("weight"))
    return ranked.select("source", "source_size", target.alias("target"))


def _marks(position: Column, ratio: Column, offset: Column) -> Column:
    """Marks on the document at a 1-based position, each being ``ratio`` long."""
    return (F.floor(position * ratio + offset) - F.floor((position - 1) * ratio + offset)).cast("long")


def plan_mix(docs: DataFrame, size: Column, weights: Sequence[int], most: int = MOST_REPEATS) -> DataFrame:
    """How often the mix takes each document.

    Returns all columns of ``docs`` in ``row``, with ``size``, ``source_size``, ``target`` and
    ``copies``. Within a source, documents stand in order of size, so the taken words miss the
    target by less than the largest document, and of evenly spaced offsets from a fixed start
    the one that misses least counts; reruns agree. Sources without words give no copies.
    """
    rows = docs.select(F.struct("*").alias("row"), F.col("source").alias("source"), size.cast("long").alias("size"))
    targets = source_targets(rows.select("source", "size"), weights, most)
    order = [F.col("size").asc(), F.xxhash64("row.doc_id").asc(), F.col("row.doc_id").asc()]
    placed = rank_within_groups(rows, ["source"], order, "place")
    known = targets.select(F.col("source").alias("of"), "source_size", "target")
    ratio = F.coalesce(F.col("target") / F.nullif(F.col("source_size"), F.lit(0)), F.lit(0.0))
    placed = placed.join(known, F.col("source").eqNullSafe(F.col("of"))).drop("of").withColumn("ratio", ratio)

    start = (F.pmod(F.xxhash64("source"), F.lit(1000)) + 0.5) / (1000 * OFFSETS)
    offsets = [start + k / OFFSETS for k in range(OFFSETS)]
    taken = [F.sum(_marks(F.col("place"), F.col("ratio"), o) * F.col("size")) for o in offsets]
    misses = placed.groupBy("source").agg(F.first("target").alias("target"), F.array(*taken).alias("taken"))
    nearest = F.array_min(
        F.transform("taken", lambda x, k: F.struct(F.abs(x - F.col("target")).alias("miss"), k.alias("k")))
    )["k"]
    chosen = misses.select(F.col("source").alias("of"), nearest.alias("k"))
    return (
        placed.join(chosen, F.col("source").eqNullSafe(F.col("of")))
        .withColumn("copies", _marks(F.col("place"), F.col("ratio"), start + F.col("k") / OFFSETS))
        .select("row", "size", "source_size", "target", "copies")
    )


def mix_sources(docs: DataFrame, size: Column, weights: Sequence[int], most: int = MOST_REPEATS) -> DataFrame:
    """The mixed documents: every row of ``docs`` as often as :func:`plan_mix` takes it."""
    plan = plan_mix(docs, size, weights, most).where("copies > 0")
    return plan.select("row", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).select("row.*")
