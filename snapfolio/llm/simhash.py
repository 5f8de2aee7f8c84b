"""Near-duplicate documents by SimHash fingerprints and deletion-variant signatures.

Two 64-bit fingerprints that differ in few bits are cut into so few segments that one of them
differs by one bit at most. Each segment is indexed once for each of its bits, with that bit
left out; the two then share an index key, whatever bit it is. A part of the other bits makes the
keys so long that few fingerprints share one by chance. Those that share a key are compared in full.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
import xxhash
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapfolio.llm.components import connected_components
from snapfolio.session import materialize

cloudpickle.register_pickle_by_value(sys.modules[__name__])

BITS = 64
#: Fingerprints under one key are compared pair by pair up to this number. Only crowds of near
#: copies fill a key further; they take the way of :func:`_links_by_middle`, whose work grows in
#: proportion to them.
FULL_KEY = 64
_SEED = 42
_BITS_OF_BYTE = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(np.int64)


def text_fingerprint(text: str | None, shingle: int) -> int:
    """The SimHash of a text over all its word shingles, as a signed number; 0 without words."""
    words = (text or "").encode().lower().split()  # of bytes, both know ASCII only
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.r_[0, ends[:-1] + 1].tolist()
    ends = ends[min(shingle, len(words)) - 1 :].tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], _SEED) for a, b in zip(starts, ends)], ">u8")
    columns = hashes.view(np.uint8).reshape(-1, 8)
    ones = np.concatenate([np.bincount(columns[:, i], minlength=256) @ _BITS_OF_BYTE for i in range(8)])
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big", signed=True)


def fingerprints(text: Column, shingle: int = 5) -> Column:
    """The SimHash column of a text column: ASCII letters count as lower case, words are
    separated by ASCII blanks, and texts shorter than a shingle are one."""

    @F.pandas_udf("long")
    def simhash(texts: pd.Series) -> pd.Series:
        return pd.Series([text_fingerprint(t, shingle) for t in texts], dtype="int64")

    return simhash(text)


def key_masks(max_bits: int) -> list[int]:
    """Bits to compare, so that any two fingerprints at most ``max_bits`` apart agree under a mask.

    There are so few segments that one of them is equal, or two differ in a single bit each. An
    equal segment comes with one of ``max_bits + 1`` parts of all other bits, since one of them is
    equal too. A segment that differs in one bit comes without that bit, once for each, and with
    one half of another such segment. All masks keep about half the bits, so that unrelated
    fingerprints hardly ever agree.
    """
    count = (max_bits + 3) // 2
    cuts = [BITS * i // count for i in range(count + 1)]
    segments = [list(range(low, high)) for low, high in zip(cuts, cuts[1:])]
    kept = []
    for segment in segments:
        others = [bit for bit in range(BITS) if bit not in segment]
        parts = [others[i :: max_bits + 1] for i in range(max_bits + 1)] if others else [[]]
        kept += [segment + part for part in parts]
    for i, segment in enumerate(segments):
        for other in segments[i + 1 :]:
            for half in (other[::2], other[1::2]):
                kept += [[b for b in segment if b != bit] + half for bit in segment]
    return [sum(1 << bit for bit in bits) for bits in kept]


def _masks(max_bits: int) -> Column:
    return F.lit(np.array(key_masks(max_bits), np.uint64).view(np.int64))


def _key(number: Column, mask: Column) -> Column:
    """The key of fingerprint ``a`` for a mask: a hash of its number and of what ``a`` has there."""
    return F.xxhash64(number, F.col("a").bitwiseAND(mask))


def _variants(prints: DataFrame, max_bits: int) -> DataFrame:
    """``a`` under each of its keys."""
    rows = prints.select("a", F.posexplode(_masks(max_bits)).alias("number", "mask"))
    return rows.select("a", _key(F.col("number"), F.col("mask")).alias("key"))


def _under_first_key(max_bits: int) -> Column:
    """Whether ``key`` is the first that ``a`` and ``b`` share, so that each link is found once."""
    differ, masks = F.col("a").bitwiseXOR(F.col("b")), _masks(max_bits)
    first = (F.array_position(F.transform(masks, lambda mask: differ.bitwiseAND(mask) == 0), True) - 1).cast("int")
    return F.col("key") == _key(first, F.get(masks, first))


def _links_by_middle(prints: DataFrame, max_bits: int) -> DataFrame:
    """All links between ``prints``, for crowded ones.

    Two fingerprints at most ``max_bits`` apart have a middle at most half as far from each.
    Each is listed under everything that near; those listed under one value are all linked
    through it, so one edge for each of them is enough. No value can have more than there are
    fingerprints that near it.
    """
    near, reach = {0}, (max_bits + 1) // 2
    for _ in range(reach):
        near |= {x ^ (1 << bit) for x in near for bit in range(BITS)}
    signed = sorted(x - (1 << BITS) if x >> (BITS - 1) else x for x in near)
    listed = prints.select("a", F.explode(F.lit(np.array(signed, np.int64))).alias("change"))
    middles = listed.groupBy(F.col("a").bitwiseXOR(F.col("change")).alias("middle")).agg(F.collect_list("a").alias("all"))
    # With an odd limit, two under one middle may be one bit too far apart.
    pairs = middles.where(F.size("all") > 1)
    if max_bits % 2 == 0:
        edges = pairs.select(F.explode("all").alias("a"), F.array_min("all").alias("b"))
    else:
        edges = pairs.select(F.explode("all").alias("a"), "all").select("a", F.explode("all").alias("b"))
        edges = edges.where(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits)
    return edges.where("a != b").distinct()


def _under_shared_keys(prints: DataFrame, max_bits: int) -> DataFrame:
    """``a`` under each of its keys that another fingerprint has too, with the number ``n`` of those
    under it.

    There are over a hundred times as many keys as fingerprints, which Spark doesn't foresee. It
    would take them for a small table and send them all to every task, so the join asks for a merge.
    """
    variants = _variants(prints, max_bits)
    sizes = variants.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    return variants.hint("merge").join(sizes, "key")


def near_fingerprints(prints: DataFrame, max_bits: int) -> DataFrame:
    """Edges ``a``, ``b`` that connect all different fingerprints ``a`` at most ``max_bits`` apart.

    Whatever such pairs connect, the edges connect, and nothing else; a crowd of fingerprints
    that are all near each other gets some of its edges only.
    """
    shared = materialize(_under_shared_keys(prints, max_bits))
    few = shared.where(F.col("n") <= FULL_KEY).drop("n")
    other = few.withColumnRenamed("a", "b")
    near = (F.col("a") > F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits)
    pairs = few.join(other, "key").where(near & _under_first_key(max_bits)).select("a", "b")
    crowded = shared.where(F.col("n") > FULL_KEY).select("a").distinct()
    return pairs.union(_links_by_middle(crowded, max_bits))


def near_groups(docs: DataFrame, shingle: int = 5, max_bits: int = 3) -> DataFrame:
    """Every row of ``docs`` in ``row``, with ``fingerprint``, ``component_id`` and ``first`` of its group.

    Documents whose fingerprints differ in at most ``max_bits`` bits are linked, and groups are
    what links connect. ``component_id`` is the smallest ``doc_id`` of the group, and exactly
    one of its rows, with that id, is ``first``. Missing ids come after all others. Missing and
    empty texts have fingerprint 0 and are linked like any others. Equal fingerprints count
    once in the search, so copies cost nothing there.
    """
    rows = docs.select(F.struct("*").alias("row"))
    return group_fingerprints(rows.withColumn("fingerprint", fingerprints(F.col("row.text"), shingle)), max_bits)


def group_fingerprints(rows: DataFrame, max_bits: int) -> DataFrame:
    """The groups of :func:`near_groups` for rows with ``row`` and ``fingerprint``."""
    rows = materialize(rows.withColumn("place", F.monotonically_increasing_id()))
    rank = F.struct(F.col("row.doc_id").isNull().alias("no_id"), F.col("row.doc_id").alias("doc_id"), "place")
    prints = materialize(rows.groupBy(F.col("fingerprint").alias("a")).agg(F.min(rank).alias("least")))
    roots = connected_components(near_fingerprints(prints.select("a"), max_bits))
    rooted = prints.join(roots, F.col("a") == F.col("node"), "left").withColumn("root", F.coalesce("root", "a"))
    groups = rooted.groupBy("root").agg(F.min("least").alias("best"))
    members = rooted.select("a", "root").join(groups, "root").select("a", "best")
    return rows.join(members, F.col("fingerprint") == F.col("a")).select(
        "row", "fingerprint", F.col("best.doc_id").alias("component_id"), (F.col("place") == F.col("best.place")).alias("first")
    )
