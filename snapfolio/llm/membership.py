"""A set of hashes as a bit table of fixed size, which every task can hold however many there are.

Rows that surely aren't in a large set can so be told apart before a shuffle. The others may still
be strangers, the more the fuller the table, so a join has to follow for them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: The table has this many blocks of 512 numbers of 64 bits: 16 MB at most.
BLOCKS = 1 << 12


def _place(value: str) -> tuple[Column, Column, Column]:
    """Block of a hash, number in the block and bit in the number."""
    h = F.col(value)
    block = h.bitwiseAND(F.lit(BLOCKS - 1))
    number = F.shiftrightunsigned(h, 12).bitwiseAND(F.lit(511))
    return block, number.cast("int"), F.shiftrightunsigned(h, 21).bitwiseAND(F.lit(63)).cast("int")


def bit_table(members: DataFrame, value: str) -> DataFrame:
    """``block`` and ``bits`` for the hashes in the column ``value``. Tasks send their bits as bitmaps,
    which compress to little, not one row for each hash."""
    block, number, bit = _place(value)
    # A bitmap begins with the lowest bit of its first byte, a number's text with its highest byte.
    position = number * 64 + 56 - F.floor(bit / 8) * 8 + bit % 8
    maps = members.groupBy(block.alias("block")).agg(F.bitmap_construct_agg(position.cast("long")).alias("map"))
    number_at = F.transform(F.sequence(F.lit(0), F.lit(511)), lambda i: F.conv(F.hex(F.substring("map", i * 8 + 1, F.lit(8))), 16, -10).cast("long"))
    return maps.select("block", number_at.alias("bits"))


def with_possible(rows: DataFrame, value: str, table: DataFrame) -> DataFrame:
    """``rows`` with ``possible``: false if the hash in ``value`` is surely not in the table."""
    block, number, bit = _place(value)
    joined = rows.withColumn("block", block).join(F.broadcast(table), "block", "left")
    possible = F.coalesce(F.getbit(F.get("bits", number), bit) == 1, F.lit(False))
    return joined.withColumn("possible", possible).drop("block", "bits")


def rows_among(rows: DataFrame, value: str, members: DataFrame, among: bool = True) -> DataFrame:
    """The ``rows`` whose hash in ``value`` is in the same column of ``members``, or with ``among``
    false those whose hash isn't. Rows stay where they are: only their hashes are shuffled, and the
    few rows that two bit tables can't tell."""
    marked = with_possible(rows, value, bit_table(members, value))
    maybe = marked.where("possible").drop("possible")
    strangers = maybe.select(value).join(members, value, "left_anti")
    told = with_possible(maybe, value, bit_table(strangers, value))
    rest = told.where("possible").join(members, value, "left_semi" if among else "left_anti")
    return (told if among else marked).where("not possible").unionByName(rest).drop("possible")
