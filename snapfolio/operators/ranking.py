"""A global 1-based row number without gathering the rows into one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapfolio.session import materialize

_ROW_BITS = 33  # monotonically_increasing_id keeps the row's position in its low 33 bits


def global_row_number(df: DataFrame, order: list[Column], name: str) -> DataFrame:
    """``df`` with ``name``: its 1-based position in ``order`` over the whole frame.

    A window without partitions would pull every row into one task. Instead the frame is
    range-sorted in parallel, each row takes its partition and its position inside it,
    and per-partition counts (one row per partition) give each partition's offset. The
    numbered frame is written once so both uses see the same numbers.
    """
    ids = df.orderBy(*order).select(
        "*",
        F.spark_partition_id().alias("_part"),
        F.monotonically_increasing_id().alias("_mid"),
    )
    ids = materialize(ids)
    counts = ids.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    # Each partition's offset is the row count of the partitions before it. The counts
    # table has one row per partition, so this self-join stays small.
    earlier = counts.select(F.col("_part").alias("_before"), F.col("_n").alias("_m"))
    offsets = (
        counts.select("_part")
        .join(F.broadcast(earlier), F.col("_before") < F.col("_part"), "left")
        .groupBy("_part")
        .agg(F.sum("_m").alias("_offset"))
    )
    local = F.col("_mid") - F.shiftleft(F.col("_part").cast("long"), _ROW_BITS)
    return (
        ids.join(F.broadcast(offsets), "_part")
        .withColumn(name, (F.coalesce(F.col("_offset"), F.lit(0)) + local + 1).cast("long"))
        .drop("_part", "_mid", "_offset")
    )


def rank_within_groups(df: DataFrame, keys: list[str], order: list[Column], name: str) -> DataFrame:
    """``df`` with ``name``: the 1-based position of each row in ``order`` within its group.

    The same result as ``row_number()`` over ``partitionBy(keys).orderBy(order)``, but a
    group holding a large share of the rows is spread over many range partitions instead
    of one task: rows are numbered over the whole frame in ``keys`` then ``order``, and
    each group's first number (one row per group) is subtracted.
    """
    numbered = global_row_number(df, [F.col(k).asc() for k in keys] + order, "_global")
    starts = numbered.groupBy(*keys).agg(F.min("_global").alias("_first"))
    renamed = starts.select(*[F.col(k).alias(f"_k_{k}") for k in keys], "_first")
    cond = None
    for k in keys:
        c = numbered[k].eqNullSafe(renamed[f"_k_{k}"])
        cond = c if cond is None else cond & c
    return (
        numbered.join(renamed, cond)
        .withColumn(name, (F.col("_global") - F.col("_first") + 1).cast("long"))
        .drop("_global", "_first", *[f"_k_{k}" for k in keys])
    )
