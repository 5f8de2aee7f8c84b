"""Distributed numbering equals the window functions it replaces."""

from __future__ import annotations

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from snapfolio.operators.ranking import global_row_number, rank_within_groups


def skewed(spark, n=3000):
    rng = random.Random(7)
    # One group holds about a third of the rows.
    rows = [("hot" if rng.random() < 0.34 else f"g{rng.randrange(40)}", rng.randrange(500), i) for i in range(n)]
    return spark.createDataFrame(rows, "g string, v int, id int").repartition(6)


def test_rank_within_groups_equals_row_number(spark):
    df = skewed(spark)
    order = [F.col("v").desc(), F.col("id").asc()]
    got = rank_within_groups(df, ["g"], order, "r").select("id", "r")
    want = df.select("id", F.row_number().over(Window.partitionBy("g").orderBy(*order)).alias("r"))
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_global_row_number_is_a_permutation_in_order(spark):
    df = skewed(spark)
    rows = global_row_number(df, [F.col("v").asc(), F.col("id").asc()], "n").collect()
    assert sorted(r.n for r in rows) == list(range(1, len(rows) + 1))
    by_n = [(r.v, r.id) for r in sorted(rows, key=lambda r: r.n)]
    assert by_n == sorted(by_n)
