"""Positions that went on although the diff shows trades: renamed tickers and share splits."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from snapfolio.operators.diff import PAIR_KEYS, consecutive_pairs, side_rows
from snapfolio.session import materialize

#: A split's factor lies this near the growth in shares, and leaves the value of a position about as it was.
SHARES_TOLERANCE = 0.001
VALUE_KEPT = (0.8, 1.25)
#: Splits are n for 1, up to this n, and 3 for 2, and the reverses of both.
MOST_FOR_ONE = 100


def ticker_totals(holdings: DataFrame) -> DataFrame:
    """Shares and value of each fund, date and ticker, and its first name; equal rows count once."""
    return holdings.distinct().groupBy("fund", "date", "ticker").agg(
        F.min("name").alias("name"), F.sum("shares").alias("shares"), F.sum("market_value").alias("market_value"), F.lit(0.0).alias("weight")
    )


def _accepted(candidates: DataFrame) -> DataFrame:
    """Candidates taken one by one from the best, leaving out those with a ticker already used.

    A candidate that is the best of both its tickers is taken whatever becomes of the others, so
    each round takes all of those at once and drops whatever shares a ticker with them. Almost all
    candidates go in the first round.
    """
    best = [F.col("alike").desc(), F.abs(F.col("end_shares") - F.col("start_shares")), F.col("old_ticker"), F.col("new_ticker")]
    sides = [[*PAIR_KEYS, "old_ticker"], [*PAIR_KEYS, "new_ticker"]]
    left, accepted = materialize(candidates), None
    while accepted is None or not left.isEmpty():
        ranked = left
        for i, side in enumerate(sides):
            ranked = ranked.withColumn(f"place{i}", F.row_number().over(Window.partitionBy(*side).orderBy(*best)))
        taken = materialize(ranked.where("place0 = 1 and place1 = 1").drop("place0", "place1"))
        accepted = taken if accepted is None else accepted.unionByName(taken)
        for side in sides:
            left = left.join(taken.select(*side), side, "left_anti")
        left = materialize(left)
    return accepted


def ticker_changes(holdings: DataFrame) -> DataFrame:
    """Per consecutive pair of a fund's dates, which sold ticker goes on as which new one.

    Two tickers may belong together if their names agree, or if at least two funds show the change
    with equal shares. Agreeing names come first, then the nearest share counts, and no ticker
    is used twice in one pair.
    """
    totals, pairs = materialize(ticker_totals(holdings)), consecutive_pairs(holdings)
    start, end = side_rows(totals, pairs, "start"), side_rows(totals, pairs, "end")
    keys = [*PAIR_KEYS, "ticker"]

    def plain(name: str):
        letters = F.regexp_replace(F.lower(name), r"[^\p{L}\p{N}]+", "")
        return F.when(~letters.isin("", "nan"), letters)

    numbers = ["shares", "market_value"]
    old = start.join(end, keys, "left_anti").withColumn("named", plain("start_name"))
    old = old.select(*PAIR_KEYS, F.col("ticker").alias("old_ticker"), "named", *[f"start_{n}" for n in numbers])
    new = end.join(start, keys, "left_anti").withColumn("named", plain("end_name"))
    new = new.select(*PAIR_KEYS, F.col("ticker").alias("new_ticker"), "named", *[f"end_{n}" for n in numbers])
    old, new = materialize(old), materialize(new)

    alike = old.join(new, [*PAIR_KEYS, "named"]).drop("named").withColumn("alike", F.lit(True))
    moved = new.drop("named").withColumn("start_shares", F.col("end_shares"))
    moves = old.where("start_shares != 0").join(moved, [*PAIR_KEYS, "start_shares"])
    agreed = moves.groupBy("old_ticker", "new_ticker").agg(F.countDistinct("fund").alias("funds")).where("funds > 1").drop("funds")
    by_funds = old.join(agreed, "old_ticker").drop("named").join(new.drop("named"), [*PAIR_KEYS, "new_ticker"])
    candidates = alike.unionByName(by_funds.withColumn("alike", F.lit(False)))
    columns = [*PAIR_KEYS, "old_ticker", "new_ticker", "start_shares", "end_shares", "start_market_value", "end_market_value"]
    return _accepted(candidates.groupBy(*columns).agg(F.max("alike").alias("alike"))).select(*columns)


def share_splits(holdings: DataFrame) -> DataFrame:
    """Splits and reverse splits on which at least two funds agree.

    A fund shows a split between two consecutive dates of its own when its shares of a ticker grew by the
    factor and the price fell by about as much. Per ticker and split there is one row for each
    unbroken run of calendar days that two funds or more have between such dates.
    """
    dates = consecutive_pairs(holdings).select("fund", F.col("end_date").alias("date"), "start_date")
    totals = ticker_totals(holdings).join(dates, ["fund", "date"], "left")
    before = Window.partitionBy("fund", "ticker").orderBy("date")
    rows = totals.select(
        "fund", "ticker", "start_date", "date", "shares", "market_value",
        *[F.lag(c).over(before).alias(f"last_{c}") for c in ("date", "shares", "market_value")],
    ).where("last_date = start_date and least(shares, market_value, last_shares, last_market_value) > 0")
    growth = F.col("shares") / F.col("last_shares")
    many, few = F.round(F.greatest(growth, 1 / growth)).cast("long"), F.lit(1).cast("long")
    halves = F.greatest(growth, 1 / growth) < 1.75
    many, few = F.when(halves, 3).otherwise(many).cast("long"), F.when(halves, 2).otherwise(few).cast("long")
    split = rows.select(
        "*",
        F.when(growth > 1, many).otherwise(few).alias("new_shares"),
        F.when(growth > 1, few).otherwise(many).alias("old_shares"),
    ).where(F.col("new_shares") + F.col("old_shares") <= MOST_FOR_ONE + 1)
    factor = F.col("new_shares") / F.col("old_shares")
    price_kept = F.col("market_value") / F.col("shares") * factor / (F.col("last_market_value") / F.col("last_shares"))
    shown = split.where((F.abs(growth / factor - 1) <= SHARES_TOLERANCE) & price_kept.between(*VALUE_KEPT))

    what = ["ticker", "new_shares", "old_shares"]
    days = materialize(shown.select(*what, "fund", F.explode(F.sequence(F.date_add("start_date", 1), "date")).alias("day")))
    agreed = days.groupBy(*what, "day").agg(F.countDistinct("fund").alias("funds")).where("funds > 1")
    run = F.date_sub("day", F.row_number().over(Window.partitionBy(*what).orderBy("day")))
    runs = agreed.select(*what, "day", run.alias("run"))
    found = days.join(runs, [*what, "day"]).groupBy(*what, "run")
    return found.agg(
        F.min("day").alias("first_day"), F.max("day").alias("last_day"), F.countDistinct("fund").alias("fund_count")
    ).drop("run")
