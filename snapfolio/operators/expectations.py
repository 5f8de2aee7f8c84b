"""What a fund's history leads to expect: snapshots that are missing, and totals that don't fit."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from snapfolio.operators.diff import consecutive_pairs, snapshot_dates
from snapfolio.operators.feed import feed_day

#: A fund is daily up to so many days between its snapshots, by their median, and weekly up to so many.
DAILY_GAP, WEEKLY_GAP = 4, 10
#: A total is suspect if its log deviates by more than this, and by so many times the fund's usual deviation.
LEAST_DEVIATION, TIMES_SPREAD = 0.4, 8


def _period(day: str, rhythm: str = "rhythm") -> Column:
    """The day itself, its Monday or the first of its month."""
    daily, weekly = (F.col(rhythm) == r for r in ("daily", "weekly"))
    return F.when(daily, F.col(day)).when(weekly, F.trunc(day, "week")).otherwise(F.trunc(day, "month"))


def missing_snapshots(holdings: DataFrame, feed: DataFrame, registry: DataFrame) -> DataFrame:
    """Snapshots that each fund's own rhythm makes due but that are not stored.

    Trading days are those on which any fund has a snapshot or the feed a file. One snapshot is due
    in every day, week or month with a trading day, after the fund's first and before the
    latest one, as long as the fund is listed; ``expected_date`` is its last trading day.
    """
    dates = snapshot_dates(holdings)
    gap = F.median(F.date_diff("end_date", "start_date"))
    rhythm = F.when(F.col("gap") <= DAILY_GAP, "daily").when(F.col("gap") <= WEEKLY_GAP, "weekly").otherwise("monthly")
    funds = consecutive_pairs(holdings).groupBy("fund").agg(gap.alias("gap"), F.min("start_date").alias("first"))
    funds = funds.select("fund", rhythm.alias("rhythm"), "first").withColumn("first_period", _period("first"))
    listed = registry.groupBy(F.col("fund_code").alias("fund")).agg(F.max("delisted_on").alias("delisted_on"))

    trading = dates.select("date").union(feed.select(feed_day(F.col("feed_file")))).where("date is not null").distinct()
    # One row for each period and rhythm: as many as the calendar has, however large the tables.
    rhythms = F.explode(F.array(*[F.lit(r) for r in ("daily", "weekly", "monthly")]))
    periods = trading.select("date", rhythms.alias("rhythm")).groupBy("rhythm", _period("date").alias("period")).agg(F.max("date").alias("expected_date"))
    latest = periods.groupBy("rhythm").agg(F.max("period").alias("latest_period"))
    due = (
        funds.join(listed, "fund", "left")
        .join(F.broadcast(periods.join(latest, "rhythm").where("period < latest_period")), "rhythm")
        .where("period > first_period and (delisted_on is null or expected_date <= delisted_on)")
    )
    held = dates.join(funds, "fund").select("fund", _period("date").alias("period"))
    return due.join(held, ["fund", "period"], "left_anti").select("fund", "rhythm", "expected_date")


def suspect_loads(holdings: DataFrame) -> DataFrame:
    """Every snapshot's total value against what its neighbours in time lead to expect.

    The median of up to five snapshots around it is expected. What most funds deviate by on a date is
    the market's doing and is taken off. Totals that are not above zero are always suspect and
    count for nothing else.
    """
    totals = holdings.groupBy("fund", "date").agg(F.sum("market_value").alias("total_value"))
    usable = F.coalesce((F.col("total_value") > 0) & (F.col("total_value") < float("inf")), F.lit(False))
    near = F.sort_array(F.collect_list("total_value").over(Window.partitionBy("fund").orderBy("date").rowsBetween(-2, 2)))
    middle = (F.get("near", F.floor((F.size("near") - 1) / 2).cast("int")) + F.get("near", F.floor(F.size("near") / 2).cast("int"))) / 2
    good = totals.where(usable).withColumn("near", near).withColumn("expected_value", middle).drop("near")
    good = good.withColumn("own", F.log(F.col("total_value") / F.col("expected_value")))
    market = good.groupBy("date").agg(F.median("own").alias("market"), F.count("*").alias("funds")).where("funds > 2").drop("funds")
    good = good.join(F.broadcast(market), "date", "left").withColumn("deviation", F.col("own") - F.coalesce("market", F.lit(0.0)))
    spread = good.groupBy("fund").agg(F.median(F.abs("deviation")).alias("spread"))
    off = F.abs("deviation")
    judged = good.join(spread, "fund").select(
        "fund", "date", "total_value", "expected_value", F.round("deviation", 6).alias("deviation"),
        ((off > LEAST_DEVIATION) & (off > TIMES_SPREAD * F.col("spread"))).alias("suspect"),
    )
    unusable = totals.where(~usable).withColumn("suspect", F.lit(True))
    return judged.unionByName(unusable, allowMissingColumns=True)
