"""Who owns each security, month by month across all funds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from snapfolio.operators.diff import snapshot_dates
from snapfolio.operators.positions import exclude_positions
from snapfolio.session import materialize


def month_end_snapshots(holdings: DataFrame, registry: DataFrame) -> DataFrame:
    """The snapshot each fund counts with at each month end: ``fund, month_end, next_month_end, date``.

    It is the fund's latest one up to that day. Listed are months in which any fund has a snapshot;
    a fund counts from its first one until it is delisted.
    """
    last = snapshot_dates(holdings).groupBy("fund", F.last_day("date").alias("month_end")).agg(F.max("date").alias("date"))
    last = materialize(last)  # one row for each fund and month
    # As many rows as the calendar has months, however large the tables.
    months = last.select("month_end").distinct()
    months = months.withColumn("next_month_end", F.lead("month_end").over(Window.orderBy("month_end")))
    latest = last.agg(F.max("month_end")).first()[0]
    following = F.lead("month_end").over(Window.partitionBy("fund").orderBy("month_end"))
    until = F.coalesce(F.add_months(following, -1), F.lit(latest).cast("date"))
    served = F.explode(F.sequence(F.trunc("month_end", "month"), F.last_day("until"), F.expr("interval 1 month")))
    delisted = registry.groupBy(F.col("fund_code").alias("fund")).agg(F.max("delisted_on").alias("delisted_on"))
    return (
        last.withColumn("until", until)
        .select("fund", "date", served.alias("month"))
        .select("fund", "date", F.last_day("month").alias("month_end"))
        .join(F.broadcast(months), "month_end")
        .join(delisted, "fund", "left")
        .where("delisted_on is null or delisted_on > month_end")
        .select("fund", "month_end", "next_month_end", "date")
    )


def ownership_history(holdings: DataFrame, registry: DataFrame) -> DataFrame:
    """Per month end and ticker: the funds that hold it, their shares and value, and how many bought or sold.

    Cash and sweep positions are left out, rows equal in every column count once, and other rows of
    a fund's ticker add up. A ticker that no fund holds any more has one last row of zeros, also
    when its last holder was delisted. Only funds that count at both month ends buy or sell.
    """
    by_month = Window.partitionBy("fund").orderBy("month_end")
    counted = materialize(
        month_end_snapshots(holdings, registry)
        .withColumn("counted_before", F.lag("month_end").over(by_month).isNotNull())
        .withColumn("counts_after", F.lead("month_end").over(by_month).isNotNull())
    )
    # Each snapshot is held at its own month end and compared with at the next one.
    at_its_own = counted.select("fund", "date", "month_end", F.lit(True).alias("current"), F.col("counted_before").alias("stays"))
    at_the_next = counted.select(
        "fund", "date", F.col("next_month_end").alias("month_end"), F.lit(False).alias("current"), F.col("counts_after").alias("stays")
    ).where("month_end is not null")

    used = holdings.join(counted.select("fund", "date").distinct(), ["fund", "date"], "left_semi")
    # Placed by ticker first, equal rows and sums are found without a further shuffle.
    positions = (
        exclude_positions(used, registry)
        .repartition("fund", "date", "ticker")
        .distinct()
        .groupBy("fund", "date", "ticker")
        .agg(F.sum("shares").alias("shares"), F.sum("market_value").alias("market_value"))
        .where("shares <> 0")
    )

    def total(figure: str, condition) -> Column:
        return F.sum(F.when(condition, F.col(figure)).otherwise(0.0))

    current = F.col("current")
    by_fund = (
        positions.join(at_its_own.unionByName(at_the_next), ["fund", "date"])
        .repartition("month_end", "ticker")
        .groupBy("month_end", "ticker", "fund")
        .agg(
            F.bool_or("current").alias("holds"),
            F.bool_or("stays").alias("stays"),
            total("shares", current).alias("shares"),
            total("shares", ~current).alias("shares_before"),
            total("market_value", current).alias("market_value"),
        )
    )
    return by_fund.groupBy("month_end", "ticker").agg(
        F.count_if("holds").alias("fund_count"),
        F.sum("shares").alias("shares"),
        F.sum("market_value").alias("market_value"),
        F.count_if(F.col("stays") & (F.col("shares") > F.col("shares_before"))).alias("buyers"),
        F.count_if(F.col("stays") & (F.col("shares") < F.col("shares_before"))).alias("sellers"),
    )
