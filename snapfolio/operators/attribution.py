"""What moved a fund's assets between snapshots, and what funds have in common."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapfolio.operators.diff import PAIR_KEYS, consecutive_pairs, diff_pairs, history_diff
from snapfolio.operators.positions import exclude_positions

#: Percentage points by which the weight of an untraded position must move to be reported.
DRIFT_THRESHOLD = 0.1


def aum_change_breakdown(holdings: DataFrame) -> DataFrame:
    """Per consecutive pair: the change in assets, split into prices, trades, new and sold positions.

    Repeated rows of a ticker are added up first. A trade counts at the end price, and a price
    change on the shares held at the start. Without shares on one of the dates there is no price,
    so the whole change counts as trades.
    """
    tickers = holdings.groupBy("fund", "date", "ticker").agg(
        F.first("name").alias("name"),
        F.sum("shares").alias("shares"),
        F.sum("market_value").alias("market_value"),
        F.sum("weight").alias("weight"),
    )
    diff = diff_pairs(tickers, consecutive_pairs(holdings))
    start, end = F.col("start_market_value"), F.col("end_market_value")
    start_price = F.try_divide(start, F.col("start_shares"))
    end_price = F.try_divide(end, F.col("end_shares"))
    priced = start_price.isNotNull() & end_price.isNotNull()
    held = F.col("status") == "changed"

    def total(condition, value):
        return F.sum(F.when(condition, value).otherwise(0.0))

    return diff.groupBy(*PAIR_KEYS).agg(
        (F.sum(F.coalesce(end, F.lit(0.0))) - F.sum(F.coalesce(start, F.lit(0.0)))).alias("aum_change"),
        total(held & priced, F.col("start_shares") * (end_price - start_price)).alias("price_effect"),
        total(held, F.when(priced, F.col("shares_delta") * end_price).otherwise(end - start)).alias("trade_effect"),
        total(F.col("status") == "added", end).alias("new_value"),
        total(F.col("status") == "removed", -start).alias("sold_value"),
    )


def position_entries(holdings: DataFrame) -> DataFrame:
    """Every date on which a ticker entered or left a fund, with the shares and value it moved."""
    return (
        history_diff(holdings)
        .where(F.col("status") != "changed")
        .withColumn("event", F.when(F.col("status") == "added", "entered").otherwise("left"))
        .groupBy("fund", "ticker", "start_date", "end_date", "event")
        .agg(
            F.sum("shares_delta").alias("shares_delta"),
            F.sum("market_value_delta").alias("market_value_delta"),
        )
    )


def weight_drift(holdings: DataFrame, threshold: float = DRIFT_THRESHOLD) -> DataFrame:
    """Positions whose stated weight moved by more than ``threshold`` though no share was traded."""
    return (
        history_diff(holdings)
        .where((F.col("status") == "changed") & (F.col("shares_delta") == 0))
        .withColumn("weight_delta", F.round(F.col("end_weight") - F.col("start_weight"), 6))
        .where(F.abs("weight_delta") > threshold)
        .select(*PAIR_KEYS, "ticker", "name", "start_weight", "end_weight", "weight_delta")
    )


def fund_overlap(holdings: DataFrame, registry: DataFrame) -> DataFrame:
    """Per two funds with a common ticker in their latest snapshots: how many, and the weight shared.

    Cash and sweep positions are left out, and rows equal in every column count once. Funds meet
    only on tickers that both hold.
    """
    latest = holdings.groupBy("fund").agg(F.max("date").alias("date"))
    weights = (
        exclude_positions(holdings.join(latest, ["fund", "date"], "left_semi"), registry)
        .distinct()
        .groupBy("fund", "date", "ticker")
        .agg(F.sum("weight").alias("weight"))
        .where("weight > 0")
    )

    def side(letter: str) -> DataFrame:
        return weights.select("ticker", *[F.col(c).alias(f"{c}_{letter}") for c in ("fund", "date", "weight")])

    common = side("a").join(side("b"), "ticker").where("fund_a < fund_b")
    return common.groupBy("fund_a", "fund_b", "date_a", "date_b").agg(
        F.count("*").alias("common_count"),
        F.sum(F.least("weight_a", "weight_b")).alias("overlap_weight"),
    ).select("fund_a", "fund_b", "date_a", "date_b", "common_count", "overlap_weight")
