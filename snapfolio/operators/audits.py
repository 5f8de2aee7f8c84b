"""Checks and histories over the stored holdings table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from snapfolio.functions.text import contains_cash, ticker_equals, utrim
from snapfolio.operators.diff import PAIR_KEYS, available_dates, consecutive_pairs, history_diff, side_rows
from snapfolio.operators.positions import with_sweep_ticker
from snapfolio.operators.totals import snapshot_aum


def cash_positions(holdings: DataFrame) -> DataFrame:
    """Holdings rows whose ticker or name contains 'cash' in any letter case."""
    return holdings.where(contains_cash("ticker", "name")).select(
        "fund", "date", "ticker", "name", "market_value"
    )


def sweep_positions(holdings: DataFrame, registry: DataFrame) -> DataFrame:
    """Holdings rows of each fund's money-market sweep ticker, ignoring case."""
    return (
        with_sweep_ticker(holdings, registry)
        .where(ticker_equals("ticker", "_sweep_ticker"))
        .select("fund", "date", "ticker", "shares", "market_value")
    )


def cash_history(holdings: DataFrame) -> DataFrame:
    """Per snapshot: number of cash rows and their summed value and weight."""
    cash = contains_cash("ticker", "name")
    return holdings.groupBy("fund", "date").agg(
        F.count_if(cash).cast("long").alias("cash_rows"),
        F.coalesce(F.sum(F.when(cash, F.col("market_value"))), F.lit(0.0)).alias("cash_market_value"),
        F.coalesce(F.sum(F.when(cash, F.col("weight"))), F.lit(0.0)).alias("cash_weight"),
    )


def weight_totals(holdings: DataFrame) -> DataFrame:
    """Per snapshot: sum of stated weights, its gap to 100 percent, and the row count."""
    return (
        holdings.groupBy("fund", "date")
        .agg(F.sum("weight").alias("weight_sum"), F.count(F.lit(1)).cast("long").alias("rows"))
        .select("fund", "date", "weight_sum", (F.col("weight_sum") - 100).alias("gap"), "rows")
    )


RULES = ["ticker_form", "empty_name", "missing_number"]


def store_rule_violations(holdings: DataFrame) -> DataFrame:
    """One row per stored row and record rule it breaks."""
    t, n = F.col("ticker"), F.col("name")
    broken = {
        "ticker_form": t.isNull() | (t == "") | (t != F.upper(utrim(t))),
        "empty_name": n.isNull() | (utrim(n) == ""),
        "missing_number": F.col("shares").isNull() | F.col("market_value").isNull() | F.col("weight").isNull(),
    }
    flags = F.array_compact(F.array(*[F.when(F.coalesce(broken[r], F.lit(False)), F.lit(r)) for r in RULES]))
    return holdings.select("fund", "date", "ticker", "name", F.explode(flags).alias("rule"))


def duplicate_keys_audit(holdings: DataFrame) -> DataFrame:
    """Keys ``(fund, date, ticker)`` held by two or more rows, with how many versions."""
    version = F.struct("name", "shares", "market_value", "weight")
    return (
        holdings.groupBy("fund", "date", "ticker")
        .agg(
            F.count(F.lit(1)).cast("long").alias("row_count"),
            F.count_distinct(version).cast("long").alias("version_count"),
        )
        .where(F.col("row_count") >= 2)
    )


def aum_history(holdings: DataFrame) -> DataFrame:
    """Per snapshot: totals and their change from the fund's previous snapshot."""
    w = Window.partitionBy("fund").orderBy("date")
    totals = snapshot_aum(holdings)
    return totals.select(
        "fund",
        "date",
        "total_aum",
        "holdings_count",
        F.lag("date").over(w).alias("prev_date"),
        (F.col("total_aum") - F.lag("total_aum").over(w)).alias("aum_change"),
        (F.col("holdings_count") - F.lag("holdings_count").over(w)).cast("long").alias("count_change"),
    )


def turnover_history(holdings: DataFrame) -> DataFrame:
    """Per consecutive pair: added, removed, changed and untouched counts and value change."""
    status, moved = F.col("status"), F.col("shares_delta") != 0
    return history_diff(holdings).groupBy("fund", "start_date", "end_date").agg(
        F.count_if(status == "added").cast("long").alias("added_count"),
        F.count_if(status == "removed").cast("long").alias("removed_count"),
        F.count_if((status == "changed") & moved).cast("long").alias("changed_count"),
        F.count_if((status == "changed") & ~moved).cast("long").alias("unchanged_count"),
        F.sum("market_value_delta").alias("market_value_delta"),
    )


def position_spells(holdings: DataFrame) -> DataFrame:
    """Runs of consecutive fund dates on which the fund held a ticker.

    Gaps-and-islands: a ticker's dates, numbered by their rank among the fund's dates
    minus their rank among the ticker's own dates, share one number per unbroken run.
    """
    dates = available_dates(holdings).select("fund", "date", "date_rank")
    held = holdings.select("fund", "ticker", "date").distinct().join(dates, ["fund", "date"])
    w = Window.partitionBy("fund", "ticker").orderBy("date_rank")
    runs = held.withColumn("_run", F.col("date_rank") - F.row_number().over(w))
    return runs.groupBy("fund", "ticker", "_run").agg(
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.count(F.lit(1)).cast("long").alias("snapshot_count"),
    ).drop("_run")


def name_changes(holdings: DataFrame) -> DataFrame:
    """Positions held on both dates of a consecutive pair under a different name.

    The diff shows only the later name, so renames (corporate actions, data fixes) are
    listed here: one row per fund, pair, ticker and distinct (start name, end name).
    """
    pairs = consecutive_pairs(holdings)
    start = side_rows(holdings, pairs, "start").select(*PAIR_KEYS, "ticker", "start_name")
    end = side_rows(holdings, pairs, "end").select(*PAIR_KEYS, "ticker", "end_name")
    return (
        start.join(end, PAIR_KEYS + ["ticker"])
        .where(F.col("start_name") != F.col("end_name"))
        .select(*PAIR_KEYS, "ticker", "start_name", "end_name")
        .distinct()
    )


TOP_POSITIONS = 10


def _share_of_total(value):
    return F.when(F.col("total_aum") != 0, value / F.col("total_aum") * 100)


def concentration_history(holdings: DataFrame, top: int = TOP_POSITIONS) -> DataFrame:
    """Per snapshot: the share of assets in its ``top`` largest positions by value.

    ``top_share`` is 100 times their summed market value over the snapshot's total
    (null when the total is 0); ``largest_ticker`` and ``largest_share`` describe the
    single largest position (ties by ticker). The ranking is a group limit, so a large
    snapshot sends only its ``top`` rows per partition through the shuffle.
    """
    w = Window.partitionBy("fund", "date").orderBy(F.col("market_value").desc(), F.col("ticker").asc())
    best = holdings.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") <= top)
    tops = best.groupBy("fund", "date").agg(
        F.sum("market_value").alias("_top_value"),
        F.min(F.when(F.col("_rank") == 1, F.struct("ticker", "market_value"))).alias("_largest"),
    )
    totals = snapshot_aum(holdings)
    return totals.join(tops, ["fund", "date"]).select(
        "fund",
        "date",
        "total_aum",
        _share_of_total(F.col("_top_value")).alias("top_share"),
        F.col("_largest.ticker").alias("largest_ticker"),
        _share_of_total(F.col("_largest.market_value")).alias("largest_share"),
    )
