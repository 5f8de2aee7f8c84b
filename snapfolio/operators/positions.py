"""Lists of added, removed and changed positions, and hiding cash and sweep positions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapfolio.functions.text import contains_cash, ticker_equals
from snapfolio.operators.ranking import rank_within_groups


def ranked(diff: DataFrame, ascending: bool, keys: list[str], name: str = "position_rank") -> DataFrame:
    """Add a 1-based rank within ``keys`` by value delta, ties by ticker, then name.

    Ranked with a range sort over all groups, so one fund with most of the positions is
    not ranked in a single task.
    """
    delta = F.col("market_value_delta")
    order = [delta.asc() if ascending else delta.desc(), F.col("ticker").asc(), F.col("name").asc()]
    return rank_within_groups(diff, keys, order, name)


def added_positions(diff: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Positions with no start row, largest value first."""
    keys = keys or ["fund"]
    return ranked(diff.where(F.col("status") == "added"), False, keys)


def removed_positions(diff: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Positions with no end row, largest sale (most negative delta) first."""
    keys = keys or ["fund"]
    return ranked(diff.where(F.col("status") == "removed"), True, keys)


def changed_positions(diff: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Positions held on both dates whose share count moved; price-only moves are left out."""
    keys = keys or ["fund"]
    moved = diff.where((F.col("status") == "changed") & (F.col("shares_delta") != 0))
    return ranked(moved, False, keys)


def with_sweep_ticker(df: DataFrame, registry: DataFrame, fund_col: str = "fund") -> DataFrame:
    """Attach each fund's money-market sweep ticker from the registry (null when none)."""
    sweeps = registry.select(
        F.col("fund_code").alias("_sweep_fund"), F.col("sweep_ticker").alias("_sweep_ticker")
    ).dropDuplicates(["_sweep_fund"])
    return df.join(sweeps, F.col(fund_col) == F.col("_sweep_fund"), "left").drop("_sweep_fund")


def hidden_mask(hide_cash: Column | bool, hide_sweep: Column | bool) -> Column:
    """True for a diff row hidden by the flags: cash by ticker or merged name, or the
    fund's sweep ticker (needs ``_sweep_ticker`` from :func:`with_sweep_ticker`)."""
    hc = F.lit(hide_cash) if isinstance(hide_cash, bool) else hide_cash
    hs = F.lit(hide_sweep) if isinstance(hide_sweep, bool) else hide_sweep
    cash = contains_cash("ticker", "name")
    sweep = ticker_equals("ticker", "_sweep_ticker")
    return (hc & cash) | (hs & sweep)


def exclude_positions(
    diff: DataFrame, registry: DataFrame, hide_cash: bool = True, hide_sweep: bool = True
) -> DataFrame:
    """Diff rows minus those hidden by the flags; every diff column is kept unchanged."""
    cols = diff.columns
    tagged = with_sweep_ticker(diff, registry)
    return tagged.where(~F.coalesce(hidden_mask(hide_cash, hide_sweep), F.lit(False))).select(*cols)
