"""Where the stored holdings, the shared feed and the uploaded files disagree."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapfolio.operators.backfill import arrival_order_key, file_results
from snapfolio.operators.feed import feed_snapshots
from snapfolio.session import materialize

#: Two figures agree if they differ by at most this part of the larger one.
TOLERANCE = 0.0001
_SOURCES = ("feed", "file", "stored")


def source_reconciliation(holdings: DataFrame, feed: DataFrame, landed: DataFrame, registry: DataFrame) -> DataFrame:
    """Per fund, date and two sources that have it: how many tickers match, differ or are in one only.

    The feed's snapshot is the latest valid version, the files' that of the good file landed last.
    Rows of a ticker are added up within a source; stored rows equal in every column count once. A
    missing figure matches nothing.
    """
    _, from_files = file_results(landed, winner_order=arrival_order_key())
    published = materialize(
        _of_source(feed_snapshots(feed, registry), "feed").unionByName(_of_source(from_files, "file"))
    )
    # A stored snapshot that nobody else published has nothing to be compared with.
    stored = holdings.join(published.select("fund", "date").distinct(), ["fund", "date"], "left_semi")
    # Placed by ticker first, equal rows and sums are found without a further shuffle.
    stored = stored.repartition("fund", "date", "ticker").distinct()
    return compare_sources(published.unionByName(_of_source(stored, "stored")))


def _of_source(positions: DataFrame, source: str) -> DataFrame:
    return positions.select("fund", "date", "ticker", "shares", "market_value", F.lit(source).alias("source"))


def compare_sources(positions: DataFrame) -> DataFrame:
    """Compare the sources of each snapshot, given rows of ``fund, date, ticker, shares,
    market_value, source``."""
    tickers = positions.groupBy("fund", "date", "ticker").agg(
        *[
            F.when(
                F.count_if(F.col("source") == s) > 0,
                F.struct(
                    F.sum(F.when(F.col("source") == s, F.col("shares"))).alias("shares"),
                    F.sum(F.when(F.col("source") == s, F.col("market_value"))).alias("market_value"),
                ),
            ).alias(s)
            for s in _SOURCES
        ]
    )
    pairs = [(a, b) for a in _SOURCES for b in _SOURCES if a < b]
    sides = F.explode(F.array(*[
        F.struct(F.lit(a).alias("source_a"), F.lit(b).alias("source_b"), F.col(a).alias("a"), F.col(b).alias("b")) for a, b in pairs
    ]))
    in_a, in_b = F.col("a").isNotNull(), F.col("b").isNotNull()
    agree = in_a & in_b & F.coalesce(_close("shares") & _close("market_value"), F.lit(False))
    counted = tickers.select("fund", "date", sides.alias("pair")).select("fund", "date", "pair.*")
    return (
        counted.groupBy("fund", "date", "source_a", "source_b")
        .agg(
            F.count_if(agree).alias("matching"),
            F.count_if(in_a & in_b & ~agree).alias("differing"),
            F.count_if(in_a & ~in_b).alias("only_a"),
            F.count_if(in_b & ~in_a).alias("only_b"),
            F.sum("a.market_value").alias("value_a"),
            F.sum("b.market_value").alias("value_b"),
        )
        .where("matching + differing + only_a > 0 and matching + differing + only_b > 0")
    )


def _close(figure: str) -> Column:
    a, b = F.col(f"a.{figure}"), F.col(f"b.{figure}")
    return F.abs(a - b) <= TOLERANCE * F.greatest(F.abs(a), F.abs(b))
