"""Every version of every snapshot, with the period in which it was the latest known."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from snapfolio.operators.backfill import conform_landed
from snapfolio.operators.conform import conformed_positions
from snapfolio.operators.feed import GROUP, conformed_feed, last_per_ticker, validated_groups
from snapfolio.session import materialize

_VALUES = ["fund", "date", "ticker", "name", "shares", "market_value", "weight"]


def holdings_as_known(feed: DataFrame, landed: DataFrame, registry: DataFrame) -> DataFrame:
    """All snapshots that the feed or a landed file ever published, from ``known_from`` until the
    next publication of the same fund and date in ``known_to``.

    Rows known at a moment are those with ``known_from`` at or before it and ``known_to`` after it or
    null. Of publications at the same moment, feed groups count before files, then the higher
    version, later feed day or higher file id.
    """
    lines = conformed_feed(feed, registry)
    groups = validated_groups(lines).where("valid and kept_rows > 0").select(*GROUP, "date", F.col("published_at").alias("known_from"))
    of_feed = F.struct(F.lit(1).alias("feed"), "version", "feed_day", F.lit(0).cast("long").alias("file_id")).alias("source")
    from_feed = last_per_ticker(lines).join(groups, GROUP).select(*_VALUES, "known_from", of_feed)

    rows, outcomes, _ = conform_landed(landed)
    arrivals = landed.select(F.col("file_id").alias("source_id"), F.col("landed_at").alias("known_from"))
    no_day = F.lit(None).cast("date").alias("feed_day")
    of_file = F.struct(F.lit(0).alias("feed"), F.lit(0).alias("version"), no_day, F.col("source_id").alias("file_id")).alias("source")
    from_files = conformed_positions(rows, outcomes).join(arrivals, "source_id").select(*_VALUES, "known_from", of_file)

    published = materialize(from_feed.unionByName(from_files))
    versions = published.groupBy("fund", "date", "known_from").agg(F.max("source").alias("chosen"))
    next_one = F.lead("known_from").over(Window.partitionBy("fund", "date").orderBy("known_from"))
    versions = versions.withColumn("known_to", next_one)
    same = [F.col(f"p.{c}").eqNullSafe(F.col(f"v.{c}")) for c in ("fund", "date", "known_from")]
    kept = published.alias("p").join(versions.alias("v"), [*same, F.col("source").eqNullSafe(F.col("chosen"))])
    return kept.select(*[f"p.{c}" for c in _VALUES], "p.known_from", "known_to")
