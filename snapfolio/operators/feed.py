"""Conforming the shared multi-fund feed into validated snapshots.

The feed is a stream of text lines from many files. A line belongs to fund F when its
upper-cased account (untrimmed) is a registered fund code. A *group* is one fund's lines
in the files of one feed day and version: the day comes from the file's folders
(``feeds/2024/01/08/...``), and files named ``*_r1.csv`` are version 1 (a later
correction of that day), others version 0. Lines are ordered by file, then line number.

Group-level values (weight denominator, first date text, latest publication, validity)
are partial aggregates per group joined back to the lines, so even a very large daily
group of one fund is summed across many tasks; the per-ticker "last line wins" step is
a window per group and ticker.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from snapfolio.functions.dates import parse_date_text, utc_date
from snapfolio.functions.numbers import parse_number
from snapfolio.functions.text import clean_name, clean_ticker, utrim
from snapfolio.operators.diff import classify_status, position_delta
from snapfolio.schema import JUNK_TICKERS
from snapfolio.session import materialize

GROUP = ["fund", "feed_day", "version"]


def feed_day(feed_file: Column) -> Column:
    """Feed day from the file's folders: ``feeds/2024/01/08/name.csv`` gives 2024-01-08."""
    m = r"(\d{4})/(\d{2})/(\d{2})/[^/]*$"
    return F.try_to_date(
        F.concat_ws("-", *[F.regexp_extract(feed_file, m, i) for i in (1, 2, 3)]), "yyyy-MM-dd"
    )


def feed_version(feed_file: Column) -> Column:
    """1 for a correction file (name ending ``_r1.csv``), else 0."""
    return F.when(feed_file.endswith("_r1.csv"), F.lit(1)).otherwise(F.lit(0)).cast("int")


def parsed_numbers(feed: DataFrame) -> DataFrame:
    """Every feed line's accounting text parsed into doubles."""
    return feed.select(
        "feed_file",
        "line_no",
        parse_number("shares").alias("shares_value"),
        parse_number("market_value").alias("market_value_value"),
        parse_number("weightings").alias("weight_value"),
    )


def assign_funds(feed: DataFrame, registry: DataFrame) -> DataFrame:
    """Feed lines that belong to a registered fund, with ``fund``, ``feed_day`` and ``version``.

    The match is on the upper-cased account, not trimmed, so ' zabc' matches no fund.
    """
    codes = registry.select(F.col("fund_code").alias("fund")).distinct()
    return feed.join(codes, F.upper(feed["account"]) == codes["fund"]).select(
        "fund",
        feed_day(F.col("feed_file")).alias("feed_day"),
        feed_version(F.col("feed_file")).alias("version"),
        *[c for c in feed.columns],
    )


def conform_lines(feed: DataFrame, registry: DataFrame) -> DataFrame:
    """Every line of a fund, cleaned and parsed, with its group's figures.

    Columns: the group keys, ``feed_file, line_no, published_at, ticker, name, shares,
    market_value, weight`` (given or imputed), ``junk`` (not a position), ``kept``
    (a position with shares, value and weight), ``as_of_date`` (the group's date column
    value), ``group_published_at`` (the group's latest publication) and ``bad`` (a kept
    record that fails validation).
    """
    lines = assign_funds(feed, registry)
    ticker = clean_ticker(F.col("stock_ticker"))
    lines = lines.select(
        *GROUP,
        "feed_file",
        "line_no",
        "published_at",
        "date_text",
        ticker.alias("ticker"),
        clean_name(F.col("security_name")).alias("name"),
        parse_number("shares").alias("shares"),
        parse_number("market_value").alias("market_value"),
        parse_number("weightings").alias("given_weight"),
        ticker.isin(JUNK_TICKERS).alias("junk"),
    )
    # Group figures are partial aggregates joined back, so a fund whose daily group is
    # very large is still summed across many tasks.
    dated = F.when(F.col("date_text").isNotNull() & (F.col("date_text") != ""), F.struct("feed_file", "line_no", "date_text"))
    figures = lines.groupBy(*GROUP).agg(
        F.sum(F.when(~F.col("junk"), F.col("market_value"))).alias("_denominator"),
        parse_date_text(F.min(dated)["date_text"]).alias("as_of_date"),
        F.max("published_at").alias("group_published_at"),
    )
    imputed = F.when(F.col("_denominator") != 0, F.col("market_value") / F.col("_denominator") * 100)
    lines = lines.join(figures, GROUP).select(
        *lines.columns,
        F.coalesce(F.col("given_weight"), imputed).alias("weight"),
        "as_of_date",
        "group_published_at",
    )
    kept = ~F.col("junk") & F.col("shares").isNotNull() & F.col("market_value").isNotNull() & F.col("weight").isNotNull()
    line_date = F.coalesce(F.col("as_of_date"), utc_date("published_at"))
    bad = (utrim(F.col("ticker")) == "") | (utrim(F.col("name")) == "") | line_date.isNull()
    return lines.withColumn("kept", kept).withColumn("bad", kept & bad)


def conformed_feed(feed: DataFrame, registry: DataFrame) -> DataFrame:
    """:func:`conform_lines`, materialized once for jobs that read it several times."""
    return materialize(conform_lines(feed, registry))


def group_date(as_of_date: Column, published_at: Column) -> Column:
    """A group's date: its date column, else the UTC date of its latest publication."""
    return F.coalesce(as_of_date, utc_date(published_at))


def validated_groups(lines: DataFrame) -> DataFrame:
    """Per group with at least one line: kept and bad record counts, validity and date."""
    return lines.groupBy(*GROUP).agg(
        F.count_if("kept").cast("long").alias("kept_rows"),
        F.count_if("bad").cast("long").alias("bad_rows"),
        F.first("as_of_date", ignorenulls=True).alias("as_of_date"),
        F.max("group_published_at").alias("published_at"),
    ).select(
        *GROUP,
        "kept_rows",
        "bad_rows",
        (F.col("bad_rows") == 0).alias("valid"),
        group_date(F.col("as_of_date"), F.col("published_at")).alias("date"),
        "published_at",
    )


def last_per_ticker(lines: DataFrame) -> DataFrame:
    """Of each group's kept lines, the last one per ticker in file order."""
    w = Window.partitionBy(*GROUP, "ticker").orderBy(F.col("feed_file").desc(), F.col("line_no").desc())
    return (
        lines.where("kept")
        .withColumn("_last", F.row_number().over(w))
        .where(F.col("_last") == 1)
        .drop("_last")
    )


def snapshot_choice(groups: DataFrame) -> DataFrame:
    """Each group's outcome: 'failed' (invalid or no kept line), 'superseded' (a later
    published group, ties by higher version, gives the same fund and date) or 'loaded'."""
    candidate = F.col("valid") & (F.col("kept_rows") > 0)
    w = Window.partitionBy("fund", "date", "_candidate").orderBy(
        F.col("published_at").desc(), F.col("version").desc(), F.col("feed_day").desc()
    )
    ranked = groups.withColumn("_candidate", candidate).withColumn("_rank", F.row_number().over(w))
    status = (
        F.when(~F.col("_candidate"), F.lit("failed"))
        .when(F.col("_rank") == 1, F.lit("loaded"))
        .otherwise(F.lit("superseded"))
    )
    return ranked.withColumn("status", status).drop("_candidate", "_rank")


def feed_snapshots(feed: DataFrame, registry: DataFrame) -> DataFrame:
    """One validated snapshot per fund and date, the latest published group winning whole."""
    lines = conformed_feed(feed, registry)
    winners = snapshot_choice(validated_groups(lines)).where(F.col("status") == "loaded").select(*GROUP, "date")
    return last_per_ticker(lines).join(winners, GROUP).select(
        "fund", "date", "ticker", "name", "shares", "market_value", "weight"
    )


def feed_ingest_report(feed: DataFrame, registry: DataFrame) -> DataFrame:
    """Per group: its date, whether it loaded, failed or was superseded, and rows loaded."""
    lines = conformed_feed(feed, registry)
    choice = snapshot_choice(validated_groups(lines))
    loaded_rows = last_per_ticker(lines).groupBy(*GROUP).agg(F.count(F.lit(1)).cast("long").alias("_rows"))
    return choice.join(loaded_rows, GROUP, "left").select(
        "fund",
        "feed_day",
        "version",
        F.col("date").alias("as_of_date"),
        "status",
        F.when(F.col("status") == "loaded", F.coalesce("_rows", F.lit(0))).otherwise(F.lit(0)).cast("long").alias("rows_loaded"),
    )


def feed_corrections(feed: DataFrame, registry: DataFrame) -> DataFrame:
    """Diff of version 0 against version 1 for every fund and day valid in both."""
    lines = conformed_feed(feed, registry)
    valid = validated_groups(lines).where(F.col("valid") & (F.col("kept_rows") > 0)).select(*GROUP)
    kept = last_per_ticker(lines).join(valid, GROUP)
    both = valid.groupBy("fund", "feed_day").agg(F.countDistinct("version").alias("_n")).where(F.col("_n") == 2).drop("_n")
    side_cols = ["name", "shares", "market_value"]
    start = kept.where(F.col("version") == 0).join(both, ["fund", "feed_day"]).select(
        "fund", "feed_day", "ticker", *[F.col(c).alias(f"s_{c}") for c in side_cols]
    )
    end = kept.where(F.col("version") == 1).join(both, ["fund", "feed_day"]).select(
        "fund", "feed_day", "ticker", *[F.col(c).alias(f"e_{c}") for c in side_cols]
    )
    j = start.join(end, ["fund", "feed_day", "ticker"], "full")
    return j.select(
        "fund",
        "feed_day",
        "ticker",
        F.coalesce("e_name", "s_name").alias("name"),
        classify_status(F.col("s_shares"), F.col("e_shares")).alias("status"),
        position_delta(F.col("s_shares"), F.col("e_shares")).alias("shares_delta"),
        position_delta(F.col("s_market_value"), F.col("e_market_value")).alias("market_value_delta"),
    )
