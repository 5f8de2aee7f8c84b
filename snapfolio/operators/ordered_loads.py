"""Loads of landed files that an operator ordered, each with rules of its own.

An order names a file or a folder, and may say how its files are to be read: one date for all, other
words that mark a header line, more texts that stand for a missing value, more header aliases.
All orders are carried out in one job. Files are matched with orders by path, each file is read once
for every set of rules that it is ordered under, and of the orders that supply a snapshot the
last one wins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from snapfolio.operators.conform import conform_rows, conformed_positions, source_outcomes
from snapfolio.schema import HOLDINGS_COLUMNS
from snapfolio.session import materialize
from snapfolio.sources.landing import holdings_files, landed_raw, landing_sources, path_sort_key

RULES = ["date_override", "header_words", "missing_words", "extra_aliases"]


def ordered_files(commands: DataFrame, landed: DataFrame) -> DataFrame:
    """``command_id, file_id``: the files of each order that had landed when it was submitted.

    A file is found by its own path, whatever its kind, or by a folder above it if it may hold
    holdings: at any depth for recursive orders, else directly. Each file is listed under every
    folder above it, so finding them is an equality join.
    """
    files = landed.select("file_id", "path", "landed_at")
    named = files.select("file_id", "landed_at", F.col("path").alias("at"), F.lit(0).alias("above"))
    parts = F.split("path", "/")
    folders = F.transform(F.sequence(F.lit(1), F.size(parts) - 1), lambda n: F.struct(F.array_join(F.slice(parts, 1, n), "/").alias("at"), (F.size(parts) - n).alias("above")))
    inside = holdings_files(files).where(F.size(parts) > 1).select("file_id", "landed_at", F.inline(folders))
    orders = commands.select("command_id", "submitted_at", F.col("path").alias("at"), "recursive")
    found = named.union(inside).join(orders, "at").where("landed_at <= submitted_at and (above < 2 or recursive)")
    return found.select("command_id", "file_id").distinct()


def ordered_results(commands: DataFrame, landed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(report, positions)`` of all orders.

    ``report`` has one row per order and file: ``command_id, file_id, path, fund, as_of_date, status,
    rows_loaded, error``. A good file is 'superseded' if files later in path order supply all its
    snapshots in the same order, else 'loaded'. Orders without files have one row, with status
    'no files'. ``positions`` are the rows of each ``(fund, date)`` as the last order leaves them.
    """
    orders = commands.withColumn("rules", F.xxhash64(F.to_json(F.struct(*RULES))))
    found = materialize(ordered_files(commands, landed).join(orders.select("command_id", "submitted_at", "rules"), "command_id"))
    rules = orders.groupBy("rules").agg(*[F.first(c).alias(c) for c in RULES])
    source = F.struct("file_id", "rules")
    readings = found.select("file_id", "rules").distinct().join(rules, "rules").select(source.alias("source_id"), "file_id", *RULES)
    raw, unreadable = landed_raw(landed, readings.drop("date_override"))
    given = landing_sources(landed).withColumnRenamed("source_id", "file_id").join(readings.select("source_id", "file_id", "date_override"), "file_id")
    sources = given.select("source_id", "default_fund", F.coalesce("date_override", "fixed_date").alias("fixed_date"), "fallback_date")
    rows = materialize(conform_rows(raw, sources))
    outcomes = source_outcomes(rows)
    positions = conformed_positions(rows, outcomes)

    pairs = positions.groupBy("source_id", "fund", "date").agg(F.count("*").alias("rows"))
    files = found.join(landed.select("file_id", "path"), "file_id").withColumn("source_id", source)
    offered = files.join(pairs, "source_id")
    in_order = [path_sort_key(F.col("path")).desc(), F.col("file_id").desc()]
    of_order = Window.partitionBy("command_id", "fund", "date").orderBy(*in_order)
    supplied = materialize(offered.withColumn("place", F.row_number().over(of_order)).where("place = 1").drop("place"))
    of_all = Window.partitionBy("fund", "date").orderBy(F.col("submitted_at").desc(), F.col("command_id").desc())
    winners = supplied.withColumn("place", F.row_number().over(of_all)).where("place = 1").select("source_id", "fund", "date")

    loaded = supplied.groupBy("command_id", "file_id").agg(F.sum("rows").alias("rows"))
    read = outcomes.select("source_id", "fund", F.col("date").alias("as_of_date"), "error", F.lit(True).alias("read"))
    report = (
        files.join(read, "source_id", "left")
        .join(unreadable.withColumnRenamed("error", "unread"), "source_id", "left")
        .join(loaded, ["command_id", "file_id"], "left")
    )
    error = F.coalesce("unread", F.when(F.col("read").isNull(), "no data rows"), "error")
    status = F.when(error.isNotNull(), "failed").when(F.col("rows").isNotNull(), "loaded").otherwise("superseded")
    columns = ["command_id", "file_id", "path", "fund", "as_of_date", "status", "rows_loaded", "error"]
    report = report.withColumns({"status": status, "rows_loaded": F.coalesce("rows", F.lit(0)), "error": error}).select(*columns)
    idle = commands.join(found, "command_id", "left_anti").select("command_id", F.lit("no files").alias("status"), F.lit(0).cast("long").alias("rows_loaded"))
    report = report.unionByName(idle, allowMissingColumns=True)
    return report, positions.join(winners, ["source_id", "fund", "date"]).select(*HOLDINGS_COLUMNS)
