"""Loading a landing zone of holdings files: per-file outcomes and the winning snapshots.

Every file is conformed in one plan. A failed file writes nothing and does not stop the
others. For each ``(fund, date)`` the good file that is last in path order (or, for
files that arrive over time, the one that landed last) supplies the whole snapshot.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from snapfolio.operators.conform import conform_rows, conformed_positions, source_outcomes
from snapfolio.session import materialize
from snapfolio.sources.landing import holdings_files, landed_raw, landing_sources, path_sort_key


def path_order_key() -> list[Column]:
    """Later files win: path order (segment by segment), ties by file id."""
    return [path_sort_key(F.col("path")).desc(), F.col("file_id").desc()]


def arrival_order_key() -> list[Column]:
    """Later arrivals win: landing time, ties by path, then file id."""
    return [F.col("landed_at").desc(), F.col("path").desc(), F.col("file_id").desc()]


def conform_landed(landed: DataFrame, override_date=None) -> tuple[DataFrame, DataFrame, DataFrame]:
    """``(rows, outcomes, unreadable)`` for every holdings file of ``landed``."""
    raw, unreadable = landed_raw(landed)
    rows = materialize(conform_rows(raw, landing_sources(landed, override_date)))
    return rows, source_outcomes(rows), unreadable


def file_results(landed: DataFrame, override_date=None, winner_order: list[Column] | None = None):
    """``(report, positions)`` of a landing zone load.

    ``report`` has one row per holdings file: ``file_id, path, fund, as_of_date, status,
    rows_loaded, error``. ``positions`` are the rows of the winning ``(fund, date)``
    snapshots: ``fund, date, ticker, name, shares, market_value, weight``.
    """
    report, positions, _ = file_outcomes(landed, override_date, winner_order)
    return report, positions


def file_outcomes(landed: DataFrame, override_date=None, winner_order: list[Column] | None = None):
    """As :func:`file_results`, plus ``winners``: ``file_id, fund, date, landed_at, path``
    of the file that supplies each snapshot."""
    order = winner_order or path_order_key()
    rows, outcomes, unreadable = conform_landed(landed, override_date)
    files = holdings_files(landed).select("file_id", "path", "landed_at")
    positions = conformed_positions(rows, outcomes).withColumnRenamed("source_id", "file_id")
    pairs = positions.groupBy("file_id", "fund", "date").agg(F.count(F.lit(1)).cast("long").alias("_rows"))
    w = Window.partitionBy("fund", "date").orderBy(*order)
    ranked = pairs.join(files, "file_id").withColumn("_rank", F.row_number().over(w))
    winners = ranked.where(F.col("_rank") == 1).select("file_id", "fund", "date", "_rows", "landed_at", "path")
    loaded = winners.groupBy("file_id").agg(F.sum("_rows").cast("long").alias("rows_loaded"))
    outcome = outcomes.withColumnRenamed("source_id", "file_id")
    bad = unreadable.withColumnRenamed("source_id", "file_id").withColumnRenamed("error", "_read_error")
    report = (
        files.join(outcome, "file_id", "left")
        .join(bad, "file_id", "left")
        .join(loaded, "file_id", "left")
    )
    error = F.coalesce(
        F.col("_read_error"),
        F.when(F.col("kept_rows").isNull(), F.lit("no data rows")),
        F.col("error"),
    )
    status = (
        F.when(error.isNotNull(), F.lit("failed"))
        .when(F.col("rows_loaded").isNotNull(), F.lit("loaded"))
        .otherwise(F.lit("superseded"))
    )
    report = report.select(
        "file_id",
        "path",
        "fund",
        F.col("date").alias("as_of_date"),
        status.alias("status"),
        F.when(status == "loaded", F.col("rows_loaded")).otherwise(F.lit(0)).cast("long").alias("rows_loaded"),
        error.alias("error"),
    )
    snapshot_rows = positions.join(winners.select("file_id", "fund", "date"), ["file_id", "fund", "date"]).select(
        "fund", "date", "ticker", "name", "shares", "market_value", "weight"
    )
    return report, snapshot_rows, winners.drop("_rows")
