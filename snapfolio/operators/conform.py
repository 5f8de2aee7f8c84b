"""Conforming raw tables of any layout into typed, validated holdings rows.

Input is one row per data row of a source table (a landed file, a workbook sheet or a
page table): ``source_id, row_no, cells``, and the columns that its header was resolved to,
once for each file or different header. So cleaning, number parsing, weight imputation, validation and de-duplication are
column expressions and windows per source, so files of different layouts conform in one
plan. Aliases are looked up by position in the header first and the cell read second, so
a null cell never falls through to a lower-priority alias.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from snapfolio.functions.dates import parse_date_text
from snapfolio.functions.numbers import parse_number
from snapfolio.functions.text import clean_name, clean_ticker, is_missing_cell, normalize_header, utrim
from snapfolio.schema import DATE_HEADERS, FIELD_ALIASES, FUND_HEADERS, JUNK_TICKERS, REQUIRED_FIELDS

FIELDS = ["ticker", "name", "shares", "market_value", "weight"]


def normalized_headers(header: Column) -> Column:
    return F.transform(header, normalize_header)


def rightmost(norm: Column, key: Column | str) -> Column:
    """0-based index of the rightmost header normalising to ``key``; null if none."""
    k = F.lit(key) if isinstance(key, str) else key
    pos = F.array_position(F.reverse(norm), k)
    return F.when(pos > 0, (F.size(norm) - pos).cast("int"))


def weight_fallback(norm: Column) -> Column:
    """Leftmost distinct header containing 'weight' but neither 'average' nor 'avg'."""
    like = F.filter(
        norm, lambda h: h.contains("weight") & ~h.contains("average") & ~h.contains("avg")
    )
    return F.when(F.size(like) > 0, rightmost(norm, F.element_at(like, 1)))


def column_positions(header: Column, norm: Column | None = None, extra: Column | None = None) -> dict[str, Column]:
    """Per canonical field, the 0-based column chosen by alias priority (null if none).

    ``norm`` is the header already normalised, when the caller holds it as a column. ``extra`` is an
    array of more aliases (``field``, ``alias``), which rank after a field's own.
    """
    norm = normalized_headers(header) if norm is None else norm
    cols = {}
    for field in FIELDS:
        choices = [rightmost(norm, alias) for alias in FIELD_ALIASES[field]]
        if extra is not None:
            own = F.transform(F.filter(extra, lambda a: a["field"] == field), lambda a: normalize_header(a["alias"]))
            choices.append(rightmost(norm, F.get(F.filter(own, lambda alias: F.array_contains(norm, alias)), F.lit(0))))
        cols[field] = F.coalesce(*choices)
    cols["weight"] = F.coalesce(cols["weight"], weight_fallback(norm))
    return cols


def choose_columns(headers: DataFrame, extra: str | None = None) -> DataFrame:
    """``headers`` with ``columns``: where its ``header`` array has each field, the account and the
    dates, and which required fields it lacks. ``extra`` names a column of more aliases."""
    headers = headers.withColumn("_norm", normalized_headers(F.col("header")))
    norm = F.col("_norm")
    pos = column_positions(F.col("header"), norm, F.col(extra) if extra else None)
    account = F.coalesce(*[F.nullif(F.array_position("header", h), F.lit(0)) - 1 for h in FUND_HEADERS])
    dates = F.array(*[rightmost(norm, h) for h in DATE_HEADERS])
    found = headers.select("*", F.struct(*[pos[f].alias(f) for f in FIELDS], account.alias("account"), dates.alias("dates")).alias("_found"))
    missing = missing_fields({f: F.col(f"_found.{f}") for f in FIELDS})
    return found.withColumn("columns", F.struct("_found.*", missing.alias("missing"))).drop("_norm", "_found")


def resolve_headers(raw: DataFrame, extra: str | None = None) -> DataFrame:
    """Table rows with ``columns`` in place of their ``header``. Each different header is resolved
    once, however many rows carry it. ``extra`` is as in :func:`choose_columns`."""
    keys = ["header", extra] if extra else ["header"]
    same = [F.col(f"h.{k}").eqNullSafe(F.col(f"r.{k}")) for k in keys]
    known = choose_columns(raw.select(*keys).distinct(), extra)
    others = [f"r.{c}" for c in raw.columns if c not in keys]
    return raw.alias("r").join(known.alias("h"), same).select(*others, "h.columns")


def cell_at(cells: Column, index: Column) -> Column:
    """The cell at a 0-based index; null past the end of a short row."""
    return F.when(index.isNotNull(), F.try_element_at(cells, (index + 1).cast("int")))


def missing_fields(positions: dict[str, Column]) -> Column:
    """Sorted names of the required fields that resolve to no column."""
    return F.array_sort(
        F.array_compact(F.array(*[F.when(positions[f].isNull(), F.lit(f)) for f in REQUIRED_FIELDS]))
    )


def conform_rows(raw: DataFrame, sources: DataFrame, fund_from_account: bool = True) -> DataFrame:
    """Every raw row cleaned and parsed, with its source's figures.

    ``raw`` has ``source_id, row_no, cells`` and the ``columns`` chosen for its header.
    ``sources`` has ``source_id, default_fund, fixed_date, fallback_date``: the fund used
    when no account column names one, a date that takes precedence over the date column
    (an override or the file name's date) and one used after it. Output columns include
    ``missing`` (required fields without a column), ``fund``, ``ticker``, ``name``,
    ``shares``, ``market_value``, ``weight``, ``junk``, ``kept``, ``duplicate``, ``date``,
    ``date_source`` and ``invalid`` (the source has a kept record with an empty name).
    """
    # The wide cell arrays are not needed past this point; dropping them keeps the per-source
    # shuffle and sorts narrow.
    rows = raw.join(sources, "source_id")
    rows = rows.select(
        "*",
        F.col("columns.missing").alias("missing"),
        *[cell_at(F.col("cells"), F.col(f"columns.{f}")).alias(f"_{f}") for f in FIELDS],
        cell_at(F.col("cells"), F.col("columns.account")).alias("_account"),
        *[cell_at(F.col("cells"), F.get("columns.dates", F.lit(i))).alias(f"_date{i}") for i in range(len(DATE_HEADERS))],
    ).drop("columns", "cells")
    ticker = clean_ticker(F.col("_ticker"))
    account_fund = F.nullif(F.upper(utrim(F.col("_account"))), F.lit("")) if fund_from_account else F.lit(None)
    rows = rows.select(
        "*",
        F.coalesce(account_fund, F.col("default_fund")).alias("fund"),
        ticker.alias("ticker"),
        clean_name(F.col("_name")).alias("name"),
        parse_number("_shares").alias("shares"),
        parse_number("_market_value").alias("market_value"),
        parse_number("_weight").alias("given_weight"),
        ticker.isin(JUNK_TICKERS).alias("junk"),
    )
    src = Window.partitionBy("source_id")
    denominator = F.sum(F.when(~F.col("junk"), F.col("market_value"))).over(src)
    imputed = F.when(denominator != 0, F.col("market_value") / denominator * 100)
    column_dates = []
    for i in range(len(DATE_HEADERS)):
        cell = F.col(f"_date{i}")
        first = F.min(F.when(cell.isNotNull() & ~is_missing_cell(cell), F.struct("row_no", cell.alias("v")))).over(src)
        column_dates.append(parse_date_text(first["v"]))
    column_date = F.coalesce(*column_dates)
    rows = rows.select(
        "*",
        F.coalesce(F.col("given_weight"), imputed).alias("weight"),
        column_date.alias("column_date"),
    )
    kept = ~F.col("junk") & F.col("shares").isNotNull() & F.col("market_value").isNotNull() & F.col("weight").isNotNull()
    rows = rows.withColumn("kept", kept & (F.size("missing") == 0))
    # Dropped rows are ranked apart: an incomplete row never replaces a complete one.
    last = Window.partitionBy("source_id", "fund", "ticker", "kept").orderBy(F.col("row_no").desc())
    rank_in_key = F.when(F.col("kept"), F.row_number().over(last))
    empty_name = F.col("kept") & (utrim(F.col("name")) == "")
    return rows.select(
        "*",
        (F.col("kept") & (rank_in_key > 1)).alias("duplicate"),
        F.coalesce(F.col("fixed_date"), F.col("column_date"), F.col("fallback_date")).alias("date"),
        F.when(F.col("fixed_date").isNotNull(), F.lit("file_name"))
        .when(F.col("column_date").isNotNull(), F.lit("column"))
        .when(F.col("fallback_date").isNotNull(), F.lit("fallback"))
        .alias("date_source"),
        F.max(empty_name.cast("int")).over(src).cast("boolean").alias("invalid"),
    )


def source_outcomes(rows: DataFrame) -> DataFrame:
    """Per source with data rows: its fund, date, failure (null when good) and kept rows.

    A source fails, in this order, for lacking a date, lacking required columns, holding
    a kept record with an empty name, or keeping no rows.
    """
    good = F.col("kept") & ~F.col("duplicate")
    agg = rows.groupBy("source_id").agg(
        F.first("missing").alias("missing"),
        F.first("date", ignorenulls=True).alias("date"),
        F.first("date_source", ignorenulls=True).alias("date_source"),
        F.max("invalid").alias("invalid"),
        F.count_if(good).cast("long").alias("kept_rows"),
        F.min(F.when(good, F.struct("row_no", "fund"))).alias("_first"),
        F.min(F.struct("row_no", "fund")).alias("_any"),
    )
    error = (
        F.when(F.col("date").isNull(), F.lit("no date"))
        .when(F.size("missing") > 0, F.concat(F.lit("missing columns: "), F.array_join("missing", ", ")))
        .when(F.col("invalid"), F.lit("invalid record: empty name"))
        .when(F.col("kept_rows") == 0, F.lit("no rows"))
    )
    return agg.select(
        "source_id",
        F.coalesce(F.col("_first.fund"), F.col("_any.fund")).alias("fund"),
        "date",
        "date_source",
        "missing",
        "kept_rows",
        error.alias("error"),
    )


def conformed_positions(rows: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Kept, de-duplicated rows of the sources that did not fail."""
    good = outcomes.where(F.col("error").isNull()).select("source_id")
    return rows.where(F.col("kept") & ~F.col("duplicate")).join(good, "source_id").select(
        "source_id", "row_no", "fund", "date", "ticker", "name", "shares", "market_value", "weight"
    )


def rejected_rows(rows: DataFrame) -> DataFrame:
    """Rows that conforming drops, with the reason: junk, incomplete or duplicate.

    Only sources with every required column are listed, so kept plus rejected rows
    equal the source's data rows.
    """
    reason = (
        F.when(F.col("junk"), F.lit("junk"))
        .when(~F.col("kept"), F.lit("incomplete"))
        .when(F.col("duplicate"), F.lit("duplicate"))
    )
    return (
        rows.where(F.size("missing") == 0)
        .select("source_id", "row_no", reason.alias("reason"))
        .where(F.col("reason").isNotNull())
    )
