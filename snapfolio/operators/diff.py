"""Snapshot dates, comparison pairs and the position diff between two snapshots.

A diff is a full outer join of the start snapshot's rows with the end snapshot's rows on
the exact ticker, per fund and date pair. Repeated rows are not merged, so they multiply,
as a join does. The same join serves one pair per fund (the dashboard default), any
requested pairs, and every consecutive pair of a fund's history in one plan: each
holdings row is tagged with the pair it starts and the pair it ends, so one shuffle on
``(fund, start_date, end_date, ticker)`` covers the whole history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DIFF_COLUMNS = [
    "fund",
    "start_date",
    "end_date",
    "ticker",
    "name",
    "start_shares",
    "end_shares",
    "start_market_value",
    "end_market_value",
    "start_weight",
    "end_weight",
    "status",
    "shares_delta",
    "market_value_delta",
]

PAIR_KEYS = ["fund", "start_date", "end_date"]
#: Parts of a fund's securities that are compared apart when there are many pairs.
SPREAD = 16


def snapshot_dates(holdings: DataFrame) -> DataFrame:
    """Distinct ``(fund, date)`` of the stored snapshots."""
    return holdings.select("fund", "date").distinct()


def available_dates(holdings: DataFrame) -> DataFrame:
    """Each fund's snapshot dates in order: ``fund, date, date_rank, date_count``."""
    by_fund = Window.partitionBy("fund")
    return snapshot_dates(holdings).select(
        "fund",
        "date",
        F.row_number().over(by_fund.orderBy("date")).cast("long").alias("date_rank"),
        F.count(F.lit(1)).over(by_fund).cast("long").alias("date_count"),
    )


def latest_date_pair(holdings: DataFrame) -> DataFrame:
    """Default comparison per fund: its last two dates, or its only date twice.

    Columns ``fund, start_date, end_date, date_count``. One scan: the distinct dates are
    ranked newest first per fund and the two newest kept.
    """
    by_fund = Window.partitionBy("fund")
    ranked = snapshot_dates(holdings).select(
        "fund",
        "date",
        F.row_number().over(by_fund.orderBy(F.col("date").desc())).alias("_rank"),
        F.count(F.lit(1)).over(by_fund).alias("_count"),
    )
    return (
        ranked.where(F.col("_rank") <= 2)
        .groupBy("fund")
        .agg(
            F.max(F.when(F.col("_rank") == 1, F.col("date"))).alias("end_date"),
            F.max(F.when(F.col("_rank") == 2, F.col("date"))).alias("_previous"),
            F.max("_count").cast("long").alias("date_count"),
        )
        .select("fund", F.coalesce("_previous", "end_date").alias("start_date"), "end_date", "date_count")
    )


def consecutive_pairs(holdings: DataFrame) -> DataFrame:
    """Every consecutive pair of each fund's distinct dates: ``fund, start_date, end_date``."""
    w = Window.partitionBy("fund").orderBy("date")
    return (
        snapshot_dates(holdings)
        .select("fund", F.lag("date").over(w).alias("start_date"), F.col("date").alias("end_date"))
        .where(F.col("start_date").isNotNull())
    )


def side_rows(holdings: DataFrame, pairs: DataFrame, side: str) -> DataFrame:
    """Holdings rows of each pair's ``side`` date, tagged with the pair."""
    date_col = f"{side}_date"
    p = pairs.select(*PAIR_KEYS).distinct()
    rows = holdings.select(
        "fund",
        F.col("date").alias(date_col),
        "ticker",
        F.col("name").alias(f"{side}_name"),
        F.col("shares").alias(f"{side}_shares"),
        F.col("market_value").alias(f"{side}_market_value"),
        F.col("weight").alias(f"{side}_weight"),
    )
    return rows.join(p, ["fund", date_col])


def classify_status(start_shares, end_shares):
    """'added' without a start row, 'removed' without an end row, else 'changed'."""
    return (
        F.when(start_shares.isNull(), F.lit("added"))
        .when(end_shares.isNull(), F.lit("removed"))
        .otherwise(F.lit("changed"))
    )


def position_delta(start, end):
    """End minus start, a missing side counting 0."""
    return F.coalesce(end, F.lit(0.0)) - F.coalesce(start, F.lit(0.0))


def _compared(joined: DataFrame, *others: str) -> DataFrame:
    """Columns :data:`DIFF_COLUMNS` of rows that have both sides, after the ``others``."""
    return joined.select(
        *others,
        *PAIR_KEYS,
        "ticker",
        F.coalesce("end_name", "start_name").alias("name"),
        "start_shares",
        "end_shares",
        "start_market_value",
        "end_market_value",
        "start_weight",
        "end_weight",
        _status_from_presence().alias("status"),
        position_delta(F.col("start_shares"), F.col("end_shares")).alias("shares_delta"),
        position_delta(F.col("start_market_value"), F.col("end_market_value")).alias("market_value_delta"),
    )


def diff_pairs(holdings: DataFrame, pairs: DataFrame) -> DataFrame:
    """Diff of every ``(fund, start_date, end_date)`` in ``pairs``, columns :data:`DIFF_COLUMNS`.

    Start and end rows are tagged with their pair, then full-outer-joined on the pair and
    the exact ticker. A start row marks itself present with ``start_shares``; stored
    numbers are never null, so a null side means the position is absent there. Dates
    with no rows make every position added or removed.
    """
    start = side_rows(holdings, pairs, "start")
    end = side_rows(holdings, pairs, "end")
    joined = start.join(end, PAIR_KEYS + ["ticker"], "full")
    # A pair whose dates hold no rows on one side still keeps the other side's rows.
    return _compared(joined)


def diff_many_pairs(holdings: DataFrame, pairs: DataFrame) -> DataFrame:
    """The rows of :func:`diff_pairs` for every row of ``pairs``, after its other columns.

    For pairs that use each snapshot many times. Each security's history in a fund is one row, which
    meets the fund's pairs and looks up both dates. A fund's securities are spread over ``SPREAD`` parts,
    and its pairs go to each. Holdings are shuffled once, by fund and part, which also serves their
    grouping; they are not shuffled again for each pair.
    """
    others = [c for c in pairs.columns if c not in PAIR_KEYS]
    keys = ["fund", "part"]
    # The work lies in the rows that the join makes, not in its input, by which Spark would join tasks.
    tasks = int(holdings.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    held = F.struct("name", "shares", "market_value", "weight")
    dated = holdings.where("fund is not null and date is not null")
    parts = dated.withColumn("part", F.pmod(F.hash("ticker"), F.lit(SPREAD))).repartition(tasks, *keys)
    days = parts.groupBy(*keys, "ticker", "date").agg(F.collect_list(held).alias("held"))
    history = days.groupBy(*keys, "ticker").agg(F.map_from_entries(F.collect_list(F.struct("date", "held"))).alias("days"))
    # Positions without a ticker match none on the other date, so each side is looked up alone.
    sides = F.when(F.col("ticker").isNull(), F.array(F.lit("start"), F.lit("end"))).otherwise(F.array(F.lit("both")))
    history = history.select("*", F.explode(sides).alias("side"))
    spread = pairs.select("*", F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))).alias("part"))
    met = history.hint("merge").join(spread.repartition(tasks, *keys), keys)
    start = F.when(F.col("side") != "end", F.try_element_at("days", F.col("start_date")))
    end = F.when(F.col("side") != "start", F.try_element_at("days", F.col("end_date")))
    found = met.select(*others, *PAIR_KEYS, "ticker", start.alias("start"), end.alias("end")).where("start is not null or end is not null")
    one = found.withColumn("start", F.explode_outer("start")).withColumn("end", F.explode_outer("end"))
    columns = [F.col(f"{side}.{c}").alias(f"{side}_{c}") for side in ("start", "end") for c in ("name", "shares", "market_value", "weight")]
    return _compared(one.select(*others, *PAIR_KEYS, "ticker", *columns), *others)


def _status_from_presence():
    return classify_status(F.col("start_shares"), F.col("end_shares"))


def snapshot_diff(holdings: DataFrame) -> DataFrame:
    """Diff of each fund's two latest snapshots (its only snapshot against itself)."""
    return diff_pairs(holdings, latest_date_pair(holdings))


def history_diff(holdings: DataFrame) -> DataFrame:
    """Diff of every consecutive pair of each fund's snapshots, in one job."""
    return diff_pairs(holdings, consecutive_pairs(holdings))
