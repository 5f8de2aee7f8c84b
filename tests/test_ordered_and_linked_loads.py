"""Ordered loads and loads of linked files, on worked cases and against plain Python."""

from __future__ import annotations

import datetime as dt
import os
import random

import pytest
from pyspark.sql import functions as F
from snapfolio.operators.ordered_loads import ordered_files, ordered_results
from snapfolio.plans import landing_jobs
from snapfolio.schema import  LANDED_FILES, LOAD_COMMANDS
from snapfolio.session import storage_dir

DAY = dt.datetime(2024, 3, 1, 12)
HEAD = "Ticker,Name,Shares,Market Value,Weight\n"


def landed(spark, *files):
    """Files from (file_id, path, content[, landed_at])."""
    rows = [(f[0], f[1], None, f[3] if len(f) > 3 else DAY, f[2].encode()) for f in files]
    return spark.createDataFrame(rows, LANDED_FILES)


def commands(spark, *orders):
    """Orders from (command_id, path) and any other fields by name, submitted in order of their ids."""
    names = LOAD_COMMANDS.fieldNames()
    usual = {"recursive": False}
    return spark.createDataFrame(
        [tuple((usual | {"command_id": i, "path": path, "submitted_at": DAY + dt.timedelta(days=i)} | more).get(n) for n in names) for i, path, more in orders],
        LOAD_COMMANDS,
    )


def held(positions):
    return sorted((r.fund, str(r.date), r.ticker, r.shares, r.market_value) for r in positions.collect())


def statuses(report):
    return {(r.command_id, r.file_id): r.status for r in report.collect()}


def test_orders_find_files_by_path_and_folder(spark):
    files = landed(
        spark,
        (1, "landing/za/a.csv", ""),
        (2, "landing/za/old/b.CSV", ""),
        (3, "landing/za/notes.txt", ""),
        (4, "landing/zab/c.csv", ""),
        (5, "landing/za/late.csv", "", DAY + dt.timedelta(days=90)),
        (6, "landing/za/a.csv", ""),
    )
    orders = commands(
        spark,
        (1, "landing/za", {}),
        (2, "landing/za", {"recursive": True}),
        (3, "landing", {"recursive": True}),
        (4, "landing", {}),
        (5, "landing/za/notes.txt", {}),
        (6, "landing/za/a.csv", {}),
        (7, "landing/z", {"recursive": True}),
    )
    found = {}
    for row in ordered_files(orders, files).collect():
        found.setdefault(row.command_id, set()).add(row.file_id)
    assert found == {1: {1, 6}, 2: {1, 2, 6}, 3: {1, 2, 4, 6}, 5: {3}, 6: {1, 6}}


def test_each_order_reads_files_by_its_own_rules(spark):
    text = "Report, of all\nCode,Label,Shares,Market Value,Weight\nAA,One,5,10,50\nBB,Two,n.a.,10,50\n"
    files = landed(spark, (1, "landing/za/x_2024-01-05.csv", text))
    aliases = [{"field": "ticker", "alias": "CODE "}, {"field": "name", "alias": "Label"}]
    orders = commands(
        spark,
        (1, "landing/za", {}),
        (2, "landing/za", {"header_words": ["code", "LABEL"], "extra_aliases": aliases}),
        (3, "landing/za", {"header_words": ["Code"], "extra_aliases": aliases, "missing_words": ["One"], "date_override": dt.date(2024, 2, 2)}),
        (4, "landing/zz", {}),
    )
    report, positions = ordered_results(orders, files)
    assert statuses(report) == {(1, 1): "failed", (2, 1): "loaded", (3, 1): "loaded", (4, None): "no files"}
    assert held(positions) == [("ZA", "2024-01-05", "AA", 5.0, 10.0), ("ZA", "2024-02-02", "AA", 5.0, 10.0)]
    assert {(str(r.date), r.name) for r in positions.collect()} == {("2024-01-05", "One"), ("2024-02-02", "nan")}


def test_own_aliases_rank_before_added_ones(spark):
    files = landed(spark, (1, "landing/za/2024-01-05.csv", "Symbol,Alt,Name,Shares,Market Value,Weight,Name Ticker\nAA,CC,One,5,10,50,x\n"))
    added = [{"field": "ticker", "alias": "Alt"}, {"field": "shares", "alias": "Market Value"}]
    _, positions = ordered_results(commands(spark, (1, "landing", {"recursive": True, "extra_aliases": added})), files)
    assert held(positions) == [("ZA", "2024-01-05", "AA", 5.0, 10.0)]


def test_the_last_order_and_in_it_the_last_path_supplies_a_snapshot(spark):
    files = landed(
        spark,
        (1, "landing/za/a_2024-01-05.csv", HEAD + "AA,One,1,1,1\nBB,Two,1,1,1\n"),
        (2, "landing/za/b_2024-01-05.csv", HEAD + "AA,One,2,2,2\n"),
        (3, "landing/za/c_2024-01-05.csv", HEAD + "AA,Three,3,3,3\n"),
        (4, "landing/za/d_2024-01-05.xls", "no workbook"),
    )
    folder, first = (1, "landing/za", {}), (2, "landing/za/a_2024-01-05.csv", {})
    report, positions = ordered_results(commands(spark, folder), files)
    assert statuses(report) == {(1, 1): "superseded", (1, 2): "superseded", (1, 3): "loaded", (1, 4): "failed"}
    assert held(positions) == [("ZA", "2024-01-05", "AA", 3.0, 3.0)]
    report, positions = ordered_results(commands(spark, folder, first), files)
    assert held(positions) == [("ZA", "2024-01-05", "AA", 1.0, 1.0), ("ZA", "2024-01-05", "BB", 1.0, 1.0)]


@pytest.mark.parametrize("job", [landing_jobs.backfill_runs])
def test_loading_again_changes_nothing(spark, sf0001, job):
    store = os.path.join(storage_dir(spark, "test"), "holdings")
    mark = F.sum(F.xxhash64(*["fund", "date", "ticker", "name", "shares", "market_value"]).cast("decimal(38,0)"))
    first = job(spark, sf0001, store_path=store).agg(F.count("*"), mark).first()
    assert job(spark, sf0001, store_path=store).agg(F.count("*"), mark).first() == first
