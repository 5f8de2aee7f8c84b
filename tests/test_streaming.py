"""Streaming loads and views: many small arrivals, a restart midway and a replay give the
batch result."""

from __future__ import annotations

import os
import tempfile
import zlib

import pyarrow.parquet as pq

from snapfolio.operators import backfill, diff
from snapfolio.schema import HOLDINGS
from snapfolio.session import storage_dir
from snapfolio.streaming import history_stream


def split_table(source: str, key: str, parts: int, prefix: str) -> str:
    """Copy a Parquet table into ``parts`` files by a hash of ``key``, in shuffled order."""
    table = pq.read_table(source)
    folder = tempfile.mkdtemp(prefix="snapfolio-stream-")
    keys = table.column(key).to_pylist()
    buckets = [zlib.crc32(str(k).encode()) % parts for k in keys]
    for i in reversed(range(parts)):
        mask = [b == i for b in buckets]
        pq.write_table(table.filter(mask), os.path.join(folder, f"{prefix}-{i:03d}.parquet"))
    return folder


def same_rows(a, b) -> bool:
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_history_diff_stream_with_restart_matches_batch(spark, sf0001):
    folder = split_table(f"{sf0001}/holdings.parquet", "date", 5, "holdings")
    state = storage_dir(spark, "test-history")
    first = history_stream.HistoryDiffStream(spark, state)
    first.run(history_stream.holdings_stream(spark, folder, "holdings-00[34].parquet", max_files=1))
    # A restart with the full set of files resumes from the recorded progress.
    second = history_stream.HistoryDiffStream(spark, state)
    second.run(history_stream.holdings_stream(spark, folder, "holdings-*.parquet", max_files=1))
    batch = diff.history_diff(spark.read.schema(HOLDINGS).parquet(f"{sf0001}/holdings.parquet")).select(
        *history_stream.RESULT_COLUMNS
    )
    assert same_rows(second.result(), batch)


def test_a_table_of_many_files_is_streamed_whole(spark, sf0001):
    root = tempfile.mkdtemp(prefix="snapfolio-stream-")
    holdings = spark.read.schema(HOLDINGS).parquet(f"{sf0001}/holdings.parquet")
    holdings.repartition(3).write.parquet(f"{root}/holdings.parquet")
    batch = diff.history_diff(holdings).select(*history_stream.RESULT_COLUMNS)
    assert same_rows(history_stream.streaming_history_diff(spark, root), batch)
    assert same_rows(history_stream.streaming_history_diff(spark, sf0001), batch)
