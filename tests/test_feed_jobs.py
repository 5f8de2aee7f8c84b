"""Feed conforming steps, snapshots and loads against their SQL statements."""

from __future__ import annotations

import pytest

from snapfolio.plans import feed_jobs as q
from tests.oracle import assert_matches_sql

CASES = [
    ("parse_numbers", q.PARSE_NUMBERS_SQL),
    ("filter_fund", q.FILTER_FUND_SQL),
    ("clean_text", q.CLEAN_TEXT_SQL),
    ("drop_junk_rows", q.DROP_JUNK_ROWS_SQL),
    ("impute_weights", q.IMPUTE_WEIGHTS_SQL),
    ("drop_incomplete", q.DROP_INCOMPLETE_SQL),
    ("date_from_column", q.DATE_FROM_COLUMN_SQL),
    ("validate_records", q.VALIDATE_RECORDS_SQL),
    ("dedup_keep_last", q.DEDUP_KEEP_LAST_SQL),
    ("feed_snapshots", q.FEED_SNAPSHOTS_SQL),
    ("feed_ingest_report", q.FEED_INGEST_REPORT_SQL),
    ("feed_corrections", q.FEED_CORRECTIONS_SQL),
    ("feed_ingest", q.MERGED_HOLDINGS_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, data_dir, folder, name, sql):
    root = f"{data_dir}/{folder}"
    df = getattr(q, name)(spark, root)
    assert_matches_sql(df, root, sql)
