"""Table schemas and the fixed vocabularies the conforming rules rely on."""

from __future__ import annotations

from pyspark.sql import types as T

HOLDINGS = T.StructType(
    [
        T.StructField("fund", T.StringType()),
        T.StructField("date", T.DateType()),
        T.StructField("ticker", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("shares", T.DoubleType()),
        T.StructField("market_value", T.DoubleType()),
        T.StructField("weight", T.DoubleType()),
    ]
)
HOLDINGS_COLUMNS = [f.name for f in HOLDINGS.fields]

FUND_REGISTRY = T.StructType(
    [
        T.StructField("fund_id", T.LongType()),
        T.StructField("fund_code", T.StringType()),
        T.StructField("fund_name", T.StringType()),
        T.StructField("issuer", T.StringType()),
        T.StructField("page_url", T.StringType()),
        T.StructField("feed_account", T.StringType()),
        T.StructField("sweep_ticker", T.StringType()),
        T.StructField("listed_on", T.DateType()),
        T.StructField("delisted_on", T.DateType()),
    ]
)

# The shared feed keeps every value as text; numbers and dates are parsed explicitly.
FEED_POSITIONS = T.StructType(
    [
        T.StructField("feed_file", T.StringType()),
        T.StructField("published_at", T.TimestampType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("date_text", T.StringType()),
        T.StructField("account", T.StringType()),
        T.StructField("stock_ticker", T.StringType()),
        T.StructField("security_name", T.StringType()),
        T.StructField("shares", T.StringType()),
        T.StructField("market_value", T.StringType()),
        T.StructField("weightings", T.StringType()),
    ]
)

LANDED_FILES = T.StructType(
    [
        T.StructField("file_id", T.LongType()),
        T.StructField("path", T.StringType()),
        T.StructField("fund_hint", T.StringType()),
        T.StructField("landed_at", T.TimestampType()),
        T.StructField("content", T.BinaryType()),
    ]
)

FUND_PAGES = T.StructType(
    [
        T.StructField("page_id", T.LongType()),
        T.StructField("url", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("html", T.StringType()),
    ]
)

COMPARE_REQUESTS = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("fund", T.StringType()),
        T.StructField("start_date", T.DateType()),
        T.StructField("end_date", T.DateType()),
        T.StructField("metric", T.StringType()),
        T.StructField("top_n", T.IntegerType()),
        T.StructField("hide_cash", T.BooleanType()),
        T.StructField("exclude_cash", T.BooleanType()),
        T.StructField("hide_sweep", T.BooleanType()),
        T.StructField("exclude_sweep", T.BooleanType()),
        T.StructField("requested_at", T.TimestampType()),
    ]
)

LOAD_COMMANDS = T.StructType(
    [
        T.StructField("command_id", T.LongType()),
        T.StructField("submitted_at", T.TimestampType()),
        T.StructField("path", T.StringType()),
        T.StructField("recursive", T.BooleanType()),
        T.StructField("date_override", T.DateType()),
        T.StructField(
            "extra_aliases",
            T.ArrayType(T.StructType([T.StructField("field", T.StringType()), T.StructField("alias", T.StringType())])),
        ),
        T.StructField("header_words", T.ArrayType(T.StringType())),
        T.StructField("missing_words", T.ArrayType(T.StringType())),
    ]
)

PAGE_DOWNLOADS = T.StructType(
    [
        T.StructField("download_id", T.LongType()),
        T.StructField("url", T.StringType()),
        T.StructField("downloaded_at", T.TimestampType()),
        T.StructField("date_override", T.DateType()),
        T.StructField("content", T.BinaryType()),
    ]
)

TABLES = {
    "holdings": HOLDINGS,
    "fund_registry": FUND_REGISTRY,
    "feed_positions": FEED_POSITIONS,
    "landed_files": LANDED_FILES,
    "fund_pages": FUND_PAGES,
    "compare_requests": COMPARE_REQUESTS,
    "load_commands": LOAD_COMMANDS,
    "page_downloads": PAGE_DOWNLOADS,
}

# Header aliases after normalisation, in priority order per canonical field.
FIELD_ALIASES = {
    "ticker": ["ticker", "symbol", "stockticker"],
    "name": ["name", "holding", "security", "securityname"],
    "shares": ["shares", "shs", "sharesparvalue"],
    "market_value": ["marketvalue", "marketvalueusd"],
    "weight": [
        "weight",
        "weighting",
        "weightings",
        "percentofnav",
        "weightofnav",
        "percentofnetassets",
        "pctofnav",
        "percentmarketvalue",
    ],
}
REQUIRED_FIELDS = ["ticker", "name", "shares", "market_value"]

# Normalised headers that may carry the as-of date, in the order they are tried.
DATE_HEADERS = ["date", "asofdate", "asof"]

# Exact headers that name the fund in a multi-fund file, in the order they are tried.
FUND_HEADERS = ["Account", "Account Ticker", "Fund Ticker"]

# Cell texts that count as a missing value, as a CSV reader with default null handling
# sees them.
MISSING_TOKENS = ["NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "None", "#N/A", "<NA>"]

# Tickers that mark a row as not being a position (compared after upper-casing).
JUNK_TICKERS = ["", "NAN", "TOTAL"]

# File extensions that hold holdings tables.
HOLDINGS_EXTENSIONS = ["csv", "xlsx", "xlsm", "xls"]
