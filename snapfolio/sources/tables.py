"""Read the stored tables of a folder with their fixed schemas."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

from snapfolio.schema import TABLES


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read ``<root>/<name>.parquet``; known tables are read with their fixed schema."""
    reader = spark.read
    schema = TABLES.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(root, name))


def stream_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """``<root>/<name>.parquet`` as a stream, whether it is one file or a folder of files."""
    # A stream reads a single file only by a pattern; this one matches nothing but the name.
    pattern = re.sub(r"(\w)\.parquet$", r"[\1].parquet", table_path(root, name))
    return spark.readStream.schema(TABLES[name]).parquet(pattern)
