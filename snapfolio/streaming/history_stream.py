"""Keep every fund's consecutive-snapshot diff current while holdings rows stream in.

Each micro-batch's rows are appended to an accumulated copy of the stream, partitioned
by date (one folder per batch id, rewritten whole when a batch is replayed, so a restart
never doubles rows), and its ``(fund, date)`` keys to a small date index. Only the pairs
a batch can change are recomputed: for every ``(fund, date)`` it touches, the pair
ending on that date and the pair ending on the fund's next date. Those pairs' rows are
read through a semi-join on date, so dynamic partition pruning reads only the dates
involved, not the whole history. The result table is partitioned by
``(fund, end_date)`` and those partitions are overwritten, which also drops the pair a
newly arrived date splits in two. Progress is recorded in the stream's checkpoint, so a
restart resumes at the first unfinished batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from snapfolio.operators.diff import diff_pairs
from snapfolio.schema import HOLDINGS, HOLDINGS_COLUMNS
from snapfolio.session import materialize, shared_folder, storage_dir
from snapfolio.sources.tables import stream_table

RESULT = T.StructType(
    [
        T.StructField("fund", T.StringType()),
        T.StructField("start_date", T.DateType()),
        T.StructField("end_date", T.DateType()),
        T.StructField("ticker", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("shares_delta", T.DoubleType()),
        T.StructField("market_value_delta", T.DoubleType()),
    ]
)
RESULT_COLUMNS = [f.name for f in RESULT.fields]
DATE_INDEX = "fund string, date date"


class HistoryDiffStream:
    """A streaming history diff with its state under ``state_dir``."""

    def __init__(self, spark: SparkSession, state_dir: str):
        self.spark = spark
        self.state_dir = state_dir.rstrip("/")
        self.rows_path = f"{self.state_dir}/rows"
        self.dates_path = f"{self.state_dir}/dates"
        self.result_path = f"{self.state_dir}/diff"
        self.checkpoint = f"{self.state_dir}/_checkpoint"

    def accumulated(self) -> DataFrame:
        return self.spark.read.schema(HOLDINGS).parquet(self.rows_path).select(*HOLDINGS_COLUMNS)

    def result(self) -> DataFrame:
        return self.spark.read.schema(RESULT).parquet(self.result_path).select(*RESULT_COLUMNS)

    def _apply(self, batch: DataFrame, batch_id: int) -> None:
        shared_folder(self.spark)
        batch = materialize(batch.select(*HOLDINGS_COLUMNS))
        batch.write.mode("overwrite").partitionBy("date").parquet(f"{self.rows_path}/batch_id={batch_id}")
        touched = batch.select("fund", "date").distinct()
        touched.write.mode("overwrite").parquet(f"{self.dates_path}/batch_id={batch_id}")
        if touched.isEmpty():
            return
        dates = self.spark.read.schema(DATE_INDEX).parquet(self.dates_path).select("fund", "date").distinct()
        w = Window.partitionBy("fund").orderBy("date")
        ordered = dates.select(
            "fund", "date", F.lag("date").over(w).alias("_prev"), F.lead("date").over(w).alias("_next")
        )
        ends = (
            ordered.join(touched, ["fund", "date"])
            .select("fund", F.explode(F.array_compact(F.array("date", "_next"))).alias("end_date"))
            .distinct()
        )
        pairs = (
            ordered.where(F.col("_prev").isNotNull())
            .select("fund", F.col("_prev").alias("start_date"), F.col("date").alias("end_date"))
            .join(ends, ["fund", "end_date"], "left_semi")
        )
        needed = (
            pairs.select(F.col("start_date").alias("date"))
            .union(pairs.select(F.col("end_date").alias("date")))
            .distinct()
        )
        rows = self.accumulated().join(needed, "date", "left_semi")
        # Adds nothing, but makes the folder that the first batch reads.
        self.spark.createDataFrame([], RESULT).write.mode("append").partitionBy("end_date").parquet(self.result_path)
        changed = diff_pairs(rows, pairs).select(*RESULT_COLUMNS)
        # One folder for each end date: those of the changed pairs are written again, with the
        # other funds' pairs as they were.
        kept = (
            self.result()
            .join(ends.select("end_date").distinct(), "end_date", "left_semi")
            .join(ends, ["fund", "end_date"], "left_anti")
        )
        content = materialize(kept.select(*RESULT_COLUMNS).unionByName(changed))
        (
            content.hint("rebalance", "end_date")
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("end_date")
            .parquet(self.result_path)
        )

    def run(self, source: DataFrame) -> None:
        """Process every available row of the streaming ``source`` and stop."""
        query = (
            source.writeStream.foreachBatch(self._apply)
            .option("checkpointLocation", self.checkpoint)
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()


def holdings_stream(spark: SparkSession, folder: str, pattern: str = "holdings.parquet", max_files: int | None = None):
    """The holdings files of ``folder`` matching ``pattern``, read as a stream."""
    reader = spark.readStream.schema(HOLDINGS).option("pathGlobFilter", pattern)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(folder)


def streaming_history_diff(spark: SparkSession, root: str, state_dir: str | None = None) -> DataFrame:
    """History diff kept current from the holdings stream of ``root``; returns the result."""
    stream = HistoryDiffStream(spark, state_dir or storage_dir(spark, "history_diff"))
    stream.run(stream_table(spark, root, "holdings"))
    return stream.result()
