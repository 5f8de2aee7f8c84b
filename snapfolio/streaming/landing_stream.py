"""Load landed files as they arrive; a later arrival for a fund and date replaces it.

The landing table is read as a stream. Each micro-batch is conformed and checked as a
backfill is, and within the batch the file that landed last (ties by path, then file id)
wins each ``(fund, date)``. Across batches, the winners so far are kept in a small table
(one folder per batch id, rewritten whole on replay): a batch winner is applied only if
it landed no earlier than the recorded winner, so files arriving out of order, replays
and restarts all give the same final table. There is no lateness cut-off. Each file's
outcome is written to a report table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapfolio.operators.backfill import arrival_order_key, file_outcomes
from snapfolio.schema import LANDED_FILES
from snapfolio.session import materialize, shared_folder, storage_dir
from snapfolio.sources.store import EmptyBatchError, SnapshotStore
from snapfolio.sources.tables import read_table, stream_table

WINNERS = "fund string, date date, file_id long, landed_at timestamp, path string"


def winner_key():
    return F.struct(F.col("landed_at"), F.col("path"), F.col("file_id"))


class LandingStream:
    """Streaming load into the store at ``store_path``, with state under ``state_dir``."""

    def __init__(self, spark: SparkSession, store: SnapshotStore, state_dir: str):
        self.spark = spark
        self.store = store
        self.state_dir = state_dir.rstrip("/")
        self.winners_path = f"{self.state_dir}/winners"
        self.report_path = f"{self.state_dir}/report"
        self.checkpoint = f"{self.state_dir}/_checkpoint"

    def _recorded(self, batch_id: int) -> DataFrame:
        """Winners recorded by other batches (a replayed batch ignores its own record)."""
        empty = f"{self.winners_path}/batch_id=-1"
        self.spark.createDataFrame([], WINNERS).write.mode("overwrite").parquet(empty)
        w = self.spark.read.schema(WINNERS + ", batch_id long").parquet(self.winners_path)
        return w.where(F.col("batch_id") != batch_id)

    def _apply(self, batch: DataFrame, batch_id: int) -> None:
        shared_folder(self.spark)
        report, positions, winners = file_outcomes(batch, winner_order=arrival_order_key())
        winners = materialize(winners.select("fund", "date", "file_id", "landed_at", "path"))
        best = self._recorded(batch_id).groupBy("fund", "date").agg(F.max(winner_key()).alias("_best"))
        applied = (
            winners.join(best, ["fund", "date"], "left")
            .where(F.col("_best").isNull() | (winner_key() >= F.col("_best")))
            .select("fund", "date")
        )
        batch_rows = positions.join(applied, ["fund", "date"], "left_semi")
        try:
            self.store.replace(batch_rows)
        except EmptyBatchError:
            pass  # nothing in this batch beats the recorded winners
        winners.write.mode("overwrite").parquet(f"{self.winners_path}/batch_id={batch_id}")
        report.write.mode("overwrite").parquet(f"{self.report_path}/batch_id={batch_id}")

    def report(self) -> DataFrame:
        return self.spark.read.parquet(self.report_path)

    def run(self, source: DataFrame) -> None:
        """Process every file available in the streaming ``source`` and stop."""
        query = (
            source.writeStream.foreachBatch(self._apply)
            .option("checkpointLocation", self.checkpoint)
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()


def landed_stream(spark: SparkSession, folder: str, pattern: str = "landed_files.parquet", max_files: int | None = None):
    """The landed-file tables of ``folder`` matching ``pattern``, read as a stream."""
    reader = spark.readStream.schema(LANDED_FILES).option("pathGlobFilter", pattern)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(folder)


def incremental_ingest(spark: SparkSession, root: str, state_dir: str | None = None) -> DataFrame:
    """Stream the landing table of ``root`` into a store seeded with its holdings."""
    base = state_dir or storage_dir(spark, "incremental_ingest")
    store = SnapshotStore(spark, f"{base}/holdings")
    store.seed(read_table(spark, root, "holdings"))
    LandingStream(spark, store, base).run(stream_table(spark, root, "landed_files"))
    return store.read()
