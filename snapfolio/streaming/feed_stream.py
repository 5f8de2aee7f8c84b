"""Load the shared feed as its files are published; corrections replace what they restate.

The feed is read as a stream. Each micro-batch's lines are appended to an accumulated
copy partitioned by feed day (one folder per batch id, rewritten whole on replay). The
groups a batch touches (fund, feed day, version) are conformed again from all their
lines so far, since a group is complete only once all lines of its files are in. Later
lines may make a good group invalid or move it to another date. So for every
``(fund, date)`` that a touched group gives or gave before, the winner is chosen again
among all groups: the valid one published last, ties by higher version. Where none is
left, the snapshot from before the stream comes back. Only days of touched and winning
groups are read. Any order of files, replays and restarts give the batch load's table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from snapfolio.operators import feed as feeds
from snapfolio.schema import FEED_POSITIONS, HOLDINGS, HOLDINGS_COLUMNS
from snapfolio.session import materialize, shared_folder, storage_dir
from snapfolio.sources.store import EmptyBatchError, SnapshotStore
from snapfolio.sources.tables import read_table, stream_table

GROUPS = "fund string, feed_day date, version int, date date, published_at timestamp, good boolean"

# Accumulated feed lines carry the feed day they are partitioned by.
LINES = T.StructType(FEED_POSITIONS.fields + [T.StructField("line_day", T.DateType())])


class FeedStream:
    """Streaming load into ``store``; ``seed`` holds the holdings from before the stream."""

    def __init__(
        self, spark: SparkSession, store: SnapshotStore, registry: DataFrame, state_dir: str, seed: DataFrame | None = None
    ):
        self.spark = spark
        self.store = store
        self.registry = registry
        self.seed = spark.createDataFrame([], HOLDINGS) if seed is None else seed
        self.state_dir = state_dir.rstrip("/")
        self.lines_path = f"{self.state_dir}/lines"
        self.groups_path = f"{self.state_dir}/groups"
        self.checkpoint = f"{self.state_dir}/_checkpoint"

    def _recorded(self, batch_id: int) -> DataFrame:
        """Outcomes of groups in other batches (a replayed batch ignores its own record)."""
        empty = f"{self.groups_path}/batch_id=-1"
        self.spark.createDataFrame([], GROUPS).write.mode("overwrite").parquet(empty)
        groups = self.spark.read.schema(GROUPS + ", batch_id long").parquet(self.groups_path)
        return groups.where(F.col("batch_id") != batch_id)

    def _conformed(self, groups: DataFrame) -> DataFrame:
        """Conformed lines so far of ``groups``, read from the partitions of their days."""
        days = groups.select(F.col("feed_day").alias("line_day")).distinct()
        lines = self.spark.read.schema(LINES).parquet(self.lines_path).join(days, "line_day", "left_semi")
        lines = feeds.conform_lines(lines.select(*FEED_POSITIONS.fieldNames()), self.registry)
        return lines.join(groups.select(*feeds.GROUP), feeds.GROUP, "left_semi")

    def _apply(self, batch: DataFrame, batch_id: int) -> None:
        shared_folder(self.spark)
        batch = materialize(batch)
        (
            batch.withColumn("line_day", feeds.feed_day(F.col("feed_file")))
            .write.mode("overwrite")
            .partitionBy("line_day")
            .parquet(f"{self.lines_path}/batch_id={batch_id}")
        )
        touched = feeds.assign_funds(batch, self.registry).select(*feeds.GROUP).distinct()
        good = (F.col("valid") & (F.col("kept_rows") > 0)).alias("good")
        now = feeds.validated_groups(self._conformed(touched)).select(*feeds.GROUP, "date", "published_at", good)
        now = materialize(now.select(*[f.split()[0] for f in GROUPS.split(", ")]))

        history = self._recorded(batch_id).unionByName(now.withColumn("batch_id", F.lit(batch_id).cast("long")))
        affected = history.join(touched, feeds.GROUP, "left_semi").where("good").select("fund", "date").distinct()
        latest = history.groupBy(*feeds.GROUP).agg(F.max_by(F.struct("date", "published_at", "good"), "batch_id").alias("now"))
        latest = latest.select(*feeds.GROUP, "now.*").where("good").join(affected, ["fund", "date"], "left_semi")
        order = F.struct("published_at", "version", "feed_day")
        winners = materialize(latest.groupBy("fund", "date").agg(F.max(order).alias("best")).select("fund", "date", "best.*"))

        rows = feeds.last_per_ticker(self._conformed(winners)).join(winners.select(*feeds.GROUP, "date"), feeds.GROUP)
        left = affected.join(winners, ["fund", "date"], "left_anti")
        restored = self.seed.join(left, ["fund", "date"], "left_semi")
        try:
            self.store.replace(rows.select(*HOLDINGS_COLUMNS).unionByName(restored.select(*HOLDINGS_COLUMNS)), gone=left)
        except EmptyBatchError:
            pass  # no group of this batch ever gave a snapshot
        now.write.mode("overwrite").parquet(f"{self.groups_path}/batch_id={batch_id}")

    def run(self, source: DataFrame) -> None:
        query = (
            source.writeStream.foreachBatch(self._apply)
            .option("checkpointLocation", self.checkpoint)
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()


def feed_stream(spark: SparkSession, folder: str, pattern: str = "feed_positions.parquet", max_files: int | None = None):
    """The feed tables of ``folder`` matching ``pattern``, read as a stream."""
    reader = spark.readStream.schema(FEED_POSITIONS).option("pathGlobFilter", pattern)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(folder)


def streaming_feed_ingest(spark: SparkSession, root: str, state_dir: str | None = None) -> DataFrame:
    """Stream the feed of ``root`` into a store seeded with its holdings."""
    base = state_dir or storage_dir(spark, "feed_stream")
    store = SnapshotStore(spark, f"{base}/holdings")
    seed = read_table(spark, root, "holdings")
    store.seed(seed)
    registry = read_table(spark, root, "fund_registry")
    FeedStream(spark, store, registry, base, seed).run(stream_table(spark, root, "feed_positions"))
    return store.read()
