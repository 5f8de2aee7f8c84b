"""A watch over the landing zone that tells when a fund's files stop arriving.

Files are read as a stream. What is kept of a fund are its spells: periods in which each file came
within the limit of the one before. A file that arrives late may join two spells, so the result
depends on landing times alone, not on the order of reading. Every spell that ended longer
than the limit before the latest file of any fund is a silence; no fund needs to come back
for its silence to be seen.

Each micro-batch writes the spells of the funds that it touched to a folder of its own, which a
replay rewrites whole, so stopping, restarting and replaying neither add nor lose an alert.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from snapfolio.functions.text import utrim
from snapfolio.session import materialize, shared_folder, storage_dir
from snapfolio.sources.landing import holdings_files
from snapfolio.sources.tables import stream_table

SPELLS = "fund string, begins timestamp, ends timestamp"
SEVEN_DAYS = dt.timedelta(days=7)


def joined_spells(spells: DataFrame, limit: dt.timedelta) -> DataFrame:
    """Spells of a fund that lie within ``limit`` of each other, made one."""
    by_fund = Window.partitionBy("fund").orderBy("begins", "ends")
    reached = F.max("ends").over(by_fund.rowsBetween(Window.unboundedPreceding, -1))
    apart = F.coalesce(F.col("begins") > reached + F.lit(limit), F.lit(True))
    numbered = spells.withColumn("apart", apart.cast("int")).withColumn("spell", F.sum("apart").over(by_fund))
    return numbered.groupBy("fund", "spell").agg(F.min("begins").alias("begins"), F.max("ends").alias("ends")).drop("spell")


class SilenceWatch:
    """The watch with its progress under ``state_dir``."""

    def __init__(self, spark: SparkSession, state_dir: str, limit: dt.timedelta = SEVEN_DAYS):
        self.spark = spark
        self.limit = limit
        self.spells_path = f"{state_dir.rstrip('/')}/spells"
        self.latest_path = f"{state_dir.rstrip('/')}/latest"
        self.checkpoint = f"{state_dir.rstrip('/')}/_checkpoint"

    def _recorded(self, path: str, schema: str, before: int | None = None) -> DataFrame:
        """What batches wrote, or only those before a batch that may be a replay."""
        self.spark.createDataFrame([], schema).write.mode("overwrite").parquet(f"{path}/batch_id=-1")
        rows = self.spark.read.schema(f"{schema}, batch_id long").parquet(path)
        return rows if before is None else rows.where(F.col("batch_id") < before)

    def _spells(self, before: int | None = None) -> DataFrame:
        """Each fund's spells as the last batch that touched it left them."""
        rows = self._recorded(self.spells_path, SPELLS, before)
        last = rows.groupBy("fund").agg(F.max("batch_id").alias("batch_id"))
        return rows.join(last, ["fund", "batch_id"]).drop("batch_id")

    def _apply(self, batch: DataFrame, batch_id: int) -> None:
        shared_folder(self.spark)
        folder = F.upper(utrim(F.regexp_extract("path", r"^landing/([^/]+)/", 1)))
        arrivals = holdings_files(batch).select(folder.alias("fund"), "landed_at").where("fund != '' and landed_at is not null")
        # Files of one stretch as long as the limit always belong together, so a fund with very many
        # files in a batch comes down to a few spells before they meet.
        stretch = F.floor(F.unix_micros("landed_at") / (self.limit // dt.timedelta(microseconds=1)))
        arrivals = arrivals.groupBy("fund", stretch.alias("stretch")).agg(F.min("landed_at").alias("begins"), F.max("landed_at").alias("ends"))
        arrivals = materialize(arrivals.drop("stretch"))
        known = self._spells(before=batch_id).join(arrivals.select("fund").distinct(), "fund", "left_semi")
        joined = joined_spells(known.select("fund", "begins", "ends").union(arrivals), self.limit)
        joined.write.mode("overwrite").parquet(f"{self.spells_path}/batch_id={batch_id}")
        batch.agg(F.max("landed_at").alias("at")).write.mode("overwrite").parquet(f"{self.latest_path}/batch_id={batch_id}")

    def run(self, source: DataFrame) -> None:
        """Process every file available in the streaming ``source`` and stop."""
        query = (
            source.select("path", "landed_at")
            .writeStream.foreachBatch(self._apply)
            .option("checkpointLocation", self.checkpoint)
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()

    def alerts(self) -> DataFrame:
        """Every silence so far: ``fund, last_landed_at, alert_at``."""
        latest = self._recorded(self.latest_path, "at timestamp").agg(F.max("at").alias("latest"))
        alert_at = F.col("ends") + F.lit(self.limit)
        silent = self._spells().join(F.broadcast(latest), alert_at < F.col("latest"))
        return silent.select("fund", F.col("ends").alias("last_landed_at"), alert_at.alias("alert_at"))


def late_funds(spark: SparkSession, root: str, state_dir: str | None = None) -> DataFrame:
    """Every silence of more than seven days in the landing table of ``root``, read as a stream."""
    watch = SilenceWatch(spark, state_dir or storage_dir(spark, "late_funds"))
    watch.run(stream_table(spark, root, "landed_files"))
    return watch.alerts()
