"""Spark session settings and the shared storage folder.

Jobs that write (snapshot merges, quarantine tables, streaming progress) put their files
under the folder the cluster names in ``spark.checkpoint.dir``. The setting is read from
the session; :func:`build_session` sets one only when the caller passes it.
"""

from __future__ import annotations

import atexit
import tempfile
import uuid

from py4j.protocol import Py4JError
from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str = "local[*]",
    shuffle_partitions: int = 8,
    app_name: str = "snapfolio",
    checkpoint_dir: str | None = None,
    extra_conf: dict[str, str] | None = None,
) -> SparkSession:
    """Return a session configured for these jobs (UTC dates, AQE, dynamic overwrite)."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(DEFAULT_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    if checkpoint_dir and not checkpoint_location(spark):
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
        spark.conf.set("spark.checkpoint.dir", checkpoint_dir)
    return spark


def checkpoint_location(spark: SparkSession) -> str | None:
    """The shared folder named by ``spark.checkpoint.dir``, or None when unset."""
    value = spark.conf.get("spark.checkpoint.dir", None)
    if value:
        return value
    jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
    if jdir.isDefined():
        return jdir.get()
    return None


def shared_folder(spark: SparkSession) -> str:
    """The shared checkpoint folder, made ready for ``DataFrame.checkpoint``.

    On a cluster the folder must be named by ``spark.checkpoint.dir``. A local session
    without the setting gets a fresh folder of its own, since all its tasks run on this
    machine.
    """
    base = checkpoint_location(spark)
    if not base:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
        base = tempfile.mkdtemp(prefix="snapfolio-checkpoints-")
        spark.conf.set("spark.checkpoint.dir", base)
    if not spark.sparkContext._jsc.sc().getCheckpointDir().isDefined():
        spark.sparkContext.setCheckpointDir(base)
    return base


def storage_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder for one run's written tables, below the shared checkpoint folder."""
    base = shared_folder(spark)
    return f"{base.rstrip('/')}/snapfolio/{purpose}-{uuid.uuid4().hex[:12]}"


def _delete(file_system, path) -> None:
    """Delete a folder that :func:`materialize` wrote; without its JVM there is no way left."""
    try:
        file_system.delete(path, True)
    except (Py4JError, OSError):
        pass


def materialize(df):
    """Write ``df`` once as a Parquet table in the shared folder and return it read back.

    Used where a job reads one expensive intermediate (decoded files, conformed rows)
    several times: it is computed once, its lineage is cut, and a lost executor re-reads
    the table instead of recomputing. The table is deleted when the process ends. (A reliable ``checkpoint()`` of an unpersisted
    frame would compute it twice: once to count, once to write.)
    """
    spark = df.sparkSession
    path = storage_dir(spark, "materialized")
    df.write.parquet(path)
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    atexit.register(_delete, target.getFileSystem(spark._jsc.hadoopConfiguration()), target)
    return spark.read.schema(df.schema).parquet(path)
