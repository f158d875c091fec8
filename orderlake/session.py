"""Session helpers: a sensible local session, table loading and scratch folders.

Jobs that store tables need a folder every executor can reach.  On a cluster
that is the shared folder named by ``spark.checkpoint.dir``; it is read from the
session and never guessed.  Only a local-mode session without that setting gets
a private temporary folder, which is what tests and notebooks on one machine use.
"""

from __future__ import annotations

import contextlib
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
}

#: Tasks that a small write is spread over, for each core.
WRITERS_PER_CORE = 4
#: Shuffled bytes of one table partition above which several tasks write it.
WRITER_BYTES = 128 * 1024 * 1024


def build_session(master: str = "local[*]", app: str = "orderlake",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """A session with UTC time, adaptive execution and no web UI."""
    builder = SparkSession.builder.master(master).appName(app)
    for key, value in {**SESSION_DEFAULTS,
                       "spark.sql.shuffle.partitions": str(shuffle_partitions),
                       **(extra or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def table_path(base_dir: str, name: str) -> str:
    """Location of one raw table (``<base_dir>/<name>.parquet``)."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one raw Parquet table; projections and filters reach the scan."""
    return spark.read.parquet(table_path(base_dir, name))


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for stored tables and stream checkpoints.

    Uses ``spark.checkpoint.dir`` from the session, or else the checkpoint
    folder set on its context.  When there is neither and the
    session runs in local mode, a private temporary folder is made and set as
    the checkpoint folder; on a cluster an unset value is an error, because a
    machine-local folder would not be visible to the executors.
    """
    configured = (spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
                  or spark.sparkContext.getCheckpointDir())
    if not configured:
        configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    local = tempfile.mkdtemp(prefix="orderlake-")
    spark.sparkContext.setCheckpointDir(local)
    spark.conf.set("spark.checkpoint.dir", local)
    return local


def scratch_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the shared folder for one run of one job."""
    return f"{shared_dir(spark)}/orderlake/{purpose}-{uuid.uuid4().hex[:12]}"


def is_complete(spark: SparkSession, path: str) -> bool:
    """Whether a write to this folder has finished."""
    done = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path, "_SUCCESS")
    return done.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(done)


@contextlib.contextmanager
def scoped_conf(spark: SparkSession, settings: dict[str, str]):
    """Applies runtime SQL settings for the duration of a block, then restores them."""
    previous = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        yield
    finally:
        for k, v in previous.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def listing_parallelism(spark: SparkSession):
    """Lists many folders with at most one task per core.

    Reading a snapshot names one folder per partition.  Spark lists more than
    32 paths with a job of one task per path (up to 10,000), which costs more
    than the listing itself; capping the job at the cluster's default
    parallelism keeps the listing parallel without a task per folder.
    """
    key = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    return scoped_conf(spark, {key: str(max(1, spark.sparkContext.defaultParallelism))})


def spread_small_writes(spark: SparkSession):
    """Keeps a small partitioned write spread over the cores.

    Adaptive execution merges shuffle partitions smaller than 1 MB by default,
    which sends a few MB of rows for thousands of day partitions to a single
    writer task.  It also aims at one task per core and often makes one more, for
    which all other cores then wait; several tasks per core even that out.  Large
    writes are unaffected: their partitions are far above this floor.

    A task takes up to ``WRITER_BYTES``, whatever size the session advises for
    shuffles.  Where adaptive execution splits a shuffle partition, each part gets rows of
    all table partitions in it, and so writes another file for every one of them.
    """
    tasks = WRITERS_PER_CORE * max(1, spark.sparkContext.defaultParallelism)
    return scoped_conf(spark, {
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(WRITER_BYTES),
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k",
        "spark.sql.adaptive.coalescePartitions.minPartitionNum": str(tasks)})


def many_files_a_task(spark: SparkSession):
    """Lets one task open many small files.

    Spark counts each file as 4 MB more than it holds, so a task opens a handful of
    files, and starting the tasks takes longer than reading footers or a few columns.
    """
    tasks = WRITERS_PER_CORE * max(1, spark.sparkContext.defaultParallelism)
    return scoped_conf(spark, {"spark.sql.files.openCostInBytes": "256k",
                               "spark.sql.files.minPartitionNum": str(tasks)})
