"""Spark session and shared working folders.

Jobs that write intermediate or published tables put them under the shared
folder the cluster names in ``spark.checkpoint.dir``. Only a local session
without that setting (a laptop or a test) gets a fresh temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Names the folder of published tables; all executors must reach it.
TABLES_DIR = "spark.jobscope.tables.dir"

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def sizing_conf(input_bytes: int, partition_bytes: int = 256 << 20, minimum: int = 8) -> dict:
    """Shuffle and scan sizes for an input of ``input_bytes``.

    The first shuffle of a job starts with about one partition per
    ``partition_bytes`` of input (so a task's share fits in executor memory
    with room to spill), and adaptive execution coalesces small ones and
    splits skewed ones from there. Scans read splits of the same size.
    """
    partitions = max(minimum, -(-input_bytes // partition_bytes))
    return {
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(partitions),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(partition_bytes // 2),
        "spark.sql.files.maxPartitionBytes": str(partition_bytes),
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(partition_bytes),
    }


def build_session(app: str = "jobscope", master: str | None = None,
                  shuffle_partitions: int | None = None, conf: dict | None = None,
                  input_bytes: int | None = None) -> SparkSession:
    """A session with adaptive execution, UTC time and the RocksDB state store.

    ``input_bytes`` sizes shuffles and scans for the data at hand (see
    :func:`sizing_conf`); ``shuffle_partitions`` sets the partition count directly.
    """
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    settings = dict(DEFAULT_CONF)
    if input_bytes:
        settings.update(sizing_conf(input_bytes))
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for k, v in settings.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def shared_root(spark: SparkSession) -> str:
    """The shared folder for job outputs: the session's checkpoint directory.

    A local session without one gets a new temporary folder, registered as its
    checkpoint directory so that later calls agree. A cluster session must name
    a shared folder in ``spark.checkpoint.dir``.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir")
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir().rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="jobscope-"))
    return sc.getCheckpointDir().rstrip("/")


def table_root(spark: SparkSession) -> str:
    """The folder of published tables, which later sessions find again.

    ``spark.jobscope.tables.dir`` names it. Without that setting tables lie
    in ``spark.checkpoint.dir`` itself, not in the folder that Spark makes there
    for each application; only a session without either keeps them in its own
    temporary folder.
    """
    for key in (TABLES_DIR, "spark.checkpoint.dir"):
        named = spark.conf.get(key, None) or spark.sparkContext.getConf().get(key)
        if named:
            return named.rstrip("/")
    return shared_root(spark)


def table_path(spark: SparkSession, *parts: str) -> str:
    """A stable location for a published table."""
    return "/".join([table_root(spark), "jobscope", *parts])


def run_path(spark: SparkSession, *parts: str) -> str:
    """A location no earlier run used, for checkpoints and intermediate tables."""
    return "/".join([shared_root(spark), "jobscope", "runs", *parts, uuid.uuid4().hex])
