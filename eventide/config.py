"""Session helpers and the shared working folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every session of this package relies on: UTC time, AQE, no UI.
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.python.unix.domain.socket.enabled": "true",
}

# Whether Spark removes a query's shuffle files when it ends, not when the driver next collects garbage.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def local_session(cores: int = 8, shuffle_partitions: int = 8,
                  checkpoint_dir: str | None = None) -> SparkSession:
    """Build (or reuse) a local session with the package defaults.

    ``checkpoint_dir`` is only applied when the session has none yet; on a
    cluster the shared folder comes from ``spark.checkpoint.dir``.
    """
    builder = SparkSession.builder.master(f"local[{cores}]").appName("eventide")
    for key, value in SESSION_DEFAULTS.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    builder = builder.config("spark.driver.memory", "16g")
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    if checkpoint_dir and not _configured_dir(spark):
        spark.conf.set("spark.checkpoint.dir", checkpoint_dir)
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark


def _configured_dir(spark: SparkSession) -> str | None:
    value = spark.conf.get("spark.checkpoint.dir", None)
    if value:
        return value
    return spark.sparkContext.getConf().get("spark.checkpoint.dir", None)


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Streaming checkpoints, staged replays and written tables go below it, so
    they survive the loss of any executor. A local-mode session without the
    setting (a test or a laptop run) gets a fresh temporary folder; on a
    cluster the setting is required.
    """
    value = _configured_dir(spark)
    if not value:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a shared folder "
                "(HDFS, S3, NFS) before running streaming or staged jobs")
        value = tempfile.mkdtemp(prefix="eventide-")
        spark.conf.set("spark.checkpoint.dir", value)
        spark.sparkContext.setCheckpointDir(value)
    return value.rstrip("/")


def fresh_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder below the shared folder for one run."""
    return f"{shared_dir(spark)}/eventide/{purpose}-{uuid.uuid4().hex[:12]}"


def local_path(path: str) -> str | None:
    """The local file-system path behind ``path``, or None for remote stores."""
    if path.startswith("file:"):
        return path[len("file:"):]
    if "://" in path:
        return None
    return os.path.abspath(path)


def stage(df, purpose: str):
    """Write ``df`` once as Parquet below the shared folder and read it back.

    Used where a plan would otherwise recompute an expensive input (such as
    parsing the topic) for each of its actions. The written table also cuts
    the lineage, so a lost executor costs a re-read, not a re-parse. Shuffle
    files of the write go as soon as it ends, since nothing reads them again.
    """
    spark = df.sparkSession
    path = fresh_dir(spark, purpose)
    before = spark.conf.get(SHUFFLE_CLEANUP, None)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.mode("error").parquet(path)
    finally:
        if before is None:
            spark.conf.unset(SHUFFLE_CLEANUP)
        else:
            spark.conf.set(SHUFFLE_CLEANUP, before)
    return spark.read.parquet(path)


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers (once per application).

    The code that runs on executors (stateful processors, window functions)
    is pickled by value, so this is a safeguard for callers' own functions
    that import the package. The package is zipped into the shared folder
    and distributed with ``addPyFile``. When the shared folder is a remote
    store, nothing is staged: deploy the package with ``--py-files``.
    """
    app = spark.sparkContext.applicationId
    if app in _SHIPPED:
        return
    import shutil
    local = local_path(fresh_dir(spark, "pyfiles"))
    if local is not None:
        package_dir = os.path.dirname(os.path.abspath(__file__))
        os.makedirs(local, exist_ok=True)
        archive = shutil.make_archive(os.path.join(local, "eventide"), "zip",
                                      os.path.dirname(package_dir), "eventide")
        spark.sparkContext.addPyFile(archive)
    _SHIPPED.add(app)


ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_rocksdb_state(spark: SparkSession) -> None:
    """Make new streaming queries of this session keep state in RocksDB.

    Stateful processors (``transformWithStateInPandas``) need a state store
    with several column families, which only the RocksDB store offers; it
    also spills to local disk instead of holding all keys in memory. A query
    restarted from an existing checkpoint keeps the store recorded there.
    """
    key = "spark.sql.streaming.stateStore.providerClass"
    if spark.conf.get(key, None) != ROCKSDB_PROVIDER:
        spark.conf.set(key, ROCKSDB_PROVIDER)
