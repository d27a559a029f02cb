"""Session settings and the shared state folder.

Jobs that cut lineage (``DataFrame.checkpoint``) or keep streaming state need a folder
that every executor can reach. The cluster names it in ``spark.checkpoint.dir``; this
module reads that setting from the session. Only a local-mode session without the
setting gets a fresh private folder, so tests and single-machine runs work unchanged.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app_name: str = "feedlens",
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or get) a session with the settings the jobs assume.

    UTC session time zone (windows and hours are UTC), AQE on, UI off. The default of 8
    shuffle partitions suits one machine; on a cluster pass a count that gives shuffle
    partitions of about 200 MB at the largest shuffle (arrival numbering uses it as its
    number of blocks too).
    """
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.variant.allowDuplicateKeys", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def state_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job state.

    Reads ``spark.checkpoint.dir``. When it is unset, a local-mode session gets a new
    private folder (recorded back into the session conf); any other master raises,
    because a machine-local folder is not visible to remote executors.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        if not _is_local(spark):
            raise RuntimeError(f"set {CHECKPOINT_CONF} to a folder shared by all executors")
        root = tempfile.mkdtemp(prefix="feedlens-state-")
        spark.conf.set(CHECKPOINT_CONF, root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(os.path.join(root, "lineage"))
    return root


def run_folder(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the state root for one run of a job."""
    return os.path.join(state_root(spark), "runs", f"{name}-{uuid.uuid4().hex[:12]}")


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))


_SHIPPED_CONF = "feedlens.pyfile"
#: Bytes of rows that a Python worker gets at a time; each worker holds a few times as much.
_BATCH_CONF, _BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch", "16m"


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in executor Python workers (as ``--py-files`` would).

    Jobs that run Python on executors (``mapInPandas``) call this once per session. The
    package is zipped beside the driver program, and Spark serves it to the executors.
    Unless the application sets the size of Arrow batches, they are kept small here, as the
    memory of idle workers adds to that of the JVM.
    """
    if spark.conf.get(_SHIPPED_CONF, None):
        return
    if not spark.sparkContext.getConf().contains(_BATCH_CONF):
        spark.conf.set(_BATCH_CONF, _BATCH_BYTES)
    import shutil

    package_dir = os.path.dirname(os.path.abspath(__file__))
    archive = shutil.make_archive(os.path.join(tempfile.mkdtemp(prefix="feedlens-package-"), "feedlens"), "zip",
                                  root_dir=os.path.dirname(package_dir), base_dir=os.path.basename(package_dir))
    spark.sparkContext.addPyFile(archive)
    spark.conf.set(_SHIPPED_CONF, archive)
