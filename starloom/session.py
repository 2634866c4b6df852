"""Session helpers: building a session and finding the shared work folder.

Jobs that persist intermediate tables (staging, warehouse, marts, stream checkpoints)
write under the folder the cluster names in ``spark.checkpoint.dir``. That folder is
shared storage on a cluster, so every executor and a restarted driver see the same
files. Only when the setting is absent on a local-mode session does the library pick
a fresh temporary folder itself.
"""

from __future__ import annotations

import tempfile
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import SparkSession

_RUN_IDS: dict[tuple[str, int], str] = {}
_LOCAL_ROOTS: dict[tuple[str, int], str] = {}


def build_session(master: str = "local[*]", app_name: str = "starloom",
                  shuffle_partitions: int | None = None, checkpoint_dir: str | None = None) -> SparkSession:
    """A session tuned for warehouse loads: AQE with skew-join splitting, UTC clock."""
    builder = (
        SparkSession.builder.master(master).appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.sql.sources.partitionOverwriteMode", "dynamic")
    )
    if shuffle_partitions is not None:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    if checkpoint_dir is not None:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def session_key(spark: SparkSession) -> tuple[str, int]:
    """Identifies one live session: its application id and the session object."""
    return spark.sparkContext.applicationId, id(spark)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    The setting is fixed when the session starts. When it is unset and the session
    runs in local mode, a new temporary folder is used for this session; on a
    cluster an unset value is an error, because a machine-local folder would not
    survive the loss of that machine.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or _LOCAL_ROOTS.get(session_key(spark))
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder for warehouse jobs")
        root = tempfile.mkdtemp(prefix="starloom-")
        _LOCAL_ROOTS[session_key(spark)] = root
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def run_folder(spark: SparkSession) -> str:
    """A folder unique to this session's lifetime under the checkpoint root."""
    key = session_key(spark)
    if key not in _RUN_IDS:
        _RUN_IDS[key] = "run-" + uuid.uuid4().hex[:12]
    return f"{checkpoint_root(spark)}/starloom/{_RUN_IDS[key]}"


def run_concurrently(tasks: dict, workers: int = 8) -> dict:
    """Run independent zero-argument callables (each submitting Spark jobs) at once.

    Spark schedules jobs from several threads side by side, so small independent
    writes share the executors instead of queueing one after another. Results are
    returned by key; the first failure is raised.
    """
    if len(tasks) <= 1:
        return {k: f() for k, f in tasks.items()}
    with ThreadPoolExecutor(max_workers=min(workers, len(tasks))) as pool:
        futures = {k: pool.submit(f) for k, f in tasks.items()}
        return {k: fut.result() for k, fut in futures.items()}
