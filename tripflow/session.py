"""Spark session helpers.

Jobs take the session they are given. These helpers only build a session for
command-line use and tests, and find a shared folder for checkpoints.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Callable, Sequence
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession

T = TypeVar("T")


def build_session(app_name: str = "tripflow", master: str | None = None,
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Build (or reuse) a session with adaptive execution on and the UI off."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.execution.arrow.pyspark.enabled", "true")
               .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
               .config("spark.executorEnv.OMP_NUM_THREADS", "1")
               .config("spark.executorEnv.OPENBLAS_NUM_THREADS", "1"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder of the cluster.

    The folder named by ``spark.checkpoint.dir`` (or already set on the
    SparkContext) is used as is. Only when neither is set, as in a local test
    session, a fresh folder under the local temporary directory is made and
    registered, so iterative jobs can still cut their lineage.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        configured = os.path.join(tempfile.gettempdir(), f"tripflow-checkpoints-{uuid.uuid4().hex}")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder below the checkpoint folder for intermediate tables."""
    base = checkpoint_dir(spark).rstrip("/")
    return f"{base}/{name}-{uuid.uuid4().hex}"


def store(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new Parquet folder below the checkpoint folder and read it back.

    Like a checkpoint, but later steps read only the columns that they use.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def ship_package(spark: SparkSession) -> None:
    """Make ``tripflow`` importable in the Python workers of this session.

    Grouped-map and map-in-pandas operators run library functions on the
    executors. When the package is not installed there, a zip of it is added
    to the session with ``addPyFile`` (what ``--py-files`` does), once per
    SparkContext.
    """
    import zipfile

    sc = spark.sparkContext
    if getattr(sc, "_tripflow_shipped", False):
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    root = os.path.dirname(pkg_dir)
    out_dir = tempfile.mkdtemp(prefix="tripflow-pkg-")
    archive = os.path.join(out_dir, "tripflow.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for base, dirs, files in os.walk(pkg_dir):
            dirs[:] = [d for d in dirs if d != "__pycache__"]
            for f in files:
                if f.endswith((".py", ".sql")):
                    full = os.path.join(base, f)
                    zf.write(full, os.path.relpath(full, root))
    sc.addPyFile(archive)
    sc._tripflow_shipped = True


def run_concurrently(tasks: Sequence[Callable[[], T]], parallelism: int = 4) -> list[T]:
    """Run independent driver-side steps (each submitting its own Spark jobs) at once.

    Model fits on small matrices are bound by per-job latency, not by data;
    submitting several fits together keeps the executors busy, as
    ``CrossValidator(parallelism=...)`` does for its candidates. Results come
    back in task order; the first failure is raised.
    """
    from concurrent.futures import ThreadPoolExecutor

    from pyspark import inheritable_thread_target

    if len(tasks) <= 1 or parallelism <= 1:
        return [t() for t in tasks]
    session = SparkSession.getActiveSession()
    wrap = inheritable_thread_target(session) if session is not None else inheritable_thread_target
    with ThreadPoolExecutor(max_workers=min(parallelism, len(tasks))) as pool:
        futures = [pool.submit(wrap(t)) for t in tasks]
        return [f.result() for f in futures]
