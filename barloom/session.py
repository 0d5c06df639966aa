"""Session helpers: a tuned local session and the shared work folder.

Jobs that must cut lineage or write intermediate tables use the folder the
cluster names in ``spark.checkpoint.dir``. Only a local session without that
setting gets a fresh private folder, so tests stay self-contained.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

_LOCAL_WORK: dict[int, str] = {}


def local_session(cores: int = 8, shuffle_partitions: int | None = None,
                  app_name: str = "barloom") -> SparkSession:
    """A local session with the settings the library is tuned for."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions or cores))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", os.environ.get("BARLOOM_DRIVER_MEMORY", "8g"))
        # Tasks already run in parallel; one BLAS thread per Python worker avoids
        # oversubscribing the cores during per-series fits.
        .config("spark.executorEnv.OPENBLAS_NUM_THREADS", "1")
        .config("spark.executorEnv.OMP_NUM_THREADS", "1")
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def work_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Reads ``spark.checkpoint.dir`` (or the context's checkpoint folder). A
    local session without one gets a new private folder under the system
    temporary folder; a cluster session without one is an error, because a
    machine-local folder is not visible to executors on other hosts.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; set it to a folder shared by all "
            "executors before running jobs that write intermediate tables")
    key = id(sc)
    if key not in _LOCAL_WORK:
        _LOCAL_WORK[key] = tempfile.mkdtemp(prefix="barloom-")
        sc.setCheckpointDir(_LOCAL_WORK[key])
    return _LOCAL_WORK[key]


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique path inside the work folder for one job's output."""
    return f"{work_dir(spark)}/barloom/{name}-{uuid.uuid4().hex[:12]}"


def materialize(spark: SparkSession, df, name: str, out_path: str | None = None):
    """Write ``df`` as a Parquet table (in the work folder unless a path is given) and
    read it back: the job's output is stored and later steps start from the
    written files instead of recomputing the lineage. An existing folder at the
    given path is an error; the job does not replace it."""
    path = out_path or scratch_path(spark, name)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def report(message: str, **values) -> None:
    """Log a job's counts under the library's logger."""
    import logging
    logging.getLogger("barloom").info("%s %s", message,
                                      " ".join(f"{k}={v}" for k, v in values.items()))
