"""Session helpers: building a session, the shared checkpoint folder and table outputs."""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile

from pyspark.sql import DataFrame, SparkSession

OUTPUT_DIR_CONF = "daycast.output.dir"


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "daycast") -> SparkSession:
    """A session with adaptive execution on, the UI off and a UTC clock."""
    spark = (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder the session names.

    The cluster's ``spark.checkpoint.dir`` is used as given.  Only a local-mode
    session without one gets a fresh folder of its own; a cluster session
    without one is an error, since a machine-local folder would not survive the
    loss of an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder shared by the cluster")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="daycast-ckpt-"))
    return sc.getCheckpointDir()


def output_root(spark: SparkSession) -> str:
    """Root folder for tables the jobs write: ``daycast.output.dir`` or a folder
    beside the checkpoints."""
    configured = spark.conf.get(OUTPUT_DIR_CONF, None)
    if configured:
        return configured.rstrip("/")
    return checkpoint_dir(spark).rstrip("/") + "/daycast-tables"


def new_table_path(spark: SparkSession, name: str, out_dir: str | None = None) -> str:
    """A fresh, never reused folder for one written table."""
    root = (out_dir or output_root(spark)).rstrip("/")
    return f"{root}/{name}/{uuid.uuid4().hex}"


def write_table(df: DataFrame, name: str, out_dir: str | None = None, partition_by: tuple[str, ...] = ()) -> DataFrame:
    """Write ``df`` as a parquet table in a fresh folder and return it read back.

    Reading the written table back cuts the lineage, so later stages reuse the
    stored rows instead of recomputing them.
    """
    spark = df.sparkSession
    path = new_table_path(spark, name, out_dir)
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return spark.read.parquet(path).select(*df.columns)


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme for local file-system calls."""
    return path[5:] if path.startswith("file:") else path


def ensure_local_dir(path: str) -> str:
    os.makedirs(local_path(path), exist_ok=True)
    return path


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by the Python workers of the session.

    Grouped pandas functions defined here are pickled by reference to their
    module, so every worker must be able to import the package.  It is zipped
    once per application and handed to ``SparkContext.addPyFile``, which sends
    it to every executor, including ones that join later.
    """
    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED:
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    archive = os.path.join(tempfile.mkdtemp(prefix="daycast-pkg-"), "daycast.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for root, dirs, files in os.walk(package_dir):
            dirs[:] = [d for d in dirs if d != "__pycache__"]
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(root, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(package_dir)))
    sc.addPyFile(archive)
    _SHIPPED.add(app)
