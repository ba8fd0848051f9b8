"""Session helpers: a local session for tests and tools, and the shared output folder."""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import SparkSession


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "tabulo") -> SparkSession:
    """A local session with adaptive execution on and the web UI off."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    It is the one named by ``spark.checkpoint.dir`` or already set on the context; on
    a cluster it must be storage that every executor sees. When neither is set and
    Spark runs in local mode, a fresh folder is made and set on the context, since the
    local machine is then the whole cluster.
    """
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None)
    set_on_context = context.getCheckpointDir()
    if not root and set_on_context:
        # Spark adds a folder with a random name to the one it was given.
        root = set_on_context.rstrip("/").rpartition("/")[0]
    if not root:
        if not context.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder shared by the cluster")
        root = tempfile.mkdtemp(prefix="tabulo-")
    if not set_on_context:
        context.setCheckpointDir(root)
    return root.rstrip("/")


def output_folder(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the shared checkpoint folder for one written table."""
    return f"{checkpoint_root(spark)}/tabulo/{name}/{uuid.uuid4().hex}"


def job_folder(spark: SparkSession, name: str, source: str) -> str:
    """The lasting folder of an incremental job for one source: later calls go on where it stopped."""
    return f"{checkpoint_root(spark)}/tabulo/{name}/{hashlib.sha256(source.encode()).hexdigest()[:16]}"


def write_and_read(df, path: str, mode: str = "errorifexists", partition_by: list[str] | None = None):
    """Write ``df`` as Parquet and return the table read back, which also cuts the lineage."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)
