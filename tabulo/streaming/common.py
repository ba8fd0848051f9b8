"""Helpers shared by the streaming jobs: file sources and per-batch snapshot folders.

Sinks written from ``foreachBatch`` go to one folder per micro-batch id,
overwritten on a retry, so a batch that is replayed after a failure replaces
its own output instead of appending a second copy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

BATCH_COLUMN = "batch_id"


def table_stream(spark: SparkSession, root: str, name: str, max_files: int | None = None) -> DataFrame:
    """A stream of the rows of table ``name`` under ``root``, file by file as files arrive.

    ``root/name.parquet`` may be one file or a folder of files.
    """
    path = f"{root.rstrip('/')}/{name}.parquet"
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if _is_dir(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(root)


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def _is_dir(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def batch_folder(path: str, batch_id: int) -> str:
    return f"{path}/{BATCH_COLUMN}={batch_id}"


def write_by_day(rows: DataFrame, day: str, folder: str) -> None:
    """Write ``rows`` into one folder for each value of ``day``, replacing what ``folder`` held.

    The rows of a day are gathered first. Otherwise every task would write a file for each
    of its days, and a long feed would end in far more files than days.
    """
    rows.hint("rebalance", day).write.mode("overwrite").partitionBy(day).parquet(folder)


def committed_batches(spark: SparkSession, path: str) -> list[int]:
    """Batch ids that have a complete output folder under ``path``, ascending."""
    fs, p = _fs_path(spark, path)
    if not fs.exists(p):
        return []
    ids = []
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(f"{BATCH_COLUMN}="):
            done = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")
            if fs.exists(done):
                ids.append(int(name.split("=", 1)[1]))
    return sorted(ids)


def read_batches(spark: SparkSession, path: str, schema: str, before: int | None = None) -> DataFrame:
    """All committed batch folders under ``path`` (those before ``before`` if given), as one table."""
    ids = [i for i in committed_batches(spark, path) if before is None or i < before]
    if not ids:
        return spark.createDataFrame([], schema)
    folders = [batch_folder(path, i) for i in ids]
    return spark.read.schema(schema).option("basePath", path).parquet(*folders)


def read_latest(spark: SparkSession, path: str, schema: str, before: int | None = None) -> DataFrame:
    """The latest committed batch folder under ``path`` (before ``before`` if given)."""
    ids = [i for i in committed_batches(spark, path) if before is None or i < before]
    if not ids:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(batch_folder(path, ids[-1]))

