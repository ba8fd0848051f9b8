"""Load export files as they arrive, each exactly once across stops and restarts.

The file stream's checkpoint records which source files were consumed. Each
micro-batch parses its files and writes their cells, plus a ledger of the
file_ids it loaded, into folders named after the batch id. A replayed batch
overwrites its own folders, and a file_id already in the ledger of an earlier
batch is skipped, so a re-delivered export adds nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tabulo.plans.exports import CELL_COLUMNS, load_cells
from tabulo.session import job_folder
from tabulo.sources.tables import table
from tabulo.streaming.common import batch_folder, read_batches, table_stream

LEDGER_SCHEMA = "file_id bigint"


def start_export_load(spark: SparkSession, files: DataFrame, forms: DataFrame, questions: DataFrame,
                      target: str, checkpoint: str, available_now: bool = True):
    """Start the incremental load of the export-file stream ``files`` into ``target``."""

    def load_batch(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        loaded = read_batches(session, f"{target}/loaded_files", LEDGER_SCHEMA, before=batch_id)
        new = batch.dropDuplicates(["file_id"]).join(loaded, "file_id", "left_anti").persist()
        cells, rejected = load_cells(new, forms, questions)
        cells.write.mode("overwrite").parquet(batch_folder(f"{target}/cells", batch_id))
        rejected.write.mode("overwrite").parquet(batch_folder(f"{target}/rejected", batch_id))
        new.select("file_id").write.mode("overwrite").parquet(batch_folder(f"{target}/loaded_files", batch_id))
        new.unpersist()

    writer = files.writeStream.foreachBatch(load_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def loaded_cells(spark: SparkSession, target: str) -> DataFrame:
    """The long cell table loaded so far."""
    schema = "file_id bigint, form_id bigint, record_no int, position int, header string, alias string, value string"
    return read_batches(spark, f"{target}/cells", schema).select(*CELL_COLUMNS)


def export_files_incremental_load(
    spark: SparkSession, root: str, folder: str | None = None, files_per_batch: int | None = None
) -> DataFrame:
    """Load the export files that arrived since the last call and return the whole cell table."""
    folder = folder or job_folder(spark, "export_files_incremental_load", root)
    files = table_stream(spark, root, "export_files", files_per_batch)
    query = start_export_load(
        spark, files, table(spark, root, "forms"), table(spark, root, "questions"),
        f"{folder}/table", f"{folder}/checkpoint",
    )
    query.awaitTermination()
    return loaded_cells(spark, f"{folder}/table")
