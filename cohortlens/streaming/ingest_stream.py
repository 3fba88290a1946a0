"""Continuous call ingestion with Structured Streaming.

Call rows arrive as files in a landing folder; every file holds all lines of
the call files it covers, so each micro-batch holds whole call files and the
per-file deduplication of stage one needs no state across batches (the same
record in two files is kept in both).  Each batch goes through stage one,
stage two and the ``calidades`` rules and is appended to the table.

Exactly once, across stops and restarts:

* the stream's checkpoint folder is the progress record: a restarted query
  resumes after the last committed batch;
* a batch is written to its own folder named by the batch id, in overwrite
  mode, so a batch replayed after a failure replaces its own earlier output
  instead of adding to it.

Readers take the table folder as one Parquet table (``batch_id`` becomes a
partition column, dropped by ``read_stream_table``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from cohortlens.plans import ingest
from cohortlens.schemas import CALL_ROWS_SCHEMA, columns
from cohortlens.session import small_scans

BATCH_COLUMN = "batch_id"


def quality_rows_of_batch(batch: DataFrame, ref_build: str = ingest.DEFAULT_REF_BUILD) -> DataFrame:
    """``calidades`` rows of a batch of whole call files."""
    return ingest.quality_table(ingest.clean_calls(ingest.concatenated_calls(batch)), ref_build).select(
        *columns("calidades"))


def start_call_ingestion(spark: SparkSession, landing: str, table: str, progress: str,
                         max_files_per_trigger: int | None = None, available_now: bool = True,
                         ref_build: str = ingest.DEFAULT_REF_BUILD) -> StreamingQuery:
    """Starts the stream from ``landing`` (Parquet files of call rows) into ``table``.

    ``progress`` is the checkpoint folder that lets a stopped query resume.
    With ``available_now`` the query processes what has arrived and stops.
    """
    reader = spark.readStream.schema(CALL_ROWS_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(landing)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        rows = quality_rows_of_batch(batch, ref_build)
        with small_scans(rows.sparkSession):
            rows.write.mode("overwrite").parquet(f"{table.rstrip('/')}/{BATCH_COLUMN}={batch_id}")

    writer = stream.writeStream.foreachBatch(write_batch).option("checkpointLocation", progress)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_stream_table(spark: SparkSession, table: str) -> DataFrame:
    """The ``calidades`` rows written so far by the stream."""
    return spark.read.parquet(table).select(*columns("calidades"))
