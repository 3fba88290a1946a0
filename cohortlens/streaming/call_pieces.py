"""Continuous ingestion of call files that are still being copied.

The lines of a file arrive in pieces: in any order, mixed with other files,
some more than once.  A file is complete when none of its lines has come for a
time limit; only then is it loaded, so a record repeated within it is kept at
its lowest line even if that came last.

Lines wait in storage, not in the stream's memory.  What has to be remembered
of a file is when its lines came.  Below the table's folder:

* ``lines``     - all lines as they arrived;
* ``arrivals``  - which files had lines in a step, and when;
* ``complete``  - files completed in a step;
* ``calidades`` - the table: the rows of the files completed in a step;
* ``late``      - lines that came after their file was complete;
* ``progress``  - the stream's own record, from which it resumes.

Every micro-batch is a step with a folder of its own in each of these, written
in overwrite mode from earlier steps and the batch alone.  A step repeated
after a stop therefore replaces what it had written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cohortlens.schemas import CALL_ROWS_SCHEMA, columns
from cohortlens.session import small_scans
from cohortlens.streaming.ingest_stream import quality_rows_of_batch

ARRIVALS = "path string, arrived timestamp, step string"
COMPLETE = "path string, step string"


def _step(batch_id: int, after: bool = False) -> str:
    """Steps in order of time: a batch, then what was completed after it."""
    return f"{batch_id:012d}-{'after' if after else 'a'}"


def _write(df: DataFrame, folder: str, name: str, step: str) -> None:
    with small_scans(df.sparkSession):
        df.write.mode("overwrite").parquet(f"{folder}/{name}/step={step}")


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(f"{', '.join(f'`{f.name}` {f.dataType.simpleString()}' for f in CALL_ROWS_SCHEMA)}, step string").parquet(f"{folder}/lines")


def _complete_before(spark: SparkSession, folder: str, step: str) -> DataFrame:
    return spark.read.schema(COMPLETE).parquet(f"{folder}/complete").filter(F.col("step") < step).select("path").distinct()


def _load_complete(spark: SparkSession, folder: str, step: str, idle_seconds: float) -> None:
    """Loads the files whose last line came at least ``idle_seconds`` ago and that no earlier step has loaded."""
    arrivals = spark.read.schema(ARRIVALS).parquet(f"{folder}/arrivals").filter(F.col("step") <= step)
    waiting = arrivals.join(_complete_before(spark, folder, step), "path", "left_anti").groupBy("path").agg(F.max("arrived").alias("arrived"), F.min("step").alias("first"))
    idle = F.unix_micros(F.current_timestamp()) - F.unix_micros("arrived") >= int(idle_seconds * 1_000_000)
    _write(waiting.filter(idle).select("path", "first"), folder, "complete", step)
    done = spark.read.schema("path string, first string").parquet(f"{folder}/complete/step={step}")
    # Steps before the first line of any of these files need not be read.
    first = done.agg(F.min("first")).first()[0] or step
    lines = _lines(spark, folder).filter(F.col("step").between(first, step)).drop("step").join(done.select("path"), "path", "left_semi")
    _write(quality_rows_of_batch(lines), folder, "calidades", step)


def start_piece_ingestion(spark: SparkSession, landing: str, folder: str, idle_seconds: float,
                          max_files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Starts the stream from ``landing`` (Parquet files of call rows, cut anywhere) into the tables below ``folder``.

    A file is loaded by the first micro-batch at least ``idle_seconds`` after
    its last line, or by ``complete_files``.  With ``available_now`` the query
    takes what has arrived and stops.
    """
    folder = folder.rstrip("/")
    spark.createDataFrame([], "path string, first string").write.mode("ignore").parquet(f"{folder}/complete/step=0")

    def take(batch: DataFrame, batch_id: int) -> None:
        own, step = batch.sparkSession, _step(batch_id)
        _write(batch, folder, "lines", step)
        arrived = _lines(own, folder).filter(F.col("step") == step).drop("step")
        before = _complete_before(own, folder, step)
        _write(arrived.join(before, "path", "left_semi"), folder, "late", step)
        _write(arrived.join(before, "path", "left_anti").select("path").distinct().withColumn("arrived", F.current_timestamp()), folder, "arrivals", step)
        _load_complete(own, folder, step, idle_seconds)

    reader = spark.readStream.schema(CALL_ROWS_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    writer = reader.parquet(landing).writeStream.foreachBatch(take).option("checkpointLocation", f"{folder}/progress")
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")).start()


def complete_files(spark: SparkSession, folder: str, idle_seconds: float = 0) -> None:
    """Loads the files still waiting, when no more lines come; call it while the stream is stopped."""
    folder = folder.rstrip("/")
    last = spark.read.schema(ARRIVALS).parquet(f"{folder}/arrivals").agg(F.max("step")).first()[0]
    if last is not None:
        _load_complete(spark, folder, _step(int(last.split("-")[0]), after=True), idle_seconds)


def read_loaded(spark: SparkSession, folder: str) -> DataFrame:
    """The ``calidades`` rows of all files completed so far."""
    return spark.read.parquet(f"{folder.rstrip('/')}/calidades").select(*columns("calidades"))


def read_late(spark: SparkSession, folder: str) -> DataFrame:
    """Call lines that came after their file had been loaded."""
    return spark.read.schema(CALL_ROWS_SCHEMA).parquet(f"{folder.rstrip('/')}/late").drop("step")
