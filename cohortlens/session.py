"""Spark session settings and the shared work area for written stages.

Jobs that save a stage (checkpoints, exported tables) write below the folder
the cluster names in ``spark.checkpoint.dir``: it is shared by all executors,
so a lost executor never takes a saved stage with it.  Only a local session
without that setting gets a fresh private folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Settings every job relies on: adaptive execution re-plans joins and
# partition counts at run time and splits skewed shuffle partitions.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Tables laid out by design have few folders per task: write them with
    # concurrent writers instead of sorting every task's rows by folder first.
    "spark.sql.maxConcurrentOutputFileWriters": "32",
}

_work_dirs: list[str] = []  # folders named by ``work_dir`` in this process


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "cohortlens",
                  extra: dict[str, str] | None = None) -> SparkSession:
    """A session with the settings above; for local runs and tests."""
    builder = SparkSession.builder.master(master).appName(app)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


@contextmanager
def unsorted_folders(spark: SparkSession) -> Iterator[None]:
    """Within it, tables laid out in few folders are written without sorting every task's rows by folder first."""
    name = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(name)
    if int(before) > 0:
        yield
        return
    spark.conf.set(name, RECOMMENDED_CONF[name])
    try:
        yield
    finally:
        spark.conf.set(name, before)


# Rows take about twenty times the room in memory that they take in a Parquet file.
SCAN_BYTES = 16 << 20


@contextmanager
def small_scans(spark: SparkSession) -> Iterator[None]:
    """Within it, a task reads at most ``SCAN_BYTES`` of files, so what it sorts fits in memory however large the table."""
    name = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(name)
    if _size(before) <= SCAN_BYTES:
        yield
        return
    spark.conf.set(name, str(SCAN_BYTES))
    try:
        yield
    finally:
        spark.conf.set(name, before)


# What opening a file costs a task, as bytes to read.  Spark's own figure is 4 MB, more than most files of a stage laid out by design.
OPEN_BYTES = 256 << 10


@contextmanager
def even_scans(spark: SparkSession) -> Iterator[None]:
    """Within it, small files are dealt out to tasks by their size, not by their number, so no task gets most of the rows."""
    name = "spark.sql.files.openCostInBytes"
    before = spark.conf.get(name)
    spark.conf.set(name, str(min(_size(before), OPEN_BYTES)))
    try:
        yield
    finally:
        spark.conf.set(name, before)


# The JVM compiles no method above this size to machine code; Spark's own limit is far higher.
METHOD_BYTES = 8000
UNION_PUSHDOWN = "org.apache.spark.sql.catalyst.optimizer.PushProjectionThroughUnion"


@contextmanager
def compiled_methods(spark: SparkSession) -> Iterator[None]:
    """Within it, steps too long for one compiled method run as several, instead of interpreted: twice as fast for call cleaning.

    What is computed from the rows of a union stays a step of its own, too:
    together with the steps before the union it would be too long.
    """
    limit, rules = "spark.sql.codegen.hugeMethodLimit", "spark.sql.optimizer.excludedRules"
    before = spark.conf.get(limit), spark.conf.get(rules, None)
    spark.conf.set(limit, str(min(int(before[0]), METHOD_BYTES)))
    spark.conf.set(rules, ",".join(filter(None, [before[1], UNION_PUSHDOWN])))
    try:
        yield
    finally:
        spark.conf.set(limit, before[0])
        if before[1] is None:
            spark.conf.unset(rules)
        else:
            spark.conf.set(rules, before[1])


def _size(text: str) -> int:
    """Bytes of a size setting such as ``128m`` or ``134217728b``."""
    number = text.strip().lower().removesuffix("b")
    unit = "kmgtp".find(number[-1]) + 1
    return int(number[:-1] if unit else number) << 10 * unit


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for saved stages.

    Reads ``spark.checkpoint.dir``.  When it is unset, a local session gets a
    new private folder; a cluster session must name one, since a folder on
    one machine is not visible to the others.
    """
    try:
        context = spark.sparkContext
    except Exception:
        context = None
    current = context.getCheckpointDir() if context is not None else None
    if not current:
        current = spark.conf.get("spark.checkpoint.dir", None)
        if current and context is not None:
            context.setCheckpointDir(current)
    if current:
        return current
    master = context.master if context is not None else spark.conf.get("spark.master", "")
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    folder = tempfile.mkdtemp(prefix="cohortlens-")
    if context is None:
        return folder
    context.setCheckpointDir(folder)
    return context.getCheckpointDir() or folder


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder below the checkpoint root for one job's outputs."""
    root = checkpoint_root(spark).rstrip("/")
    folder = f"{root}/work/{name}-{uuid.uuid4().hex[:12]}"
    _work_dirs.append(folder)
    return folder


def remove_work_dirs(spark: SparkSession) -> int:
    """Deletes the folders that ``work_dir`` has named in this process; returns how many there were to delete.

    Call it once the results are written elsewhere: tables that jobs returned
    before may still read from these folders.  Those of other processes stay.
    """
    jvm, conf, removed = spark._jvm, spark._jsc.hadoopConfiguration(), 0
    while _work_dirs:
        path = jvm.org.apache.hadoop.fs.Path(_work_dirs[-1])
        removed += path.getFileSystem(conf).delete(path, True)
        _work_dirs.pop()
    return removed
