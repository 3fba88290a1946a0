"""Text files whose names matter, written in parallel.

Spark names the part files it writes itself.  Where people or other tools
expect a certain file name, each file is written by the task that holds its
lines, through the file system its path names (local or shared folders,
``s3``, ``hdfs``, ``gs``).
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def file_system(path: str) -> tuple[fs.FileSystem, str]:
    """The file system that ``path`` lies in, and its name there."""
    return fs.FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", path))


def open_for_writing(path: str) -> pa.NativeFile:
    """A new file at ``path``, its folder made if need be; a repeated task replaces what the first one wrote."""
    system, name = file_system(path)
    system.create_dir(name.rpartition("/")[0], recursive=True)
    return system.open_output_stream(name)


def write_named_files(lines: DataFrame, order: Sequence[str | Column]) -> int:
    """Writes the ``line`` values of each ``file`` in ``order``; returns how many files there are.

    A null line writes nothing, so a file without lines can be asked for.  One
    task streams one file: this suits files of one sample or one report.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, out, files = None, None, 0
        for batch in batches:
            for file, line in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if file != current:
                    if out:
                        out.close()
                    current, out, files = file, open_for_writing(file), files + 1
                if line is not None:
                    out.write(f"{line}\n".encode())
        if out:
            out.close()
        yield pa.RecordBatch.from_arrays([pa.array([files], pa.int64())], ["files"])

    written = lines.repartition("file").sortWithinPartitions("file", *order).select("file", "line").mapInArrow(write, "files long")
    return written.agg(F.sum("files")).first()[0] or 0
