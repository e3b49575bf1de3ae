"""Files of our own formats on the storage that all executors share.

Tasks write through Arrow's file systems (local mounts, HDFS, S3, GCS), each
attempt to a file of its own, and return a row that describes it. Readers take the
files from those rows, so what a lost or repeated attempt left behind is never read.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyarrow import NativeFile, fs
from pyspark.sql import DataFrame


@contextmanager
def new_file(folder: str, suffix: str) -> Iterator[tuple[str, NativeFile]]:
    """A new file in ``folder`` under a name that no other attempt has: its address and its stream."""
    address = f"{folder.rstrip('/')}/{uuid.uuid4().hex}{suffix}"
    system, path = fs.FileSystem.from_uri(address)
    system.create_dir(path.rpartition("/")[0], recursive=True)
    with system.open_output_stream(path, compression=None) as stream:
        yield address, stream


def open_file(address: str) -> NativeFile:
    system, path = fs.FileSystem.from_uri(address)
    return system.open_input_stream(path, compression=None)


def listed(written: DataFrame, folder: str) -> DataFrame:
    """Run the job that writes files, keep its rows in ``folder``, and read them with one file to a partition."""
    written.write.parquet(f"{folder}/files")
    kept = written.sparkSession.read.parquet(f"{folder}/files")
    return kept.repartition(max(1, kept.count()), "file")
