"""Binary files that tasks write to, and read from, the shared store.

Every attempt of a task writes a file under a name of its own and reports it in
its result.  Once the results are written as a table, that table lists exactly
one complete file per partition; files of attempts that failed or lost a race
are not in it and are never read.
"""

from __future__ import annotations

import uuid

from pyarrow import fs
from pyspark.sql import SparkSession

from weightwise.session import unique_path


def new_folder(spark: SparkSession, name: str) -> str:
    """A new shared folder, as an address that is valid on every machine.

    Spark writes an empty table there and then tells in which store it lies.
    """
    path = unique_path(spark, "files", name)
    spark.range(1).write.parquet(f"{path}/about")
    return spark.read.parquet(f"{path}/about").inputFiles()[0].rsplit("/about/", 1)[0]


def open_new(folder: str, ending: str):
    """Open a new file for writing: its address and a stream."""
    address = f"{folder}/{uuid.uuid4().hex}{ending}"
    store, path = fs.FileSystem.from_uri(address)
    return address, store.open_output_stream(path, compression=None)


def open_old(address: str):
    """Open a file for reading anywhere in it."""
    store, path = fs.FileSystem.from_uri(address)
    return store.open_input_file(path)
