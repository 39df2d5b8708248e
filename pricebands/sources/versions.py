"""Output folders that hold one whole version at any time.

Each run writes a version of its own below the folder. Only when all of it is
there does the small file ``CURRENT`` name it, in one atomic step. A run that stops
early leaves the version before in force. Earlier versions stay until someone
removes them.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

POINTER = "CURRENT"


def _files(spark: SparkSession, folder: str):
    """The JVM's file classes and access to the store that holds ``folder``."""
    fs = spark._jvm.org.apache.hadoop.fs
    return fs, fs.FileContext.getFileContext(fs.Path(folder).toUri(), spark._jsc.hadoopConfiguration())


def publish(df: DataFrame, folder: str, write: Callable[[DataFrame, str], None]) -> str:
    """Lets ``write`` store ``df`` as a new version of ``folder``, puts it in force and returns its path."""
    spark, name = df.sparkSession, f"version-{uuid.uuid4().hex}"
    write(df, f"{folder}/{name}")
    fs, store = _files(spark, folder)
    prepared = fs.Path(f"{folder}/{POINTER}-{name}")
    out = prepared.getFileSystem(spark._jsc.hadoopConfiguration()).create(prepared)
    out.write(name.encode())
    out.close()
    option = spark._jvm.org.apache.hadoop.fs.Options.Rename
    options = spark.sparkContext._gateway.new_array(option, 1)
    options[0] = option.OVERWRITE
    store.rename(prepared, fs.Path(f"{folder}/{POINTER}"), options)
    return f"{folder}/{name}"


def current_version(spark: SparkSession, folder: str) -> str | None:
    """The path of the version in force, or None before the first one."""
    fs, store = _files(spark, folder)
    if not store.util().exists(fs.Path(f"{folder}/{POINTER}")):
        return None
    return f"{folder}/{spark.read.text(f'{folder}/{POINTER}').first()[0]}"
