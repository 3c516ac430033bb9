"""Intermediate tables in the cluster's shared folder: they cut lineage and outlive lost executors."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from gridledger.session import shared_folder


def new_path(spark: SparkSession, name: str) -> str:
    """A path for one run's table or files below the shared checkpoint folder."""
    return f"{shared_folder(spark).rstrip('/')}/corpus/{name}-{uuid.uuid4().hex}"


_open: list[list[str]] = []


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` computed once: written as Parquet to the shared folder and read back."""
    path = new_path(df.sparkSession, name)
    df.write.parquet(path)
    if _open:
        _open[-1].append(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def passing(spark: SparkSession) -> Iterator[list[str]]:
    """Tables that ``written`` makes inside are deleted at the end, so nothing that reads them may be used later.

    Gives the list of their paths; a table stays if its path is taken off the list.
    """
    _open.append([])
    try:
        yield _open[-1]
    finally:
        path_of = spark._jvm.org.apache.hadoop.fs.Path
        for path in _open.pop():
            path_of(path).getFileSystem(spark._jsc.hadoopConfiguration()).delete(path_of(path), True)
