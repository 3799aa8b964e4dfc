"""Helpers for small metadata files on any Hadoop-compatible file system (HDFS, S3, local, ...)."""

import json
import uuid
from collections.abc import Callable
from typing import Any

from pyspark.sql import SparkSession


def join_path(folder: str, *parts: str) -> str:
    """Join path components onto `folder`."""
    return "/".join([str(folder).rstrip("/"), *parts])


def resolve_hadoop_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop `FileSystem` and `Path` objects for `path`."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at `path`."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of non-hidden entries, or an empty list if `folder` is missing."""
    fs, hadoop_path = resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return sorted(name for name in names if not name.startswith(("_", ".")))


def read_json(spark: SparkSession, path: str) -> Any:
    """Read and parse a small JSON file."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


def create_json(spark: SparkSession, path: str, content: Any) -> None:
    """Atomically create a JSON file, raising `FileExistsError` if it already exists."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    _, temp_path = resolve_hadoop_path(
        spark, join_path(path.rpartition("/")[0], f"_draft-{uuid.uuid4().hex}")
    )
    stream = fs.create(temp_path, False)
    try:
        stream.write(bytearray(json.dumps(content).encode()))
    finally:
        stream.close()
    if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
        raise FileExistsError(path)


def read_or_create_json(
    spark: SparkSession, path: str, default_factory: Callable[[], Any]
) -> Any:
    """Read a JSON file, first creating it from `default_factory()` if it does not exist."""
    if not exists(spark, path):
        create_json(spark, path, default_factory())
    return read_json(spark, path)


def get_next_numbered_path(spark: SparkSession, folder: str, suffix: str = "") -> str:
    """Return the path in `folder` with the next sequence number."""
    stems = (name.removesuffix(suffix) for name in list_names(spark, folder))
    next_number = max((int(stem) for stem in stems if stem.isdigit()), default=0) + 1
    return join_path(folder, f"{next_number:06d}{suffix}")
