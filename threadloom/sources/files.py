"""File and directory utilities for any Hadoop-compatible file system."""

import json
import time
import uuid
from typing import Any

from pyspark.sql import SparkSession

_HADOOP_PATH_CLASS = "org.apache.hadoop.fs.Path"


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``path``."""
    hadoop_path = getattr(spark._jvm, _HADOOP_PATH_CLASS)(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` exists."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def is_committed(spark: SparkSession, directory: str) -> bool:
    """Return whether ``directory`` has the ``_SUCCESS`` marker of a committed write."""
    return exists(spark, f"{directory}/_SUCCESS")


def mark_committed(spark: SparkSession, directory: str) -> None:
    """Write a ``_SUCCESS`` marker to ``directory``, creating the directory if needed."""
    file_system, marker = resolve_hadoop_path(spark, f"{directory}/_SUCCESS")
    file_system.create(marker, False).close()


def list_directory(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted names of a directory's immediate children, or an empty list if it does not exist."""
    file_system, hadoop_path = resolve_hadoop_path(spark, directory)
    if not file_system.exists(hadoop_path):
        return []
    return sorted(
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )


def write_json(spark: SparkSession, path: str, values: dict[str, Any]) -> None:
    """Atomically write a small dictionary to a new JSON file."""
    temp_path = f"{path}.{uuid.uuid4().hex}.draft"
    file_system, temp_hadoop_path = resolve_hadoop_path(spark, temp_path)
    stream = file_system.create(temp_hadoop_path, False)
    try:
        stream.write(bytearray(json.dumps(values).encode()))
    finally:
        stream.close()
    move(spark, temp_path, path)


def read_json(spark: SparkSession, path: str) -> dict[str, Any]:
    """Read a dictionary written by ``write_json``."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename ``source`` to ``target``, which must not already exist."""
    file_system, source_path = resolve_hadoop_path(spark, source)
    _, target_path = resolve_hadoop_path(spark, target)
    file_system.mkdirs(target_path.getParent())
    if file_system.exists(target_path) or not file_system.rename(
        source_path, target_path
    ):
        raise OSError(f"could not move {source} to {target}")


def move_to_backup(spark: SparkSession, path: str) -> str:
    """Move ``path`` to a hidden sibling path that readers ignore, and return the backup path."""
    _, hadoop_path = resolve_hadoop_path(spark, path)
    suffix = f"{time.strftime('%Y%m%dT%H%M%S', time.gmtime())}-{uuid.uuid4().hex[:6]}"
    name = hadoop_path.getName().replace("=", "-")
    backup_path = f"{hadoop_path.getParent().toString() or '.'}/_backup-{name}-{suffix}"
    move(spark, path, backup_path)
    return backup_path
