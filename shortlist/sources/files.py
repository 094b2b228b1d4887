"""File utilities for any Hadoop-compatible file system."""

from __future__ import annotations

import hashlib
import json
import uuid
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager
from typing import Any
from urllib.parse import quote

from py4j.protocol import Py4JJavaError
from pyspark import RDD
from pyspark.sql import SparkSession

REPLACED_FOLDER = "_replaced"

# Leaves room for suffixes within the 255-byte file name limit.
_LONGEST_NAME = 180


def join_path(folder: str, *names: str) -> str:
    """Join ``names`` onto ``folder``, which may be a URI."""
    return "/".join([str(folder).rstrip("/"), *names])


def sanitize_name(text: str) -> str:
    """Encode text as a file name that is safe from path traversal and not hidden from Spark."""
    name = quote(text, safe="") or "%"
    if len(name) > _LONGEST_NAME:
        name = f"{name[: _LONGEST_NAME - 32]}+{hashlib.sha256(text.encode()).hexdigest()[:32]}"
    return f"%{ord(name[0]):02X}{name[1:]}" if name[0] in "._" else name


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names visible to Spark in ``folder``, or ``[]`` if it does not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return sorted(name for name in names if not name.startswith(("_", ".")))


def size_in_bytes(spark: SparkSession, path: str) -> int:
    """Return the size of a file, or the total size of a directory's contents."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write ``content`` to a new file, failing if it already exists."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()


def write_json(spark: SparkSession, path: str, document: Any) -> None:
    """Write a small JSON document via a staging path so readers never see a partial write."""
    with replacing(spark, path) as staging_path:
        write_bytes(spark, staging_path, json.dumps(document).encode())


def read_json(spark: SparkSession, path: str) -> Any:
    """Read a document written by :func:`write_json`."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


def try_read_json(spark: SparkSession, path: str) -> Any | None:
    """Like :func:`read_json`, but return ``None`` if the file is missing, truncated or corrupt."""
    if not exists(spark, path):
        return None
    try:
        return read_json(spark, path)
    except ValueError:
        return None
    except Py4JJavaError as error:
        if error.java_exception.getClass().getSimpleName() in (
            "ChecksumException",
            "EOFException",
        ):
            return None
        raise


def remove_checkpoint(spark: SparkSession, rdd: RDD) -> None:
    """Delete the checkpoint that this session wrote for an RDD that is no longer needed."""
    if path := rdd.getCheckpointFile():
        fs, hadoop_path = _get_filesystem_and_path(spark, path)
        fs.delete(hadoop_path, True)


def temporary_path(spark: SparkSession, folder: str, name: str) -> str:
    """Return a unique path under ``folder`` that is deleted when Spark's JVM exits."""
    temp_dir = join_path(folder, f"temporary-{uuid.uuid4().hex}")
    fs, hadoop_path = _get_filesystem_and_path(spark, temp_dir)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return join_path(temp_dir, name)


@contextmanager
def scratch(
    spark: SparkSession, folder: str, prefix: str = "temporary"
) -> Iterator[str]:
    """Yield a temporary directory path under ``folder`` and delete it recursively on exit."""
    path = join_path(folder, f"{prefix}-{uuid.uuid4().hex}")
    try:
        yield path
    finally:
        fs, hadoop_path = _get_filesystem_and_path(spark, path)
        fs.delete(hadoop_path, True)


def staging_dir(spark: SparkSession, folder: str) -> AbstractContextManager[str]:
    """Return a :func:`scratch` directory that is hidden from readers of ``folder``."""
    return scratch(spark, folder, "_staging")


def commit_output(spark: SparkSession, staged: str, target: str) -> None:
    """Commit staged output by renaming it to ``target``.

    Existing output is backed up to a sibling ``_replaced`` directory, never deleted. If the rename
    fails, the backup is restored. After a crash, :func:`resolve_readable_path` falls back to it.
    """
    restore_backup(spark, target)
    if not exists(spark, target):
        _rename(spark, staged, target)
        return
    backup_path = _get_backup_path(spark, target)
    fs, hadoop_path = _get_filesystem_and_path(spark, backup_path)
    fs.mkdirs(hadoop_path.getParent())
    _archive_backup(spark, backup_path)
    _rename(spark, target, backup_path)
    try:
        _rename(spark, staged, target)
    except Exception:
        restore_backup(spark, target)
        raise
    _archive_backup(spark, backup_path)


def resolve_readable_path(spark: SparkSession, target: str) -> str | None:
    """Return ``target``, its backup if a commit is incomplete, or ``None`` if neither exists."""
    if exists(spark, target):
        return target
    # Recheck the target, since a concurrent writer may finish its commit between checks.
    return next(
        (
            path
            for path in (_get_backup_path(spark, target), target)
            if exists(spark, path)
        ),
        None,
    )


def restore_backup(spark: SparkSession, target: str) -> None:
    """Restore the backup left by an interrupted commit. Only the next writer may call this."""
    if (
        readable_path := resolve_readable_path(spark, target)
    ) and readable_path != target:
        _rename(spark, readable_path, target)


@contextmanager
def replacing(spark: SparkSession, target: str) -> Iterator[str]:
    """Yield a staging path that is committed to ``target`` only if the block succeeds."""
    with staging_dir(spark, _get_parent_path(spark, target)) as temp_dir:
        staging_path = join_path(temp_dir, "output")
        yield staging_path
        commit_output(spark, staging_path, target)


def _get_backup_path(spark: SparkSession, target: str) -> str:
    name = _get_filesystem_and_path(spark, target)[1].getName()
    return join_path(_get_parent_path(spark, target), REPLACED_FOLDER, name)


def _archive_backup(spark: SparkSession, outgoing: str) -> None:
    if exists(spark, outgoing):
        _rename(spark, outgoing, f"{outgoing}-{uuid.uuid4().hex}")


def _get_parent_path(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).getParent().toString()


def _rename(spark: SparkSession, source: str, target: str) -> None:
    fs, source_path = _get_filesystem_and_path(spark, source)
    if not fs.rename(source_path, _get_filesystem_and_path(spark, target)[1]):
        raise OSError(f"Could not rename {source} to {target}")


def _get_filesystem_and_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
