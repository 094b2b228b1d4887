"""I/O helpers for tasks that read and write custom file formats directly on shared storage."""

from __future__ import annotations

import io
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import BinaryIO
from urllib.parse import quote

from pyarrow import fs
from pyspark import TaskContext

_BUFFER_BYTES = 2**20

# Maps Hadoop URI schemes to their Arrow equivalents where the two differ.
_ARROW_SCHEMES = {"s3a": "s3"}


def part_name(suffix: str) -> str:
    """Return the current task's part file name, which is stable across task attempts."""
    return f"part-{TaskContext.get().partitionId():07d}{suffix}"


@contextmanager
def creating(folder: str, name: str) -> Iterator[BinaryIO]:
    """Yield a stream to a temporary file that is moved into place on success.

    ``folder`` must include a URI scheme. A failed task attempt leaves at most a hidden file, and a
    retry overwrites the task's earlier output.
    """
    filesystem, path = _resolve_filesystem(folder)
    filesystem.create_dir(path)
    temp_path = f"{path}/.{name}-{uuid.uuid4().hex}"
    with filesystem.open_output_stream(temp_path, None, _BUFFER_BYTES) as stream:
        yield stream
    filesystem.move(temp_path, f"{path}/{name}")


def open_input_stream(uri: str) -> BinaryIO:
    """Open a buffered input stream, decompressing files that end in ``.gz`` or ``.zst``."""
    filesystem, path = _resolve_filesystem(uri)
    return io.BufferedReader(filesystem.open_input_stream(path), _BUFFER_BYTES)


def read_exactly(stream: BinaryIO, size: int) -> bytes:
    """Read exactly ``size`` bytes, raising ``EOFError`` if the file is truncated."""
    content = stream.read(size)
    if len(content) < size:
        raise EOFError(f"The file ends {size - len(content)} bytes too early")
    return content


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    scheme, _, rest = uri.partition(":")
    return fs.FileSystem.from_uri(
        f"{_ARROW_SCHEMES.get(scheme, scheme)}:{quote(rest, '/:@')}"
    )
