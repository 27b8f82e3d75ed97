"""Streaming file I/O, so tasks can process files of any size without loading them into a column.

Paths are fully qualified, as Spark prints them. Tasks access them through PyArrow, which supports
mounted folders, HDFS, S3, Google Cloud Storage and Azure, using credentials from the environment.
"""

import io
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import BinaryIO
from urllib.parse import quote

from pyarrow import fs

BUFFER_BYTES = 1 << 18

_URI_PATTERN = re.compile(r"(?:([a-z][a-z0-9+.-]*):)?(?://([^/]*))?(.*)", re.DOTALL)
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    scheme, authority, uri_path = _URI_PATTERN.fullmatch(path).groups("")
    if scheme in ("", "file"):
        return fs.LocalFileSystem(), uri_path
    scheme = _ARROW_SCHEMES.get(scheme, scheme)
    return fs.FileSystem.from_uri(f"{scheme}://{authority}{quote(uri_path)}")


def _entries(folder: str) -> list[fs.FileInfo]:
    filesystem, fs_path = _resolve_filesystem(folder)
    return filesystem.get_file_info(fs.FileSelector(fs_path, allow_not_found=True))


def list_files(folder: str) -> list[fs.FileInfo]:
    """List files of any name or size directly in a folder. Return ``[]`` if it does not exist."""
    return [entry for entry in _entries(folder) if entry.is_file]


def list_folders(folder: str) -> list[str]:
    """Return the names of a folder's immediate subfolders."""
    return [
        entry.base_name
        for entry in _entries(folder)
        if entry.type == fs.FileType.Directory
    ]


def walk_files(path: str) -> Iterator[tuple[str, int]]:
    """Recursively yield the path and size of each file at or under ``path``, which must exist."""
    filesystem, fs_path = _resolve_filesystem(path)
    if (info := filesystem.get_file_info(fs_path)).is_file:
        yield path, info.size
        return
    for entry in filesystem.get_file_info(fs.FileSelector(fs_path)):
        child_path = f"{path}/{entry.base_name}"
        yield from (
            [(child_path, entry.size)] if entry.is_file else walk_files(child_path)
        )


def open_file(path: str) -> BinaryIO:
    """Open a file as a binary stream without decompressing it, regardless of its extension."""
    filesystem, fs_path = _resolve_filesystem(path)
    return io.BufferedReader(
        filesystem.open_input_stream(fs_path, compression=None), BUFFER_BYTES
    )


@contextmanager
def create_file(path: str) -> Iterator[BinaryIO]:
    """Write a file atomically. A failed task leaves only a hidden temporary file."""
    filesystem, fs_path = _resolve_filesystem(path)
    folder = fs_path.rpartition("/")[0]
    filesystem.create_dir(folder)
    temp_path = f"{folder}/.{uuid.uuid4().hex}.draft"
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=BUFFER_BYTES
    ) as stream:
        yield stream
    filesystem.move(temp_path, fs_path)
