"""Plain files in a folder that all executors share, for formats that Spark has no writer for."""

from __future__ import annotations

import uuid

import pyarrow.fs as fs


def file_system(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system of a folder's address, and the folder's path in it."""
    return fs.FileSystem.from_uri(folder)


def new_file_name(part: int, suffix: str) -> str:
    """A name that no other attempt of the same task uses."""
    return f"part-{part:05d}-{uuid.uuid4().hex}{suffix}"
