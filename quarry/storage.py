"""Reaching the storage that Spark names from Python code on executors."""

from __future__ import annotations

import re
from typing import TYPE_CHECKING

if TYPE_CHECKING:
    from pyarrow.fs import FileSystem

# Hadoop's names of file systems that Arrow knows by another one.
_SCHEMES = {"s3a": "s3", "s3n": "s3", "abfs": "abfss"}


def arrow_uri(path: str) -> str:
    """The URI by which Arrow opens a path of Spark: ``s3a://`` becomes ``s3://``, and ``file:/x`` gets its slashes."""
    scheme, colon, rest = path.partition(":")
    if not colon or not re.fullmatch(r"[A-Za-z][A-Za-z0-9+.-]+", scheme):
        return path
    if scheme == "file":
        return "file:///" + rest.lstrip("/")
    return f"{_SCHEMES.get(scheme, scheme)}:{rest}"


def arrow_filesystem(path: str) -> tuple[FileSystem, str]:
    """The Arrow file system of a path that Spark uses, and the path inside it."""
    from pyarrow import fs

    return fs.FileSystem.from_uri(arrow_uri(path))
