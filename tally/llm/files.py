"""Binary files in the shared folder, written and read by tasks."""

from __future__ import annotations

import uuid

from pyarrow import NativeFile
from pyarrow.fs import FileSystem

#: Spark's names of storage systems, and those that Arrow knows them by.
SCHEMES = {"s3a://": "s3://", "s3n://": "s3://", "dbfs:/": "file:///dbfs/"}


def arrow_uri(uri: str) -> str:
    for name, known in SCHEMES.items():
        if uri.startswith(name):
            return known + uri.removeprefix(name).lstrip("/")
    return uri


def create(folder: str, suffix: str) -> tuple[str, NativeFile]:
    """A new file with a unique name, so that a repeated task never touches another's file."""
    system, path = FileSystem.from_uri(arrow_uri(folder))
    system.create_dir(path, recursive=True)
    name = f"{uuid.uuid4().hex}{suffix}"
    return f"{folder}/{name}", system.open_output_stream(f"{path}/{name}", compression=None)


def open_file(uri: str) -> NativeFile:
    system, path = FileSystem.from_uri(arrow_uri(uri))
    return system.open_input_file(path)
