"""Files that tasks write to a folder that all executors share."""

from __future__ import annotations

import os
import uuid
from contextlib import contextmanager
from collections.abc import Iterator

from pyarrow import fs
from pyspark import TaskContext


def file_system(folder: str) -> tuple[fs.FileSystem, str]:
    """The Arrow file system of a folder given as a path or URI, and the path within it."""
    if "://" in folder or folder.startswith("file:"):
        if folder.startswith("file:"):
            return fs.LocalFileSystem(), "/" + folder.removeprefix("file:").lstrip("/")
        return fs.FileSystem.from_uri(folder)
    return fs.LocalFileSystem(), os.path.abspath(folder)


@contextmanager
def task_file(folder: str, suffix: str) -> Iterator[tuple[str, object]]:
    """A file for the running task, named by its partition. It appears under its name only when
    whole, so a task that ran twice leaves one whole file."""
    system, path = file_system(folder)
    name = f"part-{TaskContext.get().partitionId():06d}{suffix}"
    system.create_dir(path, recursive=True)
    attempt = f"{path}/_{name}-{uuid.uuid4().hex}"
    with system.open_output_stream(attempt) as out:
        yield name, out
    system.move(attempt, f"{path}/{name}")
