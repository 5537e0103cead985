"""Files of own formats in a folder that all executors share."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

import pyarrow as pa
from pyarrow import fs


def _located(path: str) -> tuple[fs.FileSystem, str]:
    if path.startswith("file:/") and not path.startswith("file://"):
        path = "file://" + path.removeprefix("file:")
    return fs.FileSystem.from_uri(path)


@contextmanager
def new_file(path: str) -> Iterator[pa.NativeFile]:
    """A stream to ``path``, which appears once it is complete.

    Attempts of the same task write under names of their own; the last to end
    takes the name, so a lost executor leaves no half file behind it.
    """
    system, place = _located(path)
    system.create_dir(place.rpartition("/")[0], recursive=True)
    partial = f"{place}.{uuid4().hex}.partial"
    with system.open_output_stream(partial) as stream:
        yield stream
    system.move(partial, place)


def open_stream(path: str) -> pa.NativeFile:
    system, place = _located(path)
    return system.open_input_stream(place, compression=None, buffer_size=1 << 20)


def open_file(path: str) -> pa.NativeFile:
    system, place = _located(path)
    return system.open_input_file(place)
