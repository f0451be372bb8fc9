"""Plain files that tasks write to and read from shared storage.

Paths may be local or URIs of any store that Arrow's file systems reach.
"""

from __future__ import annotations

import re

from pyarrow import fs


def _resolved(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", path))


def create(path: str):
    """An output stream to a new file; missing folders are made."""
    system, name = _resolved(path)
    system.create_dir(name.rsplit("/", 1)[0], recursive=True)
    return system.open_output_stream(name)


def open_stream(path: str):
    """The file from its start, for reading once."""
    system, name = _resolved(path)
    return system.open_input_stream(name)


def open_file(path: str):
    """The file for reading at any place."""
    system, name = _resolved(path)
    return system.open_input_file(name)
