"""Files that Spark tasks open themselves, in the stores that ``pyarrow`` knows.

Spark writes folders of part files.  Where a file must have a name of its own,
or is read record by record, the task that does it opens the file here.
"""

from __future__ import annotations

import re

import pyarrow.fs

#: Hadoop's names for a store, and what ``pyarrow`` calls it.
_SCHEMES = {"s3a": "s3", "s3n": "s3"}


def open_store(uri: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """The store that ``uri`` lies in and its path there; a bare path is a local one."""
    scheme, colon, rest = uri.partition(":")
    if not colon or "/" in scheme:
        return pyarrow.fs.LocalFileSystem(), uri
    if scheme == "file":
        return pyarrow.fs.LocalFileSystem(), re.sub("^/+", "/", rest)
    return pyarrow.fs.FileSystem.from_uri(f"{_SCHEMES.get(scheme, scheme)}:{rest}")
