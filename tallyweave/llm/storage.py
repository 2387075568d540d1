"""Byte-level access to shared storage from inside a task."""

from __future__ import annotations

import re

from pyarrow import fs


def resolve_uri(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a fully qualified Hadoop URI to a PyArrow file system and a path within it."""
    return fs.FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", uri))
