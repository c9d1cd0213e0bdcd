"""Access shared storage from inside a Python task."""

import os
from urllib.parse import quote, urlsplit

from pyarrow import fs


def resolve_filesystem(location: str) -> tuple[fs.FileSystem, str]:
    """Resolve a path or URI to an Arrow file system and a path within it."""
    if urlsplit(location).scheme:
        return fs.FileSystem.from_uri(
            quote(location.replace("s3a://", "s3://", 1), safe=":/@")
        )
    return fs.LocalFileSystem(), os.path.abspath(location)
