"""Utilities for Spark-style paths, which may use any URI scheme and are not percent-encoded."""

import os
import posixpath
import re
from functools import lru_cache
from typing import NamedTuple

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import lit, regexp_replace, replace, url_decode

_URI_PATTERN = re.compile(r"([A-Za-z][\w+.-]*):(?://([^/]*))?(/.*|$)", re.DOTALL)


class Address(NamedTuple):
    """The URI components of a fully qualified path."""

    scheme: str
    authority: str
    path: str

    @classmethod
    def of(cls, uri: str) -> "Address":
        return cls(*_URI_PATTERN.match(uri).groups(""))


def qualify_path(spark: SparkSession, path: str | os.PathLike) -> str:
    """Return ``path`` normalized and fully qualified, so that Spark and every task resolve it to the same location."""
    path = os.fspath(path)
    if not _URI_PATTERN.match(path):
        default_fs = _default_filesystem(spark)
        if default_fs.startswith("file:"):
            path = f"file:{os.path.abspath(path)}"
        elif path.startswith("/"):
            path = default_fs.rstrip("/") + path
        else:
            raise ValueError(f"give an absolute path on {default_fs}, not {path!r}")
    uri_path = Address.of(path).path
    return path.removesuffix(uri_path) + posixpath.normpath(
        f"/{uri_path.lstrip('/')}"
    ).rstrip("/")


def parent_path(path: str) -> str:
    return path.rpartition("/")[0]


def is_within(uri: str, directory: str) -> bool:
    """Return True if ``uri`` equals ``directory`` or is nested under it. Both must be fully qualified."""
    child, parent = (
        "{}://{}{}/".format(*Address.of(path)) for path in (uri, directory)
    )
    return child.startswith(parent)


def safe_join(root: str, relative_path: str) -> str:
    """Join an untrusted ``relative_path`` to ``root``, preventing path traversal outside ``root``."""
    segments = [
        "%2E%2E" if name == ".." else name
        for name in relative_path.split("/")
        if name not in ("", ".")
    ]
    return "/".join([root, *segments]).replace("\0", "%00")


def escape_glob(uri: str) -> str:
    """Escape glob characters in ``uri``, so that Spark's readers treat a name like ``a[1].csv`` literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", uri)


def decode_url_path(url: Column | str) -> Column:
    """Extract and decode the path component of a percent-encoded URL from a reader's ``_metadata.file_path``."""
    encoded_path = regexp_replace(url, "^[^:]*:(//[^/]*)?", "")
    return url_decode(replace(encoded_path, lit("+"), lit("%2B")))


@lru_cache(maxsize=4)
def _default_filesystem(spark: SparkSession) -> str:
    return spark.sql("SET fs.defaultFS").collect()[0].value
