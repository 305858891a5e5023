"""Numbered version folders, which let a job replace its output without deleting anything.

Each write goes to a new folder (`v000001`, `v000002`, ...) and is committed once its marker file
exists. Failed writes are never visible, and active readers keep a consistent snapshot.

Streams add a version with every batch. To avoid listing them all, the `_hint` file records a
recent version number, and the latest version is found by probing forward from it.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

from pyspark.sql import SparkSession

from scoreyard.storage import files

_VERSION_NAME = re.compile(r"v\d{6,}")
_HINT_FILE = "_hint"


def parse_version_number(path: str) -> int:
    """Extract the version number from a version folder path."""
    return int(path.rpartition("/v")[2])


def list_non_version_names(spark: SparkSession, root: str) -> list[str]:
    """List the non-version entries in `root`, or none if a hint file marks it as versioned."""
    if files.exists(spark, f"{root}/{_HINT_FILE}"):
        return []
    return [
        name
        for name in files.list_names(spark, root)
        if not _VERSION_NAME.fullmatch(name)
    ]


def get_next_version(spark: SparkSession, root: str) -> str:
    """Update the hint and return the next version path, skipping any left by failed writes."""
    max_version = _get_max_version_number(spark, root)
    if max_version:
        files.write_hint(spark, f"{root}/{_HINT_FILE}", max_version)
    return _version_path(root, max_version + 1)


def list_complete_versions(
    spark: SparkSession, root: str, marker: str
) -> Iterator[str]:
    """Yield the paths of versions that contain the marker file, newest first."""
    for version_no in range(_get_max_version_number(spark, root), 0, -1):
        path = _version_path(root, version_no)
        if files.exists(spark, f"{path}/{marker}"):
            yield path


def get_latest_version(spark: SparkSession, root: str, marker: str) -> str | None:
    """Return the path of the latest complete version, or None if there isn't one."""
    return next(list_complete_versions(spark, root, marker), None)


def _get_max_version_number(spark: SparkSession, root: str) -> int:
    version_no = files.read_hint(spark, f"{root}/{_HINT_FILE}")
    if version_no is None or not files.exists(spark, _version_path(root, version_no)):
        names = filter(_VERSION_NAME.fullmatch, files.list_names(spark, root))
        return max((int(name[1:]) for name in names), default=0)
    while files.exists(spark, _version_path(root, version_no + 1)):
        version_no += 1
    return version_no


def _version_path(root: str, version_no: int) -> str:
    return f"{root.rstrip('/')}/v{version_no:06d}"
