"""Hadoop file system helpers and versioned output directories.

Each version is a single Spark write to its own directory and becomes visible once its commit marker
exists. The marker is an empty file whose name encodes the version's metadata (``notes``), so data and
metadata are committed together. An output can thus be replaced atomically without deleting anything.
"""

import re
import uuid
from collections.abc import Mapping
from typing import NamedTuple

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

_COMMIT_MARKER = "_DONE"
# Spark treats these directory names as partitions, so multiple versions can be read as one table.
_VERSION_PATTERN = re.compile(r"version=(\d+)-([a-z]+)-[0-9a-f]+")


class Version(NamedTuple):
    """A single write; ``kind`` is a writer-defined label, and ``notes`` holds high-water marks as metadata."""

    number: int
    kind: str
    path: str
    notes: Mapping[str, int]


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def make_folder(spark: SparkSession, path: str) -> None:
    """Create ``path`` and its parents if they do not exist."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    file_system.mkdirs(hadoop_path)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or directory to ``target``, which must not already exist."""
    file_system, hadoop_path = resolve_hadoop_path(spark, source)
    if exists(spark, target) or not file_system.rename(
        hadoop_path, resolve_hadoop_path(spark, target)[1]
    ):
        raise OSError(f"Cannot move {source} to {target}")


def change_suffixes(
    spark: SparkSession, folder: str, old_suffix: str, new_suffix: str
) -> None:
    """Rename the files in ``folder`` that end in ``old_suffix`` to end in ``new_suffix``."""
    file_system, hadoop_path = resolve_hadoop_path(spark, folder)
    for name in (
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    ):
        if name.endswith(old_suffix):
            move(
                spark,
                f"{folder}/{name}",
                f"{folder}/{name.removesuffix(old_suffix)}{new_suffix}",
            )


def glob_paths(spark: SparkSession, path: str, pattern: str) -> list[list[str]]:
    """Return the sorted matches of a glob ``pattern``, each as a list of components relative to ``path``."""
    file_system, hadoop_path = resolve_hadoop_path(spark, f"{path}/{pattern}")
    matches = (
        status.getPath().toString()
        for status in file_system.globStatus(hadoop_path) or []
    )
    return sorted(
        full_path.split("/")[-1 - pattern.count("/") :] for full_path in matches
    )


def list_versions(spark: SparkSession, path: str) -> list[Version]:
    """Return the committed versions in ``path``, oldest first."""
    versions = []
    for folder, marker in glob_paths(spark, path, f"version=*/{_COMMIT_MARKER}*"):
        number, kind = _VERSION_PATTERN.fullmatch(folder).groups()
        metadata = {
            name: int(value) for name, value in re.findall(r"\.(\w+)\.(-?\d+)", marker)
        }
        versions.append(Version(int(number), kind, f"{path}/{folder}", metadata))
    return versions


def next_version(path: str, versions: list[Version], kind: str) -> Version:
    """Return the next version, inheriting the latest metadata. Its unique path isolates it from failed attempts."""
    number, metadata = (
        (versions[-1].number + 1, versions[-1].notes) if versions else (1, {})
    )
    return Version(
        number,
        kind,
        f"{path}/version={number:010d}-{kind}-{uuid.uuid4().hex[:12]}",
        metadata,
    )


def commit_version(
    spark: SparkSession, version: Version, **metadata: int | None
) -> None:
    """Commit a version by creating its marker. Metadata values never decrease, and None leaves one unchanged."""
    updates = {
        name: max(value, version.notes.get(name, value))
        for name, value in metadata.items()
        if value is not None
    }
    marker_suffix = "".join(
        f".{name}.{value}" for name, value in {**version.notes, **updates}.items()
    )
    file_system, marker = resolve_hadoop_path(
        spark, f"{version.path}/{_COMMIT_MARKER}{marker_suffix}"
    )
    file_system.create(marker, False).close()
