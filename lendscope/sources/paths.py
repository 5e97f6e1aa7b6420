"""Path utilities backed by the same Hadoop file systems that Spark reads from."""

from __future__ import annotations

import re
from itertools import permutations

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

# Matches file names that are not Spark output. Spark's writers only create ``part-*``, ``_*`` and ``.*``.
_NON_OUTPUT_FILE_GLOB = "{[^_.p],p[^a],pa[^r],par[^t],part[^-]}*"


def escape_glob(path: str) -> str:
    """Escape glob metacharacters in a path, since Spark's readers treat every path as a glob pattern."""
    return re.sub(r"([\\*?\[\]{},])", r"\\\1", path)


def to_glob_pattern(path: str) -> str:
    """Convert a path to a glob that matches only that path. Streaming sources require plain paths to be directories."""
    parent, separator, name = escape_glob(path.rstrip("/")).rpartition("/")
    return f"{parent}{separator}{{{name}}}"


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """List the files and directories that match a glob pattern."""
    fs, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(hadoop_path) or []]


def mark(spark: SparkSession, directory: str, marker_name: str) -> None:
    """Create an empty marker file in a directory."""
    fs, hadoop_path = _resolve_hadoop_path(spark, f"{directory}/{marker_name}")
    fs.createNewFile(hadoop_path)


def has_marker(spark: SparkSession, pattern: str, marker_name: str) -> bool:
    """Return whether any directory matching the glob pattern contains the marker file. See ``mark``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, pattern)
    directories = (
        status.getPath()
        for status in fs.globStatus(hadoop_path) or []
        if status.isDirectory()
    )
    return any(
        fs.exists(directory.suffix(f"/{marker_name}")) for directory in directories
    )


def require_disjoint_paths(spark: SparkSession, *paths: str) -> None:
    """Validate that no two paths are equal or nested, since overwriting one would destroy the other.

    Raises:
        ValueError: If two of the paths overlap.
    """
    qualified_paths = []
    for path in paths:
        fs, hadoop_path = _resolve_hadoop_path(spark, path)
        qualified_paths.append(
            fs.makeQualified(hadoop_path).toString().rstrip("/") + "/"
        )
    for parent, child in permutations(qualified_paths, 2):
        if child.startswith(parent):
            raise ValueError(f"The paths {parent} and {child} overlap")


def require_safe_to_overwrite(spark: SparkSession, path: str) -> None:
    """Validate that a directory contains only previous Spark output, to prevent data loss from a mistyped path.

    Raises:
        FileExistsError: If a file or subdirectory does not follow Spark's output naming.
    """
    if unexpected := glob_paths(spark, f"{escape_glob(path)}/{_NON_OUTPUT_FILE_GLOB}"):
        raise FileExistsError(
            f"Not replacing {path}, because {unexpected[0]} is not the output of an earlier run"
        )


def _resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
