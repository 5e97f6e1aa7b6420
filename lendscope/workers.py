"""Distribute this package to the Python workers on Spark executors."""

from __future__ import annotations

import threading
import zipfile
from pathlib import Path

from pyspark import SparkFiles
from pyspark.sql import SparkSession

_SHIP_LIBRARY_LOCK = threading.Lock()


def ship_library(spark: SparkSession) -> None:
    """Zip and ship this package to the executors once per application, so it need not be installed there."""
    package_dir = Path(__file__).parent
    archive_path = Path(
        SparkFiles.getRootDirectory(), "outgoing", f"{package_dir.name}.zip"
    )
    with _SHIP_LIBRARY_LOCK:
        if package_dir.is_dir() and not archive_path.exists():
            archive_path.parent.mkdir(exist_ok=True)
            with zipfile.ZipFile(archive_path, "w", strict_timestamps=False) as archive:
                for module_path in package_dir.rglob("*.py"):
                    archive.write(
                        module_path, module_path.relative_to(package_dir.parent)
                    )
            spark.sparkContext.addPyFile(str(archive_path))
