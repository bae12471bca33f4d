"""Spark session setup for submitted jobs."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark import SparkFiles
from pyspark.sql import SparkSession

_STARTUP_SETTINGS = {
    # Recording the Python call site of every expression makes a plan several times slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A long-running stream would otherwise accumulate checkpoint files from every micro-batch.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def start_session(app_name: str) -> SparkSession:
    """Get or create a job's session. The master and other settings come from ``spark-submit``."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map=_STARTUP_SETTINGS)
        .getOrCreate()
    )


def locate_file(path: str) -> str:
    """Resolve a local file or one distributed with ``--files``, falling back to shared storage."""
    for candidate in (path, SparkFiles.get(path)):
        if os.path.isfile(candidate):
            return f"file:{Path(candidate).resolve()}"
    return path
