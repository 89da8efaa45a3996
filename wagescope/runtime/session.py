"""Build a SparkSession with the recommended settings for this package's jobs."""

import os
from collections.abc import Mapping

from pyspark.sql import SparkSession

# These settings only reduce run time and storage use; they do not affect results.
RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.hugeMethodLimit": "8000",
    "spark.checkpoint.compress": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Unix domain sockets speed up Python task startup. Local mode only: cluster paths exceed the socket path length limit.
SOCKET_DIR = "/tmp"
LOCAL_SETTINGS = {
    "spark.python.unix.domain.socket.enabled": "true",
    "spark.python.unix.domain.socket.dir": SOCKET_DIR,
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. ``master`` defaults to the one passed to ``spark-submit``."""
    is_local = (master or "").partition("[")[0] == "local"
    local = (
        LOCAL_SETTINGS
        if is_local and os.name == "posix" and os.access(SOCKET_DIR, os.W_OK)
        else {}
    )
    builder = SparkSession.builder.appName("wagescope").config(
        map=RECOMMENDED_SETTINGS | local | dict(settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()
