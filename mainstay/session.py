"""SparkSession builder with recommended settings for these jobs. None of the settings affect results."""

import os
from collections.abc import Mapping

from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.checkpoint.compress": "true",
    # Most queries share their cleaning and matching stages. These settings let them reuse the codegen cache.
    "spark.sql.codegen.cache.maxEntries": "4000",
    "spark.sql.codegen.useIdInClassName": "false",
    # Recording the Python call site of every column operation doubles the time spent building plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
# Saves about 50 ms per Python task. On a cluster, enable it together with a short `...socket.dir`.
LOCAL_SETTINGS = {
    "spark.python.unix.domain.socket.enabled": str(os.name == "posix").lower()
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. Omit `master` under spark-submit, which supplies it."""
    local_conf = LOCAL_SETTINGS if (master or "").startswith("local[") else {}
    builder = SparkSession.builder.appName("mainstay").config(
        map={**RECOMMENDED_SETTINGS, **local_conf, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()
