"""A Spark session configured for the complaint jobs.

On a cluster, pass the cluster's own settings; these defaults suit one machine. Adaptive query
execution stays on so shuffle partitions are coalesced and skewed join partitions split at
run time. The UTC time zone keeps delivery timestamps stable.
"""

from __future__ import annotations

from pyspark import SparkConf
from pyspark.sql import SparkSession

# Generated code for the 24 column rules can exceed HotSpot's 8000-byte limit for compiling a
# method, which would leave the hottest loop interpreted. This flag lifts the limit.
JIT_OPTION = "-XX:-DontCompileHugeMethods"

SESSION_DEFAULTS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def get_session(master: str | None = None, app_name: str = "blotter",
                shuffle_partitions: int | None = None, **conf) -> SparkSession:
    """Build or reuse a session with the defaults above plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(SESSION_DEFAULTS)
    for key in ("spark.driver.extraJavaOptions", "spark.executor.extraJavaOptions"):
        current = SparkConf().get(key, "")
        if JIT_OPTION not in current:
            settings[key] = f"{current} {JIT_OPTION}".strip()
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update({k.replace("__", "."): str(v) for k, v in conf.items()})
    for key, value in settings.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark
