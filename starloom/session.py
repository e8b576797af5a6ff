"""SparkSession builder with recommended settings. The library also works with any other session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    # Let Spark delete this session's checkpoints once no DataFrame references them.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Sizes are measured with Observation, which blocks forever if its listener event is dropped.
    "spark.scheduler.listenerbus.eventqueue.shared.capacity": "1000000",
    # 1 MB of Parquet holds enough ratings to justify a task when cores would otherwise be idle.
    "spark.sql.files.openCostInBytes": "1m",
    # Recording the Python call site of every expression triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(app_name: str, conf: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session; master and resources come from ``conf`` or ``spark-submit``."""
    settings = {**RECOMMENDED_CONF, **(conf or {})}
    return SparkSession.builder.appName(app_name).config(map=settings).getOrCreate()
