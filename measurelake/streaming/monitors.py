"""Start monitoring streams by name, consuming the same topic as the live job."""

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from measurelake.settings import Settings
from measurelake.sources.topics import open_topic
from measurelake.streaming.alerts import LimitAlerts
from measurelake.streaming.latest import LatestReadings
from measurelake.streaming.particle_pairs import ParticlePairs
from measurelake.streaming.sessions import StationSessions
from measurelake.streaming.windows import HourlyCoverage

MONITOR_TYPES = ("alerts", "coverage", "latest", "pairs", "sessions")


def start_monitor(
    spark: SparkSession,
    settings: Settings,
    monitor_type: str,
    path: str,
    limits_path: str | None = None,
) -> StreamingQuery:
    """Start or resume the monitor at ``path``. Use its class's ``read`` method for the results."""
    source = settings.source
    messages = open_topic(spark, source).stream(
        f"{path}/checkpoint", in_order=monitor_type != "latest"
    )
    match monitor_type:
        case "alerts":
            return LimitAlerts(spark, path).start(
                messages, spark.read.parquet(limits_path)
            )
        case "coverage":
            return HourlyCoverage(spark, path).start(messages, settings.state)
        case "latest":
            return LatestReadings(spark, path).start(messages, settings.state)
        case "pairs":
            return ParticlePairs(spark, path).start(messages)
        case "sessions":
            sessions = StationSessions(spark, path)
            return sessions.start(messages, settings.state, source.disorder_minutes)
    raise ValueError(f"{monitor_type} is none of {', '.join(MONITOR_TYPES)}")
