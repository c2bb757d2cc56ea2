"""Size and freshness metrics for the curated table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, countDistinct

from measurelake.sources.tables import load


def health(curated: DataFrame) -> DataFrame:
    """Return one row with row and station counts and the latest observation and ingestion times."""
    return curated.agg(
        count("*").alias("row_count"),
        countDistinct("station_id").alias("stations"),
        F.max("observed_at").alias("newest_observed_at"),
        F.max("ingested_at").alias("newest_ingested_at"),
    )


def curated_health_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the curated table's row count and freshness."""
    return health(load(spark, data_dir, "curated_readings"))
