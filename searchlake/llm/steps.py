"""Materialization of shuffle-heavy pipeline steps."""

from pyspark.sql import DataFrame

from searchlake.workspace import materialize

SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def materialize_with_shuffle_cleanup(df: DataFrame) -> DataFrame:
    """Materialize `df` and have Spark delete its shuffle files without waiting for garbage collection."""
    conf = df.sparkSession.conf
    previous_value = conf.get(SHUFFLE_CLEANUP_SETTING)
    conf.set(SHUFFLE_CLEANUP_SETTING, True)
    try:
        return materialize(df)
    finally:
        conf.set(SHUFFLE_CLEANUP_SETTING, previous_value)
