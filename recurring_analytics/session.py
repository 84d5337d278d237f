"""Session settings the jobs are designed for.

Adaptive execution re-plans joins from actual sizes (broadcasting a side
only when it is measured below the threshold), coalesces small shuffle
partitions and splits skewed join partitions. Times are computed in UTC;
event times are stored without a zone, so no conversion happens either way.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

RECOMMENDED = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    # Size shuffle partitions by bytes, not by the number of cores.
    "spark.sql.adaptive.coalescePartitions.parallelismFirst": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}

# Starting shuffle partition count for large inputs; adaptive execution
# coalesces them down to the advisory size, so a generous value is cheap.
LARGE_SHUFFLE_PARTITIONS = "4000"


def build_session(
    app_name: str = "recurring-analytics",
    master: str | None = None,
    large: bool = False,
    **conf: str,
) -> SparkSession:
    """Create or get a session with the recommended settings plus ``conf``.

    ``large`` also raises the starting shuffle partition count for
    cluster-sized inputs. Keys in ``conf`` use underscores for dots, e.g.
    ``spark_sql_shuffle_partitions="2000"``.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in RECOMMENDED.items():
        builder = builder.config(key, value)
    if large:
        builder = builder.config("spark.sql.shuffle.partitions", LARGE_SHUFFLE_PARTITIONS)
    for key, value in conf.items():
        builder = builder.config(key.replace("_", "."), str(value))
    return builder.getOrCreate()
