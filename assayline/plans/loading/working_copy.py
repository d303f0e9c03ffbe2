"""Tables in the shared scratch directory, for jobs that must not modify their stored inputs."""

from pyspark.sql import DataFrame, SparkSession

from assayline.scratch import new_scratch_path
from assayline.sinks.table import Table


def scratch_table(
    spark: SparkSession, purpose: str, partition_by: str | None = None
) -> Table:
    """Create an empty scratch table."""
    return Table(spark, new_scratch_path(spark, purpose), partition_by)


def working_copy(rows: DataFrame, partition_by: str | None = None) -> Table:
    """Create a scratch table populated with ``rows``."""
    table = scratch_table(rows.sparkSession, "table", partition_by)
    table.replace(rows)
    return table
