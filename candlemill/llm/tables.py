"""Helpers for reading corpus tables from a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read all columns of ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def repartition_for_parallelism(df: DataFrame) -> DataFrame:
    """Repartition a scan only if it has so few non-empty partitions that most cores would be idle."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    if (
        2 * len(df.inputFiles()) > parallelism
        or 2 * df.select(F.spark_partition_id()).distinct().count() > parallelism
    ):
        return df
    return df.repartition(parallelism)
