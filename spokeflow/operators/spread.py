"""Repartitioning to increase parallelism for inputs with few partitions."""

from pyspark.sql import DataFrame

# Maximum output partitions per input partition, so a tiny input does not create too many tasks.
MAX_FAN_OUT = 8


def repartition_if_needed(df: DataFrame, key: str) -> DataFrame:
    """Repartition freshly read data by an evenly distributed key if most cores would be idle.

    The shuffle is worthwhile before parsing a single-file micro-batch or a non-splittable file. A
    large input already has enough partitions and is returned unchanged.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    num_partitions = df.rdd.getNumPartitions()
    if 0 < num_partitions < num_cores / 2:
        return df.repartition(min(num_cores, num_partitions * MAX_FAN_OUT), key)
    return df
