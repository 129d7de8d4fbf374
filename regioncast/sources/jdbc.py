"""Stored tables in a relational database over JDBC.

Reads are split into ``num_partitions`` range scans on a numeric column
(``region_id`` by default) so that no single task pulls a whole table; writes
batch their inserts.  Connection options (URL, user, password, driver) always
come from the caller.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict[str, str],
    partition_column: str = "region_id",
    num_partitions: int = 8,
) -> DataFrame:
    """A database table read as ``num_partitions`` parallel range scans.

    The range bounds come from one ``min``/``max`` query pushed to the database.
    """
    bounds = (
        spark.read.jdbc(
            url,
            f"(SELECT MIN({partition_column}) AS lo, MAX({partition_column}) AS hi FROM {table}) bounds",
            properties=properties,
        )
        .select(F.col("lo").cast("bigint"), F.col("hi").cast("bigint"))
        .first()
    )
    if bounds is None or bounds.lo is None:
        return spark.read.jdbc(url, table, properties=properties)
    return spark.read.jdbc(
        url,
        table,
        column=partition_column,
        lowerBound=int(bounds.lo),
        upperBound=int(bounds.hi) + 1,
        numPartitions=num_partitions,
        properties=properties,
    )


def write_table(df: DataFrame, url: str, table: str, properties: dict[str, str], mode: str = "append",
                batch_size: int = 10000) -> None:
    """Write rows in batched inserts (``mode`` 'append' or 'overwrite')."""
    df.write.option("batchsize", batch_size).jdbc(url, table, mode=mode, properties=properties)
