"""Intermediate tables in the folder that the driver and all executors share.

A written table cuts the lineage of a DataFrame and survives lost executors.
The folder is the one named by ``spark.checkpoint.dir``, or else the session's
checkpoint folder.  Only a session without executors elsewhere (``local``) may name
none; it gets a temporary folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_folder(spark: SparkSession) -> str:
    """The session's shared folder, as a path that Spark can write to."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        directory = spark.sparkContext._jsc.sc().getCheckpointDir()
        if directory.isEmpty():
            if not spark.sparkContext.master.startswith("local"):
                raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
            spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="regioncast-shared-"))
            directory = spark.sparkContext._jsc.sc().getCheckpointDir()
        root = directory.get()
    return root.rstrip("/")


def stored(df: DataFrame, name: str, codec: str = "snappy") -> DataFrame:
    """Write ``df`` once as a table of its own in the shared folder and read it back."""
    spark = df.sparkSession
    path = f"{shared_folder(spark)}/llm-tables/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path, compression=codec)
    return spark.read.schema(df.schema).parquet(path)
