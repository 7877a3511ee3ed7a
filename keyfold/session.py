"""Where jobs keep their intermediate and streaming state: the cluster's shared folder.

Jobs that cut lineage or keep streaming progress need a folder every executor can reach. It is read from
``spark.checkpoint.dir``; where that is missing, it is a folder in the warehouse, which is shared as well.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def shared_folder(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, as a URI or path."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    conf = sc.getConf().get("spark.checkpoint.dir", None) or spark.conf.get("spark.checkpoint.dir", None)
    sc.setCheckpointDir(conf or f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/keyfold-checkpoints")
    return sc.getCheckpointDir()


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job`` under the shared folder."""
    return f"{shared_folder(spark).rstrip('/')}/keyfold-runs/{job}/{uuid.uuid4().hex}"


def written(df: DataFrame, job: str) -> DataFrame:
    """``df`` as a table written to a new folder of the shared folder: its rows are computed once,
    and a lost executor costs no recomputation."""
    path = run_folder(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def parts_by_length(texts: DataFrame, column: str, characters: int) -> int:
    """In how many partitions each gets about so many ``characters`` of ``column``: at most the session's shuffle partitions.

    For rows that take many times less room in a shuffle than in a sort. Spark merges partitions by the former."""
    total = texts.agg(F.sum(F.length(column))).first()[0] or 0
    return min(1 + total // characters, int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions")))
