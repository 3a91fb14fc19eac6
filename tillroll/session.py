"""Session conventions shared by every job.

All event times are instants and all business dates are UTC dates, so jobs pin
the session time zone to UTC before building plans. Jobs that write state
(archives, fact tables, streaming checkpoints) put it under a work root taken
from the cluster's shared checkpoint folder.
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def use_utc(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC; dates and minute windows are UTC."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def shared_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and job state.

    Reads ``spark.checkpoint.dir``, then the context's checkpoint folder. A
    session on one machine may have neither and gets a temporary folder; on a
    cluster that would be invisible to the executors, so it is an error there.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not re.fullmatch(r"local(\[[^\]]*\])?", spark.sparkContext.master):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        root = tempfile.mkdtemp(prefix="tillroll-")
        spark.conf.set("spark.checkpoint.dir", root)
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, uniquely named folder under the shared root for one run."""
    return f"{shared_root(spark)}/tillroll/{purpose}/{uuid.uuid4().hex}"


def materialize(df: DataFrame, purpose: str, compression: str = "snappy", partition_by: tuple[str, ...] = ()) -> DataFrame:
    """Write ``df`` once as Parquet under a fresh work folder and read it back.

    For intermediate results that a plan reads more than once: the input is
    computed a single time, and the lineage is cut at shared storage, so a
    lost executor costs a re-read rather than a recomputation. Large files in
    ``lz4_raw`` have failed to be read back, although they were sound.
    """
    path = f"{new_work_dir(df.sparkSession, purpose)}/data"
    df.write.parquet(path, partitionBy=list(partition_by), compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)
