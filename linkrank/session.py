"""Session helpers: the shared checkpoint folder and scratch locations.

Jobs cut lineage and stage intermediate files under the folder the cluster
names in ``spark.checkpoint.dir``, which must be on storage every executor
and the driver can reach.  Only a local-mode session, where the whole
cluster is one machine, falls back to a temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder.

    Reads ``spark.checkpoint.dir`` (or a folder already set on the context)
    and makes sure the context checkpoints there.  When neither is set, a
    local-mode session (one machine) gets a fresh temporary folder; on a
    cluster this raises, because guessing a folder there would put data on a
    single machine.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    conf = spark.conf.get(CHECKPOINT_CONF, None) or sc.getConf().get(CHECKPOINT_CONF, None)
    if current:
        return _parent_of_context_dir(current) if conf is None else conf
    if not conf and sc.master.startswith("local"):
        conf = tempfile.mkdtemp(prefix="linkrank-checkpoints-")
    if not conf:
        raise RuntimeError(
            f"{CHECKPOINT_CONF} is not set; point it at a folder shared by the "
            "cluster (for example on HDFS or an object store)"
        )
    sc.setCheckpointDir(conf)
    return conf


def _parent_of_context_dir(path: str) -> str:
    # SparkContext appends a random sub-folder to the folder it was given.
    return path.rstrip("/").rsplit("/", 1)[0]


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A fresh, unused location under the shared checkpoint folder.

    Used for staging files between jobs and for side outputs when the caller
    gives no location.  The name is unique per call, so runs never collide
    and nothing needs to be cleared first.
    """
    base = checkpoint_dir(spark).rstrip("/")
    return f"{base}/linkrank/{purpose}-{uuid.uuid4().hex[:12]}"


def shuffle_partitions(spark: SparkSession) -> int:
    """The session's ``spark.sql.shuffle.partitions`` as an int."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def session_setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Runs the jobs inside with another value of a session setting."""
    before = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, before)


def stage(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written as Parquet under the shared checkpoint folder and read back.

    Cuts the lineage like ``checkpoint()``, survives lost executors, and lets
    later readers take only the columns they use.
    """
    path = scratch_path(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
