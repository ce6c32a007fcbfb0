"""Scratch space on storage shared by all executors."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from seektrail.sources.files import claim_path, delete_claimed_path, write_table

_materialized_dirs: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def shared_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``; only a local session may leave it unset."""
    sc = spark.sparkContext
    if root := spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir():
        return root
    if sc.master.partition("[")[0] != "local":
        raise ValueError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="seektrail-"))
    return sc.getCheckpointDir()


def scratch_dir(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under this Spark application's directory on shared storage."""
    app_dir = f"seektrail-{spark.sparkContext.applicationId}"
    return f"{shared_root(spark).rstrip('/')}/{app_dir}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize `rows` as a table on shared storage, so the result survives executor loss.

    Unlike a checkpoint, a Parquet table gives later steps column pruning and accurate size
    statistics for query planning.
    """
    path = claim_path(rows.sparkSession, scratch_dir(rows.sparkSession, "step"))
    materialized_df = write_table(rows, path)
    _materialized_dirs[materialized_df] = path
    return materialized_df


def release_materialized(*dfs: DataFrame) -> None:
    """Delete the files backing `materialize` results that will not be read again."""
    for df in dfs:
        delete_claimed_path(df.sparkSession, _materialized_dirs.pop(df))


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` for the duration of a ``with`` block."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()
