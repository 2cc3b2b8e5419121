"""Scratch space in the shared folder named by `spark.checkpoint.dir`, which outlives any executor."""

import functools
import tempfile
import uuid
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from fiberbooks.concurrency import run_concurrently
from fiberbooks.sources.files import Folder


def require_scratch(spark: SparkSession) -> None:
    """Fail fast without scratch space, so a step that needs it only for large inputs also fails on small ones."""
    get_checkpoint_folder(spark)


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, falling back to the system temp directory in local mode only."""
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if context.master.partition("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    return Path(tempfile.gettempdir()).as_uri()


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path that stays valid until the application exits."""
    return f"{_create_scratch_folder(spark, get_checkpoint_folder(spark))}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write a DataFrame to scratch space as Parquet and read it back.

    This truncates the lineage in a way that survives executor loss. Downstream steps benefit from column pruning
    and from accurate size statistics when Spark decides whether to broadcast the table.
    """
    path = scratch_path(rows.sparkSession, "rows")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize_all(*dfs: DataFrame) -> list[DataFrame]:
    """Materialize independent DataFrames concurrently."""
    return run_concurrently(dfs[0].sparkSession, materialize, dfs)


@functools.cache
def _create_scratch_folder(spark: SparkSession, parent: str) -> str:
    return Folder(spark, parent).make_temporary(f"fiberbooks-{uuid.uuid4().hex}")
