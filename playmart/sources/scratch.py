"""Intermediate results, materialized to shared storage so that they survive executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from playmart.sources.files import SharedPath

_SCOPE_KEY = "playmart.scratch.scope"


def new_scratch_path(spark: SparkSession) -> str:
    """Return a new, unique path under ``spark.checkpoint.dir``."""
    parent_dir = spark.sparkContext.getLocalProperty(_SCOPE_KEY) or _get_checkpoint_dir(
        spark
    ).rstrip("/")
    return f"{parent_dir}/playmart-{uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Keep all of a job's scratch files in one new directory and delete it on exit.

    The scope covers the current thread and the steps and streams it starts. Scopes may be nested.
    """
    sc = spark.sparkContext
    outer_scope_dir = sc.getLocalProperty(_SCOPE_KEY)
    scope_dir = new_scratch_path(spark)
    sc.setLocalProperty(_SCOPE_KEY, scope_dir)
    try:
        yield
    finally:
        sc.setLocalProperty(_SCOPE_KEY, outer_scope_dir)
        SharedPath(spark, scope_dir).delete()


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to Parquet and read it back, truncating lineage and giving accurate size stats.

    The files remain until the enclosing ``scratch_scope``, if any, exits, since the caller's result
    may depend on them. Prefer ``materialized`` when the data is only needed within one block.
    """
    return _write_and_reload(rows, new_scratch_path(rows.sparkSession))


@contextmanager
def materialized(rows: DataFrame) -> Iterator[DataFrame]:
    """Like ``materialize``, but delete the files when the block exits."""
    path = new_scratch_path(rows.sparkSession)
    try:
        yield _write_and_reload(rows, path)
    finally:
        SharedPath(rows.sparkSession, path).delete()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` on the executors until the block exits. Lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def _write_and_reload(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="playmart-"))
    return sc.getCheckpointDir()
