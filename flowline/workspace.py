"""Scratch storage that is shared by all executors and survives executor loss."""

from __future__ import annotations

import functools
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from flowline import filesystem
from flowline.session import settings

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_RELEASE_SHUFFLES = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}

_scoped_scratch_dir: ContextVar[str | None] = ContextVar("block_folder", default=None)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the cluster's checkpoint directory.

    If none is configured, fall back to a temporary directory in local mode only.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master != "local" and not sc.master.startswith("local["):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="flowline-"))
    return sc.getCheckpointDir()


def resolve_output_dir(spark: SparkSession, out_dir: str | None) -> str:
    """Return `out_dir`, defaulting to a unique path under the checkpoint directory."""
    return out_dir or f"{get_checkpoint_dir(spark)}/flowline-run-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write `rows` to shared scratch storage and return a DataFrame that scans the result.

    This truncates the lineage, freezes nondeterministic results and gives the optimizer accurate
    size statistics. The result survives executor loss, and its upstream shuffle files are
    released immediately.
    """
    return _store(rows, _new_scratch_path(rows.sparkSession))


def releases_scratch(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a DataFrame operator to materialize its result and delete its intermediate files."""

    @functools.wraps(operator)
    def wrapper(rows: DataFrame, *args, **kwargs) -> DataFrame:
        path = _new_scratch_path(rows.sparkSession)
        with short_lived_scratch(rows.sparkSession):
            return _store(operator(rows, *args, **kwargs), path)

    return wrapper


@contextmanager
def short_lived_scratch(spark: SparkSession) -> Iterator[None]:
    """Redirect `materialize` to a temporary scratch directory that is deleted on exit."""
    with filesystem.temporary_folder(
        spark, f"{get_checkpoint_dir(spark)}/flowline-batch-"
    ) as scratch_dir:
        token = _scoped_scratch_dir.set(scratch_dir)
        try:
            yield
        finally:
            _scoped_scratch_dir.reset(token)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` to executor memory and disk, and unpersist on exit."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def _new_scratch_path(spark: SparkSession) -> str:
    return f"{_scoped_scratch_dir.get() or get_checkpoint_dir(spark)}/flowline-scratch-{uuid.uuid4().hex}"


def _store(rows: DataFrame, path: str) -> DataFrame:
    with settings(rows.sparkSession, _RELEASE_SHUFFLES):
        rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
