"""Intermediate tables in the shared folder, so that a lost executor costs a read and not a rerun."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from bourse.workspace import checkpoint_root, new_run_dir, remove_run_dir

_passing: ContextVar[list[str] | None] = ContextVar("passing", default=None)


def stored(df: DataFrame, job: str) -> DataFrame:
    """``df`` written as Parquet to a fresh folder of the shared checkpoint directory and read back."""
    path = new_run_dir(df.sparkSession, job)
    if (passing := _passing.get()) is not None:
        passing.append(path)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def cut(df: DataFrame) -> DataFrame:
    """A reliable checkpoint of a small table; Spark removes its files once nothing refers to it."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


@contextmanager
def passing_tables(spark: SparkSession) -> Iterator[None]:
    """Removes the tables that ``stored`` writes inside the block when it ends. Results must have been written elsewhere by then."""
    token = _passing.set([])
    try:
        yield
    finally:
        paths = _passing.get()
        _passing.reset(token)
        for path in paths:
            remove_run_dir(spark, path)
