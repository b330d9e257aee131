"""Lake tables on Parquet: staging, declared-schema writes, in-place partition replacement.

Replacing one day inside a month partition cannot use dynamic overwrite directly (it would drop
the month's other days), and Spark cannot overwrite a folder it is reading. So the touched
partitions' surviving and new rows are first written to a scratch folder made by this run
inside the table folder (an underscore-prefixed name, which table readers skip), then that copy
overwrites exactly those partitions, and the scratch folder is removed. If that last write fails, the
copy stays and the error names it. Plain Parquet gives no atomic commit and assumes one writer per table.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return fs.exists(p)


def _remove_own_scratch(spark: SparkSession, path: str) -> None:
    """Remove a scratch folder this run created (never a caller's path)."""
    fs, p = _fs_path(spark, path)
    fs.delete(p, True)


def sibling_scratch(path: str) -> str:
    """A fresh scratch folder next to ``path``, for rewrites that replace the whole folder."""
    return f"{path.rstrip('/')}.__scratch-{uuid.uuid4().hex}"


class InterruptedOverwrite(RuntimeError):
    """A table could not be replaced. ``copy`` is the folder that holds its new rows, complete."""

    def __init__(self, path: str, copy: str):
        super().__init__(f"replacing {path} failed; a complete copy of its new rows is at {copy}")
        self.copy = copy


@contextmanager
def _scratch_copy(spark: SparkSession, path: str, scratch: str) -> Iterator[Callable[[], AbstractContextManager[None]]]:
    """Removes ``scratch`` at the end, unless replacing ``path`` from it, inside the given context, fails."""
    failed = False

    @contextmanager
    def replacing() -> Iterator[None]:
        nonlocal failed
        try:
            yield
        except Exception as error:
            failed = True
            raise InterruptedOverwrite(path, scratch) from error

    try:
        yield replacing
    finally:
        if not failed:
            _remove_own_scratch(spark, scratch)


def overwrite_via_scratch(spark: SparkSession, df: DataFrame, path: str, schema: StructType | None = None,
                          partition_by: Sequence[str] = (), sort_by: Sequence[str] = ()) -> None:
    """Overwrite ``path`` with ``df`` even when ``df`` reads ``path``: materialise, then replace.

    A failure while ``df`` is computed leaves the table as it was.
    """
    scratch = sibling_scratch(path)
    with _scratch_copy(spark, path, scratch) as replacing:
        write_table(df, scratch, schema, "overwrite", partition_by)
        staged = spark.read.schema(df.schema).parquet(scratch).select(*df.columns)
        with replacing():
            write_table(staged, path, schema, "overwrite", partition_by, sort_by=sort_by)


def is_table(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists. Only absence means "no table": any other problem surfaces as an
    error when the table is read, instead of silently starting a new table over an old one."""
    return path_exists(spark, path)


# ---- staging ----------------------------------------------------------------------------------

def staging_path(root: str, domain: str) -> str:
    return f"{root.rstrip('/')}/staging/{domain}"


def write_staging(df: DataFrame, root: str, domain: str, rows_per_file: int = 2_000_000) -> str:
    """Land a raw batch under ``staging/<domain>/processing_date=P/batch_id=B`` (each row's own P, B).

    Landing a batch again replaces its folder, so a rerun leaves the same rows.

    A small sizing pass (one row per landing folder, aggregated on two columns) decides how many
    files the largest folder needs; rows are then hashed on the folder plus a salt of that many
    values. A daily landing of any size is spread over enough tasks, and a backfill of thousands
    of small folders is written by every task in parallel with one file per folder.
    """
    path = staging_path(root, domain)
    spark = df.sparkSession
    sizes = (df.groupBy("processing_date", "batch_id").count()
               .agg(F.max("count").alias("largest"), F.count("*").alias("folders")).first())
    largest, folders = sizes["largest"] or 0, sizes["folders"] or 0
    split = max(1, -(-largest // rows_per_file))
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    parts = max(1, tasks, min(folders * split, 4 * tasks * split))
    salted = df.withColumn("_salt", F.pmod(F.xxhash64(*df.columns), F.lit(split)))
    (salted.repartition(parts, "processing_date", "batch_id", "_salt").drop("_salt")
       .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
       .partitionBy("processing_date", "batch_id").parquet(path))
    return path


def read_staging(spark: SparkSession, root: str, domain: str, schema: StructType) -> DataFrame:
    """Read a staged domain back with its declared schema (partition columns included, as declared)."""
    path = staging_path(root, domain)
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", path).parquet(path).select(*schema.fieldNames())


# ---- typed writes -----------------------------------------------------------------------------

class SchemaViolation(ValueError):
    """Rows break the declared schema of a table."""


def conform(df: DataFrame, schema: StructType) -> DataFrame:
    """Cast ``df`` to ``schema`` (same names, declared order); NaN doubles become null."""
    cols = []
    for f in schema.fields:
        c = F.col(f.name).cast(f.dataType)
        if f.dataType.typeName() in ("double", "float"):
            c = F.nanvl(c, F.lit(None).cast(f.dataType))
        cols.append(c.alias(f.name))
    return df.select(*cols)


def check_required(df: DataFrame, schema: StructType) -> None:
    """Raise when a non-nullable field of ``schema`` holds nulls (one aggregation)."""
    required = [f.name for f in schema.fields if not f.nullable]
    if not required:
        return
    row = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in required]).first()
    bad = {c: row[c] for c in required if row[c]}
    if bad:
        raise SchemaViolation(f"null values in required fields: {bad}")


def write_table(df: DataFrame, path: str, schema: StructType | None = None, mode: str = "append",
                partition_by: Sequence[str] = (), only_partitions: bool = False, sort_by: Sequence[str] = ()) -> None:
    """Write a table, cast to its declared schema; ``append`` or ``overwrite`` only.

    An overwrite replaces the whole table, whatever the session's overwrite mode, or with ``only_partitions`` just the
    partitions that ``df`` has rows in. Files are sorted by ``sort_by``, so that reads of a few keys skip most row groups.
    """
    if mode not in ("append", "overwrite"):
        raise ValueError(f"unsupported write mode {mode!r}")
    out = df
    if schema is not None:
        out = conform(df, schema)
        check_required(out, schema)
    if partition_by:
        # Without clustering, every task writes one file per partition value it holds; the
        # rebalance gives each value few files and splits an oversized value across tasks.
        out = out.hint("rebalance", *partition_by)
    if sort_by:
        out = out.sortWithinPartitions(*partition_by, *sort_by)
    w = out.write.mode(mode).option("partitionOverwriteMode", "dynamic" if only_partitions else "static")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def replace_where(spark: SparkSession, path: str, new_rows: DataFrame, partition_col: str,
                  partitions: Sequence, drop: Column, schema: StructType | None = None) -> None:
    """Replace, inside ``partitions`` of the table at ``path``, the rows matching ``drop`` with ``new_rows``.

    Rows of other partitions are not read or rewritten. If the table does not exist yet, the new
    rows are written as the table.
    """
    if not is_table(spark, path):
        write_table(new_rows, path, schema, "overwrite", [partition_col])
        return
    existing = spark.read.parquet(path)
    touched = F.col(partition_col).isin(list(partitions))
    merged = existing.where(touched & ~F.coalesce(drop, F.lit(False))).unionByName(new_rows.select(*existing.columns))
    scratch = f"{path.rstrip('/')}/_scratch-{uuid.uuid4().hex}"
    with _scratch_copy(spark, path, scratch) as replacing:
        write_table(merged, scratch, schema, "overwrite", [partition_col])
        staged = spark.read.schema(merged.schema).parquet(scratch).select(*existing.columns)
        held = [r[0] for r in staged.select(partition_col).distinct().collect()]
        emptied = [p for p in partitions if p not in held]
        if emptied and existing.where(F.col(partition_col).isin(emptied)).take(1):
            # Overwriting by partition leaves a partition without new rows as it was.
            overwrite_via_scratch(spark, existing.where(~touched).unionByName(staged), path, None, [partition_col])
        else:
            with replacing():
                write_table(staged, path, None, "overwrite", [partition_col], only_partitions=True)


def scan_days(spark: SparkSession, path: str, first: dt.date | None = None, last: dt.date | None = None) -> DataFrame:
    """Rows of a table partitioned by ``month`` (yyyymm) whose ``trading_date`` lies between two dates, both inclusive.

    The range is also put on the partition column, so months outside it aren't listed or opened.
    """
    rows = spark.read.parquet(path)
    if first is not None:
        rows = rows.where((F.col("month") >= first.year * 100 + first.month) & (F.col("trading_date") >= F.lit(first)))
    if last is not None:
        rows = rows.where((F.col("month") <= last.year * 100 + last.month) & (F.col("trading_date") <= F.lit(last)))
    return rows.drop("month")


def rewrite_table(spark: SparkSession, path: str, keep: Column, partition_by: Sequence[str] = ()) -> None:
    """Keep only rows matching ``keep`` in the table at ``path`` (used for retention)."""
    if not is_table(spark, path):
        return
    existing = spark.read.parquet(path)
    overwrite_via_scratch(spark, existing.where(keep), path, None, partition_by)


# ---- quarantine, archive, export ---------------------------------------------------------------

def quarantine(rows: DataFrame, records: DataFrame, root: str, domain: str, day_col: str) -> str:
    """Save failing batches whole under ``quarantine/<domain>``, with one JSON record per batch.

    ``records`` holds ``day_col``, ``batch_ids`` and ``errors``; data and records are partitioned by day, and a day that is
    quarantined again replaces its own.
    """
    base = f"{root.rstrip('/')}/quarantine/{domain}"
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(day_col).parquet(f"{base}/data")
    records.select(
        F.lit(domain).alias("domain"),
        F.col(day_col).cast("string").alias("processing_date"),
        "batch_ids", "errors", "row_count",
        F.concat(F.lit(f"{base}/data/{day_col}="), F.col(day_col).cast("string")).alias("uri"),
    ).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("processing_date").json(f"{base}/records")
    return base


def write_archive(df: DataFrame, root: str, table: str, day, sort_by: Sequence[str]) -> int:
    """Write one day of ``table`` to ``archive/<table>/date=D`` sorted by ``sort_by``; rerun replaces D.

    Returns the row count. Without rows nothing is written, but what an earlier run left for the day is emptied.
    """
    n, path = df.count(), f"{root.rstrip('/')}/archive/{table}"
    if n == 0:
        if path_exists(df.sparkSession, f"{path}/date={day}"):
            df.limit(0).write.mode("overwrite").parquet(f"{path}/date={day}")
        return 0
    (df.withColumn("date", F.lit(str(day))).orderBy(*sort_by)
       .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("date").parquet(path))
    return n


def export_csv_and_parquet(df: DataFrame, root: str, name: str) -> tuple[str, str]:
    """Export a table as CSV with a header row and as Parquet."""
    csv_path = f"{root.rstrip('/')}/export/{name}/csv"
    pq_path = f"{root.rstrip('/')}/export/{name}/parquet"
    df.write.mode("overwrite").option("header", True).csv(csv_path)
    df.write.mode("overwrite").parquet(pq_path)
    return csv_path, pq_path


def read_csv_export(spark: SparkSession, csv_path: str, schema: StructType) -> DataFrame:
    return spark.read.schema(schema).option("header", True).csv(csv_path)
