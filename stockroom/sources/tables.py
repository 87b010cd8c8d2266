"""Reading the legacy export and writing warehouse tables.

Every reader takes the folder that holds one Parquet file per table. Writers
take an explicit output folder; nothing here chooses a location by itself
except :func:`output_root`, which falls back to the session's warehouse
directory.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockroom.sources.schemas import SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan one export table with its fixed schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def shuffle_parts(df: DataFrame) -> int:
    """The session's number of shuffle partitions, for exchanges whose parts must not be merged to fewer, larger ones."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def computed_once(df: DataFrame) -> Iterator[DataFrame]:
    """``df``, kept on the executors' disks within the ``with`` block, so steps that share it don't repeat its work.

    It keeps its partitioning, which spares later joins and aggregates on the same keys an exchange.
    """
    df.persist(StorageLevel.DISK_ONLY)
    try:
        yield df
    finally:
        df.unpersist()


def output_root(spark: SparkSession, root: str | None = None) -> str:
    """Folder under which jobs write their tables.

    An explicit ``root`` wins; otherwise the session's ``spark.sql.warehouse.dir``,
    which on a cluster names shared storage.
    """
    if root:
        return root.rstrip("/")
    base = spark.conf.get("spark.sql.warehouse.dir")
    return base.rstrip("/")


def new_run_folder(spark: SparkSession, job: str, root: str | None = None) -> str:
    """A fresh folder for one run of a job, so reruns never read what they overwrite."""
    return f"{output_root(spark, root)}/stockroom/{job}/run-{uuid.uuid4().hex[:12]}"


def _balanced(df: DataFrame, partition_by: list[str] | None) -> DataFrame:
    """Group rows of one output partition into few tasks before a partitioned write.

    The ``rebalance`` hint lets adaptive execution size the write tasks: rows
    of one partition value land in the same tasks (few files per folder),
    while an oversized partition value is split over several tasks.
    """
    return df.hint("rebalance", *partition_by) if partition_by else df


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Create or replace a table at ``path``."""
    writer = _balanced(df, partition_by).write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def overwrite_partitions(df: DataFrame, path: str, partition_by: list[str]) -> None:
    """Replace only the partitions present in ``df``; other partitions stay.

    Rerunning a day rewrites that day's folder instead of adding a second copy.
    """
    (_balanced(df, partition_by).write.mode("overwrite")
       .option("partitionOverwriteMode", "dynamic")
       .partitionBy(*partition_by)
       .parquet(path))


def append_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    writer = _balanced(df, partition_by).write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether a Parquet table can be read at ``path``."""
    try:
        spark.read.parquet(path)
    except AnalysisException:
        return False
    return True


def latest_version(spark: SparkSession, table_dir: str) -> int | None:
    """Highest version number of a versioned table, or None before its first version.

    Only file footers are read.
    """
    try:
        versions = spark.read.option("mergeSchema", "true").parquet(table_dir)
        latest = versions.agg(F.max("version")).first()[0]
    except AnalysisException:
        return None
    return None if latest is None else int(latest)


def write_version(df: DataFrame, table_dir: str, version: int) -> str:
    """Write ``df`` as version ``version`` of a table; earlier versions stay readable."""
    path = f"{table_dir.rstrip('/')}/version={version:06d}"
    df.write.mode("errorifexists").parquet(path)
    return path


def write_next_version(spark: SparkSession, df: DataFrame, table_dir: str) -> int:
    """Write ``df`` as the version after the latest one (0 for a new table); returns it.

    The version being read is never overwritten, so ``df`` may be derived from it.
    """
    latest = latest_version(spark, table_dir)
    version = 0 if latest is None else latest + 1
    write_version(df, table_dir, version)
    return version


def read_version(spark: SparkSession, table_dir: str, version: int) -> DataFrame:
    return spark.read.parquet(f"{table_dir.rstrip('/')}/version={version:06d}")


def read_latest_version(spark: SparkSession, table_dir: str) -> DataFrame:
    """Read the highest version of a versioned table; versions may differ in columns."""
    return read_version(spark, table_dir, latest_version(spark, table_dir))


def load_rows(spark: SparkSession, name: str, rows: list[dict], defaults: dict | None = None) -> DataFrame:
    """Literal rows of an export table given by column name; omitted columns are NULL or defaulted.

    For seeding small lookup data (a new place, a corrected category);
    bulk data is read from files.
    """
    schema = SCHEMAS[name]
    defaults = defaults or {}
    values = [tuple(r.get(f.name, defaults.get(f.name)) for f in schema.fields) for r in rows]
    return spark.createDataFrame(values, schema)


def empty_like(df: DataFrame) -> DataFrame:
    """A DataFrame with ``df``'s schema and no rows, e.g. to create an empty working table."""
    return df.sparkSession.createDataFrame([], df.schema)


def read_database_table(spark: SparkSession, url: str, table: str, properties: dict,
                        partition_column: str | None = None, lower: int | None = None,
                        upper: int | None = None, partitions: int = 1) -> DataFrame:
    """Read a table of the operational database over JDBC.

    With ``partition_column`` (a numeric key) and its bounds, the read is split
    into ``partitions`` range queries that run in parallel on the executors;
    without it one task reads the whole table, which suits small master data
    only. The JDBC driver of the database must be on the cluster's classpath.
    """
    if partition_column:
        return spark.read.jdbc(url, table, column=partition_column, lowerBound=lower,
                               upperBound=upper, numPartitions=partitions, properties=properties)
    return spark.read.jdbc(url, table, properties=properties)
