"""Reading the order-line feed as a stream and writing idempotent micro-batch sinks."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockroom.functions.dates import ntz_to_instant
from stockroom.sources.schemas import SCHEMAS
from stockroom.sources.tables import output_root


def order_line_stream(spark: SparkSession, folder: str, file_glob: str = "order_lines*.parquet",
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Order-line files landing in ``folder`` as a stream, read with the fixed schema.

    Files are picked up in arrival order. Adds ``event_ts``, the order time as
    a watermarkable instant.
    """
    reader = spark.readStream.schema(SCHEMAS["order_lines"]).option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder).withColumn("event_ts", ntz_to_instant(F.col("order_ts")))


def deduplicated(stream: DataFrame) -> DataFrame:
    """Drop repeated deliveries of a line, in whatever order lines arrive.

    There is no watermark, which would drop late lines along with late repeats: the
    state keeps the id of every line seen, best in a RocksDB state store.
    """
    return stream.dropDuplicates(["line_id"])


def unseen(batch: DataFrame, written: DataFrame) -> DataFrame:
    """The lines of a micro-batch that earlier ones haven't written, once each.

    Both have ``order_date``; only the dates that the batch holds are read. Nothing is kept in memory between
    batches, however many lines there have been.
    """
    key = ["order_date", "line_id"]
    once = batch.dropDuplicates(key)
    seen = written.select(key).join(once.select("order_date").distinct(), "order_date", "left_semi")
    return once.join(seen, key, "left_anti")


def run_folders(spark: SparkSession, job: str, out_dir: str | None, checkpoint: str | None):
    """Output and checkpoint folders of a streaming job.

    Passing the same ``out_dir`` and ``checkpoint`` again resumes the job. By
    default the checkpoint lives under ``spark.checkpoint.dir`` when the
    session names one, else beside the output.
    """
    run = uuid.uuid4().hex[:12]
    out = out_dir or f"{output_root(spark)}/stockroom/{job}/run-{run}"
    if checkpoint:
        return out, checkpoint
    base = spark.conf.get("spark.checkpoint.dir", None)
    ck = f"{base.rstrip('/')}/stockroom/{job}/run-{run}" if base else f"{out}/_checkpoint"
    return out, ck


def write_batch(df: DataFrame, path: str, batch_id: int, partition_by: list[str] | None = None) -> None:
    """Write one micro-batch so that a replay of the same batch replaces it.

    A micro-batch is bounded by its trigger, so its rows are simply
    hash-partitioned by the output partition columns: one file per folder.
    """
    parts = (partition_by or []) + ["batch"]
    rows = df.withColumn("batch", F.lit(batch_id).cast("bigint"))
    if partition_by:
        rows = rows.repartition(*partition_by)
    (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*parts).parquet(path))


def run_to_end(query_builder, checkpoint: str):
    """Start a stream over everything available now and wait for it to finish."""
    q = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    return q
