"""Stream sources and sinks for the listing feed."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from proplens.schema import LISTING_SCHEMA
from proplens.session import path_exists

FILES_PER_BATCH = 1000


def read_listing_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The listing feed as a stream, with its declared schema.

    ``path`` is a folder of Parquet files, or one Parquet file (then its
    folder is watched for that file name only).  Files are taken oldest
    first, at most ``max_files_per_trigger`` (default ``FILES_PER_BATCH``) in
    a batch, so a long backlog is worked off in steps of bounded size.
    """
    reader = spark.readStream.schema(LISTING_SCHEMA).option("latestFirst", "false")
    reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger or FILES_PER_BATCH))
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(conf)
    if fs.exists(p) and fs.getFileStatus(p).isFile():
        return reader.option("pathGlobFilter", os.path.basename(path.rstrip("/"))).parquet(os.path.dirname(path.rstrip("/")))
    return reader.parquet(path)


def run_to_end(query: StreamingQuery) -> StreamingQuery:
    """Wait for an available-now query and surface its failure, if any."""
    query.awaitTermination()
    exc = query.exception()
    if exc is not None:
        raise exc
    return query


def append_parquet(df: DataFrame, out_path: str, checkpoint: str) -> StreamingQuery:
    """Append a stream to a Parquet table through the file sink, whose commit
    log makes each batch appear exactly once across restarts."""
    return (
        df.writeStream.format("parquet")
        .option("path", out_path)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )


def complete_snapshots(agg: DataFrame, out_path: str, checkpoint: str, shape=None) -> StreamingQuery:
    """Run a streaming aggregate in complete mode and write each batch's full
    result to ``out_path/epoch=<batch>``; a re-run batch overwrites its own
    folder, so a restart never leaves a partial snapshot as the latest."""

    def write(batch: DataFrame, batch_id: int) -> None:
        out = shape(batch) if shape is not None else batch
        out.write.mode("overwrite").parquet(f"{out_path}/epoch={batch_id:012d}")

    return (
        agg.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(write)
        .trigger(availableNow=True)
        .start()
    )


def latest_snapshot(spark: SparkSession, out_path: str, schema: str) -> DataFrame:
    """The newest complete result written by :func:`complete_snapshots`."""
    if not path_exists(spark, out_path):
        return spark.createDataFrame([], schema)
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(out_path)
    fs = p.getFileSystem(conf)
    epochs = sorted(
        st.getPath().getName() for st in fs.listStatus(p) if st.isDirectory() and st.getPath().getName().startswith("epoch=")
    )
    epochs = [e for e in epochs if path_exists(spark, f"{out_path}/{e}/_SUCCESS")]
    if not epochs:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{out_path}/{epochs[-1]}")
