"""Helpers that read, but never change, the caller's session settings."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Largest small side, in rows, that a job hints for broadcast.  City lists and
# per-group statistics stay far below it; anything larger is joined by shuffle.
BROADCAST_ROW_LIMIT = 100_000


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs that write intermediate tables, stream checkpoints or models put them
    under this folder, which every executor can reach.  It is an error to run
    such a job without the setting.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    return path.rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder path under the shared folder, unique to this run."""
    return f"{shared_dir(spark)}/proplens/{name}-{uuid.uuid4().hex[:12]}"


def small_table(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT, count_first: bool = False) -> DataFrame | None:
    """``df`` held as a local table if it has at most ``max_rows`` rows
    (statistics, never fact rows); otherwise None.

    At most ``max_rows + 1`` rows are fetched, in one job.  With
    ``count_first`` (for tables that are often large) the rows are counted
    first, stopping past the limit, so a large table is never pulled in.
    """
    if count_first:
        if df.limit(max_rows + 1).count() > max_rows:
            return None
        return df.sparkSession.createDataFrame(df.collect(), df.schema)
    rows = df.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        return None
    return df.sparkSession.createDataFrame(rows, df.schema)


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Broadcast ``df`` only after proving it has at most ``max_rows`` rows.

    At most ``max_rows + 1`` rows are fetched, so the small side is computed
    once and its size is known before the join is planned; the join is then
    a static broadcast hash join and the large side is never shuffled for
    it.  Beyond the limit ``df`` is returned unchanged and the join stays a
    shuffle join, whose skewed partitions adaptive execution splits.  Small
    sides here are statistics (city pairs, per-group figures), never rows of
    the fact table.
    """
    local = small_table(df, max_rows)
    return df if local is None else F.broadcast(local)


def cut_lineage(df: DataFrame, name: str = "stage") -> DataFrame:
    """Write ``df`` as a Parquet table in the shared folder and read it back.

    Used before multi-pass work (model searches, rank tables) so that later
    passes, and any task retried after a lost executor, read the table
    instead of recomputing the plan.  The input is computed once, and the
    table read back carries file statistics the planner can size.  The table
    is removed when the application ends.
    """
    spark = df.sparkSession
    path = new_run_dir(spark, name)
    df.write.parquet(path)
    delete_at_end(spark, path)
    return spark.read.parquet(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf).exists(p)


__all__ = [
    "BROADCAST_ROW_LIMIT",
    "bounded_broadcast",
    "cut_lineage",
    "new_run_dir",
    "path_exists",
    "shared_dir",
]


def fingerprint(spark: SparkSession, paths: list[str]) -> str:
    """A short hash of the files under ``paths`` (names, sizes, times).

    Used to key stored models: a model is reused only while its inputs are
    unchanged.
    """
    import hashlib

    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    h = hashlib.sha256()
    for path in sorted(paths):
        p = jvm.org.apache.hadoop.fs.Path(path)
        fs = p.getFileSystem(conf)
        it = fs.listFiles(p, True)
        while it.hasNext():
            st = it.next()
            h.update(f"{st.getPath().toString()}|{st.getLen()}|{st.getModificationTime()}\n".encode())
    return h.hexdigest()[:20]


def rename(spark: SparkSession, src: str, dst: str) -> bool:
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    s = jvm.org.apache.hadoop.fs.Path(src)
    d = jvm.org.apache.hadoop.fs.Path(dst)
    fs = s.getFileSystem(conf)
    parent = d.getParent()
    if parent is not None and not fs.exists(parent):
        fs.mkdirs(parent)
    return bool(fs.rename(s, d))


def delete_at_end(spark: SparkSession, path: str) -> None:
    """Have a folder that this library wrote in the same run removed when the application ends."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).deleteOnExit(p)


def delete_path(spark: SparkSession, path: str) -> None:
    """Remove a folder this library wrote in the same run."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    p.getFileSystem(conf).delete(p, True)
