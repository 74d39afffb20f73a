"""Helpers around the active SparkSession: table loading and durable scratch folders."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one Parquet table ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def read_if_written(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """The Parquet table at ``path``, empty if nothing was written there yet."""
    spark.createDataFrame([], schema).write.mode("ignore").parquet(path)
    return spark.read.schema(schema).parquet(path)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder).  Only
    a single-machine ``local`` session without one gets a fresh folder of its
    own, since there every folder is shared; on a cluster the setting is required.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; streaming and lineage-cutting jobs need a shared folder"
            )
        import tempfile

        root = tempfile.mkdtemp(prefix="quorate-checkpoints-")
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_path(spark: SparkSession, label: str) -> str:
    """A fresh folder under the checkpoint root for one run of one job."""
    return f"{checkpoint_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def written(df: DataFrame, label: str) -> DataFrame:
    """``df`` as a table in a scratch folder: compressed, and read by column, unlike a checkpoint."""
    path = scratch_path(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def written_once(df: DataFrame, label: str) -> DataFrame:
    """:func:`written` where a folder for it is set, else :func:`cut_lineage`."""
    return written(df, label) if has_checkpoint_dir(df.sparkSession) else cut_lineage(df)


@contextmanager
def arrow_batches(spark: SparkSession, rows: int) -> Iterator[None]:
    """Within, jobs hand at most ``rows`` rows at once to Python, so long texts take less memory on both sides."""
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(setting)
    spark.conf.set(setting, str(rows))
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))


def has_checkpoint_dir(spark: SparkSession) -> bool:
    try:
        checkpoint_root(spark)
    except RuntimeError:
        return False
    return True


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialize ``df`` once so several consumers (and retries) do not recompute it.

    With a checkpoint folder configured the rows are written there by a reliable
    checkpoint, which also survives the loss of executors.  Without one the frame
    is persisted in memory and on disk, and lost blocks are recomputed from lineage.
    """
    spark = df.sparkSession
    if has_checkpoint_dir(spark):
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(spark.conf.get("spark.checkpoint.dir"))
        return df.checkpoint(eager=True)
    from pyspark import StorageLevel

    kept = df.persist(StorageLevel.MEMORY_AND_DISK)
    kept.count()
    return kept
