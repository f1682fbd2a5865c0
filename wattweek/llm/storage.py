"""Reading corpus tables and staging intermediate ones on shared storage."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


#: Text and other columns that Python takes at once.
BATCH_BYTES = 4 << 20


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One Parquet table of a corpus folder."""
    return spark.read.parquet(f"{root}/{name}.parquet")


def checkpoint_folder(spark: SparkSession) -> str:
    """The session's checkpoint folder, which every executor must see.

    Only a session that runs in one process gets a temporary folder when none is
    set; on a cluster that would be a different disk on each machine.
    """
    context = spark.sparkContext
    if context.getCheckpointDir() is None:
        folder = spark.conf.get("spark.checkpoint.dir", None)
        if not folder:
            if context.master != "local" and not context.master.startswith("local["):
                raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
            folder = tempfile.mkdtemp(prefix="corpus-")
        context.setCheckpointDir(folder)
    return context.getCheckpointDir()


def staged(df: DataFrame) -> DataFrame:
    """``df`` written once to the checkpoint folder and read back.

    Cuts the lineage: what follows survives lost executors without computing
    ``df`` again, and later readers see the same rows in the same files.
    """
    path = f"{checkpoint_folder(df.sparkSession)}/staged-{uuid.uuid4().hex}"
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def numbered(df: DataFrame, name: str = "row_no") -> DataFrame:
    """``df`` staged with a number for each row: ids may be null or repeated."""
    return staged(df.withColumn(name, F.monotonically_increasing_id()))


def unused_name(df: DataFrame, name: str) -> str:
    """``name``, with as many underscores added as it takes to differ from all columns of ``df``."""
    while name.lower() in map(str.lower, df.columns):
        name += "_"
    return name


def bound_batches(spark: SparkSession) -> None:
    """Makes Spark hand texts to Python a few megabytes at a time, whatever their length.

    The default of ten thousand rows or 64 MB would be held several times by each worker,
    and with all their columns by the executor.
    """
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))


def in_training_fold(doc_id: str = "doc_id"):
    """True for the two thirds of the documents that models may learn from."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 != 1
