"""Table reading and saved intermediate rows, shared by the text operators."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def identified(table: DataFrame) -> DataFrame:
    """Each row of a table read from Parquet files as `document`, with the `file` and the `row` there, which no two rows share."""
    return table.select(F.struct("*").alias("document"), F.xxhash64("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row"))


def _shared_folder(session: SparkSession) -> str:
    """The session's checkpoint folder, from `spark.checkpoint.dir`.

    A session without one gets a folder in its warehouse, which every executor of
    a cluster can reach too.
    """
    context = session.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(session.conf.get("spark.checkpoint.dir", None) or session.conf.get("spark.sql.warehouse.dir") + "/checkpoints")
    return context.getCheckpointDir()


def saved(df: DataFrame) -> DataFrame:
    """The rows of df, computed once and kept in the checkpoint folder."""
    _shared_folder(df.sparkSession)
    return df.checkpoint()


def new_folder(session: SparkSession, name: str) -> str:
    """The path of a folder, not made yet, for a table in the checkpoint folder."""
    return f"{_shared_folder(session)}/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """df written as a Parquet table of its own in the checkpoint folder, and read again."""
    folder = new_folder(df.sparkSession, name)
    df.write.parquet(folder)
    return df.sparkSession.read.parquet(folder)


class Tables:
    """Tables that one run writes into the checkpoint folder, each read again, and removed once it isn't needed."""

    def __init__(self, session: SparkSession):
        self.session = session
        self.folders: list[str] = []

    def add(self, df: DataFrame, name: str) -> DataFrame:
        folder = new_folder(self.session, name)
        df.write.parquet(folder)
        self.folders.append(folder)
        return self.session.read.parquet(folder)

    def keep_last(self) -> None:
        """Remove all tables that this object wrote but the last one."""
        context = self.session.sparkContext
        while len(self.folders) > 1:
            path = context._jvm.org.apache.hadoop.fs.Path(self.folders.pop(0))
            path.getFileSystem(context._jsc.hadoopConfiguration()).delete(path, True)
