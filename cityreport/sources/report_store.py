"""The report table: append, replace one day, catch up missing days.

The report is stored as Parquet partitioned by ``day``. Each run's rows for a
day are written as one file in one job, so an append becomes visible with a
single file rename at job commit: a run stopped before its commit leaves the
table unchanged. A JDBC target appends in one partition, which the JDBC writer
commits as one transaction.

Replacing a day renames whole folders, so that a stop after any step leaves the
day's full old or full new rows:

1. the new days are written to ``_incoming-<run>``, which readers don't see;
2. a day's old folder moves to ``_replacing``, where `read_report` still finds it;
3. its new folder moves into place;
4. the old one moves to ``_replaced/<run>`` and is kept there.

The next writer completes what a stopped one left between steps 2 and 4, or
undoes it. This needs a file system that renames folders in one step, and one
writer at a time.
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile
import uuid
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cityreport.config import ReportConfig, RunClock
from cityreport.sources.schemas import REPORT, REPORT_COLUMNS


@dataclass(frozen=True)
class JdbcTarget:
    """A report table in a relational database."""

    url: str
    table: str
    properties: dict[str, str] = field(default_factory=dict)


def shared_scratch_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    In local mode, when none is configured, a private temporary folder is
    made and registered; on a cluster the setting is required, because a
    machine-local folder is not visible to every executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir")
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the whole cluster")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="cityreport-checkpoints-"))
    return sc.getCheckpointDir()


def new_table_path(spark: SparkSession, name: str) -> str:
    """A fresh, not yet existing, folder for a table inside the shared scratch folder."""
    return os.path.join(shared_scratch_dir(spark), f"{name}-{uuid.uuid4().hex}")


def computed_once(df: DataFrame) -> DataFrame:
    """The rows saved to the shared scratch folder, so that writing and returning them compute them once."""
    shared_scratch_dir(df.sparkSession)
    return df.checkpoint()


def _report_frame(df: DataFrame) -> DataFrame:
    return df.select(*REPORT_COLUMNS)


class Folders:
    """Folders below a table's folder, in whatever file system it lies."""

    def __init__(self, spark: SparkSession, target: str):
        context = spark.sparkContext
        self._path = context._jvm.org.apache.hadoop.fs.Path
        self.target = target
        self._files = self._path(target).getFileSystem(context._jsc.hadoopConfiguration())

    def _at(self, name: str):
        return self._path(f"{self.target}/{name}")

    def exists(self, name: str) -> bool:
        return self._files.exists(self._at(name))

    def names(self, name: str, start: str) -> list[str]:
        """Names inside a folder that begin with start; none if the folder is absent."""
        if not self.exists(name):
            return []
        found = [status.getPath().getName() for status in self._files.listStatus(self._at(name))]
        return sorted(inner for inner in found if inner.startswith(start))

    def days(self, name: str) -> list[str]:
        return self.names(name, "day=")

    def remove(self, name: str) -> None:
        """Remove a folder; callers name only those that they wrote themselves."""
        self._files.delete(self._at(name), True)

    def move(self, name: str, to: str) -> None:
        if self.exists(to):
            raise FileExistsError(f"{self.target}/{to}")
        self._files.mkdirs(self._at(to).getParent())
        if not self._files.rename(self._at(name), self._at(to)):
            raise OSError(f"could not move {self.target}/{name} to {to}")


def finish_replacements(spark: SparkSession, target: str) -> None:
    """Complete each day's replacement that a stopped run left half done, or undo it if its new rows are missing."""
    folders = Folders(spark, target)
    run = uuid.uuid4().hex
    for day in folders.days("_replacing"):
        folders.move(f"_replacing/{day}", f"_replaced/{run}/{day}" if folders.exists(day) else day)


def append_report(df: DataFrame, target: str | JdbcTarget) -> None:
    """Append report rows, creating the table if absent; all rows or none."""
    rows = _report_frame(df)
    if isinstance(target, JdbcTarget):
        rows.coalesce(1).write.jdbc(target.url, target.table, mode="append", properties=target.properties)
        return
    finish_replacements(df.sparkSession, target)
    rows.repartition("day").write.mode("append").partitionBy("day").parquet(target)


def replace_day(df: DataFrame, target: str) -> None:
    """Replace the rows of the days present in ``df``, one day after another; other days are untouched."""
    finish_replacements(df.sparkSession, target)
    folders = Folders(df.sparkSession, target)
    run = uuid.uuid4().hex
    incoming = f"_incoming-{run}"
    _report_frame(df).repartition("day").write.partitionBy("day").parquet(f"{target}/{incoming}")
    for day in folders.days(incoming):
        replaced = folders.exists(day)
        if replaced:
            folders.move(day, f"_replacing/{day}")
        folders.move(f"{incoming}/{day}", day)
        if replaced:
            folders.move(f"_replacing/{day}", f"_replaced/{run}/{day}")
    folders.remove(incoming)


def read_report(spark: SparkSession, target: str | JdbcTarget) -> DataFrame:
    """The report table's content with the report's column order and types."""
    if isinstance(target, JdbcTarget):
        return _report_frame(spark.read.jdbc(target.url, target.table, properties=target.properties))
    folders = Folders(spark, target)
    rows = _report_frame(spark.read.schema(REPORT).parquet(target))
    for day in folders.days("_replacing"):
        if not folders.exists(day):
            kept = spark.read.schema(REPORT).option("basePath", f"{target}/_replacing").parquet(f"{target}/_replacing/{day}")
            rows = rows.unionByName(_report_frame(kept))
    return rows


def report_exists(spark: SparkSession, target: str) -> bool:
    try:
        spark.read.schema(REPORT).parquet(target).schema
    except AnalysisException:
        return False
    return True


def latest_day(spark: SparkSession, target: str) -> dt.date | None:
    """The latest day in the report table, or None when it is empty or absent."""
    if not report_exists(spark, target):
        return None
    row = read_report(spark, target).agg(F.max("day").alias("last")).first()
    return row["last"] if row else None


def catch_up(
    spark: SparkSession,
    tables,
    target: str,
    clock: RunClock,
    config: ReportConfig = ReportConfig(),
) -> DataFrame:
    """Append the report for every day after the table's latest day up to the run day.

    The rows of all missing days are computed in one job and saved to the
    shared checkpoint folder; the days are then committed one by one in
    ascending order, each as one file. A run stopped part way therefore
    leaves whole days only, all earlier than any missing day, and a restart
    resumes after the latest day present. Returns the rows appended.
    """
    from cityreport.plans.report import report

    finish_replacements(spark, target)
    last = latest_day(spark, target)
    first = config.calendar_start if last is None else max(last + dt.timedelta(days=1), config.calendar_start)
    if first > clock.day:
        return spark.createDataFrame([], REPORT)
    shared_scratch_dir(spark)
    rows = _report_frame(report(spark, tables, clock, config, start=first, end=clock.day)).checkpoint()
    day = first
    while day <= clock.day:
        append_report(rows.where(F.col("day") == F.lit(day)), target)
        day += dt.timedelta(days=1)
    return read_report(spark, target).where(F.col("day") >= F.lit(first))
