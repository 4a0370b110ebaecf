"""Loading the eight operational tables with declared names and types.

A source is either a folder of Parquet extracts (``<folder>/<table>.parquet``,
a file or a folder of part files), a catalog database (``catalog:<db>``), or a
:class:`JdbcSource`. Every table is projected onto its declared schema: a
missing column, or one whose type cannot be widened losslessly to the
declared type, fails the load before any job runs.
"""

from __future__ import annotations

import os
from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cityreport.sources.schemas import HISTORY_SCHEMAS, TABLE_SCHEMAS

_INTEGRAL_RANK = {T.ByteType: 1, T.ShortType: 2, T.IntegerType: 3, T.LongType: 4}

ALL_SCHEMAS = TABLE_SCHEMAS | HISTORY_SCHEMAS

# Tables that don't grow with the number of rides.
SMALL_TABLES = ("cities", "plans")


class SchemaMismatch(ValueError):
    """A table lacks a declared column or holds it in an incompatible type."""


@dataclass(frozen=True)
class JdbcSource:
    """Operational tables inside a relational database reached over JDBC.

    table_names maps our table names to the database's (for example
    ``{"rides": "ride_log"}``) and column_names maps, per table, the
    database's column names to ours. partitioning gives, per table, the
    numeric column, bounds and partition count of a parallel read. Only cities
    and plans, which stay small, may go without: they are read in one partition.
    """

    url: str
    properties: dict[str, str] = field(default_factory=dict)
    table_names: dict[str, str] = field(default_factory=dict)
    column_names: dict[str, dict[str, str]] = field(default_factory=dict)
    partitioning: dict[str, tuple[str, int, int, int]] = field(default_factory=dict)


def _widens(found: T.DataType, declared: T.DataType) -> bool:
    """True when every value of ``found`` fits ``declared`` exactly."""
    if found == declared:
        return True
    if type(found) in _INTEGRAL_RANK and type(declared) in _INTEGRAL_RANK:
        return _INTEGRAL_RANK[type(found)] <= _INTEGRAL_RANK[type(declared)]
    if isinstance(declared, T.DecimalType):
        if isinstance(found, T.DecimalType):
            return (
                found.scale <= declared.scale
                and found.precision - found.scale <= declared.precision - declared.scale
            )
        if type(found) in _INTEGRAL_RANK:
            digits = {1: 3, 2: 5, 3: 10, 4: 19}[_INTEGRAL_RANK[type(found)]]
            return digits <= declared.precision - declared.scale
    if isinstance(declared, T.DoubleType):
        return isinstance(found, (T.FloatType, T.IntegerType, T.ShortType, T.ByteType))
    if isinstance(declared, T.TimestampNTZType):
        # Database date-times arrive as session-zone timestamps; casting back
        # in the same session zone restores the stored wall-clock time.
        return isinstance(found, (T.TimestampType, T.DateType))
    return False


def conform(df: DataFrame, schema: T.StructType, table: str) -> DataFrame:
    """Project ``df`` onto ``schema``: declared columns, in order, in declared types."""
    fields = df.schema.fields
    if [(f.name, f.dataType) for f in fields] == [(f.name, f.dataType) for f in schema.fields]:
        return df
    found = {f.name: f.dataType for f in fields}
    missing = [f.name for f in schema.fields if f.name not in found]
    if missing:
        raise SchemaMismatch(f"table {table!r} lacks column(s) {missing}")
    bad = [
        f"{f.name}: {found[f.name].simpleString()} cannot be read as {f.dataType.simpleString()}"
        for f in schema.fields
        if not _widens(found[f.name], f.dataType)
    ]
    if bad:
        raise SchemaMismatch(f"table {table!r} has incompatible column(s): " + "; ".join(bad))
    return df.select(
        [
            F.col(f.name) if found[f.name] == f.dataType else F.col(f.name).cast(f.dataType).alias(f.name)
            for f in schema.fields
        ]
    )


def _parquet_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_raw(spark: SparkSession, source: str | JdbcSource, name: str) -> DataFrame:
    """Read one table as stored, before conforming it."""
    if isinstance(source, JdbcSource):
        db_table = source.table_names.get(name, name)
        part = source.partitioning.get(name)
        if part:
            column, lower, upper, num = part
            df = spark.read.jdbc(
                source.url,
                db_table,
                column=column,
                lowerBound=lower,
                upperBound=upper,
                numPartitions=num,
                properties=source.properties,
            )
        elif name not in SMALL_TABLES:
            raise ValueError(f"table {name!r} grows with the business: give its JDBC source a partitioning entry")
        else:
            df = spark.read.jdbc(source.url, db_table, properties=source.properties)
        for theirs, ours in source.column_names.get(name, {}).items():
            df = df.withColumnRenamed(theirs, ours)
        return df
    if source.startswith("catalog:"):
        return spark.table(f"{source[len('catalog:'):]}.{name}")
    return spark.read.parquet(_parquet_path(source, name))


def load_table(spark: SparkSession, source: str | JdbcSource, name: str) -> DataFrame:
    """Read one operational table and conform it to its declared schema."""
    if name not in ALL_SCHEMAS:
        raise KeyError(f"unknown table {name!r}; expected one of {sorted(ALL_SCHEMAS)}")
    return conform(read_raw(spark, source, name), ALL_SCHEMAS[name], name)


class Tables:
    """The eight operational tables of one source, and its two history tables, each loaded on first use."""

    def __init__(self, spark: SparkSession, source: str | JdbcSource):
        self.spark = spark
        self.source = source

    def __getitem__(self, name: str) -> DataFrame:
        return getattr(self, name)

    @cached_property
    def rides(self) -> DataFrame:
        return load_table(self.spark, self.source, "rides")

    @cached_property
    def bikes(self) -> DataFrame:
        return load_table(self.spark, self.source, "bikes")

    @cached_property
    def trades(self) -> DataFrame:
        return load_table(self.spark, self.source, "trades")

    @cached_property
    def plan_purchases(self) -> DataFrame:
        return load_table(self.spark, self.source, "plan_purchases")

    @cached_property
    def plans(self) -> DataFrame:
        return load_table(self.spark, self.source, "plans")

    @cached_property
    def riders(self) -> DataFrame:
        return load_table(self.spark, self.source, "riders")

    @cached_property
    def ride_payments(self) -> DataFrame:
        return load_table(self.spark, self.source, "ride_payments")

    @cached_property
    def cities(self) -> DataFrame:
        return load_table(self.spark, self.source, "cities")

    @cached_property
    def bike_days(self) -> DataFrame:
        return load_table(self.spark, self.source, "bike_days")

    @cached_property
    def city_reports(self) -> DataFrame:
        return load_table(self.spark, self.source, "city_reports")

    @classmethod
    def from_frames(cls, spark: SparkSession, **frames: DataFrame) -> Tables:
        """Tables from DataFrames already in hand, each conformed to its schema."""
        tables = cls(spark, "frames:")
        for name, df in frames.items():
            if name not in ALL_SCHEMAS:
                raise KeyError(f"unknown table {name!r}")
            tables.__dict__[name] = conform(df, ALL_SCHEMAS[name], name)
        return tables


def table_row_counts(tables: Tables) -> DataFrame:
    """One row per table with its stored row count, exact repeats included.

    Each table is conformed first, so a missing or mistyped column fails here.
    The counts are computed in one job: each table contributes a single
    partial count, and the union is tiny.
    """
    parts = [
        tables[name].agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count"
        )
        for name in TABLE_SCHEMAS
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def read_query(
    spark: SparkSession,
    url: str,
    sql: str,
    properties: dict[str, str] | None = None,
    partition: tuple[str, int, int, int] | None = None,
) -> DataFrame:
    """The result of a SQL statement run inside a relational database, read over JDBC.

    Without ``partition`` the statement runs once and its rows arrive in one
    partition. With ``(column, lower, upper, count)`` the statement is
    wrapped as a derived table and read in ``count`` parallel slices of the
    numeric ``column``; the database then runs one range-filtered statement
    per slice, which only gives a consistent result when the data does not
    change during the read (a replica or an extract).
    """
    props = dict(properties or {})
    if partition is None:
        return spark.read.format("jdbc").options(url=url, query=sql, **props).load()
    column, lower, upper, count = partition
    return spark.read.jdbc(
        url,
        f"({sql}) AS q",
        column=column,
        lowerBound=lower,
        upperBound=upper,
        numPartitions=count,
        properties=props,
    )
