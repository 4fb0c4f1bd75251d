"""Catalog tables that are replaced while they are also read.

Refreshing a materialized view or merging a stage table into a serving table
reads the table it replaces.  Overwriting in place would delete the input
before it is read, so a :class:`ManagedTable` writes each new version to a
fresh folder under its base path and only then re-points the catalog table at
it.  A crash before the switch leaves the previous version in service.
Earlier versions stay on disk for a retention job to remove.

For relational targets, :func:`jdbc_append` and :func:`jdbc_truncate_reload`
write through Spark's JDBC writer in batches.
"""

from __future__ import annotations

import re
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tablesmith.sinks.tables import (
    balanced,
    ensure_database,
    quote_identifier,
    register_partitions,
    register_table,
    sql_string,
)


@dataclass(frozen=True)
class ManagedTable:
    """A catalog table whose versions live under ``base_path``."""

    database: str
    table: str
    base_path: str

    @property
    def name(self) -> str:
        return f"{quote_identifier(self.database)}.{quote_identifier(self.table)}"

    def exists(self, spark: SparkSession) -> bool:
        return spark.catalog.tableExists(f"{self.database}.{self.table}")

    def partition_column(self, spark: SparkSession) -> str | None:
        cols = [c.name for c in spark.catalog.listColumns(f"{self.database}.{self.table}") if c.isPartition]
        return cols[0] if cols else None

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.table(self.name)

    def _new_location(self) -> str:
        return f"{self.base_path.rstrip('/')}/{self.table}/v-{uuid.uuid4().hex[:16]}"

    def create(self, spark: SparkSession, schema: StructType, partition_col: str | None = None) -> None:
        """Create the table empty, with ``partition_col`` last."""
        ensure_database(spark, self.database, f"{self.base_path.rstrip('/')}/{self.database}.db")
        location = self._new_location()
        empty = spark.createDataFrame([], schema)
        _write(empty, location, partition_col)
        register_table(spark, self.database, self.table, location, schema, partition_col)

    def replace(self, spark: SparkSession, content: DataFrame) -> None:
        """Make ``content`` (in the table's column order) the table's rows."""
        schema = self.read(spark).schema
        part = self.partition_column(spark)
        aligned = content.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
        location = self._new_location()
        _write(aligned, location, part)
        register_table(spark, self.database, self.table, location, schema, part)
        if part:
            register_partitions(spark, self.name)


    def append(self, spark: SparkSession, content: DataFrame) -> None:
        """Add ``content`` (in the table's column order) to the table's partitions; no file is rewritten."""
        schema = self.read(spark).schema
        aligned = content.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
        aligned.write.insertInto(self.name)
        spark.catalog.refreshTable(self.name)

    def replace_partitions(self, spark: SparkSession, content: DataFrame, values: list) -> None:
        """Make ``content`` the rows of the partitions ``values``; others stay.

        Only the affected partitions are written (to a fresh folder) and
        re-pointed in the catalog; a value without rows in ``content`` loses
        its partition.  The work is proportional to the changed partitions,
        not to the table.
        """
        part = self.partition_column(spark)
        if part is None:
            raise ValueError(f"{self.name} is not partitioned")
        schema = self.read(spark).schema
        aligned = content.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
        location = self._new_location()
        _write(aligned, location, part)
        written = _partition_folders(spark, location, part)
        ptype = schema[part].dataType.simpleString()
        for value in values:
            key = None if value is None else str(value)
            spec = f"PARTITION ({quote_identifier(part)} = {_partition_literal(value, ptype)})"
            if key in written:
                path = sql_string(f"{location}/{written[key]}")
                spark.sql(f"ALTER TABLE {self.name} ADD IF NOT EXISTS {spec} LOCATION {path}")
                spark.sql(f"ALTER TABLE {self.name} {spec} SET LOCATION {path}")
            else:
                spark.sql(f"ALTER TABLE {self.name} DROP IF EXISTS {spec}")
        spark.catalog.refreshTable(self.name)


def _partition_literal(value, type_name: str) -> str:
    if value is None:
        return "NULL"
    if type_name in ("int", "bigint", "smallint", "tinyint"):
        return str(int(value))
    return sql_string(str(value))


def _partition_folders(spark: SparkSession, location: str, column: str) -> dict:
    """Partition value (unescaped text) -> folder name under ``location``."""
    import urllib.parse

    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(location)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    out = {}
    if fs.exists(hpath):
        for st in fs.listStatus(hpath):
            name = st.getPath().getName()
            if st.isDirectory() and name.startswith(column + "="):
                out[urllib.parse.unquote(name[len(column) + 1:])] = name
    return out


def _write(df: DataFrame, location: str, partition_col: str | None) -> None:
    writer = balanced(df, partition_col).write.mode("errorifexists")
    if partition_col:
        writer = writer.partitionBy(partition_col)
    writer.orc(location)


def by_position(content: DataFrame, schema: StructType) -> DataFrame:
    """Columns of ``content`` bound by position to ``schema`` (as an insert does)."""
    if len(content.columns) != len(schema.fields):
        raise ValueError(f"{len(content.columns)} columns cannot fill a table of {len(schema.fields)}")
    return content.select(
        *[F.col(c).cast(f.dataType).alias(f.name) for c, f in zip(content.columns, schema.fields)]
    )


def jdbc_append(df: DataFrame, url: str, table: str, properties: dict | None = None, batch_size: int = 10_000,
                connections: int | None = None) -> None:
    """Insert rows into an existing relational table in batches.

    ``connections`` caps the number of parallel writers (partitions).
    """
    out = df.coalesce(connections) if connections else df
    props = dict(properties or {})
    props["batchsize"] = str(batch_size)
    out.write.mode("append").jdbc(url, table, properties=props)


def jdbc_truncate_reload(df: DataFrame, url: str, table: str, properties: dict | None = None,
                         batch_size: int = 10_000) -> None:
    """Empty a relational table, keeping its definition, and insert ``df``."""
    props = dict(properties or {})
    props["batchsize"] = str(batch_size)
    df.write.mode("overwrite").option("truncate", "true").jdbc(url, table, properties=props)


_PLAIN_NAME = re.compile(r"\A[A-Za-z_][A-Za-z0-9_]*(\.[A-Za-z_][A-Za-z0-9_]*)?\Z")


def jdbc_delete_where(spark: SparkSession, url: str, table: str, equal: dict, properties: dict | None = None) -> int:
    """Run one ``DELETE FROM table WHERE c1 = ? AND ...`` through JDBC.

    Values are bound as statement parameters, never spliced into the text;
    table and column names must be plain identifiers.  Returns the number of
    deleted rows; a failure raises, so a caller stops before inserting.
    """
    names = [table, *equal]
    if not all(_PLAIN_NAME.match(n) for n in names):
        raise ValueError(f"not plain identifiers: {names}")
    jvm = spark.sparkContext._jvm
    props = jvm.java.util.Properties()
    for k, v in (properties or {}).items():
        props.setProperty(str(k), str(v))
    conn = jvm.java.sql.DriverManager.getConnection(url, props)
    try:
        where = " AND ".join(f"{c} = ?" for c in equal)
        stmt = conn.prepareStatement(f"DELETE FROM {table} WHERE {where}")
        for i, value in enumerate(equal.values(), start=1):
            stmt.setObject(i, value)
        return int(stmt.executeUpdate())
    finally:
        conn.close()
