"""ORC table writes and catalog registration.

Cooked tables are plain ORC folders, optionally partitioned by one column, and
are registered in the session catalog as external tables over that folder
(``USING ORC ... LOCATION``), which needs no Hive support.
"""

from __future__ import annotations

import urllib.parse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def quote_identifier(name: str) -> str:
    """A backtick-quoted SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def sql_string(value: str) -> str:
    """A single-quoted SQL string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def balanced(df: DataFrame, partition_col: str | None) -> DataFrame:
    """Hint a rebalance so adaptive execution writes evenly sized files.

    Rebalancing by the partition column keeps each output folder's files
    together without one task per folder; adaptive execution splits skewed
    folders and coalesces small ones.
    """
    return df.hint("rebalance", partition_col) if partition_col else df.hint("rebalance")


def write_orc(df: DataFrame, path: str, partition_col: str | None = None) -> None:
    """Replace the whole table at ``path``; partitions the data lacks disappear."""
    writer = balanced(df, partition_col).write.mode("overwrite").option("partitionOverwriteMode", "static")
    if partition_col:
        writer = writer.partitionBy(partition_col)
    writer.orc(path)


def write_partitions(df: DataFrame, path: str, partition_col: str) -> None:
    """Replace only the partitions present in ``df``; other folders stay."""
    (
        balanced(df, partition_col)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(partition_col)
        .orc(path)
    )


def write_snapshot(df: DataFrame, path: str, partition: str) -> None:
    """Replace one ``column=value`` folder of a partitioned table with ``df``.

    ``df`` holds the data columns (the partition column, if present, is
    dropped).  The folder is written directly, so an empty ``df`` leaves that
    snapshot empty and every other folder untouched.
    """
    name, _, _value = partition.partition("=")
    data = df.drop(name) if name in df.columns else df
    data.hint("rebalance").write.mode("overwrite").orc(f"{path.rstrip('/')}/{partition}")


def read_orc(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """Read an ORC table; with ``schema`` partition values keep its types (text)."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.orc(path)


def ensure_database(spark: SparkSession, database: str, location: str) -> None:
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {quote_identifier(database)} LOCATION {sql_string(location)}"
    )


def register_table(
    spark: SparkSession,
    database: str,
    table: str,
    path: str,
    schema: StructType,
    partition_col: str | None = None,
) -> str:
    """Drop and recreate an external ORC table over ``path``.

    Columns follow ``schema`` with the partition column moved last.  Returns
    the qualified table name.
    """
    name = f"{quote_identifier(database)}.{quote_identifier(table)}"
    fields = [f for f in schema.fields if f.name != partition_col]
    if partition_col:
        fields += [f for f in schema.fields if f.name == partition_col]
    cols = ", ".join(f"{quote_identifier(f.name)} {f.dataType.simpleString()}" for f in fields)
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    ddl = f"CREATE TABLE {name} ({cols}) USING ORC"
    if partition_col:
        ddl += f" PARTITIONED BY ({quote_identifier(partition_col)})"
    ddl += f" LOCATION {sql_string(path)}"
    spark.sql(ddl)
    return name


def register_partitions(spark: SparkSession, qualified_name: str) -> DataFrame:
    """Make every partition folder visible in the catalog; return the list."""
    spark.catalog.recoverPartitions(qualified_name)
    return spark.sql(f"SHOW PARTITIONS {qualified_name}")


def describe_columns(spark: SparkSession, qualified_name: str) -> DataFrame:
    """A registered table's columns: position, name, type, is_partition."""
    table = spark.table(qualified_name)
    parts = {c.name for c in spark.catalog.listColumns(qualified_name.replace("`", "")) if c.isPartition}
    rows = [
        (i + 1, f.name, f.dataType.simpleString(), f.name in parts)
        for i, f in enumerate(table.schema.fields)
    ]
    return spark.createDataFrame(rows, "position int, col_name string, data_type string, is_partition boolean")


def list_partition_values(spark: SparkSession, path: str, column: str) -> list[str]:
    """Values of the ``column=value`` folders directly under ``path``.

    A file-system listing on the driver: only folder names are read.
    """
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return []
    prefix = column + "="
    values = []
    for status in fs.listStatus(hpath):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(prefix):
            values.append(urllib.parse.unquote(name[len(prefix):]))
    return sorted(values)

