"""Named views, typed staging tables and stored tables in the session catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from rollwise.session import new_run_dir


def _free_name(spark: SparkSession, name: str, wanted: str) -> None:
    """Drop a catalog entry in the way of a new one of type ``wanted``; no files are removed.

    A table whose files the catalog owns would lose them, so that is an error.
    """
    spark.catalog.dropTempView(name)  # a session view of that name would hide the new entry
    found = spark.catalog.getTable(name).tableType if spark.catalog.tableExists(name) else wanted
    if found == wanted:
        return
    if found == "MANAGED":
        raise ValueError(f"{name} is a table with files of its own")
    spark.sql(f"DROP {'VIEW' if found == 'VIEW' else 'TABLE'} {name}")


def define_view(spark: SparkSession, name: str, query: str) -> DataFrame:
    """Register a query's text under ``name`` in the catalog and read it back through that name.

    Every read runs the text anew, in any session of the catalog. Where the query names files by
    path, as in ``parquet.`folder` ``, it sees those that are there at that time.
    """
    _free_name(spark, name, "VIEW")
    spark.sql(f"CREATE OR REPLACE VIEW {name} AS {query}")
    return spark.table(name)


def drop_table_if_exists(spark: SparkSession, name: str) -> None:
    """Drop a staging table (or temp view) so that a staging run is repeatable."""
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.catalog.dropTempView(name)


def create_typed_table(spark: SparkSession, name: str, schema: T.StructType, path: str | None = None) -> None:
    """Create an empty table with exactly the declared column types.

    The table's files go to ``path``, by default a fresh folder under the warehouse, so
    creating it never collides with files an earlier run left behind.
    """
    cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    location = path or new_run_dir(spark, name)
    spark.sql(f"CREATE TABLE {name} ({cols}) USING parquet LOCATION '{location}'")


def insert_by_position(df: DataFrame, name: str) -> None:
    """Append ``df`` to table ``name`` matching columns by position and casting to its types."""
    target = df.sparkSession.table(name).schema
    if len(df.columns) != len(target.fields):
        raise ValueError(f"{name} has {len(target.fields)} columns, the rows have {len(df.columns)}")
    typed = df.select([df[c].cast(f.dataType).alias(f.name) for c, f in zip(df.columns, target.fields)])
    typed.write.insertInto(name)


def stage(df: DataFrame, name: str, schema: T.StructType, path: str | None = None) -> DataFrame:
    """Drop, create and fill a typed staging table, then return its stored rows."""
    spark = df.sparkSession
    drop_table_if_exists(spark, name)
    create_typed_table(spark, name, schema, path)
    insert_by_position(df, name)
    return spark.table(name)


def save_table(df: DataFrame, name: str, partition_by: list[str] | None = None,
               path: str | None = None) -> DataFrame:
    """Write ``df`` as the stored Parquet table ``name``, replacing any earlier version.

    The rows are written to ``path`` (by default a fresh folder under the warehouse)
    and the catalog entry is replaced; files of an earlier version stay where they were,
    so a rerun never collides with them. Tables that must switch versions atomically
    use ``rollwise.streaming.MaintainedTable``.
    """
    location = path or new_run_dir(df.sparkSession, name)
    _free_name(df.sparkSession, name, "EXTERNAL")
    writer = df.write.mode("overwrite").format("parquet").option("path", location)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.saveAsTable(name)
    return df.sparkSession.table(name)
