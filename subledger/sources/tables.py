"""Reading and writing the tables the jobs consume.

Tables are Parquet files or folders named ``<name>.parquet`` under a data
folder.  Reads go through declared schemas where the caller needs exact
types; Parquet then prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from subledger.sources.schemas import BASE_SCHEMAS, landing_schema, log_schema


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan one Parquet table by name."""
    return spark.read.parquet(table_path(data_dir, name))


def _conform(df: DataFrame, schema) -> DataFrame:
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_log(spark: SparkSession, data_dir: str, log: str) -> DataFrame:
    """Scan one stored event log (billing, payment or product) in its declared types."""
    return _conform(read_table(spark, data_dir, f"{log}_events"), log_schema(log))


def read_landing(spark: SparkSession, data_dir: str, log: str) -> DataFrame:
    """Scan one landing table with the declared loose schema."""
    return _conform(read_table(spark, data_dir, f"{log}_landing"), landing_schema(log))


def read_base(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan one base table (customers, users, subscriptions, invoices) in its declared types."""
    return _conform(read_table(spark, data_dir, name), BASE_SCHEMAS[name])


def read_base_csv(spark: SparkSession, path: str, name: str, multi_line: bool = False) -> DataFrame:
    """Read a headed CSV base table; empty cells are missing values.

    Quotes inside a cell are doubled.  Cells that hold line breaks need ``multi_line``, which
    reads each file in one piece.
    """
    return (spark.read.schema(BASE_SCHEMAS[name])
            .option("header", True).option("mode", "PERMISSIVE")
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
            .option("nullValue", "").option("emptyValue", None)
            .option("escape", '"').option("multiLine", multi_line)
            .csv(path))


def write_base_csv(df: DataFrame, path: str) -> None:
    """Overwrite a headed CSV base table (one folder of part files)."""
    (df.write.mode("overwrite").option("header", True).option("escape", '"')
     .option("nullValue", "").option("emptyValue", "")
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
     .option("dateFormat", "yyyy-MM-dd").csv(path))


def read_log_jdbc(spark: SparkSession, url: str, table: str, log: str, properties: dict[str, str],
                  partition_column: str | None = None, lower: int | None = None, upper: int | None = None,
                  num_partitions: int = 64) -> DataFrame:
    """Scan one event log kept in a relational warehouse, in the log's declared types.

    With a numeric ``partition_column`` and its bounds, the scan is split into
    ``num_partitions`` parallel range queries instead of one connection.
    """
    reader = spark.read.options(**properties)
    if partition_column:
        df = reader.jdbc(url, table, column=partition_column, lowerBound=lower, upperBound=upper,
                         numPartitions=num_partitions)
    else:
        df = reader.jdbc(url, table)
    return _conform(df, log_schema(log))
