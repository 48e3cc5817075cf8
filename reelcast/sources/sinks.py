"""Writers: partitioned overwrites, completion markers and idempotent daily appends."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MARKER = "_SUCCESS"


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p))


def partition_path(output: str, column: str, value) -> str:
    return f"{output.rstrip('/')}/{column}={value}"


def partition_complete(spark: SparkSession, output: str, column: str, value) -> bool:
    """A partition counts as complete once its folder holds the committer's success marker."""
    return path_exists(spark, f"{partition_path(output, column, value)}/{MARKER}")


def write_partition(df: DataFrame, output: str, column: str, value, fmt: str = "parquet",
                    compression: str | None = None) -> str:
    """Overwrite one partition folder ``column=value`` atomically through the output committer.

    The committer writes the success marker only after every task has committed, so a job lost
    halfway leaves the partition incomplete and a rerun rewrites it.
    """
    path = partition_path(output, column, value)
    writer = df.drop(column) if column in df.columns else df
    w = writer.write.mode("overwrite").format(fmt)
    if compression:
        w = w.option("compression", compression)
    w.save(path)
    return path


def write_day_once(spark: SparkSession, df_for_day, output: str, day: str, column: str = "cd") -> bool:
    """Write a day's partition unless it is already complete; return whether it was written."""
    if partition_complete(spark, output, column, day):
        return False
    write_partition(df_for_day(), output, column, day)
    return True


def write_table(df: DataFrame, path: str, fmt: str = "parquet", partition_by: list[str] | None = None,
                compression: str | None = None, mode: str = "overwrite") -> None:
    """Write a table; with ``partition_by`` and dynamic overwrite only the touched partitions change."""
    w = df.write.mode(mode).format(fmt)
    if fmt == "csv":
        w = w.option("header", True)
    if compression:
        w = w.option("compression", compression)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.save(path)


def incremental_append(spark: SparkSession, new_rows: DataFrame, target: str, key_col: str,
                       fmt: str = "parquet") -> DataFrame:
    """Append only rows whose ``key_col`` value is not yet in the target; reruns change nothing.

    Returns the rows that were appended.
    """
    if path_exists(spark, target):
        existing = spark.read.format(fmt).load(target).select(key_col).distinct()
        fresh = new_rows.join(existing, key_col, "left_anti")
    else:
        fresh = new_rows
    fresh.write.mode("append").format(fmt).save(target)
    return fresh


def read_partitions(spark: SparkSession, output: str, fmt: str = "parquet") -> DataFrame:
    return spark.read.format(fmt).option("basePath", output).load(output)


def day_range(first: str, last: str) -> list[str]:
    """Calendar dates from first to last inclusive, as yyyy-MM-dd text."""
    import datetime as dt
    a, b = dt.date.fromisoformat(first), dt.date.fromisoformat(last)
    return [(a + dt.timedelta(days=i)).isoformat() for i in range((b - a).days + 1)]


def cast_partition(df: DataFrame, column: str = "cd") -> DataFrame:
    return df.withColumn(column, F.col(column).cast("string"))
