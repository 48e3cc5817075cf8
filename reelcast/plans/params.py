"""Default run dates derived from the data when a job is called without one."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table


def busiest_day(spark: SparkSession, root: str, table: str = "watch_events") -> str:
    """The partition date holding the most rows (latest on ties): the natural day to report on."""
    row = (read_table(spark, root, table).groupBy("cd").count()
           .orderBy(F.desc("count"), F.desc("cd")).limit(1).collect())
    return row[0]["cd"] if row else "1970-01-01"


def next_day(day: str) -> str:
    import datetime as dt
    return (dt.date.fromisoformat(day) + dt.timedelta(days=1)).isoformat()
