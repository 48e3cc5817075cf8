"""Declared schemas and readers for the input tables.

Every scan declares its schema instead of inferring it, so a drifting file cannot change column
types, and Parquet scans prune columns and push filters down to the files.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

S, D, L, I, B, TS = T.StringType(), T.DoubleType(), T.LongType(), T.IntegerType(), T.BooleanType(), T.TimestampType()


def _schema(*fields) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


MATCH_FEATURES = [
    "vod_type", "match_stage", "tournament_name", "match_type", "if_contain_home_team", "if_holiday",
    "match_time", "if_weekend", "tournament_type", "teams", "continents", "teams_tier", "free_timer",
]
MATCH_LABELS = [
    "frees_watching_match_rate", "watch_time_per_free_per_match", "subscribers_watching_match_rate",
    "watch_time_per_subscriber_per_match", "reach_rate", "total_reach", "total_inventory", "total_frees_number",
    "match_active_free_num", "total_subscribers_number", "match_active_sub_num", "preroll_sub_sessions",
    "preroll_free_sessions", "preroll_sub_inventory", "preroll_free_inventory",
]

BREAK_LOG_COLUMNS = [
    "sr_no", "start_date", "start_time", "playout_id", "content_id", "language", "tenant", "stream_type", "platform",
    "creative_id", "break_id", "creative_path", "end_date", "end_time", "actual_time", "delivered_time", "source_file",
]

SCHEMAS: dict[str, T.StructType] = {
    "watch_events": _schema(
        ("dw_d_id", S), ("dw_p_id", S), ("content_id", S), ("timestamp", TS), ("ts_occurred_ms", L),
        ("received_at", TS), ("watch_time", D), ("language", S), ("audio_language", S), ("platform", S),
        ("country", S), ("city", S), ("state", S), ("user_segments", S), ("cd", S)),
    "daily_watch": _schema(
        ("dw_p_id", S), ("dw_d_id", S), ("content_id", S), ("subscription_status", S), ("cms_genre", S),
        ("watch_time", D), ("cd", S)),
    "ad_events": _schema(
        ("adv_id", S), ("dw_d_id", S), ("request_id", S), ("break_id", S), ("break_slot_count", I),
        ("ad_placement", S), ("content_id", S), ("content_type", S), ("content_language", S), ("city", S),
        ("state", S), ("location_cluster", S), ("pincode", S), ("demo_gender", S), ("demo_age_range", S),
        ("ibt", S), ("device_brand", S), ("device_model", S), ("device_carrier", S), ("device_network_data", S),
        ("device_platform", S), ("device_os_version", S), ("device_app_version", S), ("user_account_type", S),
        ("user_segment", S), ("custom_tags", S), ("cd", S), ("hr", S)),
    "segment_membership": _schema(
        ("dw_d_id", S), ("tag_type", S), ("segment", S), ("expiry_time", TS), ("cd", S)),
    "subscriptions": _schema(("hid", S), ("sub_start_time", TS), ("sub_end_time", TS), ("plan", S)),
    "match_catalogue": _schema(
        ("contentid", S), ("tournamentid", S), ("sportsseasonid", S), ("sportsseasonname", S), ("title", S),
        ("shortsummary", S), ("contenttype", S), ("gamename", S), ("startdate", L), ("enddate", L),
        ("hidden", B), ("deleted", B), ("replay", B), ("highlight", B), ("premium", B)),
    "ondemand_catalogue": _schema(
        ("contentid", S), ("showcontentid", S), ("primarygenre", S), ("title", S), ("seasonno", S),
        ("channelname", S), ("premium", B), ("deleted", B), ("contenttype", S)),
    "break_log": _schema(*[(c, S) for c in BREAK_LOG_COLUMNS]),
    "concurrency": _schema(
        ("content_id", S), ("content_language", S), ("ssai_tag", S), ("time", TS), ("no_user", S), ("cd", S)),
    "forecast_requests": _schema(("request_id", S), ("fetched_at", TS), ("body", S)),
    "match_history": _schema(
        ("date", S), ("tournament", S), ("content_id", S),
        *[(f, T.ArrayType(S)) for f in MATCH_FEATURES], *[(lbl, D) for lbl in MATCH_LABELS]),
    "targeting_config": _schema(
        ("tag_type", S), ("enabled", B), ("tag_order", I), ("default_value", S), ("prefix", S),
        ("acceptable_values", T.ArrayType(S)), ("meta_type", S),
        ("value_map", T.ArrayType(T.StructType([T.StructField("value", S), T.StructField("bucket", S)])))),
    "ad_sets": _schema(
        ("ad_set_id", S), ("campaign_id", S), ("name", S), ("impression_target", L), ("creative_ms", L),
        ("start_date", S), ("end_date", S), ("priority", I), ("enabled", B), ("deleted", B),
        ("rules", T.ArrayType(_schema(("rule_type", S), ("attribute", S), ("value", S), ("serving_tag", S))))),
    "ad_set_delivery": _schema(("ad_set_id", S), ("hr", S), ("impressions", L), ("cd", S)),
    "break_log_lines": _schema(("source_file", S), ("line_no", I), ("line", S)),
    "season_venues": _schema(("sportsseasonid", S), ("first_date", S), ("last_date", S), ("country", S)),
}


def table_path(root: str, name: str) -> str:
    """Location of a table below a data folder: ``<root>/<name>.parquet``."""
    return os.path.join(root, f"{name}.parquet") if "://" not in root else f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Scan one input table with its declared schema."""
    reader = spark.read.format(fmt).schema(SCHEMAS[name])
    if fmt == "csv":
        reader = reader.option("header", True)
    return reader.load(table_path(root, name) if fmt == "parquet" else root)


def read_any(spark: SparkSession, path: str, fmt: str = "parquet", schema: T.StructType | None = None,
             merge_schema: bool = True) -> DataFrame:
    """Scan Parquet, ORC, JSON or CSV, merging schemas across files where the format allows."""
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    if fmt in ("parquet", "orc"):
        reader = reader.option("mergeSchema", merge_schema)
    if fmt == "csv":
        reader = reader.option("header", True)
    return reader.load(path)


def scan_partitions(df: DataFrame, start: str, end: str | None = None, extend_next_day: bool = False,
                    column: str = "cd") -> DataFrame:
    """Rows of a date-partitioned table from start to end (inclusive); optionally one day more,
    since play that starts late runs past midnight. The filter reaches the scan as partition or
    row-group pruning."""
    import datetime as dt
    last = end or start
    if extend_next_day:
        last = (dt.date.fromisoformat(last) + dt.timedelta(days=1)).isoformat()
    from pyspark.sql import functions as F
    return df.where((F.col(column) >= start) & (F.col(column) <= last))


def latest_partitions(df: DataFrame, before: str, n: int, column: str = "cd") -> DataFrame:
    """Rows of the last ``n`` partition dates that exist strictly before ``before``.

    The date list is a calendar-sized top-n; the rows are kept by a semi join on it.
    """
    from pyspark.sql import functions as F
    dates = df.where(F.col(column) < before).select(column).distinct().orderBy(F.desc(column)).limit(n)
    return df.join(dates, column, "left_semi")


def read_jdbc(spark: SparkSession, url: str, query: str, partition_column: str | None = None,
              lower: int | None = None, upper: int | None = None, partitions: int = 8,
              properties: dict | None = None) -> DataFrame:
    """Load a table or query from a relational database, split over ``partitions`` range reads."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", f"({query}) q")
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    if partition_column is not None:
        reader = (reader.option("partitionColumn", partition_column).option("lowerBound", lower)
                  .option("upperBound", upper).option("numPartitions", partitions))
    return reader.load()


def table_version(spark: SparkSession, root: str, *names: str) -> int:
    """A number that changes when files of the named tables are added, replaced or removed."""
    return hash(tuple(frozenset(read_table(spark, root, name).inputFiles()) for name in names))
