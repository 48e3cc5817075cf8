"""Raw broadcast break logs: drifting headers, filler lines, repeated headers, Latin-1 text.

A log is a table of numbered lines. Each line is read under the last header above it, matched by column name through an alias
table, so files whose headers drift, or change half-way, land in one schema. The headers travel to the lines, which may lie in any
number of tasks. Files without a header, or whose header lacks a required column, are reported.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .tables import BREAK_LOG_COLUMNS

# Header spellings seen in break-log files and the column each one fills.
HEADER_ALIASES = {
    "sr. no.": "sr_no", "sr no": "sr_no", "s.no": "sr_no",
    "start date": "start_date", "date": "start_date",
    "start time": "start_time", "time": "start_time",
    "playout id": "playout_id", "content id": "content_id", "language": "language", "tenant": "tenant",
    "country": "tenant", "stream type": "stream_type", "platform": "platform", "creative id": "creative_id",
    "break id": "break_id", "creative path": "creative_path", "end date": "end_date", "end time": "end_time",
    "actual time": "actual_time", "duration": "actual_time", "delivered time": "delivered_time",
}
REQUIRED = ["start_date", "start_time", "content_id", "playout_id", "end_date", "end_time", "actual_time"]


#: A line with so many known column names is a header.
HEADER_NAMES = 5


def _cells(line: str):
    """Fields between commas outside double quotes, without the quotes around them."""
    return F.transform(F.split(F.col(line), r',(?=(?:[^"]*"[^"]*")*[^"]*$)'), lambda c: F.trim(F.regexp_replace(F.trim(c), r'^"|"$', "")))


def parse_break_log_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """All-text break rows (one column per break-log field plus ``source_file``) and a report of files with bad headers.

    ``lines`` has ``source_file``, ``line_no`` and ``line``. The report has a row per file: ``source_file`` and ``problem``. Lines of only
    commas are filler. Lines above the first header, and all lines of a file without one, give no rows.
    """
    alias = F.create_map(*[x for kv in HEADER_ALIASES.items() for x in (F.lit(kv[0]), F.lit(kv[1]))])
    filled = lines.where(F.col("line").rlike("[^, \\t]")).withColumn("cells", _cells("line")).withColumn(
        "names", F.transform("cells", lambda c: F.try_element_at(alias, F.lower(c))))
    filled = filled.withColumn("is_header", F.size(F.array_distinct(F.array_compact("names"))) >= HEADER_NAMES)
    in_file = Window.partitionBy("source_file").orderBy("header_no")
    headers = filled.where("is_header").select("source_file", F.col("line_no").alias("header_no"), "names")
    headers = headers.withColumn("before", F.lag("names").over(in_file)).where(~F.col("names").eqNullSafe(F.col("before"))).drop("before")
    headers = headers.withColumn("next_no", F.lead("header_no").over(in_file))
    data = filled.where("not is_header").drop("names").join(headers, "source_file").where(
        "line_no > header_no AND (next_no IS NULL OR line_no < next_no)")

    def cell(name: str):
        place = F.array_position("names", F.lit(name)).cast("int")
        value = F.get("cells", place - 1)
        return F.when((place > 0) & (value != ""), value).alias(name)  # an empty field is a missing value

    rows = data.select(*[cell(c) for c in BREAK_LOG_COLUMNS if c != "source_file"], "source_file")
    lacking = F.array_except(F.array(*map(F.lit, REQUIRED)), "names")
    lacks = headers.select("source_file", F.explode_outer(lacking).alias("c")).groupBy("source_file").agg(F.array_join(F.array_sort(F.collect_set("c")), ", ").alias("c"))
    problem = F.when(F.col("c").isNull(), "no header").when(F.col("c") != "", F.concat(F.lit("missing columns: "), "c"))
    files = lines.select("source_file").distinct().join(lacks, "source_file", "left")
    return rows, files.select("source_file", problem.alias("problem")).where("problem IS NOT NULL")


def read_break_log_files(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """``parse_break_log_lines`` of CSV files below ``path``, which are small: one for each match and playout."""
    files = spark.read.format("binaryFile").load(path)
    text = F.decode("content", "ISO-8859-1")
    lines = files.select(F.regexp_extract("path", r"([^/]+)$", 1).alias("source_file"), F.posexplode(F.split(text, r"\r?\n")).alias("line_no", "line"))
    return parse_break_log_lines(lines)
