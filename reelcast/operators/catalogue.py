"""Content catalogues: real live matches, canonical fixtures, stage ordinals and log alignment."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.text import norm
from ..functions.times import local_date_of_ts

# Title words that mark a non-match catalogue entry.
NON_MATCH_WORDS = ["mock", "test", "warm-up", "warm up"]


def live_matches(catalogue: DataFrame) -> DataFrame:
    """Real live cricket matches: no replays, highlights, hidden or deleted rows, tests, mocks or warm-ups."""
    title = F.lower(F.col("title"))
    bad_word = F.lit(False)
    for w in NON_MATCH_WORDS:
        bad_word = bad_word | title.contains(w)
    keep = ((F.lower("gamename") == "cricket")
            & ~F.col("hidden") & ~F.col("deleted") & ~F.col("replay") & ~F.col("highlight")
            & F.col("title").isNotNull() & title.contains(" vs ") & ~bad_word)
    return catalogue.where(F.coalesce(keep, F.lit(False))).select(
        F.col("contentid").alias("content_id"), F.col("tournamentid").alias("tournament_id"),
        F.col("sportsseasonid").alias("season_id"), F.col("sportsseasonname").alias("season_name"),
        "title", F.timestamp_seconds("startdate").alias("start_time"),
        F.timestamp_seconds("enddate").alias("end_time"), "premium").distinct()


def with_match_day(matches: DataFrame) -> DataFrame:
    """Add the local (UTC+05:30) calendar day a match starts on."""
    return matches.withColumn("day", local_date_of_ts(F.col("start_time")))


def canonical_fixture(matches: DataFrame) -> DataFrame:
    """Title before the first comma, split on ' vs ', both sides trimmed, lower-cased and sorted."""
    head = F.substring_index(F.col("title"), ",", 1)
    sides = F.split(head, "(?i) vs ", -1)
    ok = F.size(sides) == 2
    a = F.lower(F.trim(F.get(sides, 0)))
    b = F.lower(F.trim(F.get(sides, 1)))
    lo, hi = F.least(a, b), F.greatest(a, b)
    return matches.select("content_id", "title").distinct().select(
        "content_id",
        F.when(ok, lo).alias("team_a"), F.when(ok, hi).alias("team_b"),
        F.when(ok, F.concat(lo, F.lit(" vs "), hi)).alias("fixture")).dropDuplicates(["content_id"])


def stage_by_ordinal(matches: DataFrame, knockout_from_end: int = 4, min_matches: int = 8) -> DataFrame:
    """Number each tournament's matches from the start and the end and assign a stage."""
    m = matches.select("content_id", "tournament_id", "start_time").dropDuplicates(["content_id"])
    fwd = Window.partitionBy("tournament_id").orderBy("start_time", "content_id")
    back = Window.partitionBy("tournament_id").orderBy(F.desc("start_time"), F.desc("content_id"))
    per_t = Window.partitionBy("tournament_id")
    out = (m.withColumn("ordinal", F.row_number().over(fwd))
           .withColumn("from_end", F.row_number().over(back))
           .withColumn("_n", F.count(F.lit(1)).over(per_t)))
    stage = (F.when(F.col("from_end") == 1, F.lit("final"))
             .when((F.col("_n") >= min_matches) & (F.col("from_end") <= knockout_from_end), F.lit("knockout"))
             .otherwise(F.lit("group")))
    return out.select("content_id", "tournament_id", F.col("ordinal").cast("int"),
                      F.col("from_end").cast("int"), stage.alias("stage"))


def align_by_ordinal(log: DataFrame, matches: DataFrame) -> DataFrame:
    """Pair the k-th fixture of a day in the break logs with the k-th live match of that day."""
    f = F.split(F.regexp_replace("source_file", r"\.csv$", ""), "_", -1)
    fixtures = log.select(
        F.try_to_date(F.try_element_at(f, F.lit(1)), "yyyyMMdd").alias("day"),
        F.concat_ws("_", F.try_element_at(f, F.lit(2)), F.try_element_at(f, F.lit(3)),
                    F.try_element_at(f, F.lit(4))).alias("fixture")).distinct()
    fixtures = fixtures.withColumn("k", F.row_number().over(Window.partitionBy("day").orderBy("fixture")))
    cat = (with_match_day(matches).select("day", "content_id", "start_time").dropDuplicates(["content_id"])
           .withColumn("k", F.row_number().over(Window.partitionBy("day").orderBy("start_time", "content_id"))))
    return fixtures.join(cat.select("day", "k", "content_id"), ["day", "k"], "left").select(
        "day", F.col("k").cast("int"), "fixture", "content_id")


def venue_features(matches: DataFrame, venues: DataFrame, home: str, launch_year: int = 2016) -> DataFrame:
    """The country each match is played in, whether that is ``home``, and the platform's age in years that season."""
    keys = ["content_id", "season_id", "season_name", "start_time"]
    played = with_match_day(matches.select(*keys).distinct()).withColumnRenamed("day", "match_date")
    stays = venues.select(F.col("sportsseasonid").alias("season_id"), F.to_date("first_date").alias("first"),
                          F.to_date("last_date").alias("last"), norm("country").alias("country"))
    there = F.col("match_date").between(F.col("first"), F.col("last"))
    venue = F.max(F.when(there, F.struct("first", "country")))["country"]
    year = F.regexp_extract("season_name", r"(?:^|\s)([0-9]{4})\s*$", 1).try_cast("int")
    return (played.join(stays, "season_id", "left").groupBy(*keys, "match_date").agg(venue.alias("venue"))
            .withColumn("home_venue", F.coalesce((F.col("venue") == home).cast("int"), F.lit(0)))
            .withColumn("platform_age", year - launch_year))
