"""Forecast requests: parse fetched snapshots, flatten to matches, keep the newest version."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_TEAM = "array<struct<name:string,tier:string>>"
# Fields whose JSON type varies between snapshots (boolean or text, list or comma text) are read as
# text and interpreted afterwards, so one variant cannot null the whole record.
_MATCH = ("struct<matchId:bigint,matchName:string,tournamentCategory:string,estimatedMatchDuration:int,"
          "matchDate:string,matchStartHour:int,matchType:string,matchCategory:string,"
          f"teams:{_TEAM},team:{_TEAM},teamResponses:{_TEAM},"
          "fixedBreak:bigint,averageBreakDuration:bigint,adhocBreak:bigint,adhocBreakDuration:bigint,"
          "publicHoliday:string,contentLanguages:string,platformsSupported:string>")
REQUEST_SCHEMA = (
    "struct<id:string,tournamentId:bigint,seasonId:bigint,tournamentName:string,seasonName:string,"
    "tournamentType:string,svodFreeTimeDuration:int,requestStatus:string,"
    f"matchDetails:array<{_MATCH}>,matchDetailsResponses:array<{_MATCH}>,"
    "customAudiences:array<struct<segmentName:string,customCohort:string>>,"
    "adPlacements:array<struct<adPlacement:string,version:int,forecastSize:bigint>>>")


def parse_snapshots(requests: DataFrame, before=None) -> tuple[DataFrame, DataFrame]:
    """Parsed request bodies (column ``r``) and the snapshots whose body is not valid JSON."""
    rows = requests if before is None else requests.where(F.col("fetched_at") < F.to_timestamp(F.lit(before)))
    valid = F.json_object_keys("body").isNotNull()
    good = rows.where(valid).withColumn("r", F.from_json("body", REQUEST_SCHEMA))
    bad = rows.where(~valid).select("request_id", "fetched_at")
    return good, bad


def text_list(c) -> F.Column:
    """A JSON list text or a comma-separated text as an array; '' or null give an empty array."""
    as_list = F.from_json(c, "array<string>")
    split = F.filter(F.transform(F.split(c, ",", -1), lambda t: F.trim(t)), lambda t: t != "")
    return F.coalesce(as_list, F.when(F.trim(c) != "", split), F.array().cast("array<string>"))


def _tier(t):
    low = F.lower(F.trim(t))
    return F.when(low.startswith("tier"), low).otherwise(F.concat(F.lit("tier"), low))


def flatten_requests(snapshots: DataFrame, run_date: str) -> DataFrame:
    """One row per snapshot and match with normalised teams, stage, languages and break seconds."""
    m = snapshots.select(
        "request_id", "fetched_at", "r.tournamentId", "r.tournamentType", "r.seasonName",
        F.explode(F.coalesce(F.col("r.matchDetails"), F.col("r.matchDetailsResponses"))).alias("m"))
    teams = F.coalesce(F.col("m.teams"), F.col("m.team"), F.col("m.teamResponses"))
    mt = F.lower(F.col("m.matchType"))
    stage = (F.when(mt.contains("group"), F.lit("group")).when(mt.contains("knockout"), F.lit("final"))
             .otherwise(F.lower(F.trim(F.col("m.matchType")))))
    hol = F.lower(F.trim(F.col("m.publicHoliday")))
    return m.select(
        F.col("tournamentId").alias("tournament_id"), F.col("m.matchId").alias("match_id"), "request_id",
        "fetched_at", F.col("tournamentType").alias("tournament_type"),
        F.to_date(F.col("m.matchDate")).alias("match_date"), F.col("m.matchStartHour").alias("start_hour"),
        stage.alias("stage"),
        F.lower(F.trim(F.get(teams, 0).getField("name"))).alias("team1"),
        F.lower(F.trim(F.get(teams, 1).getField("name"))).alias("team2"),
        _tier(F.get(teams, 0).getField("tier")).alias("tier1"),
        _tier(F.get(teams, 1).getField("tier")).alias("tier2"),
        text_list(F.col("m.contentLanguages")).alias("languages"),
        text_list(F.col("m.platformsSupported")).alias("platforms"),
        F.when(hol == "true", F.lit(True)).when(hol == "false", F.lit(False)).alias("holiday"),
        (F.col("m.fixedBreak") * F.col("m.averageBreakDuration")
         + F.col("m.adhocBreak") * F.col("m.adhocBreakDuration")).alias("break_seconds"),
        F.col("m.estimatedMatchDuration").alias("duration_minutes"),
        (F.to_date(F.col("m.matchDate")) >= F.to_date(F.lit(run_date))).alias("to_forecast"),
        F.col("seasonName").alias("season_name"), F.col("m.matchType").alias("match_type"))


UPSERT_COLUMNS = ["tournament_id", "match_id", "request_id", "fetched_at", "tournament_type", "match_date",
                  "start_hour", "stage", "team1", "team2", "tier1", "tier2", "languages", "holiday",
                  "break_seconds", "duration_minutes", "to_forecast"]


def newest_per_match(flat: DataFrame) -> DataFrame:
    """Newest snapshot per tournament and match (latest fetch, then larger request id)."""
    w = Window.partitionBy("tournament_id", "match_id").orderBy(F.desc("fetched_at"), F.desc("request_id"))
    return flat.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")


def upsert_requests(current: DataFrame | None, fresh: DataFrame, run_date: str) -> DataFrame:
    """Merge a new fetch into the request table: newest version wins; matches absent from the fetch stay.

    Of a stored and a fetched row of the same snapshot the fetched one stays. Whether a match is still to be
    forecast depends on the run date, so the flag is set anew for stored rows too.
    """
    both = fresh.withColumn("_fresh", F.lit(True))
    if current is not None:
        both = current.withColumn("_fresh", F.lit(False)).unionByName(both, allowMissingColumns=True)
    w = Window.partitionBy("tournament_id", "match_id").orderBy(
        F.desc("fetched_at"), F.desc("request_id"), F.desc("_fresh"))
    newest = both.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn", "_fresh")
    return newest.withColumn("to_forecast", F.col("match_date") >= F.to_date(F.lit(run_date)))


def latest_snapshot_per_request(snapshots: DataFrame) -> DataFrame:
    w = Window.partitionBy("request_id").orderBy(F.desc("fetched_at"))
    return snapshots.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")


def audience_mapping(snapshots: DataFrame) -> DataFrame:
    """segmentName to customCohort from each request's latest snapshot; a later request id wins."""
    latest = latest_snapshot_per_request(snapshots)
    pairs = latest.select("request_id", F.explode("r.customAudiences").alias("a")).select(
        "request_id", F.col("a.segmentName").alias("segment"), F.col("a.customCohort").alias("code"))
    return (pairs.where(F.col("segment").isNotNull())
            .groupBy("segment").agg(F.max_by("code", "request_id").alias("code")))
