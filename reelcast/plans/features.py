"""Match-table jobs: feature rows for requested matches, vocabularies, vectors and augmentation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import features as feat
from ..session import materialize
from ..functions.text import flag_focal
from ..sources.tables import MATCH_FEATURES, MATCH_LABELS, read_table, table_version
from . import requests as reqjobs

HOME_TEAM = "arvandia"


def _team_lookup(history: DataFrame, array_col: str) -> DataFrame:
    """Most frequent value of a per-team array feature (continent, tier) for each team name."""
    pos = history.select(F.posexplode("teams").alias("p", "team"), array_col).select(
        F.lower(F.trim("team")).alias("team"), F.get(F.col(array_col), F.col("p")).alias("v")).where(F.col("v").isNotNull())
    return pos.groupBy("team", "v").count().groupBy("team").agg(
        F.min_by("v", F.struct(-F.col("count"), F.col("v"))).alias("v"))


def upcoming_match_features(spark: SparkSession, root: str, run_date: str | None = None,
                            home_team: str = HOME_TEAM, only_upcoming: bool = True) -> DataFrame:
    """Feature rows in the match-table layout for requested matches (by default those still to come).

    The rows are checkpointed once per session, data folder and run date, since the model, rule
    and report jobs all score the same requested matches. New files in the tables renew them.
    """
    day = run_date or reqjobs.latest_fetch_day(spark, root)
    key = (id(spark), root, day, home_team, only_upcoming)
    version = table_version(spark, root, "forecast_requests", "match_history", "match_catalogue")
    if key not in _UPCOMING or _UPCOMING[key][0] != version:
        _UPCOMING[key] = version, _upcoming_match_features(spark, root, day, home_team, only_upcoming)
    return _UPCOMING[key][1]


_UPCOMING: dict = {}


def _upcoming_match_features(spark, root, day, home_team, only_upcoming):
    req = reqjobs.corrected_requests(spark, root, day)
    ids = reqjobs.request_content_resolution(spark, root, day).select("tournament_id", "match_id", "content_id")
    snaps, _ = reqjobs.req.parse_snapshots(read_table(spark, root, "forecast_requests"), reqjobs.next_day(day))
    names = reqjobs.req.latest_snapshot_per_request(snaps).select(
        F.col("r.tournamentId").alias("tournament_id"), F.lower("r.tournamentName").alias("tname"),
        F.col("r.svodFreeTimeDuration").alias("free_timer"),
        F.col("r.matchDetails.tournamentCategory").alias("_c1"),
        F.col("r.matchDetailsResponses.tournamentCategory").alias("_c2")).dropDuplicates(["tournament_id"])
    history = read_table(spark, root, "match_history")
    ttype = (history.select(F.get("tournament_name", 0).alias("tname"), F.get("tournament_type", 0).alias("tt"))
             .groupBy("tname").agg(F.max("tt").alias("tt")))
    cont = _team_lookup(history, "continents")
    up = (req.where("to_forecast") if only_upcoming else req).join(ids, ["tournament_id", "match_id"]).join(names, "tournament_id", "left")
    up = (up.join(ttype, "tname", "left")
          .join(cont.select(F.col("team").alias("team1"), F.col("v").alias("c1")), "team1", "left")
          .join(cont.select(F.col("team").alias("team2"), F.col("v").alias("c2")), "team2", "left"))
    cat = F.lower(F.get(F.coalesce("_c1", "_c2"), 0))

    def arr(x):
        return F.array(F.coalesce(x.cast("string"), F.lit(feat.UNKNOWN)))

    home = F.when((F.col("team1") == home_team) | (F.col("team2") == home_team), "1").otherwise("0")
    weekend = F.when(F.dayofweek("match_date").isin(1, 7), "1").otherwise("0")
    return materialize(up.select(
        F.date_format("match_date", "yyyy-MM-dd").alias("date"), F.col("season_name").alias("tournament"),
        "content_id",
        arr(F.lower("tournament_type")).alias("vod_type"), arr(F.col("stage")).alias("match_stage"),
        arr(F.col("tname")).alias("tournament_name"), arr(cat).alias("match_type"),
        arr(home).alias("if_contain_home_team"),
        arr(F.when(F.col("holiday"), "1").otherwise("0")).alias("if_holiday"),
        arr(F.floor(F.col("start_hour") / 6)).alias("match_time"), arr(weekend).alias("if_weekend"),
        arr(F.col("tt")).alias("tournament_type"),
        F.array(F.coalesce("team1", F.lit(feat.UNKNOWN)), F.coalesce("team2", F.lit(feat.UNKNOWN))).alias("teams"),
        F.array(F.coalesce("c1", F.lit(feat.UNKNOWN)), F.coalesce("c2", F.lit(feat.UNKNOWN))).alias("continents"),
        F.array(F.coalesce("tier1", F.lit(feat.UNKNOWN)), F.coalesce("tier2", F.lit(feat.UNKNOWN))).alias("teams_tier"),
        arr(F.col("free_timer")).alias("free_timer"),
        "break_seconds", "duration_minutes", F.upper("tournament_type").alias("funding"),
        F.col("tournament_id").cast("string").alias("tournament_id")))


def feature_vocabulary(spark: SparkSession, root: str) -> DataFrame:
    return feat.feature_vocabulary(read_table(spark, root, "match_history"))


def hot_encoded_features(spark: SparkSession, root: str) -> DataFrame:
    mh = read_table(spark, root, "match_history")
    return feat.hot_encode(mh, feat.feature_vocabulary(mh))


def crossed_features(spark: SparkSession, root: str) -> DataFrame:
    mh = read_table(spark, root, "match_history")
    return feat.crossed_features(mh, feat.feature_vocabulary(mh))


def training_augmentation(spark: SparkSession, root: str, label: str = "frees_watching_match_rate") -> DataFrame:
    return feat.augment_training(read_table(spark, root, "match_history"), label)


def unseen_feature_values(spark: SparkSession, root: str, run_date: str | None = None) -> DataFrame:
    """Values of requested matches' features that the match table has never seen."""
    return feat.unseen_values(upcoming_match_features(spark, root, run_date), read_table(spark, root, "match_history"))


def finished_match_rows(features: DataFrame, labels: DataFrame, history: DataFrame, home_team: str = HOME_TEAM) -> DataFrame:
    """Rows in the layout of the match table for measured matches that it lacks, of focal tournaments only.

    A tournament is focal if the table knows its name, or if it is a tour with the home team. Measured watch time is
    in seconds, the table's in minutes.
    """
    names = [r["n"] for r in history.select(F.explode("tournament_name").alias("n")).distinct().collect() if r["n"]]
    focal = F.coalesce(flag_focal(F.get("tournament_name", 0), names, [home_team, " tour "]), F.lit(False))
    rows = (features.where(focal).select("date", "tournament", "content_id", *MATCH_FEATURES)
            .join(history.select("content_id"), "content_id", "left_anti").join(labels.drop("date"), "content_id"))
    known = {c: F.col(c).cast("double") for c in labels.columns if c in MATCH_LABELS}
    for c in ("watch_time_per_free_per_match", "watch_time_per_subscriber_per_match"):
        known[c] = known[c] / 60
    known["reach_rate"] = F.try_divide(F.col("total_reach").cast("double"),
                                       F.col("total_frees_number") + F.col("total_subscribers_number"))
    return rows.select("date", "tournament", "content_id", *MATCH_FEATURES,
                       *[known.get(c, F.lit(None).cast("double")).alias(c) for c in MATCH_LABELS])


def match_dataset_update(spark: SparkSession, root: str, run_date: str | None = None) -> DataFrame:
    """The match table with finished focal matches appended, plus feature rows for upcoming matches.

    Finished matches are live catalogue matches with measured labels whose content id is not yet
    in the table; their features come from the request that announced them. ``role`` tells
    history, appended and upcoming rows apart.
    """
    from .measurement import match_label_update
    day = run_date or reqjobs.latest_fetch_day(spark, root)
    history = read_table(spark, root, "match_history")
    labels = match_label_update(spark, root)
    req_all = reqjobs.corrected_requests(spark, root, day)
    ids = reqjobs.request_content_resolution(spark, root, day).where("matched")
    finished_req = req_all.where(~F.col("to_forecast")).join(ids, ["tournament_id", "match_id"]).select("content_id")
    feats = upcoming_match_features(spark, root, day, only_upcoming=False)
    cols = ["date", "tournament", "content_id", *MATCH_FEATURES]
    new = finished_match_rows(feats.join(finished_req, "content_id", "left_semi"), labels, history).withColumn(
        "role", F.lit("appended"))
    base = history.select(*cols, *MATCH_LABELS).withColumn("role", F.lit("history"))
    upcoming = upcoming_match_features(spark, root, day).select(*cols)
    for lbl in MATCH_LABELS:
        upcoming = upcoming.withColumn(lbl, F.lit(-1.0))
    return base.unionByName(new).unionByName(upcoming.withColumn("role", F.lit("upcoming")))


def match_venue_features(spark: SparkSession, root: str, home: str = HOME_TEAM) -> DataFrame:
    """Home-venue flag and platform age of each live match, as extra features for the match models."""
    from ..operators.catalogue import live_matches, venue_features
    return venue_features(live_matches(read_table(spark, root, "match_catalogue")), read_table(spark, root, "season_venues"), home)
