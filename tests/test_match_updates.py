"""Worked cases for the request table, the match table, global ranks at size, and series of any length."""

import datetime

from pyspark.sql import functions as F

from reelcast.functions.windows import global_rank_and_running_sum
from reelcast.operators import series as ser
from reelcast.operators.requests import upsert_requests
from reelcast.plans import forecasting
from reelcast.plans.features import finished_match_rows
from reelcast.sources.tables import MATCH_LABELS, read_table


def test_global_positions_are_complete_without_exchange_reuse(spark):
    n = 400_000
    df = spark.range(n).select(F.xxhash64("id").alias("v"), F.concat(F.lit("carried "), "id").alias("more"))
    reuse = spark.conf.get("spark.sql.exchange.reuse")
    try:
        for setting in ("true", "false"):
            spark.conf.set("spark.sql.exchange.reuse", setting)
            ranked = global_rank_and_running_sum(df, [F.asc("v")], partitions=8)
            row = ranked.agg(F.countDistinct("position").alias("n"), F.min("position").alias("a"), F.max("position").alias("b")).first()
            assert tuple(row) == (n, 1, n)
    finally:
        spark.conf.set("spark.sql.exchange.reuse", reuse)


def test_stored_requests_get_the_flag_of_the_later_run(spark):
    schema = "tournament_id int, match_id int, request_id string, fetched_at string, match_date date, stage string, to_forecast boolean"
    day = datetime.date
    stored = spark.createDataFrame([(1, 1, "r1", "2024-05-01", day(2024, 5, 10), "old", True),
                                    (1, 2, "r1", "2024-05-01", day(2024, 6, 10), "old", True)], schema)
    fresh = spark.createDataFrame([(1, 2, "r1", "2024-05-01", day(2024, 6, 10), "new", True)], schema)
    got = {r.match_id: (r.stage, r.to_forecast) for r in upsert_requests(stored, fresh, "2024-05-27").collect()}
    assert got == {1: ("old", False), 2: ("new", True)}


def test_finished_matches_join_the_table_in_its_units(spark, data_root):
    history = read_table(spark, data_root("sf0.01"), "match_history")
    one = history.limit(1).drop(*MATCH_LABELS)

    def match(content_id, name):
        return one.withColumn("content_id", F.lit(content_id)).withColumn("tournament_name", F.array(F.lit(name)))

    known = history.first()["tournament_name"][0]
    features = (match("new", known).unionByName(match("tour", "arvandia tour of nowhere"))
                .unionByName(match("other", "village cup")).unionByName(match("unmeasured", known)))
    labels = spark.createDataFrame(
        [(c, None, 600.0, 1200.0, 30, 60, 40) for c in ("new", "tour", "other")],
        "content_id string, date date, watch_time_per_free_per_match double, watch_time_per_subscriber_per_match double, "
        "total_reach long, total_frees_number long, total_subscribers_number long")
    got = {r.content_id: (r.watch_time_per_free_per_match, r.watch_time_per_subscriber_per_match, r.reach_rate)
           for r in finished_match_rows(features, labels, history).collect()}
    assert got == {"new": (10.0, 20.0, 0.3), "tour": (10.0, 20.0, 0.3)}


def test_every_placement_is_scored_and_no_forecast_is_negative(spark, data_root):
    root = data_root("sf0.1")
    placements = forecasting.placement_series(spark, root)
    names = {r.series for r in placements.select("series").distinct().collect()}
    scored = {r.series: r for r in ser.backtest_series(placements).collect()}
    assert set(scored) == names and all(r.days > 0 for r in scored.values())
    forecast = ser.forecast_series(placements, 90)
    assert forecast.where("yhat < 0 or yhat_lower < 0").count() == 0
    total = F.col("trend") + F.col("weekly") + F.col("yearly") + F.col("events")
    assert forecast.where(F.abs(F.greatest(total, F.lit(0.0)) - F.col("yhat")) > 1e-6 * (1 + F.col("yhat"))).count() == 0
