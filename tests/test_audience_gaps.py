"""Worked cases for serving tags, gaps in the break log and targeting demand. All rows are made up for the tests."""

from pyspark.sql import functions as F

from reelcast.functions.segments import serving_tag_pairs
from reelcast.operators.campaigns import targeting_demand
from reelcast.operators.measures import attribute_shares, break_gaps
from reelcast.plans.measurement import break_log_gaps, inventory_attribute_shares
from reelcast.sources.tables import SCHEMAS, read_table


def test_serving_tag_pairs(spark):
    tags = ["SSAI::G:M|N:A|G:M", "SSAI::a:b:c|x|:y|z:|p: ", "SSAI::", "G:M", None, "ssai::G:M"]
    got = [[tuple(p) for p in r.p] for r in spark.createDataFrame([(t,) for t in tags], "t string").select(serving_tag_pairs("t").alias("p")).collect()]
    assert got == [[("G", "M"), ("N", "A")], [("a", "b:c"), ("p", " ")], [], [], [], []]


def test_attribute_shares(spark, data_root):
    rows = [("m", "SSAI::G:M|N:A", 60.0), ("m", "SSAI::G:F", 20.0), ("m", "none", 5.0), ("x", "SSAI::G:M", 0.0)]
    got = {tuple(r) for r in attribute_shares(spark.createDataFrame(rows, "content_id string, ssai_tag string, ad_time double")).collect()}
    assert got == {("m", "G", "M", 60.0, 0.75), ("m", "G", "F", 20.0, 0.25), ("x", "G", "M", 0.0, None)}
    real = inventory_attribute_shares(spark, data_root("sf0.01")).groupBy("content_id", "attribute").agg(F.sum("share").alias("s"), F.count("*").alias("n"))
    assert real.count() and not real.where("abs(s - 1) > 1e-9").count()


def test_break_gaps(spark, data_root):
    view = lambda content, language, platform, seconds, device: {
        "content_id": content, "language": language, "platform": platform, "country": " IN", "watch_time": seconds, "dw_d_id": device}
    views = [view("m", "Tamil ", "web", 50.0, "a"), view("m", "tamil", "WEB", 90_000.0, "a"), view("m", "tamil", "android", None, None),
             view("m", "hindi", None, 7.0, "b"), view("other", "tamil", "web", 5.0, "a")]
    breaks = [("m", "tamil", "in", "android", "p1", 10, 20), ("m", "tamil", "in", "android", "p1", 10, 20), ("m", "tamil", "in", "android", "p2", 10, 20),
              ("m", "hindi", "in", "na", "p1", 5, 9), ("m", None, "in", "web", "p1", 10, 20)]
    got = break_gaps(spark.createDataFrame(views, SCHEMAS["watch_events"]),
                     spark.createDataFrame(breaks, "content_id string, language string, country string, platform string, playout_id string, break_start long, break_end long"),
                     spark.createDataFrame([("m",), ("m",)], "content_id string"))
    assert {tuple(r) for r in got.collect()} == {
        ("m", "tamil", "web", "in", 50.0, 1, 0), ("m", "tamil", "android", "in", 0.0, 0, 2), ("m", "hindi", None, "in", 7.0, 1, 1)}
    real = break_log_gaps(spark, data_root("odd"))
    assert real.count() == real.select("content_id", "language", "platform", "country").distinct().count() > 0


def test_targeting_demand(spark, data_root):
    rule = lambda kind, value: {"rule_type": kind, "attribute": "city", "value": value, "serving_tag": None}
    sets = [("a", "Juice", 100, 10_000, [rule("INCLUDE", "X "), rule("EXCLUDE", "y"), rule("INCLUDE", "x")]), ("b", "Phone", None, 30_000, [rule("EXCLUDE", "Y"), rule("INCLUDE", "x")]),
            ("c", "my TEST", 5, 10_000, None), ("d", "Bank", 7, None, None), ("e", "Idle", 9, 10_000, None)]
    sets = [{"ad_set_id": i, "name": n, "impression_target": t, "creative_ms": ms, "rules": r, "start_date": "", "end_date": ""} for i, n, t, ms, r in sets]
    delivered = [("a", "01", 5, "2023-12-31"), ("a", "02", 6, "2024-01-01"), ("b", None, 10, "2023-05-01"), ("c", "01", 9, "2023-01-01"), ("d", "01", 3, "2024-01-01"), ("gone", "01", 1, "2024-01-01")]
    got = targeting_demand(spark.createDataFrame(sets, SCHEMAS["ad_sets"]), spark.createDataFrame(delivered, SCHEMAS["ad_set_delivery"]))
    assert {tuple(r) for r in got.collect()} == {("city!y|city=x", "2023", 2, 21, 100, 410.0), ("", "2024", 1, 3, 7, None)}
    assert read_table(spark, data_root("sf0.01"), "ad_set_delivery").count()
