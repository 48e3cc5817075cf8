"""Hand-worked cases for the operators, on small frames built here (values made up for the tests)."""

import math

import pytest
from pyspark.sql import functions as F

from reelcast.functions.segments import cohort_key, segment_tags
from reelcast.functions.windows import each_with_each, global_rank_and_running_sum
from reelcast.operators import distribution as dist
from reelcast.operators import forecast as fc
from reelcast.operators.breaks import drop_overlapping_breaks
from reelcast.operators.density import classify_rank
from reelcast.operators.fuzzy import fuzzy_correct
from reelcast.operators.overlap import overlap_join


def test_overlap_join_drops_touching_breaks(spark):
    v = spark.createDataFrame([("d", "c", "en", "in", "web", 100.0, 160)],
                              "dw_d_id string, content_id string, language string, country string, platform string, "
                              "start_s double, end_s bigint")
    b = spark.createDataFrame([("c", "en", "in", "na", "p", "b1", 90, 110), ("c", "en", "in", "web", "p", "b2", 150, 200),
                               ("c", "en", "in", "web", "p", "b3", 160, 170)],
                              "content_id string, language string, country string, platform string, playout_id string, "
                              "break_id string, break_start bigint, break_end bigint")
    got = sorted((r.break_id, r.ad_time) for r in overlap_join(v, b).collect())
    assert got == [("b1", 10.0), ("b2", 10.0)]


@pytest.mark.parametrize("width", [7, 50, 600, 10**9])
def test_binned_join_equals_plain_join(spark, width):
    rows = [(f"d{i}", "c", "en", "in", "web", float(i * 37 % 900), i * 37 % 900 + (i % 5) * 40) for i in range(60)]
    v = spark.createDataFrame(rows, "dw_d_id string, content_id string, language string, country string, platform string, "
                                    "start_s double, end_s bigint")
    brk = [("c", "en", "in", "web" if k % 3 else "na", "p", f"b{k}", k * 25, k * 25 + 15 + k % 4) for k in range(40)]
    b = spark.createDataFrame(brk, "content_id string, language string, country string, platform string, playout_id string, "
                                   "break_id string, break_start bigint, break_end bigint")
    binned = sorted((r.dw_d_id, r.break_id, r.ad_time) for r in overlap_join(v, b, bin_seconds=width).collect())
    plain = []
    for (d, _, _, _, p, s, e) in rows:
        for (_, _, _, bp, _, bid, bs, be) in brk:
            ov = min(e, be) - max(s, bs)
            if ov > 0 and (bp == p or bp == "na"):
                plain.append((d, bid, float(ov)))
    assert binned == sorted(plain)


def test_drop_overlapping_breaks_keeps_first_and_third(spark):
    b = spark.createDataFrame([("c", "p", "en", "in", "web", "x1", 0, 100), ("c", "p", "en", "in", "web", "x2", 10, 20),
                               ("c", "p", "en", "in", "web", "x3", 30, 40)],
                              "content_id string, playout_id string, language string, country string, platform string, "
                              "break_id string, break_start bigint, break_end bigint")
    got = sorted((r.break_start, r.break_end) for r in drop_overlapping_breaks(b).collect())
    assert got == [(0, 100), (30, 40)]


def test_cohort_key_from_segment_text(spark):
    df = spark.createDataFrame([('["NCCS_A","zz","CITY_X","NCCS_A"]',), ('{"x":1}',), ("junk",), ('{"data":["DF02","P_1"]}',)],
                               "s string")
    got = {r.s: r.k for r in df.select("s", cohort_key(segment_tags("s"), []).alias("k")).collect()}
    assert got == {'["NCCS_A","zz","CITY_X","NCCS_A"]': "CITY_X|NCCS_A", '{"x":1}': "", "junk": None,
                   '{"data":["DF02","P_1"]}': "FB_MALE_18-24|P_1"}


def test_impute_proportionally_preserves_totals(spark):
    df = spark.createDataFrame([("m", 60.0), ("f", 20.0), ("", 40.0)], "gender string, ad_time double")
    got = {r.gender: r.ad_time for r in dist.impute_proportionally(df, ["gender"], ["ad_time"]).collect()}
    assert got == pytest.approx({"m": 90.0, "f": 30.0})


def test_ewma_ignores_newest_day(spark):
    facts = spark.createDataFrame([(1, "x", 0.5), (1, "y", 0.5), (2, "y", 1.0), (3, "x", 0.2), (3, "y", 0.8),
                                   (4, "x", 0.4), (4, "y", 0.6), (5, "x", 0.9), (5, "y", 0.1)],
                                  "day int, cohort string, ad_time double")
    got = {r.cohort: r.share for r in dist.ewma_shares(facts, "day", "cohort", "ad_time", 0.2, 1).collect()}
    assert got["x"] == pytest.approx(0.368)
    assert sum(got.values()) == pytest.approx(1.0)


def test_recency_weighted_shares(spark):
    daily = spark.createDataFrame([(1, "x", 0.5), (3, "x", 0.2)], "day int, cohort string, share double")
    got = dist.recency_weighted_shares(daily, "day", "cohort", 0.2).first().share
    assert got == pytest.approx(0.2 * 0.2 + 0.5 * 0.2 * 0.8)


def test_seed_unseen_language(spark):
    shares = spark.createDataFrame([("a", "k", 0.8), ("b", "k", 0.2)], "language string, cohort string, share double")
    got = {r.language: r.share for r in dist.seed_unseen_languages(shares, ["a", "c"]).collect()}
    assert got == pytest.approx({"a": 2 / 3, "b": 1 / 6, "c": 1 / 6})


def test_restrict_and_rescale(spark):
    rows = spark.createDataFrame([("m", "a", "web", "k", 600.0, 6.0), ("m", "b", "web", "k", 200.0, 2.0),
                                  ("m", "c", "web", "k", 200.0, 2.0)],
                                 "content_id string, language string, platform string, cohort string, inventory double, reach double")
    allowed = spark.createDataFrame([("m", ["a", "b"], [])], "content_id string, languages array<string>, platforms array<string>")
    got = {r.language: r.inventory for r in dist.restrict_and_rescale(rows, allowed, ["inventory", "reach"]).collect()}
    assert got == pytest.approx({"a": 750.0, "b": 250.0})


def test_density_thresholds_on_hundred_buckets(spark):
    df = spark.range(1, 101).select(classify_rank(F.col("id"), F.lit(100)).alias("c"))
    counts = {r.c: r["count"] for r in df.groupBy("c").count().collect()}
    assert counts == {"super_dense": 2, "dense": 50, "sparse": 48}


def test_match_inventory_formula(spark):
    m = spark.createDataFrame([("t", "m", 1000.0, 200.0, 0.5, 0.5, 20.0, 50.0, 1.0, 1.0, 300.0, 600.0, False)],
                              "tournament string, content_id string, free_actives double, sub_actives double, free_rate double, "
                              "sub_rate double, free_wt double, sub_wt double, free_sessions double, sub_sessions double, "
                              "match_length double, break_seconds double, ad_funded boolean")
    row = fc.match_inventory(m).where("content_id = 'm'").first()
    assert (row.inventory, row.reach) == (3000, 600)


def test_fuzzy_correct_one_edit(spark):
    names = spark.createDataFrame([("indi",), ("indai",), ("india",), ("arvndia",), ("avrnadia",)], "name string")
    vocab = spark.createDataFrame([("india",), ("arvandia",)], "value string")
    got = {r.name: (r.corrected, r.changed) for r in fuzzy_correct(names, vocab).collect()}
    assert got == {"indi": ("india", True), "indai": ("indai", False), "india": ("india", False),
                   "arvndia": ("arvandia", True), "avrnadia": ("avrnadia", False)}


def test_change_alerts_are_strict(spark):
    prev = spark.createDataFrame([("a", 10.0), ("b", 10.0), ("c", 10.0), ("d", 100.0)], "content_id string, inventory double")
    new = spark.createDataFrame([("a", 20.0), ("b", 21.0), ("c", 5.0), ("d", 49.0)], "content_id string, inventory double")
    got = sorted(r.content_id for r in fc.forecast_change_alerts(prev, new).collect())
    assert got == ["b", "d"]


def test_global_rank_matches_window(spark):
    df = spark.createDataFrame([(i % 17, float(i)) for i in range(200)], "k int, v double")
    out = global_rank_and_running_sum(df, [F.desc("v")], value="v", partitions=5).collect()
    by_pos = sorted((r.position, r.v, r.running) for r in out)
    vals = sorted((float(i) for i in range(200)), reverse=True)
    run = 0.0
    for pos, (p, v, r) in enumerate(by_pos, start=1):
        run += vals[pos - 1]
        assert p == pos and v == vals[pos - 1] and math.isclose(r, run)


def test_merge_mode_merges_overlaps(spark):
    b = spark.createDataFrame([("c", "p", "en", "in", "web", "x1", 0, 100), ("c", "p", "en", "in", "web", "x2", 10, 120),
                               ("c", "p", "en", "in", "web", "x3", 130, 140)],
                              "content_id string, playout_id string, language string, country string, platform string, "
                              "break_id string, break_start bigint, break_end bigint")
    got = sorted((r.break_start, r.break_end) for r in drop_overlapping_breaks(b, mode="merge").collect())
    assert got == [(0, 120), (130, 140)]


def test_daily_writes_skip_existing_days(spark, data_root):
    import tempfile
    from reelcast.plans.adevents import placement_daily_inventory
    from reelcast.plans.measurement import cohort_inventory_daily
    root = data_root("sf0.001")
    out = tempfile.mkdtemp(prefix="daily-test-")
    first = placement_daily_inventory(spark, root, output=out + "/placement")
    n1 = spark.read.parquet(out + "/placement").count()
    placement_daily_inventory(spark, root, output=out + "/placement")
    assert spark.read.parquet(out + "/placement").count() == n1 == first.count()
    a = cohort_inventory_daily(spark, root, output=out + "/facts").count()
    b = cohort_inventory_daily(spark, root, output=out + "/facts").count()
    assert a == b == cohort_inventory_daily(spark, root).count()


def test_rank_within_matches_window(spark):
    from pyspark.sql import Window
    from reelcast.functions.windows import rank_within
    df = spark.createDataFrame([(i % 4, float((i * 7) % 23), i) for i in range(120)], "g int, v double, id int")
    got = {r.id: (r.position, r.n) for r in rank_within(df, ["g"], [F.desc("v"), F.asc("id")], "position", "n").collect()}
    w = Window.partitionBy("g").orderBy(F.desc("v"), F.asc("id"))
    exp = {r.id: (r.p, r.n) for r in df.select("id", F.row_number().over(w).alias("p"),
                                               F.count(F.lit(1)).over(Window.partitionBy("g")).alias("n")).collect()}
    assert got == exp


def test_series_forecast_recovers_a_line(spark):
    from reelcast.operators.series import forecast_series
    rows = [("s", i, 3.0 + 0.5 * i) for i in range(200)]
    df = spark.createDataFrame(rows, "series string, i int, y double").select(
        "series", F.date_add(F.lit("2024-01-01").cast("date"), F.col("i")).alias("ds"), "y")
    out = forecast_series(df, horizon=30).collect()
    assert len(out) == 230
    for r in out:
        i = (r.ds - out[0].ds.__class__(2024, 1, 1)).days
        assert r.yhat == pytest.approx(3.0 + 0.5 * i, rel=1e-3, abs=1e-2)


def test_series_backtest_folds(spark):
    from reelcast.operators.series import backtest_series
    rows = [("s", i, 10.0 + (i % 7)) for i in range(500)]
    df = spark.createDataFrame(rows, "series string, i int, y double").select(
        "series", F.date_add(F.lit("2024-01-01").cast("date"), F.col("i")).alias("ds"), "y")
    folds = backtest_series(df).orderBy("fold").collect()
    assert [f.fold for f in folds] == [0, 1]
    assert all(f.days == 90 and f.mape < 0.05 for f in folds)


def test_allocation_matches_brute_force(spark):
    # Totals, shares and allowed lists below are made up for the test.
    totals = spark.createDataFrame([("m1", 1000, 400), ("m1", 10, 5), ("m2", 500, 100)], "content_id string, inventory bigint, reach bigint")
    share_rows = [("en", "web", "in", "x", "s", "c1", 0.4, 0.5), ("hi", "web", "in", "y", "s", "c2", 0.3, 0.2),
                  ("hi", "ios", "in", "zz", "s", "c3", 0.2, 0.2), ("ta", "web", "in", "q", "s", "c4", 0.1, 0.1)]
    shares = spark.createDataFrame(share_rows, "language string, platform string, country string, city string, state string, "
                                               "cohort string, inventory_share double, reach_share double")
    allowed = spark.createDataFrame([("m1", ["en", "hi"], ["web"]), ("m2", [], [])],
                                    "content_id string, languages array<string>, platforms array<string>")
    got = {(r.content_id, r.cohort): (r.inventory, r.reach) for r in dist.allocate_forecast(totals, shares, allowed).collect()}
    exp = {}
    for cid, inv, rch, langs, plats in [("m1", 1000, 400, ["en", "hi"], ["web"]), ("m2", 500, 100, [], [])]:
        rows = [r for r in share_rows if (not langs or r[0] in langs) and (not plats or r[1] in plats)]
        ki, kr = sum(r[6] for r in rows), sum(r[7] for r in rows)
        for r in rows:
            i, q = int(round(inv * r[6] / ki, 6)), int(round(rch * r[7] / kr, 6))
            if i >= 1 and q >= 1 and len(r[3]) != 1:
                exp[(cid, r[5])] = (i, q)
    assert got == exp


def test_focal_flags(spark):
    from reelcast.functions.text import flag_focal
    names = spark.createDataFrame([("Premier T20 League",), ("Arvandia tour of Belmora",), ("Cup",)], "n string")
    flags = [r.f for r in names.select(flag_focal("n", ["league"], ["arvandia", " tour "]).alias("f")).collect()]
    assert flags == [True, True, False]


def test_each_with_each_gives_all_combinations(spark):
    large = spark.createDataFrame([(i // 2, None if i % 7 else "x") for i in range(100)], "a int, b string")
    small = spark.createDataFrame([("p",), ("q",), ("q",), (None,)], "c string")
    key = lambda r: tuple(map(str, r))
    expected = sorted(key((*x, *y)) for x in large.collect() for y in small.collect())
    assert sorted(map(key, each_with_each(large, small).collect())) == expected
    assert each_with_each(large, small.limit(0)).count() == 0
