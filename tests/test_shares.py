"""Cohort shares: smoothing errors against a plain loop, restriction per match, and seeding of new languages."""

import math
import os
import random

import pytest
from pyspark.sql import functions as F

from reelcast.operators import distribution as dist
from reelcast.operators.adevents import PREROLL_DIMS
from reelcast.plans.distribution import preroll_forecast_allocation
from reelcast.plans.requests import latest_fetch_day
from reelcast.sources.tables import read_table


@pytest.fixture(scope="module")
def daily_rows():
    rng = random.Random(1)
    return [(f"2024-01-{i:02d}", c, float(rng.randint(1, 90))) for i in range(1, 21) for c in "abcd" if rng.random() < 0.6]


def plain_error(rows, alpha, nearby):
    days = sorted({r[0] for r in rows})
    total = {d: sum(r[2] for r in rows if r[0] == d) for d in days}
    share = {(d, c): m / total[d] for d, c, m in rows}
    err = 0.0
    for c in sorted({r[1] for r in rows}):
        level = None
        for t, d in enumerate(days):
            s = share.get((d, c), 0.0)
            if t >= 15 and (not nearby or (d, c) in share or (days[t - 1], c) in share):
                err += total[d] * abs(level - s)
            level = s if level is None else (1 - alpha) * level + alpha * s
    return err / sum(total[d] for d in days[15:])


def test_restricted_shares_keep_their_total(spark):
    shares = spark.createDataFrame(
        [("hindi", "tv", 0.5, 0.4), ("hindi", "web", 0.2, 0.2), ("tamil", "tv", 0.3, 0.4)],
        "language string, platform string, inventory_share double, reach_share double")
    matches = spark.createDataFrame([(1, ["hindi", "hindi"], ["tv"]), (2, None, []), (3, ["hindi"], None), (4, ["odia"], None)],
                                    "m long, languages array<string>, platforms array<string>")
    got = {}
    for r in dist.restricted_shares(matches, shares, ["m"]).collect():
        got.setdefault(r.m, []).append((r.language, r.platform, round(r.inventory_share, 6), round(r.reach_share, 6)))
    assert got[1] == [("hindi", "tv", 1.0, 1.0)]
    assert len(got[2]) == 3 and 4 not in got
    assert sorted(got[3]) == [("hindi", "tv", 0.714286, 0.666667), ("hindi", "web", 0.285714, 0.333333)]


def test_one_language_stands_in_for_both_measures(spark):
    shares = spark.createDataFrame([("a", 0.9, 0.3), ("b", 0.1, 0.7)], "language string, i double, r double")
    got = {x.language: (round(x.i, 6), round(x.r, 6)) for x in
           dist.seed_unseen_languages(shares, ["a", "c"], measures=("i", "r")).collect()}
    assert got["c"] == got["b"] == (round(0.1 / 1.1, 6), round(0.7 / 1.7, 6))
    assert math.isclose(sum(i for i, _ in got.values()), 1, abs_tol=1e-5)


def test_preroll_forecast_is_split_without_exceeding_it(spark, sf_dir, tmp_path, monkeypatch):
    # Ad events are moved to the weeks before the requested matches, since the stored ones begin after them.
    for name in os.listdir(sf_dir):
        if name != "ad_events.parquet":
            os.symlink(os.path.join(sf_dir, name), tmp_path / name)
    root = str(tmp_path)
    run_date = latest_fetch_day(spark, root)
    events = read_table(spark, sf_dir, "ad_events")
    last = events.agg(F.to_date(F.max("cd"))).first()[0]
    moved = F.date_format(F.to_date("cd") - F.datediff(F.lit(last), F.to_date(F.lit(run_date))) - 1, "yyyy-MM-dd")
    events.withColumn("cd", moved).write.parquet(f"{root}/ad_events.parquet")
    monkeypatch.setattr(dist, "worth_serving", lambda rows: rows)  # a small table's cohorts stay below one slot
    rows = preroll_forecast_allocation(spark, root)
    assert rows.count() == rows.select("tournament_id", "match_id", *PREROLL_DIMS).distinct().count() > 0
    sums = rows.groupBy("tournament_id", "match_id", "match_inventory").agg(
        F.sum("inventory").alias("split"), F.sum("inventory_share").alias("share")).collect()
    assert all(r.split <= r.match_inventory and math.isclose(r.share, 1) for r in sums)
