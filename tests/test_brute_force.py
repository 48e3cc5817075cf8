"""Request-driven jobs checked against plain-Python brute force over the same rows."""

import json
import math

import pytest
from reelcast.plans import features, measurement, reports
from reelcast.sources.tables import MATCH_FEATURES, SCHEMAS, read_table


@pytest.fixture(scope="module")
def frames(spark, data_root):
    root = data_root("sf0.01")
    return root, read_table(spark, root, "match_history"), features.upcoming_match_features(spark, root)


def test_unseen_values_brute_force(spark, frames):
    root, history, upcoming = frames
    got = {(r.feature, r.value) for r in features.unseen_feature_values(spark, root).collect()}
    train = {(f, v) for r in history.collect() for f in MATCH_FEATURES for v in (r[f] or [])}
    score = {(f, v) for r in upcoming.collect() for f in MATCH_FEATURES for v in (r[f] or []) if v is not None}
    assert got == score - train


def _season_tuples(bodies, past):
    """(season, format, funding, type, name) of every request that can be read, in plain Python."""
    text = lambda v: None if v is None else str(v).strip().lower()
    for body in bodies:
        try:
            r = json.loads(body)
        except ValueError:
            continue
        for m in r.get("matchDetails") or r.get("matchDetailsResponses") or []:
            name = text(r.get("tournamentName"))
            for kind in {p[3] for p in past if p[0] == name and name is not None} or {None}:
                yield text(r.get("seasonName")), text(m.get("tournamentCategory")), text(r.get("tournamentType")), kind, name


def test_similar_tournament_brute_force(spark, data_root):
    for folder in ("sf0.01", "odd"):
        root = data_root(folder)
        past = {(r.tournament, (r.match_type or [None])[0], (r.vod_type or [None])[0], (r.tournament_type or [None])[0])
                for r in read_table(spark, root, "match_history").collect()}
        best = {}
        for season, *wanted in _season_tuples([r.body for r in read_table(spark, root, "forecast_requests").collect()], past):
            for tournament, *known in past:
                score = 0
                for a, b in zip(wanted, [*known, tournament]):
                    if a is None or a != b:
                        break
                    score += 1
                key = (-score, tournament if score else "")
                best[season] = min(best.get(season, key), key)
        best.pop(None, None)
        got = {r.target: (-r.score, r.tournament or "") for r in reports.similar_tournament_match(spark, root).collect()}
        assert got == best and best


def test_approximations_stay_within_their_bounds(spark, data_root):
    from pyspark.sql import functions as F
    from reelcast.plans import measurement
    root = data_root("sf0.1")
    approx = {(r.content_id, r.cohort): r.reach for r in measurement.approx_cohort_reach(spark, root).collect()}
    from reelcast.operators.cohorts import with_cohort
    from reelcast.operators.targeting_config import device_price_values
    from reelcast.operators.watch import clean_watch_events
    valid = with_cohort(clean_watch_events(read_table(spark, root, "watch_events")).where("valid"),
                        device_price_values(read_table(spark, root, "targeting_config")))
    exact = {(r.content_id, r.cohort): r.n for r in valid.groupBy("content_id", "cohort").agg(F.countDistinct("dw_d_id").alias("n")).collect()}
    assert set(approx) == set(exact)
    close = sum(1 for k, n in exact.items() if abs(approx[k] - n) <= 0.05 * n and approx[k] >= 1)
    assert close >= 0.95 * len(exact)
    q = measurement.approx_watch_time_quantiles(spark, root).collect()
    vals = {}
    for r in read_table(spark, root, "watch_events").where("watch_time is not null").select("content_id", "watch_time").collect():
        vals.setdefault(r.content_id, []).append(r.watch_time)
    for r in q:
        xs = sorted(vals[r.content_id])
        assert r.n == len(xs)
        for p, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            ranks = [i + 1 for i, x in enumerate(xs) if x == v]
            assert ranks and min(abs(k - p * len(xs)) for k in ranks) <= max(1.0, 0.01 * len(xs))


def test_small_cohorts_take_little_memory_for_their_reach(spark, tmp_path):
    """Buffers that grow with their devices, not one of a fixed size for each of the many cohorts."""
    events = spark.range(30_000).selectExpr("cast(id as string) dw_d_id", "cast(if(id < 20000, 0, id % 1000) as string) content_id", "60D watch_time",
                                            "timestamp'2024-01-01' timestamp")
    events.write.parquet(str(tmp_path / "watch_events.parquet"))
    spark.createDataFrame([], SCHEMAS["targeting_config"]).write.parquet(str(tmp_path / "targeting_config.parquet"))
    reach = measurement.approx_cohort_reach(spark, str(tmp_path))
    plan = reach._jdf.queryExecution().executedPlan().toString()
    assert "ObjectHashAggregate" in plan and "approx_count_distinct" not in plan
    found = {r.content_id: r.reach for r in reach.collect()}
    assert abs(found.pop("0") - 20_010) < 1000 and set(found.values()) == {10} and len(found) == 999
