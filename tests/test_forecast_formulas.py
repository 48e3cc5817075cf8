"""Forecast formulas and error measures on small frames, with results worked out by hand (all values made up for the tests)."""

import datetime as dt

import pytest

from reelcast.operators import forecast as fc

MATCHES = ("tournament string, content_id string, free_actives double, free_rate double, free_wt double, free_sessions double, "
           "sub_actives double, sub_rate double, sub_wt double, sub_sessions double, match_length double, break_seconds double, ad_funded boolean")
#: 500 free viewers for 60 of 300 minutes and 400 paying ones for 150: 300 at any time.
MATCH = ("t", "m1", 1000.0, 0.5, 60.0, 2.0, 500.0, 0.8, 150.0, 3.0, 300.0, 2000.0, False)


def by(df, *keys):
    """Rows as a dictionary from their key columns to the others."""
    return {tuple(r[k] for k in keys): tuple(v for c, v in r.asDict().items() if c not in keys) for r in df.collect()}


def test_match_inventory_counts_prerolls_by_tier(spark):
    other = (*MATCH[:1], "m2", *MATCH[2:-1], True)
    got = by(fc.match_inventory(spark.createDataFrame([MATCH, other], MATCHES)), "tournament", "content_id")
    # 300 viewers x 2000 s / 10 s; sessions 500 x 2 + 400 x 3, or 900 x 3 where ads pay for free viewers.
    assert got == {("t", "m1"): (60000, 900, 2200), ("t", "m2"): (60000, 900, 2700), ("t", None): (120000, 1800, 4900)}


def test_scenarios_change_only_what_they_name(spark):
    scenarios = spark.createDataFrame([("as is", None, None, None), ("short", 150.0, None, None), ("funded", None, 1000.0, True)],
                                      "scenario string, match_length double, break_seconds double, ad_funded boolean")
    got = by(fc.forecast_scenarios(spark.createDataFrame([MATCH], MATCHES), scenarios), "scenario", "content_id")
    assert got == {("as is", "m1"): (60000, 900, 2200), ("short", "m1"): (120000, 900, 2200), ("funded", "m1"): (30000, 900, 2700)}


def test_tiers_split_by_watch_time_and_viewers(spark):
    df = spark.createDataFrame([("m", 1000, 100, 30.0, 10.0, 10.0, 70.0), ("empty", 50, 5, 0.0, 10.0, 0.0, 70.0)],
                               "content_id string, inventory long, reach long, free_viewers double, free_wt double, sub_viewers double, sub_wt double")
    # Watch time 300 to 700, viewers 30 to 10. Without viewers nothing is given out.
    assert by(fc.split_by_tier(df), "content_id", "tier") == {
        ("m", "free"): (300, 75), ("m", "paid"): (700, 25), ("empty", "free"): (0, 0), ("empty", "paid"): (0, 0)}


def test_bias_is_the_mean_residual_of_a_tier(spark):
    past = spark.createDataFrame([("a", 12.0, 10.0), ("a", 18.0, 10.0), ("a", None, 99.0), ("b", 5.0, 8.0)],
                                 "tier string, actual double, predicted double")
    new = spark.createDataFrame([("m1", "a", 100.0), ("m2", "b", 100.0), ("m3", "new", 100.0)], "content_id string, tier string, predicted double")
    assert by(fc.correct_bias(past, new), "content_id") == {
        ("m1",): ("a", 100.0, 5.0, 105.0), ("m2",): ("b", 100.0, -3.0, 97.0), ("m3",): ("new", 100.0, 0.0, 100.0)}


def test_base_follows_the_line_between_two_dates(spark):
    day = lambda n: dt.date(2024, 1, n)
    series = spark.createDataFrame([(day(1), 100, 10), (day(5), 140, None), (day(3), 999, 999)], "ds date, vv long, sub_vv long")
    rows = fc.extrapolate_base(series, "2024-01-01", "2024-01-05", ["2024-01-03", "2024-01-11"], ("vv", "sub_vv")).collect()
    values = {(next(v for v in r if isinstance(v, dt.date)), next(v for v in r if isinstance(v, str))): next(v for v in r if isinstance(v, float))
              for r in rows}
    assert values == pytest.approx({(day(3), "vv"): 120.0, (day(11), "vv"): 200.0})


def test_forecast_errors_leave_out_what_is_unknown(spark):
    df = spark.createDataFrame([("g", 100.0, 110.0), ("g", 200.0, 160.0), ("g", 0.0, 6.0), ("g", None, 5.0), ("zero", 0.0, 3.0)],
                               "group string, actual double, forecast double")
    got = by(fc.forecast_errors(df), "group")
    # Relative errors +10 % and -20 %; the total is 276 instead of 300, and 56 in all are off.
    assert got[("g",)] == pytest.approx((3, -0.05, 0.15, -0.08, 56 / 300))
    assert got[("zero",)] == (1, None, None, None, None)


def test_distributions_compare_shares(spark):
    schema = "group string, cohort string, value double"
    a = spark.createDataFrame([("g", "x", 30.0), ("g", "x", 30.0), ("g", "y", 40.0), ("h", "x", 1.0), ("same", None, 2.0)], schema)
    b = spark.createDataFrame([("g", "x", 3.0), ("g", "z", 1.0), ("same", None, 9.0)], schema)
    got = by(fc.compare_distributions(a, b), "group")
    # Shares 0.6, 0.4, 0 against 0.75, 0, 0.25.
    assert got[("g",)] == pytest.approx((0.45 / ((0.52 ** 0.5) * (0.625 ** 0.5)), 0.4, 0.8, 3))
    assert got[("h",)] == (None, 1.0, 1.0, 1) and got[("same",)] == pytest.approx((1.0, 0.0, 0.0, 1))
