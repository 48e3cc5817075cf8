"""Series forecasts, hidden periods and event uplift on made-up series with known answers, and held-out accuracy on the tables."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from reelcast.operators.audience import event_uplift
from reelcast.operators.series import forecast_series, holdout_errors
from reelcast.plans import forecasting

START = dt.date(2024, 1, 1)


def _series(spark, values, name="s"):
    return spark.createDataFrame([(name, START + dt.timedelta(i), float(v)) for i, v in enumerate(values)], "series string, ds date, y double")


def test_a_trend_that_bends_once(spark):
    """The slope changes once. The forecast keeps the last slope, and a flat noisy series keeps its level."""
    bent = [100.0] * 120 + [100.0 + 2 * i for i in range(1, 121)]
    noisy = [50 + (i * 7919 % 11) - 5 for i in range(240)]
    out = {(r.series, (r.ds - START).days): r for r in forecast_series(_series(spark, bent).union(_series(spark, noisy, "flat")), 60).collect()}
    assert out["s", 299].yhat == pytest.approx(100 + 2 * 180, rel=0.06)
    assert out["flat", 299].yhat == pytest.approx(50, abs=2) and out["flat", 299].trend == pytest.approx(out["flat", 0].trend, abs=1)


def test_hidden_values_change_nothing(spark):
    values = [20 + 5 * (i % 7 == 0) for i in range(200)]
    changed = [v if not 80 <= i < 100 else 900 for i, v in enumerate(values)]
    periods = spark.createDataFrame([("p", START + dt.timedelta(80), START + dt.timedelta(99)), ("none", dt.date(2030, 1, 1), dt.date(2030, 1, 2)),
                                     ("first", START, START + dt.timedelta(9))], "period string, first date, last date")
    got = {r.period: r for r in holdout_errors(_series(spark, values), periods).collect()}
    assert set(got) == {"p", "first"} and got["p"].days == 20 and got["p"].wape < 0.03 and got["p"].baseline_wape < 1e-9
    other = {r.period: r for r in holdout_errors(_series(spark, changed), periods).collect()}["p"]
    forecast = lambda r, sign: r.actual * (1 + sign * r.total_error)
    assert other.total_error == pytest.approx(1 - min(forecast(got["p"], s) for s in (1, -1)) / other.actual, abs=0.01)


def test_better_than_the_weekday_mean(spark, data_root):
    """Averaged over the tournaments and over rolling folds, errors stay below those of the same weekday's mean."""
    root = data_root("sf0.1")
    held = forecasting.tournament_holdout_backtest(spark, root).groupBy("series").agg(F.avg("wape").alias("w"), F.avg("baseline_wape").alias("b"), F.count("*").alias("n")).collect()
    assert {r.series for r in held} == {"vv", "sub_vv"}
    for r in held:
        assert r.n > 1 and r.w <= r.b, r


def test_known_uplift(spark):
    """The control doubles during the event; the segment doubles as well and gains 30 on top."""
    rows = [("free", START + dt.timedelta(i), 100 + (130 if 40 <= i < 50 else 0), 20 + (20 if 40 <= i < 50 else 0)) for i in range(60)]
    rows += [("new", START + dt.timedelta(45), 7, 1)]
    events = [("cup", START + dt.timedelta(40), START + dt.timedelta(49)), ("none", dt.date(2030, 1, 1), dt.date(2030, 1, 2))]
    got = event_uplift(spark.createDataFrame(rows, "segment string, ds date, actives long, control long"),
                       spark.createDataFrame(events, "event string, first date, last date")).collect()
    assert {(r.event, r.segment, r.uplift) for r in got} == {("cup", "free", 30.0), ("cup", "new", None)} and len(got) == 11
