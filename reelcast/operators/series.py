"""Daily series forecasts as a penalised additive regression, fitted for many series at once.

The model follows the additive form of Taylor and Letham (2018): a piecewise-linear trend with
hinge terms at changepoints, Fourier terms for weekly and yearly seasons, and indicators for
event days. An L1 penalty on the slope and its changes leaves the trend flat unless the data bend it,
and seasons are shrunk; both penalties grow with the noise of a series. The design matrix is kept in long form
(series, ds, term, x); the normal equations X'X and X'y are Spark aggregations per series, so the
only per-series Python work is solving a small p x p system in ``applyInPandas``.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

N_CHANGEPOINTS = 10
CHANGEPOINT_RANGE = 0.8
WEEKLY_ORDER = 3
YEARLY_ORDER = 5
FIRST_WEEKLY_TERM = 2 + N_CHANGEPOINTS
FIRST_YEARLY_TERM = FIRST_WEEKLY_TERM + 2 * WEEKLY_ORDER
FIRST_EVENT_TERM = FIRST_YEARLY_TERM + 2 * YEARLY_ORDER

#: A yearly season is fitted only to series that show it twice; in a shorter one it would pass for trend.
MIN_YEARLY_DAYS = 730


def _fixed_terms(t, day_number):
    terms = [F.struct(F.lit(0).alias("j"), F.lit(1.0).alias("x")), F.struct(F.lit(1).alias("j"), t.alias("x"))]
    for k in range(N_CHANGEPOINTS):
        c = CHANGEPOINT_RANGE * (k + 1) / (N_CHANGEPOINTS + 1)
        terms.append(F.struct(F.lit(2 + k).alias("j"), F.greatest(t - F.lit(c), F.lit(0.0)).alias("x")))
    j = 2 + N_CHANGEPOINTS
    for period, order in ((7.0, WEEKLY_ORDER), (365.25, YEARLY_ORDER)):
        for o in range(1, order + 1):
            ang = F.lit(2 * math.pi * o / period) * day_number
            terms.append(F.struct(F.lit(j).alias("j"), F.sin(ang).alias("x")))
            terms.append(F.struct(F.lit(j + 1).alias("j"), F.cos(ang).alias("x")))
            j += 2
    return F.array(*terms)


def _event_days(calendar: DataFrame | None) -> DataFrame | None:
    """(ds, j) for every day covered by an event's window: one term per event name, and one each that all single days and all ranges share.

    An event that has not been seen yet then moves the series as others have.
    """
    if calendar is None:
        return None
    lasting = F.coalesce("lower_window", F.lit(0)) + F.coalesce("upper_window", F.lit(0)) > 0
    calendar = calendar.unionByName(calendar.withColumn("holiday", F.when(lasting, " any range").otherwise(" any day")))
    names = calendar.select("holiday").distinct().withColumn(
        "j", F.row_number().over(Window.orderBy("holiday")) + F.lit(FIRST_EVENT_TERM - 1))
    days = calendar.select("holiday", F.explode(F.sequence(
        F.date_sub("ds", F.coalesce("lower_window", F.lit(0))), F.date_add("ds", F.coalesce("upper_window", F.lit(0))))).alias("ds"))
    return days.join(names, "holiday").select("ds", F.col("j").cast("int").alias("j")).distinct()


def design(points: DataFrame, scales: DataFrame, events: DataFrame | None) -> DataFrame:
    """Long design rows (series, ds, j, x) for the given (series, ds) points."""
    p = points.join(scales, "series")
    t = F.datediff("ds", "_t0") / F.col("_span")
    dn = F.datediff("ds", F.lit("1970-01-01").cast("date")).cast("double")
    fixed = (p.select("series", "ds", "_span", F.explode(_fixed_terms(t, dn)).alias("term"))
             .where((F.col("term.j") < FIRST_YEARLY_TERM) | (F.col("_span") >= MIN_YEARLY_DAYS))
             .select("series", "ds", F.col("term.j").alias("j"), F.col("term.x").alias("x")))
    if events is None:
        return fixed
    ev = points.select("series", "ds").join(events, "ds").select("series", "ds", "j", F.lit(1.0).alias("x"))
    return fixed.unionByName(ev)


#: How far slopes, seasons and event days usually go, in units of the series' mean. A slope is over the whole span.
TREND_SCALE, SEASON_SCALE, EVENT_SCALE = 0.02, 0.05, 10.0


def solve_penalised(a: np.ndarray, b: np.ndarray, total: float, n: float, scales: tuple[float, float, float]) -> np.ndarray:
    """Coefficients by coordinate descent on X'X, X'y and y'y of ``n`` days.

    Slope terms have a Laplace prior, seasons and events a normal one, so each penalty is the noise variance over the prior's scale. The
    variance is estimated anew in every pass.
    """
    trend, season, event = scales
    beta = np.linalg.lstsq(a, b, rcond=None)[0]
    for _ in range(2_000):
        before = beta.copy()
        noise = max((total - 2 * b @ beta + beta @ a @ beta) / n, 1e-9)
        for j in np.flatnonzero(np.diag(a)):
            rest = b[j] - a[j] @ beta + a[j, j] * beta[j]
            if j == 0:
                beta[j] = rest / a[j, j]
            elif j < FIRST_WEEKLY_TERM:
                beta[j] = np.sign(rest) * max(abs(rest) - noise / trend, 0) / a[j, j]
            else:
                beta[j] = rest / (a[j, j] + noise / (season if j < FIRST_EVENT_TERM else event) ** 2)
        if np.abs(beta - before).max() < 1e-8:
            break
    return beta


def _solver(scales: tuple[float, float, float]):
    def solve(pdf: pd.DataFrame) -> pd.DataFrame:
        rows = {kind: part for kind, part in pdf.groupby("kind")}
        p = int(pdf[["i", "j"]].max().max()) + 1
        a, b = np.zeros((p, p)), np.zeros(p)
        a[rows["xx"]["i"].to_numpy(int), rows["xx"]["j"].to_numpy(int)] = rows["xx"]["v"].to_numpy()
        b[rows["xy"]["i"].to_numpy(int)] = rows["xy"]["v"].to_numpy()
        beta = solve_penalised(a, b, float(rows["yy"]["v"].iloc[0]), a[0, 0], scales)
        return pd.DataFrame({"series": pdf["series"].iloc[0], "j": np.arange(p, dtype=np.int32), "beta": beta})
    return solve


def fit_series(s: DataFrame, events: DataFrame | None, scales: tuple[float, float, float]) -> tuple[DataFrame, DataFrame]:
    """Coefficients (series, j, beta) of every series (series, ds, y), and the spans and means they refer to."""
    spans = s.groupBy("series").agg(
        F.min("ds").alias("_t0"), F.greatest(F.datediff(F.max("ds"), F.min("ds")), F.lit(1)).cast("double").alias("_span"),
        F.max("ds").alias("_last"), F.greatest(F.avg(F.abs("y")), F.lit(1e-9)).alias("_ys"))
    x = design(s.select("series", "ds"), spans.select("series", "_t0", "_span"), events)
    ys = s.join(spans.select("series", "_ys"), "series").select("series", "ds", (F.col("y") / F.col("_ys")).alias("yn"))
    xtx = (x.alias("a").join(x.alias("b"), ["series", "ds"])
           .groupBy("series", F.col("a.j").alias("i"), F.col("b.j").alias("j"))
           .agg(F.sum(F.col("a.x") * F.col("b.x")).alias("v")).withColumn("kind", F.lit("xx")))
    xty = (x.join(ys, ["series", "ds"]).groupBy("series", F.col("j").alias("i"))
           .agg(F.sum(F.col("x") * F.col("yn")).alias("v")).withColumn("j", F.lit(0)).withColumn("kind", F.lit("xy")))
    yty = ys.groupBy("series").agg(F.sum(F.col("yn") * F.col("yn")).alias("v")).withColumns({"i": F.lit(0), "j": F.lit(0), "kind": F.lit("yy")})
    normal = xtx.unionByName(xty).unionByName(yty)
    return normal.groupBy("series").applyInPandas(_solver(scales), "series string, j int, beta double"), spans


def predict_series(points: DataFrame, beta: DataFrame, spans: DataFrame, events: DataFrame | None) -> DataFrame:
    """``yhat``, not below 0, and the parts it is the sum of before that, for (series, ds) points inside or outside the fitted span."""
    x = design(points, spans.select("series", "_t0", "_span"), events)
    part = F.col("x") * F.col("beta") * F.col("_ys")
    starts = {"trend": 0, "weekly": FIRST_WEEKLY_TERM, "yearly": FIRST_YEARLY_TERM, "events": FIRST_EVENT_TERM, "": 1 << 30}
    bounds = list(starts.items())
    parts = [F.coalesce(F.sum(F.when((F.col("j") >= a) & (F.col("j") < b), part)), F.lit(0.0)).alias(name)
             for (name, a), (_, b) in zip(bounds, bounds[1:])]
    return (x.join(beta, ["series", "j"]).join(spans.select("series", "_ys"), "series").groupBy("series", "ds")
            .agg(F.greatest(F.sum(part), F.lit(0.0)).alias("yhat"), *parts))


def _known(series: DataFrame) -> DataFrame:
    return series.where(F.col("y").isNotNull()).select("series", F.col("ds").cast("date").alias("ds"), F.col("y").cast("double").alias("y"))


def forecast_series(series: DataFrame, horizon: int = 365, calendar: DataFrame | None = None, trend_scale: float = TREND_SCALE,
                    season_scale: float = SEASON_SCALE, event_scale: float = EVENT_SCALE, interval_z: float = 1.96) -> DataFrame:
    """Fit every series (series, ds, y) and forecast ``horizon`` days past its last point.

    Returns (series, ds, y, yhat, yhat_lower, yhat_upper) for history and horizon; bounds are
    yhat +- z x the series' in-sample residual deviation. The series count people or slots, so none
    of the three goes below 0. ``trend``, ``weekly``, ``yearly`` and ``events`` are the parts that
    yhat is the sum of before that.
    """
    s = _known(series)
    events = _event_days(calendar)
    beta, spans = fit_series(s, events, (trend_scale, season_scale, event_scale))
    grid = spans.select("series", F.explode(F.sequence("_t0", F.date_add("_last", horizon))).alias("ds"))
    out = predict_series(grid, beta, spans, events).join(s, ["series", "ds"], "left")
    sigma = out.where(F.col("y").isNotNull()).groupBy("series").agg(
        F.coalesce(F.stddev_samp(F.col("y") - F.col("yhat")), F.lit(0.0)).alias("_sd"))
    return out.join(sigma, "series", "left").select(
        "series", "ds", "y", "yhat",
        F.greatest(F.col("yhat") - F.lit(interval_z) * F.col("_sd"), F.lit(0.0)).alias("yhat_lower"),
        (F.col("yhat") + F.lit(interval_z) * F.col("_sd")).alias("yhat_upper"), "trend", "weekly", "yearly", "events")


def holdout_errors(series: DataFrame, periods: DataFrame, calendar: DataFrame | None = None) -> DataFrame:
    """Score every series in each period (``period``, ``first``, ``last``) as if the period's values were unknown.

    Days before and after a period are known. All copies of the series, each with another gap, are fitted in one pass. ``baseline_wape`` is the
    weighted error of the mean of the known values on the same weekday, or of all if there are none.
    """
    s = _known(series)
    copies = s.join(F.broadcast(periods.select("period", "first", "last")), F.lit(True)).select(  # a short list of calendar periods
        F.to_json(F.struct("period", "series")).alias("copy"), "period", "series", "first", "last", "ds", "y",
        F.col("ds").between(F.col("first"), F.col("last")).alias("hidden"))
    inside, outside = copies.where("hidden"), copies.where("not hidden")
    known = outside.select(F.col("copy").alias("series"), "ds", "y")
    events = _event_days(calendar)
    beta, spans = fit_series(known, events, (TREND_SCALE, SEASON_SCALE, EVENT_SCALE))
    guess = predict_series(inside.select(F.col("copy").alias("series"), "ds"), beta, spans, events).select(F.col("series").alias("copy"), "ds", "yhat")
    weekday = outside.groupBy("copy", F.weekday("ds").alias("weekday")).agg(F.avg("y").alias("same_day"))
    overall = outside.groupBy("copy").agg(F.avg("y").alias("any_day"))
    rows = (inside.join(guess, ["copy", "ds"]).withColumn("weekday", F.weekday("ds")).join(weekday, ["copy", "weekday"], "left").join(overall, "copy"))
    error, plain = F.abs(F.col("yhat") - F.col("y")), F.abs(F.coalesce("same_day", "any_day") - F.col("y"))
    return rows.groupBy("period", "series", "first", "last").agg(
        F.count("*").alias("days"), F.sum("y").alias("actual"), F.avg(F.when(F.col("y") != 0, error / F.abs("y"))).alias("mape"),
        F.try_divide(F.sum(error), F.sum(F.abs("y"))).alias("wape"),
        F.try_divide(F.abs(F.sum("yhat") - F.sum("y")), F.sum("y")).alias("total_error"), F.try_divide(F.sum(plain), F.sum(F.abs("y"))).alias("baseline_wape"))


def rolling_origin_folds(series: DataFrame, initial: int = 270, step: int = 90, horizon: int = 90) -> DataFrame:
    """Fold table (series, fold, cutoff): the first cutoff after ``initial`` days, then every ``step`` days.

    A series too short for that has one fold, split in the same proportion.
    """
    span = series.groupBy("series").agg(F.min("ds").alias("_a"), F.datediff(F.max("ds"), F.min("ds")).alias("_days"))
    n_folds = F.floor((F.col("_days") - F.lit(initial) - F.lit(horizon)) / F.lit(step)).cast("int") + 1
    first = F.when(n_folds >= 1, F.lit(initial)).otherwise(
        F.floor(F.col("_days") * F.lit(initial / (initial + horizon)))).cast("int")
    return span.select(
        "series", F.explode(F.sequence(F.lit(0), F.greatest(n_folds, F.lit(1)) - 1)).alias("fold"), "_a",
        first.alias("_first")).select(
        "series", "fold", F.date_add("_a", F.col("_first") + F.col("fold") * step).alias("cutoff"))


def backtest_series(series: DataFrame, initial: int = 270, step: int = 90, horizon: int = 90,
                    calendar: DataFrame | None = None) -> DataFrame:
    """Rolling-origin backtest: every fold is its own series, all fitted in one pass; error per fold."""
    folds = rolling_origin_folds(series, initial, step, horizon)
    train = (series.join(folds, "series").where(F.col("ds") < F.col("cutoff"))
             .select(F.concat_ws("#", "series", F.col("fold").cast("string")).alias("series"), "ds", "y"))
    fc = forecast_series(train, horizon, calendar)
    key = folds.select(F.concat_ws("#", "series", F.col("fold").cast("string")).alias("_k"),
                       F.col("series").alias("_s"), "fold", "cutoff")
    actual = series.select(F.col("series").alias("_s"), "ds", F.col("y").alias("actual"))
    j = (fc.join(key, fc["series"] == key["_k"]).where(F.col("ds") >= F.col("cutoff"))
         .join(actual, ["_s", "ds"]))
    nz = F.col("actual") != 0
    return j.groupBy(F.col("_s").alias("series"), "fold", "cutoff").agg(
        F.count(F.lit(1)).alias("days"),
        F.avg(F.when(nz, F.abs(F.col("yhat") - F.col("actual")) / F.abs(F.col("actual")))).alias("mape"),
        F.try_divide(F.sum(F.abs(F.col("yhat") - F.col("actual"))), F.sum(F.abs(F.col("actual")))).alias("wape"),
        F.avg(F.col("yhat") - F.col("actual")).alias("bias"))


def splice_series(actual: DataFrame, forecast: DataFrame, cutover) -> DataFrame:
    """Actuals before the cutover date followed by forecasts from it on."""
    a = actual.where(F.col("ds") < F.lit(cutover).cast("date")).select("series", "ds", F.col("y").alias("value"),
                                                                       F.lit(False).alias("is_forecast"))
    f = forecast.where(F.col("ds") >= F.lit(cutover).cast("date")).select("series", "ds", F.col("yhat").alias("value"),
                                                                          F.lit(True).alias("is_forecast"))
    return a.unionByName(f)
