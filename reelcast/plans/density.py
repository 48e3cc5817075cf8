"""Density jobs: classify targeting buckets, expand custom cohorts, drift and backtest."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.windows import each_with_each
from ..operators import density as dens
from ..operators import requests as req
from ..operators.targeting_config import attributes
from ..sources import sinks
from ..sources.tables import read_table
from .distribution import cohort_facts
from .params import next_day

HISTORY_DAYS = 15


def _history(facts: DataFrame, run_date: str, days: int = HISTORY_DAYS) -> DataFrame:
    """Reach per cohort tuple over the latest ``days`` fact dates strictly before the run date."""
    recent = (facts.where(F.col("cd") < run_date).select("cd").distinct()
              .orderBy(F.desc("cd")).limit(days))
    return (facts.join(recent, "cd", "left_semi")
            .groupBy("language", "platform", "city", "state", "cohort").agg(F.sum("reach").alias("reach")))


def _default_run_date(facts: DataFrame) -> str:
    last = facts.agg(F.max("cd")).first()[0]
    return next_day(last) if last else "1970-01-01"


def cohort_density_classes(spark: SparkSession, root: str, run_date: str | None = None,
                           facts_path: str | None = None, export: str | None = None,
                           drift_report: str | None = None) -> DataFrame:
    """Density class per cohort tuple over the last 15 fact days before the run date.

    With ``export`` the classes are written as JSON records with prefixed tags; with
    ``drift_report`` the drift against the previous run (one fact day earlier) is written.
    """
    facts = cohort_facts(spark, root, facts_path)
    day = run_date or _default_run_date(facts)
    config = attributes(read_table(spark, root, "targeting_config"))
    classes = dens.classify_density(_history(facts, day), config)
    if export:
        sinks.write_partition(dens.prefixed_tags(dens.rollup_to_buckets(classes, config), config),
                              export, "cd", day, fmt="json")
    if drift_report:
        prev = facts.where(F.col("cd") < day).agg(F.max("cd")).first()[0]
        if prev:
            baseline = dens.classify_density(_history(facts, prev), config)
            sinks.write_partition(dens.density_drift(classes, baseline), drift_report, "cd", day, fmt="json")
    return classes


def density_drift(spark: SparkSession, root: str, run_date: str | None = None, baseline_date: str | None = None,
                  facts_path: str | None = None) -> DataFrame:
    """Drift of today's density classes against the classes of a baseline run date.

    The baseline defaults to the run one history window (15 fact days) earlier.
    """
    facts = cohort_facts(spark, root, facts_path)
    day = run_date or _default_run_date(facts)
    if baseline_date is None:
        older = (facts.where(F.col("cd") < day).select("cd").distinct().orderBy(F.desc("cd"))
                 .limit(HISTORY_DAYS + 1).agg(F.min("cd")).first()[0])
        baseline_date = older or day
    config = attributes(read_table(spark, root, "targeting_config"))
    current = dens.classify_density(_history(facts, day), config)
    baseline = dens.classify_density(_history(facts, baseline_date), config)
    return dens.density_drift(current, baseline)


def density_backtest(spark: SparkSession, root: str, window_days: int = 7, facts_path: str | None = None) -> DataFrame:
    facts = cohort_facts(spark, root, facts_path)
    daily = facts.groupBy("cd", "language", "platform", "city", "state", "cohort").agg(F.sum("reach").alias("reach"))
    return dens.density_backtest(daily, window_days)


def enabled_custom_codes(spark: SparkSession, root: str, run_date: str | None = None) -> DataFrame:
    """Distinct enabled custom cohort codes C_<group>_<priority> of each request's latest snapshot."""
    before = next_day(run_date) if run_date else None
    snaps, _ = req.parse_snapshots(read_table(spark, root, "forecast_requests"), before)
    latest = req.latest_snapshot_per_request(snaps)
    codes = (latest.select(F.explode("r.customAudiences").alias("a"))
             .select(F.trim(F.col("a.customCohort")).alias("custom")).distinct()
             .where(~F.col("custom").endswith("_NA")))
    m = F.regexp_extract("custom", r"^C_([0-9]+)_([0-9]+)$", 0) != ""
    return codes.where(m).select(
        "custom", F.regexp_extract("custom", r"^C_([0-9]+)_([0-9]+)$", 1).cast("int").alias("code_group"),
        F.regexp_extract("custom", r"^C_([0-9]+)_([0-9]+)$", 2).cast("int").alias("code_priority"))


def custom_cohort_expansion(spark: SparkSession, root: str, run_date: str | None = None,
                            facts_path: str | None = None) -> DataFrame:
    """Each classified cohort once as is and once per enabled advertiser custom cohort code."""
    classes = cohort_density_classes(spark, root, run_date, facts_path).select(
        "language", "platform", "city", "state", "cohort", "density")
    codes = enabled_custom_codes(spark, root, run_date)
    expanded = each_with_each(classes, codes)
    plain = classes.select("*", F.lit(None).cast("string").alias("custom"), F.lit(None).cast("int").alias("code_group"),
                           F.lit(None).cast("int").alias("code_priority"))
    return plain.unionByName(expanded)
