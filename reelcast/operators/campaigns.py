"""Booked ad sets against measured ad opportunities: which rules match, and how much inventory is free or contested."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import placement
from ..functions.windows import attach_totals
from ..session import materialize
from .targeting_index import (PartIndex, attribute_bitmaps, count_keys, digits, named_values, per_part, rivals_per_key,
                              targeted_columns, targeting_rules, total, unpacked)


def _flights(ad_sets: DataFrame) -> DataFrame:
    """Enabled ad sets that are not deleted, with flight dates (null if invalid) and their goal."""
    return ad_sets.where("enabled and not coalesce(deleted, false)").select(
        "ad_set_id", "impression_target", F.col("start_date").try_cast("date").alias("first"), F.col("end_date").try_cast("date").alias("last")).distinct()


def _matched_keys(events: DataFrame, key: list[str], columns: list[str], rules: DataFrame) -> DataFrame:
    """How many distinct keys of ``events`` each ad set's rules match: ``ad_set_id``, ``n``."""
    index = materialize(attribute_bitmaps(events.select(*dict.fromkeys([*key, *columns])), key, columns, rules=rules, distinct=True))
    return per_part(index, rules, count_keys, "ad_set_id string, n long").groupBy("ad_set_id").agg(F.sum("n").alias("n"))


def campaign_availability(ad_sets: DataFrame, events: DataFrame) -> DataFrame:
    """Opportunities and reach that each ad set's rules match, those expected in its flight, and its goal's share of them."""
    rules = targeting_rules(ad_sets)
    columns = targeted_columns(rules, events)
    breaks = events.where("request_id is not null and break_id is not null")
    opportunities = _matched_keys(breaks, ["request_id", "break_id"], columns, rules).withColumnRenamed("n", "opportunities")
    reach = _matched_keys(events.where(~F.col("dw_d_id").rlike("^[0-]*$")), ["dw_d_id"], columns, rules).withColumnRenamed("n", "reach")
    days = F.when(F.col("last") >= F.col("first"), F.datediff("last", "first") + 1)
    rows = attach_totals(_flights(ad_sets).join(opportunities, "ad_set_id", "left").join(reach, "ad_set_id", "left"),
                         events.agg(F.count_distinct("cd").alias("_days")))
    rows = rows.withColumn("opportunities", F.coalesce("opportunities", F.lit(0))).withColumn(
        "expected", F.try_divide(F.col("opportunities"), F.col("_days")) * days)
    return rows.select("ad_set_id", "opportunities", F.coalesce("reach", F.lit(0)).alias("reach"), "expected",
                       F.try_divide(F.col("impression_target"), F.col("expected")).alias("goal_share"))


def _contention(index: pa.Table, ad_sets: pa.Table) -> pa.Table:
    """Opportunities of one part by day and placement, and the ad sets that compete for them."""
    part = PartIndex(index)
    rivals = rivals_per_key(part, ad_sets, "*day")
    rows = []
    for cell, bits in part.values("*cell").items():
        n = rivals[np.flatnonzero(unpacked(bits & part.last_of_key))]
        rows.append({"cell": cell, "opportunities": n.size, "unclaimed": int((n == 0).sum()), "contested": int((n > 1).sum()), "rivals": int(n.sum())})
    return pa.Table.from_pylist(rows, pa.schema([("cell", pa.string()), *[(c, pa.int64()) for c in _CONTENTION]]))


_CONTENTION = ["opportunities", "unclaimed", "contested", "rivals"]


def inventory_contention(ad_sets: DataFrame, events: DataFrame) -> DataFrame:
    """Per day and placement: opportunities that no ad set in flight can use, and those that several compete for."""
    live = F.coalesce(F.lower("content_type") == "sport_live", F.lit(False))
    kept = events.withColumn("placement", placement("ad_placement")).where(
        ~((F.col("placement") == "PREROLL") & live) & F.col("request_id").isNotNull() & F.col("break_id").isNotNull())
    rules = targeting_rules(ad_sets)
    columns = targeted_columns(rules, events)
    key = ["cd", "placement", "request_id", "break_id"]
    measures = {"*day": F.array_compact(F.array(F.unix_date(F.col("cd").try_cast("date")).cast("string"))),
                "*cell": F.array(F.to_json(F.struct("cd", "placement")))}
    index = materialize(attribute_bitmaps(kept.select(*dict.fromkeys([*key, *columns])), key, columns, measures, rules, distinct=True))
    flights = _flights(ad_sets).where("first <= last").groupBy("ad_set_id").agg(
        F.collect_set(F.struct(F.unix_date("first").alias("first"), F.unix_date("last").alias("last"))).alias("flights"))
    found = per_part(index, rules, _contention, f"cell string, {', '.join(f'{c} long' for c in _CONTENTION)}", flights)
    return found.groupBy(F.from_json("cell", "cd string, placement string").alias("cell")).agg(
        *[F.sum(c).alias(c) for c in _CONTENTION]).select(
        "cell.cd", "cell.placement", "opportunities", "unclaimed", "contested", (F.col("rivals") / F.col("opportunities")).alias("mean_ad_sets"))


def _lookup(index: pa.Table, ad_sets: pa.Table) -> pa.Table:
    """Users, breaks and slots of every ad set in one part of the index."""
    part = PartIndex(index)
    slots = part.values("*slots")
    rows = [{"ad_set_id": s["ad_set_id"], "users": part.keys(found).bit_count(), "breaks": found.bit_count(), "slots": total(slots, found)}
            for s, found in part.matches(ad_sets) if found]
    return pa.Table.from_pylist(rows, pa.schema([("ad_set_id", pa.string()), *[(c, pa.int64()) for c in ("users", "breaks", "slots")]]))


def sample_index(ad_sets: DataFrame, sample: DataFrame) -> DataFrame:
    """The index of sampled ad events for :func:`targeting_lookup`: values of every column that rules name, users and slots."""
    columns = targeted_columns(targeting_rules(ad_sets), sample)
    rows = sample.select(*dict.fromkeys(["adv_id", "break_slot_count", *columns]))
    return attribute_bitmaps(rows, ["adv_id"], columns, {"*slots": digits("break_slot_count")})


def targeting_lookup(ad_sets: DataFrame, index: DataFrame, scale: int) -> DataFrame:
    """Users, breaks and slots of every ad set from a stored index of a sample, times ``scale``. Ad sets without a match have 0."""
    rules = targeting_rules(ad_sets)
    found = per_part(named_values(index, rules), rules, _lookup, "ad_set_id string, users long, breaks long, slots long").groupBy("ad_set_id").agg(
        *[F.sum(c).alias(c) for c in ("users", "breaks", "slots")])
    return rules.select("ad_set_id").distinct().join(found, "ad_set_id", "left").select(
        "ad_set_id", *[(scale * F.coalesce(c, F.lit(0))).cast("long").alias(c) for c in ("users", "breaks", "slots")])


def targeting_demand(ad_sets: DataFrame, delivery: DataFrame) -> DataFrame:
    """What advertisers bought per combination of targeting rules and year: ad sets, impressions, their goals and seconds.

    ``combination`` lists an ad set's distinct rules in order, such as ``city=calder|platform!web``, so ad sets that target alike meet
    whatever the order, case or repetition of their rules; without rules it is empty. An ad set counts in the year of its first
    delivery. Test bookings, ad sets that delivered nothing and deliveries of ad sets that are no longer listed are left out.
    """
    rule = F.concat(F.lower(F.coalesce("r.attribute", F.lit(""))), F.when(F.col("r.rule_type") == "EXCLUDE", "!").otherwise("="),
                    F.lower(F.trim(F.coalesce("r.value", F.lit("")))))
    keys = (ad_sets.select("ad_set_id", F.explode("rules").alias("r")).where(F.col("r.rule_type").isin("INCLUDE", "EXCLUDE"))
            .groupBy("ad_set_id").agg(F.array_join(F.array_sort(F.collect_set(rule)), "|").alias("combination")))
    sets = ad_sets.where(~F.lower("name").contains("test")).select("ad_set_id", "impression_target", "creative_ms").distinct()
    delivered = delivery.groupBy("ad_set_id").agg(F.sum("impressions").alias("impressions"), F.substring(F.min("cd"), 1, 4).alias("year"))
    rows = delivered.join(sets, "ad_set_id").join(keys, "ad_set_id", "left")
    return rows.groupBy(F.coalesce("combination", F.lit("")).alias("combination"), "year").agg(
        F.count("*").alias("ad_sets"), F.sum("impressions").alias("impressions"), F.sum("impression_target").alias("impression_target"),
        F.sum(F.col("impressions") * F.col("creative_ms") / 1000).alias("impression_seconds"))
