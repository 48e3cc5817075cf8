"""Audience tags: parse segment text, build the canonical cohort key and decode its parts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Short demographic codes and the tags they stand for.
SHORT_CODES = {
    "DF01": "FB_MALE_13-17",
    "DF02": "FB_MALE_18-24",
    "DF03": "FB_MALE_25-34",
    "DF04": "FB_MALE_35-44",
}

# Tag prefixes that take part in a cohort key.
COHORT_PREFIXES = ["NCCS_", "CITY_", "STATE_", "FMD00", "MMD00", "P_", "R_F", "R_M"]
# Substrings that mark a demographic tag.
GENDER_MARKERS = ["_MALE_", "_FEMALE_"]


def _c(c):
    return F.col(c) if isinstance(c, str) else c


def segment_tags(text: Column | str) -> Column:
    """Tags of a segment text: a JSON list's elements, or a JSON object's ``data`` list.

    An object without ``data`` gives no tags; null, '' and anything that is not a JSON list or
    object give null.
    """
    s = _c(text)
    as_list = F.from_json(s, "array<string>")
    is_object = F.json_object_keys(s).isNotNull()
    data = F.from_json(s, "struct<data:array<string>>").getField("data")
    return (F.when(as_list.isNotNull(), as_list)
            .when(is_object, F.coalesce(data, F.array().cast("array<string>"))))


def comma_tags(text: Column | str) -> Column:
    """Tags of a comma-separated list, trimmed; null stays null."""
    return F.transform(F.split(_c(text), ",", -1), lambda t: F.trim(t))


def _expand(tag: Column) -> Column:
    expr = None
    for code, full in SHORT_CODES.items():
        expr = F.when(tag == code, F.lit(full)) if expr is None else expr.when(tag == code, F.lit(full))
    return expr.otherwise(tag)


def _kept(tag: Column, device_values: list[str]) -> Column:
    cond = F.lit(False)
    if device_values:
        cond = tag.isin(*device_values)
    for p in COHORT_PREFIXES:
        cond = cond | tag.startswith(p)
    for m in GENDER_MARKERS:
        cond = cond | tag.contains(m)
    return F.coalesce(cond, F.lit(False))


def cohort_tags(tags: Column, device_values: list[str]) -> Column:
    """Expanded, filtered, distinct tags in ascending binary order (null when tags is null)."""
    expanded = F.transform(tags, _expand)
    kept = F.filter(expanded, lambda t: _kept(t, device_values))
    return F.array_sort(F.array_distinct(kept))


def cohort_key(tags: Column, device_values: list[str]) -> Column:
    """Canonical cohort key: kept tags joined with '|' ('' when none, null when tags is null)."""
    return F.array_join(cohort_tags(tags, device_values), "|")


def decode_cohort(key: Column, device_values: list[str]) -> dict[str, Column]:
    """Gender, age, affluence class and device-price tag of a cohort key.

    Each part comes from the first tag in key order that qualifies; missing parts are '' and all
    parts are null when the key is null.
    """
    parts = F.split(key, r"\|")
    demo = F.get(F.filter(parts, lambda t: t.contains("_MALE_") | t.contains("_FEMALE_")), 0)
    nccs = F.get(F.filter(parts, lambda t: t.startswith("NCCS_")), 0)
    if device_values:
        device = F.get(F.filter(parts, lambda t: t.isin(*device_values)), 0)
    else:
        device = F.lit(None).cast("string")
    gender = F.when(demo.contains("_FEMALE_"), F.lit("female")).when(demo.isNotNull(), F.lit("male"))
    age = F.substring_index(demo, "_", -1)
    nccs_value = F.substring(nccs, 6, 1000000)

    def part(value):
        return F.when(key.isNull(), F.lit(None).cast("string")).otherwise(F.coalesce(value, F.lit("")))

    return {"gender": part(gender), "age": part(age), "nccs": part(nccs_value), "device": part(device)}


SERVING_TAG_PREFIX = "SSAI::"


def serving_tag_pairs(c: Column | str) -> Column:
    """The distinct attribute and value pairs of a serving tag ``SSAI::attr:value|attr:value``; other texts have none.

    The first colon separates. Parts without one, or with nothing before or after it, are ignored.
    """
    x = _c(c)
    parts = F.when(x.startswith(SERVING_TAG_PREFIX), F.split(F.substring(x, len(SERVING_TAG_PREFIX) + 1, 1 << 20), r"\|"))
    parts = F.filter(F.coalesce(parts, F.array().cast("array<string>")), lambda p: p.rlike("(?s)^[^:]+:."))
    return F.array_distinct(F.transform(parts, lambda p: F.struct(
        F.substring_index(p, ":", 1).alias("attribute"), F.substring(p, F.locate(":", p) + 1, 1 << 20).alias("value"))))
