"""Column expressions for cleaning free-text keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spellings the viewing logs use for "no value".
MISSING_TEXT = ("", "na", "unknown language")

# Canonical viewing languages by leading characters of the lower-cased value, in match order.
LANGUAGE_PREFIXES = [
    ("hin", "hindi"), ("हिं", "hindi"), ("eng", "english"), ("tam", "tamil"), ("தமி", "tamil"),
    ("tel", "telugu"), ("kan", "kannada"), ("ben", "bengali"), ("mar", "marathi"), ("mal", "malayalam"),
]

# Carriers recognised inside a free-text carrier name, in priority order.
CARRIERS = ["bsnl", "vodafone", "vi", "idea", "airtel", "jio"]

# Placements reported on their own; everything else folds into OTHERS.
NAMED_PLACEMENTS = ["BILLBOARD_HOME", "SKINNY_HOME", "PREROLL", "MIDROLL"]

PAID_STATUSES = ["active", "cancelled", "graceperiod"]


def norm(c: Column | str) -> Column:
    """Trimmed, lower-cased text."""
    return F.lower(F.trim(F.col(c) if isinstance(c, str) else c))


def null_if_missing(c: Column, missing=MISSING_TEXT) -> Column:
    """Null when the (already normalised) value is null or one of the missing spellings."""
    return F.when(c.isNull() | c.isin(*missing), F.lit(None).cast("string")).otherwise(c)


def view_language(language: str = "language", audio_language: str = "audio_language") -> Column:
    """Viewing language: language, else audio language, else 'unknown'."""
    return F.coalesce(null_if_missing(norm(language)), null_if_missing(norm(audio_language)), F.lit("unknown"))


def canon_language(c: Column | str) -> Column:
    """Canonical language name by prefix; missing values become 'unknown', others pass through."""
    x = norm(c)
    expr = F.when(x.isNull() | x.isin(*MISSING_TEXT), F.lit("unknown"))
    for prefix, name in LANGUAGE_PREFIXES:
        expr = expr.when(x.startswith(prefix), F.lit(name))
    return expr.otherwise(x)


def carrier(c: Column | str) -> Column:
    """First known carrier contained in the lower-cased name, else 'other'."""
    x = F.lower(F.col(c) if isinstance(c, str) else c)
    expr = None
    for name in CARRIERS:
        cond = x.contains(name)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return F.coalesce(expr.otherwise(F.lit("other")), F.lit("other"))


def device_model(c: Column | str) -> Column:
    """Device model up to the first URL-encoded space."""
    return F.substring_index(F.col(c) if isinstance(c, str) else c, "%20", 1)


def device_platform(c: Column | str) -> Column:
    return F.regexp_replace(norm(c), "_", "")


def placement(c: Column | str) -> Column:
    """Upper-case placement if named, 'NULL' for null, else 'OTHERS'."""
    up = F.upper(F.col(c) if isinstance(c, str) else c)
    return (F.when(up.isNull(), F.lit("NULL"))
            .when(up.isin(*NAMED_PLACEMENTS), up)
            .otherwise(F.lit("OTHERS")))


def is_paid(status: Column | str) -> Column:
    """Paid subscription status; null and other statuses are free."""
    return F.coalesce(norm(status).isin(*PAID_STATUSES), F.lit(False))


def is_free_account_type(c: Column | str) -> Column:
    """Ad-event account type that marks a free user: null, '' or containing SUBSCRIBED_FREE."""
    x = F.col(c) if isinstance(c, str) else c
    return x.isNull() | (x == "") | x.contains("SUBSCRIBED_FREE")


def split_list(c: Column | str, sep: str = ",") -> Column:
    """Comma (or other) list as an array of trimmed parts; null stays null."""
    x = F.col(c) if isinstance(c, str) else c
    return F.transform(F.split(x, sep, -1), lambda t: F.trim(t))


def sorted_set_text(arr: Column, sep: str = ",", empty: str | None = None) -> Column:
    """Distinct elements sorted ascending and joined; optionally a fixed text when empty."""
    joined = F.array_join(F.array_sort(F.array_distinct(arr)), sep)
    if empty is None:
        return joined
    return F.when(F.coalesce(F.size(arr), F.lit(0)) <= 0, F.lit(empty)).otherwise(
        F.when(joined == "", F.lit(empty)).otherwise(joined))


def flag_focal(c: Column | str, keywords: list[str], required_all: list[str] | None = None) -> Column:
    """True when the lower-cased text contains any keyword (and, if given, every required word)."""
    x = F.lower(F.col(c) if isinstance(c, str) else c)
    anyk = F.lit(False)
    for k in keywords:
        anyk = anyk | x.contains(k.lower())
    cond = anyk
    if required_all:
        every = F.lit(True)
        for k in required_all:
            every = every & x.contains(k.lower())
        cond = cond | every
    return F.coalesce(cond, F.lit(False))
