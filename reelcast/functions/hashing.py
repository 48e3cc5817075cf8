"""Deterministic hashing of ids for sampling and pseudonymisation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SMALL_ID_MODULUS = 2147483645


def md5_prefix_int(c: Column | str) -> Column:
    """The first 15 hex digits of the MD5 of the UTF-8 text, read as a non-negative integer."""
    x = F.col(c) if isinstance(c, str) else c
    return F.conv(F.substring(F.md5(x), 1, 15), 16, 10).cast("bigint")


def in_sample(h: Column, modulus: int) -> Column:
    """Nested sample membership: moduli that divide each other give nested samples."""
    return F.pmod(h, F.lit(modulus)) == 1


def valid_adv_id(c: Column | str) -> Column:
    """Advertising id that is not null and not made only of zeros and dashes."""
    x = F.col(c) if isinstance(c, str) else c
    return x.isNotNull() & ~x.rlike("^[0-]*$")


def account_sample(c: Column | str, suffixes=("2", "a", "e", "8")) -> Column:
    """Account-consistent 25% sample by the last hex digit of the account id."""
    x = F.col(c) if isinstance(c, str) else c
    return F.coalesce(F.lower(F.substring(x, -1, 1)).isin(*suffixes), F.lit(False))
