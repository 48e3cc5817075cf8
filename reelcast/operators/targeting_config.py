"""The targeting configuration: attributes, accepted values and value-to-bucket maps.

The configuration has one row per targeting attribute and a fixed size, so reading its few
values into the driver to build column expressions is bounded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEVICE_PRICE_ATTRIBUTE = "DevicePriceTag"


def value_map(config: DataFrame, attribute: str) -> DataFrame:
    """(value, bucket) rows of one attribute's value map."""
    return (config.where(F.col("tag_type") == attribute)
            .select(F.explode("value_map").alias("m"))
            .select(F.col("m.value").alias("value"), F.col("m.bucket").alias("bucket")))


def device_price_values(config: DataFrame) -> list[str]:
    """Tags that carry a device-price band, from the device-price value map."""
    return sorted({r["value"] for r in value_map(config, DEVICE_PRICE_ATTRIBUTE).collect() if r["value"] is not None})


def device_price_buckets(config: DataFrame) -> dict[str, str]:
    return {r["value"]: r["bucket"] for r in value_map(config, DEVICE_PRICE_ATTRIBUTE).collect()
            if r["value"] is not None}


def attributes(config: DataFrame) -> list[dict]:
    """All configuration rows as plain dicts, in tag order."""
    rows = config.orderBy("tag_order").collect()
    return [r.asDict(recursive=True) for r in rows]
