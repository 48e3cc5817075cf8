"""Ad-opportunity events: pre-roll cohorts, placement series, enrichment, targeting codes, samples."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.hashing import SMALL_ID_MODULUS, in_sample, md5_prefix_int, valid_adv_id
from ..functions.text import carrier, device_model, device_platform, is_free_account_type, norm, placement, split_list

SAMPLE_MODULI = [4, 100, 300]

# Third-party audience codes: P or E followed by two characters from 0-9 and A-Z.
THIRD_PARTY_PATTERN = r"^[PE][0-9A-Z]{2}$"


def _first_item_lower(c: str):
    return F.lower(F.get(F.split(F.col(c), ",", -1), 0))


PREROLL_DIMS = ["gender", "age_bucket", "city", "state", "location_cluster", "pincode", "interest", "device_brand",
                "device_model", "language", "primary_sim", "data_sim", "platform", "os", "app_version",
                "subscription_type", "content_type", "content_genre"]


def live_prerolls(events: DataFrame) -> DataFrame:
    return events.where((F.lower("ad_placement") == "preroll") & (F.lower("content_type") == "sport_live"))


def preroll_cohorts(events: DataFrame, by: list[str] = ()) -> DataFrame:
    """Live pre-roll opportunities and distinct devices over eighteen normalised dimensions, and per column of ``by``."""
    lang = norm("content_language")
    dims = [
        _first_item_lower("demo_gender").alias("gender"),
        _first_item_lower("demo_age_range").alias("age_bucket"),
        F.lower("city").alias("city"), F.lower("state").alias("state"),
        F.lower("location_cluster").alias("location_cluster"), F.lower("pincode").alias("pincode"),
        F.lower("ibt").alias("interest"), F.lower("device_brand").alias("device_brand"),
        F.lower("device_model").alias("device_model"),
        F.when(lang.isNull() | (lang == ""), F.lit("unknown")).otherwise(lang).alias("language"),
        carrier("device_carrier").alias("primary_sim"),
        F.lower("device_network_data").alias("data_sim"), F.lower("device_platform").alias("platform"),
        F.lower("device_os_version").alias("os"), F.lower("device_app_version").alias("app_version"),
        F.lower("user_account_type").alias("subscription_type"), F.lower("content_type").alias("content_type"),
        F.lit("cricket").alias("content_genre"),
    ]
    return live_prerolls(events).select(*by, *dims, "dw_d_id").groupBy(*by, *PREROLL_DIMS).agg(
        F.count("dw_d_id").alias("inventory"), F.countDistinct("dw_d_id").alias("reach"))


def placement_inventory(events: DataFrame) -> DataFrame:
    """Daily series per placement: distinct breaks and requests per content, summed over contents."""
    p = placement("ad_placement")
    rows = events.withColumn("placement", p).where(
        ~((F.col("placement") == "PREROLL") & F.coalesce(F.lower("content_type") == "sport_live", F.lit(False))))
    per_content = rows.groupBy("cd", "placement", "content_id").agg(
        F.count_distinct("request_id", "break_id").alias("inventory"),
        F.countDistinct("request_id").alias("requests"))
    return per_content.groupBy(F.to_date("cd").alias("ds"), "placement").agg(
        F.sum("inventory").alias("y"), F.sum("requests").alias("requests"))


def preroll_inventory(events: DataFrame) -> DataFrame:
    """Pre-roll inventory, reach, requests, breaks and slots per content and subscription tier."""
    rows = events.where(F.upper("ad_placement") == "PREROLL").withColumn(
        "tier", F.when(is_free_account_type("user_account_type"), F.lit("free")).otherwise(F.lit("paid")))
    agg = rows.groupBy("content_id", "tier").agg(
        F.count(F.lit(1)).alias("inventory"), F.countDistinct("dw_d_id").alias("reach"),
        F.countDistinct("request_id").alias("requests"),
        F.count_distinct("request_id", "break_id").alias("breaks"),
        F.sum("break_slot_count").cast("bigint").alias("slots"))
    return (agg.withColumn("slots_per_break", F.try_divide(F.col("slots").cast("double"), F.col("breaks")))
            .withColumn("sessions_per_viewer", F.try_divide(F.col("breaks").cast("double"),
                                                            F.when(F.col("reach") > 0, F.col("reach")))))


def catalogue_union(ondemand: DataFrame, live: DataFrame) -> DataFrame:
    """On-demand and live catalogue rows as (contentid, showcontentid, primarygenre, title, channelname)."""
    od = ondemand.select("contentid", "showcontentid", "primarygenre", "title", "channelname").distinct()
    lv = live.select("contentid", F.lit(None).cast("string").alias("showcontentid"),
                     F.lit("cricket").alias("primarygenre"), "title", F.lit(None).cast("string").alias("channelname"))
    return od.unionByName(lv).distinct()


def enrich_with_catalogue(events: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Attach lower-cased genre, show, title and channel ('' when absent) to each event."""
    cat = catalogue.select(F.col("contentid").alias("content_id"), F.col("showcontentid").alias("_show"),
                           F.col("primarygenre").alias("_genre"), F.col("title").alias("_title"),
                           F.col("channelname").alias("_channel"))
    joined = events.join(cat, "content_id", "left")
    return (joined.withColumn("genre", F.coalesce(F.lower("_genre"), F.lit("")))
            .withColumn("show_id", F.coalesce(F.lower("_show"), F.lit("")))
            .withColumn("title", F.coalesce(F.lower("_title"), F.lit("")))
            .withColumn("channel", F.coalesce(F.lower("_channel"), F.lit("")))
            .drop("_show", "_genre", "_title", "_channel"))


def normalize_device(events: DataFrame) -> DataFrame:
    return (events.withColumn("carrier", carrier("device_carrier"))
            .withColumn("model", device_model("device_model"))
            .withColumn("platform", device_platform("device_platform")))


def extract_targeting(events: DataFrame, price_buckets: dict[str, str]) -> DataFrame:
    """Affluence, device-price, third-party and custom targeting codes from the segment lists."""
    tags = F.coalesce(split_list("user_segment"), F.array().cast("array<string>"))
    nccs = F.filter(tags, lambda t: t.startswith("NCCS_"))
    if price_buckets:
        mapping = F.create_map(*[x for kv in sorted(price_buckets.items()) for x in (F.lit(kv[0]), F.lit(kv[1]))])
        price = F.filter(F.transform(tags, lambda t: F.try_element_at(mapping, t)), lambda t: t.isNotNull())
    else:
        price = F.array().cast("array<string>")
    third = F.filter(tags, lambda t: t.rlike(THIRD_PARTY_PATTERN))
    customs = F.filter(F.coalesce(split_list("custom_tags"), F.array().cast("array<string>")),
                       lambda t: ~t.endswith("_NA"))

    def joined(arr):
        j = F.array_join(F.array_sort(F.array_distinct(arr)), ",")
        return F.when(j == "", F.lit("other")).otherwise(j)

    return (events.withColumn("nccs", joined(nccs)).withColumn("device_price", joined(price))
            .withColumn("third_party", joined(third)).withColumn("custom", joined(customs)))


def flag_samples(events: DataFrame) -> DataFrame:
    """Drop invalid advertising ids and flag the nested 1/4, 1/100 and 1/300 samples."""
    h = md5_prefix_int("adv_id")
    return (events.where(valid_adv_id("adv_id")).withColumn("_h", h)
            .withColumn("in_4", in_sample(F.col("_h"), 4))
            .withColumn("in_100", in_sample(F.col("_h"), 100))
            .withColumn("in_300", in_sample(F.col("_h"), 300)))


SAMPLE_ATTRIBUTES = ["genre", "language", "city", "state", "platform", "carrier", "model", "nccs",
                     "device_price", "third_party", "custom"]


def compact_samples(events: DataFrame, catalogue: DataFrame, price_buckets: dict[str, str]) -> DataFrame:
    """Nested samples at 1/4, 1/100 and 1/300, enriched, normalised and compacted.

    Each event is tagged with every rate it belongs to (at most three), so one aggregation
    compacts all samples together; identical user and targeting rows collapse into a count of
    breaks and slots.
    """
    flagged = flag_samples(events)
    rates = F.filter(F.array(*[F.when(F.col(f"in_{m}"), F.lit(m)) for m in SAMPLE_MODULI]), lambda x: x.isNotNull())
    sampled = flagged.withColumn("sample_rate", F.explode(rates))
    tagged = extract_targeting(enrich_with_catalogue(sampled, catalogue), price_buckets)
    rows = tagged.select(
        F.col("sample_rate").cast("int"), F.pmod(F.col("_h"), F.lit(SMALL_ID_MODULUS)).alias("user"),
        placement("ad_placement").alias("placement"), "content_id", "genre",
        F.lower("content_language").alias("language"), F.lower("city").alias("city"),
        F.lower("state").alias("state"), F.lower("device_platform").alias("platform"),
        carrier("device_carrier").alias("carrier"), device_model("device_model").alias("model"),
        "nccs", "device_price", "third_party", "custom", "break_slot_count")
    keys = ["sample_rate", "user", "placement", "content_id", *SAMPLE_ATTRIBUTES, "break_slot_count"]
    return rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("breaks")).withColumn(
        "slots", (F.col("break_slot_count") * F.col("breaks")).cast("bigint"))


INDEXED_ATTRIBUTES = ["placement", "content_id", *SAMPLE_ATTRIBUTES]


def build_postings(sample: DataFrame, attributes=INDEXED_ATTRIBUTES) -> tuple[DataFrame, DataFrame]:
    """Inverted index (attribute, value, row_id) and forward table (row_id, user, breaks, slots).

    The sample must carry a ``row_id`` that is unique within the index and fixed (materialised
    before use). Comma lists are split and each trimmed part is indexed; null and empty parts are not.
    """
    with_id = sample
    forward = with_id.select("row_id", "user", "breaks", "slots")
    stacked = with_id.select("row_id", F.explode(F.array(*[
        F.struct(F.lit(a).alias("attribute"), F.col(a).cast("string").alias("raw")) for a in attributes])).alias("kv"))
    postings = (stacked.select("row_id", "kv.attribute", F.explode(split_list(F.col("kv.raw"))).alias("value"))
                .where(F.col("value").isNotNull() & (F.col("value") != ""))
                .select("attribute", "value", "row_id").distinct())
    return postings, forward


def posting_bitmaps(postings: DataFrame) -> DataFrame:
    """Postings packed for storage: one bitmap of row ids per attribute value and block of 32,768 rows.

    A value that most rows have is spread over its blocks.
    """
    return postings.groupBy("attribute", "value", F.bitmap_bucket_number("row_id").alias("block")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("row_id")).alias("rows"))
