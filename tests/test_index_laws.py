"""Laws of the targeting index and samples, checked against direct filters."""

from pyspark.sql import functions as F

from reelcast.operators import adevents as ad
from reelcast.operators.targeting_config import device_price_buckets
from reelcast.session import materialize
from reelcast.sources.tables import read_table


def test_postings_equal_direct_filters(spark, data_root):
    root = data_root("sf0.01")
    events = read_table(spark, root, "ad_events")
    cat = ad.catalogue_union(read_table(spark, root, "ondemand_catalogue"), read_table(spark, root, "match_catalogue"))
    sample = ad.compact_samples(events, cat, device_price_buckets(read_table(spark, root, "targeting_config")))
    stable = materialize(sample.where("sample_rate = 4").withColumn("row_id", F.monotonically_increasing_id()))
    postings, forward = ad.build_postings(stable)
    rows = {r.row_id: r for r in stable.collect()}
    post = {}
    for p in postings.collect():
        post.setdefault((p.attribute, p.value), set()).add(p.row_id)
    for (attr, value), ids in post.items():
        direct = {rid for rid, r in rows.items()
                  if r[attr] is not None and value in [x.strip() for x in str(r[attr]).split(",")]}
        assert ids == direct, (attr, value)
    # Intersection of two postings: forward sums equal a direct filter on the sample.
    (a1, v1), (a2, v2) = sorted(post)[0], sorted(post)[-1]
    both = post[(a1, v1)] & post[(a2, v2)]
    fwd = {r.row_id: r for r in forward.collect()}
    assert sum(fwd[i].breaks for i in both) == sum(rows[i].breaks for i in both)


def test_samples_nest_and_are_consistent(spark, data_root):
    flagged = ad.flag_samples(read_table(spark, data_root("sf0.01"), "ad_events"))
    bad = flagged.where((F.col("in_300") & ~F.col("in_100")) | (F.col("in_100") & ~F.col("in_4"))).count()
    assert bad == 0
    per_id = flagged.groupBy("adv_id").agg(F.countDistinct("in_4", "in_100", "in_300").alias("n"))
    assert per_id.where("n > 1").count() == 0


def test_posting_bitmaps_hold_every_row_once(spark):
    ids = [0, 1, 32768, 32769, 1 << 33]
    postings = spark.createDataFrame([("platform", "web", i) for i in ids], "attribute string, value string, row_id long")
    packed = ad.posting_bitmaps(postings)
    assert packed.agg(F.sum(F.bitmap_count("rows"))).first()[0] == len(ids)
    assert packed.count() == packed.select("block").distinct().count() > 1
