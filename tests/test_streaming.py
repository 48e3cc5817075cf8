"""Streaming runners: restarted file streams give the same final result as the batch form."""

import os
import tempfile

from pyspark.sql import functions as F

from row_checks import assert_same_rows, rows_of_spark
from reelcast.operators.breaks import break_overlap_cleanup
from reelcast.sources.tables import read_table
from reelcast.streaming import watch as ws


def _write_chunks(df, folder, n=3):
    """Writer for chunk i of n ranges of receipt time (rows received together stay together)."""
    micros = F.unix_micros("received_at")
    q = df.select(F.percentile_approx(micros, [i / n for i in range(1, n)], 10000).alias("q")).first()["q"]
    edges = [None, *q, None]

    def write(i):
        part = df
        if edges[i] is not None:
            part = part.where(micros > edges[i])
        if edges[i + 1] is not None:
            part = part.where(micros <= edges[i + 1])
        part.coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, f"chunk_{i:03d}"))
    return write


def test_content_inventory_stream_restarts_without_double_counting(spark, data_root):
    root = data_root("sf0.001")
    events = read_table(spark, root, "watch_events")
    breaks = break_overlap_cleanup(read_table(spark, root, "break_log"))
    work = tempfile.mkdtemp(prefix="stream-test-")
    src, sink, ckpt = (os.path.join(work, x) for x in ("src", "sink", "ckpt"))
    os.makedirs(src)
    write = _write_chunks(events, src)
    write(0)
    write(1)
    ws.run_content_inventory_stream(spark, src + "/*/*.parquet", breaks, sink, ckpt)
    # A second run over the same files must not add anything; a new file is then picked up.
    ws.run_content_inventory_stream(spark, src + "/*/*.parquet", breaks, sink, ckpt)
    write(2)
    ws.run_content_inventory_stream(spark, src + "/*/*.parquet", breaks, sink, ckpt)
    streamed = ws.read_content_inventory(spark, sink)
    expected = ws.content_inventory_final(events, breaks)
    assert_same_rows(rows_of_spark(streamed.select(*expected.columns)), rows_of_spark(expected))


def test_ad_opportunity_stream_matches_batch(spark, data_root):
    root = data_root("sf0.001")
    events = read_table(spark, root, "ad_events")
    work = tempfile.mkdtemp(prefix="stream-test-")
    src, sink, ckpt = (os.path.join(work, x) for x in ("src", "sink", "ckpt"))
    os.makedirs(src)
    events.repartition(3).write.parquet(os.path.join(src, "part_000"))
    ws.run_ad_opportunity_stream(spark, src + "/*/*.parquet", sink, ckpt)
    ws.run_ad_opportunity_stream(spark, src + "/*/*.parquet", sink, ckpt)
    got = ws.read_ad_opportunities(spark, sink)
    expected = ws.ad_opportunities_final(ws.ad_opportunity_rows(events))
    assert_same_rows(rows_of_spark(got.select(*expected.columns)), rows_of_spark(expected))


def test_concurrency_stream_emits_closed_minutes(spark, data_root):
    root = data_root("sf0.001")
    events = read_table(spark, root, "watch_events")
    live = events.select("content_id").distinct()
    work = tempfile.mkdtemp(prefix="stream-test-")
    src, sink, ckpt = (os.path.join(work, x) for x in ("src", "sink", "ckpt"))
    os.makedirs(src)
    write = _write_chunks(events, src)
    write(0)
    write(1)
    ws.run_concurrency_stream(spark, src + "/*/*.parquet", live, sink, ckpt)
    early = {(r.content_id, r.minute) for r in ws.read_concurrency(spark, sink).collect()}
    write(2)
    ws.run_concurrency_stream(spark, src + "/*/*.parquet", live, sink, ckpt)
    expected = ws.concurrency_final(events, live).cache()
    assert_same_rows(rows_of_spark(ws.read_concurrency(spark, sink, ended=True).select(*expected.columns)), rows_of_spark(expected))
    # Without the end of the stream, exactly the minutes that the watermark has passed are there.
    newest = events.agg(F.max("timestamp")).first()[0]
    closed = expected.where(F.col("minute") + F.expr("INTERVAL 7260 SECONDS") <= F.lit(newest))
    emitted = ws.read_concurrency(spark, sink).select(*expected.columns)
    assert_same_rows(rows_of_spark(emitted), rows_of_spark(closed))
    assert early and early < {(r.content_id, r.minute) for r in emitted.collect()}


def _heartbeats(spark, rows):
    """Made-up heartbeats of one content: device, first and last second watched."""
    return rows.selectExpr("device as dw_d_id", "'c' as content_id", "timestamp_seconds(last) as timestamp", "last * 1000 as ts_occurred_ms",
                           "timestamp'2030-01-01' as received_at", "cast(last - first as double) as watch_time")


def test_concurrency_counts_a_device_once_per_minute(spark):
    live = spark.createDataFrame([("c",)], "content_id string")
    rows = [("a", 0, 200), ("a", 30, 90), ("a", 170, 241), ("a", 600, 660), ("b", 60, 120), ("b", 60, 120), ("b", 659, 661)]
    events = _heartbeats(spark, spark.createDataFrame(rows, "device string, first long, last long"))
    found = {r.m: r.devices for r in ws.concurrency_final(events, live).selectExpr("unix_seconds(minute) div 60 m", "devices").collect()}
    assert found == {0: 1, 1: 2, 2: 1, 3: 1, 4: 1, 10: 2, 11: 1}


def test_long_intervals_are_not_written_out_per_device(spark):
    """5,000 devices that report a year of viewing: 2.6 billion minutes, counted as 525,600."""
    live = spark.createDataFrame([("c",)], "content_id string")
    events = _heartbeats(spark, spark.range(5000).selectExpr("cast(id as string) device", "0L first", "365 * 86400L last"))
    found = ws.concurrency_final(events, live).agg(F.count("*"), F.min("devices"), F.max("devices")).first()
    assert tuple(found) == (525_600, 5000, 5000)
