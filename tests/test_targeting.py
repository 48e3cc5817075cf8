"""Targeting rules answered from the index against a direct filter of every event. The bookings are made up for the tests."""

import os
import time

from row_checks import shuffle_files

from reelcast.operators import targeting_index
from reelcast.operators.adevents import flag_samples
from reelcast.operators.campaigns import campaign_availability, inventory_contention
from reelcast.operators.targeting_index import PART_BLOCKS, attribute_bitmaps, count_keys, digits, per_part, targeting_rules, total, with_marks
from reelcast.plans.campaigns import build_targeting_index, targeting_index_lookup
from reelcast.sources.tables import SCHEMAS, read_table


def _matches(rules, row):
    def hit(rule):
        held = row[rule["attribute"]] if rule["attribute"] in row else None
        return held is not None and rule["value"] is not None and rule["value"].strip().lower() in [p.strip() for p in str(held).lower().split(",")]

    wanted = {}
    for rule in rules or []:
        if rule["rule_type"] == "INCLUDE":
            wanted[rule["attribute"]] = wanted.get(rule["attribute"], False) or hit(rule)
        elif rule["rule_type"] == "EXCLUDE" and hit(rule):
            return False
    return all(wanted.values())


def _expected(ad_sets, events):
    out = {}
    for s in ad_sets:
        if s["enabled"] and not s["deleted"]:
            found = [e for e in events if _matches(s["rules"], e)]
            out[s["ad_set_id"]] = (4 * len({e["adv_id"] for e in found}), 4 * len(found), 4 * sum(e["break_slot_count"] for e in found))
    return out


def _found(frame):
    return {r.ad_set_id: (r.users, r.breaks, r.slots) for r in frame.collect()}


def test_lookup_equals_a_direct_filter(spark, data_root):
    for name in ("sf0.001", "odd"):
        root = data_root(name)
        sets = [r.asDict(recursive=True) for r in read_table(spark, root, "ad_sets").collect()]
        sampled = [r.asDict() for r in flag_samples(read_table(spark, root, "ad_events")).where("in_4").collect()]
        found = _found(targeting_index_lookup(spark, root))
        assert found == _expected(sets, sampled) and any(v[1] for v in found.values())


def test_a_stored_index_answers_new_rules(spark, data_root, tmp_path):
    """Bookings made after the index was built: no rules, unknown columns, null values, and exclusions that empty the result."""
    root, index, later = data_root("sf0.001"), str(tmp_path / "index"), str(tmp_path / "later")
    build_targeting_index(spark, root, index)
    rule = lambda kind, attribute, value: {"rule_type": kind, "attribute": attribute, "value": value, "serving_tag": None}
    cases = {"all": [], "null": None, "platform": [rule("INCLUDE", "device_platform", " ANDROID "), rule("INCLUDE", "device_platform", "android")],
             "unknown": [rule("INCLUDE", "no_such_column", "x")], "no value": [rule("INCLUDE", "device_platform", None)],
             "nothing": [rule("INCLUDE", "device_platform", "web"), rule("EXCLUDE", "device_platform", "Web")],
             "other kind": [rule("BOOST", "device_platform", "web")], "not web": [rule("EXCLUDE", "device_platform", "web")]}
    sets = [{"ad_set_id": k, "rules": v, "enabled": True, "deleted": None, "name": k, "start_date": "", "end_date": ""} for k, v in cases.items()]
    spark.createDataFrame(sets, SCHEMAS["ad_sets"]).write.parquet(os.path.join(later, "ad_sets.parquet"))
    sampled = [r.asDict() for r in flag_samples(read_table(spark, root, "ad_events")).where("in_4").collect()]
    assert _found(targeting_index_lookup(spark, later, index)) == _expected(sets, sampled)


def test_dealt_out_events_leave_the_disk_once_indexed(spark, data_root, tmp_path):
    before = set(shuffle_files(spark))
    build_targeting_index(spark, data_root("sf0.001"), str(tmp_path / "index"))
    left = lambda: sum(size for file, size in shuffle_files(spark).items() if file not in before)
    for _ in range(50):  # they are removed in the background
        if not left():
            break
        time.sleep(0.2)
    assert not left()


def test_only_counts_leave_the_index(spark):
    """Bookings that match every event give one row per ad set and part of the index, not one per ad set and event."""
    sets = [{"ad_set_id": f"s{i}", "rules": [], "enabled": True, "impression_target": 10, "start_date": "2024-01-01", "end_date": "2024-01-02"}
            for i in range(50)]
    events = spark.range(5000).selectExpr("cast(id % 1000 as string) dw_d_id", "'web' device_platform")
    rules = targeting_rules(spark.createDataFrame(sets, SCHEMAS["ad_sets"]))
    index = attribute_bitmaps(events, ["dw_d_id"], ["device_platform"], rules=rules).cache()
    parts = index.selectExpr(f"(block - 1) div {PART_BLOCKS}").distinct().count()
    found = per_part(index, rules, count_keys, "ad_set_id string, n long").collect()
    assert len(found) == 50 * parts
    assert sum(r.n for r in found if r.ad_set_id == "s7") == 1000


def test_contention_counts_an_opportunity_once_per_ad_set(spark):
    """Rows of one opportunity may match different rules, and its day must lie in the flight."""
    rule = lambda value: {"rule_type": "INCLUDE", "attribute": "city", "value": value, "serving_tag": None}
    sets = [("both", [rule("a"), rule("b")], "2024-01-01", "2024-01-02"), ("b", [rule("b")], "2024-01-02", "2024-01-09"),
            ("invalid", [], "soon", "2024-01-09"), ("reversed", [], "2024-01-09", "2024-01-01")]
    sets = [{"ad_set_id": n, "rules": r, "enabled": True, "start_date": a, "end_date": b} for n, r, a, b in sets]
    events = [("2024-01-01", "r1", "a"), ("2024-01-01", "r1", "b"), ("2024-01-02", "r1", "b"), ("2024-01-02", "r2", "c"), ("2024-01-03", "r3", "a")]
    events = [{"cd": cd, "request_id": r, "break_id": "1", "city": c, "ad_placement": "midroll"} for cd, r, c in events]
    found = inventory_contention(*[spark.createDataFrame(rows, SCHEMAS[t]) for rows, t in ((sets, "ad_sets"), (events, "ad_events"))])
    assert {tuple(r) for r in found.collect()} == {("2024-01-01", "MIDROLL", 1, 0, 0, 1.0), ("2024-01-02", "MIDROLL", 2, 1, 1, 1.0),
                                                   ("2024-01-03", "MIDROLL", 1, 1, 0, 0.0)}


def test_slots_are_summed_from_their_digits(spark):
    """Also negative and missing numbers."""
    slots = [0, 1, 5, -3, None, 2**31 - 1, -2**31]
    rows = spark.createDataFrame([(s, i) for i, s in enumerate(slots)], "slots int, i int").select("i", digits("slots").alias("d")).collect()
    measure = {}
    for r in rows:
        for digit in r.d or []:
            measure[digit] = measure.get(digit, 0) | 1 << r.i
    assert total(measure, 2**len(slots) - 1) == sum(s or 0 for s in slots)
    assert total(measure, 0b1100) == 5 - 3


def test_ad_sets_are_not_written_for_every_part(spark):
    """They meet the parts of the index without a shuffle of the pairs."""
    sets = spark.createDataFrame([{"ad_set_id": "s", "rules": [], "enabled": True}], SCHEMAS["ad_sets"])
    rules = targeting_rules(sets)
    index = attribute_bitmaps(spark.range(10).selectExpr("cast(id as string) dw_d_id"), ["dw_d_id"], [], rules=rules)
    plan = per_part(index, rules, count_keys, "ad_set_id string, n long")._jdf.queryExecution().sparkPlan().toString()
    assert "CartesianProduct" in plan and "Exchange" not in plan.split("CartesianProduct")[0]


def test_events_are_dealt_out_without_their_texts(spark, monkeypatch):
    """Spaces, capitals, empty parts and nulls match as before, also when rules name too many values for that."""
    texts = [" A , b", "a,,c", "ab", "", None, "b ,a", "c  ,  d e"]
    values = ["a", "B ", "", None, "a,b", "d e", "z"]
    sets = [{"ad_set_id": f"{kind} {v}", "enabled": True, "start_date": "2024-01-01", "end_date": "2024-01-01",
             "rules": [{"rule_type": kind, "attribute": "city", "value": v, "serving_tag": None}]} for v in values for kind in ("INCLUDE", "EXCLUDE")]
    events = [{"cd": "2024-01-01", "request_id": f"r{k}", "break_id": "1", "dw_d_id": f"d{k}", "city": c} for k, c in enumerate(texts)]
    frames = [spark.createDataFrame(rows, SCHEMAS[t]) for rows, t in ((sets, "ad_sets"), (events, "ad_events"))]
    dealt, _ = with_marks(frames[1].select("dw_d_id", "city"), ["city"], targeting_rules(frames[0]))
    assert [kind for _, kind in dealt.dtypes] == ["string", "bigint"]
    expected = {s["ad_set_id"]: sum(_matches(s["rules"], e) for e in events) for s in sets}
    assert expected["INCLUDE a"] == 3 and expected["INCLUDE "] == 2
    for most in (124, 1):
        monkeypatch.setattr(targeting_index, "NAMED_IN_PLAN", most)
        found = {r.ad_set_id: (r.opportunities, r.reach) for r in campaign_availability(*frames).collect()}
        assert found == {k: (n, n) for k, n in expected.items()}
