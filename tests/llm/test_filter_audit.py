"""The filter audit against all orders applied one document at a time."""

from collections import Counter
from itertools import permutations

from pyspark.sql import functions as F
from small_documents import COLUMNS

from reelcast.llm.common import documents, labels
from reelcast.llm.filter_audit import audit_filters, compare_orders, count_faults

BLANKS = " \t\n\v\f\r"


def _brute_force(docs, marks):
    """Rows of the audit, filter by filter."""
    first = {}
    for r in docs:
        if r.doc_id is not None:
            first[r.text or ""] = min(r.doc_id, first.get(r.text or "", r.doc_id))
    good, toxic = ({r.doc_id for r in marks if r.doc_id is not None and r[c] == 1} for c in ("quality", "toxic"))
    out, removed_by = Counter(), Counter()
    for r in docs:
        text = r.text or ""
        words = "".join(" " if c in BLANKS else c for c in text).split(" ")
        words = [w for w in words if w]
        fails = {f for f, failed in {
            "A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words), "C": 100 * sum("A" <= c <= "Z" for c in text) > 3 * len(text),
            "D": any(c in "#$%&*|" for c in text), "E": r.doc_id is not None and first[text] < r.doc_id}.items() if failed}
        part = r.lang or ""
        for order in permutations("ABCDE"):
            gone = False
            for step, f in enumerate(order, 1):
                at = (part, "".join(order), step)
                removed = f in fails and not gone
                out[at, "kept"] += not gone and not removed
                out[at, "removed"] += removed
                out[at, "redundant"] += f in fails and gone
                out[at, "unique_fails"] += fails == {f}
                out[at, "good_lost"] += removed and r.doc_id in good
                out[at, "toxic_lost"] += removed and r.doc_id in toxic
                removed_by[part, f] += removed
                gone |= removed
    names = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost"]
    return {(part, "".join(order), step): (*[out[(part, "".join(order), step), n] for n in names], removed_by[part, f])
            for part in {r.lang or "" for r in docs} for order in permutations("ABCDE") for step, f in enumerate(order, 1)}


def _rows(frame):
    return {(r.part, r.filter_order, r.step): (r.kept, r.removed, r.redundant, r.unique_fails, r.good_lost, r.toxic_lost, r.shapley)
            for r in frame.collect()}


def test_smaller_ids_that_come_later(spark, data_root, tmp_path):
    """Ids fall from file to file, so every file takes copies back. A second call with one more file goes on from the first."""
    docs, marks = documents(spark, data_root("odd")), labels(spark, data_root("odd"))
    source, work = str(tmp_path / "docs"), str(tmp_path / "work")
    cut = docs.agg(F.percentile("doc_id", 0.2)).first()[0]
    docs.where(F.col("doc_id") > cut).repartitionByRange(4, F.desc("doc_id")).write.parquet(source)
    count_faults(spark, source, marks, work, files_per_batch=1)
    docs.where(~(F.col("doc_id") > cut)).coalesce(1).write.mode("append").parquet(source)
    counts = count_faults(spark, source, marks, work, files_per_batch=1)
    assert _rows(compare_orders(counts)) == _brute_force(docs.collect(), marks.collect())


def test_odd_rows(spark, odd_documents, tmp_path):
    marks = spark.createDataFrame([(1, 1, 0), (6, 1, 1), (None, 1, 1), (9, None, None)], "doc_id long, quality int, toxic int")
    path = str(tmp_path / "odd")
    odd_documents.withColumn("mask", F.lit("clash")).write.parquet(path)
    assert _rows(audit_filters(spark, path, marks)) == _brute_force(odd_documents.collect(), marks.collect())


def test_empty_table(spark, tmp_path):
    path = str(tmp_path / "none")
    spark.createDataFrame([], COLUMNS).write.parquet(path)
    assert not audit_filters(spark, path, spark.createDataFrame([], "doc_id long, quality int, toxic int")).count()
