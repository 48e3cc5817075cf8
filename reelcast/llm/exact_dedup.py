"""Exact copies, found by grouping digests.

Grouping stands in for merging sorted runs of digests: no run is sorted or merged here, and the result is the same. The
digests of a partition are its run. Up to ``fan_in`` runs are grouped in one step; with more, each step groups those of
``fan_in`` neighbouring partitions. Spark aggregates before it shuffles, so no task ever holds a large group of copies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelcast.llm.common import BLANKS, fresh_name, stage

#: Two texts are copies if all of these agree: the length and a second hash verify the digest.
DIGEST = ["sha", "check", "size"]


def digests(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row a document: its id, length in code points, and the digest of its text without white space."""
    text = F.coalesce(F.col(text_column), F.lit(""))
    bare = F.regexp_replace(text, f"{BLANKS}+", "")
    return (docs.select(F.col(id_column).alias("id"), F.char_length(text).alias("n_chars"), bare.alias("bare"))
            .select("id", "n_chars", F.unhex(F.sha2("bare", 256)).alias("sha"), F.xxhash64("bare").alias("check"),
                    F.octet_length("bare").alias("size")))


def merge_runs(rows: DataFrame, fan_in: int = 16) -> DataFrame:
    """The best document and the number of copies of each digest: ``DIGEST``, ``best``, ``copies``.

    ``rows`` holds digests with the ``run`` each lies in. The longest text is best, then the smallest id.
    """
    level = rows.select(*DIGEST, "run", F.lit(1).cast("long").alias("copies"),
                        F.struct((-F.col("n_chars")).alias("shorter"), F.col("id").isNull().alias("no_id"), "id").alias("best"))
    runs = (rows.agg(F.max("run")).first()[0] or 0) + 1
    while True:
        runs = -(-runs // fan_in)
        keys = DIGEST if runs == 1 else [*DIGEST, F.floor(F.col("run") / fan_in).cast("int").alias("run")]
        level = level.groupBy(*keys).agg(F.sum("copies").alias("copies"), F.min("best").alias("best"))
        if runs == 1:
            return level


def exact_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Group documents whose texts are equal once white space is deleted.

    One row for every row of ``docs``: the id, ``keep_id`` (of the group's longest text, then smallest id),
    ``group_size``, ``kept`` and ``text_sha256``. A null text counts as empty, and all empty texts are one group.
    Rows that repeat an id are copies of each other and share one verdict. A null id is kept only where no
    copy has an id.
    """
    rows = stage(digests(docs, id_column, text_column).withColumn("run", F.spark_partition_id()))
    groups = stage(merge_runs(rows))
    return (rows.join(groups, DIGEST)
            .select(F.col("id").alias(id_column), F.col("best.id").alias("keep_id"), F.col("copies").alias("group_size"),
                    F.col("id").eqNullSafe(F.col("best.id")).alias("kept"), F.lower(F.hex("sha")).alias("text_sha256")))


def drop_exact_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``docs`` with one row of every group of exact copies, in its own columns."""
    found = exact_duplicates(docs, id_column, text_column)
    key, sha = fresh_name(docs, "kept_id"), fresh_name(docs, "kept_sha")
    # An id can repeat, with the same text or another one, so the digest is part of what identifies a row.
    keep = found.where("kept").select(F.col(id_column).alias(key), F.unhex("text_sha256").alias(f"{sha}_of")).distinct()
    bare = F.regexp_replace(F.coalesce(F.col(text_column), F.lit("")), f"{BLANKS}+", "")
    marked = docs.withColumn(sha, F.unhex(F.sha2(bare, 256)))
    match = marked[id_column].eqNullSafe(keep[key]) & (marked[sha] == keep[f"{sha}_of"])
    return marked.join(keep, match, "left_semi").dropDuplicates([id_column, sha]).drop(sha)
