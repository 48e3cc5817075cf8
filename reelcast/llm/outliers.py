"""Quality rules on text statistics: fixed limits first, then robust outliers for each language and source.

All of it is SQL expressions. The outlier test follows the minimum covariance determinant: find the three quarters
of a group whose statistics have the smallest covariance determinant, and measure every document by its
Mahalanobis distance from them. Junk cannot shift the estimate as long as it is less than a quarter of its group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelcast.llm.common import BLANKS, stage

#: A repeated window's position is kept in the lower bits of its hash.
_POSITION = 28

#: Statistics compared within a group, as logarithms: length, word length, and percentages of symbols, repeated words
#: and repeated lines. The second number is the least standard deviation assumed, since most documents have none of
#: the last three; it lets a good document repeat a passage.
FEATURES = {
    "x0": (lambda: F.log(F.greatest("n_words", F.lit(1))), 0.3),
    "x1": (lambda: F.log(F.greatest("word_chars", F.lit(1)) / F.greatest("n_words", F.lit(1))), 0.1),
    "x2": (lambda: F.log1p(100 * F.col("n_symbols") / F.greatest("word_chars", F.lit(1))), 0.3),
    "x3": (lambda: F.log1p(100 * F.col("n_repeat_words") / F.greatest("n_words", F.lit(1))), 0.9),
    "x4": (lambda: F.log1p(100 * F.col("n_dup_lines") / F.greatest("n_lines", F.lit(1))), 1.2),
}
#: Share of a group that the estimate rests on, and what its covariance is multiplied by to be that of all of a normal
#: sample in five dimensions.
CORE, CONSISTENCY = 0.75, 1.41
#: Squared distance that one in 100,000 of a normal sample exceeds.
LIMIT = 30.9


def _let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once a row, also where ``body`` uses it for every element."""
    return F.element_at(F.transform(F.array(value), body), 1)


def _repeat_words(words: Column) -> Column:
    """Words that lie in a run of three words found elsewhere in the same text."""
    upper = lambda v: F.shiftright(v, _POSITION)
    place = lambda v: v.bitwiseAND(F.lit((1 << _POSITION) - 1)).cast("int")

    def count(w: Column) -> Column:
        heads = F.slice(w, F.lit(1), F.greatest(F.size(w) - 2, F.lit(0)))
        windows = F.transform(heads, lambda x, i: F.shiftleft(F.xxhash64(x, F.get(w, i + 1), F.get(w, i + 2)), _POSITION)
                              .bitwiseOR(i.cast("long")))

        def same(a: Column, b: Column) -> Column:  # equal hashes are only a hint
            words_equal = [F.get(w, place(a) + k) == F.get(w, place(b) + k) for k in range(3)]
            return F.coalesce((upper(a) == upper(b)) & words_equal[0] & words_equal[1] & words_equal[2], F.lit(False))

        def repeated(s: Column) -> Column:
            return F.filter(s, lambda v, k: same(v, F.get(s, k + 1)) | same(v, F.get(s, k - 1)))

        found = _let(F.sort_array(windows), repeated)
        return F.size(F.array_distinct(F.flatten(F.transform(found, lambda v: F.array(place(v), place(v) + 1, place(v) + 2)))))

    return _let(words, count)


def text_statistics(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", group_columns=("lang", "source")) -> DataFrame:
    """Counts over whole texts: the id, the group columns, ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``,
    ``n_repeat_words`` and ``n_lines``. A null text has none."""
    text = F.coalesce(F.col(text_column), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    read = docs.select(F.col(id_column).alias("id"), *[F.col(c).alias(f"by{k}") for k, c in enumerate(group_columns)],
                       F.array_remove(F.split(text, f"{BLANKS}+"), "").alias("words"), lines.alias("lines"),
                       F.char_length(F.regexp_replace(text, f"{BLANKS}+", "")).cast("long").alias("word_chars"),
                       F.char_length(F.regexp_replace(text, "[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"))
    return read.select(
        "id", *[f"by{k}" for k in range(len(group_columns))], F.size("words").cast("long").alias("n_words"), "word_chars", "n_symbols",
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        _repeat_words(F.col("words")).cast("long").alias("n_repeat_words"), F.size("lines").cast("long").alias("n_lines"))


def _scales(estimate: DataFrame) -> DataFrame:
    """From means ``m0``.. and covariances ``c00``..: rows ``w00``.. that turn a difference into independent units."""
    n = len(FEATURES)
    for j in range(n):
        for i in range(j, n):
            rest = F.col(f"c{i}{j}") - sum((F.col(f"l{i}{k}") * F.col(f"l{j}{k}") for k in range(j)), F.lit(0.0))
            estimate = estimate.withColumn(f"l{i}{j}", F.sqrt(F.greatest(rest, F.lit(1e-9))) if i == j else rest / F.col(f"l{j}{j}"))
    for j in range(n):
        for i in range(j, n):
            row = F.lit(1.0) if i == j else -sum((F.col(f"l{i}{k}") * F.col(f"w{k}{j}") for k in range(j, i)), F.lit(0.0))
            estimate = estimate.withColumn(f"w{i}{j}", row / F.col(f"l{i}{i}"))
    spread = sum((F.log(f"l{i}{i}") for i in range(n)), F.lit(0.0))
    return estimate.select("cell", spread.alias("spread"), *[f"m{i}" for i in range(n)],
                           *[f"w{i}{j}" for i in range(n) for j in range(i + 1)])


def _distance() -> Column:
    """Squared Mahalanobis distance of a row that was joined with its group's estimate."""
    off = [F.col(f"x{j}") - F.col(f"m{j}") for j in range(len(FEATURES))]
    return sum((F.pow(sum((F.col(f"w{i}{j}") * off[j] for j in range(i + 1)), F.lit(0.0)), F.lit(2.0)) for i in range(len(FEATURES))),
               F.lit(0.0))


def smallest_covariance(rows: DataFrame, most_steps: int = 12) -> DataFrame:
    """Estimates of each ``cell`` of ``rows`` from the ``CORE`` of it with the smallest covariance determinant.

    Starts at medians and median deviations. Each step takes the nearest rows and estimates anew, which never raises the
    determinant; it ends when no cell's falls any more. Groups are reduced by partial aggregation, at any size.
    """
    names = list(FEATURES)
    floor = [least ** 2 for _, least in FEATURES.values()]
    middle = stage(rows.groupBy("cell").agg(*[F.percentile_approx(x, 0.5).alias(f"m{i}") for i, x in enumerate(names)]))
    away = rows.join(middle, "cell").groupBy("cell").agg(
        *[F.first(f"m{i}").alias(f"m{i}") for i in range(len(names))],
        *[F.percentile_approx(F.abs(F.col(x) - F.col(f"m{i}")), 0.5).alias(f"d{i}") for i, x in enumerate(names)])
    start = [(F.pow(1.4826 * F.col(f"d{i}"), F.lit(2.0)) + floor[i] if i == j else F.lit(0.0)).alias(f"c{i}{j}")
             for i in range(len(names)) for j in range(i + 1)]
    estimate = stage(_scales(away.select("cell", *[f"m{i}" for i in range(len(names))], *start)))
    spread = None
    for _ in range(most_steps):
        near = rows.join(estimate, "cell").withColumn("distance", _distance())
        edges = stage(near.groupBy("cell").agg(F.percentile_approx("distance", CORE, 1000).alias("edge")))
        core = near.join(edges, "cell").where("distance <= edge")
        moments = core.groupBy("cell").agg(
            *[F.avg(x).alias(f"m{i}") for i, x in enumerate(names)],
            *[(CONSISTENCY * F.covar_pop(f"x{i}", f"x{j}") + (floor[i] if i == j else 0.0)).alias(f"c{i}{j}")
              for i in range(len(names)) for j in range(i + 1)])
        estimate = stage(_scales(moments))
        before, spread = spread, estimate.agg(F.sum("spread")).first()[0]
        if before is not None and spread is not None and before - spread < 1e-3 * max(1.0, abs(before)):
            break
    return estimate


def quality_rules(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", group_columns=("lang", "source"),
                  least_group: int = 200) -> DataFrame:
    """Judge documents by their text statistics.

    One row for every row of ``docs``: the id, the counts of ``text_statistics``, ``base_failed`` (fewer than 50 words, or
    over half of them in repeated runs of three), ``distance`` (squared, from the documents of the same language and
    source; null if the base rules failed) and ``kept``. Sources with fewer than ``least_group`` documents of a language are
    judged together. A null in a group column is a value like any other.
    """
    rows = text_statistics(docs, id_column, text_column, group_columns)
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    rows = stage(rows.withColumn("base_failed", failed).withColumns({x: make() for x, (make, _) in FEATURES.items()}))
    by = [c for c in rows.columns if c.startswith("by")]
    fine = F.to_json(F.struct(*by))
    large = stage(rows.where("not base_failed").groupBy(fine.alias("own")).count().where(F.col("count") >= least_group).select("own"))
    judged = (rows.where("not base_failed").withColumn("fine", fine).join(large, F.col("fine") == F.col("own"), "left")
              .withColumn("cell", F.coalesce("own", F.to_json(F.struct(by[0])))))
    judged = stage(judged.drop("fine", "own"))
    judged = judged.join(smallest_covariance(judged), "cell").withColumn("distance", _distance())
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]
    verdict = judged.select("id", *counts, "distance", (F.col("distance") <= LIMIT).alias("kept"))
    rest = rows.where("base_failed").select("id", *counts, F.lit(None).cast("double").alias("distance"), F.lit(False).alias("kept"))
    return verdict.union(rest).withColumnRenamed("id", id_column)
