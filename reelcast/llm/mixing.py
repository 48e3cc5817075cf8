"""Mixing sources to target weights by Poisson replication.

A document of a source whose target share is ``r`` times its present share is repeated ``r`` times on average.
The number of copies is read off the inverse of the Poisson distribution at a point that a seeded hash of the
document gives, so it needs no coordination, and a rerun or a lost task gives the same copies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from reelcast.llm.common import fresh_name, stage


def source_sizes(docs: DataFrame, source_column: str = "source", text_column: str = "text") -> DataFrame:
    """Characters of every source: ``source``, ``size``. An empty text counts as one character."""
    size = F.greatest(F.char_length(text_column), F.lit(1))
    return docs.groupBy(F.col(source_column).alias("source")).agg(F.sum(F.coalesce(size, F.lit(1))).alias("size"))


def tempered_weights(sizes: DataFrame, exponent: float = 0.5) -> DataFrame:
    """Weights between the present shares (exponent 1) and equal shares (exponent 0): ``source``, ``weight``."""
    return sizes.select("source", F.pow(F.col("size").cast("double"), F.lit(exponent)).alias("weight"))


def repetition_rates(sizes: DataFrame, weights: DataFrame) -> DataFrame:
    """Mean copies of a document of each source, for a mix as large as the input: ``source``, ``rate``.

    Sources without a weight get rate 0; weights of absent sources are left out of the total.
    """
    given = weights.select(F.col("source").alias("named"), "weight")
    both = sizes.join(given, F.col("source").eqNullSafe(F.col("named")), "left")
    both = both.select("source", "size", F.greatest(F.coalesce("weight", F.lit(0.0)), F.lit(0.0)).alias("weight"))
    all_size, all_weight = both.agg(F.sum("size"), F.sum("weight")).first()
    if not all_weight:
        return both.select("source", F.lit(0.0).alias("rate"))
    return both.select("source", (F.col("weight") / F.lit(all_weight) * F.lit(float(all_size)) / F.col("size")).alias("rate"))


def poisson_steps(rates: DataFrame) -> DataFrame:
    """The Poisson distribution of every source as ``source``, ``steps``: P(at most 0), P(at most 1), and so on.

    The list ends 12 standard deviations above the mean, where what is left is below double precision. Terms are
    summed as logarithms, so large rates do not underflow.
    """
    last = F.ceil(F.col("rate") + 12 * F.sqrt("rate") + 20)
    terms = rates.select("source", "rate", F.explode(F.sequence(F.lit(0).cast("long"), last)).alias("k"))
    upto = Window.partitionBy("source").orderBy("k")
    log_factorial = F.sum(F.log(F.greatest("k", F.lit(1)))).over(upto)
    mass = F.when(F.col("rate") > 0, F.exp(F.col("k") * F.log("rate") - F.col("rate") - log_factorial)).otherwise(
        (F.col("k") == 0).cast("double"))
    reached = terms.withColumn("mass", mass).withColumn("reached", F.sum("mass").over(upto))
    return reached.groupBy("source").agg(F.array_sort(F.collect_list("reached")).alias("steps"))


def mix_sources(docs: DataFrame, weights: DataFrame | None = None, seed: int = 0, id_column: str = "doc_id",
                source_column: str = "source", text_column: str = "text", copy_column: str | None = None) -> DataFrame:
    """Repeat or leave out documents so that sources meet their target weights, in a random global order.

    ``weights`` has ``source`` and ``weight`` (any scale, measured in characters); without it, the weights are the
    square roots of the sources' sizes. The columns of ``docs`` come back, with the number of the copy from 1 in
    ``copy_column`` if one is named. A null source is a source like any other. Repeated rows are replicated alike.
    """
    sizes = stage(source_sizes(docs, source_column, text_column))
    steps = stage(poisson_steps(repetition_rates(sizes, tempered_weights(sizes) if weights is None else weights)))
    name, list_name, copy = fresh_name(docs, "mix_source"), fresh_name(docs, "mix_steps"), fresh_name(docs, "mix_copy")
    steps = steps.select(F.col("source").alias(name), F.col("steps").alias(list_name))
    # The upper 53 bits of the hash, as a number from 0 up to but without 1.
    point = F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(id_column)), 11) / F.lit(float(2 ** 53))
    copies = F.size(F.filter(list_name, lambda reached: reached <= point))
    mixed = (docs.join(steps, docs[source_column].eqNullSafe(F.col(name)))
             .withColumn(copy, F.explode(F.when(copies > 0, F.sequence(F.lit(1), copies)).otherwise(F.array().cast("array<int>")))))
    order = F.xxhash64(F.lit(seed + 1), F.col(id_column), F.col(copy))
    place = fresh_name(mixed, "mix_place")
    mixed = mixed.withColumn(place, order)
    mixed = mixed.repartition(place).sortWithinPartitions(place)
    return mixed.select(*[mixed[c] for c in docs.columns], *([F.col(copy).alias(copy_column)] if copy_column else []))
