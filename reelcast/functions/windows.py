"""Global ranks and running sums that do not funnel a table through one task.

An unpartitioned window moves every row to a single task. These helpers range-partition the
rows on the ordering, compute per-partition counts and sums (one small row per partition),
turn them into offsets, and finish the rank or running sum inside each partition. The ranged rows
are checkpointed with their partition number first: Spark samples the range boundaries anew each
time it plans them, so offsets and ranks must read the same written rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import materialize


def global_rank_and_running_sum(df: DataFrame, order: list[Column], value: str | None = None,
                                position: str = "position", running: str = "running",
                                partitions: int | None = None) -> DataFrame:
    """Add a 1-based ``position`` in the total ``order`` and, if ``value`` is given, a running sum."""
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = materialize(df.repartitionByRange(n, *order).withColumn("_pid", F.spark_partition_id()))
    stats = ranged.groupBy("_pid").agg(
        F.count(F.lit(1)).alias("_cnt"),
        *( [F.sum(value).alias("_sum")] if value else []))
    w_all = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = stats.select(
        "_pid",
        F.coalesce(F.sum("_cnt").over(w_all), F.lit(0)).alias("_cnt_off"),
        *( [F.coalesce(F.sum("_sum").over(w_all), F.lit(0)).alias("_sum_off")] if value else []))
    w = Window.partitionBy("_pid").orderBy(*order)
    out = ranged.join(F.broadcast(offsets), "_pid").withColumn(
        position, F.row_number().over(w) + F.col("_cnt_off"))
    if value:
        out = out.withColumn(running, F.sum(value).over(w.rowsBetween(Window.unboundedPreceding, 0))
                             + F.col("_sum_off"))
    return out.drop("_pid", "_cnt_off", *(["_sum_off"] if value else []))


def attach_totals(df: DataFrame, totals: DataFrame) -> DataFrame:
    """Attach the columns of a one-row aggregate to every row.

    The one-row side is joined on a constant key, so the plan is a broadcast equi join whose
    small side is a single row regardless of data size.
    """
    return df.withColumn("_one", F.lit(1)).join(F.broadcast(totals.withColumn("_one", F.lit(1))), "_one").drop("_one")


def each_with_each(large: DataFrame, small: DataFrame, parts: int = 64) -> DataFrame:
    """Every row of ``large`` beside every row of ``small``, for results that are defined as all combinations.

    Rows of ``large`` are dealt over ``parts`` keys and ``small`` is repeated for each, so the work is spread even where
    Spark measures ``small`` as too big to broadcast.
    """
    dealt = large.withColumn("_part", F.pmod(F.xxhash64(*large.columns), F.lit(parts)))
    copies = small.withColumn("_part", F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(parts - 1).cast("bigint"))))
    return dealt.join(copies, "_part").drop("_part")


def running_max_before(df: DataFrame, order_col: str, value: str, out: str = "prev_max",
                       partitions: int | None = None) -> DataFrame:
    """Add the maximum of ``value`` over all rows whose ``order_col`` is strictly smaller.

    Rows are grouped by the ordering value first (rows with equal order values see the same
    maximum), range-partitioned, and each partition adds the maximum of the partitions before it.
    """
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    groups = df.groupBy(order_col).agg(F.max(value).alias("_gmax"))
    ranged = materialize(groups.repartitionByRange(n, F.col(order_col)).withColumn("_pid", F.spark_partition_id()))
    stats = ranged.groupBy("_pid").agg(F.max("_gmax").alias("_pmax"))
    offsets = stats.select("_pid", F.max("_pmax").over(
        Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)).alias("_off"))
    w = Window.partitionBy("_pid").orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)
    per_group = (ranged.join(F.broadcast(offsets), "_pid")
                 .withColumn(out, F.greatest(F.max("_gmax").over(w), F.col("_off")))
                 .select(order_col, out))
    return df.join(per_group, order_col)


def top_per_key(df: DataFrame, keys: list[str], order: list[Column], n: int = 1) -> DataFrame:
    """The best ``n`` rows per key under a total order (ties broken by the order's later columns)."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= n).drop("_rn")


def share_of_total(df: DataFrame, partition: list[str], measure: str, out: str = "share") -> DataFrame:
    """Each row's measure divided by its partition's total (null when the total is 0)."""
    total = F.sum(measure).over(Window.partitionBy(*partition))
    return df.withColumn(out, F.try_divide(F.col(measure).cast("double"), F.when(total != 0, total)))


def rank_within(df: DataFrame, groups: list[str], order: list[Column], position: str = "position",
                count: str | None = None) -> DataFrame:
    """1-based position inside each group under ``order``, without a window per group.

    Rows are ranked once in the global order (groups first, then ``order``); a group's first
    global position comes from a per-group minimum, so a large group never sits in one task.
    """
    g = [F.col(c).asc() for c in groups]
    ranked = global_rank_and_running_sum(df, g + list(order), position="_gpos")
    firsts = ranked.groupBy(*groups).agg(F.min("_gpos").alias("_first"), F.count(F.lit(1)).alias("_cnt"))
    out = ranked.join(firsts, [ranked[c].eqNullSafe(firsts[c]) for c in groups]).select(
        ranked["*"], (F.col("_gpos") - F.col("_first") + 1).alias(position), F.col("_cnt"))
    out = out.drop("_gpos")
    return out.withColumnRenamed("_cnt", count) if count else out.drop("_cnt")
