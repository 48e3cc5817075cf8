"""An inverted index over ad events, and the targeting rules of booked ad sets answered from it.

Rows are dealt over parts by a key, such as the device, and rows with the same key stand next to each other. The index has one
bitmap of rows for every attribute value and block of 32,768 rows. The measures of the rows are bitmaps too: where a key's rows
begin, and each binary digit of a number. So an ad set's rows are found, and their distinct keys counted, by combining bitmaps
within a part. Only counts leave it: pairs of an ad set and an event are never written out, however many bookings there are.
Each part's task reads the bookings where they were written once; they are not copied for every part.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Callable, Iterable, Iterator
from functools import reduce
from itertools import accumulate, groupby
from operator import and_, itemgetter, or_

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .adevents import posting_bitmaps

BLOCK = 32_768
#: Blocks from one part's first to the next part's: ``monotonically_increasing_id`` gives each partition 2**33 row ids.
PART_BLOCKS = 2**33 // BLOCK
PART_ROWS = 2**18
#: Ad sets that stand in one row when they meet the parts.
SETS_IN_ROW = 50_000
#: Up to so many values that rules name, events are dealt out with a binary digit for each instead of their texts.
NAMED_IN_PLAN = 124

#: An attribute with one value that every row has. Ad sets without INCLUDE rules start from it. Names of measures begin with it.
EVERY_ROW = "*"
FIRST_OF_KEY = "*first"


def targeting_rules(ad_sets: DataFrame) -> DataFrame:
    """Distinct rules of enabled ad sets that are not deleted: ``ad_set_id``, ``include``, ``attribute``, ``value``.

    Values are trimmed and in lower case. Rules of other types than INCLUDE and EXCLUDE are left out.
    """
    sets = ad_sets.where("enabled and not coalesce(deleted, false)")
    rules = sets.select("ad_set_id", F.explode("rules").alias("r")).where(F.col("r.rule_type").isin("INCLUDE", "EXCLUDE")).select(
        "ad_set_id", (F.col("r.rule_type") == "INCLUDE").alias("include"), F.coalesce("r.attribute", F.lit("")).alias("attribute"),
        F.lower(F.trim("r.value")).alias("value"))
    every = sets.select("ad_set_id", F.lit(True).alias("include"), F.lit(EVERY_ROW).alias("attribute"), F.lit(EVERY_ROW).alias("value"))
    return rules.union(every).distinct()


def targeted_columns(rules: DataFrame, events: DataFrame) -> list[str]:
    """Columns of ``events`` that rules name."""
    return sorted({r[0] for r in rules.select("attribute").distinct().collect()} & set(events.columns))


def named_values(index: DataFrame, rules: DataFrame) -> DataFrame:
    """The rows of ``index`` whose attribute and value a rule names, and all measures."""
    every = rules.sparkSession.range(1).select(F.lit(EVERY_ROW).alias("_attribute"), F.lit(EVERY_ROW).alias("_value"))
    named = rules.select(F.col("attribute").alias("_attribute"), F.col("value").alias("_value")).union(every).distinct()
    measure = F.col("attribute").startswith(EVERY_ROW)
    asked = [F.when(measure, EVERY_ROW).otherwise(F.col(c)) == F.col(f"_{c}") for c in ("attribute", "value")]
    return index.join(named, asked, "left_semi")


def with_marks(events: DataFrame, attributes: list[str], rules: DataFrame) -> tuple[DataFrame, dict[str, Column]]:
    """``events`` with whole numbers in place of their ``attributes``, and the parts of each attribute that these stand for.

    A digit is set if the row has a part that a rule names, so few bytes are dealt out for each event. If rules name more parts than a
    plan should hold, the events stay as they are.
    """
    named = rules.where(F.col("attribute").isin(attributes) & ~F.col("value").contains(",")).select("attribute", "value").distinct()
    held = sorted(tuple(r) for r in named.limit(NAMED_IN_PLAN + 1).collect())
    if len(held) > NAMED_IN_PLAN:
        return events, {}
    others = [c for c in events.columns if c not in attributes]
    # A null has no part at all: without commas around it, nothing is found in it. Texts that are never null need less code for each digit.
    plain = events.select(*others, *[F.trim(F.lower(F.col(a).cast("string"))).alias(a) for a in attributes])
    spaced = {a: F.col(a).contains(" ,") | F.col(a).contains(", ") for a in attributes}
    parted = {a: F.when(spaced[a], F.regexp_replace(a, " *, *", ",")).otherwise(F.col(a)) for a in attributes}
    texts = plain.select(*others, *[F.coalesce(F.concat(F.lit(","), parted[a], F.lit(",")), F.lit("")).alias(a) for a in attributes])
    marks, parts = {}, {a: [] for a in attributes}
    for k, (a, value) in enumerate(held):
        word, digit = f"_marks{k // 62}", F.lit(1 << k % 62)
        marks.setdefault(word, []).append(F.shiftleft(F.col(a).contains(f",{value},").cast("long"), k % 62))
        parts[a].append(F.when(F.col(word).bitwiseAND(digit) != 0, F.lit(value)))
    return (texts.select(*others, *[reduce(Column.bitwiseOR, digits).alias(word) for word, digits in marks.items()]),
            {a: F.array_compact(F.array(*found).cast("array<string>")) for a, found in parts.items()})


def attribute_bitmaps(events: DataFrame, key: list[str], attributes: list[str], measures: dict[str, Column] | None = None,
                      rules: DataFrame | None = None, distinct: bool = False) -> DataFrame:
    """The index of ``events``: ``attribute``, ``value``, ``block`` and a bitmap ``rows``.

    A value is a part of a comma list, trimmed and in lower case. ``measures`` gives further values of each row as lists, by names that
    begin with ``*``. With ``rules``, only values that they name are indexed. With ``distinct``, repeated rows are indexed once.
    """
    parts = 16 + events.count() // PART_ROWS
    events, marked = (events, {}) if rules is None else with_marks(events, [a for a in attributes if a not in key], rules)
    # All columns order the rows, so a task that runs again numbers them alike.
    begins = F.row_number().over(Window.partitionBy(*key).orderBy(*events.columns)) == 1
    rows = events.repartition(parts, *key)
    rows = (rows.distinct() if distinct else rows).withColumn(FIRST_OF_KEY, begins).withColumn("row_id", F.monotonically_increasing_id() + 1)
    every = F.array(F.lit(EVERY_ROW))
    values = {a: F.split(F.lower(F.col(a).cast("string")), ",", -1) for a in attributes if a not in marked} | marked | {
        EVERY_ROW: every, FIRST_OF_KEY: F.when(F.col(f"`{FIRST_OF_KEY}`"), every)} | (measures or {})
    pairs = rows.select("row_id", F.inline(F.array(*[F.struct(F.lit(a).alias("attribute"), v.alias("parts")) for a, v in values.items()])))
    pairs = pairs.select("row_id", "attribute", F.explode("parts").alias("value")).withColumn("value", F.trim("value"))
    return posting_bitmaps(pairs if rules is None else named_values(pairs, rules))


class PartIndex:
    """The bitmaps of one part as whole numbers, whose bit ``i`` stands for row ``i``."""

    def __init__(self, table: pa.Table):
        self.held: dict[tuple[str, str], int] = {}
        for attribute, value, block, rows in zip(*[table[c].to_pylist() for c in ("attribute", "value", "block", "rows")]):
            bits = int.from_bytes(rows, "little") << (block - 1) % PART_BLOCKS * BLOCK
            self.held[attribute, value] = self.held.get((attribute, value), 0) | bits
        every = self.held.get((EVERY_ROW, EVERY_ROW), 0)
        self.n_rows = every.bit_length()
        self.last_of_key = self.held.get((FIRST_OF_KEY, EVERY_ROW), 0) >> 1 | (every + 1) >> 1
        self.others = every ^ self.last_of_key

    def values(self, attribute: str) -> dict[str, int]:
        return {v: bits for (a, v), bits in self.held.items() if a == attribute}

    def matches(self, ad_sets: pa.Table) -> Iterator[tuple[dict, int]]:
        """Each ad set and the rows that its rules match: a wanted value for each attribute with INCLUDE rules, and no excluded value."""
        for batch in ad_sets.to_batches(max_chunksize=1000):
            for ad_set in batch.to_pylist():
                wanted, barred = {}, 0
                for rule in ad_set["rules"]:
                    name = rule["attribute"]
                    bits = self.held.get((name, rule["value"]), 0)
                    if rule["include"]:
                        wanted[name] = wanted.get(name, 0) | bits
                    else:
                        barred |= bits
                found = reduce(and_, wanted.values())
                yield ad_set, found ^ (found & barred)

    def keys(self, rows: int) -> int:
        """The last row of every key that has one of ``rows``.

        Adding a key's other rows, all set, to those found carries into its last row if there are any.
        """
        return ((rows & self.others) + self.others | rows) & self.last_of_key


def unpacked(bits: int) -> np.ndarray:
    """The binary digits of a number, lowest first."""
    return np.unpackbits(np.frombuffer(bits.to_bytes((bits.bit_length() + 7) // 8, "little"), np.uint8), count=bits.bit_length(), bitorder="little")


def per_part(index: DataFrame, rules: DataFrame, answer: Callable[[pa.Table, pa.Table], pa.Table], schema: str,
             flights: DataFrame | None = None) -> DataFrame:
    """Rows of ``answer`` for each part of a stored ``index`` and all ad sets, with their ``rules`` and, if given, ``flights``."""
    blocks = index.agg(F.max("block")).first()[0] or 0
    sets = rules.where("ad_set_id is not null").groupBy("ad_set_id").agg(F.collect_list(F.struct("include", "attribute", "value")).alias("rules"))
    if flights is not None:
        sets = sets.join(flights, "ad_set_id")
    row = F.pmod(F.hash("ad_set_id"), F.lit(1 + rules.select("ad_set_id").distinct().count() // SETS_IN_ROW))
    booked = sets.groupBy(row.alias("row")).agg(F.collect_list(F.struct(*sets.columns)).alias("sets")).select("sets").coalesce(1)
    # The bitmaps are small but take long to combine, so their parts get tasks of their own.
    parts = index.withColumn("part", F.floor((F.col("block") - 1) / PART_BLOCKS)).repartition(max(2 * -(-blocks // PART_BLOCKS), 1), "part")
    parts = parts.groupBy("part").agg(F.collect_list(F.struct("attribute", "value", "block", "rows")).alias("bitmaps"))

    def answered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # All ad sets of a part come one after another.
        rows = ((batch.column("part")[k].as_py(), batch.column("bitmaps")[k], batch.column("sets")[k]) for batch in batches for k in range(batch.num_rows))
        for _, met in groupby(rows, itemgetter(0)):
            _, bitmaps, ad_sets = zip(*met)
            yield from answer(_table(bitmaps[:1]), _table(ad_sets)).to_batches()

    # Replicating reads the ad sets again for each part; a shuffle would write them as often.
    return parts.crossJoin(booked.hint("shuffle_replicate_nl")).mapInArrow(answered, schema)


def _table(lists: Iterable[pa.ListScalar]) -> pa.Table:
    """The structs in some lists as a table."""
    return pa.Table.from_batches([pa.RecordBatch.from_struct_array(x.values) for x in lists])


def count_keys(index: pa.Table, ad_sets: pa.Table) -> pa.Table:
    """Distinct keys among the rows that each ad set matches: ``ad_set_id``, ``n``."""
    part = PartIndex(index)
    found = [(s["ad_set_id"], part.keys(rows).bit_count()) for s, rows in part.matches(ad_sets) if rows]
    return pa.table({"ad_set_id": pa.array([f[0] for f in found], pa.string()), "n": pa.array([f[1] for f in found], pa.int64())})


def digits(number: str) -> Column:
    """The binary digits that are set in an int column, as a measure for :func:`total`."""
    return F.expr(f"transform(filter(sequence(0, 31), b -> bit_get({number}, b) = 1), b -> cast(b as string))")


def total(measure: dict[str, int], rows: int) -> int:
    """The sum of a measure of :func:`digits` over ``rows``. The last digit of an int is its sign."""
    return sum((rows & bits).bit_count() * (-1 if digit == "31" else 1) << int(digit) for digit, bits in measure.items())


def rivals_per_key(index: PartIndex, ad_sets: pa.Table, day: str) -> np.ndarray:
    """At the last row of every key, how many ad sets match one of its rows within their flights. ``day`` names the measure of days."""
    days = sorted((int(d), bits) for d, bits in index.values(day).items())
    dates, before = [d for d, _ in days], list(accumulate((bits for _, bits in days), or_, initial=0))
    rivals = np.zeros(index.n_rows, np.int32)
    for ad_set, rows in index.matches(ad_sets):
        spans = [before[bisect_right(dates, f["last"])] & ~before[bisect_left(dates, f["first"])] for f in ad_set["flights"]]
        found = index.keys(rows & reduce(or_, spans, 0))
        if found:
            start = (found & -found).bit_length() - 1
            rivals[start:found.bit_length()] += unpacked(found >> start)
    return rivals
