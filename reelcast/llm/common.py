"""Reading the document tables, staging intermediate tables, and column names that cannot clash."""

from __future__ import annotations

import ctypes
import uuid
from collections.abc import Iterator

import pyarrow as pa

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelcast.session import scratch_path, shuffles_removed

#: What separates words, and what exact copies may differ in: space, tab, line feed, vertical tab, form feed, return.
BLANKS = r"[\x20\x09-\x0D]"


def documents(spark: SparkSession, root: str) -> DataFrame:
    """The documents table below a data folder."""
    return spark.read.parquet(f"{root}/documents.parquet")


def labels(spark: SparkSession, root: str) -> DataFrame:
    """The quality and toxicity labels that cover part of the documents."""
    return spark.read.parquet(f"{root}/labels.parquet")


def fresh_name(df: DataFrame, base: str) -> str:
    """``base``, with underscores put before it until no column of ``df`` has that name."""
    taken = {c.lower() for c in df.columns}
    while base.lower() in taken:
        base = f"_{base}"
    return base


def new_folder(spark: SparkSession) -> str:
    """A folder that does not exist yet, below the shared checkpoint folder.

    Whatever is written there goes when the application ends.
    """
    path = scratch_path(spark, f"stage-{uuid.uuid4().hex}")
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark._jsc.hadoopConfiguration()).deleteOnExit(target)
    return path


def stage(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared folder and read it back.

    Later steps then neither repeat the work nor depend on what a lost executor held, and what was shuffled for it leaves the disk.
    """
    path = new_folder(df.sparkSession)
    with shuffles_removed(df.sparkSession):
        df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stage_by(df: DataFrame, column: str, buckets: int) -> DataFrame:
    """Like :func:`stage`, but rows with the same value in ``column`` lie in one of ``buckets`` groups of files.

    A join on ``column`` then leaves these rows where they are. Each task writes a file for every group that it has rows of, so this is
    for columns with few values in each partition. The table's name is dropped at once; the files stay until the application ends.
    """
    spark, name = df.sparkSession, f"stage_{uuid.uuid4().hex}"
    with shuffles_removed(spark):
        df.write.option("compression", "zstd").option("path", new_folder(spark)).bucketBy(buckets, column).saveAsTable(name, format="parquet")
    staged = spark.table(name)
    spark.sql(f"DROP TABLE {name}")
    return staged


def then_released(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same batches; after the last one, memory that this process has free goes back to the system.

    Python workers wait for further tasks beside the next step's workers, and would keep whatever they once held.
    """
    yield from batches
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only the GNU library has it
    if trim:
        trim(0)


def held_out(id_column: str):
    """Whether a document is kept from learning: one in five, by the CRC-32 of its id as text."""
    return F.coalesce(F.crc32(F.col(id_column).cast("string")) % 5 == 0, F.lit(False))
