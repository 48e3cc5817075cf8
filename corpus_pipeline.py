"""From raw documents to packed training sequences: ``run(spark, folder)``, or the stages one by one."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelcast.llm.common import documents, labels, stage
from reelcast.llm.exact_dedup import drop_exact_duplicates
from reelcast.llm.line_quality import drop_low_quality, fit_line_quality
from reelcast.llm.mixing import mix_sources
from reelcast.llm.near_dedup import drop_near_duplicates
from reelcast.llm.packing import pack_documents


def quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose lines read like those of documents labelled good."""
    return drop_low_quality(docs, fit_line_quality(docs, labels(spark, sf_dir)))


def exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that is equal but for white space."""
    return drop_exact_duplicates(docs)


def near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group linked by four fifths of their five-word sequences."""
    return drop_near_duplicates(docs)


def mixture(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents repeated or left out so that a source weighs the square root of its size, in random order."""
    return mix_sources(docs)


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids in pieces, each with its place in a sequence of 2,048. Earlier stages have filled the heap by now."""
    return pack_documents(docs, memory=100_000)


STAGES = [("quality", quality), ("exact_copies", exact_copies), ("near_copies", near_copies), ("mixture", mixture), ("packing", packing)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents below ``sf_dir``. Each reads what the one before has written."""
    docs = documents(spark, sf_dir)
    for _, step in STAGES[:-1]:
        docs = stage(step(spark, docs, sf_dir))
    return STAGES[-1][1](spark, docs, sf_dir)
