"""Queries over the documents table: ``query(spark, root)`` applies one operator to all of it."""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelcast.llm.common import documents, labels, new_folder
from reelcast.llm.exact_dedup import exact_duplicates
from reelcast.llm.filter_audit import audit_filters
from reelcast.llm.line_quality import fit_line_quality, score_line_quality
from reelcast.llm.line_windows import repeated_spans
from reelcast.llm.mixing import mix_sources
from reelcast.llm.near_dedup import near_duplicates
from reelcast.llm.outliers import quality_rules
from reelcast.llm.packing import pack_documents
from reelcast.llm.pieces import decode_pieces, encode_pieces
from reelcast.llm.pseudonyms import pseudonymize
from reelcast.llm.token_files import read_token_files, with_checksums, write_token_files
from reelcast.llm.toxicity import fit_toxicity, score_toxicity
from reelcast.llm.word_runs import drop_repeated_runs


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Documents linked by at least 85 % of their three-word sequences, each with its group's smallest id."""
    return near_duplicates(documents(spark, root), width=3, percent=85)


def packed_pieces(spark: SparkSession, root: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 2,048 tokens."""
    return pack_documents(documents(spark, root), with_ids=False)


def exact_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Documents that are equal but for white space, each with the one of them that stays."""
    return exact_duplicates(documents(spark, root))


def token_file_index(spark: SparkSession, root: str) -> DataFrame:
    """Write all documents as token files, and list from those files where each document's ids lie."""
    path = new_folder(spark)
    write_token_files(documents(spark, root), path)
    return with_checksums(read_token_files(spark, path))


def mixed_documents(spark: SparkSession, root: str) -> DataFrame:
    """A training mix as large as the corpus, with sources weighted by the square root of their size."""
    return mix_sources(documents(spark, root), copy_column="copy")


def outlier_rules(spark: SparkSession, root: str) -> DataFrame:
    """Text statistics of every document, and whether they pass fixed limits and fit their language and source."""
    return quality_rules(documents(spark, root))


def without_repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Documents without passages of three or more lines, or of 50 or more words, that stand earlier in the corpus."""
    docs = documents(spark, root).select("doc_id", "text")
    return drop_repeated_runs(docs, repeated_spans(docs))


def pseudonymized_documents(spark: SparkSession, root: str) -> DataFrame:
    """Documents with pseudonyms for personal data. The key is taken from the job's settings, or is for one run only."""
    key = spark.conf.get("reelcast.pseudonym.key", None) or secrets.token_hex(32)
    return pseudonymize(documents(spark, root), key).select("doc_id", "text", "n_replaced")


def line_quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every document from labels of its lines."""
    docs = documents(spark, root)
    return score_line_quality(docs, fit_line_quality(docs, labels(spark, root)))


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document from its insulting and threatening clauses."""
    docs = documents(spark, root)
    return score_toxicity(docs, fit_toxicity(docs, labels(spark, root)))


def piece_digests(spark: SparkSession, root: str) -> DataFrame:
    """Encode and decode all documents with a SentencePiece model, and list the number and digest of ids and the text's digest."""
    encoded = encode_pieces(documents(spark, root)).withColumn("n_tokens", F.size("pieces").cast("long"))
    decoded = decode_pieces(encoded.withColumn("ids_sha256", F.sha2(F.array_join("pieces", ","), 256)))
    return decoded.select("doc_id", "n_tokens", "ids_sha256", F.sha2("text", 256).alias("decoded_sha256"))


def filter_interactions(spark: SparkSession, root: str) -> DataFrame:
    """What five text filters remove from each language in every order."""
    return audit_filters(spark, f"{root}/documents.parquet", labels(spark, root))
