"""How tests make a documents table from texts."""

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


def table(spark, texts, lang="en", source="a"):
    """Documents with the given texts, numbered from 0, in three partitions."""
    rows = [(i, t, lang, source, None if t is None else len(t)) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, COLUMNS).repartition(3)
