import pytest
from pyspark.sql import functions as F

ODD = [
    (1, "The quick brown fox jumps over the lazy dog near the old mill", "en", "web"),
    (2, "the quick brown fox jumps over the lazy dog near the old mill", "en", "web"),
    (2, "the quick brown fox jumps over the lazy dog near the old mill", "en", "web"),
    (3, None, "en", None),
    (4, "", None, "books"),
    (5, " \t\n", "fr", "books"),
    (None, "un texte sans nom ▁ 😀\r\n", "fr", "news"),
    (6, "two words", "en", "news"),
    (7, "x" * 30_000, "en", "news"),
    (8, "le chat dort sur le lit " * 4_000, "fr", "news"),
]


@pytest.fixture()
def odd_docs(spark):
    """Made-up rows with nulls, repeats, empty and very long texts, and extra columns named like the jobs' own."""
    docs = spark.createDataFrame(ODD, "doc_id long, text string, lang string, source string")
    return docs.withColumns({c: F.lit("mine") for c in ("score", "copies", "row", "place", "bucket", "set_id", "size", "ids")})


@pytest.fixture()
def no_docs(odd_docs):
    return odd_docs.limit(0)
