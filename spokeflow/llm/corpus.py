"""Corpus table reader and column expressions shared across operators."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``documents`` (doc_id, text, lang), ``embeddings`` (vec_id, embedding) or ``pages``
    (page_id, url, html) from ``data_dir``, including any extra columns."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def sanitize_text(text: Column | str = "text") -> Column:
    """Convert null to an empty string and invalid UTF-8 to replacement characters."""
    return F.make_valid_utf8(F.coalesce(text, F.lit("")))


def text_digest(text: Column | str) -> Column:
    """Hash text of any length to a 16-byte join key. Null is treated as an empty string."""
    return F.unhex(F.substring(F.sha2(sanitize_text(text), 256), 1, 32))


def document_key() -> Column:
    """Build a composite document join key that handles null and non-unique ids."""
    return F.struct(F.col("doc_id"), F.xxhash64(sanitize_text()).alias("text_hash"))


def with_document_key(documents: DataFrame) -> DataFrame:
    """Add a join ``key`` and nest the input columns in a ``row`` struct to avoid name collisions."""
    return documents.select(document_key().alias("key"), F.struct("*").alias("row"))
