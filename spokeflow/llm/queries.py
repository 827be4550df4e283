"""Queries that run each corpus operator with production settings on a table in a data directory.

Texts and token ids are reported as digests, so that two runs can be compared cheaply.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spokeflow.llm import (
    archive_reader,
    archive_writer,
    bpe,
    language,
    packing,
    term_search,
)
from spokeflow.llm.corpus import read_corpus_table
from spokeflow.llm.neighbors import nearest_neighbors
from spokeflow.llm.personal_data import find_personal_data
from spokeflow.llm.repeats import REPEAT_WORDS, extract_duplicate_spans
from spokeflow.llm.simhash import find_near_duplicate_groups
from spokeflow.llm.url_filter import ALLOW, BLOCK, UrlRule, classify_urls
from spokeflow.llm.word_encoder import ID_TYPE, resolve_tokenizer_path
from spokeflow.runtime.workspace import new_temp_location

# Vector searches use the rows whose id is a multiple of this stride as queries.
QUERY_STRIDE = 20
NUM_NEIGHBORS = 20

LANGUAGE_FOLDS = 5

# PII kinds that get their own count column.
COUNTED_KINDS = ("email", "ip", "card", "phone")

URL_RULES = (
    UrlRule(ALLOW, "org"),
    UrlRule(BLOCK, "example.org", "/es/"),
    UrlRule(BLOCK, "example.org", "/en/1"),
    UrlRule(ALLOW, "com", "/fr/"),
    UrlRule(BLOCK, "com", "/de/"),
)

ENCODING_TOKENIZER = "byte_bpe_50k.json"
PACKING_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT = 1


def repeated_text_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes in duplicate 400-byte substrings and hash the remaining text.

    ``n_passage_bytes`` counts the bytes in duplicate 50-word sequences, whether removed or not.
    """
    spans_df = extract_duplicate_spans(
        read_corpus_table(spark, data_dir, "documents"), marked_words=REPEAT_WORDS
    )
    passage_bytes = F.aggregate(
        "passages", F.lit(0), lambda acc, x: acc + (x["end"] - x["start"])
    )
    return spans_df.select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
        passage_bytes.cast("long").alias("n_passage_bytes"),
    )


def _select_query_vectors(vectors: DataFrame) -> DataFrame:
    return vectors.filter(F.col("vec_id") % QUERY_STRIDE == 0)


def approximate_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find 20 approximate nearest neighbors by inner product for every 20th embedding."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    return nearest_neighbors(_select_query_vectors(vectors), vectors, NUM_NEIGHBORS)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding one of five folds out of training."""

    def is_held_out(id_col: str) -> Column:
        return (
            F.crc32(F.col(id_col).cast("string").cast("binary")) % LANGUAGE_FOLDS == 0
        )

    documents = read_corpus_table(spark, data_dir, "documents")
    model = language.fit_language_model(documents.filter(~is_held_out("doc_id")))
    return language.identify_languages(
        documents.select("doc_id", "text"), model
    ).select(
        "row.doc_id",
        is_held_out("row.doc_id").alias("held_out"),
        F.col("lang").alias("lang_pred"),
        "score",
    )


def exact_top_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 integer inner products for every 20th embedding, quantized to 1/64 steps."""
    vectors = term_search.quantize_vectors(
        read_corpus_table(spark, data_dir, "embeddings"), scale=64
    )
    return term_search.search_top_k(
        _select_query_vectors(vectors), vectors, NUM_NEIGHBORS
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages to ZIP archives and read back each page's WARC record."""
    pages = read_corpus_table(spark, data_dir, "pages")
    archives = archive_writer.write_archives(
        pages, new_temp_location(spark, "archives")
    )
    records = archive_reader.read_records(archive_reader.read_index(archives))

    def get_page_id(header: str) -> Column:
        return F.col("headers")[header.lower()].cast("long")

    return records.select(
        get_page_id(archive_writer.PAGE_FIELD).alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        get_page_id(archive_writer.ORIGINAL_PAGE_FIELD).alias("refers_to"),
    )


def near_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's SimHash fingerprint and the lowest id in its near-duplicate group."""
    groups = find_near_duplicate_groups(read_corpus_table(spark, data_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report PII per document: counts by kind, a digest of the counted spans, and all spans."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column | str) -> Column:
        entries = F.transform(
            spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])
        )
        return F.array_join(entries, ",")

    return find_personal_data(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in COUNTED_KINDS
        ),
        F.sha2(format_spans(filter_spans(*COUNTED_KINDS)), 256).alias("base_sha256"),
        format_spans("spans").alias("spans"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page's URL by rule, falling back to a model of the rule-labeled URLs."""
    return classify_urls(read_corpus_table(spark, data_dir, "pages"), URL_RULES)


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's token count and digests of its token ids and decoded text."""
    documents = read_corpus_table(spark, data_dir, "documents")
    encoded = bpe.encode(
        documents, resolve_tokenizer_path(ENCODING_TOKENIZER), round_trip=True
    )
    return encoded.select(
        "doc_id",
        (F.octet_length("ids") / ID_TYPE.itemsize).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and report each chunk's position and checksum."""
    documents = read_corpus_table(spark, data_dir, "documents")
    chunks = packing.pack_documents(
        documents, resolve_tokenizer_path(PACKING_TOKENIZER), END_OF_DOCUMENT
    )
    return chunks.withColumn("ids", F.crc32("ids")).withColumnRenamed(
        "ids", "ids_crc32"
    )
