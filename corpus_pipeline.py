"""Five-stage pipeline that transforms raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All
but the last return the ``documents`` columns and pass through extra columns of any name unchanged.

In every stage, a null id or source is an ordinary value, null text is treated as empty, long text
is never truncated, and empty input produces empty output. Duplicate rows are treated as separate
documents with the same text. Tie-breaking is documented by each stage's operator.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokeflow.llm import language, packing, personal_data, repeats, simhash
from spokeflow.llm.corpus import read_corpus_table
from spokeflow.llm.queries import END_OF_DOCUMENT, PACKING_TOKENIZER
from spokeflow.llm.word_encoder import resolve_tokenizer_path
from spokeflow.runtime.workspace import step_tables, stored

MIN_LANGUAGE_SCORE = 0.65


def _update_char_count(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.length("text").cast("long"))


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents whose language is identified with enough confidence, and set ``lang``.

    The model is trained on the labelled documents, so all documents are dropped if none has a
    label. Documents whose text is null or contains no letters are always dropped.
    """
    return language.filter_known_languages(
        docs, language.fit_language_model(docs), MIN_LANGUAGE_SCORE
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the smallest id in each cluster."""
    return simhash.without_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate substrings of at least 400 bytes or 50 words, then drop empty documents."""
    deduped_df = repeats.deduplicate_substrings(docs, words=repeats.REPEAT_WORDS)
    return _update_char_count(deduped_df).filter("n_chars > 0")


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders such as ``<EMAIL>``. No rows are dropped."""
    return _update_char_count(personal_data.mask_personal_data(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences, returning each chunk's token ids and checksum."""
    chunks_df = packing.pack_documents(
        docs, resolve_tokenizer_path(PACKING_TOKENIZER), END_OF_DOCUMENT
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return chunks_df.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", drop_near_duplicates),
    ("suffix_array_dedup", cut_repeated_passages),
    ("pii", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, writing each stage's output as Parquet."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    *cleaning_stages, (_, final_stage) = STAGES
    with step_tables(spark) as materialize:
        for _, stage in cleaning_stages:
            docs = materialize(stage(spark, docs, sf_dir))
        return stored(final_stage(spark, docs, sf_dir))
