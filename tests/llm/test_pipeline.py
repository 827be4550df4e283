"""Test each stage of the corpus pipeline. The documents and email address are synthetic."""

import corpus_pipeline
from spokeflow.runtime.workspace import stored
from tests.llm.corpus import random_text, same_rows, table

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_each_stage_changes_only_targeted_documents(spark, folder):
    passage = random_text(1, 100)
    long_text = random_text(2, 20_000)
    texts = [
        *((1, None), (2, ""), (3, "123 !"), (4, "漢字")),
        *(
            (5, long_text),
            (6, long_text),
            (7, f"{long_text} more"),
            (8, random_text(3, 80)),
            (8, random_text(3, 80)),
        ),
        *(
            (9, f"{random_text(4, 200)}({passage})"),
            (10, f"{random_text(5, 200)}[{passage}]"),
            (11, passage),
        ),
        *((12, f"{random_text(6, 50)} ann@mail.example"), (None, random_text(7, 50))),
    ]
    rows = [(n, text, None if n in (4, 12) else "aa", None, None) for n, text in texts]
    raw_df = docs_df = table(spark, rows, SCHEMA)
    doc_ids_by_stage = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = stored(stage(spark, docs_df, folder))
        assert docs_df.dtypes == raw_df.dtypes
        doc_ids_by_stage.append(
            [row.doc_id for row in docs_df.orderBy("doc_id").collect()]
        )
    assert doc_ids_by_stage[:2] == [
        [None, 5, 6, 7, 8, 8, 9, 10, 11, 12],
        [None, 5, 8, 9, 10, 11, 12],
    ]
    expected = [
        *(
            (5, long_text),
            (8, random_text(3, 80)),
            (9, f"{random_text(4, 200)}()"),
            (10, f"{random_text(5, 200)}[]"),
        ),
        *((12, f"{random_text(6, 50)} <EMAIL>"), (None, random_text(7, 50))),
    ]
    actual = docs_df.select("doc_id", "text", "lang", "n_chars", "key").collect()
    assert same_rows(
        actual, [(n, text, "aa", len(text), "extra") for n, text in expected]
    )
    pieces = corpus_pipeline.pack_sequences(spark, docs_df, folder).collect()
    assert [piece.doc_id for piece in pieces if piece.start == 0] == doc_ids_by_stage[
        -1
    ]


def test_removes_repeated_passage_of_short_words(spark, folder):
    passage = random_text(1, 51, "abcdef")
    line = random_text(2, 49, "abcdef")
    assert len(f" {passage} ".encode()) < 400
    texts = [
        f"one {passage} two",
        f"three\n{passage}",
        f"four {line} five",
        f"six {line}",
    ]
    docs_df = table(
        spark, [(n, text, "aa", None, None) for n, text in enumerate(texts)], SCHEMA
    )
    deduplicated_df = corpus_pipeline.cut_repeated_passages(spark, docs_df, folder)
    expected = [
        (n, text, len(text))
        for n, text in enumerate(["one  two", "three\n", *texts[2:]])
    ]
    assert same_rows(
        deduplicated_df.select("doc_id", "text", "n_chars").collect(), expected
    )


def test_handles_empty_table(spark, folder):
    table(spark, [], SCHEMA).write.parquet(f"{folder}/documents.parquet")
    assert corpus_pipeline.run(spark, folder).collect() == []
