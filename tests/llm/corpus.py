"""Small test corpora. All text, IDs and addresses are synthetic."""

import random

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Column names that the operators use internally.
CLASHING_NAMES = (
    *(
        "key",
        "row",
        "bucket",
        "cell",
        "count",
        "spans",
        "start",
        "score",
        "fingerprint",
        "ids",
    ),
    *("found", "leads", "host", "verdict", "payload", "slice_number", "a.b"),
)


def table(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """Create a DataFrame with up to two partitions and extra columns to expose name collisions."""
    df = spark.createDataFrame(rows, schema).coalesce(2)
    return df.withColumns(
        {name: F.lit("extra") for name in CLASHING_NAMES}
    ).checkpoint()


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return table(spark, rows, "doc_id long, text string")


def read_sample_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    arrow_table = pq.read_table(f"{data_dir}/{table_name}.parquet").select(columns)
    return list(zip(*arrow_table.to_pydict().values()))


def random_text(seed: int, word_count: int, alphabet: str = "abcdefghijklmnopé") -> str:
    """Generate random words, about one in ten followed by a period."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 8))) + "." * (rng.random() < 0.1)
        for _ in range(word_count)
    )


def edge_case_rows() -> list[tuple]:
    """Return rows with null, empty and very long text, null and duplicate IDs, and a duplicate row."""
    return [
        (9000, None),
        (9001, ""),
        (9002, " \t\n"),
        (None, random_text(9003, 90)),
        (None, None),
        (9004, random_text(9004, 90)),
        (9004, random_text(9005, 90)),
        (9006, random_text(9006, 90)),
        (9006, random_text(9006, 90)),
        (-9007, "日本語 🚲\x00 İẞ a\u0301\u00a0b\u2003c"),
        (9008, random_text(9008, 60_000)),
    ]


def same_rows(actual, expected) -> bool:
    """Compare rows as multisets. Fail with a sample of any rows present on only one side."""
    actual, expected = (
        sorted(repr(tuple(row)) for row in rows) for rows in (actual, expected)
    )
    assert not [row[:300] for row in sorted(set(actual) ^ set(expected))][:4]
    return actual == expected
