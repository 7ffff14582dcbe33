"""Small test corpora. All texts are synthetic."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

# Column names that the operators use internally, plus two that need quoting.
CONFLICTING_COLUMNS = [
    "row",
    "text_key",
    "words",
    "spans",
    "score",
    "label",
    "group",
    "size",
    "_left_hash",
    "a.b",
    "with space",
]


def random_text(
    seed: int, n_words: int, syllables: str = "ba de fi go ku la me ni po ru sa te"
) -> str:
    rng = random.Random(seed)
    syllable_list = syllables.split()
    return " ".join(
        "".join(rng.choices(syllable_list, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def templated_texts(n_samples: int, n_fields: int) -> list[str]:
    """Generate up to ``n_samples`` distinct texts from a template in which each field takes one of two values."""
    field_values = [
        [f"{random_text(n, 8)} {choice}{n}" for choice in ("yes", "no")]
        for n in range(n_fields)
    ]
    rng = random.Random(0)
    return list(
        dict.fromkeys(" ".join(map(rng.choice, field_values)) for _ in range(n_samples))
    )


def documents(
    spark: SparkSession,
    rows: list[tuple] | dict,
    schema: str = "doc_id BIGINT, text STRING",
) -> DataFrame:
    return spark.createDataFrame(
        list(rows.items()) if isinstance(rows, dict) else rows, schema
    ).coalesce(3)


def documents_from_texts(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    return documents(spark, list(enumerate(texts)))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(*(lit(name).alias(name) for name in CONFLICTING_COLUMNS), "*")


EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\n\x0b\x0c\r "),
    (4, "word"),
    (None, random_text(1, 30)),
    (None, None),
    (5, random_text(2, 60)),
    (5, random_text(2, 60)),
    (5, random_text(3, 60)),
    (-6, "ÉTÉ İstanbul ΟΔΟΣ 漢字 😀 a\u00a0b \x00 it's <|endoftext|> J\u030c µ."),
    (2**63 - 1, random_text(4, 120_000)),
]


def sorted_rows(rows) -> list[tuple]:
    return sorted(map(tuple, rows), key=repr)
