import hashlib
import random
import re

import pytest
from pyspark.sql.functions import col, lit

from fleetlens.llm import infilling, queries
from fleetlens.llm.infilling import Sentinels, fill_in_middle, restore_original_text
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    sorted_rows,
    documents_from_texts,
    random_text,
    with_conflicting_columns,
)
from tests.support.compare import assert_matches_definition
from tests.support.plans import get_physical_plan

FRAGMENTS = [
    "word",
    "Z",
    " ",
    "\n",
    "\r\n",
    "é",
    "😀",
    "\u2028",
    "$1",
    "\\",
    "<",
    "P>",
    "<M",
    ">",
    "7",
    "\x00",
]
EDGE_CASE_TEXTS = [
    "".join(random.Random(n).choices(FRAGMENTS, k=n % 12)) for n in range(400)
]


def reference_infill(
    doc_id,
    text,
    unit_pattern="[A-Za-z]+|[^A-Za-z]",
    sentinels=("<P>", "<M>", "<S>"),
    seed=1,
    rates=(90, 20),
) -> tuple:
    text = text or ""
    units = re.findall(unit_pattern, text, re.DOTALL)
    digest = hashlib.sha256(
        f"{seed}:{text if doc_id is None else doc_id}".encode()
    ).hexdigest()
    random_values = [int(digest[start : start + 8], 16) for start in (0, 8, 16, 24)]
    low, high = sorted(value % (len(units) + 1) for value in random_values[:2])
    prefix, middle, suffix = map(
        str.__add__,
        sentinels,
        map("".join, (units[:low], units[low:high], units[high:])),
    )
    if (
        not text
        or any(sentinel in text for sentinel in sentinels)
        or random_values[2] % 100 >= rates[0]
    ):
        return doc_id, len(units), "plain", text
    if random_values[3] % 100 < rates[1]:
        return doc_id, len(units), "spm", suffix + prefix + middle
    return doc_id, len(units), "psm", prefix + suffix + middle


def test_matches_reference_implementation(spark):
    rows = [
        *EDGE_CASE_ROWS,
        *enumerate(EDGE_CASE_TEXTS),
        (7, "a," * 1_000_000),
        (8, "a" * 1_000_000),
        (9, "keep <S> as it is"),
    ]
    actual = fill_in_middle(
        with_conflicting_columns(documents(spark, rows)).withColumn("draws", lit(0))
    ).collect()
    assert sorted_rows(actual) == sorted_rows(reference_infill(*row) for row in rows)
    assert {row.form for row in actual} == {"plain", "psm", "spm"}


@pytest.mark.parametrize(
    "unit, plain_unit",
    [
        (infilling.LINE_UNIT_PATTERN, "[^\n]*\n|[^\n]+"),
        (infilling.CHAR_UNIT_PATTERN, "."),
    ],
)
def test_round_trips_with_custom_units_sentinels_and_rates(spark, unit, plain_unit):
    sentinels = ("$[p]", "\\[m]", "1[s]")
    infilled_df = fill_in_middle(
        documents_from_texts(spark, EDGE_CASE_TEXTS),
        100,
        50,
        seed=5,
        unit=unit,
        sentinels=Sentinels(*sentinels),
    )
    actual = infilled_df.withColumn(
        "text", restore_original_text(col("output"), col("form"), Sentinels(*sentinels))
    ).collect()
    expected = (
        (*reference_infill(n, text, plain_unit, sentinels, 5, (100, 50)), text)
        for n, text in enumerate(EDGE_CASE_TEXTS)
    )
    assert sorted_rows(actual) == sorted_rows(expected)


def test_equal_split_points_produce_empty_middle(spark):
    outputs = {
        row.output
        for row in fill_in_middle(
            documents_from_texts(spark, ["word"] * 40), 100, 0
        ).collect()
    }
    assert outputs == {"<P><S>word<M>", "<P>word<S><M>", "<P><S><M>word"}


@pytest.mark.parametrize(
    "marks",
    [
        ("<P>", "<P>", "<S>"),
        ("", "<M>", "<S>"),
        ("ab", "bc", "d"),
        ("##", "<M>", "<S>"),
    ],
)
def test_rejects_ambiguous_sentinels(marks):
    with pytest.raises(ValueError):
        Sentinels(*marks)


def test_query_matches_reference_definition(spark, sample_table, tmp_path):
    edge_case_df = documents(
        spark,
        [*EDGE_CASE_ROWS[:-1], (10, random_text(0, 5000)), *enumerate(EDGE_CASE_TEXTS)],
    )
    sample_table("documents").select("doc_id", "text").union(
        edge_case_df
    ).write.parquet(f"{tmp_path}/documents.parquet")
    result = queries.infilled_documents(spark, str(tmp_path))
    assert_matches_definition(result, "infilled_documents", tmp_path)
    plan = get_physical_plan(result)
    assert plan.count("regexp_replace") == 1 and not re.search("Exchange|Python", plan)


def test_empty_input_returns_no_rows(no_docs):
    assert fill_in_middle(no_docs).collect() == []
