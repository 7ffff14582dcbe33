"""Check that every query handles tables whose text columns are all null or empty."""

import pytest

from fleetlens.llm import queries
from tests.llm.corpora import documents, with_conflicting_columns
from tests.support.sweeps import submit_case_checks

BLANK_TABLES = {
    "documents": (
        "doc_id BIGINT, text STRING, lang STRING",
        [(1, None, "aa"), (1, None, "aa"), (None, "", None)],
    ),
    "pages": (
        "page_id BIGINT, url STRING, html STRING",
        [(1, None, None), (1, None, None), (None, "", "")],
    ),
    "labels": ("doc_id BIGINT, toxic INT", [(1, 1), (None, None)]),
    "benchmark": ("item_id BIGINT, text STRING", [(None, None)]),
}
EXPECTED_ROW_COUNTS = {
    "secret_spans": 3,
    "personal_data_spans": 3,
    "benchmark_matches": 0,
    "archived_pages": 3,
    "predicted_languages": 3,
    "quality_verdicts": 3,
    "stored_tokens": 3,
    "similarity_components": 3,
    "toxicity_scores": 3,
    "packed_pieces": 3,
    "aligned_tokens": 3,
    "infilled_documents": 3,
}


@pytest.fixture(scope="module")
def blank_runs(request, spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("blank")
    for table, (schema, rows) in BLANK_TABLES.items():
        with_conflicting_columns(documents(spark, rows, schema)).write.parquet(
            f"{data_dir}/{table}.parquet"
        )

    def check_row_count(query_name: str) -> None:
        assert (
            len(getattr(queries, query_name)(spark, str(data_dir)).collect())
            == EXPECTED_ROW_COUNTS[query_name]
        )

    yield from submit_case_checks(request, check_row_count)


@pytest.mark.parametrize(
    "case", [(query_name,) for query_name in EXPECTED_ROW_COUNTS], ids="".join
)
def test_query_handles_null_and_empty_text(blank_runs, case):
    blank_runs[case].result()
