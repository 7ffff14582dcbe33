import pytest
from pyspark.sql.functions import col, length, when

import corpus_pipeline
from fleetlens.llm.secret_scan import FORMAT_DETECTORS
from fleetlens.llm.spans import detect
from fleetlens.sources.scratch import materialize
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    sorted_rows,
    random_text,
    with_conflicting_columns,
)

BENCHMARK_ITEM = random_text(50, 30)


@pytest.fixture
def folder(spark, tmp_path) -> str:
    documents(spark, {0: BENCHMARK_ITEM}, "item_id BIGINT, text STRING").write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    return str(tmp_path)


def test_each_stage_processes_previous_stage_output(spark, folder, encode):
    # The email address and credentials are fake.
    injected_docs = {
        10: random_text(10, 200),
        11: random_text(10, 200) + " again",
        12: f"{random_text(12, 50)} {BENCHMARK_ITEM}",
        13: f"{random_text(13, 50)} someone@mail.example token=madeUp123 db://me:made-up@host pwd: required",
        14: "12 34 !!",
    }
    docs = with_conflicting_columns(
        documents(spark, [*EDGE_CASE_ROWS, *injected_docs.items()])
    )
    docs = docs.withColumns(
        {"lang": when(col("doc_id") > 4, "aa"), "n_chars": length("text")}
    )
    input_dtypes, results = docs.dtypes, {}
    for name, stage in corpus_pipeline.STAGES:
        docs = materialize(stage(spark, docs, folder))
        results[name] = docs.collect()
        assert name == "packing" or docs.dtypes == input_dtypes

    def get_doc_ids(stage_name: str) -> list[tuple]:
        return sorted_rows((row.doc_id,) for row in results[stage_name])

    retained_ids = [(doc_id,) for doc_id in (None, -6, 4, 5, 5, 10, 13, 2**63 - 1)]
    assert get_doc_ids("language_id") == sorted_rows(
        [*retained_ids, (5,), (11,), (12,)]
    )
    assert get_doc_ids("near_duplicates") == sorted_rows([*retained_ids, (12,)])
    assert (
        get_doc_ids("decontamination")
        == get_doc_ids("personal_data")
        == sorted_rows(retained_ids)
    )
    (redacted,) = set(results["personal_data"]) - set(results["decontamination"])
    assert (
        redacted.text
        == f"{random_text(13, 50)} [EMAIL] [SECRET] db://me:[SECRET]@host pwd: required"
    )
    assert redacted.n_chars == len(redacted.text)
    n_tokens = sum(len(encode(row.text)) + 1 for row in results["personal_data"])
    assert sum(row.length for row in results["packing"]) == n_tokens


@pytest.mark.parametrize(
    "name", ["near_duplicates", "decontamination", "personal_data", "packing"]
)
def test_downstream_stages_handle_unfiltered_edge_case_rows(
    spark, folder, odd_docs, name
):
    result = dict(corpus_pipeline.STAGES)[name](spark, odd_docs, folder)
    rows = odd_docs.collect()
    if name == "packing":
        assert (
            result.where("piece = 0").count() == len(rows)
            and result.where("length = 1").count() == 4
        )
    else:
        assert sorted_rows(result.collect()) == sorted_rows(
            set(rows) if name == "near_duplicates" else rows
        )


def test_redacts_all_secrets_in_sample_data(spark, sample_fleet, sample_table):
    def count_secrets(docs) -> int:
        return len(
            list(detect(docs.toArrow()["text"].combine_chunks(), FORMAT_DETECTORS))
        )

    docs = sample_table("documents")
    assert (
        count_secrets(docs)
        > 0
        == count_secrets(corpus_pipeline.hide_personal_data(spark, docs, sample_fleet))
    )


def test_empty_input_returns_no_sequences(spark, folder, no_docs):
    no_docs.write.parquet(f"{folder}/documents.parquet")
    packed = corpus_pipeline.run(spark, folder)
    assert packed.collect() == [] and {"doc_id", "ids", "sequence_id", "offset"} <= set(
        packed.columns
    )
