"""Tests for the toxicity classifier. The insults in this file are synthetic test data."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import avg, col, when

from fleetlens.llm import queries, toxicity
from fleetlens.llm.corpus import assign_fold
from fleetlens.llm.label_model import fit_label_model
from fleetlens.llm.voters import DEFAULT_LABELING_FUNCTIONS, apply_labeling_functions
from fleetlens.llm.words import extract_terms
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    documents_from_texts,
    random_text,
    with_conflicting_columns,
)

LABELS_SCHEMA = "doc_id BIGINT, toxic INT"


def score_texts(spark, model, *texts: str) -> list[float]:
    return [
        row.score
        for row in toxicity.score(
            documents_from_texts(spark, list(texts)), model
        ).collect()
    ]


def matched_term_ids(terms, text: str) -> list[int]:
    return terms.members_of(extract_terms(pa.array([text])))[1].tolist()


def test_labeling_functions_match_whole_words_and_patterns():
    texts = pa.array(["Shut up, IDIOT! Thanks.", "an idiom about a trashcan", ""])
    votes = apply_labeling_functions(
        texts, extract_terms(texts), DEFAULT_LABELING_FUNCTIONS
    )
    names = [
        [
            lf.name
            for bit, lf in enumerate(DEFAULT_LABELING_FUNCTIONS)
            if pattern >> bit & 1
        ]
        for pattern in votes
    ]
    assert names == [["slights", "dismissal", "courtesy"], [], []]


def test_label_model_estimates_accuracies_and_correlations_without_labels():
    rng = np.random.default_rng(0)
    y_true = rng.random(100_000) < 0.2
    rates = [(0.01, 0.6), (0.02, 0.5), (0.01, 0.4), (0.05, 0.7), (0.2, 0.3)]
    votes = [rng.random(len(y_true)) < np.where(y_true, tpr, fpr) for fpr, tpr in rates]
    votes += [votes[4] ^ (rng.random(len(y_true)) < 0.02) for _ in range(2)]
    patterns, counts = np.unique(
        sum(vote.astype(int) << bit for bit, vote in enumerate(votes)),
        return_counts=True,
    )
    model = fit_label_model(patterns, np.full(len(patterns), np.nan), counts, [0.7] * 7)
    assert model.accuracies == pytest.approx(
        [y_true[vote].mean() for vote in votes], abs=0.02
    )
    assert model.parents.tolist() == [-1, -1, -1, -1, -1, 4, 4]
    assert model.correlations[4, 5] > 0.9 and abs(model.correlations[0, 1]) < 0.02
    single_posterior, correlated_posterior = model.posterior(
        np.array([0b0010000, 0b1110000])
    )
    assert correlated_posterior == pytest.approx(single_posterior, abs=0.02)


def test_classifier_learns_terms_not_covered_by_labeling_functions(spark):
    rng = random.Random(0)
    toxic_texts = [
        f"{random_text(n, 20)} {' '.join(rng.sample(['idiot', 'loser', 'scum', 'grobnik'], 3))}"
        for n in range(60)
    ]
    model = toxicity.train(
        documents_from_texts(
            spark, toxic_texts + [random_text(n, 23) for n in range(60, 500)]
        )
    )
    known_score, unknown_score, clean_score = score_texts(
        spark, model, "what an idiot and loser", "what a grobnik", "what a day"
    )
    assert known_score > 0.5 and unknown_score > 2 * clean_score and clean_score < 0.05


def test_mines_lexicon_from_labels(spark):
    texts = [random_text(n, 30) + " Grobnik!" * (n % 10 == 0) for n in range(400)]
    labels = documents(
        spark, [(n, int(n % 10 == 0)) for n in range(200)], LABELS_SCHEMA
    )
    model = toxicity.train(documents_from_texts(spark, texts), labels)
    (mined_lf,) = model.voters[len(DEFAULT_LABELING_FUNCTIONS) :]
    assert len(mined_lf.terms) == 1 and matched_term_ids(mined_lf.terms, "grobnik") == [
        0
    ]
    toxic_score, clean_score = score_texts(
        spark, model, random_text(999, 5000) + " grobnik", random_text(999, 5000)
    )
    assert toxic_score > 0.9 and clean_score < 0.1


def test_keeps_all_informative_terms_without_vocabulary_cap(spark):
    groups = [" ".join(f"w{group}x{n}" for n in range(700)) for group in range(30)]
    toxic_texts = [
        " ".join(random.Random(n).sample(words.split(), 700))
        for words in groups
        for n in range(20)
    ]
    texts = toxic_texts + [
        " ".join(random.Random(n).sample([f"c{m}" for m in range(800)], 700))
        for n in range(600)
    ]
    labels = documents(
        spark,
        [(n, int(n < len(toxic_texts))) for n in range(len(texts))],
        LABELS_SCHEMA,
    )
    model = toxicity.train(documents_from_texts(spark, texts), labels)
    assert len(matched_term_ids(model.terms, " ".join(groups))) == 21_000
    assert len(matched_term_ids(model.voters[-1].terms, " ".join(groups))) == 21_000


def test_classifier_matches_reference_logistic_regression_on_posteriors(spark):
    rng = random.Random(0)
    words = ["idiot", "loser", "scum", "grobnik", "thanks"]
    texts = [
        f"{random_text(n, 6)} {' '.join(rng.sample(words, 3 * (n < 50) + (n % 9 == 0)))}"
        for n in range(300)
    ]
    model = toxicity.train(documents_from_texts(spark, texts))
    votes = apply_labeling_functions(
        pa.array(texts), extract_terms(pa.array(texts)), model.voters
    )
    n_lfs = len(model.voters)
    features = np.zeros((len(texts), len(model.weights) + 1))
    for row, text, pattern in zip(features, texts, votes):
        row[[-1, *(bit for bit in range(n_lfs) if pattern >> bit & 1)]] = 1
        row[[n_lfs + term_id for term_id in matched_term_ids(model.terms, text)]] = 1
    targets = model.label_model.posterior(votes)
    weights = np.zeros(len(features.T))
    is_penalised = np.arange(len(weights)) < len(model.weights)
    for _ in range(30_000):
        penalty = toxicity.PENALTY * (
            (1 - toxicity.L1_SHARE) * weights + toxicity.L1_SHARE * np.sign(weights)
        )
        weights -= 0.01 * (
            features.T @ (1 / (1 + np.exp(-features @ weights)) - targets)
            + penalty * is_penalised
        )
    assert score_texts(spark, model, *texts) == pytest.approx(
        1 / (1 + np.exp(-features @ weights)), abs=0.02
    )
    assert (
        len(set(score_texts(spark, model, "an idiot", f"IDIOT! {'idiot ' * 9999}")))
        == 1
    )


def test_handles_edge_case_rows_and_empty_input(spark, odd_docs, no_docs):
    labels = documents(
        spark, [(5, 1), (5, 0), (None, 1), (4, None), (1, 0), (77, 1)], LABELS_SCHEMA
    )
    rows = toxicity.score(
        odd_docs, toxicity.train(odd_docs, with_conflicting_columns(labels))
    ).collect()
    assert len(rows) == len(EDGE_CASE_ROWS) and all(0 <= row.score <= 1 for row in rows)
    untrained_model = toxicity.train(no_docs, documents(spark, [], LABELS_SCHEMA))
    assert (
        toxicity.score(no_docs, untrained_model).collect() == []
        and score_texts(spark, untrained_model, "text")[0] < 0.05
    )


def test_held_out_labels_do_not_leak_into_scores(spark, data_root, tmp_path):
    docs, labels = (
        spark.read.parquet(f"{data_root}/sf0.1/{name}.parquet")
        for name in ("documents", "labels")
    )
    docs.repartition(8).write.parquet(f"{tmp_path}/documents.parquet")
    flipped_label = when(assign_fold(5) == 0, 1 - col("toxic")).otherwise(col("toxic"))
    labels.withColumn("toxic", flipped_label).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    scored_df = (
        queries.toxicity_scores(spark, str(tmp_path))
        .where("held_out")
        .join(labels, "doc_id")
    )
    positive_rates = dict(scored_df.groupBy("toxic").agg(avg("predicted")).collect())
    assert positive_rates[1] > 0.9 and positive_rates[0] < 0.01
