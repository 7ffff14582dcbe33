import math
import random
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import avg, col, lit

from fleetlens.llm import language, queries
from fleetlens.llm.ftrl import FtrlLearner, SparsityPattern, fit, softmax
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    sorted_rows,
    documents_from_texts,
    random_text,
)

SYLLABLES = {
    "aa": "ba de fi go ku la me ni po ru sa te",
    "bb": "ba de sch ü ung ei tz",
    "cc": "да ни ко ba ру",
}
SCHEMA = "doc_id BIGINT, text STRING, lang STRING"
TRAINING = [
    (n, random_text(n, 40, SYLLABLES[lang]), lang)
    for n in range(30)
    for lang in SYLLABLES
]


@pytest.fixture(scope="module")
def model(spark):
    return language.train(
        documents(spark, [*TRAINING, (1, None, "dd"), (None, "text", None)], SCHEMA)
    )


def test_ngrams_do_not_cross_text_boundaries():
    features, counts, bounds = language.count_ngrams(pa.array(["Ab", "", "ab"]))
    assert np.add.reduceat(counts, bounds[:-1]).tolist() == [
        4 + 3 + 2,
        2 + 1,
        4 + 3 + 2,
    ]
    assert features[: bounds[1]].tolist() == features[bounds[2] :].tolist()


def test_ftrl_step_matches_published_update_rule():
    learner = FtrlLearner(alpha=0.5, beta=1, l1=0.25, l2=1)
    state = np.zeros((2, 6))
    dense_pattern = SparsityPattern(np.arange(0, 7, 2), np.array([0, 1] * 3), 2)
    learner.step(state, dense_pattern, np.array([0, 2]), np.array([2.0, 0.2]), label=0)
    assert learner.weights(*state).tolist() == [0.15, -0.15, 0, 0, 0, 0]


def to_dense(
    weights: list[tuple], n_features: int = 1 << language.FEATURE_BITS
) -> np.ndarray:
    return np.array(
        [np.bincount(features, values, n_features) for features, values in weights]
    )


def test_fit_matches_sequential_reference(spark):
    rng = random.Random(0)
    learner = FtrlLearner()
    z = defaultdict(float)
    n = defaultdict(float)
    examples = [
        (
            sort_key,
            sort_key % 3,
            rng.sample(range(sort_key % 3 * 4, sort_key % 3 * 4 + 9), 3),
            [rng.random(), 0.5, 0.25],
        )
        for sort_key in range(60)
    ]
    coords = {
        (label, feature) for _, label, features, _ in examples for feature in features
    }

    def get_weight(coord: tuple) -> float:
        thresholded_z = math.copysign(max(abs(z[coord]) - learner.l1, 0), z[coord])
        return -thresholded_z / (
            (learner.beta + n[coord] ** 0.5) / learner.alpha + learner.l2
        )

    for _, label, features, values in examples * learner.passes:
        probs = softmax(
            np.array(
                [
                    sum(get_weight((c, f)) * v for f, v in zip(features, values))
                    for c in range(3)
                ]
            )
        )
        for coord in (coord for coord in coords if coord[1] in features):
            gradient = (probs[coord[0]] - (coord[0] == label)) * values[
                features.index(coord[1])
            ]
            z[coord] += gradient - (
                (n[coord] + gradient**2) ** 0.5 - n[coord] ** 0.5
            ) / learner.alpha * get_weight(coord)
            n[coord] += gradient**2
    examples_df = documents(
        spark,
        examples[::-1],
        "ticket BIGINT, label BIGINT, features ARRAY<INT>, values ARRAY<FLOAT>",
    )
    expected = [
        [get_weight((label, feature)) for feature in range(20)] for label in range(3)
    ]
    assert np.allclose(
        to_dense(fit(learner, examples_df, 20, 3), 20), expected, atol=1e-4
    )


def test_scores_match_dense_tf_idf_reference(spark, model):
    text = random_text(7, 3, "ba de ни sch")
    features, counts, _ = language.count_ngrams(pa.array([text]))
    tf_idf = (1 + np.log(counts)) * model.idf[features]
    probs = softmax(
        to_dense(model.weights)[:, features]
        @ tf_idf
        / np.linalg.norm(tf_idf)
        / model.temperature
    )
    (row,) = language.identify_language(
        documents_from_texts(spark, [text]), model
    ).collect()
    assert (row.lang_pred, row.score) == (
        model.languages[probs.argmax()],
        pytest.approx(probs.max(), abs=1e-4),
    )


def test_ties_are_broken_alphabetically(model):
    tied_model = language.LanguageModel(["aa", "bb"], model.idf, [model.weights[0]] * 2)
    assert tied_model.predict(pa.array(["bade"])).to_pylist() == [
        {"lang_pred": "aa", "score": 0.5}
    ]


def test_sparse_model_distinguishes_300_languages(spark):
    syllables_by_lang = {
        f"l{n}": random_text(
            n, 8, "a b c d e f g h i j k l m n o p q r s t u v w x y z"
        )
        for n in range(300)
    }
    rows = [
        (n, random_text(n, 25, syllables), lang)
        for lang, syllables in syllables_by_lang.items()
        for n in range(3)
    ]
    model = language.train(documents(spark, rows, SCHEMA))
    predicted = model.predict(
        pa.array(
            [random_text(9, 25, syllables) for syllables in syllables_by_lang.values()]
        )
    ).field("lang_pred")
    assert (
        predicted.to_pylist() == list(syllables_by_lang)
        and sum(len(features) for features, _ in model.weights) < 200_000
    )


def test_sample_candidates_are_prefiltered_to_smallest_keys_per_language(spark):
    keys_df = spark.range(60_000).selectExpr(
        "if(id < 6, 'rare', 'common') AS lang", "xxhash64(id DIV 2) AS ticket"
    )
    distinct_rows = set(keys_df.collect())
    candidates = language.select_sample_candidates(keys_df, 1500).collect()
    for lang, (min_count, max_count) in {
        "common": (1500, 3200),
        "rare": (3, 3),
    }.items():
        candidate_keys, all_keys = (
            sorted(row.ticket for row in rows if row.lang == lang)
            for rows in (candidates, distinct_rows)
        )
        assert (
            min_count <= len(candidate_keys) <= max_count
            and candidate_keys == all_keys[: len(candidate_keys)]
        )


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    logits = rng.normal(0, 2, (5000, 3))
    labels = np.array([rng.choice(3, p=probs) for probs in softmax(logits)])
    assert language.fit_temperature(4 * logits, labels) == pytest.approx(4, rel=0.1)


def test_prediction_uses_full_text(spark, model):
    texts = [random_text(100, 20, syllables) for syllables in SYLLABLES.values()]
    texts.append(f"{random_text(1, 20)} {random_text(2, 50_000, SYLLABLES['cc'])}")
    assert [
        row.lang_pred
        for row in language.identify_language(
            documents_from_texts(spark, texts), model
        ).collect()
    ] == [*SYLLABLES, "cc"]
    assert (
        model.languages == list(SYLLABLES)
        and 0 < np.mean(to_dense(model.weights) != 0) < 0.01
    )


def test_partitioning_does_not_change_the_model(spark, model):
    retrained_model = language.train(
        documents(spark, TRAINING[::-1], SCHEMA).repartition(7)
    )
    assert np.allclose(to_dense(retrained_model.weights), to_dense(model.weights))


def test_edge_case_rows(model, odd_docs):
    rows = language.identify_language(odd_docs, model).collect()
    assert len(rows) == len(EDGE_CASE_ROWS) and all(0 <= row.score <= 1 for row in rows)
    undetermined = [row for row in rows if row.lang_pred == "und"]
    assert sorted_rows(undetermined) == sorted_rows(
        (doc_id, "und", 0.0) for doc_id in (1, 2, 3, None)
    )
    filtered_df = language.filter_by_language_score(odd_docs, model, min_score=0)
    assert sorted_rows(filtered_df.collect()) == sorted_rows(
        row for row in odd_docs.collect() if (row.text or "").strip()
    )


def test_empty_or_unlabelled_training_data(no_docs, odd_docs):
    assert language.identify_language(no_docs, language.train(no_docs)).collect() == []
    model = language.train(odd_docs.withColumn("lang", lit(None)))
    assert {
        row.lang_pred for row in language.identify_language(odd_docs, model).collect()
    } == {"und"}


def test_held_out_predictions_are_accurate_and_calibrated(
    spark, sample_fleet, sample_table
):
    predictions_df = queries.predicted_languages(spark, sample_fleet).join(
        sample_table("documents"), "doc_id"
    )
    is_correct = (col("lang") == col("lang_pred")).cast("int")
    accuracy, confidence = (
        predictions_df.where("held_out").agg(avg(is_correct), avg("score")).first()
    )
    assert accuracy > 0.97 and confidence == pytest.approx(accuracy, abs=0.03)
