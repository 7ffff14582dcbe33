"""Identify the language of documents by logistic regression on TF-IDF character n-grams, with calibrated scores."""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    arrow_udf,
    broadcast,
    col,
    length,
    lit,
    pmod,
    row_number,
    xxhash64,
)

from fleetlens.functions.columns import complex_literal
from fleetlens.llm.batches import (
    count_unique,
    to_list_array,
    iter_batch_slices,
    iter_text_slices,
)
from fleetlens.llm.corpus import select_id_and_text, to_valid_utf8, wrap_input_row
from fleetlens.llm.ftrl import FtrlLearner, fit, softmax
from fleetlens.llm.words import folded
from fleetlens.sources.scratch import materialize

UNDETERMINED = "und"
MAX_NGRAM_LENGTH = 3
FEATURE_BITS = 17
# Every nth sampled text of each language is held out from training and used for calibration.
CALIBRATE_EVERY = 5

_N_FEATURES = 1 << FEATURE_BITS
# Keep slices small enough that a row index and a feature index can be packed into 32 bits.
_SLICE_BYTES = 1 << 18
_FEATURES_SCHEMA = "features ARRAY<INT>, values ARRAY<FLOAT>"


def count_ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Count the hashed n-grams of non-null texts, returning feature indices, counts and row offsets (CSR layout).

    Texts are normalized to lowercase letters and padded with spaces, so each has at least the space unigram.
    """
    padded = [
        f" {text} "
        for text in folded(pc.replace_substring_regex(texts, "[0-9]+", " ")).to_pylist()
    ]
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), "<u4")
    row_keys = np.repeat(
        np.arange(len(padded), dtype=np.uint32) << FEATURE_BITS, list(map(len, padded))
    )
    hashes = np.ones(len(code_points) + 1, np.uint32)
    keys = []
    for shift in range(MAX_NGRAM_LENGTH):
        hashes = (hashes[:-1] ^ hashes[:-1] >> 15 ^ code_points[shift:]) * np.uint32(
            0x9E3779B1
        )
        keys.append(
            (row_keys[shift:] | hashes >> 32 - FEATURE_BITS)[
                row_keys[shift:] == row_keys[: len(row_keys) - shift]
            ]
        )
    keys, counts = count_unique(np.concatenate(keys))
    offsets = np.searchsorted(
        keys, np.arange(len(texts) + 1, dtype=np.uint32) << FEATURE_BITS
    )
    return (keys % _N_FEATURES).astype(np.int32), counts, offsets


def _tf_idf(
    texts: pa.Array, idf: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Compute L2-normalized TF-IDF vectors with sublinear term frequency, in the same layout as ``count_ngrams``."""
    features, counts, offsets = count_ngrams(texts)
    values = (1 + np.log(counts, dtype=np.float32)) * idf.take(features)
    return (
        features,
        values
        / np.repeat(
            np.sqrt(np.add.reduceat(values**2, offsets[:-1])), np.diff(offsets)
        ),
        offsets,
    )


@dataclass(frozen=True)
class LanguageModel:
    """Language classifier. ``idf`` is indexed by feature; ``weights`` has sparse (indices, values) per language."""

    languages: list[str]
    idf: np.ndarray
    weights: list[tuple[np.ndarray, np.ndarray]]
    temperature: float = 1.0

    def logits(
        self, features: np.ndarray, values: np.ndarray, offsets: np.ndarray
    ) -> np.ndarray:
        lang_logits = []
        dense_weights = np.zeros(_N_FEATURES, np.float32)
        for lang_features, lang_weights in self.weights:
            dense_weights[lang_features] = lang_weights
            lang_logits.append(
                np.add.reduceat(dense_weights.take(features) * values, offsets[:-1])
            )
            dense_weights[lang_features] = 0
        return np.column_stack(lang_logits).astype(float) / self.temperature

    def predict(self, texts: pa.Array) -> pa.Array:
        languages = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        rows_with_letters = np.flatnonzero(pc.match_substring_regex(texts, r"\pL"))
        if self.languages and len(rows_with_letters):
            probabilities = softmax(
                self.logits(*_tf_idf(texts.take(rows_with_letters), self.idf))
            )
            languages[rows_with_letters] = np.array(self.languages, object)[
                probabilities.argmax(axis=1)
            ]
            scores[rows_with_letters] = probabilities.max(axis=1)
        return pa.StructArray.from_arrays(
            [pa.array(languages, pa.string()), pa.array(scores)], ["lang_pred", "score"]
        )


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    doc_freq = np.zeros(_N_FEATURES, np.int64)
    for batch in iter_batch_slices(batches, _SLICE_BYTES):
        doc_freq += np.bincount(count_ngrams(batch["text"])[0], minlength=_N_FEATURES)
    yield pa.record_batch(
        {"feature": np.flatnonzero(doc_freq), "docs_with": doc_freq[doc_freq > 0]}
    )


def _compute_idf(labelled_df: DataFrame) -> np.ndarray:
    partition_counts = labelled_df.select("text").mapInArrow(
        _count_features, "feature BIGINT, docs_with BIGINT"
    )
    totals = (
        partition_counts.groupBy("feature")
        .agg(F.sum("docs_with").alias("docs_with"))
        .toArrow()
    )
    doc_freq = np.zeros(_N_FEATURES)
    doc_freq[totals["feature"].to_numpy()] = totals["docs_with"].to_numpy()
    n_docs = doc_freq.max()
    return (1 + np.log((1 + n_docs) / (1 + doc_freq))).astype(np.float32)


def select_sample_candidates(hashed_df: DataFrame, sample_size: int) -> DataFrame:
    """Return the lowest distinct ``ticket`` hashes per ``lang``: ``sample_size`` if available, at most about double.

    The corpus may be heavily skewed toward one language, so this avoids a sort. Hashes are counted in buckets that
    double in width from the minimum value, and buckets are selected in order until they cover the sample size.
    """
    bucket = length(F.bin(col("ticket").bitwiseXOR(-(2**63))))
    distinct_df = materialize(
        hashed_df.select("lang", "ticket").distinct().withColumn("level", bucket)
    )
    n_lower = F.sum("count").over(Window.partitionBy("lang").orderBy("level")) - col(
        "count"
    )
    buckets_df = (
        distinct_df.groupBy("lang", "level")
        .count()
        .withColumn("n_lower", n_lower)
        .where(col("n_lower") < sample_size)
    )
    return distinct_df.join(broadcast(buckets_df), ["lang", "level"], "left_semi").drop(
        "level"
    )


def _sample_per_language(labelled_df: DataFrame, sample_size: int) -> DataFrame:
    """Sample the distinct texts with the lowest hashes in each language, with their rank in the ``turn`` column."""
    hashed_df = labelled_df.withColumn("ticket", xxhash64("text"))
    rank = row_number().over(Window.partitionBy("lang").orderBy("ticket"))
    sampled_keys = (
        select_sample_candidates(hashed_df, sample_size)
        .withColumn("turn", rank)
        .where(col("turn") <= sample_size)
    )
    return hashed_df.join(
        broadcast(materialize(sampled_keys)), ["lang", "ticket"]
    ).distinct()


def _featurise(
    batches: Iterator[pa.RecordBatch], idf: Broadcast
) -> Iterator[pa.RecordBatch]:
    for batch in iter_batch_slices(batches, _SLICE_BYTES):
        features, values, offsets = _tf_idf(batch["text"], idf.value)
        vectors = batch.drop_columns("text").append_column(
            "features", to_list_array(features, offsets)
        )
        yield vectors.append_column("values", to_list_array(values, offsets))


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Find the softmax temperature that maximizes the label likelihood (Guo et al., "On calibration ...", 2017).

    Label smoothing adds one pseudo-error; otherwise an error-free sample would drive the temperature to zero.
    """
    smoothing = 1 / (len(labels) + 2)
    target = (
        (1 - smoothing) * logits[np.arange(len(labels)), labels]
        + smoothing * logits.mean(axis=1)
    ).sum()
    low, high = 0.01, 100.0
    for _ in range(40):
        mid = (low * high) ** 0.5
        is_overconfident = (softmax(logits / mid) * logits).sum() > target
        low, high = (mid, high) if is_overconfident else (low, mid)
    return high


def _calibrate(
    model: LanguageModel, examples_df: DataFrame, sample_size: int
) -> LanguageModel:
    broadcast_params = examples_df.sparkSession.sparkContext.broadcast(vars(model))

    @arrow_udf("ARRAY<DOUBLE>")
    def logits(features: pa.Array, values: pa.Array) -> pa.Array:
        offsets = features.offsets.to_numpy() - features.offsets[0].as_py()
        vectors = features.flatten().to_numpy(), values.flatten().to_numpy(), offsets
        return pa.array(list(LanguageModel(**broadcast_params.value).logits(*vectors)))

    sample_df = examples_df.where(
        pmod("ticket", lit(examples_df.count() or 1)) < sample_size
    )
    scored = sample_df.select(
        logits("features", "values").alias("logits"), "label", "ticket"
    ).toArrow()
    if not len(scored):
        return model
    scored = scored.sort_by([("ticket", "ascending"), ("label", "ascending")])
    temperature = fit_temperature(
        np.stack(scored["logits"].to_numpy()), scored["label"].to_numpy()
    )
    return replace(model, temperature=temperature)


def train(
    docs: DataFrame,
    sample_per_language: int = 2500,
    learner: FtrlLearner = FtrlLearner(),
    calibration_size: int = 5000,
) -> LanguageModel:
    """Train a classifier on the documents that have a non-null ``lang`` and at least one letter in ``text``.

    Document frequencies are computed over all such documents. The weights and temperature are fitted on up to
    ``sample_per_language`` distinct full texts per language, so that neither a frequent language nor a heavily
    duplicated text dominates. At most about ``calibration_size`` of these are used to fit the temperature. Any number
    of languages is supported. If no document qualifies, the returned model has no languages.
    """
    labelled_df = docs.select(
        to_valid_utf8().alias("text"), col("lang").cast("string").alias("lang")
    ).where(col("lang").isNotNull() & col("text").rlike(r"\p{L}"))
    languages = sorted(
        row.lang for row in labelled_df.select("lang").distinct().collect()
    )
    if not languages:
        return LanguageModel([], np.ones(_N_FEATURES, np.float32), [])
    idf = _compute_idf(labelled_df)
    label = array_position(complex_literal(languages, "ARRAY<STRING>"), col("lang")) - 1
    examples_df = materialize(
        _sample_per_language(labelled_df, sample_per_language)
        .select(
            "text", xxhash64("ticket").alias("ticket"), "turn", label.alias("label")
        )
        .mapInArrow(
            partial(_featurise, idf=docs.sparkSession.sparkContext.broadcast(idf)),
            f"ticket BIGINT, turn INT, label BIGINT, {_FEATURES_SCHEMA}",
        )
    )
    is_holdout = col("turn") % CALIBRATE_EVERY == 0
    weights = fit(learner, examples_df.where(~is_holdout), _N_FEATURES, len(languages))
    return _calibrate(
        LanguageModel(languages, idf, weights),
        examples_df.where(is_holdout),
        calibration_size,
    )


def _predict_language(spark: SparkSession, model: LanguageModel) -> Column:
    broadcast_params = spark.sparkContext.broadcast(vars(model))

    @arrow_udf("STRUCT<lang_pred STRING, score DOUBLE>")
    def predict(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            map(
                LanguageModel(**broadcast_params.value).predict,
                iter_text_slices(texts, _SLICE_BYTES),
            )
        )

    return predict("text")


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Predict each document's language from its text, returning ``doc_id``, ``lang_pred`` and probability ``score``.

    Texts that are null or have no letters get ``und`` with score 0, as do all texts if the model has no languages.
    Ties are broken alphabetically. Returns one row per input row, including rows with null or duplicate ids.
    """
    predictions_df = select_id_and_text(docs).select(
        "doc_id", _predict_language(docs.sparkSession, model).alias("prediction")
    )
    return predictions_df.select("doc_id", "prediction.*")


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """Return the input rows, unchanged, for which ``identify_language`` finds a language with at least ``min_score``.

    A model with no languages cannot score texts, so in that case only texts without letters are dropped.
    """
    if not model.languages:
        return docs.where(to_valid_utf8().rlike(r"\p{L}"))
    score = _predict_language(docs.sparkSession, model)["score"]
    return (
        wrap_input_row(docs).where((score > 0) & (score >= min_score)).select("row.*")
    )
